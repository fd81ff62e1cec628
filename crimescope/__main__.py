"""Run one report from the command line.

    spark-submit --py-files crimescope.zip -m crimescope station_load /data/landed \\
        [--strategy broadcast] [--out /results/station_load] [--show 20] [--explain]

The report is computed over the landed tables in the folder; ``--out``
writes it as Parquet (the folder must not exist yet), ``--show`` prints rows,
``--explain`` prints the physical plan.  ``--list`` names every report.

The main reports also run straight from the published files; the folder then
receives the typed incidents and one table per report::

    python -m crimescope reports_from_files /results/new --incidents a.csv b.csv \\
        --blocks blocks.geojson --income income.csv --stations stations.csv
"""

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from crimescope import jobs
from crimescope.plans.files import reports_from_files


def _reports() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
        and inspect.signature(fn).return_annotation is DataFrame
    }


def main(argv: list[str] | None = None) -> int:
    reports = _reports()
    parser = argparse.ArgumentParser(prog="crimescope", description="Run one crime-incident report.")
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder of landed raw tables")
    parser.add_argument("--strategy", help="join strategy for reports that take one")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--explain", action="store_true", help="print the physical plan")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    parser.add_argument("--incidents", nargs="+", help="published incident CSV files")
    parser.add_argument("--blocks", help="published census-block GeoJSON file")
    parser.add_argument("--income", help="published ZIP income CSV file")
    parser.add_argument("--stations", help="published police-station CSV file")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        for name, fn in sorted(reports.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.report == "reports_from_files" and args.folder:
        published = (args.incidents, args.blocks, args.income, args.stations)
        if not all(published):
            parser.error("name the published files with --incidents, --blocks, --income and --stations")
        spark = SparkSession.builder.appName("crimescope-files").getOrCreate()
        reports_from_files(spark, *published, args.folder).show(args.show or 20, truncate=False)
        return 0
    if args.report not in reports or not args.folder:
        parser.error("give a report name from --list and a folder of landed tables")
    fn = reports[args.report]
    kwargs = {}
    if args.strategy:
        if "strategy" not in inspect.signature(fn).parameters:
            parser.error(f"{args.report} takes no join strategy")
        kwargs["strategy"] = args.strategy
    spark = SparkSession.builder.appName(f"crimescope-{args.report}").getOrCreate()
    df = fn(spark, args.folder, **kwargs)
    if args.explain:
        df.explain("formatted")
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not (args.out or args.show or args.explain):
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
