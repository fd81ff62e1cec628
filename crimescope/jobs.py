"""One entry point per report: ``job(spark, folder) -> DataFrame``.

``folder`` holds the landed raw tables (see ``sources.tables``).  Each job
loads what it needs with the package's loaders and returns the report as a
lazy DataFrame; nothing is collected.  Jobs that write files (the Parquet
copy, the upsert store, quarantine folders, stream sinks) write under the
session's shared ``spark.checkpoint.dir`` unless given a path.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from crimescope import sources
from crimescope.plans import approx, cleaning, daypart, doubles, habits, income, locations, models, months, profiles, release
from crimescope.plans import series, shifts, sites, spatial, stations, surges, trends
from crimescope.sources.incidents import SOURCE_FILES


def _incidents(spark: SparkSession, folder: str) -> DataFrame:
    return sources.load_incidents(spark, folder)


# ---- part of day -----------------------------------------------------------

def daypart_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Street and all timed incidents per part of day."""
    return daypart.daypart_counts(_incidents(spark, folder))


def daypart_share(spark: SparkSession, folder: str) -> DataFrame:
    """Street share of timed incidents per part of day."""
    return daypart.daypart_share(_incidents(spark, folder))


def daypart_share_udf(spark: SparkSession, folder: str) -> DataFrame:
    """Street share per part of day through the ``part_of_day`` SQL function."""
    return daypart.daypart_share_udf(spark, _incidents(spark, folder))


def daypart_share_rdd(spark: SparkSession, folder: str) -> DataFrame:
    """Street share per part of day through RDD keyed sums."""
    return daypart.daypart_share_rdd(spark, _incidents(spark, folder))


# ---- months ----------------------------------------------------------------

def monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per occurrence year and month."""
    return months.monthly_counts(_incidents(spark, folder))


def top_months(spark: SparkSession, folder: str) -> DataFrame:
    """Three busiest months per year."""
    return months.top_months(_incidents(spark, folder))


def top_months_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Three busiest months per year, as SQL over the ``incidents`` view."""
    return months.top_months_sql(spark, _incidents(spark, folder))


def convert_incidents_parquet(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the typed incidents as Parquet to ``out`` and read the copy back.

    ``out`` loses its earlier content.  Without it the copy is added to those
    that ``top_months_parquet`` looks through for the newest: they lie under the
    shared checkpoint folder, named by a fingerprint of the source files.
    """
    from crimescope.operators.partitioning import spread

    typed = sources.type_incidents(spread(sources.read_raw_incidents(spark, folder)))
    if out is not None:
        return sources.convert_to_parquet(spark, typed, out)
    return sources.add_copy(typed, typed_copies_path(spark, sources.table_path(folder, sources.INCIDENTS)))


def typed_copies_path(spark: SparkSession, source: str) -> str:
    """Where typed copies of the files under ``source``, as they are now, belong."""
    from crimescope.session import shared_dir

    return f"{shared_dir(spark)}/crimescope/typed-incidents-{sources.source_fingerprint(spark, source)}"


def top_months_parquet(spark: SparkSession, folder: str, copy: str | None = None) -> DataFrame:
    """Three busiest months per year, read from the typed Parquet copy.

    ``copy`` names a copy written by ``convert_incidents_parquet``; without
    it the newest copy of the folder's incidents is used (and made if missing).
    """
    copy = copy or sources.newest_copy(spark, typed_copies_path(spark, sources.table_path(folder, sources.INCIDENTS)))
    return months.top_months(spark.read.parquet(copy) if copy else convert_incidents_parquet(spark, folder))


# ---- income ----------------------------------------------------------------

def _blocks(spark, folder):
    return sources.load_blocks(spark, folder)


def _income(spark, folder):
    return sources.load_income(spark, folder)


def zip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Population and housing per ZIP with positive population."""
    return income.zip_totals(_blocks(spark, folder))


def per_capita_income(spark: SparkSession, folder: str, strategy: str | None = None) -> DataFrame:
    """Per-capita income per ZIP; optional join strategy."""
    return income.per_capita_income(_blocks(spark, folder), _income(spark, folder), strategy)


def per_capita_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """Per-capita income with a broadcast hash join."""
    return per_capita_income(spark, folder, "broadcast")


def per_capita_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Per-capita income with a sort-merge join."""
    return per_capita_income(spark, folder, "merge")


def per_capita_shuffle_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Per-capita income with a shuffled hash join."""
    return per_capita_income(spark, folder, "shuffle_hash")


def per_capita_replicate_nl(spark: SparkSession, folder: str) -> DataFrame:
    """Per-capita income with a replicated nested-loop join."""
    return per_capita_income(spark, folder, "shuffle_replicate_nl")


def per_capita_income_rdd(spark: SparkSession, folder: str) -> DataFrame:
    """Per-capita income through RDD keyed sums and a keyed join."""
    return income.per_capita_income_rdd(spark, _blocks(spark, folder), _income(spark, folder))


def zip_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """ZIPs in the blocks, the income table, or both."""
    return income.zip_match_report(_blocks(spark, folder), _income(spark, folder))


def top_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Five most populous ZIPs."""
    return income.top_zips(_blocks(spark, folder))


def population_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks, ZIPs, people and housing over blocks with ZIP and population."""
    return income.population_summary(_blocks(spark, folder))


def load_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Block rows (zip, pop, households)."""
    return _blocks(spark, folder)


def load_income(spark: SparkSession, folder: str) -> DataFrame:
    """Income rows (zip, income)."""
    return _income(spark, folder)


# ---- stations --------------------------------------------------------------

def _stations(spark, folder):
    return sources.load_stations(spark, folder)


def load_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Station rows (division, lat, lon, prec)."""
    return _stations(spark, folder)


def load_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Typed incidents."""
    return _incidents(spark, folder)


def valid_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Typed incidents with usable coordinates."""
    return stations.valid_coordinates(_incidents(spark, folder))


def nearest_station(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable incident with its nearest station and distance."""
    return stations.nearest_station(_incidents(spark, folder), _stations(spark, folder))


def station_load(spark: SparkSession, folder: str, strategy: str | None = None) -> DataFrame:
    """Incidents and mean distance per nearest division."""
    return stations.station_load(_incidents(spark, folder), _stations(spark, folder), strategy)


def station_load_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """Station load with stations broadcast to every task."""
    return station_load(spark, folder, "broadcast")


def station_load_replicate_nl(spark: SparkSession, folder: str) -> DataFrame:
    """Station load with a partition-by-partition pairing."""
    return station_load(spark, folder, "shuffle_replicate_nl")


def station_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Distance from every usable incident to every usable station."""
    return stations.station_distances(_incidents(spark, folder), _stations(spark, folder))


def station_year_load(spark: SparkSession, folder: str) -> DataFrame:
    """Station load per division and year."""
    return stations.station_year_load(_incidents(spark, folder), _stations(spark, folder))


def station_daypart_load(spark: SparkSession, folder: str) -> DataFrame:
    """Station load per division and part of day."""
    return stations.station_daypart_load(_incidents(spark, folder), _stations(spark, folder))


# ---- loaders and health ------------------------------------------------------



def _raw(spark, folder):
    return sources.read_raw_incidents(spark, folder)


def smoke_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the station table, or the CSV file named instead of a folder, with inferred types and count its rows."""
    if folder.endswith(".csv"):
        return profiles.smoke_scan(sources.read_csv_inferred(spark, folder))
    return profiles.smoke_scan(sources.read_raw_stations(spark, folder))


def load_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """The station table with each column's type inferred from its values."""
    return sources.infer_text_types(sources.read_raw_stations(spark, folder))


def layout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the layouts of the two incident source files.

    In a data folder both files land in one table whose columns each file
    shares; the comparison fails loudly when they differ.
    """
    raw = _raw(spark, folder)
    layouts = {name: raw.columns for name in SOURCE_FILES}
    sources.check_layouts(layouts)
    return profiles.layout_check(spark, layouts[SOURCE_FILES[0]], layouts[SOURCE_FILES[1]])


def loader_health(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts and key health counts of every loader."""
    return profiles.loader_health(_incidents(spark, folder), _income(spark, folder), _stations(spark, folder), _blocks(spark, folder))


def parse_health(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and rows lacking a year or a time."""
    return profiles.parse_health(_incidents(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and empty counts of every raw incident column."""
    return profiles.null_profile(_raw(spark, folder))


def example_values(spark: SparkSession, folder: str) -> DataFrame:
    """Three smallest distinct values of every raw incident column."""
    return profiles.example_values(_raw(spark, folder))


def date_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Parse rate and range of the occurrence dates."""
    return profiles.date_profile(_raw(spark, folder))


def year_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per occurrence year."""
    return profiles.year_histogram(_incidents(spark, folder))


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Range and unreadable counts of the numeric text columns."""
    return profiles.numeric_profile(_raw(spark, folder), sources.read_raw_income(spark, folder))


def length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of the raw time text length."""
    return profiles.length_histogram(_raw(spark, folder))


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most frequent premise descriptions."""
    return profiles.top_values(_raw(spark, folder))


def sentinel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Street rows and zero-coordinate sentinels."""
    return profiles.sentinel_counts(_raw(spark, folder))


def geojson_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Member, property and geometry-type frequencies of the census features."""
    return profiles.geojson_profile(sources.feature_lines(sources.read_block_lines(spark, folder)))


def hour_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per hour of day with its part of day."""
    return profiles.hour_histogram(spark, _incidents(spark, folder))


# ---- trends ----------------------------------------------------------------

def report_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting delay per report year."""
    return trends.report_delay_profile(_raw(spark, folder))


def area_daypart_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Timed and street incidents per area and part of day."""
    return trends.area_daypart_matrix(_incidents(spark, folder))


def top_premises_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Three most frequent premises per area."""
    return trends.top_premises_by_area(_incidents(spark, folder))


def top_crimes_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Five most frequent crime codes per year."""
    return trends.top_crimes_per_year(_incidents(spark, folder))


def arrest_share_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Arrest share per area."""
    return trends.arrest_share_by_area(_raw(spark, folder))


def area_month_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled monthly counts per area with month-over-month change."""
    return trends.area_month_trend(spark, _incidents(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First 20 typed incidents by record number."""
    return trends.preview_rows(_incidents(spark, folder))


# ---- cleaning ----------------------------------------------------------------

def dedup_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Raw incidents without exact repeated rows."""
    return cleaning.dedup_incidents(_raw(spark, folder))


def validate_incidents(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Failing rows with reasons, written to a quarantine folder and read back."""
    from crimescope.session import new_work_dir

    quarantine = quarantine or new_work_dir(spark, "quarantine")
    failures, _typed = cleaning.validate_incidents(_raw(spark, folder), quarantine)
    return failures


def upsert_incidents(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The record store after merging the newer file over the older one."""
    from crimescope.session import new_work_dir

    store = store or new_work_dir(spark, "incident_store")
    return cleaning.upsert_incidents(spark, _incidents(spark, folder), store)


# ---- approximate reports -------------------------------------------------------

def approx_distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct record numbers per area and year."""
    return approx.approx_distinct_records(_incidents(spark, folder))


def approx_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile nearest distance per division."""
    return approx.approx_distance_quantiles(_incidents(spark, folder), _stations(spark, folder))


def approx_top_premises(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent premises found in one bounded-memory pass."""
    return approx.approx_top_premises(_raw(spark, folder))


# ---- models and spatial ----------------------------------------------------------

def hotspot_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Incident hotspots by k-means started from the stations."""
    return models.hotspot_kmeans(_incidents(spark, folder), sources.read_raw_stations(spark, folder))


def arrest_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out evaluation of the arrest-outcome model."""
    return models.arrest_outcome_model(_incidents(spark, folder))


def incident_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Six-month incident forecast per area."""
    return models.incident_volume_forecast(_incidents(spark, folder))


def zip_incident_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per thousand residents per ZIP, by point-in-polygon."""
    features = sources.feature_lines(sources.read_block_lines(spark, folder))
    return spatial.zip_incident_rate(_incidents(spark, folder), features, _income(spark, folder))


def fill_locations(spark: SparkSession, folder: str) -> DataFrame:
    """An estimated place for every incident without usable coordinates."""
    return locations.fill_locations(_incidents(spark, folder))


def crime_series(spark: SparkSession, folder: str) -> DataFrame:
    """Series of like crimes that follow one another closely in place and time."""
    from crimescope.session import new_work_dir

    return series.crime_series(_incidents(spark, folder), new_work_dir(spark, "crime_series"))


def station_sites(spark: SparkSession, folder: str) -> DataFrame:
    """What a further station in each reporting district would take off the way to incidents."""
    return sites.station_sites(_incidents(spark, folder), _stations(spark, folder))


def mo_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of modus-operandi codes that keep occurring together."""
    return habits.mo_patterns(_raw(spark, folder))


def volume_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods between lasting changes in the level of crime, per area."""
    return shifts.volume_shifts(_incidents(spark, folder))


def recent_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Where incidents have lately become more frequent than the place's usual share explains."""
    return surges.recent_hotspots(_incidents(spark, folder))


def double_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of record numbers that may stand for one incident."""
    return doubles.double_reports(_incidents(spark, folder))


def anonymous_release(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents for publication, with details that at least ten records share."""
    return release.anonymous_release(_incidents(spark, folder))


def incremental_profile(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Profile of every raw incident column, per source file and for all; files in the ``store`` aren't read again."""
    from crimescope.operators import running_profile
    from crimescope.session import new_work_dir

    store, raw = store or new_work_dir(spark, "profiles"), _raw(spark, folder)
    known = running_profile.profiled_files(spark, store)
    for name in sorted({r.source_file for r in raw.select("source_file").distinct().collect()} - known):
        columns = [c for c in raw.columns if c != "source_file"]
        sources.add_copy(running_profile.profile_file(raw.where(F.col("source_file") == name), columns, name), store)
    return running_profile.whole_profile(spark, store)


# ---- further reports -------------------------------------------------------------

def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per area: incidents more than 5 km from their nearest station."""
    return stations.coverage_gaps(_incidents(spark, folder), _stations(spark, folder))


def hot_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Five addresses with the most incidents per area."""
    return trends.hot_locations(_raw(spark, folder))


def victim_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per victim sex and age band."""
    return trends.victim_age_bands(_raw(spark, folder))
