"""The streaming jobs.

Each takes the landing folder of raw incident files, an output folder and a
checkpoint folder, and returns the started (or finished, with
``available_now``) query.  ``*_result`` functions read the current report
from an output folder.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from crimescope.functions.daypart import part_of_day
from crimescope.functions.geo import usable_point
from crimescope.operators.nearest import assign_nearest
from crimescope.plans.daypart import STREET, share_from_counts
from crimescope.sources.incidents import RAW_INCIDENT_COLUMNS, type_incidents
from crimescope.streaming.common import EPOCH, epoch_writer, incident_stream, read_epochs, read_latest, read_upserts, run

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def convert_incidents(spark: SparkSession, landing: str, out: str, checkpoint: str,
        max_files_per_trigger: int | None = None, available_now: bool = True, file_format: str = "parquet") -> StreamingQuery:
    """Append typed rows of arriving files to the Parquet folder ``out``."""
    typed = type_incidents(incident_stream(spark, landing, max_files_per_trigger, file_format))
    writer = typed.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out)
    return run(writer.outputMode("append"), available_now)


def daypart_share(spark: SparkSession, landing: str, out: str, checkpoint: str,
        max_files_per_trigger: int | None = None, available_now: bool = True, file_format: str = "parquet") -> StreamingQuery:
    """Keep the street share per part of day current: the full report after every batch."""
    typed = type_incidents(incident_stream(spark, landing, max_files_per_trigger, file_format))
    counts = (
        typed.where(F.col("time_occ").isNotNull())
        .groupBy(part_of_day("time_occ").alias("part"))
        .agg(F.count_if(F.col("premis_desc") == STREET).alias("street"), F.count(F.lit(1)).alias("total"))
    )
    write = epoch_writer(out)

    def report(batch: DataFrame, batch_id: int) -> None:
        write(share_from_counts(batch), batch_id)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(report)
    return run(writer, available_now)


def daypart_share_result(spark: SparkSession, out: str) -> DataFrame:
    """The current street-share report."""
    df = read_latest(spark, out, "part string, street_crimes bigint, total_records bigint, pct double")
    return df.orderBy(F.desc("street_crimes"), "part")


def monthly_counts(spark: SparkSession, landing: str, out: str, checkpoint: str,
        max_files_per_trigger: int | None = None, available_now: bool = True, file_format: str = "parquet") -> StreamingQuery:
    """Keep incident counts per occurrence (year, month) current; late rows still count.

    Update mode writes only the months a batch changed.  There is no
    watermark: a month stays open for rows that occur long before others
    arrive, at the cost of one state row per month seen.
    """
    typed = type_incidents(incident_stream(spark, landing, max_files_per_trigger, file_format))
    counts = typed.where(F.col("year").isNotNull()).groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        epoch_writer(out)
    )
    return run(writer, available_now)


def monthly_counts_result(spark: SparkSession, out: str) -> DataFrame:
    """Current count per (year, month)."""
    return read_upserts(spark, out, ["year", "month"], "year int, month int, n bigint")


def station_load(spark: SparkSession, landing: str, stations: DataFrame, out: str, checkpoint: str,
        max_files_per_trigger: int | None = None, available_now: bool = True, file_format: str = "parquet") -> StreamingQuery:
    """Keep incident count and mean distance per nearest division current.

    The stations are read once when the query starts and inlined into the
    assignment; the state is a count and a distance sum per division.
    """
    typed = type_incidents(incident_stream(spark, landing, max_files_per_trigger, file_format))
    points = typed.where(usable_point("lat", "lon")).select("lat", "lon")
    assigned = assign_nearest(points, stations)
    sums = assigned.groupBy("division").agg(
        F.count(F.lit(1)).alias("incident_count"), F.sum("distance_km").alias("total_km")
    )
    write = epoch_writer(out)

    def report(batch: DataFrame, batch_id: int) -> None:
        write(
            batch.select(
                "division",
                "incident_count",
                F.round(F.col("total_km") / F.col("incident_count"), 3).alias("average_distance"),
            ),
            batch_id,
        )

    writer = sums.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(report)
    return run(writer, available_now)


def station_load_result(spark: SparkSession, out: str) -> DataFrame:
    """The current station-load report."""
    df = read_latest(spark, out, "division string, incident_count bigint, average_distance double")
    return df.orderBy(F.desc("incident_count"), "division")


def dedup_incidents(spark: SparkSession, landing: str, out: str, checkpoint: str,
        max_files_per_trigger: int | None = None, available_now: bool = True, file_format: str = "parquet") -> StreamingQuery:
    """Emit each distinct raw line once, whenever its copies arrive.

    Rows are keyed by a SHA-256 of their JSON form (NULL fields are left
    out of it, so NULL equals NULL), which keeps the state at 32 bytes per
    distinct line instead of the whole line.  The state has no expiry, since
    a copy may arrive at any time.
    """
    # One key per line outgrows an executor's memory, so the state is kept in RocksDB.
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    raw = incident_stream(spark, landing, max_files_per_trigger, file_format)
    key = F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in RAW_INCIDENT_COLUMNS])), 256))
    distinct = raw.withColumn("_row_key", key).dropDuplicates(["_row_key"]).drop("_row_key")
    writer = distinct.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out)
    try:
        return run(writer.outputMode("append"), available_now)
    finally:
        spark.conf.unset(STATE_STORE)


def late_window_counts(spark: SparkSession, landing: str, out: str, checkpoint: str, lateness: int = 30,
        max_files_per_trigger: int | None = None, available_now: bool = True, file_format: str = "parquet") -> StreamingQuery:
    """Daily incident counts per area, where days close and later rows for them are dropped.

    After each batch, all days up to ``lateness`` days before the batch's median
    occurrence day are closed; they never open again.  The median is used
    because single occurrence dates can lie years ahead of their neighbours,
    and the newest date would then close years of days at once.  Days are
    calendar dates, whatever the session's time zone.
    """
    typed = type_incidents(incident_stream(spark, landing, max_files_per_trigger, file_format))
    write = epoch_writer(out)

    def report(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("area", "day").agg(F.count(F.lit(1)).alias("n")).persist()
        try:
            total = counts.agg(F.sum("n")).first()[0]
            if not total:
                return
            before = read_epochs(spark, out, _DAY_COUNTS).where(F.col(EPOCH) < batch_id).agg(F.max("closes")).first()[0]
            median = counts.agg(F.expr("percentile(unix_date(day), 0.5, n)")).first()[0]
            closes = date(1970, 1, 1) + timedelta(days=int(median) - lateness)
            late = F.lit(False) if before is None else F.col("day") <= F.lit(before)
            write(counts.withColumns({"late": late, "closes": F.lit(max(closes, before or closes))}), batch_id)
        finally:
            counts.unpersist()

    days = typed.where(F.col("date_occ").isNotNull()).select("area", F.col("date_occ").alias("day"))
    return run(days.writeStream.option("checkpointLocation", checkpoint).foreachBatch(report), available_now)


_DAY_COUNTS = "area string, day date, n bigint, late boolean, closes date"


def late_window_counts_result(spark: SparkSession, out: str) -> DataFrame:
    """Per area and day: ``n`` rows counted, ``dropped`` rows that came too late, and whether the day is ``closed``."""
    epochs = read_epochs(spark, out, _DAY_COUNTS)
    days = epochs.groupBy("area", "day").agg(
        F.sum(F.when(F.col("late"), 0).otherwise(F.col("n"))).alias("n"),
        F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).alias("dropped"),
    )
    closes = epochs.agg(F.max("closes").alias("closes"))
    return days.join(F.broadcast(closes)).select("area", "day", "n", "dropped", (F.col("day") <= F.col("closes")).alias("closed"))
