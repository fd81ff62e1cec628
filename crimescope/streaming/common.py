"""Stream sources, triggers and result readers shared by the streaming jobs."""

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crimescope.sources.incidents import RAW_INCIDENT_COLUMNS

EPOCH = "epoch"
ATTEMPT = "attempt"


def raw_incident_schema() -> StructType:
    """Schema of landed raw incident files (all text but ``dr_no``)."""
    fields = ", ".join(f"{c} {'bigint' if c == 'dr_no' else 'string'}" for c in RAW_INCIDENT_COLUMNS)
    return StructType.fromDDL(fields)


def incident_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                    file_format: str = "parquet") -> DataFrame:
    """Raw incident rows from files arriving in ``landing``: landed Parquet, or the published ``csv`` with its header."""
    schema = raw_incident_schema()
    if file_format == "csv":
        schema = StructType([f for f in schema if f.name != "source_file"])
    reader = spark.readStream.schema(schema).format(file_format)
    if file_format == "csv":
        reader = reader.options(header=True, quote='"', escape='"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    rows = reader.load(landing)
    return rows.withColumn("source_file", F.col("_metadata.file_name")) if file_format == "csv" else rows


def run(writer, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a configured ``DataStreamWriter``; with ``available_now`` wait until it has caught up."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def epoch_writer(out: str):
    """A foreachBatch function writing batch ``id`` to ``out/epoch=<id>/attempt=<n>``.

    A batch that runs again after a failure writes a new attempt folder
    beside the first instead of replacing it; both hold the same rows, and
    readers take one attempt per epoch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = time.time_ns()
        batch.write.mode("errorifexists").parquet(f"{out.rstrip('/')}/{EPOCH}={batch_id}/{ATTEMPT}={attempt}")

    return write


def _epochs(spark: SparkSession, out: str) -> DataFrame | None:
    """Rows of one attempt per epoch, or None before the first batch is written."""
    try:
        df = spark.read.parquet(out)
    except AnalysisException as e:
        # No batch written yet: the folder is missing or holds no data files.
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    last_attempt = df.groupBy(EPOCH).agg(F.max(ATTEMPT).alias(ATTEMPT))
    return df.join(last_attempt, [EPOCH, ATTEMPT], "left_semi").drop(ATTEMPT)


def read_epochs(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Rows of all epochs with their epoch number; ``schema`` is that of the rows."""
    df = _epochs(spark, out)
    return spark.createDataFrame([], f"{schema}, {EPOCH} int") if df is None else df


def read_latest(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Rows of the newest epoch (a full result per epoch)."""
    df = _epochs(spark, out)
    if df is None:
        return spark.createDataFrame([], schema)
    latest = df.agg(F.max(EPOCH).alias(EPOCH))
    return df.join(latest, EPOCH, "left_semi").drop(EPOCH)


def read_upserts(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    """Newest row per key across epochs (each epoch holds changed rows)."""
    df = _epochs(spark, out)
    if df is None:
        return spark.createDataFrame([], schema)
    w = Window.partitionBy(*keys).orderBy(F.desc(EPOCH))
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", EPOCH)
