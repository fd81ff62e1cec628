"""Census-block population and housing from line-per-feature GeoJSON.

A FeatureCollection file holds one Feature per line between wrapper lines.
Reading the file as one JSON record would put it in a single task, so the
loader reads it as text lines, keeps the Feature lines, strips the trailing
comma and parses each line on its own: the file splits into parallel pieces
and memory stays flat.  Properties are declared as text and cast afterwards,
so quoted numbers (``"POP20": "5"``) and bare-number ZIPs still load.
"""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from crimescope.functions.numbers import whole_int
from crimescope.sources.tables import BLOCKS, table_path

# A Feature line: after blanks, '{' and a first member "type": "Feature".
FEATURE_LINE = r'^\s*\{\s*"type"\s*:\s*"Feature"\s*[,}]'

PROPERTIES_SCHEMA = (
    "properties: struct<ZCTA20: string, POP20: string, HOUSING20: string>"
)


def read_block_lines(spark: SparkSession, folder: str | None = None, path: str | None = None) -> DataFrame:
    """Text lines (``value``) of the GeoJSON files, from a data folder or ``path``."""
    if path:
        return spark.read.text(path)
    return spark.read.parquet(table_path(folder, BLOCKS))


def feature_lines(lines: DataFrame) -> DataFrame:
    """Keep Feature lines as JSON text (``feature``): trimmed, one trailing comma removed."""
    trimmed = F.regexp_replace(F.col("value"), r"^\s+|\s+$", "")
    return lines.where(F.col("value").rlike(FEATURE_LINE)).select(
        F.regexp_replace(trimmed, r",$", "").alias("feature")
    )


def parse_feature(schema: str) -> Column:
    """The ``feature`` text as a struct; NULL unless it is one valid JSON object and nothing else.

    The parser stops at the end of a first object, so the text is read as the
    only element of an array.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    elements = F.from_json(F.concat(F.lit("["), F.col("feature"), F.lit("]")), f"array<struct<{schema}>>", strict)
    # Bound to a name, so that one parse serves the test and the value.
    return F.transform(F.array(elements), lambda found: F.when(F.size(found) == 1, found[0]))[0]


def type_blocks(features: DataFrame) -> DataFrame:
    """zip (ZCTA20 text), pop (POP20) and households (HOUSING20) per feature line."""
    props = parse_feature(PROPERTIES_SCHEMA).getField("properties")
    # Filters on the parsed fields stay above a generator; pushed below it, they would parse each line again.
    return features.select(F.explode_outer(F.array(props)).alias("p")).select(
        F.col("p.ZCTA20").alias("zip"),
        whole_int(F.col("p.POP20")).alias("pop"),
        whole_int(F.col("p.HOUSING20")).alias("households"),
    )


def load_blocks(spark: SparkSession, folder: str | None = None, path: str | None = None) -> DataFrame:
    """Block rows (zip, pop, households); repeated lines give repeated rows."""
    return type_blocks(feature_lines(read_block_lines(spark, folder, path)))


# Block rows in DuckDB's SQL dialect, for checks against another engine.
TYPED_BLOCKS_SQL = r"""
WITH lines AS (
  SELECT regexp_replace(trim(value, ' \t\r\n'), ',$', '') AS feature
  FROM census_block_features
  WHERE regexp_matches(value, '^\s*\{\s*"type"\s*:\s*"Feature"\s*[,}]')
), props AS (
  SELECT CASE WHEN json_valid(feature) THEN json_extract_string(feature, '$.properties.ZCTA20') END AS zip,
         CASE WHEN json_valid(feature) THEN json_extract_string(feature, '$.properties.POP20') END AS pop,
         CASE WHEN json_valid(feature) THEN json_extract_string(feature, '$.properties.HOUSING20') END AS households
  FROM lines
)
SELECT zip,
       CASE WHEN regexp_matches(pop, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(pop) AS INTEGER) END AS pop,
       CASE WHEN regexp_matches(households, '^\s*[+-]?[0-9]+\s*$')
            THEN TRY_CAST(trim(households) AS INTEGER) END AS households
FROM props
"""
