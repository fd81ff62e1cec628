"""Rendering of logged conversations, each dialogue once.

Chat logs often store a dialogue again after every turn, so that one log holds
all earlier ones as its beginning.  Each turn gets two rolling hashes of the
conversation up to it.  A conversation whose last pair of hashes occurs inside
a longer one is its beginning and is dropped by an anti-join; of equal
conversations the one with the smallest id stays.  The rest are rendered.

All steps are built-in functions.  Turns are ordered by number, then role and
text.  A turn logged twice counts once.  Null roles and texts count as empty;
turns without a conversation id form one conversation of their own.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Format of one turn: role, then text.
TURN = "<|im_start|>%s\n%s<|im_end|>\n"
#: Turns in one row of output at most; longer conversations go on in further parts.
PART_TURNS = 1024


def roll_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct turn: conversation, role and text, its place from 1, the
    hashes ``h1`` and ``h2`` of the conversation up to it, and whether it is the last."""
    rows = turns.select(
        F.col(f"`{conversation}`").alias("conversation"),
        F.col(f"`{turn}`").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    ).distinct()
    order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("place", F.row_number().over(order))
    return rows.select(
        "conversation",
        "role",
        "text",
        "place",
        F.bit_xor(F.xxhash64("place", "role", "text")).over(so_far).alias("h1"),
        F.bit_xor(F.xxhash64("text", "place", "role")).over(so_far).alias("h2"),
        F.lead("place").over(order).isNull().alias("last"),
    )


def maximal(rolled: DataFrame) -> DataFrame:
    """``conversation`` and its number of turns, for those that no other one repeats or continues."""
    state = ["place", "h1", "h2"]
    continued = rolled.where("not last").select(*state).distinct()
    ends = rolled.where("last").groupBy(*state).agg(F.min("conversation").alias("conversation"))
    return ends.join(continued, state, "left_anti").select("conversation", F.col("place").alias("n_turns"))


def render(rolled: DataFrame, kept: DataFrame) -> DataFrame:
    """The kept conversations as text: conversation, part (from 0), n_turns of the whole conversation, text."""
    kept = kept.select(F.col("conversation").alias("chosen"), "n_turns")
    turns = rolled.join(kept, F.col("conversation").eqNullSafe(F.col("chosen")))
    part = F.floor((F.col("place") - 1) / PART_TURNS).cast("int")
    written = F.struct("place", F.format_string(TURN, "role", "text").alias("text"))
    parts = turns.groupBy("conversation", part.alias("part"), "n_turns").agg(F.sort_array(F.collect_list(written)).alias("turns"))
    return parts.select("conversation", "part", "n_turns", F.array_join("turns.text", "").alias("text"))


def render_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation of the table as training text."""
    rolled = roll_turns(spark.read.parquet(f"{folder}/conversations.parquet"))
    return render(rolled, maximal(rolled)).withColumnRenamed("conversation", "conv_id")
