"""Caller-chosen join strategies.

A report that joins may take a strategy name and pass it to Spark as a join
hint on the smaller side: ``broadcast`` (broadcast hash join),
``merge`` (sort-merge join), ``shuffle_hash`` (shuffled hash join) or
``shuffle_replicate_nl`` (partition-by-partition nested loop).  None, empty,
``default`` and ``none`` in any case mean no preference, which leaves the
choice to Catalyst and adaptive execution.
"""

from pyspark.sql import DataFrame

JOIN_STRATEGIES = ("broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl")
_NO_PREFERENCE = ("", "default", "none")


def normalize_strategy(strategy: str | None) -> str | None:
    """Lower-cased strategy name, or None for no preference.

    Unknown names raise ``ValueError`` instead of being ignored by Spark.
    """
    if strategy is None:
        return None
    s = strategy.strip().lower()
    if s in _NO_PREFERENCE:
        return None
    if s not in JOIN_STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; use one of {JOIN_STRATEGIES}")
    return s


def with_strategy(df: DataFrame, strategy: str | None) -> DataFrame:
    """``df`` carrying the join hint for ``strategy`` (unchanged for no preference)."""
    s = normalize_strategy(strategy)
    return df if s is None else df.hint(s)
