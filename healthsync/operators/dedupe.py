"""Keep-one and drop-repeated operators on keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthsync.functions import col


def keep_greatest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (nulls lowest), the remaining
    columns breaking ties so the choice never depends on partitioning.

    Written as an aggregate of a struct rather than a sorted window, so it
    combines partially before the shuffle and a large key group is reduced on
    the map side instead of being sorted in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[col(c) for c in order + rest]).alias("__best")
    best = df.groupBy(*[col(k) for k in keys]).agg(F.max(packed).alias("__best"))
    fields = [F.col("__best")[c].alias(c) for c in order + rest]
    return best.select(*[col(k) for k in keys], *fields).select(*[col(c) for c in df.columns])


def key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key, counted with map-side partial aggregation, so even a key
    holding a large share of the rows arrives at its reducer as one row per task."""
    return df.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias("__n"))


def drop_duplicated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Remove every row of a key that occurs more than once.

    Keys seen once are found by an aggregate and kept by a semi join; no task
    has to hold all rows of a large key, unlike a window over the key.
    """
    once = key_counts(df, keys).where(F.col("__n") == 1).drop("__n")
    return df.join(once, keys, "left_semi")
