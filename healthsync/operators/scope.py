"""Org-unit scope filters and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def in_scope(df: DataFrame, col: str, *scopes: DataFrame) -> DataFrame:
    """Rows whose ``col`` is in every scope (each a DataFrame of ``org_unit``).

    Semi joins never add rows.
    """
    for scope in scopes:
        s = scope.select(F.col("org_unit").alias("__scope_ou"))
        df = df.join(s, F.col(col) == F.col("__scope_ou"), "left_semi")
    return df


def out_of_scope(df: DataFrame, col: str, scope: DataFrame) -> DataFrame:
    """Non-null values of ``col`` missing from ``scope``, with the rows affected."""
    s = scope.select(F.col("org_unit").alias("__scope_ou"))
    missing = df.where(F.col(col).isNotNull()).join(s, F.col(col) == F.col("__scope_ou"), "left_anti")
    return missing.groupBy(F.col(col).alias("org_unit")).agg(F.count(F.lit(1)).alias("rows"))


def scope_flag(df: DataFrame, col: str, scope: DataFrame, name: str) -> DataFrame:
    """Add boolean ``name``: is ``col`` in ``scope``. Never adds or drops rows."""
    s = scope.select(F.col("org_unit").alias(f"__{name}"), F.lit(True).alias(f"__{name}_hit")).distinct()
    out = df.join(s, F.col(col) == F.col(f"__{name}"), "left")
    return out.withColumn(name, F.coalesce(F.col(f"__{name}_hit"), F.lit(False))).drop(f"__{name}", f"__{name}_hit")
