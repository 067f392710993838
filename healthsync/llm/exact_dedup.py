"""Exact duplicate removal by progressive refinement, in DataFrame functions only.

Documents are grouped by length, then by a hash of their first characters, and
only those that still share a group have their whole text hashed. Texts never
pass a shuffle: what the second reading of the documents needs to know about
the surviving groups fits a filter of fixed size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthsync.llm.common import may_be_member, member_filter, whole_text
from healthsync.session import materialize

PREFIX_CHARS = 128


def _prefix_hash(text: Column) -> Column:
    return F.xxhash64(F.octet_length(text), F.substring(text, 1, PREFIX_CHARS))


def surviving_groups(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Hashes of length and prefix that two or more documents share."""
    text = whole_text(text_col)
    keys = materialize(docs.select(F.octet_length(text).alias("size"), _prefix_hash(text).alias("prefix")), "dedup-keys")
    shared_sizes = keys.groupBy("size").count().filter("count > 1").select("size")
    return (keys.join(shared_sizes, "size", "left_semi")
            .groupBy("prefix").count().filter("count > 1").select("prefix"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and the carried columns.

    Of equal texts the row with the largest id stays; of rows that also share
    the id, any one. A null text counts as empty, a null id as smaller than
    any other. ``carry`` names further columns to compute from ``docs``.
    """
    carry = carry or {}
    text = whole_text(text_col)
    columns = docs.select(F.col(id_col), text.alias("_text"), *[column.alias(name) for name, column in carry.items()])
    marked = may_be_member(columns, member_filter(surviving_groups(docs, text_col), "prefix"),
                           _prefix_hash(F.col("_text")), "_shared")
    row = F.monotonically_increasing_id()
    hashed = materialize(marked.select(
        id_col, *carry, row.alias("_row"),
        # A text outside every surviving group is unique; its row number keeps it apart.
        F.when(F.col("_shared"), F.sha2("_text", 256)).otherwise(F.concat(F.lit("row "), row.cast("string"))).alias("_hash")),
        "dedup-hashes")
    # Written, so that the join deals both sides anew and can split the rows of a large group.
    groups = materialize(
        hashed.filter("_hash not like 'row %'").groupBy("_hash")
        .agg(F.max(F.struct(F.col(id_col).alias("id"), "_row")).alias("_keep"), F.count("*").alias("_size"))
        .filter("_size > 1"), "dedup-groups")
    alone = F.col("_size").isNull()
    return hashed.join(groups, "_hash", "left").select(
        id_col, F.when(alone, F.col(id_col)).otherwise(F.col("_keep.id")).alias("keep_id"),
        F.when(alone, 1).otherwise(F.col("_size")).cast("long").alias("group_size"),
        (alone | (F.col("_keep._row") == F.col("_row"))).alias("kept"), *carry)
