"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text_col: str = "text") -> Column:
    """The text of a document; null counts as empty."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it.

    Without it, Spark may inline the value in a lambda and compute it for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def sample_rows(rows: DataFrame, most: int, seed: int = 42) -> DataFrame:
    """At most ``most`` rows, drawn evenly. Few rows leave each task, however many tasks there are."""
    total = rows.count()
    return rows if total <= most else rows.sample(min(1.0, 1.1 * most / total), seed).limit(most)


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A non-null key of a document's id and text.

    Rows that share it hold the same document twice, so either stands for the
    other. Ids may be null or repeated.
    """
    text = whole_text(text_col)
    return F.concat_ws("-", F.coalesce(F.col(id_col).cast("string"), F.lit("null")),
                       F.hex(F.xxhash64(text)), F.octet_length(text).cast("string"))


BITMAP_BITS = 32_768
# Bits of a membership filter: 4,096 bitmaps of 4 KB, so 16 MB however many keys it holds. The
# fuller it is, the more rows pass that aren't members; what uses it must stay right if all pass.
FILTER_BITS = 4_096 * BITMAP_BITS


def member_filter(hashes: DataFrame, hash_col: str) -> DataFrame:
    """A filter of fixed size for the values of a long column, to pass to ``may_be_member``."""
    slot = F.pmod(F.col(hash_col), F.lit(FILTER_BITS))
    return (hashes.select(F.floor(slot / BITMAP_BITS).cast("int").alias("_map"), (slot % BITMAP_BITS).alias("_bit"))
            .groupBy("_map").agg(F.bitmap_construct_agg("_bit").alias("_bits")))


def may_be_member(rows: DataFrame, members: DataFrame, hash_: Column, flag: str) -> DataFrame:
    """``rows`` with a boolean column: true for every member, false for most others. Shuffles nothing."""
    slot = F.pmod(hash_, F.lit(FILTER_BITS))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), F.col("_bit") % 8)) % 2 == 1
    return (rows.withColumn("_slot", slot).withColumn("_map", F.floor(F.col("_slot") / BITMAP_BITS).cast("int"))
            .withColumn("_bit", F.col("_slot") % BITMAP_BITS).join(F.broadcast(members), "_map", "left")
            .withColumn(flag, F.coalesce(is_set, F.lit(False))).drop("_slot", "_map", "_bit", "_bits"))


def keep_documents(docs: DataFrame, kept_keys: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose ``row_key`` is in ``kept_keys``, each document once.

    ``kept_keys`` has one column, ``_key``. The join and the removal of
    repeated rows share one shuffle.
    """
    keyed = docs.withColumn("_key", row_key(id_col, text_col))
    return (keyed.join(kept_keys.select("_key"), "_key", "left_semi")
            .dropDuplicates(["_key"]).select(*[F.col(f"`{c}`") for c in docs.columns]))
