"""Mixing sources to target weights by weighted sampling without replacement.

Each document draws an exponential key divided by its quality weight; sorted
by key, the documents of a source form a random order in which better ones
tend to come first. A source larger than its target gives the first documents
of that order up to the target. A smaller one gives whole epochs first and
takes only the rest from the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from healthsync.llm.common import WORD, whole_text
from healthsync.session import materialize

# Ranges of keys whose sizes are summed before any document is sorted.
KEY_RANGES = 4_096


def source_targets(sizes: DataFrame, weights: list[float], max_epochs: float = 3.0) -> DataFrame:
    """Targets per source from rows of ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn and share
    the sum of all sizes. A target over ``max_epochs`` times its source stops
    there, and the excess goes to the others by weight. With ratio r = weight
    / size, the sources with the largest r stop first; a running sum in that
    order finds how many do.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight)
    ratio = F.col("weight") / F.greatest(F.col("source_size"), F.lit(1e-9))
    order = Window.orderBy(ratio.desc(), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    shared = (ranked
              .withColumn("_left", F.sum("source_size").over(everything)
                          - max_epochs * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
              .withColumn("_share", F.col("_left") / F.sum("weight").over(rest))
              .withColumn("_stops", F.col("_share") * F.col("weight") > max_epochs * F.col("source_size")))
    # The first source in this order that stays under its limit sets the share of all that follow.
    final = F.min(F.when(~F.col("_stops"), F.struct(-ratio, F.col("source").isNull(), "source", "_share"))).over(everything)
    return shared.select("source", "source_size", F.when(F.col("_stops"), max_epochs * F.col("source_size")).otherwise(
        F.coalesce(final["_share"] * F.col("weight"), F.lit(0.0))).cast("double").alias("target"))


def quality_weight(text_col: str = "text") -> Column:
    """A weight from 0 to 1 that falls with the share of symbols and digits in a text."""
    text = whole_text(text_col)
    marks = F.regexp_count(text, F.lit(r"[#*$%&|<>{}0-9]"))
    return F.lit(1.0) / (1 + 20 * marks / F.greatest(F.length(text), F.lit(1)))


def mix_sources(docs: DataFrame, weights: list[float] = (5.0, 2.0, 1.0), max_epochs: int = 3, seed: int = 42,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per document: id, ``size`` in words, its source's ``source_size`` and ``target``, and ``copies``.

    The words a source gives are off its target by half a document at most.
    Keys derive from id, text and ``seed``, so reruns agree. A null text has
    no words; documents without words get the copies of whole epochs. Null
    sources form one source.
    """
    text = whole_text(text_col)
    # 53 bits of a hash as a number between 0 and 1, neither included.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), text), 11) + 0.5) / float(2 ** 53)
    draws = materialize(docs.select(
        F.col(id_col), F.col(source_col).alias("source"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        (-F.log(uniform) / quality_weight(text_col)).alias("draw"),
        *[column.alias(name) for name, column in (carry or {}).items()]), "mix-draws")
    # Equal ranges of the probability that a key is smaller, so ranges fill evenly.
    draws = draws.withColumn("range", F.floor((1 - F.exp(-F.col("draw"))) * KEY_RANGES))

    ranges = materialize(draws.groupBy("source", "range").agg(F.sum("size").alias("range_size")), "mix-ranges")
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    targets = source_targets(sizes, list(weights), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = (targets.withColumn("epochs", epochs)
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
               .withColumnRenamed("source", "_source"))
    by_range = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    plan = (ranges.withColumn("before", F.coalesce(F.sum("range_size").over(by_range), F.lit(0)))
            .join(budgets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumnRenamed("source", "_source").withColumnRenamed("range", "_range"))
    placed = draws.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))

    # Only the range in which a source's budget ends has to be sorted.
    ends = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("range_size") > F.col("rest"))
    columns = [id_col, "size", "source_size", "target", *(carry or {})]
    whole = placed.filter(~ends).select(
        *columns, (F.col("epochs") + (F.col("before") < F.col("rest")).cast("int")).cast("long").alias("copies"))
    order = Window.partitionBy("source").orderBy("draw", id_col, "size").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0)) + F.col("size") / 2
    split = placed.filter(ends).withColumn("_taken", (reached <= F.col("rest")).cast("int"))
    return whole.unionByName(split.select(*columns, (F.col("epochs") + F.col("_taken")).cast("long").alias("copies")))
