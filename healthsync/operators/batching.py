"""Dense row numbering and size-capped payload batches, both distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthsync.config import BATCH_SIZE
from healthsync.functions import col
from healthsync.session import materialize


def with_row_index(df: DataFrame, order: list | None, name: str = "id") -> DataFrame:
    """Add a dense zero-based ``name``, following ``order`` when one is given.

    The frame is range-sorted (or left as it is when no order is needed),
    each row tagged with its partition and its position inside it, and the
    result written once to the shared work folder, so both passes below see
    the same rows in the same places. Per-partition counts (one row per partition, a size bound
    independent of the data) give each partition its starting offset. No
    single task ever holds the whole table.
    """
    ordered = df
    if order:
        ordered = df.orderBy(*[col(c) if isinstance(c, str) else c for c in order])
    tagged = (ordered
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__pos", F.monotonically_increasing_id()))
    tagged = materialize(tagged, "row-index")
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("__pid", (F.sum("__n").over(running) - F.col("__n")).alias("__offset"))
    local = F.col("__pos") - F.shiftleft(F.col("__pid").cast("long"), 33)
    out = tagged.join(F.broadcast(offsets), "__pid")
    return out.select(*[col(c) for c in df.columns], (F.col("__offset") + local).alias(name))


def _index_by(df: DataFrame, by: str, name: str) -> DataFrame:
    """Add a dense ``name`` from 0 for each value of ``by``, in the order in which the rows lie.

    Each partition is sorted by ``by`` on its own and written once, so a
    value's rows follow each other in it. What is joined to the rows has one
    row per partition and value and is broadcast: a join by ``by`` would send
    all rows of a value to one task.
    """
    placed = (df.withColumn("__row", F.monotonically_increasing_id()).sortWithinPartitions(by, "__row").drop("__row")
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__pos", F.monotonically_increasing_id()))
    placed = materialize(placed, "row-index")
    runs = placed.groupBy("__pid", F.col(by).alias("__by")).agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first"))
    running = Window.partitionBy("__by").orderBy("__pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = runs.select(F.col("__pid").alias("__run"), "__by",
                         (F.sum("__n").over(running) - F.col("__n") - F.col("__first")).alias("__shift"))
    out = placed.join(F.broadcast(starts), (F.col("__pid") == F.col("__run")) & F.col(by).eqNullSafe(F.col("__by")))
    return out.select(*[col(c) for c in df.columns], (F.col("__pos") + F.col("__shift")).alias(name))


def batch_payloads(df: DataFrame, record_cols: list[str], envelope: str = "dataValues",
                   size: int = BATCH_SIZE, order: list | None = None, by: str | None = None) -> DataFrame:
    """Pack rows into JSON envelopes of at most ``size`` records.

    Rows are numbered densely (see ``with_row_index``) and cut into runs of
    ``size``, so there are exactly ceil(rows / size) batches and every row is
    in exactly one; no rows give no batches. A batch holds at most ``size``
    records, so building its JSON document in one task is bounded. Without
    ``order`` rows are numbered where they lie, with no sort, so many equal
    rows cannot pile up in one sort partition. Null fields are written as null.

    With ``by``, a column of few values, every batch holds rows of one value,
    which is returned too, and batches are numbered from 0 for each value. Rows
    stay where they lie here as well, so a frequent value is numbered by as
    many tasks as hold its rows.
    """
    indexed = _index_by(df, by, "__idx") if by else with_row_index(df, order, "__idx")
    keys = [by, "batch_id"] if by else ["batch_id"]
    rec = F.struct(*[F.col(c) for c in record_cols])
    grouped = (indexed.withColumn("batch_id", F.floor(F.col("__idx") / size).cast("long"))
               .groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("records"),
                    F.sort_array(F.collect_list(F.struct(F.col("__idx"), rec.alias("r")))).alias("__items")))
    payload = F.to_json(F.struct(F.transform("__items", lambda x: x["r"]).alias(envelope)),
                        {"ignoreNullFields": "false"})
    return grouped.select(*keys, "records", payload.alias("payload"))


def sample_payload(df: DataFrame, order: list, n: int = 10) -> DataFrame:
    """The first ``n`` records in a fixed order, for a validation-only run."""
    return df.orderBy(*order).limit(n)
