"""The relay run continuously over aggregate values as they arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthsync import schemas
from healthsync.config import BATCH_SIZE, ImportOptions
from healthsync.operators.batching import batch_payloads
from healthsync.plans import relay
from healthsync.sinks import delivery
from healthsync.sinks.files import complete_parts, exists
from healthsync.streaming import read_table_stream, run_available


def relay_stream(values: DataFrame, meta: DataFrame, codes, start_date, as_of) -> DataFrame:
    """Relay selection over a stream: filters and joins to static metadata only."""
    return relay.relay_values(values, meta, codes, start_date, as_of)


def stream_relay(spark: SparkSession, source_folder: str, meta: DataFrame, run_dir: str, send,
                 options: ImportOptions, as_of, start_date=None, codes=None, max_files: int | None = None,
                 glob: str | None = None, size: int = BATCH_SIZE) -> DataFrame:
    """Deliver selected values batch by batch and keep what was delivered.

    Each micro-batch is written under its epoch and a fresh attempt id and
    packed once into envelopes of at most ``size`` values. Receipts name the
    epoch and attempt. A replayed epoch takes up its saved envelopes and sends
    only those without an OK receipt, so a restart after a failure neither
    loses nor resends an accepted value. Nothing is ever overwritten.
    """
    codes = codes or relay.all_sources(meta)
    values = read_table_stream(spark, source_folder, "data_values", schemas.HEALTH["data_values"], max_files, glob)
    selected = relay_stream(values, meta, codes, start_date, as_of)
    delivered_dir, receipts_dir = f"{run_dir}/delivered", f"{run_dir}/receipts"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        prefix = f"relay-{epoch_id:010d}-"
        epoch_dir = f"{run_dir}/envelopes/epoch={epoch_id}"
        packed = complete_parts(spark, epoch_dir, "attempt=")
        if not packed:
            attempt = uuid.uuid4().hex[:12]
            path = f"{delivered_dir}/epoch={epoch_id}/attempt={attempt}"
            batch.write.mode("errorifexists").parquet(path)
            packed = [f"{epoch_dir}/attempt={attempt}"]
            batch_payloads(spark.read.parquet(path), relay.RECORD_COLUMNS, "dataValues", size).write.mode(
                "errorifexists").parquet(packed[0])
        stage = prefix + packed[0].rpartition("=")[2]
        batches = spark.read.parquet(packed[0])
        done = delivery.read_receipts(spark, receipts_dir)
        if done is not None:
            ok = delivery.accepted(done, options).where(F.col("stage") == stage).select("batch_id").distinct()
            batches = batches.join(ok, "batch_id", "left_anti")
        sent = delivery.write_receipts(delivery.deliver_batches(batches, send, options, stage), receipts_dir)
        delivery.check_import(delivery.import_summary(sent))

    run_available(selected.writeStream.foreachBatch(handle), f"{run_dir}/checkpoint")
    return delivered_rows(spark, delivered_dir, receipts_dir)


def delivered_rows(spark: SparkSession, delivered_dir: str, receipts_dir: str) -> DataFrame:
    """Rows of every attempt whose envelopes all have an OK receipt."""
    empty = spark.createDataFrame([], "source string, " + ", ".join(f"{c} string" for c in relay.RECORD_COLUMNS))
    receipts = delivery.read_receipts(spark, receipts_dir)
    if receipts is None or not exists(spark, delivered_dir):
        return empty
    ok = (receipts.groupBy("stage", "batch_id").agg(F.bool_or(F.col("status") == "OK").alias("ok"))
          .groupBy("stage").agg(F.bool_and("ok").alias("ok")).where("ok")
          .select(F.substring_index("stage", "-", -1).alias("attempt")))
    rows = spark.read.parquet(delivered_dir)
    return rows.join(F.broadcast(ok), "attempt", "left_semi").select("source", *relay.RECORD_COLUMNS)
