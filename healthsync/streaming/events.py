"""A program's reporting table kept current from events read as a stream."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthsync import schemas
from healthsync.config import EVENTS_FROM
from healthsync.functions.periods import _date
from healthsync.functions.times import parse_ts
from healthsync.operators.dedupe import keep_greatest
from healthsync.plans.bi import flatten_events
from healthsync.sinks.files import exists
from healthsync.sources import metadata as md
from healthsync.sources.health import not_deleted
from healthsync.streaming import read_table_stream, run_available

STORED = ["event", "program", "orgUnit", "orgUnitName", "occurredAt", "updatedAt", "createdAt", "dataValues"]


def stream_program_table(spark: SparkSession, source_folder: str, meta: DataFrame, program_code: str, as_of,
                         store: str, checkpoint: str, start=EVENTS_FROM, max_files: int | None = None,
                         glob: str | None = None) -> DataFrame:
    """Upsert a program's events by event id, then build its wide table.

    Events are kept in their long form, one folder per micro-batch attempt,
    so a late event is simply another row and nothing is dropped; a replayed
    batch writes a new attempt holding the same rows, which the per-event
    choice below collapses. The table keeps, per event id, the row last
    updated (later batches winning ties) and is widened with the same rule as
    the batch job, so both have the same element columns.
    """
    program = md.uid_of(meta, "program", program_code)
    events = read_table_stream(spark, source_folder, "tracker_events", schemas.HEALTH["tracker_events"],
                               max_files, glob)
    occurred = F.to_date(parse_ts("occurredAt"))
    wanted = events.where((F.col("program") == program) & not_deleted()
                          & (occurred >= F.lit(_date(start))) & (occurred <= F.lit(_date(as_of))))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        batch.select(*STORED).write.mode("errorifexists").parquet(f"{store}/epoch={epoch_id}/attempt={attempt}")

    run_available(wanted.writeStream.foreachBatch(upsert), checkpoint)
    return program_table(spark, store, meta)


def program_table(spark: SparkSession, store: str, meta: DataFrame) -> DataFrame:
    """The current wide table of the stored events: one row per event id."""
    if exists(spark, store):
        stored = spark.read.parquet(store).drop("attempt")
    else:
        stored = spark.createDataFrame([], schemas.HEALTH["tracker_events"]).select(*STORED) \
            .withColumn("epoch", F.lit(0).cast("long"))
    latest = keep_greatest(stored, ["event"], ["updatedAt", "epoch"])
    return flatten_events(latest, meta)
