"""Sync jobs: the staged plan, its delivery, payload files and destination merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthsync.config import BATCH_SIZE, LEARNING, ImportOptions
from healthsync.jobs import DEFAULT_AS_OF, tables
from healthsync.jobs.learning import Inputs
from healthsync.operators import merge, payloads
from healthsync.operators.batching import batch_payloads as pack
from healthsync.plans import extract as x
from healthsync.plans import relay
from healthsync.plans import sync as s
from healthsync.session import materialize, run_folder, work_dir
from healthsync.sinks import delivery
from healthsync.sinks.files import read_payload, write_payload
from healthsync.sources import metadata as md

# Time stamped on records the plan creates, when later stages are planned against them.
CREATED_AT = f"{DEFAULT_AS_OF.isoformat()}T00:00:00.000"


def _inputs(spark: SparkSession, folder: str):
    t = tables(spark, folder)
    return x.extract_all(t), t["tracked_entities"], t["tracker_events"], t["hmis_metadata"]


def plan(spark: SparkSession, folder: str) -> s.SyncPlan:
    """The sync plan of the five stages over the tables of ``folder``."""
    snapshots, entities, events, meta = _inputs(spark, folder)
    return s.plan_sync(snapshots, entities, events, meta, CREATED_AT)


def _run(spark: SparkSession, folder: str, options: ImportOptions, send, run_dir: str) -> DataFrame:
    snapshots, entities, events, meta = _inputs(spark, folder)
    return s.run_sync(spark, snapshots, entities, events, meta, run_dir, send, options, CREATED_AT)


def sync_plan(spark: SparkSession, folder: str, options: ImportOptions | None = None, send=None,
              run_dir: str | None = None) -> DataFrame:
    """Run the whole sync and return every planned record of the five stages with its change type.

    The plan and its payloads are saved in ``run_dir``, then delivered stage by
    stage; by default to a validating destination that commits nothing.
    """
    run_dir = run_dir or run_folder(spark, "sync")
    _run(spark, folder, options or ImportOptions(mode="VALIDATE"), send or delivery.ValidatingDestination(), run_dir)
    return spark.read.parquet(f"{s.saved_plan(spark, run_dir)}/plan")


def import_receipts(spark: SparkSession, folder: str, options: ImportOptions | None = None, send=None,
                    run_dir: str | None = None) -> DataFrame:
    """Run the whole sync and return what the destination reported per stage and change type.

    By default every record is committed to a destination that accepts all and keeps none.
    """
    options = options or ImportOptions(mode="COMMIT", validation="FAIL_FAST")
    receipts = _run(spark, folder, options, send or delivery.AcceptingDestination(), run_dir or run_folder(spark, "sync"))
    return s.delivered_counts(receipts, options)


def sync_rerun_check(spark: SparkSession, folder: str) -> DataFrame:
    """What a second plan still sends after the first one was imported."""
    snapshots, entities, events, meta = _inputs(spark, folder)
    return s.rerun_check(snapshots, entities, events, meta, CREATED_AT)


def full_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """All four tracker payloads with no diff, reusing ids found by natural keys."""
    snapshots, entities, events, meta = _inputs(spark, folder)
    return s.full_payloads(snapshots, entities, events, meta)


def _grade_records(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Planned grade events (standalone, against the destination as it is) and their payload records."""
    i = Inputs(spark, folder)
    changes = i.grade_event_changes()
    return payloads.emitted(s.payload_records("grade_event", changes, s.destination_ids(i.meta))), changes


def write_payloads(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Save the grade-event payload in the folder ``payloads-<run_id>`` below the work folder and read it back.

    The folder must be new. Without a run id it gets a random one.
    """
    records, _ = _grade_records(spark, folder)
    run_dir = f"{work_dir(spark)}/payloads-{run_id}" if run_id else run_folder(spark, "payloads")
    body = records.drop("change_type")
    path = write_payload(body, run_dir, "grade_events")
    back = read_payload(spark, path, body.schema)
    return back.select("event", F.size(F.coalesce("dataValues", F.array())).cast("int").alias("values"))


def sample_payload(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """First records of the grade-event payload by event id, for a validation-only run."""
    _, grade_changes = _grade_records(spark, folder)
    emitted = grade_changes.where(F.col("change_type").isin("create", "update"))
    return emitted.orderBy("event").limit(n).select("event", "trackedEntity", "orgUnit", "course_id", "change_type")


def apply_entity_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Persons after merging the planned person changes; the merged table is written."""
    i = Inputs(spark, folder)
    merged = merge.apply_entity_changes(i.t["tracked_entities"], i.entity_changes(), md.uid_of(i.meta, "tracked_entity_type"),
                                        CREATED_AT)
    return materialize(merged, "merged-persons")


def apply_event_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Grade events after merging the planned grade-event changes; the merged table is written."""
    records, _ = _grade_records(spark, folder)
    t = tables(spark, folder, ["tracker_events", "hmis_metadata"])
    merged = merge.apply_event_changes(t["tracker_events"], records, md.uid_of(t["hmis_metadata"], "program", LEARNING),
                                       CREATED_AT)
    return materialize(merged, "merged-events")


def _relay_receipts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = tables(spark, folder, ["data_values", "hmis_metadata"])
    rows = relay.relay_values(t["data_values"], t["hmis_metadata"], None, None, as_of)
    batches = pack(rows, relay.RECORD_COLUMNS, "dataValues", BATCH_SIZE)
    sent = delivery.deliver_batches(batches, delivery.ValidatingDestination(), ImportOptions(mode="VALIDATE"), "relay")
    return delivery.write_receipts(sent, f"{run_folder(spark, 'relay')}/receipts")


def deliver_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Relay batches handed to a validating destination: one receipt per batch."""
    return _relay_receipts(spark, folder)


def import_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the relay run's receipts; the run fails on a report that is not OK."""
    summary = delivery.import_summary(_relay_receipts(spark, folder))
    delivery.check_import(summary)
    return summary
