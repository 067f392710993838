"""The sync job: plan options, persons, enrollments, grade events and course
events that are new or changed, then deliver them stage by stage.

Later stages are planned against the destination overlaid with the changes
of earlier stages, so a new person's enrollment and events already use the
person's planned id, and nothing has to be reread from the destination in
between. The plan is saved before anything is sent; a stopped run restarts
from the saved plan and sends only batches without an OK receipt.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthsync.config import (COURSE_ELEMENT_PREFIX, COURSE_EVENT_FIELDS, COURSES, DEFAULT_COMBO_CODE,
                               ENTITY_ATTRIBUTES, GRADE_ELEMENT_PREFIX, GRADE_EVENT_FIELDS, LEARNING,
                               ImportOptions)
from healthsync.functions.uid import hash_uid
from healthsync.operators import changes, merge, payloads
from healthsync.operators.batching import batch_payloads
from healthsync.operators.dedupe import keep_greatest
from healthsync.operators.options import missing_options
from healthsync.plans import courses as c
from healthsync.plans import grades as g
from healthsync.plans import users as u
from healthsync.session import run_folder
from healthsync.sinks import delivery
from healthsync.sinks.files import complete_parts, new_version, write_payload
from healthsync.sources import health
from healthsync.sources import metadata as md

log = logging.getLogger(__name__)

# Stage order, payload envelope key and record id column of each kind.
STAGES = (
    (1, "option", "options", "id"),
    (2, "entity", "trackedEntities", "trackedEntity"),
    (3, "enrollment", "enrollments", "enrollment"),
    (4, "grade_event", "events", "event"),
    (5, "course_event", "events", "event"),
)


# Change types that each import strategy sends.
SENT_BY_STRATEGY = {"CREATE_AND_UPDATE": ("create", "update"), "CREATE": ("create",), "UPDATE": ("update",)}


@dataclass
class SyncPlan:
    """Planned records of every stage, each with its change type.

    ``persons`` is the persons table as it is once the planned persons and
    enrollments are imported.
    """

    options: DataFrame
    entities: DataFrame
    enrollments: DataFrame
    grade_events: DataFrame
    course_events: DataFrame
    records: dict
    persons: DataFrame


def destination_ids(meta: DataFrame) -> dict:
    """Ids of the programs, stages, attributes and elements that payloads name."""
    learning = md.uid_of(meta, "program", LEARNING)
    courses = md.uid_of(meta, "program", COURSES)
    stages = {r["parent"]: r["uid"] for r in md.rows_of(meta, "program_stage")}
    return {
        "learning": learning, "courses": courses,
        "learning_stage": stages.get(learning), "courses_stage": stages.get(courses),
        "entity_type": md.uid_of(meta, "tracked_entity_type"),
        "attributes": md.attribute_uids(meta, ENTITY_ATTRIBUTES),
        "grade_elements": md.element_uids(meta, GRADE_ELEMENT_PREFIX, [f for f, _ in GRADE_EVENT_FIELDS]),
        "course_elements": md.element_uids(meta, COURSE_ELEMENT_PREFIX, [f for f, _ in COURSE_EVENT_FIELDS]),
        "default_combo": md.codes(meta, "category_option_combo").get(DEFAULT_COMBO_CODE),
    }


def payload_records(kind: str, changes_: DataFrame, ids: dict) -> DataFrame:
    """Payload records of one kind of planned change, with their change type."""
    if kind == "option":
        return payloads.option_records(changes_)
    if kind == "entity":
        return payloads.entity_records(changes_, ids["entity_type"])
    if kind == "enrollment":
        return payloads.enrollment_records(changes_, ids["learning"], ids["entity_type"])
    if kind == "grade_event":
        return payloads.grade_event_records(changes_, ids["learning"], ids["learning_stage"], ids["grade_elements"])
    return payloads.course_event_records(changes_, ids["courses"], ids["courses_stage"], ids["course_elements"])


def save_changes(planned: DataFrame, kind: str, meta: DataFrame, run_dir: str | None = None) -> DataFrame:
    """Write planned changes once, and those to send as JSON Lines; return the changes read back.

    Both go to ``run_dir``, by default a new folder below the work folder:
    ``<kind>-changes`` and the payload ``<kind>``.
    """
    spark = planned.sparkSession
    run_dir = run_dir or run_folder(spark, "changes")
    planned.write.mode("errorifexists").parquet(f"{run_dir}/{kind}-changes")
    saved = spark.read.schema(planned.schema).parquet(f"{run_dir}/{kind}-changes")
    records = payloads.emitted(payload_records(kind, saved, destination_ids(meta)))
    write_payload(records.drop("change_type"), run_dir, kind)
    return saved


def plan_sync(snapshots: dict, entities_raw: DataFrame, events_raw: DataFrame, meta: DataFrame,
              created_at: str, materialize: bool = True) -> SyncPlan:
    """Plan the five stages from the six snapshots and the destination tables.

    ``created_at`` stamps persons created by the plan when later stages are
    planned against them; it never reaches a payload. With ``materialize``
    the person-level results that several stages share (flat persons,
    prepared users, the person and enrollment plans, and the persons as they
    will be) are written once to the shared work folder: each is computed
    once, later stages start from short plans, and a lost executor does not
    recompute earlier stages.
    """
    keep = (lambda df: _materialize(df.sparkSession, df)) if materialize else (lambda df: df)
    ids = destination_ids(meta)
    options = missing_options(snapshots["courses"], meta)
    entities = keep(health.scan_entities(entities_raw, meta))
    prepared = keep(u.prepare_users(snapshots["users"], entities, meta))
    ent = keep(changes.entity_changes(prepared, entities, ids["attributes"]))
    planned_users = changes.with_planned_ids(prepared)
    learning_enr = health.scan_enrollments(entities_raw, meta, LEARNING)
    enr = keep(changes.enrollment_changes(planned_users, learning_enr, ids["learning"]))

    overlaid = keep(merge.overlay_entities(entities_raw, ent, enr, ids["entity_type"], ids["learning"], created_at))
    entities_after = health.scan_entities(overlaid, meta)
    enr_after = health.scan_enrollments(overlaid, meta, LEARNING)
    learning_events = g.learning_events(events_raw, meta)
    grades = g.prepare_grades(snapshots["grades"], snapshots["courses"], entities_after, enr_after,
                              learning_events, meta)
    grade_ch = g.grade_event_changes_full(grades, learning_events)
    course_events = c.course_events(events_raw, meta)
    progress = c.course_progress_full(snapshots["enrollments"], planned_users, snapshots["certificates"],
                                      snapshots["courses"], snapshots["completions"], course_events, meta)
    course_ch = c.course_event_changes_full(progress, course_events)

    planned = {"option": options, "entity": ent, "enrollment": enr, "grade_event": grade_ch, "course_event": course_ch}
    records = {kind: payload_records(kind, rows, ids) for kind, rows in planned.items()}
    return SyncPlan(options, ent, enr, grade_ch, course_ch, records, overlaid)


def plan_rows(plan: SyncPlan) -> DataFrame:
    """One row per planned record: stage, kind, record_id, change_type.

    Persons with several learning enrollments are rejected, not planned, and
    do not appear here (see ``rejected_enrollments``).
    """
    parts = []
    for stage, kind, _, id_col in STAGES:
        rows = plan.records[kind]
        if kind == "enrollment":
            rows = rows.where(F.col("change_type") != "rejected")
        parts.append(rows.select(F.lit(stage).alias("stage"), F.lit(kind).alias("kind"),
                                 F.col(id_col).alias("record_id"), "change_type"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejected_enrollments(plan: SyncPlan) -> DataFrame:
    """Users whose person holds several learning enrollments, left out of the plan."""
    return plan.enrollments.where(F.col("change_type") == "rejected").select("user_id", "trackedEntity")


def apply_plan(plan: SyncPlan, entities_raw: DataFrame, events_raw: DataFrame, meta: DataFrame,
               created_at: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The destination tables as they are once every planned change is imported."""
    ids = destination_ids(meta)
    persons = merge.overlay_entities(entities_raw, plan.entities, plan.enrollments, ids["entity_type"],
                                     ids["learning"], created_at)
    return persons, apply_events(plan, events_raw, meta, created_at), merge.overlay_options(meta, plan.options)


def apply_events(plan: SyncPlan, events_raw: DataFrame, meta: DataFrame, created_at: str) -> DataFrame:
    """The events table as it is once every planned event is imported."""
    records = plan.records["grade_event"].unionByName(plan.records["course_event"], allowMissingColumns=True)
    return merge.overlay_events(events_raw, records, destination_ids(meta)["default_combo"], created_at)


def rerun_check(snapshots: dict, entities_raw: DataFrame, events_raw: DataFrame, meta: DataFrame,
                created_at: str) -> DataFrame:
    """Plan, apply the plan to the destination, and plan again.

    Returns what the second plan would still send (kind, record_id,
    change_type). Only persons whose cleared attribute is a difference that
    cannot be sent are expected; anything else points at a diff that never
    settles. The merged events are written once, with the programs and columns
    that planning reads; the merged persons were written by the first plan.
    """
    first = plan_sync(snapshots, entities_raw, events_raw, meta, created_at)
    work = entities_raw.sparkSession
    ids = destination_ids(meta)
    planned = events_raw.where(F.col("program").isin(ids["learning"], ids["courses"]))
    events = _materialize(work, apply_events(first, planned, meta, created_at).select(*health.EVENT_COLUMNS))
    meta_after = _materialize(work, merge.overlay_options(meta, first.options))
    second = plan_sync(snapshots, first.persons, events, meta_after, created_at)
    rows = plan_rows(second)
    return rows.where(F.col("change_type").isin("create", "update")).select("kind", "record_id", "change_type")


def _materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Cut a long lineage by writing the frame once to the shared work folder."""
    from healthsync.session import materialize

    return materialize(df, "sync-stage", compression="zstd")


def save_plan(spark: SparkSession, plan: SyncPlan, run_dir: str, size: int) -> None:
    """Write every stage's emitted payload as JSON Lines and its batches as Parquet.

    Each attempt has a folder of its own below the run folder; the plan rows
    are written last and mark it complete. So a run that was stopped while it
    saved its plan can start again. Every stage is evaluated once.
    """
    attempt = f"{run_dir}/attempt={new_version()}"
    saved = {}
    for stage, kind, envelope, id_col in STAGES:
        plan.records[kind].write.mode("errorifexists").parquet(f"{attempt}/records/{kind}")
        saved[kind] = spark.read.schema(plan.records[kind].schema).parquet(f"{attempt}/records/{kind}")
        records = payloads.emitted(saved[kind])
        write_payload(records, f"{attempt}/payloads", kind)
        body = [c for c in records.columns if c != "change_type"]
        batches = batch_payloads(records, body, envelope, size, by="change_type")
        batches.write.mode("errorifexists").parquet(f"{attempt}/batches/{kind}")
    rejected = saved["enrollment"].where(F.col("change_type") == "rejected").count()
    log.info("%d persons have several learning enrollments and are left out", rejected)
    plan_rows(replace(plan, records=saved)).write.mode("errorifexists").parquet(f"{attempt}/plan")


def saved_plan(spark: SparkSession, run_dir: str) -> str | None:
    """Folder of the run's first complete saved plan, or None."""
    found = complete_parts(spark, run_dir, "attempt=", "plan/_SUCCESS")
    return found[0] if found else None


def deliver_plan(spark: SparkSession, run_dir: str, send, options: ImportOptions) -> DataFrame:
    """Send the saved plan stage by stage; return every receipt of the run.

    The strategy decides whether creates, updates or both are sent. Batches
    that already have an OK receipt for the same mode and strategy are
    skipped, so a restarted run sends only what is left. A stage whose
    receipts are not all OK stops the run before the next stage.
    """
    receipts_dir = f"{run_dir}/receipts"
    plan_dir = saved_plan(spark, run_dir)
    for stage, kind, _, _ in STAGES:
        batches = spark.read.parquet(f"{plan_dir}/batches/{kind}").where(
            F.col("change_type").isin(*SENT_BY_STRATEGY[options.strategy]))
        done = delivery.read_receipts(spark, receipts_dir)
        if done is not None:
            ok = delivery.accepted(done, options).where(F.col("stage") == kind).select(
                "change_type", "batch_id").distinct()
            batches = batches.join(ok, ["change_type", "batch_id"], "left_anti")
        sent = delivery.write_receipts(delivery.deliver_batches(batches, send, options, kind), receipts_dir)
        delivery.check_import(delivery.import_summary(sent))
        log.info("stage %d (%s) delivered", stage, kind)
    return delivery.read_receipts(spark, receipts_dir)


def run_sync(spark: SparkSession, snapshots: dict, entities_raw: DataFrame, events_raw: DataFrame,
             meta: DataFrame, run_dir: str, send, options: ImportOptions, created_at: str,
             size: int = 5000) -> DataFrame:
    """Plan (unless this run folder already holds a plan) and deliver it."""
    if saved_plan(spark, run_dir) is None:
        save_plan(spark, plan_sync(snapshots, entities_raw, events_raw, meta, created_at), run_dir, size)
    return deliver_plan(spark, run_dir, send, options)


def delivered_counts(receipts: DataFrame, options: ImportOptions) -> DataFrame:
    """What the destination reported per stage and change type under these options.

    A batch that was sent several times counts once, by its OK receipt if it
    has one. Receipts of another mode or strategy don't count.
    """
    counters = ["created", "updated", "ignored", "deleted"]
    per_batch = (receipts.where((F.col("mode") == options.mode) & (F.col("strategy") == options.strategy))
                 .groupBy(F.col("stage").alias("kind"), "change_type", "batch_id")
                 .agg(F.max(F.struct(F.coalesce(F.col("status") == "OK", F.lit(False)).alias("ok"), *counters)).alias("r")))
    stage = F.coalesce(*[F.when(F.col("kind") == kind, F.lit(number)) for number, kind, _, _ in STAGES])
    return per_batch.groupBy(stage.alias("stage"), "kind", "change_type").agg(
        F.when(F.bool_and("r.ok"), "OK").otherwise("ERROR").alias("status"),
        *[F.sum(f"r.{name}").cast("long").alias(name) for name in counters])


def full_payloads(snapshots: dict, entities_raw: DataFrame, events_raw: DataFrame, meta: DataFrame) -> DataFrame:
    """All four payloads with no diff, reusing destination ids found by natural keys.

    Persons match on user id; enrollments on person and org unit; grade
    events on person, course and stage; course events on org unit, course and
    user. Returns (kind, record_id, payload JSON) per record.
    """
    ids = destination_ids(meta)
    entities = health.scan_entities(entities_raw, meta)
    prepared = u.prepare_users(snapshots["users"], entities, meta)
    ent = changes.entity_changes(prepared, entities, ids["attributes"])
    planned = changes.with_planned_ids(prepared)
    enr_all = health.scan_enrollments(entities_raw, meta, LEARNING)
    existing_enr = keep_greatest(enr_all.select("trackedEntity", "orgUnit", "enrollment"),
                                 ["trackedEntity", "orgUnit"], ["enrollment"])
    enr = (planned.join(existing_enr.withColumnRenamed("orgUnit", "org_unit"), ["trackedEntity", "org_unit"], "left")
           .select("user_id", "trackedEntity",
                   F.coalesce("enrollment", hash_uid("enrollment", "trackedEntity", F.lit(ids["learning"])))
                   .alias("enrollment"),
                   F.col("org_unit").alias("orgUnit"), F.lit("ACTIVE").alias("status"),
                   F.col("time_created").alias("enrolledAt"), F.lit("create").alias("change_type")))
    learning_events = g.learning_events(events_raw, meta)
    grades = g.prepare_grades_unmatched(snapshots["grades"], snapshots["courses"], entities,
                                        enr_all, meta)
    by_key = learning_events.select("trackedEntity", "course_id", "course_stage", "event")
    grade_rows = grades.join(by_key, ["trackedEntity", "course_id", "course_stage"], "left")
    grade_ch = g.grade_event_changes_full(grade_rows, learning_events)
    course_events = c.course_events(events_raw, meta)
    progress = c.course_progress_full(snapshots["enrollments"], planned, snapshots["certificates"],
                                      snapshots["courses"], snapshots["completions"], course_events, meta)
    course_ch = c.course_event_changes_full(progress, course_events)
    planned = {"entity": ent, "enrollment": enr, "grade_event": grade_ch, "course_event": course_ch}
    parts = []
    for _, kind, _, id_col in STAGES[1:]:
        records = payload_records(kind, planned[kind], ids)
        body = [col for col in records.columns if col != "change_type"]
        parts.append(records.select(F.lit(kind).alias("kind"), F.col(id_col).alias("record_id"),
                                    F.to_json(F.struct(*body)).alias("payload")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
