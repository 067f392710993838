"""Properties of the sync plan on the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

from healthsync.config import COURSE_ELEMENT_PREFIX, COURSE_EVENT_FIELDS, ENTITY_ATTRIBUTES, ImportOptions
from healthsync.jobs import persons
from healthsync.jobs import sync as sync_jobs
from healthsync.plans import extract as x
from healthsync.plans import sync as s
from healthsync.plans import users as u
from healthsync.session import materialize
from healthsync.sinks.delivery import (AcceptingDestination, FolderDestination, ImportFailed, ValidatingDestination,
                                       report)
from healthsync.sources import health
from healthsync.sources.metadata import element_uids
from healthsync.sources.tables import read_tables


def test_plan_keys_are_unique(spark, small_dir):
    rows = sync_jobs.sync_plan(spark, small_dir)
    assert rows.groupBy("kind", "record_id").count().where("count > 1").count() == 0
    assert rows.where(F.col("record_id").isNull()).count() == 0


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_rerun_only_resends_what_cannot_settle(spark, which):
    """A second plan after import still updates two kinds of person: one whose
    cleared attribute is a difference that is never sent, and one whose
    facility differs from the org unit it was registered at (an update keeps
    the registered org unit). Course events also come back where the
    destination has no element for one of their fields. Nothing else may."""
    small_dir = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rerun = sync_jobs.sync_rerun_check(spark, small_dir).collect()
    t = read_tables(spark, small_dir)
    fields = [field for field, _ in COURSE_EVENT_FIELDS]
    if len(element_uids(t["hmis_metadata"], COURSE_ELEMENT_PREFIX, fields)) < len(fields):
        assert any(r["kind"] == "course_event" for r in rerun)
        rerun = [r for r in rerun if r["kind"] != "course_event"]
    assert all(r["kind"] == "entity" and r["change_type"] == "update" for r in rerun)
    entities = health.scan_entities(t["tracked_entities"], t["hmis_metadata"])
    prepared = u.prepare_users(x.extract_users(t), entities, t["hmis_metadata"])
    cleared = ~F.col("p.org_unit").eqNullSafe(F.col("e.orgUnit"))
    for a in ENTITY_ATTRIBUTES:
        cleared = cleared | (F.col(f"p.{a}").isNull() & F.col(f"e.{a}").isNotNull())
    expected = (prepared.alias("p").join(entities.alias("e"), "trackedEntity")
                .where(cleared).select("trackedEntity").distinct())
    assert sorted(r["record_id"] for r in rerun) == sorted(r["trackedEntity"] for r in expected.collect())


def test_validate_mode_commits_nothing(spark, small_dir, tmp_path):
    t = read_tables(spark, small_dir)
    snapshots = x.extract_all(t)
    store = str(tmp_path / "store")
    receipts = s.run_sync(spark, snapshots, t["tracked_entities"], t["tracker_events"], t["hmis_metadata"],
                          str(tmp_path / "run"), FolderDestination(store), ImportOptions(mode="VALIDATE"),
                          "2026-06-30T00:00:00.000", size=500)
    assert receipts.count() > 0
    assert receipts.where("created > 0 or updated > 0").count() == 0
    assert not os.path.exists(store)


def test_commit_stores_every_emitted_record_once(spark, small_dir, tmp_path):
    t = read_tables(spark, small_dir)
    snapshots = x.extract_all(t)
    plan = s.plan_sync(snapshots, t["tracked_entities"], t["tracker_events"], t["hmis_metadata"],
                       "2026-06-30T00:00:00.000")
    emitted = s.plan_rows(plan).where(F.col("change_type").isin("create", "update")).count()
    receipts = s.run_sync(spark, snapshots, t["tracked_entities"], t["tracker_events"], t["hmis_metadata"],
                          str(tmp_path / "run"), FolderDestination(str(tmp_path / "store")),
                          ImportOptions(mode="COMMIT"), "2026-06-30T00:00:00.000", size=500)
    totals = receipts.agg(F.sum("created").alias("c"), F.sum("updated").alias("u")).first()
    assert totals["c"] + totals["u"] == emitted


def test_validating_destination_counts_records():
    payload = '{"dataValues": [{"value": "1"}, {"value": null}]}'
    assert ValidatingDestination()(payload, {})["stats"]["ignored"] == 2


def test_merging_a_plan_twice_changes_nothing_more(spark, small_dir):
    t = read_tables(spark, small_dir)
    entities, events, meta = t["tracked_entities"], t["tracker_events"], t["hmis_metadata"]
    plan = s.plan_sync(x.extract_all(t), entities, events, meta, "2026-06-30T00:00:00.000")
    once = [materialize(df) for df in s.apply_plan(plan, entities, events, meta, "2026-06-30T00:00:00.000")]
    twice = s.apply_plan(plan, once[0], once[1], meta, "2026-06-30T00:00:00.000")
    for first, again in zip(once[:2], twice[:2]):
        assert first.count() > 0
        as_text = [df.select(F.to_json(F.struct(*first.columns))) for df in (first, again)]
        assert as_text[0].exceptAll(as_text[1]).count() == 0 and as_text[1].exceptAll(as_text[0]).count() == 0


def test_merged_persons_hold_every_planned_one(spark, small_dir):
    first = sync_jobs.apply_entity_changes(spark, small_dir)
    planned = persons.entity_changes(spark, small_dir).where("change_type = 'create'").select("trackedEntity")
    assert planned.join(first, "trackedEntity", "left_anti").count() == 0


def test_receipts_count_every_record_of_many_batches(spark, small_dir, tmp_path):
    t = read_tables(spark, small_dir)
    run_dir, options = str(tmp_path / "run"), ImportOptions(mode="COMMIT")
    receipts = s.run_sync(spark, x.extract_all(t), t["tracked_entities"], t["tracker_events"], t["hmis_metadata"],
                          run_dir, AcceptingDestination(), options, "2026-06-30T00:00:00.000", size=20)
    planned = spark.read.parquet(f"{s.saved_plan(spark, run_dir)}/plan").where("change_type in ('create', 'update')")
    expected = {(r["kind"], r["change_type"]): r["count"] for r in planned.groupBy("kind", "change_type").count().collect()}
    found = s.delivered_counts(receipts, options).collect()
    assert {(r["kind"], r["change_type"]): r["created"] + r["updated"] for r in found} == expected
    assert max(expected.values()) > 20


def test_restart_sends_each_of_many_batches_once(spark, small_dir, tmp_path):
    def stopped(payload, options, change_type=None, stage="", batch_id=0):
        return report("ERROR" if stage == "grade_event" else "OK")

    t = read_tables(spark, small_dir)
    run = lambda send: s.run_sync(spark, x.extract_all(t), t["tracked_entities"], t["tracker_events"], t["hmis_metadata"],
                                  str(tmp_path / "run"), send, ImportOptions(mode="COMMIT"), "2026-06-30T00:00:00.000", size=20)
    with pytest.raises(ImportFailed):
        run(stopped)
    accepted = run(AcceptingDestination()).where("status = 'OK'").groupBy("stage", "change_type").agg(
        F.count("*").alias("receipts"), F.countDistinct("batch_id").alias("batches"), (F.max("batch_id") + 1).alias("numbers"))
    rows = accepted.collect()
    assert {r["stage"] for r in rows} >= {"entity", "grade_event", "course_event"}
    assert all(r["receipts"] == r["batches"] == r["numbers"] for r in rows)
