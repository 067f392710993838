"""What jobs send and write, on the smallest tables and on small rows made up for the tests."""

import functools
import json
import os

import pytest
from pyspark.sql import functions as F

from healthsync import schemas
from healthsync.config import ImportOptions
from healthsync.jobs import learning, persons, reporting, sync
from healthsync.operators.merge import apply_event_changes
from healthsync.plans import relay
from healthsync.session import work_dir
from healthsync.sinks.delivery import ImportFailed, report


def test_change_jobs_save_what_they_would_send(spark, small_dir):
    jobs = {"entity": persons.entity_changes, "enrollment": persons.enrollment_changes,
            "grade_event": learning.grade_event_changes, "course_event": learning.course_event_changes}
    for kind, job in jobs.items():
        changes = job(spark, small_dir)
        folder = os.path.dirname(changes.inputFiles()[0].removeprefix("file:").rpartition("/")[0])
        saved = spark.read.text(f"{folder}/{kind}").count()
        assert saved == changes.where("change_type in ('create', 'update')").count() > 0


def test_payload_folder_has_the_runs_name(spark, small_dir):
    rows = sync.write_payloads(spark, small_dir, run_id="made-up-run")
    assert rows.count() == spark.read.text(f"{work_dir(spark)}/payloads-made-up-run/grade_events").count() > 0


def test_receipts_add_up_to_the_plan(spark, small_dir, tmp_path):
    run = str(tmp_path / "run")
    planned = sync.sync_plan(spark, small_dir, run_dir=run).where("change_type <> 'unchanged'")
    wanted = {(r["stage"], r["change_type"]): r["count"] for r in planned.groupBy("stage", "change_type").count().collect()}
    # The same folder was validated before, which must not count.
    got = sync.import_receipts(spark, small_dir, run_dir=run).collect()
    assert {(r["stage"], r["change_type"]): r[{"create": "created", "update": "updated"}[r["change_type"]]] for r in got} == wanted
    assert all(r["status"] == "OK" and r["ignored"] == r["deleted"] == 0 for r in got)
    only_new = sync.import_receipts(spark, small_dir, ImportOptions(strategy="CREATE"), run_dir=run).collect()
    assert {(r["stage"], r["change_type"]) for r in only_new} == {key for key in wanted if key[1] == "create"}


class RefusesOneSource:
    """Refuses the envelopes of one source until a marker file is there, and logs the others."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __call__(self, payload, options, change_type=None, stage="", batch_id=0):
        import uuid

        if stage == "relay-b" and not os.path.exists(f"{self.folder}/open"):
            return report("ERROR")
        with open(f"{self.folder}/{stage}-{batch_id}-{uuid.uuid4().hex}.json", "w") as file:
            file.write(payload)
        return report("OK", created=1)


def test_only_the_refused_source_is_sent_again(spark, tmp_path):
    rows = spark.range(25).select(
        F.when(F.col("id") < 17, "a").otherwise("b").alias("source"), F.lit("e").alias("dataElement"), F.lit("202601").alias("period"),
        F.lit("o").alias("orgUnit"), F.lit("c").alias("categoryOptionCombo"), F.lit(None).cast("string").alias("value"))
    (tmp_path / "sent").mkdir()
    send, run = RefusesOneSource(tmp_path / "sent"), str(tmp_path / "run")
    with pytest.raises(ImportFailed):
        relay.relay_by_source(rows, send, ImportOptions(), run, size=5)
    assert len(list((tmp_path / "sent").glob("relay-a-*.json"))) == 4
    (tmp_path / "sent" / "open").touch()
    envelopes = relay.relay_by_source(rows, send, ImportOptions(), run, size=5).orderBy("source", "batch_id").collect()
    assert [(r["source"], r["batch_id"], r["records"]) for r in envelopes] == [
        ("a", 0, 5), ("a", 1, 5), ("a", 2, 5), ("a", 3, 2), ("b", 0, 5), ("b", 1, 3)]
    assert all(len(json.loads(r["payload"])["dataValues"]) == r["records"] for r in envelopes)
    assert len(list((tmp_path / "sent").glob("relay-*.json"))) == 6


def test_event_merge(spark):
    """An event updated, one created and one untouched."""
    columns = schemas.HEALTH["tracker_events"]
    pair = lambda element, value: {"dataElement": element, "value": value}
    old = [{"event": e, "program": "P", "orgUnit": "o", "trackedEntity": "t", "deleted": False,
            "dataValues": [pair("x", "1"), pair("y", "2")]} for e in ("kept", "changed")]
    events = spark.createDataFrame([[row.get(name) for name in columns.names] for row in old], columns)
    records = spark.createDataFrame(
        [("P", "changed", "S", "o", "t", "n", "2026-01-01T00:00:00.000", [("y", "3")], "update"),
         ("P", "new", "S", "o", "t", "n", "2026-01-01T00:00:00.000", [("x", "4")], "create")],
        "program string, event string, programStage string, orgUnit string, trackedEntity string, enrollment string, "
        "occurredAt string, dataValues array<struct<dataElement string, value string>>, change_type string")
    merged = {r["event"]: r["values"] for r in apply_event_changes(events, records, "P", "2026-01-02T00:00:00.000").collect()}
    assert merged == {"kept": {"x": "1", "y": "2"}, "changed": {"x": "1", "y": "3"}, "new": {"x": "4"}}


def test_full_payloads_hold_each_record_as_json(spark, small_dir):
    rows = sync.full_payloads(spark, small_dir).collect()
    id_of = {"entity": "trackedEntity", "enrollment": "enrollment", "grade_event": "event", "course_event": "event"}
    assert {r["kind"] for r in rows} == set(id_of)
    assert all(json.loads(r["payload"])[id_of[r["kind"]]] == r["record_id"] for r in rows)
    prepared = persons.prepare_users(spark, small_dir).count()
    assert sum(r["kind"] == "entity" for r in rows) == prepared


def test_written_tables_hold_the_returned_rows(spark, small_dir, tmp_path):
    def plain(folder):
        return {t.name: spark.read.parquet(str(t)) for t in folder.iterdir() if not t.name.startswith(("_", "."))}

    for job, name, sets in ((reporting.dataset_tables, "dataset", None), (reporting.option_tables, "option_set", "option_set")):
        for _ in range(2):  # the second run replaces the tables of the first
            rows = job(spark, small_dir, output_dir=str(tmp_path / name))
            written = plain(tmp_path / name)
            assert len(written) == rows.select(name).distinct().count() > 1
            both = functools.reduce(lambda a, b: a.unionByName(b), written.values())
            assert both.select(rows.columns).exceptAll(rows).count() == 0 and both.count() == rows.count()
            for table in written.values():
                assert sorted(r["id"] for r in table.select("id").collect()) == list(range(table.count()))
    programs = reporting.program_tables(spark, small_dir, output_dir=str(tmp_path / "programs")).collect()
    for row in programs:
        table = plain(tmp_path / "programs")[row["table_name"]]
        assert (table.count(), len(table.columns) - 1) == (row["rows"], row["columns"])
        assert sorted(r["id"] for r in table.select("id").collect()) == list(range(row["rows"]))


def test_refresh_lists_each_table(spark, odd_dir, tmp_path):
    rows = reporting.refresh_reporting(spark, odd_dir, output_dir=str(tmp_path)).collect()
    folders = {"option_set": "option_sets", "program": "programs", "dataset": "datasets"}
    for kind, folder in folders.items():
        counts = sorted(r["rows"] for r in rows if r["kind"] == kind)
        tables = [t for t in (tmp_path / folder).iterdir() if not t.name.startswith(("_", "."))]
        assert sorted(spark.read.parquet(str(t)).count() for t in tables) == counts
