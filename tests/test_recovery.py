"""Restarts, damaged input and tables of several files, on small rows made up for the tests."""

import json

import pytest

from healthsync import schemas
from healthsync.config import ImportOptions
from healthsync.jobs import DEFAULT_AS_OF, tables
from healthsync.plans import sync as s
from healthsync.plans.extract import extract_all
from healthsync.sinks import delivery
from healthsync.sources.documents import parse_event_pages
from healthsync.streaming.relay import stream_relay


class Failing:
    """Refuses envelopes while a marker file is missing and logs every accepted one."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __call__(self, payload, options, change_type=None, stage="", batch_id=0):
        import os
        import uuid

        if batch_id == 1 and not os.path.exists(f"{self.folder}/open"):
            return delivery.report("ERROR")
        with open(f"{self.folder}/{uuid.uuid4().hex}.json", "w") as file:
            file.write(payload)
        return delivery.report("OK", created=1)


@pytest.fixture
def table_folders(spark, small_dir, tmp_path):
    """The small tables with the growing ones stored as folders of several files."""
    for name in ("mdl_grade_grades", "data_values", "tracker_events", "lms_catalog", "hmis_metadata"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_restarted_relay_sends_only_what_failed(spark, table_folders, tmp_path):
    (tmp_path / "sent").mkdir()
    send, meta = Failing(tmp_path / "sent"), tables(spark, table_folders, ["hmis_metadata"])["hmis_metadata"]
    run = lambda: stream_relay(spark, table_folders, meta, str(tmp_path / "run"), send, ImportOptions(mode="COMMIT"),
                               DEFAULT_AS_OF, size=2)
    with pytest.raises(Exception, match="import failed"):
        run()
    (tmp_path / "sent" / "open").touch()
    wanted = run().count()
    sent = [len(json.loads(p.read_text())["dataValues"]) for p in (tmp_path / "sent").glob("*.json")]
    assert sum(sent) == wanted > 2


def test_commit_after_validation_sends_everything(spark, small_dir, tmp_path):
    t = tables(spark, small_dir)
    (tmp_path / "sent").mkdir()
    (tmp_path / "sent" / "open").touch()
    # A run that was stopped while it saved its plan.
    (tmp_path / "run" / "attempt=0" / "payloads" / "option").mkdir(parents=True)
    run = lambda mode, send: s.run_sync(spark, extract_all(t), t["tracked_entities"], t["tracker_events"], t["hmis_metadata"],
                                        str(tmp_path / "run"), send, ImportOptions(mode=mode), "2026-06-30T00:00:00.000")
    batches = run("VALIDATE", delivery.ValidatingDestination()).count()
    run("COMMIT", Failing(tmp_path / "sent"))
    assert len(list((tmp_path / "sent").glob("*.json"))) == batches > 0


def test_a_sender_that_raises_type_error_is_called_once(spark, tmp_path):
    folder = str(tmp_path)

    def send(payload, options, change_type=None):
        import uuid

        open(f"{folder}/{uuid.uuid4().hex}", "w").close()
        raise TypeError("made up for the test")

    batches = spark.createDataFrame([(0, 1, "{}")], "batch_id int, records int, payload string")
    with pytest.raises(Exception, match="made up for the test"):
        delivery.deliver_batches(batches, send, ImportOptions(), "stage").collect()
    assert len(list(tmp_path.iterdir())) == 1


@pytest.mark.parametrize("page", ['{"events": [{"event": "a"}', '{"httpStatus": "Conflict"}', None])
def test_damaged_pages_fail(spark, page):
    """Pages cut off or replaced by an error document, made up for the test."""
    pages = spark.createDataFrame([('{"events": []}',), (page,)], "value string")
    with pytest.raises(Exception, match="page without a list of events"):
        parse_event_pages(pages).collect()
    assert parse_event_pages(pages.limit(1)).schema == schemas.HEALTH["tracker_events"]
