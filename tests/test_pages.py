"""Downloads from a server made up for the tests, which fails, grows and repeats events."""

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from healthsync.sources import pages


class Server:
    """Lists numbered events. Requests leave marks in a folder, as the tasks that make them share nothing else."""

    def __init__(self, folder, events, late=0, failures=0):
        self.folder, self.events, self.late, self.failures = str(folder), events, late, failures

    def __call__(self, page, size):
        before = sum(name.startswith(f"{page}-") for name in os.listdir(self.folder))
        open(f"{self.folder}/{page}-{uuid.uuid4().hex}", "w").close()
        if page % 2 == 0 and before < self.failures:
            raise ConnectionError("made up for the test")
        shown = self.events if any(name.startswith("2-") for name in os.listdir(self.folder)) else self.events[:len(self.events) - self.late]
        rows = [{"event": e, "updatedAt": u, "dataValues": [{"dataElement": "d", "value": u}]} for e, u in shown[(page - 1) * size:page * size]]
        return json.dumps({"events": rows, "pager": {"total": len(shown)}} if page % 2 else {"instances": rows, "totalInstances": len(shown)})


EVENTS = [(f"e{i}", "2026-01-01") for i in range(23)] + [("e3", "2026-02-02"), ("e5", "2025-01-01")]


@pytest.mark.parametrize("size", [3, 10, 100])
@pytest.mark.parametrize("failures", [0, 3])
def test_every_event_once_as_updated_last(spark, tmp_path, size, failures):
    rows = pages.download_events(spark, Server(tmp_path, EVENTS, late=9 if size < 100 else 0, failures=failures), size, wait=0).collect()
    assert {r["event"]: r["updatedAt"] for r in rows} == dict(EVENTS[:23]) | {"e3": "2026-02-02"}
    assert len(rows) == 23


def test_no_events_and_unread_pages(spark, tmp_path):
    assert pages.download_events(spark, Server(tmp_path, []), 10, wait=0).count() == 0
    with pytest.raises(Exception, match="page 2 failed 4 times"):
        pages.download_events(spark, Server(tmp_path, EVENTS, failures=99), 10, wait=0)


def test_a_stream_reads_what_was_added(spark, tmp_path):
    (tmp_path / "asked").mkdir()

    def run(events):
        stream = pages.stream_event_pages(spark, Server(tmp_path / "asked", events), 5, wait=0).select("event")
        query = (stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/checkpoint")
                 .option("path", f"{tmp_path}/out").trigger(availableNow=True).start())
        query.awaitTermination()
        return {r["event"]: r["n"] for r in spark.read.parquet(f"{tmp_path}/out").groupBy("event").agg(F.count("*").alias("n")).collect()}

    assert run(EVENTS[:7]) == {f"e{i}": 1 for i in range(7)}
    assert run(EVENTS[:12]) == {f"e{i}": 2 if i in (5, 6) else 1 for i in range(12)}  # the second page filled up
