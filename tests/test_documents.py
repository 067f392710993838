"""Paged API documents back to rows."""

import json

from healthsync.schemas import HEALTH
from healthsync.sources.documents import parse_documents, scan_pages
from healthsync.sources.tables import read_table


def test_scan_pages_returns_every_event(spark, small_dir):
    events = read_table(spark, small_dir, "tracker_events")
    docs = [json.loads(d) for d in events.orderBy("createdAt", "event").toJSON().collect()]
    size = 500
    pages = [docs[i:i + size] for i in range(0, len(docs), size)]

    def fetch(number, page_size):
        # pages alternate between the two envelopes the API uses
        key = "events" if number % 2 else "instances"
        return json.dumps({key: pages[number - 1], "pager": {"page": number, "pageSize": page_size}})

    got = scan_pages(spark, fetch, len(docs), size)
    assert got.columns == events.columns
    assert got.exceptAll(events).count() == 0 and events.exceptAll(got).count() == 0
    empty = scan_pages(spark, fetch, 0, size)
    assert empty.count() == 0 and empty.schema == events.schema


def test_parse_documents_of_another_kind(spark):
    # a made-up enrollment page
    page = json.dumps({"instances": [{"enrollment": "E1", "program": "P", "status": "ACTIVE"}]})
    rows = parse_documents(spark.createDataFrame([(page,)], "value string"), "enrollments",
                           HEALTH["tracked_entities"]["enrollments"].dataType.elementType).collect()
    assert [(r["enrollment"], r["orgUnit"]) for r in rows] == [("E1", None)]
