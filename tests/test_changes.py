"""What counts as a difference, and what is counted on the way, on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from healthsync import schemas
from healthsync.operators import merge
from healthsync.operators.changes import entity_changes
from healthsync.plans import grades as g

PERSON = "trackedEntity string, org_unit string, user_id long, first_name string, last_name string, gender string, position string, phase string, is_sister string"


def test_an_attribute_that_the_destination_lacks_is_a_difference(spark):
    prepared = spark.createDataFrame([("t1", "o", 1, "Ada", "L", None, None, "P1", "NO"), ("t2", "o", 2, "Bo", "M", None, None, None, "NO")], PERSON)
    person = prepared.withColumn("phase", F.lit(None).cast("string")).withColumnRenamed("org_unit", "orgUnit")
    defined = {name: f"uid_{name}" for name in ("first_name", "last_name", "user_id", "is_sister")}  # no element for the phase
    rows = {r["trackedEntity"]: r for r in entity_changes(prepared, person, defined).collect()}
    assert {key: row["change_type"] for key, row in rows.items()} == {"t1": "update", "t2": "unchanged"}
    assert [a["attribute"] for a in rows["t1"]["attributes"]] == ["uid_first_name", "uid_last_name", "uid_user_id", "uid_is_sister"]


def test_a_grade_field_that_the_destination_lacks_is_a_difference(spark):
    fields = "trackedEntity string, orgUnit string, course_id long, course_stage string, module long, score double, category string"
    prepared = spark.createDataFrame([("t", "o", 5, "PRE_TEST", 7, 80.0, "MEDICAL", "n", "Pre test", "2026-01-01", 1, "e")],
                                     fields + ", enrollment string, item_name string, time_modified string, user_id long, event string")
    event = spark.createDataFrame([("t", "o", 5, "PRE_TEST", None, 80.0, "MEDICAL", "e")], fields + ", event string")
    assert [r["change_type"] for r in g.grade_event_changes(prepared, event).collect()] == ["update"]


def test_links_are_counted_while_grades_are_written(spark):
    """One user without a person, one without an enrollment, one with two persons, one outside the program."""
    time = dt.datetime(2026, 1, 1)
    grades = spark.createDataFrame([(u, 1, 50.0, "Pre test", time) for u in (1, 1, 2, 3, 4)],
                                   "user_id long, course_id long, score double, item_name string, time_modified timestamp")
    courses = spark.createDataFrame([], "course_id long, course_name string, category_id long, category_name string, category string")
    entities = spark.createDataFrame([(2, "b"), (3, "c1"), (3, "c2"), (4, "d")], "user_id long, trackedEntity string")
    enrollments = spark.createDataFrame([("c1", "n1", "in"), ("c2", "n2", "in"), ("c2", "n3", "in"), ("d", "n4", "out")],
                                        "trackedEntity string, enrollment string, orgUnit string")
    events = spark.createDataFrame([("c1", "in", 1, "PRE_TEST", "e1"), ("c1", "in", 1, "PRE_TEST", "e2")],
                                   "trackedEntity string, orgUnit string, course_id long, course_stage string, event string")
    empty = {name: None for name in schemas.HEALTH["hmis_metadata"].names}
    meta = spark.createDataFrame([tuple((empty | {"uid": "p", "kind": "program", "code": "LEARNING", "org_units": ["in", "in"]}).values())],
                                 schemas.HEALTH["hmis_metadata"])
    counts = g.LinkCounts()
    rows = g.prepare_grades_counted(grades, courses, entities, enrollments, events, meta, counts)
    plain = g.prepare_grades(grades, courses, entities, enrollments, events, meta).collect()
    assert sorted(map(str, rows.select(*g.MATCH_KEYS, "enrollment", "event").collect())) == sorted(
        str(r) for r in g.prepare_grades(grades, courses, entities, enrollments, events, meta).select(*g.MATCH_KEYS, "enrollment", "event").collect())
    assert counts.steps() == [(1, "grades", 5, 0), (2, "person", 4, 2), (3, "enrollment", 4, 1), (4, "program", 3, 1), (5, "event", len(plain), 0)]
    assert counts.missing_org_units() == ["out"]


def test_merging_events_computes_the_planned_records_once(spark):
    # Events and records made up for the test: 1 is updated, 2 stays, 3 is new, 4 is an update of an unknown event
    held = spark.createDataFrame([(str(i), [("a", "old"), ("b", "kept")]) for i in (1, 2)],
                                 "event string, dataValues array<struct<dataElement: string, value: string>>")
    missing = [f for f in schemas.HEALTH["tracker_events"].fields if f.name not in held.columns]
    events = held.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
    text = ["program", "programStage", "orgUnit", "trackedEntity", "occurredAt"]
    change = F.when(F.col("id") == 3, "create").otherwise("update").alias("change_type")
    sent = F.array(F.struct(F.lit("a").alias("dataElement"), F.lit("new").alias("value"))).alias("dataValues")
    records = spark.range(1, 5).where("id != 2").select(F.col("id").cast("string").alias("event"),
                                                        *[F.lit("x").alias(name) for name in text], sent, change)
    merged = merge.overlay_events(events, records, None, "2026-06-30T00:00:00.000")
    assert {r["event"]: [tuple(v)[:2] for v in r["dataValues"]] for r in merged.collect()} == {
        "1": [("b", "kept"), ("a", "new")], "2": [("a", "old"), ("b", "kept")], "3": [("a", "new")]}
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
