"""Edge cases of the diff rules and whole plans, on rows built here.

Names, ids and values below are made up for the tests.
"""

import datetime as dt

from healthsync.config import GRADE_EVENT_FIELDS
from healthsync.jobs import learning
from healthsync.operators.changes import enrollment_changes, entity_changes
from healthsync.plans import extract as x
from healthsync.plans import grades as g
from healthsync.plans import relay
from healthsync.plans import sync as s
from healthsync.schemas import HEALTH
from healthsync.sources.tables import read_tables

ATTRS = {"first_name": "A1", "last_name": "A2", "user_id": "A3", "gender": "A4", "position": "A5",
         "phase": "A6", "is_sister": "A7"}
PERSON = ("trackedEntity string, orgUnit string, first_name string, last_name string, user_id long, "
          "gender string, position string, phase string, is_sister string")
PREPARED = ("user_id long, first_name string, last_name string, time_created string, last_access string, "
            "org_unit string, gender string, position string, phase string, is_sister string, trackedEntity string")


def test_person_diff_is_symmetric_and_leaves_cleared_values_out(spark):
    people = spark.createDataFrame([("T1", "OU1", "Ana", "Bo", 1, "FEMALE", "NURSE", None, "NO"),
                                    ("T2", "OU1", "Cy", "Di", 2, "MALE", None, None, "NO")], PERSON)
    users = spark.createDataFrame([
        (1, "Ana", "Bo", "t", "t", "OU1", "FEMALE", None, None, "NO", "T1"),
        (2, "Cy", "Di", "t", "t", "OU1", "MALE", None, None, "NO", "T2"),
        (3, "Ed", None, "t", "t", "OU2", "UNKNOWN", None, None, "NO", None)], PREPARED)
    got = {r["user_id"]: r for r in entity_changes(users, people, ATTRS).collect()}
    assert got[1]["change_type"] == "update"
    assert "A5" not in [a["attribute"] for a in got[1]["attributes"]]
    assert got[2]["change_type"] == "unchanged"
    assert got[3]["change_type"] == "create" and got[3]["orgUnit"] == "OU2"
    assert len(got[3]["trackedEntity"]) == 11 and [a["attribute"] for a in got[3]["attributes"]] == \
        ["A1", "A3", "A4", "A7"]


def test_enrollment_reactivation_and_occurrence_date(spark):
    users = spark.createDataFrame([(1, "OU1", "2024-01-01T00:00:00.000", "T1"),
                                   (2, "OU1", "2024-01-01T00:00:00.000", "T2"),
                                   (3, "OU1", "2024-01-01T00:00:00.000", "T3"),
                                   (4, "OU1", "2024-01-01T00:00:00.000", "T4")],
                                  "user_id long, org_unit string, time_created string, trackedEntity string")
    when = dt.datetime(2024, 1, 1)
    enr = spark.createDataFrame([
        ("E1", "T1", "P", "COMPLETED", "OU1", when, when),
        ("E2", "T2", "P", "ACTIVE", "OU1", when, dt.datetime(2020, 5, 5)),
        ("E3", "T3", "P", "ACTIVE", "OU1", when, when), ("E4", "T3", "P", "ACTIVE", "OU1", when, when)],
        "enrollment string, trackedEntity string, program string, status string, orgUnit string, "
        "enrolled_at timestamp_ntz, occurred_at timestamp_ntz")
    got = {r["user_id"]: r for r in enrollment_changes(users, enr, "P").collect()}
    assert (got[1]["change_type"], got[1]["enrollment"]) == ("update", "E1")
    assert (got[2]["change_type"], got[2]["enrollment"]) == ("unchanged", "E2")
    assert (got[3]["change_type"], got[3]["enrollment"]) == ("rejected", None)
    assert got[4]["change_type"] == "create" and got[4]["status"] == "ACTIVE"


def test_grade_diff_is_one_sided(spark):
    cols = ("user_id long, trackedEntity string, enrollment string, orgUnit string, course_id long, "
            "course_stage string, module long, score double, category string, item_name string, "
            "time_modified string, event string")
    prepared = spark.createDataFrame([
        (1, "T1", "E", "OU", 10, "PRE_TEST", 3, None, "MEDICAL", "Pre", "2024-01-01T00:00:00.000", "V1"),
        (2, "T2", "E", "OU", 10, "PRE_TEST", 3, 85.0, "MEDICAL", "Pre", "2030-01-01T00:00:00.000", "V2"),
        (3, "T3", "E", "OU", 10, "PRE_TEST", 3, 70.0, "MEDICAL", "Pre", "2024-01-01T00:00:00.000", "V3"),
        (4, "T4", "E", "OU", 10, None, 3, 70.0, "MEDICAL", "Quiz", "2024-01-01T00:00:00.000", None)], cols)
    fields = ", ".join(f"{f} {'bigint' if t == 'long' else t}" for f, t in GRADE_EVENT_FIELDS)
    events = spark.createDataFrame([
        ("V1", "T1", "E", "OU", None, 10, "PRE_TEST", 3, 80.0, "MEDICAL"),
        ("V2", "T2", "E", "OU", None, 10, "PRE_TEST", 3, 85.0, "MEDICAL"),
        ("V3", "T3", "E", "OU", None, 10, "PRE_TEST", 3, 60.0, "MEDICAL")],
        "event string, trackedEntity string, enrollment string, orgUnit string, occurred_at timestamp_ntz, "
        + fields)
    got = {r["trackedEntity"]: r["change_type"] for r in g.grade_event_changes(prepared, events).collect()}
    assert got == {"T1": "unchanged", "T2": "unchanged", "T3": "update", "T4": "create"}


def test_empty_destination_creates_everything(spark, small_dir):
    t = read_tables(spark, small_dir)
    entities = spark.createDataFrame([], HEALTH["tracked_entities"])
    events = spark.createDataFrame([], HEALTH["tracker_events"])
    plan = s.plan_sync(x.extract_all(t), entities, events, t["hmis_metadata"], "2026-06-30T00:00:00.000")
    rows = s.plan_rows(plan)
    assert rows.where("change_type <> 'create'").count() == 0
    kinds = {r["kind"]: r["count"] for r in rows.groupBy("kind").count().collect()}
    assert kinds["entity"] == kinds["enrollment"] > 0 and kinds["grade_event"] > 0 and kinds["course_event"] > 0


def test_recoded_combos_are_not_summed(spark):
    meta = spark.createDataFrame([
        ("C0", "category_option_combo", "default", "COC_00", None, None, None, None, None, None),
        ("C1", "category_option_combo", "legacy", "COC_01", None, None, None, None, None, None),
        ("C2", "category_option_combo", "legacy", "COC_02", None, None, None, None, None, None)],
        HEALTH["hmis_metadata"])
    rows = spark.createDataFrame([("D", "202401", "OU", "C1", "5"), ("D", "202401", "OU", "C2", "7")],
                                 "dataElement string, period string, orgUnit string, categoryOptionCombo string, "
                                 "value string")
    out = relay.recode_cells(rows, relay.combo_mapping(meta)).collect()
    assert sorted((r["categoryOptionCombo"], r["value"]) for r in out) == [("C0", "5"), ("C0", "7")]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    def run(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        return sorted(tuple(r) for r in learning.grade_event_changes(spark, small_dir).collect())

    try:
        assert run(2) == run(31)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_duplicate_grade_rows_keep_the_latest(spark):
    cols = ("user_id long, trackedEntity string, enrollment string, orgUnit string, course_id long, "
            "course_stage string, module long, score double, category string, item_name string, "
            "time_modified string, event string")
    prepared = spark.createDataFrame([
        (1, "T1", "E", "OU", 10, "POST_TEST", 3, 50.0, "MEDICAL", "Post", "2024-01-01T00:00:00.000", None),
        (1, "T1", "E", "OU", 10, "POST_TEST", 3, 90.0, "MEDICAL", "Post", "2024-02-01T00:00:00.000", None)], cols)
    empty = spark.createDataFrame([], "event string, course_id long, course_stage string, module long, "
                                      "score double, category string")
    out = g.grade_event_changes_full(prepared, empty).collect()
    assert len(out) == 1 and out[0]["score"] == 90.0
    assert g.grade_duplicates(prepared).first()["rejected"] == 1
