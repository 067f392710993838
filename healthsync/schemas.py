"""Explicit schemas of the raw tables, snapshots and documents.

Sources are always read with these, so a missing or retyped column fails
fast instead of flowing on as an inferred type.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, B, D = T.LongType(), T.StringType(), T.BooleanType(), T.DoubleType()
TS = T.TimestampNTZType()
GRADE = T.DecimalType(10, 5)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Learning platform tables.
RAW = {
    "mdl_user": _struct(("id", L), ("firstname", S), ("lastname", S), ("timecreated", L),
                        ("lastaccess", L), ("deleted", L)),
    "mdl_cohort_members": _struct(("id", L), ("cohortid", L), ("userid", L), ("timeadded", L)),
    "mdl_local_otp_customdata": _struct(("id", L), ("userid", L), ("gender", S), ("cadre", S),
                                        ("program_stage", S), ("is_sister", L)),
    "mdl_grade_grades": _struct(("id", L), ("itemid", L), ("userid", L), ("rawgrade", GRADE),
                                ("rawgrademax", GRADE), ("timemodified", L)),
    "mdl_user_enrolments": _struct(("id", L), ("status", L), ("enrolid", L), ("userid", L),
                                   ("timestart", L), ("timecreated", L)),
    "mdl_tool_certificate_issues": _struct(("id", L), ("userid", L), ("templateid", L), ("code", S),
                                           ("timecreated", L), ("courseid", L)),
    "mdl_course_modules_completion": _struct(("id", L), ("coursemoduleid", L), ("userid", L),
                                             ("completionstate", L), ("viewed", L), ("timemodified", L)),
    "lms_catalog": _struct(
        ("kind", S), ("id", L), ("name", S), ("idnumber", S), ("category_id", L),
        ("enrol_methods", T.ArrayType(_struct(("id", L), ("enrol", S)))),
        ("modules", T.ArrayType(_struct(("id", L), ("module", L), ("instance", L), ("name", S)))),
        ("grade_items", T.ArrayType(_struct(("id", L), ("itemname", S), ("grademax", D)))),
    ),
}

# Health information system tables.
DATA_VALUE_PAIR = _struct(("dataElement", S), ("value", S))
ATTRIBUTE_PAIR = _struct(("attribute", S), ("value", S))
OWNER = _struct(("orgUnit", S), ("program", S), ("trackedEntity", S))
ENROLLMENT = _struct(("enrollment", S), ("program", S), ("status", S), ("orgUnit", S),
                     ("enrolledAt", S), ("occurredAt", S))

HEALTH = {
    "hmis_metadata": _struct(
        ("uid", S), ("kind", S), ("name", S), ("code", S), ("parent", S), ("program_type", S),
        ("level", L), ("org_units", T.ArrayType(S)), ("members", T.ArrayType(S)),
        ("options", T.ArrayType(_struct(("id", S), ("code", S), ("name", S)))),
    ),
    "tracked_entities": _struct(
        ("trackedEntity", S), ("trackedEntityType", S), ("createdAt", S), ("updatedAt", S),
        ("orgUnit", S), ("inactive", B), ("deleted", B),
        ("programOwners", T.ArrayType(OWNER)), ("attributes", T.ArrayType(ATTRIBUTE_PAIR)),
        ("enrollments", T.ArrayType(ENROLLMENT)),
    ),
    "tracker_events": _struct(
        ("event", S), ("status", S), ("program", S), ("programStage", S), ("enrollment", S),
        ("trackedEntity", S), ("orgUnit", S), ("orgUnitName", S), ("occurredAt", S),
        ("createdAt", S), ("updatedAt", S), ("deleted", B), ("attributeOptionCombo", S),
        ("dataValues", T.ArrayType(DATA_VALUE_PAIR)),
    ),
    "data_values": _struct(
        ("dataElement", S), ("period", S), ("orgUnit", S), ("categoryOptionCombo", S),
        ("attributeOptionCombo", S), ("value", S), ("storedBy", S), ("created", S),
        ("lastUpdated", S), ("followup", B), ("deleted", B), ("source", S),
    ),
}

TABLES = {**RAW, **HEALTH}

# Snapshots written by the extract job and read by the sync job.
SNAPSHOTS = {
    "users": _struct(("user_id", L), ("first_name", S), ("last_name", S), ("time_created", TS),
                     ("last_access", TS), ("org_unit", S), ("gender", S), ("position", S),
                     ("phase", S), ("is_sister", S)),
    "grades": _struct(("user_id", L), ("course_id", L), ("grade", GRADE), ("grade_max", GRADE),
                      ("score", D), ("item_name", S), ("time_modified", TS)),
    "courses": _struct(("course_id", L), ("course_name", S), ("category_id", L),
                       ("category_name", S), ("category", S)),
    "enrollments": _struct(("user_id", L), ("course_id", L), ("enrollment_date", TS)),
    "certificates": _struct(("user_id", L), ("certificate_name", S), ("issue_date", TS),
                            ("course_id", L)),
    "completions": _struct(("user_id", L), ("course_id", L), ("course_module_id", L),
                           ("quiz_name", S), ("completion_state", L), ("time_modified", TS)),
}

# One import report per delivered batch.
RECEIPT = _struct(("stage", S), ("batch_id", L), ("records", L), ("change_type", S), ("status", S), ("created", L),
                  ("updated", L), ("deleted", L), ("ignored", L), ("mode", S), ("strategy", S),
                  ("validation", S))
