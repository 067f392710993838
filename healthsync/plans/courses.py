"""Course enrolments of linked users, ready to compare with course events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthsync.config import COURSE_ELEMENT_PREFIX, COURSE_EVENT_FIELDS, COURSES, TEST_CATEGORY_ID
from healthsync.functions.text import bool_text, completion_code
from healthsync.functions.times import format_ts
from healthsync.functions.uid import hash_uid
from healthsync.operators.changes import one_sided_differs
from healthsync.operators.dedupe import keep_greatest
from healthsync.operators.fields import exclude_category, require_fields
from healthsync.operators.linking import flag_certificates
from healthsync.operators.scope import in_scope, out_of_scope
from healthsync.sources import health
from healthsync.sources import metadata as md


def course_events(events: DataFrame, meta: DataFrame, **bounds) -> DataFrame:
    """Non-deleted course events with their CRS_ values as typed columns."""
    return health.scan_events(events, meta, COURSES, COURSE_ELEMENT_PREFIX, COURSE_EVENT_FIELDS, **bounds)


def max_completion(completions: DataFrame) -> DataFrame:
    """Highest completion state per user and course (null course is its own group)."""
    return completions.groupBy("user_id", "course_id").agg(F.max("completion_state").alias("completion_state"))


def enrich_course_enrollments(enrollments: DataFrame, prepared_users: DataFrame, courses: DataFrame,
                              completions: DataFrame) -> DataFrame:
    """Add prepared user fields, course fields (all courses) and the completion state.

    The course list is a catalogue and is broadcast, so enrolments are not shuffled by course.
    """
    users = prepared_users.select("user_id", "first_name", "last_name", "org_unit", "trackedEntity")
    course = courses.select("course_id", "category_id", "category")
    return (enrollments.join(users, "user_id", "left")
            .join(F.broadcast(course), "course_id", "left")
            .join(max_completion(completions), ["user_id", "course_id"], "left")
            .select("user_id", "course_id", "enrollment_date", "first_name", "last_name", "org_unit",
                    "trackedEntity", "category_id", "category", "completion_state"))


def course_progress_full(enrollments: DataFrame, prepared_users: DataFrame, certificates: DataFrame,
                         courses: DataFrame, completions: DataFrame, events: DataFrame,
                         meta: DataFrame, test_category: int = TEST_CATEGORY_ID) -> DataFrame:
    """Course enrolments of linked users with certificate, completion and event.

    Rows without a person, outside the course program's org units, in the
    test category or without a category are dropped; each is a row filter on
    columns no later join changes, so Catalyst applies them before the joins.
    """
    enriched = enrich_course_enrollments(enrollments, prepared_users, courses, completions)
    flagged = flag_certificates(enriched, certificates)
    rows = (require_fields(flagged, ["trackedEntity"])
            .select("user_id", "course_id", "trackedEntity", "org_unit", "first_name", "last_name",
                    format_ts("enrollment_date").alias("enrollment_date"),
                    F.col("category_id").alias("module"), "category", "certificate_issued",
                    completion_code("completion_state").alias("completion_status")))
    rows = in_scope(rows, "org_unit", md.program_org_units(meta, COURSES))
    rows = exclude_category(rows, "module", test_category)
    existing = events.select(F.col("orgUnit").alias("org_unit"), "course_id", "user_id", "event")
    return rows.join(existing, ["org_unit", "course_id", "user_id"], "left")


def course_progress(*args, **kwargs) -> DataFrame:
    """``course_progress_full`` narrowed to the columns other steps read."""
    return course_progress_full(*args, **kwargs).select(
        "user_id", "course_id", "trackedEntity", "org_unit", "enrollment_date", "module", "category",
        "certificate_issued", "completion_status", "event")


def course_scope_report(enriched: DataFrame, meta: DataFrame) -> DataFrame:
    """Org units of linked course enrolments that the course program lacks."""
    linked = enriched.where(F.col("trackedEntity").isNotNull())
    return out_of_scope(linked, "org_unit", md.program_org_units(meta, COURSES))


COURSE_ORDER = ["enrollment_date", "completion_status", "certificate_issued", "trackedEntity",
                "category", "module", "first_name", "last_name"]


def course_event_changes_full(progress: DataFrame, events: DataFrame) -> DataFrame:
    """One planned course event per final event id, latest enrolment first.

    A row without an existing event is a create; otherwise an update when a
    non-null platform value differs from the event's (numbers as numbers,
    the certificate flag as 'true'/'false'). The event occurs on the
    enrolment date. A field the destination has no element for reads as null
    there, so its values count as different.
    """
    derived = hash_uid("course_event", "org_unit", "course_id", "user_id")
    keyed = progress.withColumn("event_id", F.coalesce(F.col("event"), derived))
    best = keep_greatest(keyed.drop("event"), ["event_id"], COURSE_ORDER)
    best = best.withColumn("certificate_issued", bool_text("certificate_issued"))
    dest = events.select(F.col("event").alias("event_id"),
                         F.lit(True).alias("__exists"),
                         *[F.col(f).alias(f"__d_{f}") for f, _ in COURSE_EVENT_FIELDS])
    j = best.join(dest, "event_id", "left")
    diff = F.lit(False)
    for f, _ in COURSE_EVENT_FIELDS:
        diff = diff | F.coalesce(one_sided_differs(F.col(f), F.col(f"__d_{f}")), F.lit(False))
    change = F.when(F.col("__exists").isNull(), "create").when(diff, "update").otherwise("unchanged")
    return j.select(F.col("event_id").alias("event"), "trackedEntity", F.col("org_unit").alias("orgUnit"),
                    "user_id", "course_id", F.col("enrollment_date").alias("occurredAt"),
                    change.alias("change_type"), "first_name", "last_name", "module", "category",
                    "certificate_issued", "completion_status")


def course_event_changes(progress: DataFrame, events: DataFrame) -> DataFrame:
    """``course_event_changes_full`` narrowed to the plan's key columns."""
    return course_event_changes_full(progress, events).select(
        "event", "trackedEntity", "orgUnit", "user_id", "course_id", "occurredAt", "change_type")


def completion_summary(progress: DataFrame) -> DataFrame:
    """Per course: enrolments of linked users ready to sync, how many completed,
    how many were certified and how many already have an event."""
    return progress.groupBy("course_id", "module", "category").agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.sum(F.when(F.col("completion_status") == "1", 1).otherwise(0)).cast("long").alias("completed"),
        F.sum(F.when(F.col("certificate_issued"), 1).otherwise(0)).cast("long").alias("certified"),
        F.count("event").alias("with_event"))


def facility_training_report(progress: DataFrame, meta: DataFrame) -> DataFrame:
    """Learners, enrolments, completions and certificates of every facility of the course program.

    An enrolment is a user and course, however many rows it has. Each level
    aggregates the one below, so a large facility's rows are combined before
    they meet. Facilities without learners stay, with zeros.
    """
    enrolments = progress.groupBy("org_unit", "user_id", "course_id").agg(
        F.max(F.when(F.col("completion_status") == "1", 1).otherwise(0)).alias("completed"),
        F.max(F.when(F.col("certificate_issued"), 1).otherwise(0)).alias("certified"))
    learners = enrolments.groupBy("org_unit", "user_id").agg(
        F.count(F.lit(1)).alias("enrolments"), F.sum("completed").alias("completed"), F.sum("certified").alias("certified"))
    sums = ["enrolments", "completed", "certified"]
    found = learners.groupBy("org_unit").agg(F.count(F.lit(1)).alias("learners"), *[F.sum(name).alias(name) for name in sums])
    units = md.program_org_units(meta, COURSES).where(F.col("org_unit").isNotNull()).distinct()
    places = meta.select(F.col("uid").alias("org_unit"), F.col("name").alias("ou_name"), "parent")
    countries = meta.select(F.col("uid").alias("parent"), F.col("name").alias("country"))
    return (units.join(places, "org_unit", "left").join(countries, "parent", "left").join(found, "org_unit", "left")
            .select("org_unit", "ou_name", "country", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ["learners", *sums]]))
