"""Jobs over grades, course enrolments and their events in the health system."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthsync.config import ENTITY_ATTRIBUTES, LEARNING
from healthsync.functions.text import course_stage as stage_of
from healthsync.jobs import DEFAULT_AS_OF, tables
from healthsync.operators import changes, linking
from healthsync.operators import options as opt
from healthsync.operators.payloads import payload_values
from healthsync.plans import courses as c
from healthsync.plans import extract as x
from healthsync.plans import grades as g
from healthsync.plans import reviews
from healthsync.plans import users as u
from healthsync.plans.sync import destination_ids, payload_records, save_changes
from healthsync.session import materialize
from healthsync.sources import health
from healthsync.sources import metadata as md


class Inputs:
    """Lazy inputs shared by the jobs below, each built once per job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.t = tables(spark, folder)
        self.meta = self.t["hmis_metadata"]
        self.entities = health.scan_entities(self.t["tracked_entities"], self.meta)
        self.grades = x.extract_grades(self.t)
        self.courses = x.extract_courses(self.t)

    @cached_property
    def learning_enrollments(self):
        return health.scan_enrollments(self.t["tracked_entities"], self.meta, LEARNING)

    @cached_property
    def learning_events(self):
        return g.learning_events(self.t["tracker_events"], self.meta)

    @cached_property
    def course_events(self):
        return c.course_events(self.t["tracker_events"], self.meta)

    @cached_property
    def prepared_users(self):
        return u.prepare_users(x.extract_users(self.t), self.entities, self.meta)

    @cached_property
    def _prepared_grades(self):
        return g.prepare_grades(self.grades, self.courses, self.entities, self.learning_enrollments,
                                self.learning_events, self.meta)

    def prepared_grades(self):
        return self._prepared_grades

    def progress_full(self):
        return c.course_progress_full(x.extract_enrollments(self.t), self.prepared_users,
                                      x.extract_certificates(self.t), self.courses,
                                      x.extract_completions(self.t), self.course_events, self.meta)

    def entity_changes(self):
        return changes.entity_changes(self.prepared_users, self.entities,
                                      md.attribute_uids(self.meta, ENTITY_ATTRIBUTES))

    def enrollment_changes(self):
        return changes.enrollment_changes(changes.with_planned_ids(self.prepared_users), self.learning_enrollments,
                                          md.uid_of(self.meta, "program", LEARNING))

    def grade_event_changes(self):
        return g.grade_event_changes_full(self.prepared_grades(), self.learning_events)

    def course_event_changes(self):
        return c.course_event_changes_full(self.progress_full(), self.course_events)


def attach_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Grades with course name, module and class taken from complete courses only."""
    i = Inputs(spark, folder)
    return linking.attach_courses(i.grades, i.courses).select(
        "user_id", "course_id", "score", "item_name", "time_modified", "course_name", "module", "category")


def course_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct grade item name classified as pre-test, post-test or neither."""
    names = Inputs(spark, folder).grades.select("item_name").distinct()
    return names.select("item_name", stage_of("item_name").alias("course_stage"))


def link_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    """Grades of users with a person and a learning enrollment, one row per person and enrollment."""
    i = Inputs(spark, folder)
    attached = linking.attach_courses(i.grades, i.courses)
    return g.link_enrollments(attached, i.entities, i.learning_enrollments).select(
        "user_id", "course_id", "score", "item_name", "trackedEntity", "enrollment", "orgUnit")


def scan_events(spark: SparkSession, folder: str) -> DataFrame:
    """Non-deleted grade events of the learning program with their values as typed columns."""
    return Inputs(spark, folder).learning_events


def match_existing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared grade rows with the id of each existing event that matches them."""
    i = Inputs(spark, folder)
    rows = g.prepare_grades_unmatched(i.grades, i.courses, i.entities, i.learning_enrollments, i.meta)
    return g.match_existing_events(rows, i.learning_events).select(
        "user_id", "trackedEntity", "orgUnit", "course_id", "course_stage", "event")


def _count_links(i: Inputs) -> tuple[DataFrame, g.LinkCounts]:
    counts = g.LinkCounts()
    rows = materialize(g.prepare_grades_counted(i.grades, i.courses, i.entities, i.learning_enrollments,
                                                i.learning_events, i.meta, counts), "prepared-grades")
    counts.log()
    return rows, counts


def prepare_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grades linked to persons, enrollments and existing events, ready to compare.

    Logs the rows dropped at each link and the org units missing from the learning program.
    """
    return _count_links(Inputs(spark, folder))[0]


def grade_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Grades kept and lost at each link to persons, enrollments, the program and events."""
    _, counts = _count_links(Inputs(spark, folder))
    return spark.createDataFrame(counts.steps(), "position int, step string, rows long, dropped long")


def pre_post_results(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-test and post-test scores per course over the learners who took both."""
    i = Inputs(spark, folder)
    return g.pre_post_results(i.grades, i.courses)


def facility_training_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per facility of the course program, how many linked staff take courses, complete them and are certified."""
    i = Inputs(spark, folder)
    return c.facility_training_report(i.progress_full(), i.meta)


def event_payload_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every data value that the sync sends with new and changed events, with who stored it."""
    i, ids = Inputs(spark, folder), destination_ids(tables(spark, folder)["hmis_metadata"])
    return payload_values(payload_records("grade_event", i.grade_event_changes(), ids), "grade_event").unionByName(
        payload_values(payload_records("course_event", i.course_event_changes(), ids), "course_event"))


def grade_event_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Planned grade events: create, update or unchanged per final event id. Saves their payload."""
    i = Inputs(spark, folder)
    return save_changes(i.grade_event_changes(), "grade_event", i.meta).select(
        "event", "trackedEntity", "enrollment", "orgUnit", "course_id", "course_stage", "change_type")


def max_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Highest quiz completion state per user and course."""
    return c.max_completion(x.extract_completions(tables(spark, folder)))


def flag_certificates(spark: SparkSession, folder: str) -> DataFrame:
    """Course enrolments flagged with whether a certificate exists for the user and course."""
    t = tables(spark, folder)
    return linking.flag_certificates(x.extract_enrollments(t), x.extract_certificates(t))


def enrich_course_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    """Course enrolments with prepared user fields, course fields and completion state."""
    i = Inputs(spark, folder)
    return c.enrich_course_enrollments(x.extract_enrollments(i.t), i.prepared_users, i.courses,
                                       x.extract_completions(i.t))


def course_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Course enrolments of linked users with certificate, completion and existing event."""
    return Inputs(spark, folder).progress_full().select(
        "user_id", "course_id", "trackedEntity", "org_unit", "enrollment_date", "module", "category",
        "certificate_issued", "completion_status", "event")


def course_event_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Planned course-enrolment events: create, update or unchanged per final event id. Saves their payload."""
    i = Inputs(spark, folder)
    return save_changes(i.course_event_changes(), "course_event", i.meta).select(
        "event", "trackedEntity", "orgUnit", "user_id", "course_id", "occurredAt", "change_type")


def distinct_modules(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct module (category) id and name pairs of the courses."""
    return opt.distinct_modules(x.extract_courses(tables(spark, folder)))


def missing_options(spark: SparkSession, folder: str) -> DataFrame:
    """Course and module options the destination's option sets lack."""
    t = tables(spark, folder)
    return opt.missing_options(x.extract_courses(t), t["hmis_metadata"]).drop("option_set_uid")


def change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Planned records per payload kind and change type.

    The four counts are branches of one plan, so Spark reuses the shuffles
    the branches share (prepared users feed three of them).
    """
    i = Inputs(spark, folder)
    parts = [
        i.entity_changes().select(F.lit("entity").alias("kind"), "change_type"),
        i.enrollment_changes().select(F.lit("enrollment").alias("kind"), "change_type"),
        i.grade_event_changes().select(F.lit("grade_event").alias("kind"), "change_type"),
        i.course_event_changes().select(F.lit("course_event").alias("kind"), "change_type"),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("kind", "change_type").agg(F.count(F.lit(1)).alias("rows"))


def grade_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Final grade event ids that several grade rows map to, with the rows not sent."""
    return g.grade_duplicates(Inputs(spark, folder).prepared_grades())


def grade_scope_report(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollment org units of linked grades that the learning program lacks."""
    i = Inputs(spark, folder)
    return g.grade_scope_report(i.grades, i.courses, i.entities, i.learning_enrollments, i.meta)


def rejected_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    """Persons whose several learning enrollments make the enrollment plan ambiguous."""
    planned = Inputs(spark, folder).enrollment_changes()
    return planned.where(F.col("change_type") == "rejected").select("user_id", "trackedEntity")


def course_scope_report(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities of linked course enrolments that the course program lacks."""
    i = Inputs(spark, folder)
    enriched = c.enrich_course_enrollments(x.extract_enrollments(i.t), i.prepared_users, i.courses,
                                           x.extract_completions(i.t))
    return c.course_scope_report(enriched, i.meta)


def attribute_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Profile fields of linked users that differ from their persons, by kind of difference."""
    i = Inputs(spark, folder)
    fields = list(md.attribute_uids(i.meta, ENTITY_ATTRIBUTES))
    return u.attribute_differences(i.prepared_users, i.entities, fields)


def course_completion_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per course: linked enrolments, completions, certificates and existing events."""
    return c.completion_summary(Inputs(spark, folder).progress_full())


def certification_cohorts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each month's new course enrolments and how many led to a certificate within 30, 90 and 180 days."""
    t = tables(spark, folder)
    return reviews.certification_cohorts(x.extract_enrollments(t), x.extract_certificates(t), as_of)
