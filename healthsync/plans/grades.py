"""Grades of linked persons, ready to compare with grade events."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from healthsync.config import GRADE_ELEMENT_PREFIX, GRADE_EVENT_FIELDS, LEARNING
from healthsync.functions.text import course_stage
from healthsync.functions.times import format_ts
from healthsync.functions.uid import hash_uid
from healthsync.operators.changes import one_sided_differs
from healthsync.operators.dedupe import keep_greatest
from healthsync.operators.linking import attach_courses
from healthsync.operators.scope import in_scope, out_of_scope, scope_flag
from healthsync.sources import health
from healthsync.sources import metadata as md

log = logging.getLogger(__name__)

MATCH_KEYS = ["trackedEntity", "orgUnit", "course_id", "course_stage"]


def learning_events(events: DataFrame, meta: DataFrame, **bounds) -> DataFrame:
    """Non-deleted grade events with their LRN_ values as typed columns."""
    return health.scan_events(events, meta, LEARNING, GRADE_ELEMENT_PREFIX, GRADE_EVENT_FIELDS, **bounds)


def person_enrollments(entities: DataFrame, enrollments: DataFrame) -> DataFrame:
    """(user_id, trackedEntity, enrollment, orgUnit): every person of a user with
    every learning enrollment of that person.

    Both sides are per person, so joining them first lets the grades shuffle
    once, on user id, instead of once per link.
    """
    return (entities.select("user_id", "trackedEntity")
            .join(enrollments.select("trackedEntity", "enrollment", "orgUnit"), "trackedEntity"))


def link_enrollments(attached: DataFrame, entities: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Grades of users with a person and a learning enrollment; others are dropped.

    Two persons of a user, or two enrollments of a person, give a row each.
    """
    return attached.join(person_enrollments(entities, enrollments), "user_id")


def match_existing_events(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Add the id of each existing event with equal person, org unit, course and
    stage; a null stage never matches, and several matches give several rows."""
    return rows.join(events.select(*MATCH_KEYS, "event"), MATCH_KEYS, "left")


def stage_grades(linked: DataFrame) -> DataFrame:
    """Linked grades with their test stage, and the time as text."""
    return linked.select(
        "user_id", "trackedEntity", "enrollment", "orgUnit", "course_id",
        course_stage("item_name").alias("course_stage"), "module", "score", "category", "item_name",
        format_ts("time_modified").alias("time_modified"))


def prepare_grades_unmatched(grades: DataFrame, courses: DataFrame, entities: DataFrame,
                             enrollments: DataFrame, meta: DataFrame) -> DataFrame:
    """Grades linked to persons and enrollments in learning-program org units."""
    attached = attach_courses(grades, courses)
    linked = link_enrollments(attached, entities, enrollments)
    return in_scope(stage_grades(linked), "orgUnit", md.program_org_units(meta, LEARNING))


def prepare_grades(grades: DataFrame, courses: DataFrame, entities: DataFrame, enrollments: DataFrame,
                   events: DataFrame, meta: DataFrame) -> DataFrame:
    """Grades linked to persons, enrollments and existing grade events."""
    rows = prepare_grades_unmatched(grades, courses, entities, enrollments, meta)
    return match_existing_events(rows, events)


class LinkCounts:
    """Rows that grades have after each link, counted while the prepared grades are written."""

    def __init__(self):
        self.grades, self.persons, self.programs, self.events = (Observation() for _ in range(4))

    def steps(self) -> list[tuple[int, str, int, int]]:
        """(position, step, rows, dropped) of the five steps, once the rows were written."""
        persons, programs = self.persons.get, self.programs.get
        return [(1, "grades", self.grades.get["rows"], 0),
                (2, "person", persons["linked"], persons["unlinked"]),
                (3, "enrollment", programs["rows"], persons["unenrolled"]),
                (4, "program", programs["inside"], programs["rows"] - programs["inside"]),
                (5, "event", self.events.get["rows"], 0)]

    def missing_org_units(self) -> list[str]:
        """Enrollment org units that the learning program lacks; at most one entry per org unit."""
        return sorted(self.programs.get["missing"])

    def log(self) -> None:
        for _, step, rows, dropped in self.steps():
            log.info("prepare grades: %s %d rows, %d dropped", step, rows, dropped)
        for org_unit in self.missing_org_units():
            log.warning("org unit %s is missing from the learning program", org_unit)


def prepare_grades_counted(grades: DataFrame, courses: DataFrame, entities: DataFrame, enrollments: DataFrame,
                           events: DataFrame, meta: DataFrame, counts: LinkCounts) -> DataFrame:
    """The rows of ``prepare_grades``, with what each link keeps and drops counted on the way.

    Grades without a person or enrollment stay until they are counted, so no
    step runs twice. Persons are joined to their enrollments first, as a list each.
    """
    rows, number = F.count(F.lit(1)), lambda condition: F.count_if(condition)
    held = enrollments.groupBy("trackedEntity").agg(F.collect_list(F.struct("enrollment", "orgUnit")).alias("held"))
    people = entities.select("user_id", "trackedEntity").join(held, "trackedEntity", "left")
    attached = attach_courses(grades.observe(counts.grades, rows.alias("rows")), courses)
    known = F.col("trackedEntity").isNotNull()
    pairs = attached.join(people, "user_id", "left").observe(
        counts.persons, number(known).alias("linked"), number(~known).alias("unlinked"),
        number(known & F.col("held").isNull()).alias("unenrolled"))
    linked = pairs.withColumn("of", F.explode("held")).select("*", "of.enrollment", "of.orgUnit")
    inside = F.col("inside")
    staged = scope_flag(stage_grades(linked), "orgUnit", md.program_org_units(meta, LEARNING), "inside").observe(
        counts.programs, rows.alias("rows"), number(inside).alias("inside"),
        F.collect_set(F.when(~inside, F.col("orgUnit"))).alias("missing"))
    return match_existing_events(staged.where(inside).drop("inside"), events).observe(counts.events, rows.alias("rows"))


def pre_post_results(grades: DataFrame, courses: DataFrame) -> DataFrame:
    """Per course, the pre-test and post-test scores of the learners who took both.

    Of several grades of a learner in a stage the latest counts, then the higher score.
    """
    staged = grades.where(F.col("course_id").isNotNull() & F.col("score").isNotNull()).withColumn("stage", course_stage("item_name"))
    last = lambda stage: F.max(F.when(F.col("stage") == stage, F.struct("time_modified", "score")))["score"]
    both = (staged.where(F.col("stage").isNotNull()).groupBy("course_id", "user_id")
            .agg(last("PRE_TEST").alias("pre"), last("POST_TEST").alias("post"))
            .where(F.col("pre").isNotNull() & F.col("post").isNotNull()))
    results = both.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("learners"), F.avg("pre").alias("mean_pre"), F.avg("post").alias("mean_post"),
        F.count_if(F.col("post") > F.col("pre")).alias("improved"))
    return results.join(courses.select("course_id", "course_name"), "course_id", "left").select(
        "course_id", "course_name", "learners", "mean_pre", "mean_post", "improved")


def grade_scope_report(grades: DataFrame, courses: DataFrame, entities: DataFrame,
                       enrollments: DataFrame, meta: DataFrame) -> DataFrame:
    """Enrollment org units of linked grades that the learning program lacks."""
    linked = link_enrollments(attach_courses(grades, courses), entities, enrollments)
    return out_of_scope(linked, "orgUnit", md.program_org_units(meta, LEARNING))


def grade_event_id():
    """The existing event id, else one derived from the match keys; a grade
    without a stage adds its item name, so a rerun derives the same id."""
    derived = F.when(F.col("course_stage").isNull(),
                     hash_uid("grade_event", *MATCH_KEYS, "item_name")).otherwise(
        hash_uid("grade_event", *MATCH_KEYS))
    return F.coalesce(F.col("event"), derived)


GRADE_ORDER = ["time_modified", "item_name", "score", "enrollment", "user_id", "module", "category"]


def grade_event_changes_full(prepared: DataFrame, events: DataFrame) -> DataFrame:
    """One planned grade event per final event id, with every field kept.

    Several rows of one id keep the latest by time, then item name, then
    score. An id the destination does not hold is a create (so a grade
    without a stage, whose derived id includes its item name, is found again
    on the next run); otherwise it is an update when a non-null platform
    value differs from the event's, comparing numbers as numbers. Null
    platform values and the date are never compared. A field the destination
    has no element for reads as null there, so its values count as different.
    """
    keyed = prepared.withColumn("event_id", grade_event_id())
    best = keep_greatest(keyed.drop("event"), ["event_id"], GRADE_ORDER)
    dest = events.select(F.col("event").alias("event_id"),
                         F.lit(True).alias("__exists"),
                         *[F.col(f).alias(f"__d_{f}") for f, _ in GRADE_EVENT_FIELDS])
    j = best.join(dest, "event_id", "left")
    diff = F.lit(False)
    for f, _ in GRADE_EVENT_FIELDS:
        diff = diff | F.coalesce(one_sided_differs(F.col(f), F.col(f"__d_{f}")), F.lit(False))
    change = F.when(F.col("__exists").isNull(), "create").when(diff, "update").otherwise("unchanged")
    return j.select(F.col("event_id").alias("event"), "trackedEntity", "enrollment", "orgUnit", "course_id",
                    "course_stage", change.alias("change_type"), "module", "score", "category",
                    "item_name", "time_modified", "user_id")


def grade_event_changes(prepared: DataFrame, events: DataFrame) -> DataFrame:
    """``grade_event_changes_full`` narrowed to the plan's key columns."""
    return grade_event_changes_full(prepared, events).select(
        "event", "trackedEntity", "enrollment", "orgUnit", "course_id", "course_stage", "change_type")


def grade_duplicates(prepared: DataFrame) -> DataFrame:
    """Final event ids that several grade rows map to, with the rows rejected."""
    keyed = prepared.withColumn("event_id", grade_event_id())
    return (keyed.groupBy("event_id").agg((F.count(F.lit(1)) - 1).alias("rejected"))
            .where(F.col("rejected") > 0))
