"""Reviews of persons, facilities and cohorts: what somebody has to look at or decide."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthsync.config import COURSES, LEARNING, SUPERVISION
from healthsync.functions.periods import _date
from healthsync.functions.times import parse_ts
from healthsync.operators.dedupe import drop_duplicated_keys
from healthsync.operators.linking import latest_entity_per_user
from healthsync.plans.bi import program_events
from healthsync.plans.users import in_scope_users
from healthsync.sources import metadata as md
from healthsync.sources.health import not_deleted

HELD_VISITS = ("ACTIVE", "COMPLETED")  # a scheduled visit hasn't taken place
CERTIFIED_WITHIN = (30, 90, 180)


def transfer_plan(users: DataFrame, entities: DataFrame, meta: DataFrame) -> DataFrame:
    """Linked users whose facility is no longer their person's, with both facilities.

    These are the users that preparation leaves out as moved; those it drops
    earlier, out of scope or with repeated rows, aren't listed.
    """
    persons = latest_entity_per_user(entities).select(
        "user_id", "trackedEntity", F.coalesce("owner_org_unit", "orgUnit").alias("from_org_unit"))
    unique = drop_duplicated_keys(in_scope_users(users, meta, (LEARNING, COURSES)), ["user_id"])
    moved = (unique.select("user_id", F.col("org_unit").alias("to_org_unit")).join(persons, "user_id")
             .where(F.col("from_org_unit") != F.col("to_org_unit")))
    for side in ("from", "to"):
        moved = moved.join(meta.select(F.col("uid").alias(f"{side}_org_unit"), F.col("name").alias(f"{side}_name"),
                                       F.col("parent").alias(f"{side}_parent")), f"{side}_org_unit", "left")
    return moved.select("user_id", "trackedEntity", "from_org_unit", "to_org_unit", "from_name", "to_name",
                        F.coalesce(F.col("from_parent") != F.col("to_parent"), F.lit(False)).alias("abroad"))


def person_merge_plan(tracked: DataFrame, entities: DataFrame, events: DataFrame) -> DataFrame:
    """Persons registered again for a platform user, the person to merge each into, and what has to move.

    ``clashes`` counts programs in which both persons are enrolled. Few persons
    are registered twice, so only theirs of the events are shuffled.
    """
    survivors = latest_entity_per_user(entities).select("user_id", F.col("trackedEntity").alias("survivor"))
    others = (entities.select("user_id", "trackedEntity").join(survivors, "user_id")
              .where(F.col("trackedEntity") != F.col("survivor")))
    entries = F.coalesce("enrollments", F.array())
    enrolled = tracked.select(
        "trackedEntity",
        F.size(F.array_distinct(F.array_compact(entries["enrollment"]))).cast("long").alias("enrollments"),
        F.array_distinct(F.array_compact(entries["program"])).alias("programs"))
    held = (events.where(not_deleted()).join(others.select("trackedEntity"), "trackedEntity", "left_semi")
            .groupBy("trackedEntity").agg(F.count(F.lit(1)).alias("events")))
    kept = enrolled.select(F.col("trackedEntity").alias("survivor"), F.col("programs").alias("kept_programs"))
    return (others.join(enrolled, "trackedEntity").join(kept, "survivor").join(held, "trackedEntity", "left")
            .select("trackedEntity", "user_id", "survivor", "enrollments", F.coalesce("events", F.lit(0)).alias("events"),
                    F.size(F.array_intersect("programs", "kept_programs")).cast("long").alias("clashes")))


def supervision_gaps(events: DataFrame, meta: DataFrame, as_of) -> DataFrame:
    """When each facility due for supervision was last visited, and its longest time without a visit.

    Events at one facility on one date are one visit. The time before the
    first visit is no gap; the time since the last one is.
    """
    program = md.uid_of(meta, "program", SUPERVISION)
    visits = (program_events(events, program, as_of).where(F.col("status").isin(*HELD_VISITS))
              .select(F.col("orgUnit").alias("org_unit"), F.to_date(parse_ts("occurredAt")).alias("visit")).distinct())
    gap = F.datediff("visit", F.lag("visit").over(Window.partitionBy("org_unit").orderBy("visit")))
    seen = (visits.withColumn("gap", gap).groupBy("org_unit")
            .agg(F.count(F.lit(1)).alias("visits"), F.max("visit").alias("last_visit"), F.max("gap").alias("gap")))
    days = F.datediff(F.lit(_date(as_of)), "last_visit").cast("long")
    due = md.program_org_units(meta, SUPERVISION).where(F.col("org_unit").isNotNull()).distinct()
    return (due.join(seen, "org_unit", "left")
            .join(meta.select(F.col("uid").alias("org_unit"), F.col("name").alias("ou_name")), "org_unit", "left")
            .select("org_unit", "ou_name", F.coalesce("visits", F.lit(0)).alias("visits"), "last_visit",
                    days.alias("days_since"), F.greatest(F.col("gap").cast("long"), days).alias("longest_gap")))


def certification_cohorts(enrollments: DataFrame, certificates: DataFrame, as_of) -> DataFrame:
    """New course enrolments per month, and how many led to a certificate within 30, 90 and 180 days.

    An enrolment starts at the earliest of a user's enrolments in a course. A
    count is null while its time isn't over for the whole month. Both inputs
    are shuffled by user and course once.
    """
    today, key = F.lit(_date(as_of)), ["user_id", "course_id"]
    starts = (enrollments.where(F.col("course_id").isNotNull() & (F.to_date("enrollment_date") <= today))
              .groupBy(*key).agg(F.min("enrollment_date").alias("start")))
    issued = certificates.where(F.to_date("issue_date") <= today).select(*key, "issue_date")
    first = (starts.join(issued, key, "left").groupBy(*key, "start")
             .agg(F.min(F.when(F.col("issue_date") >= F.col("start"), F.col("issue_date"))).alias("issued")))
    months = first.groupBy(F.trunc("start", "month").alias("first_day")).agg(
        F.count(F.lit(1)).alias("enrolled"),
        *[F.count_if(F.col("issued") <= F.timestamp_add("DAY", F.lit(days), F.col("start"))).alias(f"within_{days}")
          for days in CERTIFIED_WITHIN])
    return months.select(
        F.date_format("first_day", "yyyyMM").alias("month"), "enrolled",
        *[F.when(F.date_add(F.last_day("first_day"), days) <= today, F.col(f"within_{days}")).alias(f"within_{days}")
          for days in CERTIFIED_WITHIN])
