"""Joins that link platform rows to persons, enrollments, courses and events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthsync.operators.dedupe import keep_greatest


def latest_entity_per_user(entities: DataFrame) -> DataFrame:
    """One person per user id: latest created, ties to the greater id."""
    slim = entities.select("user_id", "created_at", "trackedEntity", "orgUnit", "owner_org_unit")
    return keep_greatest(slim, ["user_id"], ["created_at", "trackedEntity"]).select(
        "user_id", "trackedEntity", "orgUnit", "owner_org_unit")


def link_entities(users: DataFrame, latest: DataFrame) -> DataFrame:
    """Add the person id by user id; null when the user has no person."""
    return users.join(latest.select("user_id", "trackedEntity"), "user_id", "left")


def destination_org_unit(entities: DataFrame) -> DataFrame:
    """(trackedEntity, dest_org_unit): the last owner's org unit, else the person's own."""
    return entities.select("trackedEntity",
                           F.coalesce("owner_org_unit", "orgUnit").alias("dest_org_unit"))


def drop_moved_users(linked: DataFrame, entities: DataFrame) -> DataFrame:
    """Drop linked rows whose org unit differs from their person's current one.

    Rows without a person stay.
    """
    dest = destination_org_unit(entities)
    joined = linked.join(dest, "trackedEntity", "left")
    keep = F.col("trackedEntity").isNull() | (F.col("org_unit") == F.col("dest_org_unit"))
    return joined.where(keep).select(*linked.columns)


def attach_courses(grades: DataFrame, courses: DataFrame) -> DataFrame:
    """Add course name, module (= category id) and class from complete courses only.

    A course is complete when its name, category id and class are all known;
    other grades stay with the three columns null. The course list is a
    catalogue that does not grow with the grades and is broadcast, so grades are
    not shuffled by course, where one course may hold a large share of them.
    """
    complete = (courses.where(F.col("course_name").isNotNull() & F.col("category_id").isNotNull()
                              & F.col("category").isNotNull())
                .select("course_id", "course_name", F.col("category_id").alias("module"), "category"))
    return grades.join(F.broadcast(complete), "course_id", "left")


def flag_certificates(enrollments: DataFrame, certificates: DataFrame) -> DataFrame:
    """Add ``certificate_issued``: any certificate for the same user and course.

    The certificates are reduced to distinct keys first, so repeats never
    multiply enrolment rows.
    """
    keys = (certificates.where(F.col("user_id").isNotNull() & F.col("course_id").isNotNull())
            .select("user_id", "course_id").distinct().withColumn("__cert", F.lit(True)))
    out = enrollments.join(keys, ["user_id", "course_id"], "left")
    return out.withColumn("certificate_issued", F.coalesce("__cert", F.lit(False))).drop("__cert")
