"""The extract job: six snapshots of the learning platform.

Each query takes the raw tables as a dict keyed by table name. None removes
duplicates: a snapshot holds what the platform holds, and later steps decide
what to do with repeats.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthsync.config import QUIZ_MODULE_TYPE
from healthsync.functions.text import (course_category, decode_gender, percent_score,
                                       sister_flag, unassigned_to_null)
from healthsync.functions.times import epoch_to_timestamp
from healthsync.sinks.files import current_folder, write_snapshot
from healthsync.sources import catalog as cat

log = logging.getLogger(__name__)

SNAPSHOT_NAMES = ("users", "grades", "courses", "enrollments", "certificates", "completions")


def extract_users(t: dict) -> DataFrame:
    """Non-deleted accounts, one row per cohort membership, with decoded profile.

    A user without a membership or profile still gets one row; the org unit is
    the cohort's idnumber, null without a membership or for an unknown cohort.
    Memberships and profiles are joined on the same user key, so both joins
    share one hash partitioning of the users.
    """
    users = (t["mdl_user"].where(F.col("deleted") == 0)
             .select(F.col("id").alias("user_id"), "firstname", "lastname", "timecreated", "lastaccess"))
    members = t["mdl_cohort_members"].select(F.col("userid").alias("user_id"), "cohortid")
    profile = t["mdl_local_otp_customdata"].select(
        F.col("userid").alias("user_id"), "gender", "cadre", "program_stage", F.col("is_sister").alias("sister"))
    joined = (users.join(members, "user_id", "left")
              .join(cat.cohorts(t["lms_catalog"]), "cohortid", "left")
              .join(profile, "user_id", "left"))
    return joined.select(
        "user_id",
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        epoch_to_timestamp("timecreated").alias("time_created"),
        epoch_to_timestamp("lastaccess").alias("last_access"),
        F.col("idnumber").alias("org_unit"),
        decode_gender("gender").alias("gender"),
        unassigned_to_null("cadre").alias("position"),
        unassigned_to_null("program_stage").alias("phase"),
        sister_flag("sister").alias("is_sister"),
    )


def extract_grades(t: dict) -> DataFrame:
    """Every non-null raw grade with its item's course and name and a percentage score.

    The item lookup is catalogue-sized, so it is broadcast; one item holding a
    large share of the grades therefore causes no skewed shuffle.
    """
    grades = t["mdl_grade_grades"].where(F.col("rawgrade").isNotNull())
    joined = grades.join(cat.grade_items(t["lms_catalog"]), "itemid", "left")
    return joined.select(
        F.col("userid").alias("user_id"),
        "course_id",
        F.col("rawgrade").alias("grade"),
        F.col("rawgrademax").alias("grade_max"),
        percent_score("rawgrade", "rawgrademax").alias("score"),
        "item_name",
        epoch_to_timestamp("timemodified").alias("time_modified"),
    )


def extract_courses(t: dict) -> DataFrame:
    """Each course with its category and a class derived from its name."""
    catalog = t["lms_catalog"]
    joined = cat.courses(catalog).join(cat.categories(catalog), "category_id", "left")
    return joined.select("course_id", "course_name", "category_id", "category_name",
                         course_category("course_name").alias("category"))


def extract_enrollments(t: dict) -> DataFrame:
    """User enrolments resolved to a course through the enrolment method."""
    joined = t["mdl_user_enrolments"].join(cat.enrol_methods(t["lms_catalog"]), "enrolid", "left")
    return joined.select(F.col("userid").alias("user_id"), "course_id",
                         epoch_to_timestamp("timecreated").alias("enrollment_date"))


def extract_certificates(t: dict) -> DataFrame:
    """Issued certificates with the template name; course ids as stored."""
    joined = t["mdl_tool_certificate_issues"].join(
        cat.certificate_templates(t["lms_catalog"]), "templateid", "left")
    return joined.select(F.col("userid").alias("user_id"), "certificate_name",
                         epoch_to_timestamp("timecreated").alias("issue_date"),
                         F.col("courseid").alias("course_id"))


def extract_completions(t: dict, module_type: int = QUIZ_MODULE_TYPE) -> DataFrame:
    """Completions of quiz modules, with the course and quiz name.

    Completions of other module types or unknown modules are dropped.
    """
    quizzes = cat.course_modules(t["lms_catalog"]).where(F.col("module_type") == module_type)
    joined = t["mdl_course_modules_completion"].join(quizzes, "coursemoduleid", "inner")
    return joined.select(
        F.col("userid").alias("user_id"), "course_id",
        F.col("coursemoduleid").alias("course_module_id"),
        F.col("module_name").alias("quiz_name"),
        F.col("completionstate").alias("completion_state"),
        epoch_to_timestamp("timemodified").alias("time_modified"),
    )


EXTRACTS = {
    "users": extract_users,
    "grades": extract_grades,
    "courses": extract_courses,
    "enrollments": extract_enrollments,
    "certificates": extract_certificates,
    "completions": extract_completions,
}


def extract_all(t: dict) -> dict[str, DataFrame]:
    """The six snapshots as lazy DataFrames."""
    return {name: fn(t) for name, fn in EXTRACTS.items()}


def previous_counts(spark: SparkSession, previous_dir: str | None, names=SNAPSHOT_NAMES) -> dict[str, int]:
    """Row counts of the snapshots in a folder, 0 for each that does not exist.

    Counted eagerly, before they are replaced.
    """
    counts = {}
    for name in names:
        counts[name] = 0
        if previous_dir:
            path = current_folder(spark, f"{previous_dir.rstrip('/')}/{name}")
            if path:
                counts[name] = spark.read.parquet(path).count()
    return counts


def snapshot_drift(spark: SparkSession, new: dict[str, DataFrame], old_counts: dict[str, int]) -> DataFrame:
    """One row per snapshot: previous and new row counts and whether it shrank.

    New counts are aggregates over the new frames, so nothing is collected.
    """
    frames = []
    for name in SNAPSHOT_NAMES:
        frames.append(new[name].agg(F.count(F.lit(1)).alias("new_rows"))
                      .select(F.lit(name).alias("name"), F.lit(old_counts.get(name, 0)).cast("long").alias("old_rows"),
                              F.col("new_rows")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("shrank", F.col("new_rows") < F.col("old_rows"))


def extract_snapshots(spark: SparkSession, t: dict, output_dir: str, csv: bool = True) -> DataFrame:
    """Refresh the six snapshots in ``output_dir`` and report any that shrank.

    Old counts are taken first; each snapshot is then replaced, as Parquet and
    as CSV copied from the saved Parquet (so the query runs once). A shrinking snapshot is logged as a warning and still written.
    """
    old = previous_counts(spark, output_dir)
    new_counts = {}
    for name, frame in extract_all(t).items():
        new_counts[name] = write_snapshot(frame, output_dir, name, csv=csv)
    for name in SNAPSHOT_NAMES:
        if new_counts[name] < old[name]:
            log.warning("snapshot %s shrank from %d to %d rows", name, old[name], new_counts[name])
    rows = [(name, old[name], new_counts[name], new_counts[name] < old[name]) for name in SNAPSHOT_NAMES]
    return spark.createDataFrame(rows, "name string, old_rows long, new_rows long, shrank boolean")
