"""Options missing from the destination's course and module option sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthsync.config import TEST_CATEGORY_ID
from healthsync.functions.uid import hash_uid
from healthsync.sources import metadata as md


def distinct_modules(courses: DataFrame) -> DataFrame:
    """Distinct (category_id, category_name) pairs; nulls are values of their own."""
    return courses.select("category_id", "category_name").distinct()


def _set_codes(meta: DataFrame, set_code: str) -> DataFrame:
    sets = md.of_kind(meta, "option_set").where(F.col("code") == set_code)
    return sets.select(F.explode("options").alias("o")).select(
        F.col("o.code").try_cast("long").alias("__code")).where(F.col("__code").isNotNull()).distinct()


def missing_options(courses: DataFrame, meta: DataFrame, test_category: int = TEST_CATEGORY_ID,
                    courses_set: str = "COURSES", modules_set: str = "MODULES") -> DataFrame:
    """Course and module options absent from their option sets.

    Only courses with a class count. Option codes compare as integers, so
    '0099' stands for 99. Module options skip the test category and courses
    without a category id. Each option gets an id derived from its set and code;
    ``option_set_uid`` names the set it belongs to.
    """
    classed = courses.where(F.col("category").isNotNull())
    course_opts = (classed.join(_set_codes(meta, courses_set), F.col("course_id") == F.col("__code"), "left_anti")
                   .select(F.col("course_id").cast("string").alias("code"), F.col("course_name").alias("name")))
    modules = (distinct_modules(classed)
               .where(F.col("category_id").isNotNull() & (F.col("category_id") != test_category))
               .join(_set_codes(meta, modules_set), F.col("category_id") == F.col("__code"), "left_anti")
               .select(F.col("category_id").cast("string").alias("code"), F.col("category_name").alias("name")))
    sets = md.of_kind(meta, "option_set").select(F.col("code").alias("option_set"), F.col("uid").alias("__set_uid"))
    out = (course_opts.withColumn("option_set", F.lit(courses_set))
           .unionByName(modules.withColumn("option_set", F.lit(modules_set)))
           .join(sets, "option_set", "left"))
    return out.select("option_set", hash_uid("option", "__set_uid", "code").alias("id"), "code", "name",
                      F.col("__set_uid").alias("option_set_uid"))
