"""Flat views of the learning platform's catalogue table.

The catalogue holds cohorts, categories, courses and certificate templates in
one table, with each course's enrolment methods, modules and grade items
nested inside it. These helpers turn each kind into the flat lookup table the
extract queries join to. The catalogue is small and does not grow with users,
so adaptive execution broadcasts these lookups and the large side never
shuffles for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def of_kind(catalog: DataFrame, kind: str) -> DataFrame:
    """Catalogue rows of one kind."""
    return catalog.where(F.col("kind") == kind)


def cohorts(catalog: DataFrame) -> DataFrame:
    """(cohortid, idnumber): idnumber is the facility's org-unit id."""
    return of_kind(catalog, "cohort").select(F.col("id").alias("cohortid"), "idnumber")


def categories(catalog: DataFrame) -> DataFrame:
    """(category_id, category_name) of every category."""
    return of_kind(catalog, "category").select(F.col("id").alias("category_id"),
                                               F.col("name").alias("category_name"))


def courses(catalog: DataFrame) -> DataFrame:
    """(course_id, course_name, category_id) of every course."""
    return of_kind(catalog, "course").select(F.col("id").alias("course_id"),
                                             F.col("name").alias("course_name"), "category_id")


def grade_items(catalog: DataFrame) -> DataFrame:
    """(itemid, course_id, item_name) for every grade item of every course."""
    return (of_kind(catalog, "course")
            .select(F.col("id").alias("course_id"), F.explode("grade_items").alias("gi"))
            .select(F.col("gi.id").alias("itemid"), "course_id", F.col("gi.itemname").alias("item_name")))


def enrol_methods(catalog: DataFrame) -> DataFrame:
    """(enrolid, course_id) for every enrolment method of every course."""
    return (of_kind(catalog, "course")
            .select(F.col("id").alias("course_id"), F.explode("enrol_methods").alias("em"))
            .select(F.col("em.id").alias("enrolid"), "course_id"))


def course_modules(catalog: DataFrame) -> DataFrame:
    """(coursemoduleid, course_id, module_type, module_name) for every module of every course."""
    return (of_kind(catalog, "course")
            .select(F.col("id").alias("course_id"), F.explode("modules").alias("m"))
            .select(F.col("m.id").alias("coursemoduleid"), "course_id",
                    F.col("m.module").alias("module_type"), F.col("m.name").alias("module_name")))


def certificate_templates(catalog: DataFrame) -> DataFrame:
    """(templateid, certificate_name) of every certificate template."""
    return of_kind(catalog, "certificate_template").select(
        F.col("id").alias("templateid"), F.col("name").alias("certificate_name"))
