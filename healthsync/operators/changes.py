"""Change detection: compare planned records with the destination and mark
each ``create``, ``update`` or ``unchanged``.

Each diff is a join on the record key plus a column expression, replacing a
scan of the destination per source row. Ids of new records are derived from
their natural keys, so planning twice gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthsync.config import ENTITY_ATTRIBUTES
from healthsync.functions.pairs import unpivot_pairs
from healthsync.functions.times import format_ts
from healthsync.functions.uid import assign_uid, hash_uid


def differs(src, dst):
    """Null-safe inequality: null against a value is a difference."""
    return ~F.col(src).eqNullSafe(F.col(dst)) if isinstance(src, str) else ~src.eqNullSafe(dst)


def one_sided_differs(src, dst):
    """A non-null source value that the destination does not hold."""
    return src.isNotNull() & ~src.eqNullSafe(dst)


def entity_changes(prepared: DataFrame, entities: DataFrame, attribute_uids: dict) -> DataFrame:
    """Plan person creates and updates.

    A user without a person is created at its org unit with a derived id. A
    linked user is updated when its org unit or any profile attribute differs
    from the person's, null against a value included; the update keeps the
    person's org unit. ``attributes`` lists the non-null values in profile
    order, so a cleared attribute is a difference that is not sent. Nor is one
    that the destination does not define: it reads as null there, so its user
    is updated on every run until it is defined.
    """
    dest = entities.select("trackedEntity", F.col("orgUnit").alias("__ou"),
                           *[F.col(a).alias(f"__{a}") for a in ENTITY_ATTRIBUTES])
    j = prepared.join(dest, "trackedEntity", "left")
    diff = differs("org_unit", "__ou")
    for a in ENTITY_ATTRIBUTES:
        diff = diff | differs(a, f"__{a}")
    new = F.col("trackedEntity").isNull()
    change = F.when(new, "create").when(diff, "update").otherwise("unchanged")
    attrs = unpivot_pairs([(attribute_uids[a], F.col(a).cast("string")) for a in ENTITY_ATTRIBUTES
                           if a in attribute_uids], "attribute")
    return j.select(
        "user_id",
        F.when(new, hash_uid("entity", "user_id")).otherwise(F.col("trackedEntity")).alias("trackedEntity"),
        F.when(new, F.col("org_unit")).otherwise(F.col("__ou")).alias("orgUnit"),
        change.alias("change_type"),
        attrs.alias("attributes"),
    )


def with_planned_ids(prepared: DataFrame) -> DataFrame:
    """Prepared users with the person id that ``entity_changes`` plans for each: the linked or the derived one."""
    return prepared.withColumn("trackedEntity", assign_uid("trackedEntity", "entity", "user_id"))


def enrollment_changes(prepared: DataFrame, enrollments: DataFrame, program_uid: str) -> DataFrame:
    """Plan one ACTIVE program enrollment per person.

    ``prepared`` carries the planned person id of each user. With no existing
    enrollment of the program one is created with a derived id; with exactly
    one its id is reused and it is updated when status, org unit or enrolment
    date differ (the occurrence date is not compared); with two or more the
    person is ambiguous and rejected.
    """
    existing = enrollments.groupBy("trackedEntity").agg(
        F.count(F.lit(1)).alias("__n"),
        F.max(F.struct("enrollment", "status", "orgUnit", "enrolled_at")).alias("__e"))
    j = prepared.join(existing, "trackedEntity", "left")
    n = F.coalesce("__n", F.lit(0))
    differ = (differs(F.lit("ACTIVE"), F.col("__e.status"))
              | differs(F.col("org_unit"), F.col("__e.orgUnit"))
              | differs(F.col("time_created"), format_ts(F.col("__e.enrolled_at"))))
    change = (F.when(n == 0, "create").when(n > 1, "rejected")
              .when(differ, "update").otherwise("unchanged"))
    enrollment = (F.when(n == 0, hash_uid("enrollment", "trackedEntity", F.lit(program_uid)))
                  .when(n == 1, F.col("__e.enrollment")))
    return j.select("user_id", "trackedEntity", enrollment.alias("enrollment"),
                    F.col("org_unit").alias("orgUnit"), F.lit("ACTIVE").alias("status"),
                    F.col("time_created").alias("enrolledAt"), change.alias("change_type"))
