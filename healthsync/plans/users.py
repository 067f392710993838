"""Preparing platform users for comparison with the health system's persons."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthsync.config import COURSES, LEARNING
from healthsync.functions.text import map_codes
from healthsync.functions.times import format_ts
from healthsync.operators.dedupe import drop_duplicated_keys
from healthsync.operators.linking import latest_entity_per_user
from healthsync.operators.scope import in_scope, out_of_scope, scope_flag
from healthsync.sources import metadata as md

log = logging.getLogger(__name__)

USER_COLUMNS = ["user_id", "first_name", "last_name", "time_created", "last_access", "org_unit",
                "gender", "position", "phase", "is_sister"]


def in_scope_users(users: DataFrame, meta: DataFrame, programs=(LEARNING, COURSES)) -> DataFrame:
    """Rows whose org unit is assigned to every given program (exact match)."""
    scopes = [md.program_org_units(meta, p) for p in programs]
    return in_scope(users.where(F.col("org_unit").isNotNull()), "org_unit", *scopes)


def program_scope_report(users: DataFrame, meta: DataFrame, program: str) -> DataFrame:
    """Org units of users missing from a program, with the rows affected."""
    return out_of_scope(users, "org_unit", md.program_org_units(meta, program))


def code_values(users: DataFrame, meta: DataFrame) -> DataFrame:
    """Replace profile labels by the option codes the health system expects."""
    gender = md.option_map(meta, "GENDER")
    position = md.option_map(meta, "POSITION")
    phase = md.option_map(meta, "PHASE")
    sister = md.option_map(meta, "IS_SISTER", key="code", value="code")
    return users.withColumns({
        "gender": map_codes("gender", gender, "UNKNOWN"),
        "position": map_codes("position", position, None),
        "phase": map_codes("phase", phase, None),
        "is_sister": map_codes("is_sister", sister, "NO"),
    })


def prepare_users(users: DataFrame, entities: DataFrame, meta: DataFrame) -> DataFrame:
    """Eligible, linked and coded users, one row per remaining user.

    Steps, in order: drop rows without an org unit; keep org units of both
    programs; link the latest person of each user; code profile values; drop
    every row of a user id that occurs twice; drop users whose person sits at
    another org unit. The person lookup carries its destination org unit, so
    linking and the moved-user test share one join.
    """
    scoped = in_scope_users(users, meta)
    latest = latest_entity_per_user(entities).select(
        "user_id", "trackedEntity", F.coalesce("owner_org_unit", "orgUnit").alias("__dest"))
    linked = code_values(scoped.join(latest, "user_id", "left"), meta)
    unique = drop_duplicated_keys(linked, ["user_id"])
    kept = unique.where(F.col("trackedEntity").isNull() | (F.col("org_unit") == F.col("__dest")))
    return kept.select(
        "user_id", "first_name", "last_name",
        format_ts("time_created").alias("time_created"),
        format_ts("last_access").alias("last_access"),
        "org_unit", "gender", "position", "phase", "is_sister", "trackedEntity")


def stage_counts(users: DataFrame, entities: DataFrame, meta: DataFrame) -> DataFrame:
    """Rows dropped at each preparation step, by first failing step, and rows kept.

    Every input row gets exactly one reason, so the counts sum to the input.
    """
    flagged = scope_flag(users, "org_unit", md.program_org_units(meta, LEARNING), "in_learning")
    flagged = scope_flag(flagged, "org_unit", md.program_org_units(meta, COURSES), "in_courses")
    scoped = F.col("org_unit").isNotNull() & F.col("in_learning") & F.col("in_courses")
    per_user = (flagged.where(scoped).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("__scoped_rows")))
    flagged = flagged.join(per_user, "user_id", "left").withColumn(
        "__scoped_rows", F.coalesce("__scoped_rows", F.lit(0)))
    latest = latest_entity_per_user(entities).select(
        "user_id", F.col("trackedEntity").alias("__te"), F.coalesce("owner_org_unit", "orgUnit").alias("__dest"))
    flagged = flagged.join(latest, "user_id", "left")
    reason = (F.when(F.col("org_unit").isNull(), "no_org_unit")
              .when(~F.col("in_learning"), "not_in_learning")
              .when(~F.col("in_courses"), "not_in_courses")
              .when(F.col("__scoped_rows") > 1, "duplicated_user")
              .when(F.col("__te").isNotNull() & ~(F.col("org_unit") == F.col("__dest")), "moved_user")
              .otherwise("kept"))
    return flagged.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def log_stage_counts(counts: DataFrame) -> dict[str, int]:
    """Log the (small) stage counts and return them."""
    found = {r["reason"]: r["rows"] for r in counts.collect()}
    for reason, rows in sorted(found.items()):
        log.info("prepare users: %s %d rows", reason, rows)
    return found


def attribute_differences(prepared: DataFrame, entities: DataFrame, fields) -> DataFrame:
    """Per compared field, linked users whose value differs from their person's.

    ``cleared``: the platform has no value but the person has one (never
    sent); ``added``: the person lacks a value the platform has; ``changed``:
    both hold different values. One aggregate pass, then one row per field.
    """
    dest = entities.select("trackedEntity", F.col("orgUnit").alias("__d_org_unit"),
                           *[F.col(f).alias(f"__d_{f}") for f in fields])
    j = prepared.where(F.col("trackedEntity").isNotNull()).join(dest, "trackedEntity")
    sums = []
    for f in ["org_unit", *fields]:
        src, dst = F.col(f).cast("string"), F.col(f"__d_{f}").cast("string")
        sums += [F.sum(F.when(src.isNull() & dst.isNotNull(), 1).otherwise(0)).alias(f"{f}__cleared"),
                 F.sum(F.when(src.isNotNull() & dst.isNull(), 1).otherwise(0)).alias(f"{f}__added"),
                 F.sum(F.when(src.isNotNull() & dst.isNotNull() & (src != dst), 1).otherwise(0)).alias(f"{f}__changed")]
    totals = j.agg(*sums)
    rows = [F.struct(F.lit(f).alias("field"), F.coalesce(F.col(f"{f}__cleared"), F.lit(0)).cast("long").alias("cleared"),
                     F.coalesce(F.col(f"{f}__added"), F.lit(0)).cast("long").alias("added"),
                     F.coalesce(F.col(f"{f}__changed"), F.lit(0)).cast("long").alias("changed"))
            for f in ["org_unit", *fields]]
    out = totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn("differing", F.col("cleared") + F.col("added") + F.col("changed"))
