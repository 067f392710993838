"""Flat views of the health system's persons, enrollments, events and values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthsync.config import ENTITY_ATTRIBUTES
from healthsync.functions.pairs import last_value
from healthsync.functions.text import digits_to_long, text_to_double
from healthsync.functions.times import parse_ts
from healthsync.sources import metadata as md


def not_deleted(col: str = "deleted"):
    """True unless the flag column is true; a null flag counts as not deleted."""
    return ~F.coalesce(F.col(col), F.lit(False))


def scan_entities(entities: DataFrame, meta: DataFrame, fields=ENTITY_ATTRIBUTES) -> DataFrame:
    """Persons of the person type as flat rows, profile attributes as columns.

    Unknown attributes are ignored and the last of a repeated attribute wins.
    ``user_id`` is read as an integer; rows without a positive one are not
    platform users and are dropped. ``owner_org_unit`` is the org unit of the
    last program owner. All per-row work is array expressions: no shuffle.
    """
    types = md.of_kind(meta, "tracked_entity_type").select(F.col("uid").alias("trackedEntityType"))
    attrs = md.attribute_uids(meta, fields)
    live = entities.where(not_deleted()).join(types, "trackedEntityType", "left_semi")
    cols = []
    for field in fields:
        value = last_value("attributes", "attribute", attrs[field]) if field in attrs else F.lit(None).cast("string")
        cols.append((digits_to_long(value) if field == "user_id" else value).alias(field))
    flat = live.select(
        "trackedEntity", "orgUnit",
        parse_ts("createdAt").alias("created_at"),
        parse_ts("updatedAt").alias("updated_at"),
        F.try_element_at("programOwners", F.lit(-1))["orgUnit"].alias("owner_org_unit"),
        *cols,
    )
    return flat.where(F.col("user_id") > 0)


def scan_enrollments(entities: DataFrame, meta: DataFrame, program_code: str) -> DataFrame:
    """Program enrollments of one program, one row per entry; repeats stay."""
    program = md.uid_of(meta, "program", program_code)
    rows = (entities.where(not_deleted())
            .select("trackedEntity", F.explode("enrollments").alias("e"))
            .where(F.col("e.program") == program))
    return rows.select(
        F.col("e.enrollment").alias("enrollment"), "trackedEntity",
        F.col("e.program").alias("program"), F.col("e.status").alias("status"),
        F.col("e.orgUnit").alias("orgUnit"),
        parse_ts("e.enrolledAt").alias("enrolled_at"),
        parse_ts("e.occurredAt").alias("occurred_at"),
    )


def typed_value(value, kind: str):
    """A data value text read as long, double or text."""
    if kind == "long":
        return digits_to_long(value)
    if kind == "double":
        return text_to_double(value)
    return value


# Columns of an event that ``scan_events`` reads.
EVENT_COLUMNS = ("event", "program", "enrollment", "trackedEntity", "orgUnit", "occurredAt", "deleted", "dataValues")


def scan_events(events: DataFrame, meta: DataFrame, program_code: str, prefix: str, fields,
                include_deleted: bool = False, after=None, before=None) -> DataFrame:
    """Events of one program with their mapped data values as typed columns.

    ``fields`` is a sequence of (field, type); the value of the element coded
    ``<prefix><FIELD>`` is its last entry in the event. Optional ``after`` and
    ``before`` bound the occurrence date, inclusive.
    """
    program = md.uid_of(meta, "program", program_code)
    elements = md.element_uids(meta, prefix, [f for f, _ in fields])
    rows = events.where(F.col("program") == program)
    if not include_deleted:
        rows = rows.where(not_deleted())
    occurred = parse_ts("occurredAt")
    if after is not None:
        rows = rows.where(F.to_date(occurred) >= F.lit(after).cast("date"))
    if before is not None:
        rows = rows.where(F.to_date(occurred) <= F.lit(before).cast("date"))
    cols = []
    for field, kind in fields:
        if field in elements:
            cols.append(typed_value(last_value("dataValues", "dataElement", elements[field]), kind).alias(field))
        else:
            cols.append(F.lit(None).cast("string" if kind == "string" else kind).alias(field))
    return rows.select("event", "trackedEntity", "enrollment", "orgUnit",
                       occurred.alias("occurred_at"), *cols)
