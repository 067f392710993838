"""Upserts of planned changes into the destination's tables.

A merge is a join on the record id: rows the plan does not touch pass
through unchanged, updated rows get the sent values over their old ones,
and created rows are added. A create whose id is already there acts as an
update, so applying the same changes twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthsync import schemas
from healthsync.sources.health import not_deleted


def last_wins_map(arr, key: str, value: str = "value") -> Column:
    """An id/value list as a map; a repeated id keeps its last value, null ids are dropped."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    indexed = F.transform(arr, lambda x, i: F.struct(x[key].alias("k"), x[value].alias("v"), i.alias("i")))
    keep = F.filter(indexed, lambda x: x["k"].isNotNull()
                    & ~F.exists(indexed, lambda y: (y["k"] == x["k"]) & (y["i"] > x["i"])))
    built = F.map_from_entries(F.transform(keep, lambda x: F.struct(x["k"], x["v"])))
    return F.coalesce(built, F.create_map().cast("map<string,string>"))


def overwrite_pairs(existing, sent, key: str) -> Column:
    """Existing entries whose id was not sent, followed by the sent entries."""
    existing = F.col(existing) if isinstance(existing, str) else existing
    sent = F.col(sent) if isinstance(sent, str) else sent
    sent = F.coalesce(sent, F.array())
    kept = F.filter(F.coalesce(existing, F.array()), lambda x: ~F.exists(sent, lambda s: s[key] == x[key]))
    return F.concat(kept, sent)


def overlay_entities(entities: DataFrame, entity_changes: DataFrame, enrollment_changes: DataFrame | None,
                     entity_type: str, program: str, created_at: str) -> DataFrame:
    """The persons table after the planned person and enrollment changes.

    Updates overwrite the sent attributes and keep the org unit; creates add
    persons at their org unit, stamped ``created_at``. Enrollment creates are
    appended to the person's list; updates replace status, org unit and
    enrolment date of the enrollment with the same id.
    """
    emitted = entity_changes.where(F.col("change_type").isin("create", "update"))
    ups = emitted.select("trackedEntity", F.col("attributes").alias("__sent"))
    base = entities.join(ups, "trackedEntity", "left").withColumn(
        "attributes", F.when(F.col("__sent").isNotNull(), overwrite_pairs("attributes", "__sent", "attribute"))
        .otherwise(F.col("attributes"))).drop("__sent")
    created = emitted.where(F.col("change_type") == "create").join(entities.select("trackedEntity"), "trackedEntity", "left_anti")
    new = created.select(
        "trackedEntity", F.lit(entity_type).alias("trackedEntityType"), F.lit(created_at).alias("createdAt"),
        F.lit(created_at).alias("updatedAt"), "orgUnit", F.lit(False).alias("inactive"),
        F.lit(False).alias("deleted"), F.lit(None).cast(schemas.HEALTH["tracked_entities"]["programOwners"].dataType)
        .alias("programOwners"), "attributes",
        F.array().cast(schemas.HEALTH["tracked_entities"]["enrollments"].dataType).alias("enrollments"))
    persons = base.select(*new.columns).unionByName(new)
    if enrollment_changes is None:
        return persons
    enr = enrollment_changes.where(F.col("change_type").isin("create", "update")).select(
        "trackedEntity", F.struct("enrollment", F.lit(program).alias("program"), "status", "orgUnit",
                                  F.col("enrolledAt").alias("enrolledAt"),
                                  F.col("enrolledAt").alias("occurredAt")).alias("__e"), "change_type")
    per_person = enr.groupBy("trackedEntity").agg(F.collect_list(F.struct("change_type", "__e")).alias("__plan"))
    j = persons.join(per_person, "trackedEntity", "left")
    planned = F.transform(F.coalesce(F.col("__plan"), F.array()), lambda p: p["__e"])

    def updated(e):
        hit = F.filter(planned, lambda p: p["enrollment"] == e["enrollment"])
        return F.when(F.size(hit) > 0, F.struct(
            e["enrollment"], e["program"], hit[0]["status"].alias("status"), hit[0]["orgUnit"].alias("orgUnit"),
            hit[0]["enrolledAt"].alias("enrolledAt"), e["occurredAt"])).otherwise(e)

    held = F.coalesce(F.transform("enrollments", lambda e: e["enrollment"]), F.array().cast("array<string>"))
    creates = F.transform(F.filter(F.coalesce(F.col("__plan"), F.array()), lambda p: (p["change_type"] == "create")
                                   & ~F.coalesce(F.array_contains(held, p["__e"]["enrollment"]), F.lit(False))),
                          lambda p: p["__e"])
    merged = F.concat(F.transform(F.coalesce(F.col("enrollments"), F.array()), updated), creates)
    return j.withColumn("enrollments", F.when(F.col("__plan").isNotNull(), merged).otherwise(F.col("enrollments"))) \
        .drop("__plan")


def apply_entity_changes(entities: DataFrame, entity_changes: DataFrame, entity_type: str,
                         created_at: str) -> DataFrame:
    """Persons after the merge: (trackedEntity, orgUnit, attributes map), non-deleted only."""
    merged = overlay_entities(entities, entity_changes, None, entity_type, "", created_at)
    return merged.where(not_deleted()).select("trackedEntity", "orgUnit",
                                              last_wins_map("attributes", "attribute").alias("attributes"))


def overlay_events(events: DataFrame, records: DataFrame, default_combo: str | None, created_at: str) -> DataFrame:
    """The events table after planned event records (create or update).

    ``records`` are payload rows: program, event, programStage, orgUnit,
    trackedEntity, occurredAt, dataValues and change_type, with enrollment
    when the program has one. Sent values overwrite old values of the same
    element; elements not sent keep theirs.
    """
    pair = schemas.HEALTH["tracker_events"]["dataValues"].dataType
    emitted = records.where(F.col("change_type").isin("create", "update"))
    if "enrollment" not in emitted.columns:
        emitted = emitted.withColumn("enrollment", F.lit(None).cast("string"))
    emitted = emitted.withColumn("dataValues", F.transform("dataValues", lambda d: F.struct(d["dataElement"], d["value"])).cast(pair))
    sent = emitted.select("event", F.struct("change_type", "program", "programStage", "enrollment", "trackedEntity",
                                            "orgUnit", "occurredAt", "dataValues").alias("__sent"))
    new = {
        "event": F.col("event"), "status": F.lit("ACTIVE"), "program": F.col("__sent.program"),
        "programStage": F.col("__sent.programStage"), "enrollment": F.col("__sent.enrollment"),
        "trackedEntity": F.col("__sent.trackedEntity"), "orgUnit": F.col("__sent.orgUnit"),
        "orgUnitName": F.lit(None).cast("string"), "occurredAt": F.col("__sent.occurredAt"),
        "createdAt": F.lit(created_at), "updatedAt": F.lit(created_at), "deleted": F.lit(False),
        "attributeOptionCombo": F.lit(default_combo).cast("string"), "dataValues": F.col("__sent.dataValues")}
    # One join for both updates and creates, so that the plan behind ``records`` runs once.
    joined = events.withColumn("__held", F.lit(True)).join(sent, "event", "full_outer").withColumn(
        "dataValues", F.when(F.col("__sent.dataValues").isNotNull(), overwrite_pairs("dataValues", F.col("__sent.dataValues"), "dataElement"))
        .otherwise(F.col("dataValues")))
    held = F.col("__held").isNotNull()
    return joined.where(held | (F.col("__sent.change_type") == "create")).select(
        *[F.when(held, F.col(name)).otherwise(value).alias(name) for name, value in new.items()])


def apply_event_changes(events: DataFrame, records: DataFrame, program: str, created_at: str) -> DataFrame:
    """Events of ``program`` after the merge: (event, orgUnit, trackedEntity, values map)."""
    merged = overlay_events(events.where((F.col("program") == program) & not_deleted()), records, None, created_at)
    return merged.select("event", "orgUnit", "trackedEntity",
                         last_wins_map("dataValues", "dataElement").alias("values"))


def overlay_options(meta: DataFrame, options: DataFrame) -> DataFrame:
    """Metadata with missing options appended to their option sets."""
    added = options.groupBy(F.col("option_set_uid").alias("uid")).agg(
        F.collect_list(F.struct(F.col("id"), F.col("code"), F.col("name"))).alias("__new"))
    j = meta.join(added, "uid", "left")
    opts = F.when(F.col("__new").isNotNull(), F.concat(F.coalesce("options", F.array()), F.col("__new"))) \
        .otherwise(F.col("options"))
    return j.withColumn("options", opts.cast(schemas.HEALTH["hmis_metadata"]["options"].dataType)) \
        .select(*meta.columns)
