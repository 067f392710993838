"""Jobs over platform users and the health system's persons and enrollments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthsync.config import ENTITY_ATTRIBUTES, LEARNING
from healthsync.functions.uid import assign_uid
from healthsync.jobs import tables
from healthsync.operators import changes, linking
from healthsync.plans import extract as x
from healthsync.plans import reviews
from healthsync.plans import users as u
from healthsync.plans.sync import save_changes
from healthsync.sources import health
from healthsync.sources import metadata as md


def _base(spark, folder):
    t = tables(spark, folder)
    return t, t["hmis_metadata"], health.scan_entities(t["tracked_entities"], t["hmis_metadata"])


def scan_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Persons of the health system as flat rows with profile attributes as columns."""
    t = tables(spark, folder)
    return health.scan_entities(t["tracked_entities"], t["hmis_metadata"])


def latest_entity_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """One person per platform user: the latest created, ties to the greater id."""
    return linking.latest_entity_per_user(scan_entities(spark, folder))


def in_scope_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose facility belongs to both the learning and the course program."""
    t = tables(spark, folder)
    return u.in_scope_users(x.extract_users(t), t["hmis_metadata"])


def program_scope_report(spark: SparkSession, folder: str, program: str = LEARNING) -> DataFrame:
    """Facilities of users missing from a program's org units, with rows affected."""
    t = tables(spark, folder)
    return u.program_scope_report(x.extract_users(t), t["hmis_metadata"], program)


def link_entities(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope users with the id of their latest person, null when they have none."""
    t, meta, entities = _base(spark, folder)
    return linking.link_entities(u.in_scope_users(x.extract_users(t), meta),
                                 linking.latest_entity_per_user(entities))


def drop_duplicated_users(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope users whose user id occurs exactly once."""
    from healthsync.operators.dedupe import drop_duplicated_keys

    t = tables(spark, folder)
    return drop_duplicated_keys(u.in_scope_users(x.extract_users(t), t["hmis_metadata"]), ["user_id"])


def drop_moved_users(spark: SparkSession, folder: str) -> DataFrame:
    """Linked users kept only when their facility is their person's current org unit."""
    t, meta, entities = _base(spark, folder)
    linked = linking.link_entities(u.in_scope_users(x.extract_users(t), meta),
                                   linking.latest_entity_per_user(entities))
    return linking.drop_moved_users(linked, entities)


def prepare_users(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible, linked and option-coded users ready to compare with persons.

    Logs how many rows each step drops.
    """
    t, meta, entities = _base(spark, folder)
    users = x.extract_users(t)
    u.log_stage_counts(u.stage_counts(users, entities, meta))
    return u.prepare_users(users, entities, meta)


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the users snapshot by the first preparation step that drops them."""
    t, meta, entities = _base(spark, folder)
    return u.stage_counts(x.extract_users(t), entities, meta)


def entity_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Planned person creates and updates for the prepared users. Saves their payload."""
    t, meta, entities = _base(spark, folder)
    prepared = u.prepare_users(x.extract_users(t), entities, meta)
    planned = changes.entity_changes(prepared, entities, md.attribute_uids(meta, ENTITY_ATTRIBUTES))
    return save_changes(planned, "entity", meta)


def assign_uids(spark: SparkSession, folder: str) -> DataFrame:
    """Person ids for every person and for every user without one."""
    t, meta, entities = _base(spark, folder)
    known = entities.select("user_id", F.col("trackedEntity").alias("existing"))
    users = x.extract_users(t).select("user_id").join(entities.select("user_id"), "user_id", "left_anti")
    keyed = known.unionByName(users.withColumn("existing", F.lit(None).cast("string")))
    return keyed.select("user_id", assign_uid("existing", "entity", "user_id").alias("uid"))


def scan_enrollments(spark: SparkSession, folder: str, program: str = LEARNING) -> DataFrame:
    """Program enrollments of one program as flat rows."""
    t = tables(spark, folder)
    return health.scan_enrollments(t["tracked_entities"], t["hmis_metadata"], program)


def enrollment_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One planned ACTIVE learning enrollment per prepared user. Saves their payload."""
    t, meta, entities = _base(spark, folder)
    prepared = changes.with_planned_ids(u.prepare_users(x.extract_users(t), entities, meta))
    enrollments = health.scan_enrollments(t["tracked_entities"], meta, LEARNING)
    planned = changes.enrollment_changes(prepared, enrollments, md.uid_of(meta, "program", LEARNING))
    return save_changes(planned, "enrollment", meta)


def transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Linked users who changed facility, so that their persons can be transferred; until then they aren't synced."""
    t, meta, entities = _base(spark, folder)
    return reviews.transfer_plan(x.extract_users(t), entities, meta)


def person_merge_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Persons registered more than once for one platform user, and what has to move to the one that stays."""
    t, _, entities = _base(spark, folder)
    return reviews.person_merge_plan(t["tracked_entities"], entities, t["tracker_events"])
