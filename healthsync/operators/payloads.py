"""Payload records for the tracker import, one row per record.

Values are sent as text in mapping order, scores with two decimals, flags
as 'true'/'false', and null values are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthsync.config import COURSE_EVENT_FIELDS, GRADE_EVENT_FIELDS, STORED_BY
from healthsync.functions.pairs import unpivot_pairs
from healthsync.functions.text import number_text

EMITTED = ("create", "update")


def _value_text(field: str, kind: str) -> Column:
    if field == "score":
        return number_text(F.col(field), 2)
    return F.col(field).cast("string") if kind != "string" else F.col(field)


def data_values(fields, elements: dict, stored_by: str) -> Column:
    """dataValues list of an event: who stored it, element uid and text for each mapped, non-null field."""
    return unpivot_pairs([(elements[f], _value_text(f, kind)) for f, kind in fields if f in elements],
                         "dataElement", extra={"storedBy": stored_by})


def entity_records(changes: DataFrame, entity_type: str) -> DataFrame:
    """Person payload records: id, type, org unit and sent attributes."""
    return changes.select("trackedEntity", F.lit(entity_type).alias("trackedEntityType"), "orgUnit",
                          "attributes", "change_type")


def enrollment_records(changes: DataFrame, program: str, entity_type: str) -> DataFrame:
    """Program enrollment payload records."""
    return changes.select("enrolledAt", "enrollment", F.col("enrolledAt").alias("occurredAt"), "orgUnit",
                          F.lit(program).alias("program"), "status", "trackedEntity",
                          F.lit(entity_type).alias("trackedEntityType"), "change_type")


def grade_event_records(changes: DataFrame, program: str, stage: str, elements: dict, stored_by: str = STORED_BY) -> DataFrame:
    """Grade event payload records with their data values."""
    return changes.select(F.lit(program).alias("program"), "event", F.lit(stage).alias("programStage"),
                          "orgUnit", "trackedEntity", "enrollment",
                          F.col("time_modified").alias("occurredAt"),
                          data_values(GRADE_EVENT_FIELDS, elements, stored_by).alias("dataValues"), "change_type")


def course_event_records(changes: DataFrame, program: str, stage: str, elements: dict, stored_by: str = STORED_BY) -> DataFrame:
    """Course-enrolment event payload records with their data values."""
    return changes.select(F.lit(program).alias("program"), "event", F.lit(stage).alias("programStage"),
                          "orgUnit", "trackedEntity", "occurredAt",
                          data_values(COURSE_EVENT_FIELDS, elements, stored_by).alias("dataValues"), "change_type")


def payload_values(records: DataFrame, kind: str) -> DataFrame:
    """The data values of event records that are sent, a row each."""
    return (emitted(records).select(F.lit(kind).alias("kind"), "event", F.explode("dataValues").alias("v"))
            .select("kind", "event", F.col("v.dataElement").alias("data_element"), "v.value", F.col("v.storedBy").alias("stored_by")))


def option_records(options: DataFrame) -> DataFrame:
    """Option payload records with the option set they belong to."""
    return options.select("id", "name", "code", F.struct(F.col("option_set_uid").alias("id")).alias("optionSet"),
                          F.lit("create").alias("change_type"))


def emitted(records: DataFrame) -> DataFrame:
    """Only records that change the destination."""
    return records.where(F.col("change_type").isin(*EMITTED))
