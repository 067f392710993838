"""Streaming jobs over a folder of raw tables: each processes all available
input with a checkpoint in a new run folder and returns what it produced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from healthsync.config import SUPERVISION, ImportOptions
from healthsync.jobs import DEFAULT_AS_OF, tables
from healthsync.session import run_folder
from healthsync.sinks.delivery import ValidatingDestination
from healthsync.streaming.events import stream_program_table
from healthsync.streaming.grades import stream_grades_snapshot
from healthsync.streaming.relay import stream_relay


def stream_extract_grades(spark: SparkSession, folder: str) -> DataFrame:
    """The grades snapshot built from grade rows read as a stream, restartable."""
    run = run_folder(spark, "grades-stream")
    catalog = tables(spark, folder, ["lms_catalog"])["lms_catalog"]
    return stream_grades_snapshot(spark, folder, catalog, f"{run}/grades", f"{run}/checkpoint",
                                  glob="mdl_grade_grades.parquet")


def stream_relay_values(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The relay run over aggregate values read as a stream; returns what was delivered."""
    run = run_folder(spark, "relay-stream")
    meta = tables(spark, folder, ["hmis_metadata"])["hmis_metadata"]
    return stream_relay(spark, folder, meta, run, ValidatingDestination(), ImportOptions(mode="VALIDATE"),
                        as_of, glob="data_values.parquet")


def stream_program_events(spark: SparkSession, folder: str, program: str = SUPERVISION,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """A program's reporting table kept current from events read as a stream."""
    run = run_folder(spark, "events-stream")
    meta = tables(spark, folder, ["hmis_metadata"])["hmis_metadata"]
    return stream_program_table(spark, folder, meta, program, as_of, f"{run}/store", f"{run}/checkpoint",
                                glob="tracker_events.parquet")
