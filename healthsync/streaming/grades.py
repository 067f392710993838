"""The grades snapshot kept current from grade rows read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from healthsync import schemas
from healthsync.plans.extract import extract_grades
from healthsync.streaming import read_table_stream, run_available


def grades_stream(grade_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """The extract query over a stream of grade rows and the static catalogue:
    a stateless filter and a stream-static join, so no state grows."""
    return extract_grades({"mdl_grade_grades": grade_rows, "lms_catalog": catalog})


def stream_grades_snapshot(spark: SparkSession, source_folder: str, catalog: DataFrame, output: str,
                           checkpoint: str, max_files: int | None = None, glob: str | None = None) -> DataFrame:
    """Append every new grade row to the Parquet snapshot at ``output``.

    The file sink commits each micro-batch with the checkpoint, so a restart
    resumes after the last committed batch. Returns the snapshot as read back.
    """
    rows = read_table_stream(spark, source_folder, "mdl_grade_grades", schemas.RAW["mdl_grade_grades"],
                             max_files, glob)
    writer = grades_stream(rows, catalog).writeStream.format("parquet").option("path", output).outputMode("append")
    run_available(writer, checkpoint)
    return spark.read.schema(schemas.SNAPSHOTS["grades"]).parquet(output)
