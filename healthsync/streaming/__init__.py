"""Structured Streaming versions of the extract, relay and reporting jobs.

Each stream keeps its progress in a checkpoint folder and writes its output
so that a replayed micro-batch replaces, rather than repeats, what it wrote:
a stop and restart at any point neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from healthsync.sinks.files import is_folder


def read_table_stream(spark: SparkSession, folder: str, name: str, schema, max_files: int | None = None,
                      glob: str | None = None) -> DataFrame:
    """Appended Parquet files of one table as a stream, with its declared schema.

    The table is the folder ``<folder>/<name>.parquet`` with all its part
    files, if there is one, or else files in ``folder`` itself. ``glob`` picks
    those files when the folder holds other tables too.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    table = f"{folder.rstrip('/')}/{name}.parquet"
    if is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", glob or f"{name}*.parquet").parquet(folder)


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available, then stops."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
