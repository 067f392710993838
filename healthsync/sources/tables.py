"""Read the raw Parquet tables and snapshots with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from healthsync import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, ``<folder>/<name>.parquet``, read with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class TableMap(dict):
    """Raw tables of a folder keyed by name, each read on first use, so a job
    lists and opens only the tables it actually touches."""

    def __init__(self, spark: SparkSession, folder: str, names):
        super().__init__()
        self._spark, self._folder, self._names = spark, folder, tuple(names)

    def __missing__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        frame = read_table(self._spark, self._folder, name)
        self[name] = frame
        return frame

    def __contains__(self, name) -> bool:
        return name in self._names

    def keys(self):
        return list(self._names)

    def items(self):
        return [(name, self[name]) for name in self._names]

    def values(self):
        return [self[name] for name in self._names]

    def __iter__(self):
        return iter(self._names)


def read_tables(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    """Several raw tables as a dict keyed by table name, read lazily."""
    return TableMap(spark, folder, names or schemas.TABLES)


def read_snapshot(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One snapshot written by the extract job."""
    from healthsync.sinks.files import current_folder

    path = current_folder(spark, f"{folder.rstrip('/')}/{name}")
    if path is None:
        raise FileNotFoundError(f"no snapshot {name} in {folder}")
    return spark.read.schema(schemas.SNAPSHOTS[name]).parquet(path)


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Load a database table or query, split into ranges of a numeric column.

    With ``partition_column`` and bounds, each of ``num_partitions`` tasks reads
    one range, so a large table is pulled in parallel rather than by one task.
    A query is read as a derived table, because Spark splits nothing else.
    """
    is_query = table_or_query.lstrip().lower().startswith("select")
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({table_or_query}) src" if is_query else table_or_query))
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
