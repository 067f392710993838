"""File sinks: snapshots and payload folders.

Nothing here deletes: what replaces a folder is written beside it and then takes
its place, the former goes to a folder that plain reads skip, and run-folder
outputs must not exist yet.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster uses."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` unless it exists."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def complete_parts(spark: SparkSession, folder: str, prefix: str, marker: str = "_SUCCESS") -> list[str]:
    """Folders below ``folder`` named ``<prefix>...`` whose writing was finished, in order of name."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
    paths = [f"{folder.rstrip('/')}/{name}" for name in names if name.startswith(prefix)]
    return [path for path in paths if exists(spark, f"{path}/{marker}")]


REPLACED = "_replaced"  # plain reads skip folders whose names start with an underscore


def put_in_place(spark: SparkSession, written: str, target: str) -> None:
    """Give the finished folder ``written`` the place of ``target``, which need not exist.

    The former ``target`` moves to ``_replaced`` beside it. Whoever reads
    ``target`` sees all of the old rows or all of the new ones, also after a
    run that stopped while it was writing.
    """
    parent, _, name = target.rstrip("/").rpartition("/")
    fs, place = _fs(spark, target)
    moves = [(written, place)]
    if fs.exists(place):
        former = f"{parent}/{REPLACED}/{name}-{new_version()}"
        fs.mkdirs(_fs(spark, f"{parent}/{REPLACED}")[1])
        moves.insert(0, (target, _fs(spark, former)[1]))
    for source, goal in moves:
        if not fs.rename(_fs(spark, source)[1], goal):
            raise OSError(f"could not move {source} to {goal}")


def current_folder(spark: SparkSession, target: str) -> str | None:
    """``target``, or the last one it had if a run stopped between the two moves of ``put_in_place``."""
    if exists(spark, target):
        return target
    parent, _, name = target.rstrip("/").rpartition("/")
    former = complete_parts(spark, f"{parent}/{REPLACED}", f"{name}-")
    return former[-1] if former else None


def write_snapshot(df: DataFrame, folder: str, name: str, csv: bool = True) -> int:
    """Replace snapshot ``name`` in ``folder``, optionally with a CSV copy in ``<name>_csv``.

    The CSV copy is written from the saved Parquet, so the query behind
    ``df`` runs once. Returns the number of rows written.
    """
    folder, version = folder.rstrip("/"), new_version()
    fresh = f"{folder}/_new-{name}-{version}"
    df.write.mode("errorifexists").parquet(fresh)
    spark = df.sparkSession
    saved = spark.read.schema(df.schema).parquet(fresh)
    rows = saved.count()
    if csv:
        saved.write.mode("errorifexists").option("header", True).csv(f"{fresh}_csv")
        put_in_place(spark, f"{fresh}_csv", f"{folder}/{name}_csv")
    put_in_place(spark, fresh, f"{folder}/{name}")
    return rows


def write_payload(df: DataFrame, run_dir: str, name: str) -> str:
    """Keep a payload as JSON Lines in ``<run_dir>/<name>``, which must be new; null fields are written."""
    path = f"{run_dir.rstrip('/')}/{name}"
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    return path


def read_payload(spark, path: str, schema) -> DataFrame:
    """Read a payload folder back with the schema it was written with."""
    return spark.read.schema(schema).json(path)
