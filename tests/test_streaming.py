"""Streams restarted with more input neither lose nor repeat rows."""

from pyspark.sql import functions as F

from healthsync.config import ImportOptions
from healthsync.plans import extract as x
from healthsync.plans import relay
from healthsync.sinks.delivery import FolderDestination
from healthsync.sources.tables import read_table
from healthsync.streaming.grades import stream_grades_snapshot
from healthsync.streaming.relay import stream_relay

AS_OF = "2026-06-30"


def split(table, folder, name, parts):
    """Write an Arrow table as ``parts`` Parquet files ``name-<i>.parquet`` in ``folder``."""
    import os

    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    out = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        out.append(path)
    return out


def arrow(folder, name):
    import pyarrow.parquet as pq

    return pq.read_table(f"{folder}/{name}.parquet")


def stage(files, target):
    """Make the given files visible to a stream by moving them into its folder."""
    import os
    import shutil

    os.makedirs(target, exist_ok=True)
    for path in files:
        shutil.move(path, os.path.join(target, os.path.basename(path)))


def test_grades_stream_restarts_without_loss(spark, small_dir, tmp_path):
    grades = read_table(spark, small_dir, "mdl_grade_grades")
    catalog = read_table(spark, small_dir, "lms_catalog")
    files = split(arrow(small_dir, "mdl_grade_grades"), str(tmp_path / "parts"), "mdl_grade_grades", 4)
    source = str(tmp_path / "source")
    args = dict(output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ckpt"), max_files=1,
                glob="mdl_grade_grades-*.parquet")
    stage(files[:2], source)
    first = stream_grades_snapshot(spark, source, catalog, **args).count()
    stage(files[2:], source)
    out = stream_grades_snapshot(spark, source, catalog, **args)
    stream_grades_snapshot(spark, source, catalog, **args)
    want = x.extract_grades({"mdl_grade_grades": grades, "lms_catalog": catalog})
    assert 0 < first < out.count() == want.count()
    assert out.exceptAll(want).count() == 0 and want.exceptAll(out).count() == 0


def test_relay_stream_restarts_without_resending(spark, small_dir, tmp_path):
    values = read_table(spark, small_dir, "data_values")
    meta = read_table(spark, small_dir, "hmis_metadata")
    files = split(arrow(small_dir, "data_values"), str(tmp_path / "parts"), "data_values", 3)
    source, run = str(tmp_path / "source"), str(tmp_path / "run")
    store = FolderDestination(str(tmp_path / "store"))
    kwargs = dict(as_of=AS_OF, max_files=1, glob="data_values-*.parquet", size=20)
    stage(files[:1], source)
    stream_relay(spark, source, meta, run, store, ImportOptions(), **kwargs)
    stage(files[1:], source)
    got = stream_relay(spark, source, meta, run, store, ImportOptions(), **kwargs)
    want = relay.relay_values(values, meta, None, None, AS_OF)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    receipts = spark.read.parquet(f"{run}/receipts")
    assert receipts.groupBy("stage", "batch_id").count().where("count > 1").count() == 0
    assert receipts.agg(F.sum("records")).first()[0] == want.count()
