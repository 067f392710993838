"""The extract job replaces snapshots without deleting the earlier ones."""

import os

import pytest
from pyspark.sql import functions as F

from healthsync.plans import extract as x
from healthsync.sinks.files import write_snapshot
from healthsync.sources.tables import read_snapshot, read_tables


def test_refresh_reports_shrinking_snapshots(spark, small_dir, mid_dir, tmp_path):
    out = str(tmp_path / "snapshots")
    first = {r["name"]: r for r in x.extract_snapshots(spark, read_tables(spark, mid_dir), out).collect()}
    assert all(r["old_rows"] == 0 and not r["shrank"] for r in first.values())
    second = {r["name"]: r for r in x.extract_snapshots(spark, read_tables(spark, small_dir), out).collect()}
    assert second["grades"]["old_rows"] == first["grades"]["new_rows"]
    assert second["grades"]["shrank"] and second["users"]["shrank"]
    assert not second["courses"]["shrank"]
    latest = spark.read.parquet(f"{out}/grades")
    assert latest.count() == second["grades"]["new_rows"]
    want = x.extract_grades(read_tables(spark, small_dir))
    assert latest.exceptAll(want).count() == 0 and want.exceptAll(latest).count() == 0
    assert os.path.isdir(tmp_path / "snapshots" / "grades_csv")
    assert spark.read.option("header", True).csv(f"{out}/grades_csv").count() == want.count()

    # A run that stopped between moving the old snapshot away and the new one in.
    kept = [f for f in os.listdir(tmp_path / "snapshots" / "_replaced") if f.startswith("grades-")]
    assert len(kept) == 1
    os.rename(tmp_path / "snapshots" / "grades", tmp_path / "snapshots" / "_new-grades")
    assert read_snapshot(spark, out, "grades").count() == first["grades"]["new_rows"]


def test_a_failed_write_leaves_the_old_snapshot(spark, tmp_path):
    write_snapshot(spark.range(3), str(tmp_path), "numbers")
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up"):
        write_snapshot(broken, str(tmp_path), "numbers")
    assert spark.read.parquet(f"{tmp_path}/numbers").count() == 3
