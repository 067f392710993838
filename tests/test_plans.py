"""Whole-job properties: empty inputs, row accounting and physical plans."""

import os
import shutil

import pytest

from healthsync import schemas
from healthsync.jobs import  persons, reporting
from healthsync.plans.sync import plan_rows

FACT_TABLES = [n for n in schemas.TABLES if n not in ("lms_catalog", "hmis_metadata")]


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    """The catalogue and metadata of the small tables, with every other table empty."""
    folder = tmp_path_factory.mktemp("empty")
    for name in ("lms_catalog", "hmis_metadata"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), folder / f"{name}.parquet")
    for name in FACT_TABLES:
        spark.createDataFrame([], schemas.TABLES[name]).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_trailing_months_on_empty_values(spark, empty_dir):
    rows = reporting.trailing_months(spark, empty_dir).collect()
    assert len(rows) == 6 and all(r["cells"] == 0 for r in rows)


def test_moved_users_are_those_that_preparation_leaves_out(spark, small_dir):
    moved = persons.transfer_plan(spark, small_dir)
    counts = {r["reason"]: r["rows"] for r in persons.stage_counts(spark, small_dir).collect()}
    assert moved.count() == counts.get("moved_user", 0) > 0
    assert moved.join(persons.prepare_users(spark, small_dir), "user_id", "left_semi").isEmpty()


def test_withdrawn_values_are_never_relayed(spark, small_dir):
    key = ["source", "dataElement", "period", "orgUnit", "categoryOptionCombo"]
    withdrawn = reporting.relay_withdrawals(spark, small_dir)
    assert withdrawn.join(reporting.relay_values(spark, small_dir), key, "left_semi").isEmpty()


def test_country_totals_add_up(spark, small_dir):
    totals = {(r["dataElement"], r["country"], r["period"]): r["total"] for r in reporting.country_totals(spark, small_dir).collect()}
    years, countries = {}, {}
    for (element, country, period), total in totals.items():
        if "Q" in period:
            years[element, country, period[:4]] = years.get((element, country, period[:4]), 0) + total
        if country != "ALL":
            countries[element, "ALL", period] = countries.get((element, "ALL", period), 0) + total
    assert years == pytest.approx({k: v for k, v in totals.items() if "Q" not in k[2]})
    assert countries == pytest.approx({k: v for k, v in totals.items() if k[1] == "ALL"})
