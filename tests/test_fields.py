"""Required fields, schema conforming, test-category exclusion and the relay run."""

import pytest
from pyspark.sql import types as T

from healthsync.config import ImportOptions
from healthsync.operators.fields import conform_schema, exclude_category, require_fields
from healthsync.plans import relay
from healthsync.sinks.delivery import ImportFailed, ValidatingDestination
from healthsync.sources.tables import read_table


def test_require_fields(spark):
    df = spark.createDataFrame([("a", 1), ("", 2), (None, 3)], "ou string, n long")
    assert [r["n"] for r in require_fields(df, ["ou"]).collect()] == [1, 2]
    assert [r["n"] for r in require_fields(df, ["ou"], allow_empty=False).collect()] == [1]


def test_conform_schema(spark):
    df = spark.createDataFrame([("7", "x")], "a string, extra string")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    out = conform_schema(df, schema)
    assert out.dtypes == [("a", "bigint"), ("b", "string")]
    assert tuple(out.first()) == (7, None)


def test_exclude_category(spark):
    df = spark.createDataFrame([(54,), (None,), (3,)], "module long")
    assert [r["module"] for r in exclude_category(df).collect()] == [3]


def test_relay_run_delivers_every_row(spark, small_dir, tmp_path):
    values = read_table(spark, small_dir, "data_values")
    meta = read_table(spark, small_dir, "hmis_metadata")
    receipts = relay.run_relay(values, meta, ValidatingDestination(), ImportOptions(mode="VALIDATE"),
                               str(tmp_path / "receipts"), as_of="2026-06-30", size=50)
    want = relay.relay_values(values, meta, None, None, "2026-06-30").count()
    assert receipts.groupBy().sum("records").first()[0] == want
    assert receipts.where("records > 50").count() == 0


def test_relay_run_fails_on_bad_receipt(spark, small_dir, tmp_path):
    values = read_table(spark, small_dir, "data_values")
    meta = read_table(spark, small_dir, "hmis_metadata")

    def refuse(payload, options, change_type=None):
        return {"status": "ERROR", "stats": {}}

    with pytest.raises(ImportFailed):
        relay.run_relay(values, meta, refuse, ImportOptions(), str(tmp_path / "receipts"), as_of="2026-06-30")
