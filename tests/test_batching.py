"""Dense row numbering and payload batches obey their laws."""

import json

from pyspark.sql import functions as F

from healthsync.operators.batching import batch_payloads, with_row_index


def test_row_index_is_dense_and_ordered(spark):
    df = spark.range(0, 2500, 1, 7).select((F.col("id") * 7919 % 2500).alias("k"), F.lit("x").alias("v"))
    out = with_row_index(df, ["k"]).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(2500))
    assert all(r["id"] == r["k"] for r in out)


def test_row_index_handles_dotted_names_and_empty(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2)], "`a.b` string, n long")
    assert [r["id"] for r in with_row_index(df, ["a.b"]).orderBy("n").collect()] == [1, 0]
    assert with_row_index(df.where("n > 5"), ["n"]).count() == 0


def test_batches_cover_every_row_once(spark):
    # 5,001 rows with repeats and nulls, made up for the test
    rows = spark.range(5001).select(F.when(F.col("id") % 3 == 0, None).otherwise(F.lit("e")).alias("dataElement"),
                                    (F.col("id") % 10).cast("string").alias("value"))
    batches = batch_payloads(rows, ["dataElement", "value"], "dataValues", size=5000).collect()
    assert sorted(b["records"] for b in batches) == [1, 5000]
    total = 0
    for b in batches:
        doc = json.loads(b["payload"])
        assert list(doc) == ["dataValues"] and len(doc["dataValues"]) == b["records"]
        assert all(set(r) == {"dataElement", "value"} for r in doc["dataValues"])
        total += b["records"]
    assert total == 5001


def test_no_rows_no_batches(spark):
    empty = spark.createDataFrame([], "dataElement string, value string")
    assert batch_payloads(empty, ["dataElement", "value"]).count() == 0


def test_batches_by_value_number_each_value_from_zero(spark):
    # A frequent, a rare and a missing source, made up for the test
    source = F.when(F.col("id") % 100 == 0, "rare").when(F.col("id") % 100 != 1, "frequent")
    rows = spark.range(0, 3000, 1, 7).select(F.col("id").alias("n"), source.alias("source"))
    batches = batch_payloads(rows, ["n"], "values", size=500, by="source").collect()
    assert sorted((b["source"] or "", b["batch_id"], b["records"]) for b in batches) == [
        ("", 0, 30), *[("frequent", i, 500) for i in range(5)], ("frequent", 5, 440), ("rare", 0, 30)]
    assert sorted(r["n"] for b in batches for r in json.loads(b["payload"])["values"]) == list(range(3000))


def test_rows_of_one_value_are_not_gathered_in_one_task(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table too large to be broadcast
    try:
        rows = spark.range(1000).select("id", F.lit("create").alias("change_type"))
        plan = batch_payloads(rows, ["id"], size=100, by="change_type")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
