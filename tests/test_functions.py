"""Edge cases of the column rules, on rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from healthsync.functions.pairs import last_value, unpivot_pairs
from healthsync.functions.periods import months_between_dates, trailing_months, year_months
from healthsync.functions.text import (completion_code, course_category, course_stage, decode_gender,
                                       digits_to_long, map_codes, percent_score, sister_flag,
                                       unassigned_to_null)
from healthsync.functions.times import epoch_to_timestamp, format_ts, parse_ts
from healthsync.functions.uid import assign_uid, hash_uid


def test_uid_of_known_key(spark):
    row = spark.range(1).select(hash_uid("entity", F.lit(1)).alias("u")).first()
    assert row["u"] == "DCetgI99A9o"


def test_uid_keeps_existing_and_encodes_nulls(spark):
    df = spark.createDataFrame([("abc", 1), ("", 1), (None, 1), (None, None)], "e string, k long")
    got = [r["u"] for r in df.select(assign_uid("e", "entity", "k").alias("u")).collect()]
    assert got[0] == "abc"
    assert got[1] == got[2] == "DCetgI99A9o"
    assert got[3] != got[2] and len(got[3]) == 11 and got[3][0].isalpha()


def test_percent_score_rounds_half_up_in_decimal(spark):
    df = spark.createDataFrame([(Decimal("2"), Decimal("3")), (Decimal("1.005"), Decimal("100")),
                                (Decimal("5"), Decimal("0")), (None, Decimal("1"))],
                               "r decimal(10,5), m decimal(10,5)")
    got = [r["s"] for r in df.select(percent_score("r", "m").alias("s")).collect()]
    assert got == [66.67, 1.01, None, None]


def test_course_category(spark):
    df = spark.createDataFrame([("a-Mgt-b-Med-c",), ("x-mgt-y",), ("x Med y",), (None,)], "n string")
    got = [r["c"] for r in df.select(course_category("n").alias("c")).collect()]
    assert got == ["MEDICAL", "MANAGEMENT", None, None]


def test_course_stage(spark):
    names = ["Pre-test", "Pré test", "Pré test", "Pre and Post", "Post test", "post-test",
             "PRE test", "Pretest", "pre_test", "Prévention", "Postnatal", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r["s"] for r in df.select(course_stage("n").alias("s")).collect()]
    assert got == ["PRE_TEST"] * 4 + ["POST_TEST"] * 2 + [None] * 6


def test_profile_decoding(spark):
    df = spark.createDataFrame([("1", "UnAssigned", 1), ("2", "x" * 120, 0), ("x", "Nurse ", None), (None, None, None)],
                               "g string, c string, s long")
    got = df.select(decode_gender("g").alias("g"), unassigned_to_null("c").alias("c"),
                    sister_flag("s").alias("s")).collect()
    assert [r["g"] for r in got] == ["Male", "Female", None, None]
    assert [r["c"] for r in got] == [None, "x" * 100, "Nurse ", None]
    assert [r["s"] for r in got] == ["YES", "NO", "NO", "NO"]


def test_map_codes_defaults(spark):
    df = spark.createDataFrame([("Female",), (None,), ("Active",)], "g string")
    got = df.select(map_codes("g", {"Female": "FEMALE"}, "UNKNOWN").alias("a"),
                    map_codes("g", {"Intensive": "ACTIVE"}, None).alias("b")).collect()
    assert [r["a"] for r in got] == ["FEMALE", "UNKNOWN", "UNKNOWN"]
    assert [r["b"] for r in got] == [None, None, None]


def test_completion_code(spark):
    df = spark.createDataFrame([(None,), (0,), (1,), (2,), (3,)], "s long")
    assert [r["c"] for r in df.select(completion_code("s").alias("c")).collect()] == ["0", "0", "1", "1", "1"]


def test_digits_to_long(spark):
    df = spark.createDataFrame([("007",), ("-3",), ("1.5",), ("",), ("½",), ("99999999999999999999",)], "v string")
    assert [r["n"] for r in df.select(digits_to_long("v").alias("n")).collect()] == [7, -3, None, None, None, None]


def test_last_value_of_pairs(spark):
    df = spark.createDataFrame([([("a", "1"), ("b", "2"), ("a", "3")],), ([],), (None,)],
                               "l array<struct<id:string,value:string>>")
    got = df.select(last_value("l", "id", "a").alias("a"), last_value("l", "id", "z").alias("z")).collect()
    assert [r["a"] for r in got] == ["3", None, None]
    assert [r["z"] for r in got] == [None, None, None]


def test_unpivot_then_pivot_round_trip(spark):
    df = spark.createDataFrame([("x", None), (None, None), ("p", "q")], "a string, b string")
    packed = df.select(unpivot_pairs([("A", F.col("a")), ("B", F.col("b"))], "id").alias("l"))
    back = packed.select(last_value("l", "id", "A").alias("a"), last_value("l", "id", "B").alias("b"))
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in df.collect()]
    assert [len(r["l"]) for r in packed.collect()] == [1, 0, 2]


def test_times_are_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(0, "2024-03-10T02:30:00.123"), (1600000000, "bad")], "s long, t string")
        got = df.select(epoch_to_timestamp("s").alias("e"), parse_ts("t").alias("p")).collect()
        assert got[0]["e"] == dt.datetime(1970, 1, 1) and got[1]["e"] == dt.datetime(2020, 9, 13, 12, 26, 40)
        assert got[0]["p"] == dt.datetime(2024, 3, 10, 2, 30, 0, 123000) and got[1]["p"] is None
        text = df.select(format_ts(parse_ts("t")).alias("f")).collect()
        assert [r["f"] for r in text] == ["2024-03-10T02:30:00.123", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_periods(spark):
    assert [r["period"] for r in trailing_months(spark, "2024-03-31").collect()] == \
        ["202309", "202310", "202311", "202312", "202401", "202402"]
    assert [r["period"] for r in trailing_months(spark, "2024-01-05").collect()][0] == "202307"
    assert year_months(spark, 2024, "2024-01-15").count() == 0
    assert year_months(spark, 2023, "2024-01-15").count() == 12
    assert year_months(spark, 2025, "2024-01-15").count() == 0
    assert [r["period"] for r in year_months(spark, 2024, "2024-04-01").collect()] == ["202401", "202402", "202403"]
    assert [r["period"] for r in months_between_dates(spark, "2024-01-15", "2024-04-30").collect()] == \
        ["202402", "202403", "202404"]


def test_lookups_follow_rewritten_metadata(spark, tmp_path):
    from healthsync.schemas import HEALTH
    from healthsync.sources import metadata as md

    path = str(tmp_path / "hmis_metadata.parquet")

    def program(uid):
        # one made-up program row
        return spark.createDataFrame([(uid, "program", "Digital", "LEARNING", None, None, None, None, None, None)],
                                     HEALTH["hmis_metadata"])

    program("OLDuid00001").write.parquet(path)
    assert md.uid_of(spark.read.schema(HEALTH["hmis_metadata"]).parquet(path), "program", "LEARNING") == "OLDuid00001"
    program("NEWuid00002").write.mode("overwrite").parquet(path)
    assert md.uid_of(spark.read.schema(HEALTH["hmis_metadata"]).parquet(path), "program", "LEARNING") == "NEWuid00002"
