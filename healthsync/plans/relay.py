"""The relay: select, recode and batch aggregate values of the country servers.

All sources are handled in one pass: the per-source element and org-unit
lists are small tables joined on the source code, rather than one job per
country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthsync.config import DEFAULT_COMBO_CODE, LEGACY_COMBO_CODES
from healthsync.functions.periods import window_period_list
from healthsync.sources import metadata as md
from healthsync.sources.health import not_deleted

VALUE_COLUMNS = ["source", "dataElement", "period", "orgUnit", "categoryOptionCombo", "value",
                 "attributeOptionCombo"]
RECORD_COLUMNS = ["dataElement", "period", "orgUnit", "categoryOptionCombo", "value"]


def relay_sources(meta: DataFrame, codes=None) -> DataFrame:
    """(source, group_uid, members) of the relay source rows, optionally only ``codes``."""
    rows = md.of_kind(meta, "relay_source")
    if codes:
        rows = rows.where(F.col("code").isin(*codes))
    return rows.select(F.col("code").alias("source"), F.col("parent").alias("group_uid"), "members")


def source_elements(meta: DataFrame, codes=None) -> DataFrame:
    """(source, dataElement): listed elements, blanks dropped. Repeats are left
    in: every use is a semi join or a set, which collapses them."""
    rows = (relay_sources(meta, codes).select("source", F.explode("members").alias("dataElement"))
            .where(F.col("dataElement").isNotNull() & (F.col("dataElement") != "")))
    return rows


def source_element_lists(meta: DataFrame, codes=None) -> DataFrame:
    """(source, elements): each source's listed elements as one array."""
    lists = source_elements(meta, codes).groupBy("source").agg(F.collect_set("dataElement").alias("elements"))
    return lists


def source_org_units(meta: DataFrame, codes=None) -> DataFrame:
    """(source, orgUnit): org units of each source's org-unit group, read from the destination."""
    groups = md.of_kind(meta, "org_unit_group").select(F.col("uid").alias("group_uid"), "org_units")
    units = (relay_sources(meta, codes).join(groups, "group_uid")
             .select("source", F.explode("org_units").alias("orgUnit")))
    return units


def period_list(spark: SparkSession, start_date, as_of) -> list[str]:
    """The window's periods; at most a few hundred months, so a literal list
    that reaches the Parquet scan as a pushed-down filter."""
    return window_period_list(start_date, as_of)


def scan_data_values(values: DataFrame, meta: DataFrame, codes, start_date=None, as_of=None,
                     filter_elements: bool = True) -> DataFrame:
    """Non-deleted cells of the given sources for listed elements, their
    group's org units and the period window. Repeats stay."""
    periods = period_list(values.sparkSession, start_date, as_of)
    rows = (values.where(F.col("source").isin(*codes) & F.col("period").isin(*periods) & not_deleted())
            .join(source_org_units(meta, codes), ["source", "orgUnit"], "left_semi"))
    if filter_elements:
        rows = rows.join(source_elements(meta, codes), ["source", "dataElement"], "left_semi")
    return rows


def filter_any_cell(df: DataFrame, lists: DataFrame, cols=VALUE_COLUMNS) -> DataFrame:
    """Rows where any cell equals an element listed for the row's source."""
    j = df.join(lists, "source", "inner")
    return j.where(F.arrays_overlap("elements", F.array(*[F.col(c).cast("string") for c in cols]))).drop("elements")


def recode_cells(df: DataFrame, mapping: dict, cols=None) -> DataFrame:
    """Replace whole cells equal to a key of ``mapping`` in every column; no summing."""
    cols = cols or [c for c, t in df.dtypes if t == "string"]
    out = {}
    for c in cols:
        expr = F.col(c)
        for old, new in mapping.items():
            expr = F.when(F.col(c) == old, F.lit(new)).otherwise(expr)
        out[c] = expr
    return df.withColumns(out)


def combo_mapping(meta: DataFrame) -> dict:
    """Legacy default combo uid -> default combo uid."""
    combos = md.codes(meta, "category_option_combo")
    default = combos.get(DEFAULT_COMBO_CODE)
    return {combos[c]: default for c in LEGACY_COMBO_CODES if c in combos and default}


def filter_and_recode(values: DataFrame, meta: DataFrame, codes, start_date=None, as_of=None) -> DataFrame:
    """Cells of the window in any-cell-listed rows, legacy combos recoded."""
    scanned = scan_data_values(values, meta, codes, start_date, as_of, filter_elements=False)
    kept = filter_any_cell(scanned.select(*VALUE_COLUMNS, "lastUpdated"), source_element_lists(meta, codes))
    return recode_cells(kept, combo_mapping(meta), VALUE_COLUMNS)


def all_sources(meta: DataFrame) -> list[str]:
    """Codes of every relay source in the metadata."""
    return sorted(md.codes(meta, "relay_source"))


def relay_values_full(values: DataFrame, meta: DataFrame, codes=None, start_date=None,
                      as_of=None) -> DataFrame:
    """Selected, recoded values of every source, keeping lastUpdated for merging.

    The element semi join already keeps only rows whose element is listed,
    which satisfies the any-cell rule, so no second join is needed.
    """
    codes = codes or all_sources(meta)
    scanned = scan_data_values(values, meta, codes, start_date, as_of, filter_elements=True)
    return recode_cells(scanned.select(*VALUE_COLUMNS, "lastUpdated"), combo_mapping(meta), VALUE_COLUMNS)


def relay_values(values: DataFrame, meta: DataFrame, codes=None, start_date=None, as_of=None) -> DataFrame:
    """Rows to relay: source and the five payload fields. Never summed."""
    return relay_values_full(values, meta, codes, start_date, as_of).select("source", *RECORD_COLUMNS)


def upsert_relay_values(central: DataFrame, relayed: DataFrame) -> DataFrame:
    """Merge relayed values into the central store, one row per cell key.

    A key with relayed values takes the relayed value last updated, ties to
    the greatest value, null last; other keys keep the central value chosen
    the same way. An aggregate of a ranking struct, so each key reduces
    on the map side before the shuffle; rerunning gives the same table.
    """
    key = ["dataElement", "period", "orgUnit", "categoryOptionCombo"]
    both = (central.select(*key, "value", "lastUpdated", F.lit(0).alias("__relay"))
            .unionByName(relayed.select(*key, "value", "lastUpdated", F.lit(1).alias("__relay"))))
    rank = F.struct("__relay", "lastUpdated", F.col("value").isNotNull().alias("__has"), "value")
    best = both.groupBy(*key).agg(F.max(rank).alias("__b"))
    return best.select(*key, F.col("__b.value").alias("value"),
                       F.when(F.col("__b.__relay") == 1, "relay").otherwise("central").alias("origin"))


def late_value_report(values: DataFrame, lag_days: int = 60) -> DataFrame:
    """Monthly cells per source and period, and how many were entered more
    than ``lag_days`` after the last day of their month."""
    from healthsync.functions.periods import MONTHLY_PERIOD
    from healthsync.functions.times import parse_ts

    rows = values.where(F.col("period").rlike(MONTHLY_PERIOD) & not_deleted())
    month_end = F.last_day(F.try_to_date(F.concat("period", F.lit("01")), "yyyyMMdd"))
    late = F.datediff(F.to_date(parse_ts("created")), month_end) > lag_days
    return rows.groupBy("source", "period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_rows"))


CALENDAR_MONTH = r"\A[0-9]{4}(0[1-9]|1[0-2])\z"
NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"


def relay_withdrawals(values: DataFrame, meta: DataFrame, codes=None) -> DataFrame:
    """Cells that the relay has sent or could have sent and whose source has since deleted every row of them.

    Legacy combos are recoded first, so a value that was entered again under
    the default combo isn't withdrawn.
    """
    codes = codes or all_sources(meta)
    key = ["source", "dataElement", "period", "orgUnit", "categoryOptionCombo"]
    rows = (values.where(F.col("source").isin(*codes) & F.col("period").rlike(CALENDAR_MONTH))
            .join(source_org_units(meta, codes), ["source", "orgUnit"], "left_semi")
            .join(source_elements(meta, codes), ["source", "dataElement"], "left_semi"))
    cells = recode_cells(rows.select(*key, "deleted", "lastUpdated"), combo_mapping(meta), key).groupBy(*key).agg(
        F.bool_and(~not_deleted()).alias("gone"), F.max("lastUpdated").alias("lastUpdated"))
    return cells.where("gone").drop("gone")


def country_totals(central: DataFrame, meta: DataFrame) -> DataFrame:
    """Totals of the central store per element, country, quarter and year, and over all countries (``ALL``).

    Texts that aren't plain numbers don't count. Cells are added up per
    facility and quarter before they are spread over years and countries.
    """
    year, month = F.substring("period", 1, 4), F.substring("period", 5, 2).cast("int")
    quarters = (central.where(F.col("period").rlike(CALENDAR_MONTH) & F.col("value").rlike(NUMBER))
                .groupBy("dataElement", "orgUnit", year.alias("year"), F.ceil(month / 3).cast("string").alias("quarter"))
                .agg(F.sum(F.col("value").cast("double")).alias("total")))
    placed = quarters.join(meta.select(F.col("uid").alias("orgUnit"), "parent"), "orgUnit", "left")
    spread = (placed.withColumn("country", F.explode(F.array(F.coalesce("parent", F.lit("NONE")), F.lit("ALL"))))
              .withColumn("period", F.explode(F.array(F.concat("year", F.lit("Q"), "quarter"), "year"))))
    return spread.groupBy("dataElement", "country", "period").agg(
        F.sum("total").alias("total"), F.count_distinct("orgUnit").alias("facilities"))


def run_relay(values: DataFrame, meta: DataFrame, send, options, receipts_dir: str, codes=None,
              start_date=None, as_of=None, size: int = 5000) -> DataFrame:
    """The whole relay: select and recode every source's values, pack them in
    envelopes of at most ``size`` values, deliver them and check the receipts.

    Receipts are written once to ``receipts_dir`` and returned; a receipt
    that is not OK fails the run.
    """
    return deliver_relay(relay_values(values, meta, codes, start_date, as_of), send, options, receipts_dir, size)


def deliver_relay(rows: DataFrame, send, options, receipts_dir: str, size: int = 5000) -> DataFrame:
    """Pack selected relay rows into envelopes of at most ``size`` values,
    deliver them, write the receipts once and fail on one that is not OK."""
    from healthsync.operators.batching import batch_payloads
    from healthsync.sinks import delivery

    batches = batch_payloads(rows, RECORD_COLUMNS, "dataValues", size)
    receipts = delivery.write_receipts(delivery.deliver_batches(batches, send, options, "relay"), receipts_dir)
    delivery.check_import(delivery.import_summary(receipts))
    return receipts


def relay_by_source(rows: DataFrame, send, options, run_dir: str, size: int = 5000) -> DataFrame:
    """Deliver relay rows in envelopes of one source server each; return the envelopes.

    Envelopes are packed once per run folder. Every envelope is tried, whatever
    happens to those of other sources, and has a receipt that names its source.
    Then the run fails if any was refused; running it again with the same
    folder sends only envelopes without an OK receipt.
    """
    from healthsync.operators.batching import batch_payloads
    from healthsync.sinks import delivery
    from healthsync.sinks.files import complete_parts, new_version

    spark = rows.sparkSession
    if not complete_parts(spark, run_dir, "envelopes="):
        batch_payloads(rows, RECORD_COLUMNS, "dataValues", size, by="source").write.mode("errorifexists").parquet(
            f"{run_dir}/envelopes={new_version()}")
    envelopes = spark.read.parquet(complete_parts(spark, run_dir, "envelopes=")[0])
    waiting = envelopes.withColumn("stage", F.concat(F.lit("relay-"), F.coalesce("source", F.lit("unknown"))))
    done = delivery.read_receipts(spark, f"{run_dir}/receipts")
    if done is not None:
        waiting = waiting.join(delivery.accepted(done, options).select("stage", "batch_id").distinct(),
                               ["stage", "batch_id"], "left_anti")
    sent = delivery.write_receipts(delivery.deliver_batches(waiting, send, options, "relay"), f"{run_dir}/receipts")
    delivery.check_import(delivery.import_summary(sent))
    return envelopes
