"""Jobs over aggregate values, program events and metadata: the relay and
the reporting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthsync.config import BATCH_SIZE, MENTORSHIP, SUPERVISION, ImportOptions
from healthsync.functions import periods
from healthsync.jobs import DEFAULT_AS_OF, tables
from healthsync.operators.batching import batch_payloads as pack
from healthsync.operators.batching import with_row_index
from healthsync.plans import bi, relay, reviews
from healthsync.session import materialize, run_folder
from healthsync.sinks.delivery import ValidatingDestination
from healthsync.sinks.tables import TableFolder, table_names
from healthsync.sources import health
from healthsync.sources import metadata as md

# Source server used by the single-source jobs unless told otherwise.
DEFAULT_SOURCE = "arv"


def _cells_per_period(values: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``values`` per period of ``wanted``; 0 for a period with none.

    The period list is at most a year, so it reaches the scan as a literal
    filter and the count is a partial aggregate.
    """
    names = [r["period"] for r in wanted.select("period").collect()]
    counts = values.where(F.col("period").isin(*names)).groupBy("period").agg(F.count(F.lit(1)).alias("cells"))
    return wanted.join(counts, "period", "left").withColumn("cells", F.coalesce("cells", F.lit(0)).cast("long"))


def trailing_months(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The six full months before the as-of month, with the aggregate cells held for each."""
    wanted = periods.trailing_months(spark, as_of)
    out = _cells_per_period(tables(spark, folder, ["data_values"])["data_values"], wanted)
    return out.select("position", "period", "cells")


def year_months(spark: SparkSession, folder: str, year: int | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly periods of a year (finished months only for the current year) with their cells."""
    year = year or periods._date(as_of).year
    wanted = periods.year_months(spark, year, as_of)
    return _cells_per_period(tables(spark, folder, ["data_values"])["data_values"], wanted).select("period", "cells")


def scan_data_values(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE, start_date=None,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Non-deleted cells of one source server for its listed elements, facilities and window."""
    t = tables(spark, folder, ["data_values", "hmis_metadata"])
    rows = relay.scan_data_values(t["data_values"], t["hmis_metadata"], [source], start_date, as_of)
    return rows.select(*relay.VALUE_COLUMNS)


def relay_filter_and_recode(spark: SparkSession, folder: str, source: str = DEFAULT_SOURCE, start_date=None,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """One source's rows with any listed cell, legacy default combos recoded."""
    t = tables(spark, folder, ["data_values", "hmis_metadata"])
    return relay.filter_and_recode(t["data_values"], t["hmis_metadata"], [source], start_date,
                                   as_of).select(*relay.VALUE_COLUMNS)


def relay_values(spark: SparkSession, folder: str, start_date=None, as_of=DEFAULT_AS_OF, sources=None,
                 send=None, options: ImportOptions | None = None) -> DataFrame:
    """Values relayed from every source server: listed, recent, recoded, never summed.

    The whole relay runs: the selected rows are written once, packed into
    envelopes of at most 5,000 values, delivered (by default to a validating
    destination that commits nothing) and every receipt is checked; the rows
    delivered are returned.
    """
    t = tables(spark, folder, ["data_values", "hmis_metadata"])
    rows = materialize(relay.relay_values(t["data_values"], t["hmis_metadata"], sources, start_date, as_of),
                       "relay-rows")
    relay.deliver_relay(rows, send or ValidatingDestination(), options or ImportOptions(mode="VALIDATE"),
                        f"{run_folder(spark, 'relay')}/receipts")
    return rows


def batch_payloads(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Relay values packed into JSON envelopes of at most 5,000 values each."""
    t = tables(spark, folder, ["data_values", "hmis_metadata"])
    rows = relay.relay_values(t["data_values"], t["hmis_metadata"], None, None, as_of)
    return pack(rows, relay.RECORD_COLUMNS, "dataValues")


def relay_batches_per_source(spark: SparkSession, folder: str, size: int = BATCH_SIZE, as_of=DEFAULT_AS_OF, send=None,
                             options: ImportOptions | None = None, run_dir: str | None = None) -> DataFrame:
    """Relay values in envelopes of one source server each, delivered with a receipt for each.

    By default to a validating destination that commits nothing. Running it
    again with the same ``run_dir`` sends only envelopes that were refused.
    """
    t = tables(spark, folder, ["data_values", "hmis_metadata"])
    rows = relay.relay_values(t["data_values"], t["hmis_metadata"], None, None, as_of)
    return relay.relay_by_source(rows, send or ValidatingDestination(), options or ImportOptions(mode="VALIDATE"),
                                 run_dir or run_folder(spark, "relay"), size)


def upsert_relay_values(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Central values merged with relayed values, one row per cell key; the merged table is written."""
    t = tables(spark, folder, ["data_values", "hmis_metadata"])
    values, meta = t["data_values"], t["hmis_metadata"]
    central = values.where((F.col("source") == "central") & health.not_deleted())
    return materialize(relay.upsert_relay_values(central, relay.relay_values_full(values, meta, None, None, as_of)),
                       "central-values")


def relay_withdrawals(spark: SparkSession, folder: str, sources=None) -> DataFrame:
    """Relayed values that their source has since deleted, to be deleted from the central store too."""
    t = tables(spark, folder, ["data_values", "hmis_metadata"])
    return relay.relay_withdrawals(t["data_values"], t["hmis_metadata"], sources)


def country_totals(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The central store's totals per element and country for each quarter and year."""
    meta = tables(spark, folder, ["hmis_metadata"])["hmis_metadata"]
    return relay.country_totals(upsert_relay_values(spark, folder, as_of), meta)


def supervision_gaps(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """When each facility due for supervision was last visited and how long it has gone without a visit."""
    t = tables(spark, folder, ["tracker_events", "hmis_metadata"])
    return reviews.supervision_gaps(t["tracker_events"], t["hmis_metadata"], as_of)


def late_value_report(spark: SparkSession, folder: str, lag_days: int = 60) -> DataFrame:
    """Monthly cells per source and period, and how many were entered late."""
    return relay.late_value_report(tables(spark, folder, ["data_values"])["data_values"], lag_days)


def explode_members(spark: SparkSession, folder: str) -> DataFrame:
    """Org units of every program, org-unit group and dataset as flat pairs."""
    return md.members(tables(spark, folder, ["hmis_metadata"])["hmis_metadata"])


def option_tables(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """One row per option of every option set; also replaces one table per option set."""
    meta = tables(spark, folder, ["hmis_metadata"])["hmis_metadata"]
    target = TableFolder(spark, output_dir or run_folder(spark, "option-tables"))
    bi.write_option_tables(target, meta)
    target.publish()
    return bi.option_tables(meta)


def export_row_index(spark: SparkSession, folder: str, option_set: str = "POSITION", output_dir: str | None = None) -> DataFrame:
    """Options of one set numbered by code, then name, then uid; also replaces the set's table."""
    rows = bi.option_tables(tables(spark, folder, ["hmis_metadata"])["hmis_metadata"])
    options = rows.where(F.col("option_set") == option_set)
    numbered = with_row_index(options, [F.col("code").asc_nulls_first(), F.col("name").asc_nulls_first(),
                                        F.col("uid").asc_nulls_first()])
    numbered = materialize(numbered.select("id", "option_set", "code", "name", "uid"), "row-index")
    target = TableFolder(spark, output_dir or run_folder(spark, "exported-table"))
    target.add(table_names([option_set])[option_set], numbered)
    target.publish()
    return numbered


def dataset_tables(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, output_dir: str | None = None) -> DataFrame:
    """Central aggregate values of each dataset's elements and facilities, with names; also replaces one table per dataset."""
    t = tables(spark, folder, ["data_values", "hmis_metadata"])
    rows = materialize(bi.dataset_tables(t["data_values"], t["hmis_metadata"], as_of), "dataset-rows")
    target = TableFolder(spark, output_dir or run_folder(spark, "dataset-tables"))
    bi.write_dataset_tables(target, rows, t["hmis_metadata"])
    target.publish()
    return rows.drop("dataset_uid")


def flatten_program_events(spark: SparkSession, folder: str, program: str = SUPERVISION,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """One wide reporting table of a program's events, a typed column per element."""
    t = tables(spark, folder, ["tracker_events", "hmis_metadata"])
    return bi.flatten_program_events(t["tracker_events"], t["hmis_metadata"], program, as_of)


def attach_entity_attributes(spark: SparkSession, folder: str, program: str = MENTORSHIP,
                             as_of=DEFAULT_AS_OF) -> DataFrame:
    """A registration program's events with attributes of their person at the same org unit."""
    t = tables(spark, folder, ["tracker_events", "tracked_entities", "hmis_metadata"])
    meta = t["hmis_metadata"]
    rows = bi.program_events(t["tracker_events"], md.uid_of(meta, "program", program), as_of)
    flat = rows.select(F.col("event").alias("event_id"), F.col("trackedEntity").alias("tracked_entity"),
                       F.col("orgUnit").alias("ou_id"))
    entities = health.scan_entities(t["tracked_entities"], meta)
    return bi.attach_entity_attributes(flat, entities)


def program_tables(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, output_dir: str | None = None) -> DataFrame:
    """Replace one wide table per program and return what was written."""
    t = tables(spark, folder, ["tracker_events", "tracked_entities", "hmis_metadata"])
    meta = t["hmis_metadata"]
    target = TableFolder(spark, output_dir or run_folder(spark, "program-tables"))
    written = bi.write_program_tables(target, t["tracker_events"], health.scan_entities(t["tracked_entities"], meta), meta, as_of)
    target.publish()
    codes = {r["uid"]: r["code"] or r["uid"] for r in md.rows_of(meta, "program")}
    names = table_names(codes)
    return spark.createDataFrame([(codes[uid], names[uid], *sizes) for uid, sizes in written.items()],
                                 "program string, table_name string, rows long, columns int")


def refresh_reporting(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, output_dir: str | None = None) -> DataFrame:
    """Rebuild every option-set, program and dataset table of the reporting database and list what was written.

    The tables lie in ``option_sets``, ``programs`` and ``datasets`` below ``output_dir``. Each group
    replaces the last run's once it is complete.
    """
    t = tables(spark, folder, ["tracker_events", "tracked_entities", "data_values", "hmis_metadata"])
    meta = t["hmis_metadata"]
    output_dir = output_dir or run_folder(spark, "reporting")
    options, programs, datasets = (TableFolder(spark, f"{output_dir}/{kind}") for kind in ("option_sets", "programs", "datasets"))
    long = materialize(bi.dataset_tables(t["data_values"], meta, as_of), "dataset-rows")
    entities = health.scan_entities(t["tracked_entities"], meta)
    written = {"option_set": bi.write_option_tables(options, meta),
               "program": {uid: rows for uid, (rows, _) in bi.write_program_tables(programs, t["tracker_events"], entities, meta, as_of).items()},
               "dataset": bi.write_dataset_tables(datasets, long, meta)}
    for target in (options, programs, datasets):
        target.publish()
    named = {r["uid"]: r["code"] if r["kind"] == "program" else r["name"] for r in md.index(meta)}
    return spark.createDataFrame([(kind, uid, named[uid], rows) for kind, found in written.items() for uid, rows in found.items()],
                                 "kind string, uid string, name string, rows long")


def reporting_rates(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per dataset and month, how many of its assigned facilities reported and how much of the form they filled in."""
    t = tables(spark, folder, ["data_values", "hmis_metadata"])
    return bi.reporting_rates(t["data_values"], t["hmis_metadata"], as_of)
