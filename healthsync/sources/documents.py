"""API documents: paged JSON responses turned back into typed rows."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthsync import schemas

PAGE_SIZE = 5000


def page_schema(key: str, record: T.StructType) -> T.StructType:
    """Envelope of a page whose records sit under ``key`` or under 'instances'."""
    fields = [T.StructField(key, T.ArrayType(record), True)]
    if key != "instances":
        fields.append(T.StructField("instances", T.ArrayType(record), True))
    return T.StructType(fields)


def parse_documents(pages: DataFrame, key: str, record: T.StructType, column: str = "value") -> DataFrame:
    """One typed row per record from a column of page documents.

    Records sit under their own name (``key``) or under 'instances', next to
    paging fields that are ignored here. The explicit ``record`` schema means
    nothing is inferred, and an empty input keeps that schema.
    """
    parsed = pages.select(F.from_json(F.col(column), page_schema(key, record)).alias("p"))
    lists = [F.col(f"p.{key}")] + ([F.col("p.instances")] if key != "instances" else [])
    # A damaged page or an error document must not pass for an empty one.
    missing = F.raise_error(F.lit(f"page without a list of {key}")).cast(T.ArrayType(record))
    rows = parsed.select(F.explode(F.coalesce(*lists, missing)).alias("r"))
    return rows.select("r.*")


def parse_event_pages(pages: DataFrame, column: str = "value") -> DataFrame:
    """Tracker event rows from pages holding them under 'events' or 'instances'."""
    return parse_documents(pages, "events", schemas.HEALTH["tracker_events"], column)


def read_event_pages(spark: SparkSession, path: str) -> DataFrame:
    """Page documents stored one per line under ``path``, as event rows."""
    return parse_event_pages(spark.read.text(path))


def scan_pages(spark: SparkSession, fetch, total: int, page_size: int = PAGE_SIZE) -> DataFrame:
    """Fetch ``ceil(total / page_size)`` pages on the executors and parse them.

    ``fetch(page_number, page_size)`` returns one page document as text
    (pages are numbered from 1, ordered by creation time on the server).
    Each task fetches its own pages, so no page passes through the driver.
    Zero total gives an empty table with the event schema.
    """
    pages = max(0, math.ceil(total / page_size)) if total else 0

    def run(frames):
        for frame in frames:
            docs = [fetch(int(n) + 1, page_size) for n in frame["id"]]
            yield pd.DataFrame({"value": docs}, columns=["value"])

    numbers = spark.range(0, pages, 1, max(1, min(pages, spark.sparkContext.defaultParallelism)))
    return parse_event_pages(numbers.mapInPandas(run, "value string"))
