"""Page-by-page downloads from the health system, as a Spark data source.

Each page is a partition, so executors fetch pages side by side and a lost one
is fetched again by itself. The server lists records in the order they were
created: new ones make the last page fuller, then add pages. So the number of
records seen so far tells which pages are still to be read, for a batch that
goes on until nothing was added and for a stream alike.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from healthsync.operators.dedupe import keep_greatest
from healthsync.session import run_folder
from healthsync.sources.documents import PAGE_SIZE, parse_event_pages

RETRIES = 3
SCHEMA = "page long, total long, value string"

Fetch = Callable[[int, int], str]  # (page number from 1, page size) -> the page document


class PageUnread(Exception):
    """A page whose request failed each time."""


def request(fetch: Fetch, page: int, size: int, wait: float) -> tuple[int, int, str]:
    """A page, how many records the server has in all, and the document; a failed request is repeated after a growing wait."""
    for attempt in range(RETRIES + 1):
        if attempt:
            time.sleep(wait * 2 ** (attempt - 1))
        try:
            text = fetch(page, size)
            document = json.loads(text)
            return page, document["pager"]["total"] if "pager" in document else document["totalInstances"], text
        except Exception as error:  # whatever the client raises, and error documents
            last = error
    raise PageUnread(f"page {page} failed {RETRIES + 1} times") from last


class Page(InputPartition):
    def __init__(self, number: int):
        self.number = number


def page_source(fetch: Fetch, size: int = PAGE_SIZE, wait: float = 1.0) -> type[DataSource]:
    """A data source of ``page``, ``total`` and ``value`` (the document) for one server.

    A batch read takes options ``seen`` and ``total``: it reads the pages that
    hold records after the first ``seen``. A stream reads those added since its last
    offset. A page that was not full is read again once it has more records.
    """

    def pages(seen: int, total: int) -> list[Page]:
        return [Page(number) for number in range(seen // size + 1, -(-total // size) + 1)]

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.seen, self.total = int(options["seen"]), int(options["total"])

        def partitions(self) -> list[Page]:
            return pages(self.seen, self.total)

        def read(self, partition: Page) -> Iterator[tuple]:
            yield request(fetch, partition.number, size, wait)

    class StreamReader(DataSourceStreamReader):
        def initialOffset(self) -> dict:
            return {"seen": 0}

        def latestOffset(self) -> dict:
            return {"seen": request(fetch, 1, size, wait)[1]}

        def partitions(self, start: dict, end: dict) -> list[Page]:
            return pages(start["seen"], end["seen"])

        def read(self, partition: Page) -> Iterator[tuple]:
            yield request(fetch, partition.number, size, wait)

    class Pages(DataSource):
        @classmethod
        def name(cls) -> str:
            return "health_system_pages"

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return Reader(self.options)

        def streamReader(self, schema) -> DataSourceStreamReader:
            return StreamReader()

    return Pages


def download_events(spark: SparkSession, fetch: Fetch, size: int = PAGE_SIZE, wait: float = 1.0, run_dir: str | None = None) -> DataFrame:
    """All events that the server lists, each once, as the copy updated last.

    Pages are saved in ``run_dir`` as they come. If records were added meanwhile, the
    pages that hold them follow, until the server has no more than were read.
    A page that fails ``RETRIES`` + 1 times fails the run, so that no part passes for the whole.
    """
    source = page_source(fetch, size, wait)
    spark.dataSource.register(source)
    run_dir = run_dir or run_folder(spark, "downloaded-pages")
    seen, total, rounds = 0, request(fetch, 1, size, wait)[1], 0
    saved = spark.createDataFrame([], SCHEMA)
    while total > seen:
        path = f"{run_dir}/{rounds}"
        spark.read.format(source.name()).option("seen", seen).option("total", total).load().write.parquet(path)
        fresh = spark.read.schema(SCHEMA).parquet(path)
        saved = fresh if not rounds else saved.unionByName(fresh)
        seen, total, rounds = total, fresh.agg(F.max("total")).first()[0], rounds + 1
    return keep_greatest(parse_event_pages(saved), ["event"], ["updatedAt"])


def stream_event_pages(spark: SparkSession, fetch: Fetch, size: int = PAGE_SIZE, wait: float = 1.0) -> DataFrame:
    """Events as a stream of the pages that are added; those of a page that filled up come again."""
    source = page_source(fetch, size, wait)
    spark.dataSource.register(source)
    return parse_event_pages(spark.readStream.format(source.name()).load())
