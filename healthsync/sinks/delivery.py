"""Deliver payload batches to the destination and keep one receipt per batch.

Sending runs on the executors (``mapInPandas`` over the batches), so no
payload passes through the driver. Receipts are written once and read back;
the sending plan is never evaluated a second time, so a batch is not resent
by a later action. Ids in the payloads are stable, so a batch that is resent
after a lost task is an upsert under CREATE_AND_UPDATE.
"""

from __future__ import annotations

import inspect
import json
import os
import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthsync import schemas
from healthsync.config import ImportOptions


def report(status: str = "OK", created: int = 0, updated: int = 0, deleted: int = 0, ignored: int = 0) -> dict:
    """An import report as the destination returns it."""
    return {"status": status, "stats": {"created": created, "updated": updated, "deleted": deleted,
                                        "ignored": ignored}}


class ValidatingDestination:
    """Checks each envelope and commits nothing: every record is counted as ignored."""

    def __call__(self, payload: str, options: dict, change_type: str | None = None) -> dict:
        doc = json.loads(payload)
        records = sum(len(v) for v in doc.values() if isinstance(v, list))
        return report("OK", ignored=records)


class AcceptingDestination:
    """Reports every record as imported and keeps none: a rehearsal of a commit."""

    def __call__(self, payload: str, options: dict, change_type: str | None = None) -> dict:
        records = sum(len(v) for v in json.loads(payload).values() if isinstance(v, list))
        if options.get("mode") == "VALIDATE":
            return report("OK", ignored=records)
        return report("OK", updated=records) if change_type == "update" else report("OK", created=records)


def local_path(path: str) -> str:
    """A plain file-system path for ``path``, which may be a ``file:`` URI."""
    from urllib.parse import urlparse

    parsed = urlparse(path)
    if parsed.scheme == "file":
        return parsed.path
    if parsed.scheme and len(parsed.scheme) > 1:
        raise ValueError(f"FolderDestination needs a mounted file-system path, not {path}")
    return path


class FolderDestination:
    """A destination that stores each batch as a JSON file under ``root``.

    Files are named by stage, change type and batch id and replaced
    atomically, so resending a batch leaves one copy. VALIDATE mode stores
    nothing. ``root`` (a path or ``file:`` URI) must be a folder every
    executor mounts.
    """

    def __init__(self, root: str):
        self.root = local_path(root)

    def __call__(self, payload: str, options: dict, change_type: str | None = None,
                 stage: str = "payload", batch_id: int = 0) -> dict:
        doc = json.loads(payload)
        records = sum(len(v) for v in doc.values() if isinstance(v, list))
        if options.get("mode") == "VALIDATE":
            return report("OK", ignored=records)
        folder = os.path.join(self.root, stage)
        os.makedirs(folder, exist_ok=True)
        target = os.path.join(folder, f"{change_type or 'all'}-{batch_id:08d}.json")
        temp = f"{target}.{uuid.uuid4().hex}.tmp"
        with open(temp, "w", encoding="utf-8") as handle:
            handle.write(payload)
        os.replace(temp, target)
        if change_type == "update":
            return report("OK", updated=records)
        return report("OK", created=records)


def deliver_batches(batches: DataFrame, send, options: ImportOptions, stage: str) -> DataFrame:
    """Send each batch with its import options; one receipt row per batch.

    ``batches`` has batch_id, records, payload and optionally change_type and
    stage, which then replaces the argument.
    ``send(payload, options, change_type, stage=..., batch_id=...)`` returns
    an import report; a sender that does not take ``stage`` and ``batch_id``
    is called with the first three only. The result is lazy: persist it
    (``write_receipts``) before acting on it more than once.
    """
    wanted = inspect.signature(send).parameters
    named = {"stage", "batch_id"} <= set(wanted) or any(p.kind is p.VAR_KEYWORD for p in wanted.values())
    opts = {"mode": options.mode, "strategy": options.strategy, "validation": options.validation}
    has_type = "change_type" in batches.columns
    cols = ["batch_id", "records", "payload"] + [c for c in ("change_type", "stage") if c in batches.columns]

    def run(frames):
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                change_type = getattr(row, "change_type", None) if has_type else None
                own_stage = getattr(row, "stage", stage)
                place = {"stage": own_stage, "batch_id": int(row.batch_id)} if named else {}
                rep = send(row.payload, opts, change_type, **place)
                stats = rep.get("stats", {}) or {}
                out.append({"stage": own_stage, "batch_id": int(row.batch_id), "records": int(row.records),
                            "change_type": change_type, "status": rep.get("status"),
                            "created": int(stats.get("created", 0)), "updated": int(stats.get("updated", 0)),
                            "deleted": int(stats.get("deleted", 0)), "ignored": int(stats.get("ignored", 0)),
                            "mode": opts["mode"], "strategy": opts["strategy"], "validation": opts["validation"]})
            yield pd.DataFrame(out, columns=schemas.RECEIPT.fieldNames())

    return batches.select(*cols).mapInPandas(run, schemas.RECEIPT)


def write_receipts(receipts: DataFrame, folder: str) -> DataFrame:
    """Append receipts to ``folder`` once and return them read back from there."""
    run_id = uuid.uuid4().hex
    receipts.withColumn("run_part", F.lit(run_id)).write.mode("append").partitionBy("run_part").parquet(folder)
    stored = T.StructType(schemas.RECEIPT.fields + [T.StructField("run_part", T.StringType(), True)])
    return (receipts.sparkSession.read.schema(stored).parquet(folder)
            .where(F.col("run_part") == run_id).drop("run_part"))


def read_receipts(spark, folder: str) -> DataFrame | None:
    """All receipts written to ``folder``, or None when there are none yet."""
    try:
        return spark.read.parquet(folder).drop("run_part")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def accepted(receipts: DataFrame, options: ImportOptions) -> DataFrame:
    """Receipts that are OK and were given under the same mode and strategy.

    A batch that was only validated still has to be committed.
    """
    return receipts.where((F.col("status") == "OK") & (F.col("mode") == options.mode)
                          & (F.col("strategy") == options.strategy))


def import_summary(receipts: DataFrame) -> DataFrame:
    """Totals of a run: status OK only when every receipt is OK, and the four counters."""
    return receipts.agg(
        F.when(F.bool_and(F.coalesce(F.col("status") == "OK", F.lit(False))) | (F.count(F.lit(1)) == 0), "OK")
        .otherwise("ERROR").alias("status"),
        F.count(F.lit(1)).alias("batches"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"),
        F.coalesce(F.sum("created"), F.lit(0)).cast("long").alias("created"),
        F.coalesce(F.sum("updated"), F.lit(0)).cast("long").alias("updated"),
        F.coalesce(F.sum("ignored"), F.lit(0)).cast("long").alias("ignored"),
        F.coalesce(F.sum("deleted"), F.lit(0)).cast("long").alias("deleted"),
    )


class ImportFailed(RuntimeError):
    """An import report that is not OK."""


def check_import(summary: DataFrame) -> dict:
    """Fail the run when the summary is not OK; return the (one-row) summary."""
    row = summary.first().asDict()
    if row["status"] != "OK":
        raise ImportFailed(f"import failed: {row}")
    return row
