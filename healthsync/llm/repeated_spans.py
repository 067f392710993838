"""Removing long passages that repeat, by suffix arrays with longest previous factors.

A passage of ``SPAN`` bytes is matched by the bytes themselves, wherever it
starts. So that equal passages meet in one task, each window of that length
belongs to an anchor: the place in it whose following bytes hash lowest.
Windows in a row with one anchor form a run, and equal windows always have
equal anchors. Runs that are equal as a whole are counted. Only runs that
share an anchor's bytes and differ elsewhere, which is where passages begin
and end, need their text compared: in a suffix array of such runs, the longest
previous factor of each place tells whether its window occurred before, and
where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthsync.llm.common import may_be_member, member_filter, whole_text
from healthsync.session import materialize

SPAN = 400
ANCHOR = 200  # bytes of an anchor; the longer, the fewer runs share one by chance
CHUNK = 2 ** 20  # bytes hashed at once
ARRAY_BYTES = 2_000_000  # text per suffix array, about
# An anchor with more different runs than this could outgrow a task; its windows are counted by hash instead.
MAX_RUNS = 2_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)


class _Hasher:
    """Hashes of any stretch of a text from sums of its bytes times powers of a base, modulo 2^64."""

    def __init__(self, size: int):
        self.powers = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE, dtype=np.uint64)], dtype=np.uint64)
        self.inverses = np.cumprod(np.r_[np.uint64(1), np.full(size, _INVERSE, dtype=np.uint64)], dtype=np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * self.powers[:len(data)], dtype=np.uint64)]

    def hashes(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (sums[end] - sums[start]) * self.inverses[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))


def window_runs(data: bytes, hasher: _Hasher, span: int = SPAN, anchor: int = ANCHOR) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of the windows of a text: their starts, numbers of windows, anchor hashes and hashes of all their bytes."""
    for base in range(0, max(len(data) - span + 1, 0), CHUNK - span + 1):
        part = np.frombuffer(data[base:base + CHUNK], dtype=np.uint8).astype(np.uint64)
        sums = hasher.sums(part)
        place = np.arange(len(part) - anchor + 1)
        hashes = hasher.hashes(sums, place, place + anchor)
        # The low bits hold the place, so a minimum also tells where it is, leftmost of equals.
        low = np.uint64(CHUNK - 1)
        least, width, wanted = (hashes & ~low) | place.astype(np.uint64), 1, span - anchor + 1
        while width < wanted:
            step = min(width, wanted - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        at = (least & low).astype(np.int64)
        start = np.flatnonzero(np.r_[True, np.diff(at) != 0])
        windows = np.diff(np.r_[start, len(at)])
        yield (start + base, windows, hashes[at[start]].view(np.int64),
               hasher.hashes(sums, start, start + windows + span - 1).view(np.int64))


def _suffix_order(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their first ``depth`` bytes, and whether each agrees in all of them with the one before."""
    n = len(data)
    padded = np.r_[data, np.zeros(depth + 8, dtype=data.dtype)].astype(np.uint64)
    key = np.zeros(n, dtype=np.uint64)
    for i in range(7):  # seven characters of nine bits
        key = key << np.uint64(9) | padded[i:i + n]
    width = 7
    while True:
        order = np.argsort(key)
        new = np.r_[True, key[order][1:] != key[order][:-1]]
        if width >= depth:
            return order, ~new
        rank = np.zeros(n + depth, dtype=np.uint64)
        rank[order] = np.cumsum(new).astype(np.uint64)
        step = min(width, depth - width)
        key, width = rank[:n] << np.uint64(32) | rank[step:step + n], width + step


def repeated_windows(texts: list[bytes], span: int = SPAN) -> list[np.ndarray]:
    """For each text, which of its windows of ``span`` bytes also start elsewhere in these texts.

    In suffix order, the nearest smaller positions before and after a suffix
    are the only candidates for its longest previous factor. One of ``span``
    or more is an earlier match, which marks both places.
    """
    # A zero after each text: no window within a text equals one that runs over an end.
    joined = np.concatenate([np.r_[np.frombuffer(t, dtype=np.uint8).astype(np.uint16) + 1, np.uint16(0)] for t in texts])
    ends = np.cumsum([len(t) + 1 for t in texts])
    starts = ends - [len(t) + 1 for t in texts]
    order, same = _suffix_order(joined, span)
    # A longest previous factor of span or more lies within a stretch of suffixes that agree that far.
    involved = same | np.r_[same[1:], False]
    marked = np.zeros(len(joined), dtype=bool)
    stack: list[int] = []
    for position, agrees in zip(order[involved].tolist(), same[involved].tolist()):
        if not agrees:
            stack = []
        while stack and stack[-1] > position:
            marked[stack.pop()] = marked[position] = True  # next smaller: an earlier match of the one taken off
        if stack:
            marked[position] = marked[stack[-1]] = True  # previous smaller
        stack.append(position)
    return [marked[a:max(b - span, a)] for a, b in zip(starts, ends)]


def _intervals(flags: np.ndarray) -> list[list[int]]:
    edge = np.flatnonzero(np.diff(np.r_[0, flags.astype(np.int8), 0]))
    return edge.reshape(-1, 2).tolist()


def _runs(docs: DataFrame, span: int) -> DataFrame:
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = _Hasher(CHUNK)
        for batch in batches:
            found = [(row, *part) for row, data in enumerate(batch["data"]) for part in window_runs(data, hasher, span)]
            if found:
                rows = np.repeat([part[0] for part in found], [len(part[1]) for part in found])
                columns = {name: np.concatenate([part[i] for part in found])
                           for i, name in enumerate(("start", "windows", "anchor", "run"), 1)}
                yield pd.DataFrame(columns | {name: batch[name].to_numpy()[rows] for name in ("doc", "fp")})

    return docs.select("doc", "fp", "data").mapInPandas(
        runs, "start long, windows int, anchor long, run long, doc long, fp long")


def _only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most of those that aren't in ``wanted``, so that few texts are shuffled."""
    return may_be_member(docs, member_filter(wanted, "doc"), F.col("doc"), "_wanted").filter("_wanted").drop("_wanted")


def _compared(docs: DataFrame, mixed: DataFrame, span: int) -> DataFrame:
    """Repeated windows of runs that share an anchor but not their whole text: ``doc, fp, start, end``."""
    by_doc = materialize(mixed.groupBy("where.doc", "where.fp").agg(
        F.collect_list(F.struct("where.start", "windows", "anchor", "many", "copies")).alias("runs")), "span-wanted")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, fp, r["start"], r["anchor"], r["many"], r["copies"], data[r["start"]:r["start"] + r["windows"] + span - 1])
                    for doc, fp, data, runs in zip(batch["doc"], batch["fp"], batch["data"], batch["runs"]) for r in runs]
            yield pd.DataFrame(rows, columns=["doc", "fp", "start", "anchor", "many", "copies", "piece"])

    pieces = materialize(
        _only(docs, by_doc).select("doc", "fp", "data").dropDuplicates(["doc", "fp"]).join(by_doc, ["doc", "fp"])
        .mapInPandas(cut, "doc long, fp long, start long, anchor long, many boolean, copies long, piece binary"), "span-pieces")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        rows = [(doc, fp, start + a, start + b) for doc, fp, start, flags in zip(
            group["doc"], group["fp"], group["start"], repeated_windows(list(group["piece"]), span)) for a, b in _intervals(flags)]
        return pd.DataFrame(rows, columns=["doc", "fp", "start", "end"])

    few = pieces.filter("not many")
    arrays = int((few.agg(F.sum(F.length("piece"))).first()[0] or 0) // ARRAY_BYTES) + 1
    ordered = (few.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(arrays)).alias("array"))
               .applyInPandas(compare, "doc long, fp long, start long, end long"))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = _Hasher(CHUNK)  # a run is shorter than a chunk
        for batch in batches:
            hashes = []
            for piece in batch["piece"]:
                data = np.frombuffer(piece, dtype=np.uint8).astype(np.uint64)
                place = np.arange(len(data) - span + 1)
                hashes.append(hasher.hashes(hasher.sums(data), place, place + span).view(np.int64))
            sizes = [len(x) for x in hashes]
            rows = batch.loc[np.repeat(batch.index, sizes), ["anchor", "doc", "fp", "start"]]
            yield rows.assign(hash=np.concatenate(hashes), start=rows["start"].to_numpy() + np.concatenate([np.arange(n) for n in sizes]))

    counted = materialize(pieces.filter("many").mapInPandas(
        windows, "anchor long, hash long, doc long, fp long, start long"), "span-windows")
    repeated = counted.groupBy("anchor", "hash").count().filter("count > 1").select("anchor", "hash")
    return ordered.unionByName(counted.join(repeated, ["anchor", "hash"], "left_semi")
                               .select("doc", "fp", "start", (F.col("start") + 1).alias("end")))


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN) -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes, ``kept``.

    Removed is every byte of the UTF-8 text that lies in ``span`` bytes that
    also start elsewhere, in the same document or another; all copies go.
    ``n_spans`` counts the stretches removed. A null text counts as empty.
    What remains may cut a character, so it is binary.
    """
    text = whole_text(text_col)
    docs = docs.select(F.col(id_col), text.cast("binary").alias("data"), F.xxhash64(F.col(id_col), text).alias("doc"),
                       F.xxhash64(text, F.col(id_col)).alias("fp"))
    runs = materialize(_runs(docs, span), "span-runs")
    shared = runs.groupBy("anchor").count().filter("count > 1")
    shared = materialize(may_be_member(runs, member_filter(shared, "anchor"), F.col("anchor"), "_shared")
                         .filter("_shared").drop("_shared"), "span-shared")
    distinct = materialize(shared.groupBy("anchor", "run", "windows").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "fp", "start")).alias("where")), "span-distinct")
    anchors = (distinct.groupBy("anchor").agg(F.count("*").alias("runs"), F.min("copies").alias("least"))
               .filter("runs > 1 and least = 1").select("anchor", (F.col("runs") > MAX_RUNS).alias("many")))
    compared = _compared(docs, distinct.join(anchors, "anchor"), span)
    whole = shared.join(distinct.filter("copies > 1").select("anchor", "run", "windows"), ["anchor", "run", "windows"], "left_semi")
    found = materialize(
        whole.select("doc", "fp", "start", (F.col("start") + F.col("windows")).alias("end")).unionByName(compared)
        .groupBy("doc", "fp").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("found")), "span-found")

    schema = docs.select(id_col, F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
                         F.lit(0).cast("long").alias("n_spans"), F.col("data").alias("kept")).schema

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for data, windows in zip(batch["data"], batch["found"]):
                kept, at, spans = [], 0, 0
                for window in windows if windows is not None else []:
                    end = window["end"] - 1 + span
                    if window["start"] > at or not spans:
                        kept.append(data[at:window["start"]])
                        spans += 1
                    at = max(at, end)
                rest = b"".join(kept) + data[at:]
                rows.append((len(data), len(data) - len(rest), spans, rest))
            yield pd.DataFrame(rows, columns=schema.names[1:]).assign(**{id_col: batch[id_col].to_numpy()})[schema.names]

    flagged = may_be_member(docs, member_filter(found, "doc"), F.col("doc"), "_found")
    untouched = flagged.filter("not _found").select(id_col, F.length("data").cast("long").alias("n_bytes"),
                                                    F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
                                                    F.col("data").alias("kept"))
    return untouched.unionByName(flagged.filter("_found").drop("_found").join(found, ["doc", "fp"], "left")
                                 .select(id_col, "data", "found").mapInPandas(remove, schema))
