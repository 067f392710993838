"""Clustering vectors around centroids with subvector dictionaries, in exact integer arithmetic.

Vectors are cut into blocks of two components and stored once, in runs of
rows. Each run has a dictionary of the distinct subvectors of every block, and
each vector is the codes of its subvectors, so nothing is lost. A round then
computes the distance of each dictionary entry to the centroids once and adds
these partial distances up by code. A run's dictionaries travel with its codes,
as in column formats: dictionaries of all vectors would grow with the data, and
every vector would have to be shuffled once per block to learn its codes.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthsync.session import materialize

WIDTH = 2  # components per block: wider subvectors hardly repeat
RUN_ROWS = 8_192  # vectors that share dictionaries; codes of two bytes suffice
LARGEST = 1 << 27  # squared distances of larger components would not fit a long

RUN_SCHEMA = "codes binary, entries binary, sizes array<int>"
TOTALS_SCHEMA = "cluster int, slot int, total decimal(38, 0)"
_COUNT, _INERTIA, _FIRST_SUM = 0, 1, 2  # slots of a cluster's totals


class Run(NamedTuple):
    """Vectors as codes (a row per block) into a dictionary of distinct subvectors for each block."""

    codes: np.ndarray
    dictionaries: list[np.ndarray]

    def distances(self, centroids: np.ndarray) -> np.ndarray:
        """Squared distance of every vector to every centroid."""
        total = np.zeros((self.codes.shape[1], len(centroids)), dtype=np.int64)
        for block, (codes, entries) in enumerate(zip(self.codes, self.dictionaries)):
            part = centroids[:, block * WIDTH:(block + 1) * WIDTH]
            total += ((entries[:, None, :] - part[None]) ** 2).sum(axis=2)[codes]
        return total

    def sums(self, cluster: np.ndarray, k: int) -> np.ndarray:
        """Sum of the vectors of each cluster, from how often it holds each entry."""
        parts = []
        for codes, entries in zip(self.codes, self.dictionaries):
            often = np.bincount(cluster * len(entries) + codes, minlength=k * len(entries))
            parts.append(often.reshape(k, -1) @ entries)
        return np.hstack(parts)

    def vector(self, row: int) -> list[int]:
        return [int(x) for codes, entries in zip(self.codes, self.dictionaries) for x in entries[codes[row]]]


def encode(vectors: np.ndarray) -> tuple[bytes, bytes, list[int]]:
    """Codes, dictionary entries and dictionary sizes of integer vectors."""
    codes, entries, sizes = [], [], []
    for start in range(0, vectors.shape[1], WIDTH):
        pairs = np.ascontiguousarray(vectors[:, start:start + WIDTH], dtype="<i4").view("<i8").ravel()
        distinct, code = np.unique(pairs, return_inverse=True)
        codes.append(code.astype("<u2").tobytes())
        entries.append(distinct.tobytes())
        sizes.append(len(distinct))
    return b"".join(codes), b"".join(entries), sizes


def decode(codes: bytes, entries: bytes, sizes: list[int]) -> Run:
    pairs = np.frombuffer(entries, dtype="<i4").reshape(-1, WIDTH).astype(np.int64)
    return Run(np.frombuffer(codes, dtype="<u2").reshape(len(sizes), -1).astype(np.int64),
               np.split(pairs, np.cumsum(sizes)[:-1]))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Run]]:
    for batch in batches:
        for ids, *stored in zip(*batch.columns):
            yield ids.values, decode(*(value.as_py() for value in stored))


def store_runs(vectors: DataFrame, id_col: str, vector_col: str, dims: int, scale: int) -> DataFrame:
    """Runs of encoded vectors: ``ids`` and the columns of ``RUN_SCHEMA``.

    A component x becomes floor(scale * x). Vectors of another length, and
    those with a null, infinite or oversized component, are left out.
    """

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.columns
            fits = np.flatnonzero(lists.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == dims)
            values = lists.take(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            with np.errstate(over="ignore", invalid="ignore"):
                scaled = np.floor(values * scale)
                usable = (np.abs(scaled) < LARGEST).all(axis=1)  # false for null and infinite ones as well
            fits, scaled = fits[usable], scaled[usable].astype(np.int64)
            for start in range(0, len(fits), RUN_ROWS):
                rows = ids.take(pa.array(fits[start:start + RUN_ROWS]))
                codes, entries, sizes = encode(scaled[start:start + RUN_ROWS])
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), pa.array([codes], pa.binary()),
                     pa.array([entries], pa.binary()), pa.array([sizes], pa.list_(pa.int32()))],
                    names=["ids", "codes", "entries", "sizes"])

    id_type = vectors.schema[id_col].dataType.simpleString()
    plain = vectors.select(F.col(id_col), F.col(vector_col).cast("array<double>"))
    return materialize(plain.mapInArrow(store, f"ids array<{id_type}>, {RUN_SCHEMA}"), "vector-runs")


def first_centroids(runs: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose seeded ids have the smallest hashes, in that order."""

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for ids, run in _runs(batches):
            hashes = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest() for i in ids.to_pylist()]
            rows = heapq.nsmallest(k, range(len(hashes)), key=lambda row: (hashes[row], run.vector(row)))
            found = heapq.nsmallest(k, found + [(hashes[row], run.vector(row)) for row in rows])
        yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in found], pa.string()),
                                          pa.array([v for _, v in found], pa.list_(pa.int64()))], names=["hash", "vector"])

    chosen = runs.mapInArrow(smallest, "hash string, vector array<bigint>").orderBy("hash", "vector").limit(k)
    return np.array([row["vector"] for row in chosen.collect()], dtype=np.int64)


def _nearest(run: Run, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = run.distances(centroids)
    cluster = distances.argmin(axis=1)  # the first of equal ones, so the smaller number
    return cluster, distances[np.arange(len(cluster)), cluster]


def cluster_totals(runs: DataFrame, centroids: np.ndarray) -> list[list[int]]:
    """For each centroid: its vectors' number, summed distance and summed components.

    Tasks add up their own vectors first, so few rows are shuffled however many vectors there are.
    """
    k, slots = len(centroids), _FIRST_SUM + centroids.shape[-1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, slots), dtype=object)
        for _, run in _runs(batches):
            cluster, distance = _nearest(run, centroids)
            totals[:, _COUNT] += np.bincount(cluster, minlength=k)
            np.add.at(totals[:, _INERTIA], cluster, distance.astype(object))
            totals[:, _FIRST_SUM:] += run.sums(cluster, k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(k), slots), pa.int32()), pa.array(np.tile(np.arange(slots), k), pa.int32()),
             pa.array([Decimal(int(total)) for total in totals.ravel()], pa.decimal128(38, 0))], names=["cluster", "slot", "total"])

    found = [[0] * slots for _ in range(k)]
    for row in runs.mapInArrow(add_up, TOTALS_SCHEMA).groupBy("cluster", "slot").agg(F.sum("total").alias("total")).collect():
        found[row["cluster"]][row["slot"]] = int(row["total"])
    return found


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, dims: int = 64, scale: int = 64,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """The cluster of each vector, and the clusters.

    Vectors: id, ``cluster`` and ``distance`` (squared, to its centroid).
    Clusters: ``cluster``, ``size``, ``inertia`` (its vectors' summed distance)
    and ``centroid``. Both hold integers, of components multiplied by ``scale``
    and rounded down.

    Vectors that don't have ``dims`` components, or have a null, non-finite or
    oversized one (2^27 or more once scaled), are in neither. Repeated rows count
    each time. With fewer than ``k`` vectors there are fewer clusters, with none
    both results are empty. A cluster that loses all its vectors keeps its centroid.
    """
    if dims % WIDTH:
        raise ValueError(f"the number of components must be a multiple of {WIDTH}")
    runs = store_runs(vectors, id_col, vector_col, dims, scale)
    centroids = first_centroids(runs, k, seed).reshape(-1, dims)
    for _ in range(rounds):
        centroids = np.array([[s // count for s in sums] if count else old.tolist() for old, (count, _, *sums)
                              in zip(centroids, cluster_totals(runs, centroids))], dtype=np.int64).reshape(-1, dims)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, run in _runs(batches):
            cluster, distance = _nearest(run, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                                             names=[id_col, "cluster", "distance"])

    id_type = vectors.schema[id_col].dataType.simpleString()
    members = runs.mapInArrow(assign, f"`{id_col}` {id_type}, cluster int, distance bigint")
    clusters = vectors.sparkSession.createDataFrame(
        [(number, count, inertia, centroid.tolist()) for number, (centroid, (count, inertia, *_))
         in enumerate(zip(centroids, cluster_totals(runs, centroids)))],
        "cluster int, size long, inertia long, centroid array<long>")
    return members, clusters
