"""Clusters of vectors against a plain version, on vectors made up for the tests."""

import hashlib
import math
import random

import pytest

from healthsync.llm import centroids, jobs

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def plain_clusters(rows, k=16, rounds=3, dims=64):
    """Every distance computed one by one."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v and len(v) == dims and all(x is not None and math.isfinite(x) and abs(x) < 2 ** 20 for x in v)]
    middle = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(middle))
    for _ in range(rounds):
        found = [nearest(v)[1] for _, v in kept]
        for n in range(len(middle)):
            own = [v for (_, v), cluster in zip(kept, found) if cluster == n]
            if own:
                middle[n] = [sum(column) // len(own) for column in zip(*own)]
    last = [(i, *nearest(v)) for i, v in kept]
    of = lambda n: sum(d for _, d, cluster in last if cluster == n)
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    return sorted(((i, n, d, of(n), sum(d for _, d, _ in last), sha[n]) for i, d, n in last), key=str)


def as_float(v):
    return None if v is None else [None if x is None else float(x) for x in v]


def made_up_vectors(n):
    rng = random.Random(4)
    middles = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(20)]
    rows = [(i, [round((m + rng.gauss(0, 0.2)) * 256) / 256 for m in middles[i % 20]]) for i in range(n)]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [0.5] * 63 + [None], [0.5] * 63 + [float("nan")], [float("-inf")] + [0.5] * 63,
           [1e30] * 64, [-0.0] * 64, [300.0] * 64, [-0.001] * 64]
    return rows + [(n + i, v) for i, v in enumerate(odd)] + [rows[0], rows[1], rows[1], (None, rows[2][1]), (None, rows[3][1])]


@pytest.mark.parametrize("n", [0, 5, 600])
def test_clusters_match_a_plain_version(spark, tmp_path, monkeypatch, n):
    monkeypatch.setattr(centroids, "RUN_ROWS", 50)  # several dictionaries in each task
    rows = made_up_vectors(n) if n else []
    (spark.createDataFrame([(i, as_float(v), None, "mine") for i, v in rows], SCHEMA).repartition(3)
     .write.parquet(f"{tmp_path}/embeddings.parquet"))
    found = jobs.vector_clusters(spark, str(tmp_path))
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_clusters(rows)


def test_ids_of_any_type_and_other_column_names(spark):
    rows = [(f"v{i}", [float(i % 3), 1.0], i) for i in range(30)]
    members, clusters = centroids.cluster_vectors(spark.createDataFrame(rows, "`a.b` string, distance array<double>, cluster int")
                                                  .withColumnRenamed("a.b", "name"), k=3, dims=2, id_col="name", vector_col="distance")
    assert members.columns == ["name", "cluster", "distance"] and members.count() == 30
    assert sum(r["size"] for r in clusters.collect()) == 30
