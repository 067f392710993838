"""The Merkle manifest against a plain version, on rows made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from healthsync.llm import jobs, manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, received long"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, n_chars):
    values = [row[0], row[3], row[2], n_chars, row[1]]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The root of the nodes and each node's (own side, sibling) at every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            other = place ^ 1
            paths[i].append((place & 1, nodes[other] if other < len(nodes) else ""))
            at[i] = place // 2
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def plain_proofs(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    found, subroots = [], []
    for lang in order:
        own = sorted(trees[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
        subroot, paths = climb([leaf(r, r[4]) for r in own])
        subroots.append(subroot)
        found.append((own, paths))
    root, tops = climb(subroots) if subroots else (None, [])
    out = []
    for (own, paths), subroot, top in zip(found, subroots, tops):
        for row, path in zip(own, paths):
            node = leaf(row, row[6])
            for right, other in path + top:
                node = h(other, node) if right else h(node, other)
            out.append((row[0], leaf(row, row[4]), subroot, root, h(*[other for _, other in path + top]), node, node == root))
    return sorted(out, key=str)


def made_up_rows(sizes):
    rng = random.Random(6)
    rows = []
    for lang, size in sizes.items():
        for _ in range(size):
            n = len(rows)
            rows.append([2 ** 60 + n if n % 5 else n, rng.choice([None, "", "é漢", "x" * rng.randrange(99)]), lang, rng.choice([None, "", "s"]),
                         rng.choice([None, n]), "mine", None])
    rng.shuffle(rows)
    if rows:
        rows += [list(rows[0]), [None, None, None, None, None, None, None], [None, "b", None, None, 5, None, None]]
    for n, row in enumerate(rows):
        row[6] = row[4] + 1 if row[4] is not None and n % 7 == 0 else row[4]
    return rows


@pytest.mark.parametrize("run_levels", [0, 2, 12])
@pytest.mark.parametrize("sizes", [{}, {"en": 37, "": 1, "é": 16, "z": 5, "漢": 2}], ids=["no rows", "five languages"])
def test_proofs_match_a_plain_version(spark, monkeypatch, sizes, run_levels):
    """With runs of few rows, most of each proof comes from the exchange."""
    monkeypatch.setattr(manifest, "RUN_LEVELS", run_levels)
    rows = made_up_rows(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = jobs.check_documents(docs, {"n_chars": "received"})
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    found = sorted((tuple(r) for r in found.collect()), key=str)
    assert found == plain_proofs(rows)
    assert {r[-1] for r in found} == ({True, False} if rows else set())


@pytest.mark.parametrize("members", [1, 2, 5, 16, 17, 70])
def test_every_member_learns_its_path_and_the_root(spark, members):
    nodes = [h(str(i)) for i in range(members)]
    frame = spark.range(members).select(F.lit(9).cast("long").alias("tree"), F.col("id").alias("member"), F.lit(members).cast("long").alias("members"),
                                        F.sha2(F.col("id").cast("string"), 256).alias("node"))
    root, paths = climb(nodes)
    found = {r["member"]: (r["path"], r["root"]) for r in manifest.exchange(frame).collect()}
    assert found == {i: ([other for _, other in path], root) for i, path in enumerate(paths)}
