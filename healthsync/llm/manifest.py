"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Each row is a leaf. The leaves of a tree (all rows of one language, say) are
hashed in pairs, level by level, down to the tree's root; the trees' roots
likewise give the dataset's root. A row's proof is the sibling at each level.
Whoever holds the root can check a row by its proof alone.

Each tree's leaves are cut into runs of 4,096, each handled in one task. Runs
learn the upper part of their proofs by a butterfly exchange: in each round,
aligned groups of runs swap the roots of the subtrees they know, and every run
hashes the group's common ancestors itself. After the last round all runs
know their tree's root and all siblings on the way, so nothing is passed down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthsync.operators.batching import with_row_index
from healthsync.session import materialize

RUN_LEVELS = 12  # a run is an aligned subtree of 2^12 leaves
SWAP_LEVELS = 2  # 2^2 runs swap their roots in each round

NO_SIBLING = ""  # adds nothing where digests are concatenated


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def grow(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes and the levels above them; the last node of an odd level is hashed alone."""
    tree = [nodes]
    for _ in range(levels):
        below = tree[-1]
        tree.append([digest(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return tree


def siblings(tree: list[list[str]], position: int) -> list[str]:
    """The sibling of a node's ancestor at each level but the last."""
    found = []
    for level, nodes in enumerate(tree[:-1]):
        other = (position >> level) ^ 1
        found.append(nodes[other] if other < len(nodes) else NO_SIBLING)
    return found


def fold(node: str, position: int, path: list[str]) -> str:
    """The root that a node and its siblings give."""
    for level, other in enumerate(path):
        node = digest(other, node) if position >> level & 1 else digest(node, other)
    return node


def height(count: Column) -> Column:
    """Levels above ``count`` nodes until one is left."""
    return F.when(count > 1, F.length(F.bin(count - 1))).otherwise(0)


def leaf_digest(values: list[Column]) -> Column:
    """Digest of a row: each value's length in bytes and text, ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def exchange(nodes: DataFrame) -> DataFrame:
    """For each node of each tree its ``path`` of siblings and the tree's ``root``.

    ``nodes`` has ``tree``, ``member`` (the node's place from 0), ``members``
    (nodes in its tree) and ``node``. A tree takes part with a number of members that
    the butterfly needs; those it lacks start without a node, learn the others'
    roots like all members, and are left out in the end. So every member sends and gets at
    most 2^2 messages a round, also at the ragged end of a tree.
    """
    most = nodes.agg(F.max("members")).first()[0] or 1
    rounds = -(-(most - 1).bit_length() // SWAP_LEVELS)
    fanout = 1 << SWAP_LEVELS
    places = F.expr(f"shiftleft(1L, {SWAP_LEVELS} * cast(ceil(top / {SWAP_LEVELS}) as int))")
    state = (nodes.withColumn("top", height(F.col("members"))).withColumn("places", places)
             .withColumn("own", F.col("member"))
             .withColumn("member", F.explode(F.sequence("member", F.col("places") - 1, "members")))
             .select("tree", "member", "members", "top", "places",
                     F.when(F.col("member") == F.col("own"), F.col("node")).alias("node"),
                     F.array().cast("array<string>").alias("path")))
    schema = state.schema

    def climb(level: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for row in batch.itertuples(index=False):
                    known = [found["node"] for found in row.found if found["node"] is not None]
                    tree = grow(known, max(0, min(SWAP_LEVELS, row.top - level))) if known else [[None]]
                    path = list(row.path) + siblings(tree, (row.member >> level) % fanout)
                    rows.append((row.tree, row.member, row.members, row.top, row.places, tree[-1][0], path))
                yield pd.DataFrame(rows, columns=schema.names)
        return run

    for number in range(rounds):
        level = number * SWAP_LEVELS
        step = 1 << level
        digit = F.shiftright("member", level) % fanout
        first = F.col("member") - digit * step
        partners = F.filter(F.transform(F.sequence(F.lit(0), F.lit(fanout - 1)), lambda i: first + i * step),
                            lambda partner: partner < F.col("places"))
        sent = state.withColumn("digit", digit).withColumn("to", F.explode(partners))
        state = (sent.groupBy("tree", F.col("to").alias("member"))
                 .agg(F.max("members").alias("members"), F.max("top").alias("top"), F.max("places").alias("places"),
                      F.sort_array(F.collect_list(F.struct("digit", "node"))).alias("found"),
                      F.max(F.when(F.col("member") == F.col("to"), F.col("path"))).alias("path"))
                 .mapInPandas(climb(level), schema))
    return state.filter("member < members").select("tree", "member", "path", F.col("node").alias("root"))


def prove_rows(rows: DataFrame, fields: list[str], tree_col: str = "lang", id_col: str = "doc_id",
               received: dict[str, str] | None = None) -> DataFrame:
    """One row per row: id, ``leaf``, ``subroot``, ``root``, ``siblings``, ``folded_root`` and ``verified``.

    A leaf is the digest of ``fields``, nulls included. Rows that share
    ``tree_col`` (nulls too) form a tree, in order of ``id_col``, null first;
    rows with the same id are ordered by their digest. Trees are ordered by
    their column's bytes, null first. ``siblings`` is the proof, from the leaf up to
    the dataset's root, without the levels that have no sibling. No rows give no rows.

    ``received`` maps fields to columns that hold them as a copy of the data
    has them. ``folded_root`` is what the copy's row and the original proof
    give, and ``verified`` tells whether that is the root. Without it, each row is checked itself.
    """
    received = received or {}
    id_type = rows.schema[id_col].dataType.simpleString()
    # Written, so that sorting, which reads its rows twice, doesn't hash them twice.
    leaves = rows.select(F.col(id_col).alias("_id"), F.col(tree_col).alias("_tree"),
                         leaf_digest([F.col(f) for f in fields]).alias("leaf"),
                         leaf_digest([F.col(received.get(f, f)) for f in fields]).alias("copy"))
    numbered = with_row_index(materialize(leaves, "manifest-leaves"), [F.col("_tree").asc_nulls_first(), F.col("_id").asc_nulls_first(), F.col("leaf")], "_row")
    # Written, so that its size is known and decides how it is joined. Its first row stands for a tree.
    trees = materialize(numbered.groupBy(F.col("_tree").alias("_of")).agg(F.min("_row").alias("tree"), F.count("*").alias("size")),
                        "manifest-trees")
    placed = numbered.join(trees, F.col("_tree").eqNullSafe(F.col("_of"))).withColumn("_place", F.col("_row") - F.col("tree"))
    placed = placed.select("tree", F.shiftright("_place", RUN_LEVELS).alias("member"), "size", "_place",
                           F.col("_id").cast("string").alias("_id"), "leaf", "copy")  # as text, which pandas keeps exact

    def local_levels(size: int) -> int:
        return min(RUN_LEVELS, (int(size) - 1).bit_length())

    def run_root(run: pd.DataFrame) -> pd.DataFrame:
        size = run["size"].iloc[0]
        root = grow(run.sort_values("_place")["leaf"].tolist(), local_levels(size))[-1][0]
        return pd.DataFrame([(run["tree"].iloc[0], run["member"].iloc[0], ((size - 1) >> RUN_LEVELS) + 1, root)],
                            columns=["tree", "member", "members", "node"])

    runs = materialize(placed.select("tree", "member", "size", "_place", "leaf").groupBy("tree", "member")
                       .applyInPandas(run_root, "tree long, member long, members long, node string"), "manifest-runs")
    upper = materialize(exchange(runs), "manifest-paths")
    subroots = with_row_index(upper.filter("member = 0").select("tree", F.col("root").alias("node")), ["tree"], "member")
    top = exchange(subroots.select(F.lit(0).cast("long").alias("tree"), "member", F.lit(trees.count()).cast("long").alias("members"), "node"))
    ends = subroots.join(top.select("member", F.col("path").alias("top_path"), F.col("root").alias("dataset_root")), "member").select(
        "tree", F.col("member").alias("tree_number"), "top_path", "dataset_root")
    paths = materialize(upper.join(materialize(ends, "manifest-ends"), "tree"), "manifest-proofs")

    schema = "_id string, leaf string, subroot string, root string, siblings array<string>, folded_root string, verified boolean"

    def prove(run: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        run, above = run.sort_values("_place"), known.iloc[0]
        tree = grow(run["leaf"].tolist(), local_levels(run["size"].iloc[0]))
        in_tree, in_top, out = list(above["path"]), list(above["top_path"]), []
        for position, (row_id, leaf, copy) in enumerate(zip(run["_id"], run["leaf"], run["copy"])):
            path = siblings(tree, position)
            node = fold(fold(copy, position, path), above["member"], in_tree)
            folded = fold(node, above["tree_number"], in_top)
            proof = [other for other in path + in_tree + in_top if other != NO_SIBLING]
            out.append((row_id, leaf, above["root"], above["dataset_root"], proof, folded, folded == above["dataset_root"]))
        return pd.DataFrame(out, columns=["_id", "leaf", "subroot", "root", "siblings", "folded_root", "verified"])

    return (placed.groupBy("tree", "member").cogroup(paths.groupBy("tree", "member")).applyInPandas(prove, schema)
            .select(F.col("_id").cast(id_type).alias(id_col), "leaf", "subroot", "root", "siblings", "folded_root", "verified"))
