"""Near-duplicate documents by Order MinHash and banded alignment.

Order MinHash samples, several times over, the two smallest occurrence-labelled
shingles of five words and keeps them in text order. Documents that agree in
a sample are likely to be close in edit distance. Each such document is aligned
word by word with two pivots of its sample first, and what aligns to 0.8 or more
is linked. The other pairs of a sample are then compared block by block, unless
they are in one class by now. Classes are the connected components.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from healthsync.llm.common import may_be_member, member_filter, row_key
from healthsync.session import materialize

SHINGLE = 5
SIMILARITY = 0.8
SAMPLES = 12
# Documents, and words of them, that are compared with each other in one task.
BLOCK_TEXTS = 512
BLOCK_WORDS = 2 ** 21
COUNTERS = 1024  # word counters that rule out most pairs before their alignment
_WORDS = re.compile(r"[^\W_]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word in lower case, without punctuation."""
    words = _WORDS.findall((text or "").lower())
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def order_minhash(words: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """One value per sample; a text of fewer than five words is a single shingle."""
    n = max(len(words) - SHINGLE + 1, 1)
    shingles = np.zeros(n, dtype=np.uint64)
    for i in range(min(SHINGLE, len(words))):
        shingles = _mixed(shingles * _MIX + words[i:i + n])
    order = np.argsort(shingles, kind="stable")
    new = np.flatnonzero(np.r_[True, np.diff(shingles[order]) != 0])
    occurrence = np.empty(n, dtype=np.uint64)
    occurrence[order] = np.arange(n) - np.repeat(new, np.diff(np.r_[new, n]))
    labelled = _mixed(shingles + occurrence * _MIX)
    seeds = _mixed(np.arange(1, samples + 1, dtype=np.uint64))
    drawn = (labelled ^ seeds[:, None]) * _MIX
    first = drawn.argmin(axis=1)
    drawn[np.arange(samples), first] = np.uint64(2 ** 64 - 1)
    second = drawn.argmin(axis=1)
    early, late = labelled[np.minimum(first, second)], labelled[np.maximum(first, second)]
    return _mixed((early * _MIX + late) ^ seeds).view(np.int64)


def aligned_share(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Words that align in order, as a share of the longer text; 0 if it can't reach ``least``.

    An alignment that reaches it never strays from the diagonal by more words
    than may differ, so only that band is computed: one bit per column, one
    step per row.
    """
    longer = max(len(a), len(b))
    if not longer or min(len(a), len(b)) < least * longer:
        return 0.0
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(a[::-1][:short - head] != b[::-1][:short - head])
    tail = int(differ[0]) if len(differ) else short - head
    a, b = a[head:len(a) - tail].tolist(), b[head:len(b) - tail].tolist()
    if not a or not b:
        return (head + tail) / longer
    band = int((1 - least) * longer) + 1
    width = 2 * band + 1
    full = (1 << width) - 1
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i + band
    # Column 0 of the band is word ``row - band`` of a; a cleared bit is a column where the alignment grew.
    row, passed = full, 0
    for j, word in enumerate(b):
        match = places.get(word, 0) >> j & full
        up = row & match
        row = (row + up | row - up) & full
        if j < len(b) - 1:
            passed += ~row & 1
            row = row >> 1 | 1 << width - 1
    return (head + tail + passed + width - row.bit_count()) / longer


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, from links ``a``, ``b``.

    Large-star and small-star steps in turn; every step is written, so a lost
    executor costs one step. Ends when a step changes nothing.
    """
    edges, before = links.filter("a != b").select("a", "b"), None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Written, so that the join can split the many rows of a node with many links.
        least = materialize(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = materialize(small.select("e.a", "e.b").filter("a != b").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def _samples(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    schema = StructType([docs.schema[id_col], docs.schema["_key"], StructField("node", BinaryType()),
                         StructField("samples", ArrayType(LongType()))])

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [word_hashes(text) for text in batch[text_col]]
            yield pd.DataFrame({
                id_col: batch[id_col], "_key": batch["_key"],
                "node": [blake2b(w.tobytes(), digest_size=16).digest() if len(w) else None for w in words],
                "samples": [order_minhash(w) if len(w) else [] for w in words]})

    return docs.select(id_col, "_key", text_col).mapInPandas(sample, schema)


def _words_of(docs: DataFrame, texts: DataFrame, nodes: DataFrame, text_col: str) -> DataFrame:
    """The word hashes and their number of each of the ``nodes``, which may repeat."""
    needed = materialize(nodes.distinct().join(texts, "node"), "near-needed")
    # Only texts that are needed are shuffled.
    likely = may_be_member(docs.select("_key", text_col), member_filter(needed.select(F.xxhash64("_key").alias("h")), "h"),
                           F.xxhash64("_key"), "_needed").filter("_needed")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [(word_hashes(t) >> np.uint64(32)).astype("<u4") for t in batch[text_col]]
            yield pd.DataFrame({"node": batch["node"], "words": [w.tobytes() for w in words], "length": [len(w) for w in words]})

    return materialize(likely.join(needed, "_key").dropDuplicates(["node"]).select("node", text_col)
                       .mapInPandas(hashed, "node binary, words binary, length long"), "near-words")


def _links(words: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs of ``a`` and ``b`` whose texts align to at least ``similarity``."""
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = [aligned_share(np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4"), similarity) >= similarity
                    for a, b in zip(batch["words_a"], batch["words_b"])]
            yield batch.loc[fits, ["a", "b"]]

    first = words.select(F.col("node").alias("a"), F.col("words").alias("words_a"))
    second = words.select(F.col("node").alias("b"), F.col("words").alias("words_b"))
    return materialize(pairs.join(first, "a").join(second, "b").mapInPandas(align, "a binary, b binary"), "near-links")


def linked_in_blocks(group: pd.DataFrame, similarity: float = SIMILARITY) -> pd.DataFrame:
    """Links ``a``, ``b`` between the texts of two blocks of a sample, or within one block.

    Pairs are skipped if they are in one class (``root``) by now or meet in an
    earlier sample too. Texts whose word counts differ by more than an
    alignment to ``similarity`` allows are not aligned; this loses no link.
    """
    words = [np.frombuffer(w, "<u4") for w in group["words"]]
    length = np.array([len(w) for w in words])
    counts = np.stack([np.minimum(np.bincount(w % COUNTERS, minlength=COUNTERS), 255).astype(np.uint8) for w in words])
    samples, sample = np.stack(group["samples"].to_list()), group["sample"].iloc[0]
    root, nodes, block = pd.factorize(group["root"])[0], group["node"].to_list(), group["block"].to_numpy()
    within = block.min() == block.max()
    links = []
    for i in range(len(words)) if within else np.flatnonzero(block == block.min()):
        fits = (root != root[i]) & (np.minimum(length, length[i]) >= similarity * np.maximum(length, length[i]))
        fits &= np.arange(len(words)) > i if within else block != block[i]
        at = np.flatnonzero(fits)
        at = at[samples[at, (samples[at] == samples[i]).argmax(axis=1)] == sample]
        apart = (np.maximum(counts[at], counts[i]) - np.minimum(counts[at], counts[i])).sum(axis=1, dtype=np.int64)
        close = apart <= length[at] + length[i] - 2 * similarity * np.maximum(length[at], length[i]) + 1e-6
        for j in at[close][np.argsort(apart[close], kind="stable")]:
            if root[i] != root[j] and aligned_share(words[i], words[j], similarity) >= similarity:
                links.append((nodes[i], nodes[j]))
                root[root == root[j]] = root[i]
    return pd.DataFrame(links, columns=["a", "b"])


def _remaining_links(docs: DataFrame, texts: DataFrame, agreed: DataFrame, pivots: DataFrame, roots: DataFrame,
                     text_col: str, similarity: float) -> DataFrame:
    """Links between texts that agree in a sample, are no pivots of it and aren't in one class yet.

    The texts of a sample are dealt into blocks and every two blocks meet in a
    task of their own, so a sample that most texts share is split too. Its
    largest class isn't compared with itself.
    """
    members = materialize(agreed.join(pivots, "sample").filter("node != low and node != high").select("sample", "node")
                          .join(roots, "node", "left").select("sample", "node", F.coalesce("root", "node").alias("root")), "near-members")
    mixed = members.groupBy("sample").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    members = materialize(members.join(materialize(mixed.select("sample"), "near-mixed"), "sample"), "near-unsettled")
    words = _words_of(docs, texts.select("node", "_key"), members.select("node"), text_col)
    members = materialize(members.join(words.select("node", "length"), "node"), "near-sized")
    load = F.sum(1 / F.lit(BLOCK_TEXTS) + F.col("length") / BLOCK_WORDS)
    sizes = (members.groupBy("sample", "root").agg(load.alias("load")).groupBy("sample")
             .agg(F.max_by("root", F.struct("load", "root")).alias("home"), F.max("load").alias("home_load"), F.sum("load").alias("load"))
             .select("sample", "home", F.ceil("home_load").alias("home_blocks"),
                     F.greatest(F.ceil(F.col("load") - F.col("home_load")), F.lit(1)).alias("other_blocks")))
    at_home, dealt = F.col("root") == F.col("home"), F.xxhash64("node", "sample")
    blocks = F.col("home_blocks") + F.col("other_blocks")
    met = (members.join(materialize(sizes, "near-sizes"), "sample")
           .withColumn("block", F.when(at_home, F.pmod(dealt, "home_blocks")).otherwise(F.col("home_blocks") + F.pmod(dealt, "other_blocks")))
           .withColumn("other", F.explode(F.sequence(F.when(at_home, F.col("home_blocks")).otherwise(F.lit(0)), blocks - 1)))
           .select("sample", "node", "root", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))
    # A block that meets an empty one has nothing to compare.
    met = materialize(met, "near-blocks").join(words.select("node", "words"), "node").join(texts.select("node", "samples"), "node")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        if group["first"].iloc[0] != group["second"].iloc[0] and group["block"].nunique() == 1:
            return pd.DataFrame({"a": [], "b": []})
        return linked_in_blocks(group, similarity)

    return materialize(met.groupBy("sample", "first", "second").applyInPandas(compare, "a binary, b binary"), "near-more-links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: id, ``class_id``, ``class_size``, ``kept`` and ``_key`` (see ``row_key``).

    ``class_id`` is the smallest id of the class; its row stays, or one of
    them where rows share the id. Texts equal but for case and punctuation are
    in one class. A text without words is a class of its own.
    """
    docs = docs.withColumn("_key", row_key(id_col, text_col))
    sampled = materialize(_samples(docs, id_col, text_col), "near-samples")
    texts = sampled.filter("node is not null").groupBy("node").agg(F.min("_key").alias("_key"), F.first("samples").alias("samples"))
    agreed = materialize(texts.select("node", F.explode("samples").alias("sample")), "near-agreed")
    # Pivots and classes are written before they are joined, so that the joins can split large groups.
    pivots = materialize(agreed.groupBy("sample").agg(F.min("node").alias("low"), F.max("node").alias("high"))
                         .filter("low != high"), "near-pivots")
    pairs = (agreed.join(pivots, "sample")
             .select(F.explode(F.array("low", "high")).alias("pivot"), "node").filter("node != pivot")
             .select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct())
    pairs = materialize(pairs, "near-pairs")
    words = _words_of(docs, texts.select("node", "_key"), pairs.select(F.explode(F.array("a", "b")).alias("node")), text_col)
    roots = connected_components(_links(words, pairs, similarity))
    more = _remaining_links(docs, texts, agreed, pivots, roots, text_col, similarity)
    if not more.isEmpty():
        roots = connected_components(more.unionAll(roots.select("node", "root")))
    row = F.monotonically_increasing_id()
    labelled = materialize(sampled.select(id_col, "_key", "node", row.alias("_row")).join(roots, "node", "left").select(
        id_col, "_key", "_row", F.coalesce(F.hex("root"), F.hex("node"), F.concat(F.lit("row "), F.col("_row").cast("string"))).alias("label")),
        "near-labels")
    classes = materialize(labelled.groupBy("label").agg(
        F.min(F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), "_row")).alias("_keep"),
        F.count("*").alias("class_size")), "near-classes")
    return labelled.join(classes, "label").select(
        id_col, F.col("_keep.id").alias("class_id"), F.col("class_size").cast("long").alias("class_size"),
        (F.col("_keep._row") == F.col("_row")).alias("kept"), "_key")
