"""Packing whole tokenized documents into as few training sequences as possible.

Only documents longer than a sequence are cut. Which pieces share a sequence
is a bin-packing problem, solved by a grouping genetic algorithm: a child takes
whole well-filled sequences from one parent, keeps those of the other parent
that share no piece with them, and best-fits the pieces left over.

Only the pieces' lengths take part. They are dealt into blocks of some thousand
pieces, enough for the last, half-empty sequence of a block not to matter. Each
block evolves on several islands in different tasks, which send their best
packing to the next island of a ring between epochs.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthsync.llm.packing import SEQUENCE, tokenizer_json, word_ids
from healthsync.session import materialize

END_ID = 0
BLOCK_PIECES = 4_096
ISLANDS = 3
EPOCHS = 3
POPULATION = 6
CHILDREN = 20  # per island and epoch
INJECTED = 0.1  # share of sequences that a child takes from its second parent
LOOSENED = 5  # emptiest sequences whose pieces are placed anew in each child
FLUSH_TOKENS = 1_000_000  # tokens that a task holds before it passes them on

Packing = list[list[int]]  # the pieces of each sequence, as positions in the block's lengths


def best_fit(lengths: list[int], pieces: list[int], sequences: Packing, size: int) -> Packing:
    """``sequences`` with ``pieces`` added in turn, each where it leaves the least room."""
    sequences = [list(own) for own in sequences]
    rooms: dict[int, list[int]] = {}  # sequences by the room they have left
    free = 0  # bit r is set if a sequence has room r
    for number, own in enumerate(sequences):
        room = size - sum(lengths[i] for i in own)
        rooms.setdefault(room, []).append(number)
        free |= 1 << room
    for piece in pieces:
        length = lengths[piece]
        fitting = free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = rooms[room].pop()
            if not rooms[room]:
                free ^= 1 << room
            sequences[number].append(piece)
        else:
            room, number = size, len(sequences)
            sequences.append([piece])
        room -= length
        rooms.setdefault(room, []).append(number)
        free |= 1 << room
    return sequences


def cost(lengths: list[int], packing: Packing) -> tuple[int, int]:
    """Smaller is better: few sequences, then unequal ones, whose gaps lie together."""
    return len(packing), -sum(sum(lengths[i] for i in own) ** 2 for own in packing)


def crossover(lengths: list[int], parent: Packing, donor: Packing, size: int, rng: random.Random) -> Packing:
    """``parent`` with some of the fuller half of ``donor``'s sequences."""
    fill = lambda own: sum(lengths[i] for i in own)
    fuller = sorted(donor, key=fill, reverse=True)[:(len(donor) + 1) // 2]
    injected = rng.sample(fuller, min(len(fuller), 1 + int(len(donor) * INJECTED)))
    taken = set(chain.from_iterable(injected))
    kept = sorted((own for own in parent if taken.isdisjoint(own)), key=fill)
    broken = [own for own in parent if not taken.isdisjoint(own)]
    displaced = [i for i in chain.from_iterable(broken + kept[:LOOSENED]) if i not in taken]
    return best_fit(lengths, sorted(displaced, key=lambda i: -lengths[i]), kept[LOOSENED:] + injected, size)


def evolve(lengths: list[int], population: list[Packing], size: int, rng: random.Random) -> list[Packing]:
    """The population after an epoch, best first; only the best if it can't be improved."""
    bound = -(-sum(lengths) // size)
    if not population:  # best fit in about decreasing order; the first exactly so
        for n in range(POPULATION):
            order = sorted(range(len(lengths)), key=lambda i: -lengths[i] * (1 + 0.1 * n * (rng.random() - 0.5)))
            population.append(best_fit(lengths, order, [], size))
            if len(population[-1]) == bound:
                return population[-1:]
    ranked = sorted(((cost(lengths, packing), packing) for packing in population), key=lambda found: found[0])[:POPULATION]
    for _ in range(CHILDREN):
        if ranked[0][0][0] == bound or len(ranked) < 2:
            break
        better, worse = sorted(rng.sample(range(len(ranked)), 2))
        child = crossover(lengths, ranked[better][1], ranked[worse][1], size, rng)
        rating = cost(lengths, child)
        if rating < ranked[-1][0] and all(rating != other for other, _ in ranked):
            ranked = sorted(ranked[:-1] + [(rating, child)], key=lambda found: found[0])
    return [packing for rating, packing in ranked if ranked[0][0][0] > bound or packing is ranked[0][1]]


def _to_bytes(packing: Packing, pieces: int) -> bytes:
    numbers = np.empty(pieces, dtype="<u4")
    for number, own in enumerate(packing):
        numbers[own] = number
    return numbers.tobytes()


def _from_bytes(stored: bytes) -> Packing:
    numbers = np.frombuffer(stored, dtype="<u4")
    order = np.argsort(numbers, kind="stable")
    return [part.tolist() for part in np.split(order, np.cumsum(np.bincount(numbers))[:-1])]


def best_packings(blocks: DataFrame, size: int, islands: int = ISLANDS, epochs: int = EPOCHS) -> DataFrame:
    """For each ``block`` of ``lengths`` the best ``packing`` found: the sequence number of each piece."""
    schema = "block long, island int, lengths array<int>, packings array<binary>, sequences int, rest long"

    def epoch(number: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    rng = random.Random(f"{number} {row.block} {row.island}")
                    lengths = row.lengths.tolist()
                    packings = evolve(lengths, [_from_bytes(p) for p in sorted(row.packings)], size, rng)
                    stored = [_to_bytes(packing, len(lengths)) for packing in packings]
                    best = cost(lengths, packings[0])
                    yield pd.DataFrame([(row.block, row.island, row.lengths, stored, *best),
                                        (row.block, (row.island + 1) % islands, row.lengths, stored[:1], *best)],
                                       columns=["block", "island", "lengths", "packings", "sequences", "rest"])
        return run

    # A set number of partitions, as small ones would be merged into few slow tasks.
    tasks = 2 * blocks.sparkSession.sparkContext.defaultParallelism
    state = blocks.select("block", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), "lengths",
                          F.array().cast("array<binary>").alias("packings")).repartition(tasks, "block", "island")
    for number in range(epochs):
        state = state.mapInPandas(epoch(number), schema)
        if number < epochs - 1:
            state = (state.repartition(tasks, "block", "island").groupBy("block", "island")
                     .agg(F.max("lengths").alias("lengths"), F.flatten(F.collect_list("packings")).alias("packings")))
    return (state.groupBy("block").agg(F.min(F.struct("sequences", "rest", F.col("packings")[0].alias("packing"))).alias("best"))
            .select("block", "best.packing"))


def cut_documents(docs: DataFrame, tokenizer: str | None, id_col: str, text_col: str, size: int) -> DataFrame:
    """Pieces of tokenized documents: id, ``piece``, ``start``, ``length`` and ``ids``."""
    definition = tokenizer_json(tokenizer)
    columns = [id_col, "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, rows, tokens = word_ids(definition), [], 0
        for batch in batches:
            for doc_id, text in zip(batch[id_col], batch[text_col]):
                ids = words.text(text or "") + END_ID.to_bytes(4, "little")
                for piece, start in enumerate(range(0, len(ids) // 4, size)):
                    part = ids[4 * start:4 * (start + size)]
                    rows.append((doc_id, piece, start, len(part) // 4, part))
                tokens += len(ids) // 4
                if tokens >= FLUSH_TOKENS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, tokens = [], 0
        yield pd.DataFrame(rows, columns=columns)

    id_type = docs.schema[id_col].dataType.simpleString()
    as_text = docs.select(F.col(id_col).cast("string").alias(id_col), text_col)  # pandas keeps text exact, unlike numbers beside nulls
    return (as_text.mapInPandas(cut, f"`{id_col}` string, piece int, start long, length long, ids binary")
            .withColumn(id_col, F.col(id_col).cast(id_type)))


def pack_whole_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                         size: int = SEQUENCE, carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``sequence_id``, ``offset`` and the carried columns.

    A document is its text's ids and an end id, so a null or empty text is one
    end id. Documents longer than ``size`` are cut into pieces of ``size``
    tokens and a last one that may be shorter; all others are one piece.
    Repeated rows are packed each time. A sequence's pieces fill it from offset
    0 without gaps. ``carry`` names columns to compute from a piece's ``ids``
    (little-endian unsigned 32-bit numbers), which are carried by default.
    """
    carry = carry or {"ids": F.col("ids")}
    pieces = materialize(cut_documents(docs, tokenizer, id_col, text_col, size).select(
        id_col, "piece", "start", "length", *[column.alias(name) for name, column in carry.items()],
        F.monotonically_increasing_id().alias("_piece")), "packing-pieces")
    partial = pieces.filter(F.col("length") < size)
    blocks = max(1, round(partial.count() / BLOCK_PIECES))
    blocks = materialize(
        partial.groupBy(F.pmod(F.xxhash64("_piece"), F.lit(blocks)).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col("length").cast("int").alias("length"), "_piece")), asc=False).alias("found"))
        .select("block", "found.length", "found._piece").toDF("block", "lengths", "pieces"), "packing-blocks")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                placed = []
                for own in _from_bytes(row.packing):
                    ends = np.cumsum(row.lengths[own])
                    placed += zip(row.pieces[own], [row.pieces[own[0]]] * len(own), ends - row.lengths[own])
                yield pd.DataFrame(placed, columns=["_piece", "sequence_id", "offset"])

    packings = materialize(best_packings(blocks, size), "packings")
    placed = blocks.join(packings, "block").mapInPandas(place, "_piece long, sequence_id long, offset long")
    # A full piece is a sequence of its own. Sequences are numbered by their first piece.
    return pieces.join(placed, "_piece", "left").select(
        id_col, "piece", "start", "length", F.coalesce("sequence_id", "_piece").alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).cast("long").alias("offset"), *carry)
