"""Whole documents in training sequences, on texts made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from healthsync.llm import genetic_packing as gp
from healthsync.llm import jobs, packing

SCHEMA = "doc_id long, text string, piece string, sequence_id string"


def made_up_rows():
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choice(["one", "two,", "Three.", "né", "12"]) for _ in range(n))
    texts = [None, "", " \n\t ", "x", text(9000), text(2500), *["one " * n for n in (2046, 2047, 2048, 4095, 4096)]]
    texts += [text(rng.randrange(1, 1500)) for _ in range(150)]
    rows = [(i, t, None, "mine") for i, t in enumerate(texts)]
    return rows + [rows[5], rows[20], (7, "another text with the same id", None, None), (None, "no id", None, None)]


@pytest.mark.parametrize("rows", [made_up_rows(), []], ids=["odd texts", "empty table"])
def test_each_document_lies_whole_in_few_sequences(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.whole_document_sequences(spark, str(tmp_path))
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    found = found.collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    wanted = []
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        wanted += [(doc_id, n, start, len(ids[start:start + 2048]), zlib.crc32(np.array(ids[start:start + 2048], "<u4").tobytes()))
                   for n, start in enumerate(range(0, len(ids), 2048))]
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(wanted, key=str)

    sequences = {}
    for row in found:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= -(-sum(length for *_, length, _ in wanted) // 2048) + 1


def fewest(lengths, size):
    """The fewest sequences by trying all ways."""
    def place(rest, rooms):
        if not rest:
            return len(rooms)
        choices = [place(rest[1:], rooms[:i] + [room - rest[0]] + rooms[i + 1:])
                   for i, room in enumerate(rooms) if room >= rest[0] and room not in rooms[:i]]
        return min([*choices, place(rest[1:], rooms + [size - rest[0]])])
    return place(sorted(lengths, reverse=True), [])


def test_small_blocks_are_packed_as_well_as_possible():
    rng = random.Random(2)
    for n in range(30):
        lengths = [rng.randrange(5, 60) for _ in range(rng.randrange(1, 9))]
        packing_ = gp.evolve(lengths, [], 100, random.Random(n))[0]
        assert sorted(i for own in packing_ for i in own) == list(range(len(lengths)))
        assert len(packing_) == fewest(lengths, 100)


def test_crossover_improves_on_best_fit():
    """Triples that fill a sequence exactly, which decreasing best fit tears apart."""
    rng = random.Random(5)
    lengths = []
    for _ in range(25):
        a, b = rng.randrange(26, 49), rng.randrange(26, 49)
        lengths += [a, b, 100 - a - b] if 100 - a - b > 0 else [a, b]
    start = gp.best_fit(lengths, sorted(range(len(lengths)), key=lambda i: -lengths[i]), [], 100)
    population = gp.evolve(lengths, [], 100, random.Random(1))
    for n in range(10):
        population = gp.evolve(lengths, population, 100, random.Random(n))
    assert len(population[0]) < len(start)
    assert sorted(i for own in population[0] for i in own) == list(range(len(lengths)))
