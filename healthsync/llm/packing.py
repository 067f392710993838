"""Packing tokenized documents into training sequences of fixed length.

Minimum bin slack: a bitset marks which totals the remaining lengths can
reach, the largest within a window is taken, and walking back through the
bitsets tells how many pieces of each length make it up. Longer documents
first give full windows. Every task packs its own documents in blocks of
bounded size, so nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

SEQUENCE = 2048
END_ID = 1
BLOCK_TOKENS = 4_000_000  # tokens packed at once: 16 MB of ids
CACHED_WORDS = 1_000_000
TOKENIZER = "word_bpe_49k.json"
_PUNCTUATION = ".,;:!?"
# Tells whether a tokenizer treats words as WordIds does.
_PROBE = "Words apart, in Any case:\n it's one text;  (so are) these... yes?! Über naïve 12 ones!"


class WordIds(dict):
    """Token ids of words as bytes, little-endian unsigned 32-bit, computed once per word.

    The tokenizer drops white space and never joins what it separates, so a
    text's ids are those of its words in turn. Letters and the punctuation
    after them are separate tokens as well, which lets words share entries.
    Plain lower-case words need none of the tokenizer's normalising, so its
    model alone splits them. A tokenizer that works otherwise gets whole texts.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.by_word = True
        self.by_word = self.text(_PROBE) == self._encode(_PROBE)

    def _encode(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return b"".join(i.to_bytes(4, "little") for i in ids)

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(_PUNCTUATION)
        if core != word and core.isalpha():
            ids = self[core] + self[word[len(core):]]
        elif core == word and word.isascii() and word != word.lower():
            ids = self[word.lower()]
        elif word.isascii() and word.isalpha():
            ids = b"".join(token.id.to_bytes(4, "little") for token in self.model.tokenize(word))
        else:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        if not self.by_word:
            return self._encode(text)
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The tokenizer's word ids; a Python worker keeps what it learnt for its next tasks."""
    return WordIds(tokenizer_json)


def best_fill(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, at most as many of each as ``counts`` has, whose sum comes closest to ``room`` from below."""
    limit = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        steps.append((length, reached))
        left, times = counts[length], 1
        while left > 0 and length * times <= room:  # counts by doubling: 1, 2, 4, ... copies
            times = min(times, left)
            reached |= (reached << length * times) & limit
            left, times = left - times, times * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, before in reversed(steps):
        while not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def pack_block(lengths: list[int], size: int = SEQUENCE) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start, length) that cover each document once.

    All sequences are full but the last ones, whose lengths are powers of two.
    A document that fits a sequence is cut only to fill one that no set of
    whole pieces fills, which happens when few pieces are left.
    """
    sequences, pieces = [], {}
    for doc, length in enumerate(lengths):
        full = length - length % size
        sequences += [[(doc, start, size)] for start in range(0, full, size)]
        if length > full:
            pieces.setdefault(length - full, []).append((doc, full))

    def take(length: int) -> tuple[int, int, int]:
        doc, start = pieces[length].pop()
        if not pieces[length]:
            del pieces[length]
        return doc, start, length

    while pieces:
        sequence = [take(max(pieces))]
        room = size - sequence[0][2]
        for length in best_fill({k: len(v) for k, v in pieces.items()}, room) if room else []:
            sequence.append(take(length))
            room -= length
        if room and pieces:
            doc, start, length = take(min(pieces))
            sequence.append((doc, start, room))
            pieces.setdefault(length - room, []).append((doc, start + room))
            room = 0
        sequences += [sequence] if not room else _powers_of_two(sequence, size - room)
    return sequences


def _powers_of_two(sequence: list[tuple[int, int, int]], total: int) -> list[list[tuple[int, int, int]]]:
    """A short sequence cut into sequences whose lengths are the binary digits of its total."""
    out, waiting = [], sequence[::-1]
    for bit in reversed(range(total.bit_length())):
        room = total & 1 << bit
        if room:
            out.append([])
        while room:
            doc, start, length = waiting.pop()
            part = min(length, room)
            out[-1].append((doc, start, part))
            room -= part
            if length > part:
                waiting.append((doc, start + part, length - part))
    return out


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's file; by default from the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SEQUENCE) -> DataFrame:
    """One row per piece: id, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers. A document is its text's ids and an end id; a null text counts
    as empty. ``tokenizer`` is the path of the tokenizer's file.
    """
    definition = tokenizer_json(tokenizer)
    schema = StructType([docs.schema[id_col], *[
        StructField(name, BinaryType() if name == "ids" else LongType())
        for name in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")]])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(definition)
        first = TaskContext.get().partitionId() << 36  # sequence ids are unique over all tasks
        block, tokens = [], 0

        def packed() -> pd.DataFrame:
            nonlocal first
            rows = []
            sequences = pack_block([len(ids) // 4 for _, ids in block], size)
            for n, sequence in enumerate(sequences):
                offset = 0
                for doc, start, length in sequence:
                    doc_id, ids = block[doc]
                    rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, first + n, offset))
                    offset += length
            first += len(sequences)
            return pd.DataFrame(rows, columns=schema.names)

        for batch in batches:
            for doc_id, text in zip(batch[id_col].astype(object).where(batch[id_col].notna(), None), batch[text_col]):
                ids = words.text(text or "") + END_ID.to_bytes(4, "little")
                block.append((doc_id, ids))
                tokens += len(ids) // 4
                if tokens >= BLOCK_TOKENS:
                    yield packed()
                    block, tokens = [], 0
        if block:
            yield packed()

    return docs.select(id_col, text_col).mapInPandas(pack, schema)
