"""Toxicity scores by a linear classifier over character n-grams.

An n-gram counts once per document. Its naive Bayes log-count ratio, learnt
from labelled documents, scales the feature before logistic regression weighs
it. Training uses a bounded sample of labelled documents; scoring is one pass
over all documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from healthsync.llm.common import sample_rows, whole_text
from healthsync.session import materialize

SIZES = (4, 5, 6)
BUCKETS = 2 ** 20
CHUNK = 2 ** 20  # characters handled at once
MAX_TRAINING = 20_000
MAX_FEATURES = 2_048  # n-grams, the most telling ones first: room for over a hundred different insults
PENALTIES = (1.0, 3.0, 10.0, 30.0)
MIN_TOXIC = 3  # toxic documents an n-gram must occur in
THRESHOLD = 0.3


@dataclass
class ToxicityModel:
    """Weights by n-gram bucket, with the log-count ratios already multiplied in."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all character n-grams of the whole text in lower case, piece by piece."""
    folded = f" {' '.join(text.lower().split())} "
    longest = max(SIZES)
    for start in range(0, len(folded), CHUNK):
        part = folded[start:start + CHUNK + longest - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
        hashed = np.zeros(len(codes), dtype=np.uint64)
        for n in range(1, min(longest, len(codes)) + 1):
            hashed = hashed[:len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:]
            if n in SIZES:
                yield ((hashed ^ (hashed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(44)


def _present(text: str, index: np.ndarray) -> np.ndarray:
    """Numbers (from 1) of the chosen features that occur in the text."""
    found = [np.unique(index[buckets]) for buckets in ngram_buckets(text)]
    found = np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)
    return found[found > 0]


def _feature_index(buckets: np.ndarray) -> np.ndarray:
    index = np.zeros(BUCKETS, dtype=np.int16)
    index[buckets] = np.arange(1, len(buckets) + 1)
    return index


def _count_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            seen = np.zeros(BUCKETS, dtype=bool)
            for buckets in ngram_buckets(text):
                seen[buckets] = True
            counts[int(toxic)] += seen
    bucket = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"bucket": bucket, "clean": counts[0][bucket], "toxic": counts[1][bucket]})


def _logistic(row: np.ndarray, column: np.ndarray, value: np.ndarray, y: np.ndarray, penalty: float, steps: int = 25) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression; the last is the bias.

    Features are sparse: row ``row[i]`` has ``value[column[i]]`` in ``column[i]``.
    Each Newton step is solved by conjugate gradients, which need products with the features only.
    """
    size = len(value) + 1
    ridge = np.r_[np.full(size - 1, penalty), 1e-6]
    forward = lambda w: np.bincount(row, (w[:-1] * value)[column], len(y)) + w[-1]
    back = lambda u: np.r_[np.bincount(column, u[row], size - 1) * value, u.sum()]
    w = np.zeros(size)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(forward(w), -30, 30)))
        left = -(back(p - y) + ridge * w)
        step, direction, norm = np.zeros(size), left.copy(), left @ left
        for _ in range(100):
            if norm < 1e-8:
                break
            product = back(p * (1 - p) * forward(direction)) + ridge * direction
            length = norm / (direction @ product)
            step, left = step + length * direction, left - length * product
            norm, before = left @ left, norm
            direction = left + norm / before * direction
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _best_penalty(row: np.ndarray, column: np.ndarray, value: np.ndarray, y: np.ndarray) -> float:
    """The penalty whose weights, learnt from three quarters of the rows, tell the labels of the others best."""
    tested = np.arange(len(y)) % 4 == 0
    learnt = ~tested[row]
    number = np.cumsum(~tested) - 1  # places of the rows to learn from
    losses = {}
    for penalty in PENALTIES:
        weights = _logistic(number[row[learnt]], column[learnt], value, y[~tested], penalty)
        score = np.bincount(row, (weights[:-1] * value)[column], len(y))[tested] + weights[-1]
        losses[penalty] = np.logaddexp(0, np.where(y[tested] == 1, -score, score)).sum()
    return min(losses, key=losses.get)


def train_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                   max_training: int = MAX_TRAINING, max_features: int = MAX_FEATURES) -> ToxicityModel:
    """Fit the classifier on at most ``max_training`` labelled documents.

    Features are the n-grams that tell the classes apart best and are more
    common in toxic documents. Equal texts count once, and as toxic if any of
    them is. Rows without a label are ignored. Without both classes, every text scores the share of
    toxic rows.
    """
    text = whole_text(text_col)
    sample = (labelled.filter(F.col(label_col).isin(0, 1))
              .select(text.alias("text"), F.col(label_col).cast("int").alias("toxic"))
              .groupBy(F.sha2("text", 256).alias("_hash")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")))
    sample = materialize(sample.orderBy("_hash").limit(max_training).repartition(8, "_hash").select("text", "toxic"), "toxicity-sample")
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not n_clean or not n_toxic:
        share = min(max(n_toxic / max(n_clean + n_toxic, 1), 0.01), 0.99)
        return ToxicityModel(np.zeros(0, dtype=np.int64), np.zeros(0), float(np.log(share / (1 - share))))

    counts = (sample.mapInPandas(_count_buckets, "bucket long, clean long, toxic long")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    in_clean, in_toxic = F.col("clean") / n_clean, F.col("toxic") / n_toxic
    either = (F.col("clean") + F.col("toxic")) / (n_clean + n_toxic)
    chosen = (counts.filter((F.col("toxic") >= MIN_TOXIC) & (in_toxic > in_clean)).withColumn("gain", F.pow(in_toxic - in_clean, 2) / (either * (1 - either) + 1e-3))
              .orderBy(F.desc("gain"), "bucket").limit(max_features).toPandas())
    ratio = (np.log((chosen["toxic"] + 1) / (n_toxic + 2)) - np.log((chosen["clean"] + 1) / (n_clean + 2))).to_numpy()
    buckets = chosen["bucket"].to_numpy()

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = _feature_index(buckets)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "found": [_present(t, index).astype(np.int32) for t in batch["text"]]})

    rows = sample.mapInPandas(present, "toxic int, found array<int>").toPandas()
    row = np.repeat(np.arange(len(rows)), rows["found"].str.len().to_numpy(dtype=np.int64))
    column = np.concatenate([np.zeros(0, dtype=np.int64), *rows["found"]]).astype(np.int64) - 1
    toxic = rows["toxic"].to_numpy(dtype=float)
    weights = _logistic(row, column, ratio, toxic, _best_penalty(row, column, ratio, toxic))
    return ToxicityModel(buckets, weights[:-1] * ratio, float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score",
                   keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (by default all) and a score from 0 to 1 of the whole text.

    A null text counts as empty; an empty one gets the score of a text without
    any telling n-gram. A column that has the score's name is replaced.
    """
    kept = [name for name in (docs.columns if keep is None else keep) if name != score_col]
    schema = StructType([*[docs.schema[name] for name in kept], StructField(score_col, DoubleType())])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, weights = _feature_index(model.buckets), np.concatenate([[0.0], model.weights])
        for batch in batches:
            total = np.array([weights[_present(t or "", index)].sum() for t in batch[text_col]], dtype=float) + model.bias
            yield batch[kept].assign(**{score_col: 1 / (1 + np.exp(-np.clip(total, -30, 30)))})

    return docs.select(*dict.fromkeys([*kept, text_col])).mapInPandas(score, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of training, by its id; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_from_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                      max_training: int = MAX_TRAINING) -> ToxicityModel:
    """Train on the labelled documents that aren't held out.

    Ids are sampled first, so only the sample's texts leave the scan. An id
    that is labelled both ways counts as toxic.
    """
    ids = sample_rows(materialize(labels.filter(~held_out(id_col) & F.col(id_col).isNotNull())
                                  .groupBy(id_col).agg(F.max("toxic").alias("_toxic")), "toxicity-labels"), max_training)
    return train_toxicity(docs.select(id_col, F.col("text")).join(F.broadcast(ids), id_col), label_col="_toxic",
                          max_training=max_training)
