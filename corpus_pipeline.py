"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
and read back as the next stage's documents. All but the last keep the
documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthsync.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from healthsync.llm.common import keep_documents, row_key
from healthsync.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.learn_from_labels(docs, labels)
    scored = toxicity.score_toxicity(docs, model, score_col="_toxicity")
    return scored.filter(F.col("_toxicity") < toxicity.THRESHOLD).select(docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text."""
    found = exact_dedup.exact_duplicates(docs, carry={"_key": row_key()})
    return keep_documents(docs, found.filter("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return keep_documents(docs, near_dedup.near_duplicates(docs).filter("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them."""
    copies = mixing.mix_sources(docs, carry={"_key": row_key()}).filter("copies > 0").select("_key", "copies")
    return (docs.withColumn("_key", row_key()).join(copies.dropDuplicates(["_key"]), "_key")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of tokenized documents with their place in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; every stage's result is written once."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
