"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthsync.llm import centroids, exact_dedup, genetic_packing, html_text, licenses, manifest, mixing
from healthsync.llm import near_dedup, packing, quality_rules, repeated_spans, toxicity, url_rules
from healthsync.llm.common import whole_text

# Host, path and verdict of the rules for page addresses.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical documents; the one with the largest id stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"),
                                        carry={"text_sha256": F.sha2(whole_text(), 256)}).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that aren't held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.learn_from_labels(docs, _table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mixture takes from each document."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the passages of 400 bytes that repeat anywhere."""
    return repeated_spans.remove_repeated_spans(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of each document; one document of each class stays."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents")).drop("_key")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that fits each page's address best, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string").withColumn("rule", F.concat("host", "path"))
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence families that each document's paragraphs name."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it is kept, by limits of its language and source."""
    return quality_rules.judge_quality(_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding, with the summed distances of its cluster and of all."""
    members, clusters = centroids.cluster_vectors(_table(spark, folder, "embeddings"))
    # One row per centroid, so few rows are broadcast and summed.
    clusters = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"),
                               F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
                               F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return members.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def whole_document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in as few training sequences as possible; only long documents are cut."""
    return genetic_packing.pack_whole_documents(_table(spark, folder, "documents"), carry={"ids_crc32": F.crc32("ids")}).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle root of the documents, and a proof for each of them."""
    return check_documents(_table(spark, folder, "documents"))


def check_documents(docs: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """Whether a copy of each document is the original, by its proof.

    ``received`` maps fields to the columns that hold them as the copy has them.
    """
    proofs = manifest.prove_rows(docs, ["doc_id", "source", "lang", "n_chars", "text"], received=received)
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
                         "folded_root", "verified")
