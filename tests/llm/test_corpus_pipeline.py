"""The whole corpus pipeline on documents made up for the test."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_filter_mix_and_pack(spark, tmp_path):
    rng = random.Random(9)
    text = lambda n: " ".join(f"w{rng.randrange(5000):x}" for _ in range(n))
    rows = [(i, text(100), "en", f"s{i % 3}", 0) for i in range(300)]
    rows += [(300 + i, f"{text(40)} worthless idiot {text(40)}", "en", "s0", 0) for i in range(60)]  # made up as toxic
    rows += [(400 + i, rows[i][1], "en", "s1", 0) for i in range(10)]  # exact copies
    rows += [(500 + i, rows[i][1] + " edited end", "en", "s1", 0) for i in range(10, 20)]  # near copies
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", F.col("text").contains("idiot").cast("int").alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")

    now, sizes = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:4]:
        now = stage(spark, now, str(tmp_path)).cache()
        assert now.columns == docs.columns
        sizes.append(now.count())
    assert sizes[:3] == [320, 310, 300]
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "start", "length", "ids", "sequence_id", "offset"} <= set(pieces.columns)
    assert pieces.select("doc_id").distinct().count() == now.select("doc_id").distinct().count()
