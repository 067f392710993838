"""Quality rules whose limits follow each language and source, in DataFrame functions only.

Every document is measured once. Quantile sketches of the measures, built per
language and source and merged over partitions, tell what is usual there; a
document far above it fails. Fixed rules reject documents that are too short
or mostly repeat themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthsync.llm.common import WORD, let, whole_text
from healthsync.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A language counts as so many documents in the limits of each of its sources, and all documents in those of a language.
PRIOR = 200
# A limit is median + SPREAD * (upper quartile - median) of the rates' logarithms, which junk in less than a quarter
# of the documents hardly moves.
UPPER_QUANTILE = 0.75
SPREAD = 6.0
# The least difference of the two quantiles. It matters only where nearly all documents measure the same, so that a
# single symbol or repeated line there isn't taken for junk.
LEAST_DIFFERENCE = {"symbol_rate": 0.35, "line_rate": 0.35, "repeat_rate": 0.35, "word_length": 0.01}


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of three words that occur twice or more.

    Windows are sorted by hash, so equal ones are neighbours; the positions of
    the repeated ones, back in text order, are summed without their overlaps.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))

    def repeated(s: Column) -> Column:
        found = F.filter(s, lambda w, i: (w["hash"] == F.get(s, i - 1)["hash"]) | (w["hash"] == F.get(s, i + 1)["hash"]))
        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        return F.aggregate(F.sort_array(F.transform(found, lambda w: w["at"])), start, lambda sum_, at: F.struct(
            (sum_["total"] + at + 3 - F.greatest(sum_["end"], at)).alias("total"), (at + 3).alias("end")),
            lambda sum_: sum_["total"])

    return F.when(F.size(words) < 3, 0).otherwise(let(F.sort_array(windows), repeated)).cast("long")


def measure(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns of each document and counts over its whole text."""
    text = whole_text(text_col)
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))
    counts = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    lines = let(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return docs.select(*keep, F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                       counts.alias("_counts"), lines.alias("_lines")).select(
        *keep, "_counts.n_words", "_counts.word_chars", "n_symbols", "_lines.n_dup_lines",
        "_counts.n_repeat_words", "_lines.n_lines")


def _rates() -> dict[str, Column]:
    """Logarithms of the rates. One more event is counted than seen, so that documents without any have a rate too,
    which is the lower the longer they are; a repeated window holds three words."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {"symbol_rate": F.log((F.col("n_symbols") + 1) / words), "line_rate": F.log((F.col("n_dup_lines") + 1) / lines),
            "repeat_rate": F.log((F.col("n_repeat_words") + 3) / words),
            "word_length": F.log(F.greatest("word_chars", F.lit(1)) / words)}


def adaptive_limits(measured: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The logarithms of the highest accepted rates of each language and source.

    Sketches are merged before they meet in a task, so a source that holds
    most documents costs no more than another.
    """
    levels = (measured.filter(~F.col("base_failed"))
              .rollup(F.col(lang_col).alias("lang"), F.col(source_col).alias("source"))
              .agg(F.grouping_id().alias("level"), F.count("*").alias("n"),
                   *[F.kll_sketch_agg_double(rate.cast("double")).alias(name) for name, rate in _rates().items()]))
    levels = materialize(levels, "sketches")

    def usual(name: str) -> Column:
        middle, upper = (F.kll_sketch_get_quantile_double(F.col(name), F.lit(q)) for q in (0.5, UPPER_QUANTILE))
        return (middle + SPREAD * F.greatest(upper - middle, F.lit(LEAST_DIFFERENCE[name]))).alias(name)

    limits = levels.select("lang", "source", "level", "n", F.struct(*[usual(name) for name in LEAST_DIFFERENCE]).alias("limit"))
    # Where sources differ much, the two quantiles of all their documents may fall into different ones and lie far apart.
    # The limit that they share is then bounded by the sources' own, each of which counts as often as it has documents.
    bounds = (limits.filter("level = 0").rollup(F.col("lang").alias("_lang"))
              .agg((2 * F.grouping_id() + 1).alias("_level"),
                   *[F.percentile(F.round(f"limit.{name}", 3), UPPER_QUANTILE, F.col("n")).alias(f"_{name}")
                     for name in LEAST_DIFFERENCE]))
    shared = (limits.join(bounds, F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("level") == F.col("_level")))
              .select("lang", "level", "n", F.struct(*[F.least(f"limit.{name}", f"_{name}").alias(name)
                                                       for name in LEAST_DIFFERENCE]).alias("limit")))
    own = limits.filter("level = 0").alias("own")
    by_lang = shared.filter("level = 1").alias("by_lang")
    overall = shared.filter("level = 3").select(F.col("limit").alias("all_limit"))

    def blended(name: str) -> Column:
        lang = (F.col("by_lang.n") * F.col(f"by_lang.limit.{name}") + PRIOR * F.col(f"all_limit.{name}")) / (F.col("by_lang.n") + PRIOR)
        limit = (F.col("own.n") * F.col(f"own.limit.{name}") + PRIOR * lang) / (F.col("own.n") + PRIOR)
        return limit.alias(name)

    return (own.join(by_lang, F.col("own.lang").eqNullSafe(F.col("by_lang.lang")), "left")
            .join(F.broadcast(overall))  # one row
            .select(F.col("own.lang").alias("_lang"), F.col("own.source").alias("_source"),
                    F.struct(*[blended(name) for name in LEAST_DIFFERENCE]).alias("_limit")))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", source_col: str = "source",
                  text_col: str = "text") -> DataFrame:
    """One row per document: its id, measures, ``base_failed`` and ``kept``.

    A null or blank text has no words and fails. Null languages and sources
    form groups of their own.
    """
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    named = docs.select(F.col(id_col), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                        F.col(text_col).alias("text"))
    measured = materialize(measure(named, [id_col, "lang", "source"]).withColumn("base_failed", failed), "measures")
    limits = adaptive_limits(measured)
    within = F.lit(True)
    for name, rate in _rates().items():
        within = within & (rate <= F.col(f"_limit.{name}"))
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang"))
                          & F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept")))
