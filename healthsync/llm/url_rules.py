"""Allow and block rules for URLs by a sort-merge range join, in DataFrame functions only.

Hosts are written backwards (``com.example.blog``), so that a rule's host and
path become one prefix, and a prefix becomes an interval of the sort order.
Such intervals nest or lie apart. A sweep over the sorted keys opens and
closes rules like a stack: where a rule ends, the one around it holds again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from healthsync.session import materialize

END = "FF"  # a byte above every byte of UTF-8 text, in hexadecimal


def url_parts(url_col: str = "url") -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _key(host: Column, path: Column) -> Column:
    """Sort key of a host and path; a zero byte sorts the host's end below any label."""
    return F.encode(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("\0"), path), "UTF-8")


def _boundaries(rules: DataFrame) -> DataFrame:
    """Where the sweep opens each rule and where it closes it, with the rule that holds from there on."""
    keyed = (rules.select("rule", "verdict", _key(F.col("host"), F.col("path")).alias("key"))
             .groupBy("key").agg(F.min(F.struct("rule", "verdict")).alias("own")))
    shorter = (keyed.select("key", F.explode(F.sequence(F.lit(1), F.length("key") - 1)).alias("n"))
               .select(F.col("key").alias("inner_key"), F.substring(F.col("key"), F.lit(1), F.col("n")).alias("key")))
    around = (shorter.join(keyed, "key").groupBy("inner_key")
              .agg(F.max_by("own", F.length("key")).alias("outer")))
    both = keyed.join(around, keyed["key"] == around["inner_key"], "left")
    return both.select(F.explode(F.array(
        F.struct(F.col("key"), F.col("own").alias("holds")),
        F.struct(F.concat("key", F.unhex(F.lit(END))).alias("key"), F.col("outer").alias("holds")))).alias("b")).select(
        "b.key", F.struct(F.col("b.holds").alias("rule")).alias("state"))


def match_rules(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The longest fitting rule of each distinct ``host`` and ``path`` of ``urls``.

    ``rules`` has ``host``, ``path``, ``rule`` (its name) and ``verdict``. A rule
    fits its host and all subdomains where the path starts with the rule's
    path. Without a fitting rule, ``rule`` is null and ``verdict`` the default.
    Of rules with equal host and path, the first by name holds.
    """
    places = urls.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    # One probe for the host and each domain above it, so rules with a path also reach subdomains.
    probes = places.select("host", "path", F.explode(F.sequence(F.lit(1), F.size(labels))).alias("n")).select(
        _key(F.array_join(F.slice(labels, -F.col("n"), F.col("n")), "."), F.col("path")).alias("key"),
        F.struct("host", "path").alias("place"), F.lit(None).cast(_boundaries(rules).schema["state"].dataType).alias("state"))
    events = probes.unionByName(_boundaries(rules).withColumn("place", F.lit(None).cast(probes.schema["place"].dataType)))
    # Ranges of the sort order; hosts break ties, so many probes with one key spread out.
    ranged = materialize(events.repartitionByRange("key", F.col("state").isNull(), "place.host", "place.path")
                         .withColumn("part", F.spark_partition_id()), "url-sweep")
    order = [F.col("key"), F.col("state").isNull()]
    # What holds at the start of a range is the last boundary of the ranges before it.
    last = ranged.filter("state is not null").groupBy("part").agg(F.max_by("state", "key").alias("last"))
    parts = ranged.select("part").distinct().join(last, "part", "left")
    carried = parts.select("part", F.last("last", ignorenulls=True).over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    sweep = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    swept = (ranged.withColumn("now", F.last("state", ignorenulls=True).over(sweep)).filter("state is null")
             .join(F.broadcast(carried), "part")  # one row per shuffle partition
             .select("place", F.coalesce("now", "carried")["rule"].alias("found")))
    best = swept.groupBy("place").agg(F.max_by("found", F.length("found.rule")).alias("found"))
    return best.select("place.host", "place.path", F.col("found.rule").alias("rule"),
                       F.coalesce("found.verdict", F.lit(default)).alias("verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule`` and ``verdict``.

    A null url, or one without ``://``, has an empty host and path and gets the default.
    """
    host, path = url_parts(url_col)
    placed = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    return placed.join(match_rules(placed, rules, default), ["host", "path"], "left").select(
        id_col, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
