"""Allow and block lists of URLs.

A rule is a host and the start of a path; it fits that host and its subdomains. Each page's possible rules are first
looked up in a blocked Bloom filter: a rule sets a few bits of one 64-bit word. The filter has a fixed number of words,
so it is broadcast whatever the length of the list. What it passes meets the rules in an exact join, which removes the
false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 16
BITS = 4
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands after the first :// up to the path, query or fragment, in small letters; else an empty text."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _CAPITALS, _SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """What stands between the host and the query or fragment; else an empty text."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _word(host: Column, path: Column) -> Column:
    return F.pmod(F.xxhash64(host, path), F.lit(WORDS))


def _bits(host: Column, path: Column) -> Column:
    """BITS bits of a word, each picked by six bits of a second hash."""
    picked = F.xxhash64(path, host)
    out = F.lit(0).cast("long")
    for i in range(BITS):
        out = out.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(picked, 6 * i).bitwiseAND(63).cast("int")))
    return out


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to `pages` (url and any other columns but these four).

    rules: host, path, verdict. The longest fitting rule decides and is returned as host and path joined; of equally
    long ones, the last in order. Pages without a fitting rule have a null rule and the verdict `default`. Null URLs
    and those without :// have an empty host and path, and no rule fits them.
    """
    listed = rules.select(F.col("host").alias("r_host"), F.col("path").alias("r_path"), F.col("verdict").alias("r_verdict")).dropna()
    lengths = sorted(r[0] for r in listed.select(F.length("r_path")).distinct().collect())
    bloom = listed.groupBy(_word(F.col("r_host"), F.col("r_path")).alias("word")).agg(F.bit_or(_bits(F.col("r_host"), F.col("r_path"))).alias("set_bits"))

    urls = pages.select("url").where(F.col("url").isNotNull()).distinct().select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = urls.withColumn("labels", F.split("host", r"\."))
    hosts = labels.select("url", "path", F.explode(F.expr("transform(sequence(1, size(labels)), i -> array_join(slice(labels, i, size(labels)), '.'))")).alias("r_host"))
    possible = (
        hosts.select("url", "path", "r_host", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("n"))
        .where(F.length("path") >= F.col("n"))
        .select("url", "r_host", F.expr("left(path, n)").alias("r_path"))
        .withColumn("word", _word(F.col("r_host"), F.col("r_path")))
        .withColumn("own_bits", _bits(F.col("r_host"), F.col("r_path")))
        .join(F.broadcast(bloom), "word")  # WORDS rows at most
        .where(F.col("set_bits").bitwiseAND(F.col("own_bits")) == F.col("own_bits"))
    )
    rule = F.concat("r_host", "r_path")
    best = (
        possible.join(listed, ["r_host", "r_path"])
        .groupBy(F.col("url").alias("judged"))
        .agg(F.max(F.struct(F.length(rule).alias("n"), rule.alias("rule"), F.col("r_verdict").alias("verdict"))).alias("best"))
    )
    found = best["best"]
    return pages.join(best, pages["url"] == best["judged"], "left").select(
        *[pages[c] for c in pages.columns],
        url_host(pages.url).alias("host"),
        url_path(pages.url).alias("path"),
        found["rule"].alias("rule"),
        F.coalesce(found["verdict"], F.lit(default)).alias("verdict"),
    )
