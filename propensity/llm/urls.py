"""Verdicts on web addresses from a list of hosts and paths.

An address falls under a listed entry if its host is the entry's or a subdomain of
it and its path begins with the entry's. All entries that an address could fall
under are looked up in a blocked Bloom filter: one 64-bit word per block, four bits
per entry. Few addresses pass by chance, and only those that pass are joined with the
list itself, which removes the chance hits. Everything is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has a 64-bit word for every eight entries, within these bounds (128 KB and 32 MB). A list that is
#: too long for the largest filter only lets more chance hits through to the join.
LEAST_WORDS, MOST_WORDS = 1 << 14, 1 << 22

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path; both are empty for null or an address without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _bloom(key: str, words: int) -> tuple[Column, Column]:
    """The block of a key and its four bits there."""
    block = F.expr(f"cast(pmod(xxhash64({key}), {words}) as int)")
    bits = [f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({key}, 7), {6 * i}) & 63 as int))" for i in range(4)]
    return block, F.expr(" | ".join(bits))


def bloom_filter(keys: DataFrame, words: int) -> DataFrame:
    """One row: the words of the filter over ``keys(rule)``, as an array."""
    block, bits = _bloom("rule", words)
    used = keys.select(block.alias("block"), bits.alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("bits"))
    every = keys.sparkSession.range(words).select(F.col("id").cast("int").alias("block"))
    full = every.join(used, "block", "left").select("block", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    ordered = F.array_sort(F.collect_list(F.struct("block", "bits")))
    return full.agg(F.transform(ordered, lambda x: x["bits"]).alias("words"))


def judge_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict of each row's ``url``.

    ``listed`` has a host, a path and a verdict per entry. The longest entry that fits
    decides, and of equally long ones that with the longer host; ``rule`` is its host
    and path. Where none fits, ``rule`` is null and the verdict ``otherwise``. If an
    entry is listed with several verdicts, the first in alphabetical order counts.
    """
    rules = listed.where("host is not null and path is not null").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    rules = rules.select(F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("host_length"), "host", "path")
    # Only host endings and path beginnings as long as listed ones are worth a look.
    labels = rules.agg(F.array_sort(F.collect_set(F.size(F.split("host", "\\.")))).alias("x")).scalar()
    lengths = rules.agg(F.array_sort(F.collect_set(F.length("path"))).alias("x")).scalar()
    size = min(MOST_WORDS, max(LEAST_WORDS, rules.count() // 8))
    words = bloom_filter(rules.select("rule"), size).scalar()

    host, path = split_url(F.col("url"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    asked = pages.select("url").where("url is not null").distinct()
    asked = asked.select("url", F.split(host, "\\.").alias("parts"), path.alias("path"), labels.alias("labels"), lengths.alias("lengths"))
    ends = F.transform(
        F.filter("labels", lambda n: n <= F.size("parts")),
        lambda n: F.array_join(F.slice("parts", F.size("parts") - n + 1, n), "."),
    )
    begins = F.transform(F.filter("lengths", lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n))
    asked = asked.select("url", F.explode(ends).alias("end"), begins.alias("begins"))
    asked = asked.select("url", "end", F.explode("begins").alias("begin"))
    asked = asked.select("url", F.concat("end", "begin").alias("rule"))
    block, bits = _bloom("rule", size)
    possible = asked.where(F.get(words, block).bitwiseAND(bits) == bits)
    best = F.struct(F.length("rule").alias("length"), "host_length", "rule", "verdict")
    found = possible.join(rules.drop("host", "path"), "rule").groupBy("url").agg(F.max(best).alias("best"))
    # Each row travels as one column, so that its columns may have any names.
    return pages.select(F.struct(*pages.columns).alias("page"), "url").join(found, "url", "left").select(
        *[F.col("page").getField(c).alias(c) for c in kept],
        host.alias("host"),
        path.alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )
