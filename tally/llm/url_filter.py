"""Verdicts on URLs by a list of hosts and path prefixes, found through a blocked Bloom filter.

A listed entry fits its host and all subdomains, where the path starts with the listed path. A URL has
few entries that could fit it: one per label of its host and length of a listed path. They are looked
up in a blocked Bloom filter of the list first, a fixed number of 64-bit words that Spark sends to every
task as the value of a subquery. Only possible hits go on to an exact hash join with the list, which
removes the false positives, so the size of the filter has a bearing on speed alone. Everything is
built from Spark's own expressions.
"""

from __future__ import annotations

import string
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A block of the filter is one cache line: each entry sets one bit in each of its words.
WORDS_PER_BLOCK = 8
# 1 MB; with half a million entries, about one absent entry in 1000 passes.
BLOCKS = 1 << 14
# Lists of at most this many bytes are sent to every task for the exact join.
BROADCAST_BYTES = 32 << 20


def host_of(url: Column | str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(host: str, path: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(path, host), F.lit(blocks)).cast("int")


def _bit(host: str, path: str, word: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(host, path), 6 * word).bitwiseAND(F.lit(63)).cast("int")


def bloom_filter(listed: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """One row with the filter of the ``host, path`` rows: an array of blocks, each an array of words."""
    bits = [_bit("host", "path", word).alias(f"bit_{word}") for word in range(WORDS_PER_BLOCK)]
    words = [F.bit_or(F.expr(f"shiftleft(1L, bit_{word})")) for word in range(WORDS_PER_BLOCK)]
    filled = listed.select(_block("host", "path", blocks).alias("id"), *bits).groupBy("id").agg(F.array(*words).alias("words"))
    empty = F.array_repeat(F.lit(0).cast("long"), WORDS_PER_BLOCK)
    every = listed.sparkSession.range(blocks).join(filled, "id", "left")
    in_order = F.array_sort(F.collect_list(F.struct("id", F.coalesce("words", empty).alias("words"))))
    return every.agg(F.transform(in_order, lambda block: block["words"]).alias("blocks"))


def _possible_entries(urls: DataFrame, listed: DataFrame, blocks: int) -> DataFrame:
    """``url, host, path`` of the entries that could fit a URL and pass the filter."""
    # Distinct lengths of listed paths are few, as no path is longer than a URL can be.
    lengths = listed.agg(F.collect_set(F.length("path")))
    hosts = F.expr("transform(sequence(1, size(labels)), i -> array_join(slice(labels, i, size(labels)), '.'))")
    entries = (
        urls.withColumn("labels", F.split("url.host", r"\."))
        .withColumn("length", F.explode(lengths.scalar()))
        .where(F.col("length") <= F.length("url.path"))
        .select("url", F.explode(hosts).alias("host"), F.expr("substring(url.path, 1, length)").alias("path"))
        .withColumn("block", F.get(bloom_filter(listed, blocks).scalar(), _block("host", "path", blocks)))
    )
    bits = [F.getbit(F.get("block", F.lit(word)), _bit("host", "path", word)) == 1 for word in range(WORDS_PER_BLOCK)]
    return entries.where(reduce(and_, bits)).select("url", "host", "path")


def judge_urls(
    pages: DataFrame, listed: DataFrame, url_col: str = "url", unlisted: str = "allow", blocks: int = BLOCKS
) -> DataFrame:
    """Add ``host, path, rule, verdict`` to the rows of ``pages``; columns of these names are replaced.

    ``listed`` has ``host, path, verdict``. Of several entries that fit a URL, the one with the longest
    ``host`` and ``path`` together wins, then that with the longer host, then the smaller verdict. Its
    text is ``rule``. URLs that no entry fits have no rule and get the verdict ``unlisted``. A null URL
    or one without ``://`` has an empty host and path. Rows of ``listed`` with a null are ignored; an
    empty list leaves all URLs unlisted.
    """
    listed = listed.select("host", "path", "verdict").dropna()
    # The row travels as one struct, so its column names cannot clash with those used here.
    rows = pages.select(F.struct("*").alias("row"), F.struct(host_of(url_col).alias("host"), path_of(url_col).alias("path")).alias("url"))
    possible = _possible_entries(rows.select("url").distinct(), listed, blocks)
    length = F.length("host") + F.length("path")
    entries = listed.groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    size = listed.agg(F.sum(F.octet_length("host") + F.octet_length("path") + F.octet_length("verdict") + 64)).first()[0]
    if (size or 0) <= BROADCAST_BYTES:
        entries = F.broadcast(entries)
    found = (
        possible.join(entries, ["host", "path"])
        .groupBy("url")
        .agg(F.max_by(F.struct(F.concat("host", "path").alias("rule"), "verdict"), F.struct(length, F.length("host"))).alias("best"))
    )
    kept = [F.col("row")[name].alias(name) for name in pages.columns if name not in ("host", "path", "rule", "verdict")]
    return rows.join(found, "url", "left").select(
        *kept, "url.host", "url.path", "best.rule", F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict")
    )
