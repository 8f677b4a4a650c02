"""Verdicts for URLs from a list of hosts and paths.

A listed entry covers its host with all subdomains, and all paths that start
with its path.  So every URL has a few canonical keys (a suffix of its host with
a beginning of its path) under which an entry could list it.  A blocked Bloom
filter of the listed keys drops nearly all keys that aren't listed; the rest
meet the list in an exact hash join, which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_url(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """(block, bits) of a blocked Bloom filter over column ``key``: one 64-bit word per block, at most ``blocks``."""
    return (_addressed(keys, blocks).groupBy("block").agg(F.bit_or("mask").alias("bits")))


def _addressed(keys: DataFrame, blocks: int) -> DataFrame:
    """``keys`` with the block of each key and a mask of up to six bits in it."""
    bits = " | ".join(f"shiftleft(1L, CAST(shiftrightunsigned(_hash, {6 * i}) & 63 AS int))" for i in range(6))
    return (keys.withColumn("_hash", F.xxhash64("key", F.lit(1))).withColumn("mask", F.expr(bits))
            .withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks))).drop("_hash"))


def filter_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
                max_blocks: int = 1 << 20, default: str = "allow") -> DataFrame:
    """(id_col, host, path, rule, verdict) of every row of ``pages``.

    ``rules`` has host, path and verdict; the longest entry that fits a URL
    decides, and ``default`` holds where none does (then rule is null).  Among
    equally long entries the one with the longer host wins, then the smaller
    verdict.  The filter has about eight bits per entry and never more than
    ``max_blocks`` words, so it can always be broadcast; a longer list only
    makes it less selective.  Repeated rows of ``pages`` each keep their result.
    """
    host, path = split_url(F.col("_u"))
    urls = (pages.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{url_col}`").cast("string").alias("_u"))
            .select("_id", host.alias("host"), path.alias("path")))
    listed = (rules.where("host is not null and path is not null")
              .select(F.concat("host", F.lit("\n"), "path").alias("key"), F.length("host").alias("host_size"),
                      F.length("path").alias("path_size"), F.concat("host", "path").alias("rule"), "verdict")
              .groupBy("key", "host_size", "path_size", "rule").agg(F.min("verdict").alias("verdict")))
    shape = listed.agg(F.count(F.lit(1)).alias("n"), F.collect_set("path_size").alias("sizes")).first()
    blocks = min(max_blocks, max(1, shape["n"] // 8 + 1))
    sizes = F.array(*[F.lit(n) for n in sorted(shape["sizes"])]).cast("array<int>")
    labels = F.split("host", r"\.")
    hosts = F.expr("transform(sequence(1, size(_labels)), i -> array_join(slice(_labels, i, size(_labels)), '.'))")
    # One row per different URL that could be listed, so that a hot page is sought once.
    keys = (urls.select("host", "path").distinct().withColumn("_labels", labels)
            .select("host", "path", F.explode(hosts).alias("_host"))
            .select("host", "path", "_host", F.explode(sizes).alias("_size")).where("_size <= length(path)")
            .select("host", "path", F.concat("_host", F.lit("\n"), F.expr("substring(path, 1, _size)")).alias("key")))
    possible = (_addressed(keys, blocks).join(F.broadcast(bloom_blocks(listed.select("key"), blocks)), "block")
                .where(F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask")).select("host", "path", "key"))
    best = (possible.join(listed, "key").groupBy("host", "path")
            .agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.col("host_size") + F.col("path_size"), "host_size"))
                 .alias("_best")))
    return (urls.join(best, ["host", "path"], "left")
            .select(F.col("_id").alias(id_col), "host", "path", F.col("_best.rule").alias("rule"),
                    F.coalesce("_best.verdict", F.lit(default)).alias("verdict")))
