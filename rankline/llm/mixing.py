"""Mixing the sources of a corpus to target weights.

Documents are cut into blocks of words.  Each source's target is met by whole
passes over its blocks and a part of one more, drawn in a random order.  A
splitting tree then deals the blocks to output shards: at every node the blocks
for one half of the shards are drawn from all sources at once, by a multivariate
hypergeometric law, which gives the same mixture as shuffling all blocks
together, without doing so.  Within a shard the blocks are shuffled locally.

Only a few numbers per source and shard pass through the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankline.llm import text_bytes as tb
from rankline.session import checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = r"[^\x20\x09-\x0D]+"
# A source's blocks are put in order bucket by bucket; one task adds up the sizes of its buckets.
MAX_BUCKETS = 1 << 20
# Every executor holds the quotas, one number for each shard and source: 64 MB at most, unless there are more sources.
MAX_QUOTAS = 1 << 23


@dataclass(frozen=True)
class Mix:
    """sizes: doc_id, source, size, source_size, target per document.
    draws: doc_id, source, first_word, n_words, copy, shard, position per block taken."""

    sizes: DataFrame
    draws: DataFrame


def targets(sizes: list[int], weights: list[float], total: float, max_repeats: float) -> list[float]:
    """Shares of ``total`` by weight; what exceeds ``max_repeats`` times a size is shared among the others."""
    out, free = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size > 0 and weights[i] > 0]
    left = total
    while free:
        scale = left / sum(weights[i] for i in free)
        full = [i for i in free if scale * weights[i] > max_repeats * sizes[i]]
        for i in full or free:
            out[i] = max_repeats * sizes[i] if full else scale * weights[i]
        if not full:
            break
        left = max(left - sum(out[i] for i in full), 0.0)
        free = [i for i in free if i not in set(full)]
    return out


def drawn(random: np.random.Generator, held: np.ndarray, n: int, limit: int = 10 ** 9) -> np.ndarray:
    """How many of each source are among ``n`` blocks drawn from the ``held`` ones, all sets of n being equally likely.

    NumPy draws from less than 10 ** 9 blocks.  From more, each block is first taken
    or left by itself, which gives about n.  The blocks too many or too few are then
    drawn from those taken or left; as they are few, this soon ends.
    """
    total = int(held.sum())
    if n == 0:
        return np.zeros_like(held)
    if total < limit:
        return random.multivariate_hypergeometric(held, n, method="marginals")
    taken = random.binomial(held, n / total)
    extra = int(taken.sum()) - n
    return taken - drawn(random, taken, extra, limit) if extra > 0 else taken + drawn(random, held - taken, -extra, limit)


def shard_quotas(quotas: np.ndarray, shards: int, seed: int = 0) -> np.ndarray:
    """Blocks of each source in each shard (shards x sources), as if all blocks had been shuffled."""
    random = np.random.default_rng(seed)
    out = np.zeros((shards, len(quotas)), np.int64)
    nodes = [(0, shards, np.asarray(quotas, np.int64))]
    while nodes:
        low, high, held = nodes.pop()
        if high - low == 1:
            out[low] = held
            continue
        middle = (low + high) // 2
        left = drawn(random, held, int(held.sum()) * (middle - low) // (high - low))
        nodes += [(low, middle, left), (middle, high, held - left)]
    return out


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2,
                block_words: int = 256, shard_blocks: int = 4096, max_shards: int = 1 << 14, seed: int = 7) -> Mix:
    """Draw about ``share`` times all words of ``docs``, its sources in proportion to their weights.

    Sources take the weights in turn, in code point order with null last.  No
    source, and so no document, is taken more than ``max_repeats`` times.  Rows
    with equal doc_id, source and size count once; texts that are null or have no
    word have size 0 and are not drawn.  The same input gives the same mix.

    A shard has about ``shard_blocks`` blocks, and more where there would
    otherwise be over ``max_shards`` shards or ``MAX_QUOTAS`` quotas.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    sized = (docs.select("doc_id", F.col("source").cast("string").alias("source"),
                         F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
                         .alias("size")).distinct().checkpoint())
    per_source = (sized.groupBy("source").agg(
        F.sum("size").alias("size"), F.sum(F.ceil(F.col("size") / block_words)).alias("blocks")).collect())
    per_source.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    weight = [weights[i % len(weights)] for i in range(len(per_source))]
    wanted = targets([r["size"] for r in per_source], weight, share * sum(r["size"] for r in per_source), max_repeats)
    plan = [(i, r["source"], r["size"], float(t), int(t // r["size"]) if r["size"] else 0, r["blocks"],
             min(max(1, r["blocks"] // 1024), MAX_BUCKETS)) for i, (r, t) in enumerate(zip(per_source, wanted))]
    sources = spark.createDataFrame(plan, "number int, name string, source_size long, target double, passes int, "
                                          "blocks long, buckets long")
    planned = sized.join(sources, F.col("source").eqNullSafe(F.col("name")))

    # A random order of each source's blocks for every pass: buckets by a hash, then rows within a bucket.
    blocks = (planned.where("size > 0 and target > 0")
              .withColumn("copy", F.explode(F.expr(f"sequence(0, least(passes, {max_repeats - 1}))")))
              .withColumn("block", F.explode(F.expr(f"sequence(0, (size - 1) div {block_words})")))
              .withColumn("n_words", F.least(F.lit(block_words), F.col("size") - F.col("block") * block_words))
              .withColumn("key", F.xxhash64(F.lit(seed), "copy", "doc_id", "block"))
              .withColumn("bucket", F.pmod("key", "buckets")))
    place = ["number", "copy", "bucket"]
    before = Window.partitionBy("number", "copy").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.groupBy(*place).agg(F.sum("n_words").alias("w"), F.count(F.lit(1)).alias("b"))
              .select(*place, F.coalesce(F.sum("w").over(before), F.lit(0)).alias("words_before"),
                      F.coalesce(F.sum("b").over(before), F.lit(0)).alias("blocks_before")))
    inside = Window.partitionBy(*place).orderBy("key", "doc_id", "block")
    ordered = (blocks.withColumn("words_ahead", F.sum("n_words").over(inside.rowsBetween(Window.unboundedPreceding, 0))
                                 - F.col("n_words")).withColumn("row", F.row_number().over(inside) - 1)
               .join(starts, place))
    # A pass takes all blocks up to the one in which the target is reached, and that one if over half of it is wanted.
    rest = F.col("target") - F.col("copy") * F.col("source_size")
    taken = (ordered.where(F.col("words_before") + F.col("words_ahead") + F.col("n_words") / 2 <= rest)
             .select("doc_id", "source", "number", F.col("copy").cast("int"),
                     (F.col("block") * block_words).alias("first_word"), "n_words", "key",
                     (F.col("copy") * F.col("blocks") + F.col("blocks_before") + F.col("row")).alias("rank"))
             .checkpoint())
    quotas = np.zeros(len(plan), np.int64)
    for number, n in taken.groupBy("number").count().collect():
        quotas[number] = n
    shards = min(max(1, -(-int(quotas.sum()) // shard_blocks)), max_shards, max(1, MAX_QUOTAS // max(len(plan), 1)))
    ends = np.cumsum(shard_quotas(quotas, shards, seed), axis=0)
    shared = spark.sparkContext.broadcast(ends)

    @F.pandas_udf("long")
    def shard(number: pd.Series, rank: pd.Series) -> pd.Series:
        out = np.zeros(len(rank), np.int64)
        for source in number.unique():
            rows = (number == source).to_numpy()
            out[rows] = np.searchsorted(shared.value[:, source], rank.to_numpy()[rows], "right")
        return pd.Series(out)

    local = Window.partitionBy("shard").orderBy(F.xxhash64("shard", "key"), "key", "doc_id", "first_word")
    draws = (taken.withColumn("shard", shard("number", "rank")).withColumn("position", F.row_number().over(local) - 1)
             .select("doc_id", "source", "first_word", "n_words", "copy", "shard", "position"))
    return Mix(planned.select("doc_id", "source", "size", "source_size", "target"), draws)


def taken_words(mix: Mix) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, shards): per document, the words that the mix takes of it.

    shards lists the shards that get them, each with its number of words; taken is their sum.
    """
    dealt = (mix.draws.groupBy(F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), "shard")
             .agg(F.sum("n_words").alias("n_words"))
             .groupBy("_doc", "_source").agg(F.sort_array(F.collect_list(F.struct("shard", "n_words"))).alias("shards")))
    taken = dealt.withColumn("taken", F.aggregate("shards", F.lit(0).cast("long"), lambda n, s: n + s["n_words"]))
    return (mix.sizes.join(taken, F.col("doc_id").eqNullSafe(F.col("_doc"))
                           & F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                    F.coalesce("shards", F.array().cast("array<struct<shard: bigint, n_words: bigint>>")).alias("shards")))


def mixed_texts(docs: DataFrame, mix: Mix) -> DataFrame:
    """(shard, position, doc_id, source, copy, first_word, text) of every block taken, with the block's text."""
    drawn = (mix.draws.groupBy(F.col("doc_id").alias("_doc"), F.col("source").alias("_source"))
             .agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words", "copy", "shard", "position")))
                  .alias("draws")))
    texts = (docs.select("doc_id", F.col("source").cast("string").alias("source"),
                         F.col("text").cast("string").alias("text"))
             .join(drawn, F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("source").eqNullSafe(F.col("_source")))
             .select("doc_id", "source", "text", "draws"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text"):
            flat, offsets = tb.text_bytes(part.column("text"))
            starts, ends, first = tb.word_bounds(flat, offsets)
            draws = part.column("draws")
            lists = np.diff(draws.offsets.to_numpy())
            text = np.repeat(np.arange(part.num_rows), lists)
            each = draws.flatten()
            column = {each.type.field(i).name: each.field(i) for i in range(each.type.num_fields)}
            at = first[text] + column["first_word"].to_numpy()
            last = np.minimum(at + column["n_words"].to_numpy(), first[text + 1]) - 1
            data = flat.tobytes()
            cut = [data[a:b].decode("utf-8") for a, b in zip(starts[at].tolist(), ends[last].tolist())]
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [column["shard"], column["position"], part.column("doc_id").take(rows), part.column("source").take(rows),
                 column["copy"], column["first_word"], pa.array(cut, pa.string())],
                ["shard", "position", "doc_id", "source", "copy", "first_word", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"shard long, position int, doc_id {kind}, source string, copy int, first_word long, "
                                 "text string")
