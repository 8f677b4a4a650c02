"""Documents that hold copies of benchmark items, also edited ones.

Word n-grams of the items seed the search: all that are rare in the corpus, and
the rarest from every stretch of an item, so common phrases start few searches
but each part of an item can be found.  Around every seed a document has, its
passage is aligned with the item word by word (Smith-Waterman), which allows for
words that were changed, added or left out.

The corpus is read twice and never shuffled: once to count the seeds, once to cut
out the passages around the rare ones.  A bit map of fixed size tells on the spot
which n-grams may be seeds, whatever the number of items.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankline.llm import text_bytes as tb
from rankline.session import checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAP_BITS = 24


class _Grams:
    """The lower-cased words of an Arrow text column and their n-grams as 64-bit hashes."""

    def __init__(self, column: pa.Array, n: int):
        lower = pc.utf8_lower(column.fill_null("") if column.null_count else column)
        self.flat, offsets = tb.text_bytes(lower)
        self.starts, self.ends, self.first = tb.unicode_words(self.flat, offsets)
        self.words = tb.RangeHash(self.flat)(self.starts, self.ends)
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        last = max(len(self.words) - n + 1, 0)
        grams = np.zeros(last, np.uint64)
        for k in range(n):
            grams = grams * np.uint64(0x9FB21C651E98DF25) + self.words[k:last + k]
        whole = text[:last] == text[n - 1:n - 1 + last]
        #: text number, word position in the text, and hash of every n-gram
        self.text = text[:last][whole]
        self.at = np.flatnonzero(whole) - self.first[self.text]
        self.grams = tb.mix(grams[whole])


def item_grams(items: DataFrame, n: int) -> DataFrame:
    """(item_id, at, gram) of every word n-gram of every item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text"):
            g = _Grams(part.column("text"), n)
            yield pa.RecordBatch.from_arrays(
                [part.column("item_id").take(pa.array(g.text)), pa.array(g.at), pa.array(g.grams.view(np.int64))],
                ["item_id", "at", "gram"])

    kind = items.schema["item_id"].dataType.simpleString()
    return (items.select("item_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"item_id {kind}, at long, gram long"))


def short_items(items: DataFrame, n: int) -> DataFrame:
    """(item_id, size, gram) of the items with fewer than ``n`` words: all their words as one n-gram."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text"):
            for size in range(1, n):
                g = _Grams(part.column("text"), size)
                whole = np.diff(g.first)[g.text] == size
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id").take(pa.array(g.text[whole])), pa.array(np.full(whole.sum(), size)),
                     pa.array(g.grams[whole].view(np.int64))], ["item_id", "size", "gram"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(run, f"item_id {kind}, size long, gram long")


def short_copies(docs: DataFrame, short: DataFrame) -> DataFrame:
    """(doc_id, item_id, score) for every document that holds all words of a short item in their order."""
    sizes = [r[0] for r in short.select("size").distinct().collect()]
    bits = docs.sparkSession.sparkContext.broadcast(_bit_map(short))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text"):
            for size in sizes:
                g = _Grams(part.column("text"), size)
                hits = _hits(g, bits.value)
                text, gram = np.unique(np.stack([g.text[hits], g.grams[hits].view(np.int64)]), axis=1)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(text)), pa.array(gram)],
                                                 ["doc_id", "gram"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, gram long").join(short, "gram")
            .select("doc_id", "item_id", F.lit(1.0).alias("score")).distinct())


def _bit_map(grams: DataFrame) -> np.ndarray:
    """One bit for each value of the upper ``MAP_BITS`` bits of a hash: True if a gram has it."""
    words = (grams.select(F.shiftrightunsigned("gram", 64 - MAP_BITS).alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits")).collect())
    out = np.zeros(1 << (MAP_BITS - 6), np.int64)
    for word, bits in words:
        out[word] = bits
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def _hits(grams: _Grams, bits: np.ndarray) -> np.ndarray:
    return np.flatnonzero(bits[(grams.grams >> np.uint64(64 - MAP_BITS)).astype(np.int64)])


def seed_counts(docs: DataFrame, seeds: DataFrame, n: int) -> DataFrame:
    """(gram, n) over the whole corpus, for all grams of ``seeds`` that occur in it."""
    bits = docs.sparkSession.sparkContext.broadcast(_bit_map(seeds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text"):
            g = _Grams(part.column("text"), n)
            found, times = np.unique(g.grams[_hits(g, bits.value)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["gram", "times"])

    return (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "gram long, times long")
            .groupBy("gram").agg(F.sum("times").alias("times")))


def rare_seeds(docs: DataFrame, items: DataFrame, n: int, stretch: int, per_stretch: int, rare: int) -> DataFrame:
    """(item_id, gram): the n-grams of each item that start a search.

    These are all that occur at most ``rare`` times.  Every ``stretch`` positions
    also give their ``per_stretch`` rarest ones and those at most twice as
    frequent as the rarest, so that parts made of common phrases, or copied very
    often, can be found too.  N-grams that no document has take no place.
    """
    grams = item_grams(items, n).checkpoint()
    counted = grams.join(seed_counts(docs, grams, n), "gram").withColumn("stretch", F.floor(F.col("at") / stretch))
    group = Window.partitionBy("item_id", "stretch")
    return (counted.withColumn("rank", F.row_number().over(group.orderBy("times", "gram", "at")))
            .withColumn("least", F.min("times").over(group))
            .where((F.col("times") <= rare) | (F.col("rank") <= per_stretch) | (F.col("times") <= 2 * F.col("least")))
            .select("item_id", "gram").distinct())


def passages(docs: DataFrame, seeds: DataFrame, n: int, reach: int) -> DataFrame:
    """(doc_id, cell, passage, grams): text around possible seeds.

    Documents are divided into cells of ``2 * reach`` words.  A cell with seeds
    gives one passage, with ``reach`` more words on either side, so it holds
    all of any copy that one of its seeds belongs to.
    """
    bits = docs.sparkSession.sparkContext.broadcast(_bit_map(seeds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text"):
            g = _Grams(part.column("text"), n)
            hits = _hits(g, bits.value)
            if not len(hits):
                continue
            text, cell = g.text[hits], g.at[hits] // (2 * reach)
            begins = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(cell) != 0)))
            text, cell = text[begins], cell[begins]
            low = np.maximum(2 * reach * cell - reach, 0) + g.first[text]
            high = np.minimum(2 * reach * (cell + 1) + reach + n + g.first[text], g.first[text + 1]) - 1
            data = g.flat.tobytes()
            cut = [data[a:b].decode("utf-8") for a, b in zip(g.starts[low].tolist(), g.ends[high].tolist())]
            grams = pa.ListArray.from_arrays(pa.array(np.append(begins, len(hits)), pa.int32()),
                                             pa.array(g.grams[hits].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(text)), pa.array(cell), pa.array(cut, pa.string()), grams],
                ["doc_id", "cell", "passage", "grams"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, cell long, passage string, grams array<long>"))


def alignment_scores(passage: pa.Array, item: pa.Array) -> np.ndarray:
    """The best local alignment of each item with its passage, as a share of the item's own full score.

    A word that matches scores 2; a changed, added or missing word costs 1.
    """
    a, b = _Grams(passage, 1), _Grams(item, 1)
    sizes_a, sizes_b = np.diff(a.first), np.diff(b.first)
    out = np.zeros(len(passage))
    order = np.argsort(sizes_b, kind="stable")
    for some in np.array_split(order, -(-len(order) // 256) or 1):
        wide, long = int(sizes_a[some].max(initial=0)), int(sizes_b[some].max(initial=0))
        if not wide or not long:
            continue
        text, sought = np.zeros((len(some), wide), np.uint64), np.ones((len(some), long), np.uint64)
        for row, k in enumerate(some):
            text[row, :sizes_a[k]] = a.words[a.first[k]:a.first[k + 1]]
            sought[row, :sizes_b[k]] = b.words[b.first[k]:b.first[k + 1]]
        steps = np.arange(1, wide + 1)
        best, above = np.zeros(len(some)), np.zeros((len(some), wide + 1), np.int64)
        for j in range(long):
            score = above[:, :-1] + np.where(text == sought[:, j:j + 1], 2, -1)
            score = np.maximum(np.maximum(score, above[:, 1:] - 1), 0)
            above = np.zeros_like(above)
            above[:, 1:] = np.maximum.accumulate(score + steps, axis=1) - steps
            best = np.maximum(best, above.max(axis=1))
        out[some] = best / np.maximum(2 * sizes_b[some], 1)
    return out


def contaminated(docs: DataFrame, items: DataFrame, min_score: float = 0.5, seed_words: int = 3, stretch: int = 6,
                 per_stretch: int = 2, rare: int = 1000) -> DataFrame:
    """(doc_id, item_id, score) for every document that holds a copy of an item; score is 1 for a full copy.

    ``items`` has item_id and text.  Null texts count as empty.  Items with fewer
    than ``seed_words`` words match only where all their words stand in order.
    Repeated rows of either table change nothing.
    """
    checkpoint_dir(docs.sparkSession)
    items = items.select("item_id", F.col("text").cast("string").alias("item")).where("item_id is not null").distinct()
    texts = items.withColumnRenamed("item", "text")
    longest = (item_grams(texts, 1).agg(F.max("at")).first()[0] or 0) + 1
    seeds = rare_seeds(docs, texts, seed_words, stretch, per_stretch, rare).checkpoint()
    cut = passages(docs, seeds, seed_words, max(longest + longest // 4, 16)).checkpoint()
    pairs = (cut.select("doc_id", "cell", F.explode("grams").alias("gram")).distinct().join(seeds, "gram")
             .select("doc_id", "cell", "item_id").distinct())
    full = (pairs.join(cut.select("doc_id", "cell", "passage"), ["doc_id", "cell"]).join(items, "item_id")
            .select("doc_id", "item_id", "passage", "item"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "passage"):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("item_id"),
                 pa.array(alignment_scores(part.column("passage"), part.column("item")))],
                ["doc_id", "item_id", "score"])

    kinds = {c: full.schema[c].dataType.simpleString() for c in ("doc_id", "item_id")}
    found = full.mapInArrow(run, f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, score double")
    short = short_items(texts, seed_words).checkpoint()
    if not short.isEmpty():
        found = found.union(short_copies(docs, short))
    return (found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score")).where(F.col("score") >= min_score))
