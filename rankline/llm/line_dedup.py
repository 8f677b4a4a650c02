"""Removal of passages of several lines that repeat across a corpus.

Texts are first cut into chunks of lines.  A rolling hash over the hashes of the
last three lines decides where a chunk ends, so the same passage has the same
chunks wherever it stands, but for those at its edges.  A chunk of two or more
lines that also stands earlier, byte for byte, is removed.

What the chunks leave is compared by pairs of neighbouring lines, blank ones
between them included: all pairs outside repeated chunks, and those within the
first copy of each repeated chunk.  So a repeated run of two or more lines goes
from its first line to its last, however short it is; a single repeated line
stays.

Both steps first count hashes.  Only chunks and pairs whose hash occurs again are
sent with their bytes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankline.llm import text_bytes as tb
from rankline.session import checkpoint_dir, scratch_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NEWLINE = 10
_CHUNK_LINES = 8  # on average
_CHUNK = np.uint64(0x5851F42D4C957F2D)  # keeps hashes of chunks apart from those of pairs


class Passages(NamedTuple):
    """Runs of lines in a batch of texts: text number, byte range to remove, byte range to compare, and its hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    hash: np.ndarray

    def where(self, keep: np.ndarray) -> Passages:
        return Passages(*[column[keep] for column in self])


def _lines(flat: np.ndarray, offsets: np.ndarray, hashes: tb.RangeHash) -> Passages:
    """Every line that isn't blank.

    The bytes compared leave out the line break.  The range to remove also takes in
    the blank lines that follow, and those that a text begins with, so nothing stays
    of a text that repeats as a whole.
    """
    texts = np.flatnonzero(np.diff(offsets))
    breaks = np.flatnonzero(flat == _NEWLINE) + 1
    starts = np.union1d(offsets[texts], breaks[breaks < len(flat)])
    ends = np.append(starts[1:], len(flat))[:len(starts)]
    words = np.concatenate([[0], np.cumsum(tb.not_space()[flat])])
    full = words[ends] > words[starts]
    starts, ends = starts[full], ends[full]
    text = np.searchsorted(offsets, starts, "right") - 1
    bare = ends - (flat[ends - 1] == _NEWLINE)  # the last line of a text may lack its line break
    opens = np.append(True, text[1:] != text[:-1])[:len(text)]
    begin = np.where(opens, offsets[text], starts)
    end = np.minimum(np.append(begin[1:], offsets[-1])[:len(text)], offsets[text + 1])
    return Passages(text, begin, end, starts, bare, hashes(starts, bare))


def _runs(hashes: tb.RangeHash, lines: Passages, first: np.ndarray, last: np.ndarray) -> Passages:
    low, high = lines.low[first], lines.high[last]
    return Passages(lines.text[first], lines.start[first], lines.end[last], low, high, hashes(low, high))


def chunk_numbers(lines: Passages) -> np.ndarray:
    """The number of each line's chunk, rising from 0; a chunk lies in one text."""
    rolling = lines.hash.copy()
    for back in (1, 2):
        same = lines.text[back:] == lines.text[:-back]
        rolling[back:] += np.where(same, lines.hash[:-back], 0) * tb.powers(3)[back]
    cut = tb.mix(rolling)[:-1] % np.uint64(_CHUNK_LINES) == 0
    return np.concatenate([[0], np.cumsum(cut | (lines.text[1:] != lines.text[:-1]))])[:len(lines.text)]


def line_chunks(hashes: tb.RangeHash, lines: Passages, number: np.ndarray) -> Passages:
    """All chunks, those of a single line included."""
    first = np.flatnonzero(np.append(True, number[1:] != number[:-1])[:len(number)])
    chunks = _runs(hashes, lines, first, np.append(first[1:], len(number))[:len(first)] - 1)
    return chunks._replace(hash=chunks.hash ^ _CHUNK)


def line_pairs(hashes: tb.RangeHash, lines: Passages) -> Passages:
    """Every two neighbouring lines of a text."""
    first = np.flatnonzero(lines.text[1:] == lines.text[:-1])
    return _runs(hashes, lines, first, first + 1)


class HashMap(NamedTuple):
    """Bits by the upper bits of a hash: set if a passage with such a hash occurs again."""

    bits: int
    flags: np.ndarray

    def found(self, hashes: np.ndarray) -> np.ndarray:
        spot = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        return (self.flags[spot >> 3] >> (spot & 7).astype(np.uint8) & 1).astype(bool)


def _repeated(hashes: DataFrame, bits: int) -> HashMap:
    flag = F.expr(f"shiftleft(1L, int(shiftrightunsigned(hash, {64 - bits}) & 63))")
    words = (hashes.select("hash").groupBy("hash").count().where("count > 1")
             .groupBy(F.shiftrightunsigned("hash", 64 - bits + 6).alias("word")).agg(F.bit_or(flag).alias("bits"))
             .toArrow())
    out = np.zeros(1 << (bits - 6), np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return HashMap(bits, out.view(np.uint8))


def _passages(docs: DataFrame, units: str, chunk_map=None, pair_map=None, data: bool = True) -> DataFrame:
    """(doc_id, start, end, low, hash, data): chunks, or pairs outside repeated chunks, or both, as ``units`` says.

    The maps are broadcasts; with a map only passages that may repeat are given.
    Positions count bytes from the beginning of the text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text"):
            flat, offsets = tb.text_bytes(part.column("text"))
            hashes = tb.RangeHash(flat)
            lines = _lines(flat, offsets, hashes)
            number = chunk_numbers(lines)
            chunks = line_chunks(hashes, lines, number)
            several = np.bincount(number) > 1 if len(number) else np.zeros(0, bool)
            if chunk_map:
                several &= chunk_map.value.found(chunks.hash)
            if "chunks" in units:
                yield _rows(part, flat, offsets, chunks.where(several), data)
            if "pairs" in units:
                inside = (number[1:] == number[:-1]) & several[number[1:]]
                pairs = line_pairs(hashes, lines).where(~inside[lines.text[1:] == lines.text[:-1]])
                yield _rows(part, flat, offsets, pairs.where(pair_map.value.found(pairs.hash)) if pair_map else pairs, data)

    return docs.mapInArrow(run, _schema(docs))


def _schema(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, end long, low long, hash long, data binary"


def _rows(part: pa.RecordBatch, flat: np.ndarray, offsets: np.ndarray, found: Passages, data: bool) -> pa.RecordBatch:
    text = found.text
    copies = pa.nulls(len(text), pa.binary())
    if data:
        whole = flat.tobytes()
        copies = pa.array([whole[a:b] for a, b in zip(found.low.tolist(), found.high.tolist())], pa.binary())
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id").take(pa.array(text)), *[pa.array(x - offsets[text]) for x in (found.start, found.end, found.low)],
         pa.array(found.hash.view(np.int64)), copies], ["doc_id", "start", "end", "low", "hash", "data"])


def _pairs_within(chunks: DataFrame, pair_map=None, data: bool = True) -> DataFrame:
    """The pairs of lines within chunks (doc_id, start, end, low, text), with their places in the documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text"):
            flat, offsets = tb.text_bytes(part.column("text"))
            hashes = tb.RangeHash(flat)
            pairs = line_pairs(hashes, _lines(flat, offsets, hashes))
            if pair_map:
                pairs = pairs.where(pair_map.value.found(pairs.hash))
            start, end, low = (part.column(c).to_numpy()[pairs.text] for c in ("start", "end", "low"))
            opens, closes = pairs.start == offsets[pairs.text], pairs.end == offsets[pairs.text + 1]
            here = _rows(part, flat, offsets, pairs, data)
            inner = [here.column(c).to_numpy() + low for c in ("start", "end", "low")]
            # A chunk's outer pairs reach as far as the chunk does, blank lines around it included.
            place = [np.where(opens, start, inner[0]), np.where(closes, end, inner[1]), inner[2]]
            yield pa.RecordBatch.from_arrays([here.column("doc_id"), *map(pa.array, place), here.column("hash"), here.column("data")],
                                             here.schema.names)

    return chunks.select("doc_id", "start", "end", "low", "text").mapInArrow(run, _schema(chunks))


def _first_copies(found: DataFrame) -> DataFrame:
    """(hash, n, first, text) of each passage: how often it stands, its first place and its bytes.

    Copies are combined before the shuffle, so a passage that a third of all
    documents share is no large group.  The smallest and the largest bytes under a
    hash tell whether all its passages are equal; if not, all of them stay whole.
    """
    return (found.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start", "end", "low")).alias("first"),
                                      F.min("data").alias("text"), F.max("data").alias("high"))
            .where("text = high").drop("high"))


def repeated_spans(docs: DataFrame, map_bits: int = 27) -> DataFrame:
    """(doc_id, spans): the byte ranges to remove from each document that repeats earlier passages.

    First comes the smaller doc_id, then the earlier position.  The bit maps have a
    fixed size; in a very large corpus they let more unique passages through, which
    costs traffic but changes no result.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    share = docs.sparkSession.sparkContext.broadcast
    chunk_map = share(_repeated(_passages(docs, "chunks", data=False), map_bits))
    chunks = _first_copies(_passages(docs, "chunks", chunk_map)).select("hash", "n", "first.*", "text").checkpoint()

    pair_map = share(_repeated(_passages(docs, "pairs", chunk_map, data=False).union(_pairs_within(chunks, data=False)), map_bits))
    pairs = _passages(docs, "pairs", chunk_map, pair_map).union(_pairs_within(chunks, pair_map))
    first = (_first_copies(pairs).select("hash", "n", "first.doc_id", "first.start")
             .union(chunks.select("hash", "n", "doc_id", "start")).where("n > 1")
             .select("hash", F.struct("doc_id", "start").alias("first")).checkpoint())

    found = _passages(docs, "chunks and pairs", chunk_map, pair_map, False).union(_pairs_within(chunks, pair_map, False))
    spans = (found.join(first, "hash").where(F.struct("doc_id", "start") != F.col("first"))
             .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")))
    # No range lies within another one.  Those that overlap or touch become one.
    return spans.select("doc_id", F.expr("""zip_with(
        filter(spans, (x, i) -> coalesce(get(spans, i - 1).end < x.start, true)),
        filter(spans, (x, i) -> coalesce(get(spans, i + 1).start > x.end, true)),
        (a, b) -> named_struct('start', a.start, 'end', b.end))""").alias("spans"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with repeated passages of lines removed from its text; all columns stay.

    A null text stays null; a text that consists of repeated passages becomes
    empty.  doc_id names a text: rows that repeat a document whole are treated
    alike, and a row with a null id keeps its text as it is.

    The spans grow with the corpus, so they are never broadcast: documents meet
    them in a sort-merge join at every size.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    path = scratch_path(spark, "repeated-lines")
    repeated_spans(docs.where("doc_id is not null")).write.parquet(path)
    spans = spark.read.parquet(path).withColumnRenamed("doc_id", "repeated_id")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    left = F.expr("""array_join(transform(sequence(0, size(spans)), i -> string(substring(
        binary(string(doc.text)), int(coalesce(get(spans, i - 1).end, 0)) + 1,
        int(coalesce(get(spans, i).start, octet_length(string(doc.text))) - coalesce(get(spans, i - 1).end, 0))))), '')""")
    text = F.when(F.col("spans").isNull(), F.col("doc.text").cast("string")).otherwise(left)
    return (whole.join(spans.hint("merge"), F.col("doc.doc_id") == F.col("repeated_id"), "left")
            .select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]))
