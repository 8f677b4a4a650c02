"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint bit is 1 where over half of a document's word shingles have that
bit in their hash, so similar texts differ in few bits.  Two fingerprints that
differ in at most ``max_distance`` bits agree on one of their segments up to
``max_distance // segments`` bits.  So every fingerprint looks up, in a table
of segment values, the small Hamming ball around each of its own segments, and
only those matches have their whole distance computed.

Equal fingerprints are folded into one row before any join, so a group of
copies costs one row however large it is.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankline.llm import text_bytes as tb
from rankline.components import connected_components
from rankline.session import checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 64
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)).view(np.uint64)


def _spaced(flat: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts, lower-cased, each followed by one space; their bounds, and each text's first word."""
    starts, ends, first = tb.word_bounds(flat, offsets)
    sizes = ends - starts
    new_ends = np.cumsum(sizes + 1) - 1
    out = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)
    letters = np.ones(len(out), bool)
    letters[new_ends] = False
    out[letters] = tb.lower_ascii(flat[tb.not_space()[flat]])
    return out.tobytes(), new_ends - sizes, new_ends, first


def fingerprints(column: pa.Array, shingle_words: int) -> np.ndarray:
    """The 64-bit SimHash of each text; texts without a word have fingerprint zero."""
    data, starts, ends, first = _spaced(*tb.text_bytes(column))
    words = np.diff(first)
    counts = np.where(words > 0, np.maximum(words - shingle_words + 1, 1), 0)
    text = np.repeat(np.arange(len(words)), counts)
    begin = np.cumsum(counts) - counts
    at = first[:-1][text] + np.arange(len(text)) - begin[text]
    last = np.minimum(at + shingle_words, first[1:][text]) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(data[a:b], 42) for a, b in zip(starts[at].tolist(), ends[last].tolist())])
    out = np.zeros(len(words), np.uint64)
    if not hashes:
        return out
    # Eight one-byte counters in each 64-bit lane: rows are added in runs of at most 255, then the runs.
    lanes = _LANES[np.frombuffer(hashes, np.uint8)].reshape(-1, 8)
    full = np.flatnonzero(counts)
    runs = -(-counts[full] // 255)
    run_text = np.repeat(np.arange(len(full)), runs)
    run_no = np.arange(len(run_text)) - np.repeat(np.cumsum(runs) - runs, runs)
    sums = np.add.reduceat(lanes, begin[full][run_text] + 255 * run_no, axis=0).view(np.uint8)
    ones = np.add.reduceat(sums, np.cumsum(runs) - runs, axis=0, dtype=np.int64)
    out[full] = np.packbits(2 * ones > counts[full][:, None], axis=1).view(">u8")[:, 0]
    return out


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = 3) -> DataFrame:
    """(id_col, fingerprint as a signed 64-bit integer) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text"):
            prints = fingerprints(part.column("text"), shingle_words)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col))


def _ball(width: int, radius: int) -> list[int]:
    """All masks of at most ``radius`` set bits among ``width``."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def _signed(bits: int) -> F.Column:
    return F.lit(bits - (bits >> 63 << 64)).cast("long")


def fingerprint_links(prints: DataFrame, max_distance: int = 3, segments: int = 2) -> DataFrame:
    """Pairs (a, b) of rows of ``prints`` (node, fingerprint; each fingerprint once) within ``max_distance`` bits.

    Each fingerprint is tabled once per segment and probes the ball of radius
    ``max_distance // segments`` around its own segment values.  Of two
    different values the smaller one does the probing, so no pair is sought
    twice.  With segments of 32 bits, unrelated fingerprints hardly ever meet.
    """
    width = -(-BITS // segments)
    cut = [(s, s * width, min(width, BITS - s * width)) for s in range(segments)]

    def value(shift: F.Column, ones: F.Column) -> F.Column:
        return F.expr("shiftrightunsigned(fingerprint, shift)").bitwiseAND(ones)

    spots = F.array(*[F.struct(F.lit(s).alias("segment"), F.lit(at).alias("shift"),
                               _signed((1 << size) - 1).alias("ones")) for s, at, size in cut])
    table = (prints.select("node", "fingerprint", F.explode(spots).alias("spot"))
             .select("node", "fingerprint", "spot.*")
             .withColumn("value", value(F.col("shift"), F.col("ones"))))
    masks = F.create_map(*[x for s, _, size in cut for x in (
        F.lit(s), F.array(*[_signed(m) for m in _ball(size, max_distance // segments)]))])
    probes = (table.select("node", "fingerprint", "segment", "value", F.explode(masks[F.col("segment")]).alias("mask"))
              .withColumn("sought", F.col("value").bitwiseXOR(F.col("mask")))
              .where("sought >= value")
              .select(F.col("node").alias("a"), F.col("fingerprint").alias("fa"), "segment",
                      F.col("sought").alias("value")))
    found = table.select(F.col("node").alias("b"), F.col("fingerprint").alias("fb"), "segment", "value")
    # Spark takes exploded rows to be no larger than the rows before, and would broadcast all probes.
    return (probes.hint("merge").join(found, ["segment", "value"])
            .where((F.col("fa") != F.col("fb")) & (F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_distance))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_distance: int = 3, segments: int = 2) -> DataFrame:
    """(id_col, fingerprint, component_id) of every row; component_id is the smallest id linked, directly or not.

    Fingerprints link at ``max_distance`` or fewer differing bits.  A null or
    wordless text has fingerprint zero and links like any other.  Repeated rows
    keep one result row each.  A row with a null id belongs to the component of
    its fingerprint, null if only rows without an id have that fingerprint.
    """
    checkpoint_dir(docs.sparkSession)
    prints = with_fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    groups = prints.groupBy("fingerprint").agg(F.min(id_col).alias("node"))
    links = fingerprint_links(groups.where("node is not null"), max_distance, segments)
    components = connected_components(links)
    named = (groups.join(components, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
