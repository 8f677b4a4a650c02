"""Toxicity scores from a linear classifier over character n-grams.

Features are the character n-grams that occur in a text, hashed into a fixed
number of buckets.  Each feature is scaled by its naive Bayes log-count ratio
(how much more often toxic texts hold it than clean ones), and a logistic
regression is fitted on the scaled features.  Only n-grams that speak for
toxicity are used, so a long clean text cannot drown an insult.

The model is fitted on a bounded sample of labelled texts and has a fixed size.
Scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankline.llm import text_bytes as tb

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDERS = (5, 6)
BUCKET_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each n-gram bucket, zero for unused ones, and the intercept."""

    weights: np.ndarray
    intercept: float


def _ngrams(flat: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the byte position and the bucket of every n-gram that lies within one text."""
    flat = tb.lower_ascii(flat)
    chars = np.append(np.flatnonzero((flat & 0xC0) != 0x80), len(flat))
    text_end = np.repeat(offsets[1:], np.diff(offsets))
    hashes = tb.RangeHash(flat)
    for n in ORDERS:
        if len(chars) > n:
            starts, ends = chars[:-n], chars[n:]
            whole = ends <= text_end[starts]
            starts, ends = starts[whole], ends[whole]
            yield starts, (hashes(starts, ends) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _features(column: pa.Array, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every distinct used n-gram of every text."""
    flat, offsets = tb.text_bytes(column)
    keys = []
    for starts, buckets in _ngrams(flat, offsets):
        if used is not None:
            hit = np.flatnonzero(used[buckets])
            starts, buckets = starts[hit], buckets[hit]
        texts = np.searchsorted(offsets, starts, "right") - 1
        keys.append((texts << BUCKET_BITS) | buckets)
    found = np.unique(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
    return found >> BUCKET_BITS, found & ((1 << BUCKET_BITS) - 1)


def fit(texts: list[pa.Array], toxic: np.ndarray, features: int = 2000, steps: int = 300,
        penalty: float = 1e-3) -> ToxicityModel:
    """Fit the classifier on texts held in memory; ``features`` n-grams with the strongest evidence are used."""
    size = 1 << BUCKET_BITS
    held = np.zeros((2, size))
    labels, at = toxic.astype(int), 0
    for column in texts:
        text, bucket = _features(column)
        for label in (0, 1):
            held[label] += np.bincount(bucket[labels[at + text] == label], minlength=size)
        at += len(column)
    totals = np.bincount(labels, minlength=2).astype(float)
    if totals.min() == 0:  # one class only: nothing to tell apart
        return ToxicityModel(np.zeros(size), 6.0 if totals[1] else -6.0)
    rates = (held + 0.5) / (totals[:, None] + 1)
    ratio = np.log(rates[1] / rates[0])
    strength = ratio * np.sqrt(held[1])
    strength[(ratio < 1) | (held[1] < max(3, 0.01 * totals[1]))] = 0
    used = np.zeros(size, bool)
    used[np.argsort(-strength, kind="stable")[:features]] = True
    used &= strength > 0
    rows, cols, at = [], [], 0
    for column in texts:
        text, bucket = _features(column, used)
        rows.append(text + at)
        cols.append(bucket)
        at += len(column)
    row, col = np.concatenate(rows), np.concatenate(cols)
    index = np.cumsum(used) - 1
    names, col = np.flatnonzero(used), index[col]
    value = ratio[names][col]
    class_weight = np.sqrt(len(labels) / (2 * totals))[labels]  # toxic texts are few
    w, b = np.zeros(len(names)), 0.0
    moment, spread, mb, sb = np.zeros_like(w), np.zeros_like(w), 0.0, 0.0
    for step in range(1, steps + 1):
        z = np.bincount(row, value * w[col], minlength=len(labels)) + b
        error = class_weight * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / len(labels)
        g = np.bincount(col, value * error[row], minlength=len(names)) + penalty * w
        gb = error.sum()
        moment, spread = 0.9 * moment + 0.1 * g, 0.999 * spread + 0.001 * g * g
        mb, sb = 0.9 * mb + 0.1 * gb, 0.999 * sb + 0.001 * gb * gb
        scale = np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
        w -= 0.02 * scale * moment / (np.sqrt(spread) + 1e-9)
        b -= 0.02 * scale * mb / (np.sqrt(sb) + 1e-9)
    weights = np.zeros(size)
    weights[names] = ratio[names] * w
    return ToxicityModel(weights, float(b))


def train(docs: DataFrame, labels: DataFrame, max_per_class: int = 2000) -> ToxicityModel:
    """Fit on at most ``max_per_class`` texts of each label, chosen by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null in either are
    left out.  The sampled ids are few enough to broadcast, and one task fits
    the model, since the sample is bounded whatever the size of the corpus.
    """
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
              .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= max_per_class)
              .select("doc_id", F.col("toxic").cast("int").alias("toxic")))
    sample = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
              .join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(tb.slices(batches, "text"))
        toxic = np.concatenate([p.column("toxic").to_numpy(zero_copy_only=False) for p in parts] or [np.zeros(0, int)])
        model = fit([p.column("text") for p in parts], toxic)
        used = np.flatnonzero(model.weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1)), pa.array(np.append(model.weights[used], model.intercept))],
            ["bucket", "weight"])

    rows = sample.repartition(1).sortWithinPartitions("doc_id").mapInArrow(run, "bucket long, weight double").collect()
    weights = np.zeros(1 << BUCKET_BITS)
    intercept = -6.0  # nothing was learned: everything is clean
    for bucket, weight in rows:
        if bucket < 0:
            intercept = weight
        else:
            weights[bucket] = weight
    return ToxicityModel(weights, intercept)


def scores(column: pa.Array, model: ToxicityModel, used: np.ndarray) -> np.ndarray:
    """The probability that each text is toxic; an empty text has the intercept alone."""
    text, bucket = _features(column, used)
    z = model.intercept + np.bincount(text, model.weights[bucket], minlength=len(column))
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, toxicity from 0 to 1) of every row; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.intercept))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(*shared.value)
        used = model.weights != 0
        for part in tb.slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(scores(part.column("text"), model, used))], ["doc_id", "toxicity"])

    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, toxicity double"))
