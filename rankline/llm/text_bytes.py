"""Texts of Arrow batches as flat byte arrays, so that NumPy handles many texts at once.

A batch's texts lie end to end in one ``uint8`` array, with an array of start
offsets.  Word bounds and polynomial hashes are then a few array operations
per batch, whatever the number and length of its texts.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# These functions run in Python workers; executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_BASE = 0x9E3779B97F4A7C15


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column end to end, and the n + 1 offsets of its texts; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows of at most ``max_bytes`` of text; a longer text comes alone."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def not_space() -> np.ndarray:
    """By byte: True if it belongs to a word, which is a run without ASCII white space."""
    table = np.ones(256, bool)
    table[list(SPACES)] = False
    return table


def alphanumeric() -> np.ndarray:
    """By byte: True for ASCII letters and digits and for all bytes of other characters."""
    return np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def word_bounds(flat: np.ndarray, offsets: np.ndarray,
                table: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (a run of bytes of ``table``), and the n + 1 indices of each text's first word."""
    inside = (not_space() if table is None else table)[flat]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    at, end = offsets[:-1][full], offsets[1:][full] - 1
    first[at] = inside[at]
    last[end] = inside[end]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


# Scripts written without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Tai, Balinese, kana, bopomofo,
# Chinese characters, Yi and Javanese.
_UNSPACED = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F), (0x3005, 0x3007),
             (0x3040, 0x312F), (0x31A0, 0x31BF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0xA4CF), (0xA980, 0xA9FF),
             (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x323AF))
_kinds: list[np.ndarray] = []


def _character_kinds() -> np.ndarray:
    """By code point: 0 between words, 1 part of a word, 2 a word of its own, as in scripts without spaces."""
    if not _kinds:
        table = np.zeros(0x110000, np.uint8)
        # No letters are assigned above.
        table[:0x323B0] = [unicodedata.category(chr(code))[0] in "LMN" for code in range(0x323B0)]
        for low, high in _UNSPACED:
            table[low:high + 1] *= 2
        _kinds.append(table)
    return _kinds[0]


def unicode_words(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``word_bounds``, for words of letters, marks and digits of all scripts.

    In scripts without spaces every character is a word.
    """
    if not len(flat) or flat.max() < 128:
        return word_bounds(flat, offsets, alphanumeric())
    at = np.flatnonzero((flat & 0xC0) != 0x80)  # the first byte of every character
    size = np.diff(np.append(at, len(flat)))
    code = flat[at].astype(np.int64) & np.array([0, 0x7F, 0x1F, 0x0F, 0x07])[size]
    for k in (1, 2, 3):
        more = np.flatnonzero(size > k)
        code[more] = code[more] << 6 | flat[at[more] + k] & 0x3F
    kind = _character_kinds()[code]
    opens = np.isin(at, offsets)
    before = np.append(np.uint8(0), kind[:-1])
    after = np.append(kind[1:], np.uint8(0))
    starts = at[(kind == 2) | (kind == 1) & (opens | (before != 1))]
    ends = (at + size)[(kind == 2) | (kind == 1) & (np.append(opens[1:], True) | (after != 1))]
    return starts, ends, np.searchsorted(starts, offsets)


def lower_ascii(flat: np.ndarray) -> np.ndarray:
    """A-Z as a-z, all other bytes as they are."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[flat]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64; the longest list so far is kept for the next batches."""
    if base not in _powers or len(_powers[base]) < n:
        out = np.full(max(n, 1 << 21), base, np.uint64)
        out[0] = 1
        _powers[base] = np.multiply.accumulate(out)
    return _powers[base][:n]


_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class RangeHash:
    """64-bit hashes of any byte ranges of ``flat``, equal for equal bytes wherever they lie."""

    def __init__(self, flat: np.ndarray):
        n = len(flat)
        self._inverse = powers(n + 1, pow(_BASE, -1, 1 << 64))
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[flat] * powers(n), out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))
