"""Exact removal of byte strings that repeat anywhere in a corpus, by sorted suffixes.

Every string of ``size`` bytes has an anchor, a short piece of it that depends on
the string alone.  Equal strings have equal anchors, so the suffixes of a corpus
can be sorted in parts, one set of anchors each.

Neighbouring strings share their anchor; together they form a stretch of text.
One pass over the corpus counts anchors.  Most occur once, and nothing about them
can repeat.  Many others always stand in the same stretch (copies), where the
order of their places alone decides.  Only stretches of the remaining anchors
are sent as bytes and have their suffixes sorted: by multikey quicksort to a
shallow depth, and below it, where suffixes that agree so far mostly agree to
the end, in blind tries.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankline.llm import text_bytes as tb
from rankline.session import checkpoint_dir, scratch_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRAM = 24


def anchors(flat: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Text number, first and last start, and hash of the anchor of every run of ``size``-byte strings that share one.

    The anchor of a string is the 24-byte piece in it with the smallest hash, the
    leftmost one on a tie.  It depends on the string alone, so equal strings have
    equal anchors in equal places.
    """
    n = len(flat) - size + 1
    text = np.flatnonzero(np.diff(offsets) >= size)
    if n <= 0 or not len(text):
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    at = np.arange(len(flat) - GRAM + 1)
    hashes = tb.RangeHash(flat)(at, at + GRAM)
    # Upper half: hash; lower half: place.  The minimum of a window gives the place of its anchor.
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width, have = size - GRAM + 1, 1
    while have < width:
        step = min(have, width - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    place = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.append(True, place[1:] != place[:-1])
    new[offsets[text]] = True
    ends = offsets[text + 1] - size + 1
    new[ends[ends < n]] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], n) - 1
    owner = np.searchsorted(offsets, first, "right") - 1
    whole = last + size <= offsets[owner + 1]
    first, last, owner = first[whole], last[whole], owner[whole]
    return owner, first, last, place[first], hashes[place[first]]


def _members(trie: list) -> Iterator[list[int]]:
    """The sets of equal strings below a node, in the order of the strings."""
    nodes = [trie]
    while nodes:
        depth, kids, string = nodes.pop()
        if string is None:
            nodes += [kids[byte] for byte in sorted(kids, reverse=True)]
        else:
            yield kids


def blind_trie(strings: list[bytes], size: int) -> list[list[int]]:
    """Sort strings of ``size`` bytes; equal ones are returned together.

    Inner nodes hold only the depth where strings part and the byte there.  A new
    string goes down by those bytes alone, is compared once with the string it
    ends at, and branches off where the two first differ.
    """
    root = [size, [0], strings[0]]  # a leaf: depth, members, string; an inner node: depth, children by byte, None
    for number, string in enumerate(strings[1:], 1):
        node = root
        while node[2] is None:
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        apart = int.from_bytes(string, "big") ^ int.from_bytes(node[2], "big")
        if not apart:
            node[1].append(number)
            continue
        common, other = size - (apart.bit_length() + 7) // 8, node[2]
        node = root
        while node[0] < common:
            node = node[1][string[node[0]]]
        leaf = [size, [number], string]
        if node[2] is None and node[0] == common:
            node[1][string[common]] = leaf
        else:
            below = node[:]
            node[:] = [common, {other[common]: below, string[common]: leaf}, None]
    return list(_members(root))


def sort_suffixes(data: bytes, starts: np.ndarray, size: int, shallow: int = 24) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes of ``data`` at ``starts``, and where in it the first ``size`` bytes change."""
    read = np.ndarray((max(len(data) - 7, 0),), ">u8", data, strides=(1,))
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, min(shallow, size - 7), 8):
        key = read[starts[order] + depth].astype(np.uint64)
        rank = np.lexsort((key, group))
        order, group, key = order[rank], group[rank], key[rank]
        group = np.cumsum(np.append(False, (group[1:] != group[:-1]) | (key[1:] != key[:-1])))
    bounds = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(order))
    new = np.zeros(len(order), bool)
    new[bounds[:-1]] = True
    for a, b in zip(bounds[:-1][np.diff(bounds) > 1].tolist(), bounds[1:][np.diff(bounds) > 1].tolist()):
        at = order[a:b]
        sets = blind_trie([data[x:x + size] for x in starts[at].tolist()], size)
        order[a:b] = at[np.concatenate(sets)]
        new[a + np.cumsum([0] + [len(x) for x in sets[:-1]])] = True
    return order, new


def _anchor_rows(docs: DataFrame, size: int) -> DataFrame:
    """(anchor, n, low, high): how often each anchor occurs, and the smallest and largest hash of its stretches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text"):
            flat, offsets = tb.text_bytes(part.column("text"))
            _, first, last, _, anchor = anchors(flat, offsets, size)
            stretch = tb.RangeHash(flat)(first, last + size)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64))],
                                             ["anchor", "stretch"])

    return (docs.select("text").mapInArrow(run, "anchor long, stretch long").groupBy("anchor")
            .agg(F.count(F.lit(1)).alias("n"), F.min("stretch").alias("low"), F.max("stretch").alias("high")))


def _bit_maps(anchor_counts: DataFrame, bits: int, hot: int) -> np.ndarray:
    """Three maps of 2 ** ``bits`` bits by the upper bits of an anchor: repeated, in unlike stretches, very frequent."""
    flag = F.expr("shiftleft(1L, int(shiftrightunsigned(anchor, %d) & 63))" % (64 - bits))
    words = (anchor_counts.where("n > 1").groupBy(F.shiftrightunsigned("anchor", 64 - bits + 6).alias("word"))
             .agg(F.bit_or(flag).alias("repeated"), F.bit_or(F.when(F.col("low") != F.col("high"), flag)).alias("mixed"),
                  F.bit_or(F.when(F.col("n") > hot, flag)).alias("hot")).toArrow())
    out = np.zeros((3, 1 << (bits - 6)), np.int64)
    for row, name in zip(out, ("repeated", "mixed", "hot")):
        row[words["word"].to_numpy()] = words[name].fill_null(0).to_numpy()
    return out.view(np.uint8)


def _stretches(docs: DataFrame, size: int, maps: np.ndarray, bits: int, salts: int) -> DataFrame:
    """The stretches of repeated anchors; those of anchors in unlike stretches come with their bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(maps)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text"):
            flat, offsets = tb.text_bytes(part.column("text"))
            text, first, last, _, anchor = anchors(flat, offsets, size)
            spot = (anchor >> np.uint64(64 - bits)).astype(np.int64)
            repeated, mixed, hot = (m[spot >> 3] >> (spot & 7).astype(np.uint8) & 1 for m in shared.value)
            keep = np.flatnonzero(repeated)
            data = flat.tobytes()
            cut = [data[a:b + size] if m else b"" for a, b, m in
                   zip(first[keep].tolist(), last[keep].tolist(), mixed[keep].tolist())]
            text, first, last = text[keep], first[keep] - offsets[text[keep]], last[keep] - offsets[text[keep]]
            salt = np.where(hot[keep] > 0, 1 + tb.mix((text + first).astype(np.uint64)) % np.uint64(salts), 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[keep].view(np.int64)), pa.array(salt.astype(np.int32)),
                 part.column("doc_id").take(pa.array(text)), pa.array(first), pa.array(last), pa.array(cut, pa.binary())],
                ["anchor", "salt", "doc_id", "first", "last", "bytes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"anchor long, salt int, doc_id {kind}, first long, last long, bytes binary")


def _later(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last start of the strings that occur earlier among the stretches of ``table``.

    ``table`` is sorted by doc_id and first, so an earlier row is an earlier place.
    """
    anchor, first, last = (table[c].to_numpy() for c in ("anchor", "first", "last"))
    flat, offsets = tb.text_bytes(table["bytes"].combine_chunks())
    # Whole stretches first: of equal ones, all but the earliest repeat from end to end.
    key = anchor.view(np.uint64) + np.uint64(3) * tb.RangeHash(flat)(offsets[:-1], offsets[1:])
    order = np.argsort(key, kind="stable")
    again = np.append(False, key[order][1:] == key[order][:-1])
    copies, distinct = np.sort(order[again]), np.sort(order[~again])
    rows, begins, ends = [copies], [first[copies]], [last[copies]]
    distinct = distinct[np.diff(offsets)[distinct] > 0]
    if not len(distinct):
        return copies, first[copies], last[copies]
    # Then the suffixes of the different stretches, but for those whose hash shows that they occur once.
    sizes = (last - first + 1)[distinct]
    row = np.repeat(distinct, sizes)
    step = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = offsets[row] + step
    hashes = tb.RangeHash(flat)(at, at + size)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    twin = np.sort(order[np.append(same, False) | np.append(False, same)])
    row, step, at = row[twin], step[twin], at[twin]
    if len(at):
        order, new = sort_suffixes(flat.tobytes(), at, size)
        group = np.cumsum(new)
        earliest = np.full(group[-1] + 1, len(at))
        np.minimum.at(earliest, group, order)  # suffixes are numbered by place
        late = np.sort(order[order != earliest[group]])
        row, start = row[late], first[row[late]] + step[late]
        run = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1))[:len(row)])
        rows.append(row[run])
        begins.append(start[run])
        ends.append(start[np.append(run[1:], len(row)) - 1] if len(run) else start[run])
    return np.concatenate(rows), np.concatenate(begins), np.concatenate(ends)


def _earliest(table: pa.Table, size: int, row: np.ndarray, first: np.ndarray, last: np.ndarray) -> Iterator[pa.Table]:
    """Every string of the stretches of ``table`` by itself, but for the repeated ones, given by row, first and last start.

    Each string thus comes once.  A stretch without bytes stays whole.
    """
    begins = table["first"].to_numpy()
    sizes = table["last"].to_numpy() - begins + 1
    base = np.cumsum(sizes) - sizes
    change = np.zeros(sizes.sum() + 1, np.int64)
    np.add.at(change, base[row] + first - begins[row], 1)
    np.add.at(change, base[row] + last - begins[row] + 1, -1)
    new = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    owner = np.searchsorted(base, new, "right") - 1
    flat, offsets = tb.text_bytes(table["bytes"].combine_chunks())
    bare = np.diff(offsets) == 0
    yield table.take(pa.array(np.unique(owner[bare[owner]])))
    new, owner = new[~bare[owner]], owner[~bare[owner]]
    for at in range(0, len(new), 1 << 16):
        of, step = owner[at:at + (1 << 16)], new[at:at + (1 << 16)] - base[owner[at:at + (1 << 16)]]
        strings = np.lib.stride_tricks.sliding_window_view(flat, size)[offsets[of] + step]
        ends = np.arange(len(of) + 1, dtype=np.int32) * np.int32(size)
        start = pa.array(begins[of] + step)
        whole = table.take(pa.array(of))
        yield pa.table([whole["anchor"], whole["salt"], whole["doc_id"], start, start, pa.Array.from_buffers(
            pa.binary(), len(of), [None, pa.py_buffer(ends), pa.py_buffer(strings)])], table.column_names)


def _resolve(stretches: DataFrame, size: int, salted: bool) -> DataFrame:
    """(doc_id, first, last, ...) of repeated strings; if ``salted``, also what must be compared across salts.

    Rows meet by anchor and salt.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held).sort_by([("doc_id", "ascending"), ("first", "ascending")])
        groups = table["anchor"].to_numpy().view(np.uint64) >> np.uint64(3)
        salts = table["salt"].to_numpy()
        parts = -(-sum(b.nbytes for b in held) // (16 << 20))  # sorted some anchors at a time, to bound memory
        part_of = (tb.mix(groups + salts.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
        for number in range(parts):
            part = table.take(pa.array(np.flatnonzero(part_of == number)))
            salt = part["salt"].to_numpy()
            for value in np.unique(salt) if salted else (0,):
                some = part.take(pa.array(np.flatnonzero(salt == value))) if salted else part
                row, first, last = _later(some, size)
                out = some.take(pa.array(row)).select(["doc_id"])
                nothing = pa.nulls(len(row))
                yield from pa.table(
                    [nothing.cast(pa.int64()), nothing.cast(pa.int32()), out["doc_id"], pa.array(first), pa.array(last),
                     nothing.cast(pa.binary())], names).to_batches()
                if value:
                    for left in _earliest(some, size, row, first, last):
                        yield from left.to_batches()

    names = stretches.columns
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stretches.schema)  # all may be null
    return stretches.repartition("anchor", "salt").mapInArrow(run, kinds)


def repeated_strings(docs: DataFrame, size: int = 100, map_bits: int = 27, hot: int = 100_000,
                     salts: int = 64) -> DataFrame:
    """(doc_id, first, last): starts of all ``size``-byte strings that also start earlier in the corpus.

    Earlier means in a smaller doc_id, or further ahead in the same document.
    The bit maps have a fixed size; in a very large corpus they let more unique
    anchors through, which costs traffic but changes no result.  Stretches of an
    anchor with over ``hot`` occurrences are first compared within ``salts``
    parts.  What is left is then compared across, string by string, so no task
    gets more of one string than there are parts.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("doc_id is not null")
    maps = _bit_maps(_anchor_rows(texts, size), map_bits, hot)
    found = _resolve(_stretches(texts, size, maps, map_bits, salts), size, salted=True).checkpoint()
    rest = _resolve(found.where("anchor is not null").withColumn("salt", F.hash("bytes")), size, salted=False)
    return found.where("anchor is null").union(rest).select("doc_id", "first", "last")


def remove_repeated_strings(docs: DataFrame, size: int = 100) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) of every row of ``docs``.

    kept is the text's bytes without every byte that lies in a string of
    ``size`` bytes which also starts earlier; n_spans counts the removed runs.
    Strings are judged on the texts as given.  A null text counts as empty.  A cut
    may divide a character, so kept is binary.  doc_id names a text; a row with a
    null id keeps all its bytes.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    path = scratch_path(spark, "repeated-strings")
    (repeated_strings(docs, size).groupBy(F.col("doc_id").alias("_doc"))
     .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs")).write.parquet(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tb.slices(batches, "text"):
            out = []
            for text, runs in zip(part.column("text").to_pylist(), part.column("runs").to_pylist()):
                data, pieces, end, spans = (text or "").encode("utf-8"), [], 0, 0
                for x in runs or ():
                    if x["first"] > end or not spans:
                        pieces.append(data[end:x["first"]])
                        spans += 1
                    end = max(end, x["last"] + size)
                kept = b"".join([*pieces, data[end:]])
                out.append((kept, len(data), len(data) - len(kept), spans))
            columns = [pa.array([x[i] for x in out], t) for i, t in enumerate((pa.binary(), *[pa.int64()] * 3))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns],
                                             ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .join(spark.read.parquet(path), F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "text", "runs")
            .mapInArrow(run, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long"))
