"""Near-duplicates, repeated lines and repeated strings against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from rankline.llm import line_dedup, simhash, suffix_dedup
from rankline.llm import text_bytes as tb


def _fingerprint(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i:i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints: dict[int, int], distance: int) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicates_equal_brute_force(spark, words, odd_docs):
    rng = random.Random(3)
    texts = {}
    for group in range(6):
        base = words(group, 400)
        for k in range(6):
            copy = base[:]
            for _ in range(k):
                copy[rng.randrange(400)] = "Edit"
            texts[100 + 10 * group + k] = " ".join(copy)
    texts |= {r.doc_id: r.text for r in odd_docs.select("doc_id", "text").collect()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    assert {i: r.fingerprint % 2 ** 64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == _components(prints, 3)


def test_probes_are_not_broadcast(spark):
    plan = simhash.fingerprint_links(spark.range(1000).select(F.col("id").alias("node"), F.xxhash64("id").alias("fingerprint")))
    assert "BroadcastHashJoin" not in plan._jdf.queryExecution().toString()


def test_links_find_every_close_pair(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for x in list(prints):
        for bits in (1, 2, 3, 4, 5):
            prints.add(x ^ sum(1 << b for b in rng.sample(range(64), bits)))
    rows = [(i, x - 2 ** 64 if x >> 63 else x) for i, x in enumerate(sorted(prints))]
    ids = dict((i, x % 2 ** 64) for i, x in rows)
    for distance, segments in ((3, 2), (3, 3), (4, 2), (0, 1)):
        links = simhash.fingerprint_links(spark.createDataFrame(rows, "node long, fingerprint long"), distance, segments)
        want = {(a, b) for a in ids for b in ids if a < b and (ids[a] ^ ids[b]).bit_count() <= distance}
        assert {tuple(sorted(r)) for r in links.collect()} == want


def test_repeated_lines_go_wherever_they_stand(spark, words):
    lines = [" ".join(words(s, 12)) for s in range(100)]
    passage, alone = lines[:80], lines[90]
    texts = {1: passage, 2: lines[80:85] + passage + lines[85:90], 3: [alone, lines[91]], 4: [lines[92], alone], 5: passage}
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got[1] == "\n".join(passage) and got[5] == ""
    left = got[2].split("\n")
    assert [x for x in left if x not in passage] == lines[80:90]
    assert len(left) == 10
    assert got[3].split("\n") == texts[3] and got[4].split("\n") == texts[4]  # a single line is no passage


def test_short_repeated_passages_go_whole(spark, words):
    fresh = iter(" ".join(words(s, 8)) for s in range(1000, 2000))
    passages = [[next(fresh) for _ in range(2 + k % 5)] for k in range(40)]
    passages[3].insert(1, "")  # a blank line within
    texts, want = {}, {}
    for k, passage in enumerate(passages):
        for copy in range(3):
            above, below = ([next(fresh) for _ in range(2)] for _ in range(2))
            texts[100 * copy + k] = "\n".join(above + passage + below)
            want[100 * copy + k] = "\n".join(above + (passage if not copy else []) + below)
    texts[900], want[900] = "\n\n" + "\n".join(passages[0]) + "\n \n", ""
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()} == want


def _without_repeated_pairs(texts: dict[int, str]) -> dict[int, str]:
    """Look at every pair of lines in order; there are no blank lines."""
    seen, out = set(), {}
    for i in sorted(texts):
        lines = texts[i].split("\n")
        gone = set()
        for k, pair in enumerate(zip(lines, lines[1:])):
            gone |= {k, k + 1} if pair in seen else set()
            seen.add(pair)
        out[i] = [x for k, x in enumerate(lines) if k not in gone]
    return out


def test_repeated_lines_equal_brute_force(spark, words):
    rng = random.Random(8)
    lines = [" ".join(words(s, 3)) for s in range(400)]
    texts = {}
    for i in range(150):
        parts = []
        for _ in range(rng.randint(1, 6)):
            at = rng.randrange(400)
            parts += lines[at:at + rng.randint(1, 60)] if rng.random() < 0.6 else [f"{i} {rng.random()}", lines[at]]
        texts[i] = "\n".join(parts)
    texts[150] = "\n".join(["same"] * 70)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: [x for x in r.text.split("\n") if x] for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == _without_repeated_pairs(texts)


def test_chunks_do_not_depend_on_what_stands_before(words):
    passage = [" ".join(words(s, 5)) for s in range(200)]

    def chunks(lines: list[str]) -> set[bytes]:
        flat = np.frombuffer("\n".join(lines).encode(), np.uint8)
        offsets, hashes = np.array([0, len(flat)]), tb.RangeHash(flat)
        found = line_dedup._lines(flat, offsets, hashes)
        cut = line_dedup.line_chunks(hashes, found, line_dedup.chunk_numbers(found))
        return {flat[a:b].tobytes() for a, b in zip(cut.low, cut.high)}

    whole = chunks(passage)
    assert 10 < len(whole) < 60 and len(whole - chunks(["another line"] * 3 + passage + ["end"])) <= 2


def test_repeated_lines_of_odd_rows(odd_docs, no_docs):
    got = line_dedup.remove_repeated_lines(odd_docs)
    assert got.columns == odd_docs.columns
    texts = [(r.doc_id, r.text) for r in got.orderBy("doc_id").collect()]
    assert len(texts) == 10 and texts[:5] == [(r.doc_id, r.text) for r in odd_docs.orderBy("doc_id").limit(5).collect()]
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0


def _without_repeats(texts: dict[int, str | None], size: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - size + 1):
            if data[p:p + size] in seen:
                gone[p:p + size] = b"\1" * size
            seen.add(data[p:p + size])
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[i] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), runs)
    return out


def test_repeated_strings_equal_brute_force(spark, words, odd_docs, no_docs):
    rng = random.Random(11)
    pieces = [" ".join(words(s, rng.randint(5, 60))) for s in range(12)] + ["ab" * 90, "é" * 120]
    texts = {i: " ".join(rng.choice(pieces) for _ in range(rng.randint(1, 5))) for i in range(20, 60)}
    texts |= {r.doc_id: r.text for r in odd_docs.select("doc_id", "text").collect()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = _without_repeats(texts, 100)
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
           for r in suffix_dedup.remove_repeated_strings(docs).collect()}
    assert got == want
    # Frequent anchors are compared in parts first; the result stays the same.
    whole = suffix_dedup.repeated_strings(docs, hot=100_000).selectExpr("doc_id", "explode(sequence(first, last)) AS at")
    parts = suffix_dedup.repeated_strings(docs, hot=2, salts=3).selectExpr("doc_id", "explode(sequence(first, last)) AS at")
    assert set(map(tuple, whole.collect())) == set(map(tuple, parts.collect()))
    assert suffix_dedup.remove_repeated_strings(no_docs).count() == 0


def test_frequent_passages_are_compared_in_small_groups(spark, words):
    shared = " ".join(words(1, 30))
    docs = spark.createDataFrame([(i, f"{' '.join(words(i + 9, 20))} {shared} {' '.join(words(i + 999, 20))}")
                                  for i in range(200)], "doc_id long, text string")
    maps = suffix_dedup._bit_maps(suffix_dedup._anchor_rows(docs, 100), 20, 50)
    found = suffix_dedup._resolve(suffix_dedup._stretches(docs, 100, maps, 20, 4), 100, salted=True)
    left = [r for r in found.where("anchor is not null").collect() if r.bytes]
    assert left and all(len(r.bytes) == 100 and r.first == r.last for r in left)
    assert max(Counter((r.anchor, bytes(r.bytes)) for r in left).values()) <= 4  # one for each part


def test_blind_trie_sorts_and_groups():
    rng = random.Random(2)
    strings = [bytes(rng.choice(b"ab") for _ in range(6)) for _ in range(200)]
    sets = suffix_dedup.blind_trie(strings, 6)
    assert [strings[s[0]] for s in sets] == sorted(set(strings))
    assert all(len({strings[i] for i in s}) == 1 for s in sets) and sum(map(len, sets)) == 200
