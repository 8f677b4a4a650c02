import random
import re
from collections import Counter

import numpy as np
import pytest

from rankline.llm import collocations as co


def mined(rows, min_count, max_words=4, part_of=80, top=2000):
    """All phrases by plain counting."""
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    found = {key: n for key, n in counts.items() if n >= min_count and len(key[1]) > 1}
    inside = {(lang, longer[i:j]) for (lang, longer), n in found.items() for i in range(len(longer))
              for j in range(i + 2, len(longer) + 1) if j - i < len(longer) and 100 * n >= part_of * counts[lang, longer[i:j]]}
    out = {}
    for (lang, phrase), a in found.items():
        if (lang, phrase) not in inside:
            cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            out.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), l, r))
    return sorted((lang, i + 1, phrase.decode(), -a, l, r, sizes[lang], -score) for lang, rows in out.items()
                  for i, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top]))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["New", "york", "city", "hall", "the", "of", "é", "Ä", "日本", "x y", "a"]
    out = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice(["  ", " ", " ", " ", "\t", ", ", "\n", ".\r\n"])
                       for _ in range(rng.randint(0, 60)))
        out.append((text + "New York City Hall" * (i % 3 == 0), rng.choice(["en", "en", "en", "fr", "", None])))
    return [*out, (None, "en"), ("", "fr"), (" .,", None), *[("the same text, of the same words", "en")] * 40]


@pytest.mark.parametrize("buckets", [1024, 5])
def test_equals_plain_counting(spark, texts, monkeypatch, buckets):
    monkeypatch.setattr(co, "MIN_BUCKETS", buckets)
    docs = spark.createDataFrame(texts, "text string, lang string").repartition(7)
    for min_count, top in ((30, 2000), (3, 25)):
        rows = co.collocations(docs, min_count, top=top).collect()
        assert sorted(tuple(r) for r in rows) == mined(texts, min_count, top=top)


def test_a_full_map_changes_no_count(spark, texts):
    docs = spark.createDataFrame(texts, "text string, lang string")
    few, many = (sorted(map(tuple, co.frequent_phrases(docs, 5, map_bits=bits).collect())) for bits in (6, 20))
    assert few == many


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    rows = [(r.text, r.lang) for r in odd_docs.collect()]
    assert sorted(map(tuple, co.collocations(odd_docs, 2).collect())) == mined(rows, 2)
    assert co.collocations(no_docs).collect() == []


def test_ranges():
    assert co.ranges(np.array([5, 0, 9]), np.array([2, 0, 3])).tolist() == [5, 6, 9, 10, 11]
