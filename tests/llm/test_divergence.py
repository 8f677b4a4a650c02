import random
import re
from collections import Counter, defaultdict

from rankline.llm import divergence


def compared(rows, min_docs=10, top=10):
    """Every group and pair of sources, term by term."""
    langs = defaultdict(lambda: defaultdict(Counter))
    docs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m.group().lower(), term) for term in terms]
        langs[lang or ""][source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, sources in langs.items():
        kept = [term for term, n in docs[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[term] for term in kept)
            return {term: 1 + 10 ** 9 * (counts[term] + 2) // (total + 2 * len(kept)) for term in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        p = {source: shares(counts) for source, counts in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        for source in sources:
            pairs = [(-sum(apart(p[source][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != source]
            terms = [(-apart(p[source][t], q[t]), t.encode()) for t in kept if sources[source][t] and p[source][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


def test_equals_term_by_term_sums(spark):
    rng = random.Random(4)
    words = ["Der", "die", "É", "é", "日本", "x1y", "z_a", "end.", "THE", "the"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(" ".join(rng.choices(words[i % 5:], k=rng.randint(0, 30))), rng.choice(["a", "b", None]), rng.choice("pqrs"))
            for i in range(200)]
    rows += rows[:40] + [("copied text", "a", "p")] * 30 + [("copied text", "a", "t"), (None, "a", "u"), ("1 2", "c", None), ("1 2", "c", "v")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(5)
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == compared(rows)


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    rows = [(r.text, r.lang, r.source) for r in odd_docs.collect()]
    assert sorted(map(tuple, divergence.source_divergence(odd_docs, 2).collect())) == compared(rows, 2)
    assert divergence.source_divergence(no_docs).collect() == []


def test_copies_are_collapsed(spark):
    rows = [("same", "en", "a")] * 5 + [("same", "en", "b"), ("same", "de", "b"), ("other", "en", "b")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(3)
    found = {(r.lang, r.text): sorted(map(tuple, r.copies)) for r in divergence.collapsed(docs).collect()}
    assert found == {("en", "same"): [("a", 5), ("b", 1)], ("de", "same"): [("b", 1)], ("en", "other"): [("b", 1)]}
