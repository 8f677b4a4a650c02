"""Quality rules, URL filter, decontamination, toxicity, language and pseudonyms."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

from rankline.llm import decontamination, language, pseudonyms, quality, toxicity, url_filter


def _measures(text: str | None) -> tuple:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(1)
    texts = {i: "".join(rng.choice(["a", "b ", "c\n", "ü", "# ", "\x0b", "|"]) for _ in range(i)) for i in range(20, 120)}
    texts |= {r.doc_id: r.text for r in odd_docs.select("doc_id", "text").collect()}
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts.items()], "doc_id long, text string, source string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in quality.quality_rules(docs).collect()}
    assert got == {i: _measures(t) for i, t in texts.items()}
    assert quality.quality_rules(odd_docs).count() == 10 and quality.quality_rules(no_docs).count() == 0


def test_source_rates_are_shrunk(spark):
    rows = [("bad", i < 90) for i in range(100)] + [("one", True)] + [(f"good{s}", i < 5) for s in range(9) for i in range(100)]
    rates = {r.source: r.failure_rate for r in
             quality.source_rates(spark.createDataFrame(rows, "source string, base_failed boolean")).collect()}
    assert rates["bad"] > 0.8 and rates["good1"] < 0.1
    assert rates["one"] < 0.9  # a single failure is weak evidence


def test_url_rules_equal_a_scan_of_the_list(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("a.net", "/es/x", "allow")]
    urls = ["http://example.com/en/1", "https://WWW.Example.com/en/", "http://b.www.example.com/en/1?x=/", "http://com",
            "http://com/", "http://notexample.com/en/", "http://a.net/es/xy", "http://a.net/es/", "http://b.org/es/#a",
            "x", "", None, "http://", "http://a.net/es/xy", "ftp://a.b.net/es/?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    for row in url_filter.filter_urls(pages, table).collect():
        found = re.match(r"[^:]*?://([^/?#]*)([^?#]*)", urls[row.page_id] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)
    assert url_filter.filter_urls(pages, table.where("false")).where("verdict = 'allow' and rule is null").count() == len(urls)


def test_edited_benchmark_copies_are_found(spark, words, odd_docs, no_docs):
    items = {i: words(1000 + i, 40) for i in range(5)}
    edited = [w if k % 6 else "changed" for k, w in enumerate(items[1])]
    del edited[20:22]
    docs = {1: words(1, 300) + items[0] + words(2, 300), 2: words(3, 100) + edited, 3: words(4, 900),
            4: items[2][:8] + words(5, 200), 5: [w.upper() + "," for w in items[3]]}
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in docs.items()], "doc_id long, text string")
    bench = spark.createDataFrame([*[(i, " ".join(t)) for i, t in items.items()], (7, None), (8, "two words")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.contaminated(table, bench).collect()}
    assert set(found) == {(1, 0), (2, 1), (5, 3)}
    assert found[1, 0] == found[5, 3] == 1 and found[2, 1] < 1
    assert decontamination.contaminated(odd_docs, bench).count() == 0
    assert decontamination.contaminated(no_docs, bench).count() == 0
    assert decontamination.contaminated(table, bench.where("false")).count() == 0


def test_heavily_edited_benchmark_copies_are_found(spark, words):
    rng = random.Random(8)
    items, docs, want = {}, {}, set()
    for i in range(150):
        items[i] = words(5000 + i, 38)
        changed = set(rng.sample(range(38), 9))
        docs[i] = words(6000 + i, 50) + [f"changed{k}" if k in changed else w for k, w in enumerate(items[i])]
        if any(changed.isdisjoint(range(k, k + 3)) for k in range(36)):
            want.add((i, i))
    docs[999] = [w for i in range(0, 150, 2) for w in items[i]]  # whole copies of every other item
    want |= {(999, i) for i in range(0, 150, 2)}
    table, bench = (spark.createDataFrame([(i, " ".join(t)) for i, t in x.items()], f"{name} long, text string")
                    for x, name in ((docs, "doc_id"), (items, "item_id")))
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(table, bench).collect()} == want


def test_benchmark_items_without_spaces_and_short_ones_are_found(spark):
    items = {1: "地球はなぜ太陽の周りを回るのですか。", 2: "水的沸点是多少度？", 3: "เมืองหลวงของประเทศไทยคืออะไร",
             4: "Photosynthesis", 5: "Boyle's", 6: "水"}
    docs = {1: "次の問い「地球はなぜ太陽の周りを回るのですか」に答えよ", 2: "请问，水的沸点是多少度？谢谢", 3: "ถาม: เมืองหลวงของประเทศไทยคืออะไร ครับ",
            4: "What is “photosynthesis”?", 5: "boyle (s) law", 6: "s boyle; photosynthesise", 7: "今天天气很好"}
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.contaminated(table, bench).collect()}
    assert found == dict.fromkeys([(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (2, 6)], 1)


def test_toxicity_of_unseen_texts(spark, words, odd_docs, no_docs):
    insults = ["grumpfish", "snotwaffle", "dungbrain"]  # made up for the test
    rng = random.Random(4)
    rows = []
    for i in range(400):
        text = words(i, rng.randint(20, 200))
        if i % 4 == 0:
            text.insert(rng.randrange(len(text)), rng.choice(insults))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    model = toxicity.train(docs, labels.where("doc_id < 300"))
    right = [(r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in toxicity.score(docs, model).where("doc_id >= 300").collect()]
    assert sum(right) >= 95
    odd = toxicity.score(odd_docs, model).collect()
    assert len(odd) == 10 and all(0 <= r.toxicity < 0.5 for r in odd)
    nothing = toxicity.train(no_docs, labels)
    assert toxicity.score(docs, nothing).where("toxicity >= 0.5").count() == 0


def test_language_of_unseen_texts(spark, words, odd_docs, no_docs):
    letters = {"aa": "abcdefgh", "bb": "abcdexyz", "cc": "абвгдежз"}
    rows = [(i, " ".join(words(i, 40, letters[lang])), lang) for i, lang in enumerate(sorted(letters) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 60"))
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, _, lang in rows if i >= 60)
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(odd_docs, model).collect()}
    assert odd[1] == odd[2] == odd[3] == ("und", 0) and odd[4][0] in letters
    assert language.identify(docs, language.train(no_docs)).where("lang_pred <> 'und'").count() == 0


def test_cross_parsing_counts_longest_matches():
    moves = language.suffix_automaton([2, 3, 2, 2, 3, 4], 5)
    text = [2, 3, 4, 4, 2, 2, 3, 2]
    state, phrases = 1, 1
    for c in text:
        if not moves[state][c]:
            state, phrases = 1, phrases + 1
        state = moves[state][c]
    assert phrases == 4  # 2 3 4 | 4 | 2 2 3 | 2


def test_surrogates_keep_type_and_format():
    key = b"k"
    assert pseudonyms.luhn_valid(pseudonyms.surrogate(key, "card", "4111111111111111"))
    iban = pseudonyms.surrogate(key, "account", "GB82 WEST 1234 5698 7654 32")
    assert pseudonyms.iban_valid(iban) and re.fullmatch(r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d", iban)
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", pseudonyms.surrogate(key, "phone", "+1 (555) 010-0199"))
    assert re.fullmatch(r"[0-9a-f]{40}", pseudonyms.surrogate(key, "secret", "0123456789abcdef" * 2 + "01234567"))
    given = pseudonyms.surrogate(key, "name", "Maria Muster").split()[0]
    assert given in pseudonyms.NAMES["f", "latin"].split()
    assert re.fullmatch("[А-Я][а-я]+ [А-Я][а-я]+", pseudonyms.surrogate(key, "name", "Иван Примеров"))


def test_pseudonyms_are_consistent_and_leave_the_rest(spark, odd_docs, no_docs):
    # Addresses and numbers are made up for the test.
    secret = ["jo.doe@mail.example.com", "192.0.2.17", "4111111111111111", "+1 (555) 010-0199", "Anna Beispiel"]
    docs = spark.createDataFrame([(i, f"Call {a} or {b}, v1.2 of 2024.") for i, (a, b) in
                                  enumerate(zip(secret, secret[1:] + secret[:1]))], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in pseudonyms.pseudonymise(docs, b"k").collect()}
    found = [re.fullmatch(r"Call (.*) or (.*), v1\.2 of 2024\.", texts[i]).groups() for i in range(5)]
    assert all(found[i][1] == found[(i + 1) % 5][0] for i in range(5)) and len({a for a, _ in found}) == 5
    assert not any(s in t for s in secret for t in texts.values())
    odd = sorted((r.doc_id, r.text or "") for r in pseudonyms.pseudonymise(odd_docs, b"k").collect())
    assert odd == sorted((r.doc_id, r.text or "") for r in odd_docs.collect())
    assert pseudonyms.pseudonymise(no_docs, b"k").count() == 0


def test_colliding_surrogates_are_redrawn(spark):
    found = spark.createDataFrame([("national_id", str(i)) for i in (1, 2, 3, 4)], "kind string, entity string")
    again = {r.entity: r.attempt for r in pseudonyms.redrawn(found, b"k").collect()}
    new = [pseudonyms.surrogate(b"k", "national_id", str(i), again.get(str(i), 0)) for i in (1, 2, 3, 4)]
    assert len(set(new)) == 4 and not set(new) & {"1", "2", "3", "4"}


def _replaced(text: str) -> str:
    out, at = [], 0
    for x in pseudonyms.entities(text):
        out += [text[at:x.start], pseudonyms.replacement(b"k", x, text[x.start:x.end])]
        at = x.end
    return "".join([*out, text[at:]])


def test_a_person_stays_one_person_under_every_form_of_the_name():
    # The people are made up for the test.
    text = _replaced("Anna Beispiel called. Ms Beispiel was ill, and Anna's dog too. ANNA BEISPIEL!")
    given, family = text.split(" ")[:2]
    assert given != "Anna" and text == (f"{given} {family} called. Ms {family} was ill, and {given}'s dog too. "
                                        f"{given.upper()} {family.upper()}!")
    for real in ("Dr. Priya Sharma", "JOHN SMITH", "John Smith-Jones", "Mr. O'Brien", "My name is Kofi B. Mensah", "Frau Юрина"):
        name = real.removeprefix("Dr. ").removeprefix("Mr. ").removeprefix("My name is ").removeprefix("Frau ")
        assert not any(word in _replaced(f"{real} left.").split(" ") for word in name.split(" ")), real
    assert _replaced("John Smith-Jones").count("-") == 1
    plain = "The Board met on Monday. Sales rose by 12 points in New Haven."
    assert _replaced(plain) == plain


def test_long_lines_take_linear_time():
    for unit in ("-", "a", "@", "Aa-", "a.", "1", "A'"):
        text = unit * (1_000_000 // len(unit)) + " 1"
        start = time.process_time()
        sum(1 for _ in pseudonyms.entities(text))
        assert time.process_time() - start < 20, unit


def test_more_names_than_the_first_draw_can_tell_apart(spark, monkeypatch):
    monkeypatch.setitem(pseudonyms.NAMES, ("f", "latin"), "Anna")
    monkeypatch.setitem(pseudonyms._SYLLABLES, "latin", "ba be")  # eight family names in the first attempt
    names = [f"Anna Beispiel{chr(97 + i)}" for i in range(25)]
    found = spark.createDataFrame([("name", x) for x in names], "kind string, entity string")
    again = {r.entity: r.attempt for r in pseudonyms.redrawn(found, b"k").collect()}
    assert len({pseudonyms.surrogate(b"k", "name", x, again.get(x, 0)) for x in names}) == 25


def test_surrogates_can_be_traced_back_to_the_same_text(spark):
    # The addresses and numbers are made up for the test.
    rows = [(i, f"Write to u{i % 40}@mail{i % 7}.example.com or 192.0.2.{i % 50}, id {100 + i % 30}-12-3456.") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = pseudonyms.find_entities(docs)
    again = {(r.kind, r.entity): r.attempt for r in pseudonyms.redrawn(found, b"k").collect()}
    real = {pseudonyms.surrogate(b"k", *e, again.get(e, 0)): e[1] for e in {(r.kind, r.entity) for r in found.collect()}}
    texts = {r.doc_id: r.text for r in pseudonyms.pseudonymise(docs, b"k").collect()}
    back = re.compile("|".join(map(re.escape, sorted(real, key=len, reverse=True))))
    assert {i: back.sub(lambda m: real[m[0]], t) for i, t in texts.items()} == dict(rows)
    assert all(a != b for a, b in zip(texts.values(), dict(rows).values()))
