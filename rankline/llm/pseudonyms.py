"""Surrogates for personal data: realistic replacements that keep type, format and identity.

Detected entities are e-mail and IP addresses, phone, card and account numbers,
secret keys and personal names.  Each gets a replacement derived from a secret
key:

* digits become digits and letters letters of the same case, separators stay;
* card and account numbers keep valid check digits if they had them;
* names get names of the same gender and script;
* the same entity gets the same surrogate in every document (coreference), and
  no two entities share one (distinctness).

People are found by a listed given name, by a title ("Dr Priya Sharma") or by a
phrase that introduces a name ("my name is ...").  Wherever else a document
mentions one of its people by given or family name alone, that part of the
surrogate stands there.  A given name outside the list counts as female if it
ends in "a" or "e".

A first pass over the texts lists the different entities.  Surrogates that are
equal to each other or to a real entity are drawn again until none collides.
Only these few redrawn ones are looked up in the second pass; all others are
computed from the key where the text is.  Each attempt draws from a larger space
than the one before, so drawing ends however many entities there are.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankline.llm import text_bytes as tb
from rankline.session import checkpoint_dir, scratch_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Given names by gender and script; surrogate names are drawn from them too.
NAMES = {
    ("f", "latin"): "Alice Amelia Anna Carla Carmen Charlotte Claire Clara Elena Elisabeth Emily Emma Eva Hannah Helen "
                    "Ingrid Isabel Jane Julia Laura Lena Louise Lucy Maria Marie Martha Mary Monika Nina Olivia Paula "
                    "Petra Rosa Sarah Sofia Sophie Susan Teresa Ursula Victoria",
    ("m", "latin"): "Albert Alexander Andreas Anton Antonio Arthur Carlos Charles Daniel David Diego Edward Felix "
                    "Frank Fernando George Hans Henri Henry Hugo Jack James Jean John Jorge Juan Karl Louis Lucas "
                    "Martin Michael Miguel Oliver Pablo Paul Peter Pierre Robert Thomas William",
    ("f", "cyrillic"): "Анна Вера Дарья Екатерина Елена Ирина Мария Надежда Наталья Ольга Светлана Татьяна",
    ("m", "cyrillic"): "Алексей Андрей Борис Виктор Владимир Дмитрий Иван Михаил Николай Павел Сергей Юрий",
}
_GIVEN = {name: kind for kind, names in NAMES.items() for name in names.split()}
# Syllables for family names, by script.
_SYLLABLES = {"latin": "bar bel bor dal der fal gar hol jan kel lam lin mar mil nor pel ran ros sel tor val wen",
              "cyrillic": "бар бел вол гор дан зар кол лар мин нор пел рад сол тар вин жел"}

# Titles and phrases that a person's name follows.
_TITLES = ("Mr Mrs Ms Miss Mx Dr Prof Professor Sir Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Signor Signora "
           "Господин Госпожа")
_PHRASES = ["[Mm]y name is", "[Ff]ull name:", "[Ss]igned by", "[Ii]ch heiße", "[Mm]ein Name ist", "[Mm]e llamo", "[Jj]e m'appelle",
            "[Mm]i chiamo", "[Мм]еня зовут"]

PATTERNS = {
    "secret": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "account": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![0-9])[0-9](?:[ \-]?[0-9]){12,18}(?![0-9])",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    "national_id": r"(?<![0-9\-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9\-])",
    "phone": r"(?<![0-9+])(?:\+[0-9]{1,3}[ .\-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .\-][0-9]{3,4}[ .\-]?[0-9]{3,4}(?![0-9])"
             r"|(?<![0-9+])\+[0-9]{8,15}(?![0-9])",
}
_FINDER = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
_HOST = re.compile(r"@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)*\.[A-Za-z]{2,}")
_USER = "".join(c for c in map(chr, range(0x250)) if re.match(r"[A-Za-z0-9._%+\-À-ɏ]", c))
# Each run of these characters is found once and then tested, so long lines take linear time.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_\-])[A-Za-z0-9_\-]{32,}+")
_NUMBERED = re.compile("[0-9@]")
_WORD = r"[A-ZÀ-ÖØ-ÞА-ЯЁ][^\W\d_]+(?:-[^\W\d_]+)*+|[A-Z]['’][A-Z][^\W\d_]+"
_REST = rf"(?: [A-ZА-Я]\.)? (?:{_WORD})"
_NAME = re.compile(rf"\b(?:{'|'.join([*_GIVEN, *map(str.upper, _GIVEN)])}){_REST}"
                   rf"|(?:\b(?:{_TITLES.replace(' ', '|')})\.?|\b(?:{'|'.join(_PHRASES)})) (?P<named>(?:{_WORD})(?:{_REST})?)")
_SINGLE = re.compile(rf"\b(?:{_WORD})")


class Entity(NamedTuple):
    """Personal data at a place in a text; ``part`` says which part of a person's name stands there."""

    start: int
    end: int
    kind: str
    entity: str
    part: str = ""


def _emails(text: str) -> Iterator[Entity]:
    end = 0
    for host in _HOST.finditer(text):
        before = text[end:host.start()]
        start = end + len(before.rstrip(_USER))
        if start < host.start():
            yield Entity(start, host.end(), "email", text[start:host.end()])
        end = host.end()


def _people(text: str) -> Iterator[Entity]:
    """Names of people; capitals and middle initials make no other person."""
    found = []
    for m in _NAME.finditer(text):
        start, end = m.span("named") if m["named"] else m.span()
        words = [w.title() if w.isupper() else w for w in text[start:end].split(" ")]
        found.append((start, end, words))
    parts: dict[str, tuple[str, str]] = {}
    for _, _, words in found:
        if len(words) > 1:
            person = f"{words[0]} {words[-1]}"
            parts.setdefault(words[-1], (person, "family"))
            parts.setdefault(words[0], (person, "given"))
    for start, end, words in found:
        if len(words) > 1:
            yield Entity(start, end, "name", f"{words[0]} {words[-1]}", "whole")
        elif words[0] not in parts:
            parts[words[0]] = (words[0], "family")
    if parts:
        for m in _SINGLE.finditer(text):
            known = parts.get(m[0].title() if m[0].isupper() else m[0])
            if known:
                yield Entity(m.start(), m.end(), "name", *known)


def entities(text: str) -> Iterator[Entity]:
    """The personal data in a text, in order and without overlaps."""
    found = [*_people(text)]
    if _NUMBERED.search(text):
        found += [Entity(m.start(), m.end(), m.lastgroup, m[0]) for m in _FINDER.finditer(text)]
        found += _emails(text)
        found += [Entity(m.start(), m.end(), "secret", m[0]) for m in _TOKEN.finditer(text)
                  if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])]
    end = 0
    for span in sorted(found, key=lambda x: (x.start, -x.end)):
        if span.start >= end:
            yield span
            end = span.end


def _stream(key: bytes, *parts: object) -> Callable[[int], int]:
    """A source of keyed numbers below a limit, the same for the same parts."""
    seed = hmac.new(key, "\0".join(map(str, parts)).encode(), hashlib.sha256).digest()
    state = [int.from_bytes(seed + hashlib.sha256(seed).digest(), "big"), 0]

    def draw(limit: int) -> int:
        if state[0] < 1 << 64:
            state[1] += 1
            state[0] = int.from_bytes(hashlib.sha512(seed + state[1].to_bytes(4, "big")).digest(), "big")
        state[0], value = divmod(state[0], limit)
        return value

    return draw


def _alike(text: str, draw: Callable[[int], int], letters: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    """Digits for digits (numbers start with zero as before), letters in the same case, the rest unchanged."""
    out = []
    for before, c in zip(" " + text, text):
        if c.isdigit():
            out.append(str(draw(10)) if before.isdigit() else "0" if c == "0" else str(1 + draw(9)))
        elif c.isalpha():
            new = letters[draw(len(letters))]
            out.append(new.upper() if c.isupper() else new)
        else:
            out.append(c)
    return "".join(out)


def luhn_valid(digits: str) -> bool:
    """True if the last digit is the check digit of a card number."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def iban_valid(account: str) -> bool:
    """True if the two check digits of an account number fit the rest."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _new_name(entity: str, draw: Callable[[int], int], attempt: int) -> str:
    """A given and a family name, or a family name alone, as in ``entity``."""
    *given, family = entity.split(" ")
    gender, script = _GIVEN.get(entity.split(" ")[0]) or (
        "f" if given and given[0][-1] in "aeая" else "m", "cyrillic" if "Ѐ" <= family[0] <= "ӿ" else "latin")
    names, syllables = NAMES[gender, script].split(), _SYLLABLES[script].split()
    pieces = ["".join(syllables[draw(len(syllables))] for _ in range(3 + attempt)).capitalize() for _ in family.split("-")]
    return " ".join([names[draw(len(names))] for _ in given] + ["-".join(pieces)])


def surrogate(key: bytes, kind: str, entity: str, attempt: int = 0) -> str:
    """The replacement for an entity; another ``attempt`` gives another one.

    Names get longer with each attempt.  Numbers and addresses keep their format
    for four attempts; after that, characters are added.
    """
    draw = _stream(key, kind, entity, attempt)
    more = max(attempt - 3, 0)
    if kind == "name":
        return _new_name(entity, draw, attempt)
    if kind == "email":
        user, host = entity.rsplit("@", 1)
        name = _alike(host.split(".")[0], _stream(key, "host", host.lower()))
        return f"{_alike(user + 'x' * more, draw)}@{name}.example.{('com', 'net', 'org')[len(host) % 3]}"  # never a real host
    if kind == "ip":
        return ".".join(str(1 + draw(254)) for _ in range(4)) + (":" + _alike("1" * more, draw) if more else "")
    if kind == "secret":
        head = 4 if entity[:4] in ("AKIA", "ASIA") else 0
        hexadecimal = re.fullmatch("[0-9a-fA-F]+", entity) is not None
        return entity[:head] + _alike(entity[head:], draw, "abcdef" if hexadecimal else "abcdefghijklmnopqrstuvwxyz")
    longer = entity + "1" * more
    if kind == "account":
        body = _alike(longer[4:], draw)
        if not iban_valid(entity):
            return entity[:2] + _alike(entity[2:4], draw) + body
        return next(x for n in range(2, 99) if iban_valid(x := f"{entity[:2]}{n:02d}{body}"))
    if kind == "phone" and entity.startswith("+"):  # the country stays
        head = re.match(r"\+[0-9]{1,3}(?![0-9])|\+[0-9]{2}", entity)[0]
        return head + _alike(longer[len(head):], draw)
    new = _alike(longer, draw)
    if kind == "card" and luhn_valid(re.sub("[^0-9]", "", entity)):
        return next(x for n in range(10) if luhn_valid(re.sub("[^0-9]", "", x := new[:-1] + str(n))))
    return new


def replacement(key: bytes, found: Entity, shown: str, attempt: int = 0) -> str:
    """What stands in place of ``shown``: the surrogate, or the part of a person's surrogate that was mentioned."""
    new = surrogate(key, found.kind, found.entity, attempt)
    if not found.part:
        return new
    given, family = new.split(" ")[0], new.split(" ")[-1]
    words = {"given": [given], "family": [family], "whole": [given, family]}[found.part]
    old = shown.split(" ")
    if len(old) == 3:  # a middle initial
        words.insert(1, family[1].upper() + ".")
    return " ".join(w.upper() if o.isupper() else w for w, o in zip(words, old))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return tb.slices(batches, "text", 8 << 20)


def find_entities(docs: DataFrame) -> DataFrame:
    """(doc_id, kind, entity) of all personal data in column text, each once per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _texts(batches):
            ids, kinds, found = [], [], []
            for doc, text in enumerate(part.column("text").to_pylist()):
                for kind, entity in sorted({(x.kind, x.entity) for x in entities(text or "")}):
                    ids.append(doc)
                    kinds.append(kind)
                    found.append(entity)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(ids, pa.int64())), pa.array(kinds, pa.string()),
                 pa.array(found, pa.string())], ["doc_id", "kind", "entity"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, kind string, entity string"))


def redrawn(found: DataFrame, key: bytes) -> DataFrame:
    """(kind, entity, attempt) for the entities whose first surrogate collides with an entity or another surrogate."""
    spark = found.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*[batch.column(c).to_pylist() for c in ("kind", "entity", "attempt")])
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("kind", "entity", "attempt")],
                 pa.array([surrogate(key, *row) for row in rows], pa.string())],
                ["kind", "entity", "attempt", "surrogate"])

    def assign(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(run, "kind string, entity string, attempt int, surrogate string").checkpoint()

    checkpoint_dir(spark)
    distinct = found.select("kind", "entity").distinct().checkpoint()
    taken = assign(distinct.withColumn("attempt", F.lit(0)))
    real = distinct.select(F.col("entity").alias("surrogate")).distinct()
    while True:
        # Of the entities that share a surrogate, the one drawn first keeps it.
        keeper = taken.groupBy("surrogate").agg(
            F.min(F.struct("attempt", "kind", "entity")).alias("keeper"), F.count(F.lit(1)).alias("n"))
        shared = (taken.join(keeper.where("n > 1"), "surrogate")
                  .where(F.struct("attempt", "kind", "entity") != F.col("keeper")).select("kind", "entity", "attempt"))
        clash = shared.union(taken.join(real, "surrogate", "left_semi").select("kind", "entity", "attempt")).distinct()
        clash = clash.checkpoint()
        if clash.isEmpty():
            return taken.where("attempt > 0").select("kind", "entity", "attempt")
        again = assign(clash.withColumn("attempt", F.col("attempt") + 1))
        taken = taken.join(clash, ["kind", "entity"], "left_anti").union(again).checkpoint()


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """(doc_id, text, n_entities) of every row of ``docs``, with all personal data replaced.

    A null text stays null.  Repeated rows, and all text outside the entities,
    stay as they are.  Keep the key secret: whoever has it can test which
    surrogate a person got.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    found = find_entities(docs).checkpoint()
    # Stored as a table, so that the planner knows its size: it is broadcast only if that is small.
    path = scratch_path(spark, "surrogates")
    (found.join(redrawn(found, key), ["kind", "entity"]).groupBy(F.col("doc_id").alias("_doc"))
     .agg(F.collect_set(F.struct("kind", "entity", "attempt")).alias("again")).write.parquet(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _texts(batches):
            texts, counts = [], []
            for text, again in zip(part.column("text").to_pylist(), part.column("again").to_pylist()):
                attempts = {(x["kind"], x["entity"]): x["attempt"] for x in again or ()}
                out, at, n = [], 0, 0
                for x in entities(text or ""):
                    attempt = attempts.get((x.kind, x.entity), 0)
                    out += [text[at:x.start], replacement(key, x, text[x.start:x.end], attempt)]
                    at, n = x.end, n + 1
                texts.append("".join([*out, text[at:]]) if n else text)
                counts.append(n)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string()),
                                              pa.array(counts, pa.int64())], ["doc_id", "text", "n_entities"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .join(spark.read.parquet(path), F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
            .select("doc_id", "text", "again").mapInArrow(run, f"doc_id {kind}, text string, n_entities long"))
