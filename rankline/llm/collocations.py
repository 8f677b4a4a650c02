"""Phrases whose words keep company: mined from stripes, one per phrase so far, that count the words coming next.

A stripe belongs to a prefix of 0 to 3 words and counts how often each word comes
next.  Tasks build stripes for the texts they read; stripes of the same prefix are
then merged element by element.  The merged stripes hold all that mining needs: a
stripe's entries are the extensions of its prefix and their counts, which are the
totals of the next stripes' prefixes, and its largest entry tells whether the
prefix is only a part of a longer phrase.

A phrase can only be frequent if the phrases within it are.  So stripes are built
length by length, and each pass counts only what the last one left possible.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankline.llm import text_bytes as tb
from rankline.session import checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BREAKS = b".,;:!?\n\x0b\x0c\r"
SPACE, LINE = 0x20, 0x0A
# Stripes are sent in packs, all of a task's stripes for one bucket together: prefixes end with a line feed, words with a
# space, and sizes has the number of words of each stripe.
PACKS = "lang string, bucket int, prefixes string, sizes array<int>, words string, counts array<int>"
MIN_BUCKETS, BUCKET_BYTES = 1024, 16 << 20
PHRASES = "lang string, prefix string, phrase string, n long, mark long"


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts``, end to end."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def strings(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Byte ranges of ``flat`` as strings."""
    data = flat[ranges(starts, ends - starts)]
    offsets = np.append(0, np.cumsum(ends - starts))
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def codes(values: pa.Array) -> np.ndarray:
    """The same number for equal strings."""
    return values.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


class Words:
    """The words of many texts in lower case, with one space after each, and which of them share a piece of text."""

    def __init__(self, flat: np.ndarray, offsets: np.ndarray):
        table = np.ones(256, bool)
        table[[SPACE, 9, *BREAKS]] = False
        starts, ends, first = tb.word_bounds(flat, offsets, table)
        sizes = ends - starts
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        self.ends = self.starts + sizes
        self.flat = np.full(int((sizes + 1).sum()), SPACE, np.uint8)
        self.flat[ranges(self.starts, sizes)] = tb.lower_ascii(flat)[ranges(starts, sizes)]
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        breaks = np.zeros(256, bool)
        breaks[list(BREAKS)] = True
        self.piece = np.cumsum(np.append(breaks[flat], False))[starts] + self.text

    def together(self, size: int) -> np.ndarray:
        """By word: whether it and the next ``size`` - 1 words lie in one piece."""
        n = len(self.piece)
        whole = np.zeros(n, bool)
        if n >= size:
            whole[:n - size + 1] = self.piece[size - 1:] == self.piece[:n - size + 1]
        return whole


def marks(langs: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """Hashes of phrases in their language, from the hashes of both."""
    return tb.mix(phrases + langs * np.uint64(3))


def _hashes(values: pa.Array) -> np.ndarray:
    flat, offsets = tb.text_bytes(values)
    return tb.RangeHash(flat)(offsets[:-1], offsets[1:])


def _text(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Byte ranges of ``flat`` end to end, as one string for each run of ranges between ``cuts``."""
    offsets = np.append(0, np.cumsum(ends - starts))[cuts].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(cuts) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(flat[ranges(starts, ends - starts)])])


def _lists(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, pa.int32()))


def _packs(docs: DataFrame, size: int, buckets: int, filters: dict | None) -> DataFrame:
    """Stripes of prefixes of ``size`` words, for each block of text and bucket.

    ``filters`` says which phrases of ``size`` words are frequent (see ``_filters``).
    A prefix has one bucket, a very frequent one several, by the words that come next.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.slices(batches, "text", 3 << 20):
            words = Words(*tb.text_bytes(batch.column("text")))
            langs = batch.column("lang").dictionary_encode()
            names, lang = langs.dictionary, langs.indices.to_numpy()[words.text]
            hashes = tb.RangeHash(words.flat)
            at = np.flatnonzero(words.together(size + 1))
            parts, mark = np.full(len(at), buckets), np.zeros(len(at), np.uint64)
            if size:
                bits, cut, cut_parts = (shared.value[name] for name in ("bits", "cut", "parts"))
                # A phrase can be frequent if it is without its last word, and without its first.
                begins = np.flatnonzero(words.together(size))
                marked = marks(_hashes(names)[lang[begins]], hashes(words.starts[begins], words.ends[begins + size - 1]))
                spot = (marked % np.uint64(len(bits) * 8)).astype(np.int64)
                frequent, prefix_mark = np.zeros(len(lang) + 1, bool), np.zeros(len(lang), np.uint64)
                frequent[begins] = bits[spot >> 3] >> (spot & 7).astype(np.uint8) & 1
                prefix_mark[begins] = marked
                at = at[frequent[at] & frequent[at + 1]]
                mark = prefix_mark[at]
                found = np.searchsorted(cut, mark)
                parts = np.where(np.append(cut, np.uint64(0))[found] == mark, np.append(cut_parts, 1)[found], 1)
            if not len(at):
                continue
            next_starts, next_ends = words.starts[at + size], words.ends[at + size]
            prefix = strings(words.flat, words.starts[at], next_starts - 1) if size else None
            bucket = ((mark + hashes(next_starts, next_ends) % parts.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            pack = lang[at] * np.int64(buckets) + bucket
            stripe, word = codes(prefix) if size else np.zeros(len(at), np.int64), codes(strings(words.flat, next_starts, next_ends))
            order = np.lexsort((word, stripe, pack))
            pack, stripe, word = pack[order], stripe[order], word[order]
            new_pack = np.append(True, pack[1:] != pack[:-1])
            new_stripe = new_pack | np.append(True, stripe[1:] != stripe[:-1])
            entries = np.flatnonzero(new_stripe | np.append(True, word[1:] != word[:-1]))
            heads = np.flatnonzero(new_stripe[entries])  # by stripe: its first entry
            tops = np.flatnonzero(new_pack[entries[heads]])  # by pack: its first stripe
            first, entry, top = order[entries[heads]], order[entries], order[entries[heads[tops]]]
            stripe_cuts, entry_cuts = np.append(tops, len(heads)), np.append(heads[tops], len(entries))
            # The prefixes of a pack, each with the byte after it, which is made a line feed.
            begins, ends = (words.starts[at[first]], next_starts[first]) if size else (np.zeros(len(first), np.int64),) * 2
            prefixes = words.flat[ranges(begins, ends - begins)]
            prefixes[np.cumsum(ends - begins)[ends > begins] - 1] = LINE
            offsets = np.append(0, np.cumsum(ends - begins))[stripe_cuts].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(lang[at[top]])), pa.array(bucket[top], pa.int32()),
                 pa.Array.from_buffers(pa.string(), len(top), [None, pa.py_buffer(offsets), pa.py_buffer(prefixes)]),
                 _lists(np.diff(np.append(heads, len(entries))), stripe_cuts),
                 _text(words.flat, next_starts[entry], next_ends[entry] + 1, entry_cuts),
                 _lists(np.diff(np.append(entries, len(order))), entry_cuts)],
                ["lang", "bucket", "prefixes", "sizes", "words", "counts"])

    return docs.mapInArrow(run, PACKS)


def _merged(packs: DataFrame, size: int, min_count: int) -> DataFrame:
    """(lang, prefix, phrase, n, mark): the frequent entries of merged stripes.

    For the empty prefix, a row per bucket with the empty phrase has the count of its words.
    """
    def merge(table: pa.Table) -> pa.RecordBatch:
        """All packs of one language and bucket, added up word by word."""
        sizes, count = (np.concatenate([c.flatten().to_numpy() for c in table[name].chunks]) for name in ("sizes", "counts"))
        flat, _ = tb.text_bytes(table["words"].cast(pa.large_string()).combine_chunks())
        ends = np.flatnonzero(flat == SPACE)
        word = strings(flat, np.append(0, ends[:-1] + 1), ends)
        if size:  # not the empty prefix
            lines, _ = tb.text_bytes(table["prefixes"].cast(pa.large_string()).combine_chunks())
            stops = np.flatnonzero(lines == LINE)
            prefix = strings(lines, np.append(0, stops[:-1] + 1), stops)
        else:
            prefix = pa.array([""] * len(sizes), pa.large_string())
        owner, key = np.repeat(np.arange(len(sizes)), sizes), np.repeat(codes(prefix), sizes)
        code = codes(word)
        order = np.lexsort((code, key))
        key, code = key[order], code[order]
        heads = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (code[1:] != code[:-1])))
        n = np.add.reduceat(count[order].astype(np.int64), heads)
        kept = order[heads[n >= min_count]]
        before, phrase, n = prefix.take(pa.array(owner[kept])), word.take(pa.array(kept)), n[n >= min_count]
        if size:
            phrase = pc.binary_join_element_wise(before, phrase, pa.scalar(" ", pa.large_string()))
        lang = table["lang"][:1].combine_chunks()
        mark = marks(np.repeat(_hashes(lang), len(n)), _hashes(phrase)).view(np.int64)
        if not size:
            before, phrase = (pa.concat_arrays([c, pa.array([""], pa.large_string())]) for c in (before, phrase))
            n, mark = np.append(n, count.sum()), np.append(mark, 0)
        return pa.RecordBatch.from_arrays(
            [lang.take(pa.array(np.zeros(len(n), np.int64))), before.cast(pa.string()), phrase.cast(pa.string()), pa.array(n),
             pa.array(mark)], ["lang", "prefix", "phrase", "n", "mark"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            keys = list(zip(batch.column("lang").to_pylist(), batch.column("bucket").to_pylist()))
            cuts = [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]]
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                if held and keys[start] != last:
                    yield merge(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(start, end - start))
                last = keys[start]
        if held:
            yield merge(pa.Table.from_batches(held))

    return packs.repartition("lang", "bucket").sortWithinPartitions("lang", "bucket").mapInArrow(run, PHRASES)


def _filters(phrases: DataFrame, buckets: int, total: int, map_bits: int) -> dict:
    """What the next pass needs to know about the phrases found: a map of fixed size, and the few very frequent ones.

    More phrases than the map can tell apart let more stripes through, which costs
    traffic but changes no count.  Very frequent is a phrase that fills more than a
    bucket, so there are fewer of them than buckets.
    """
    phrases = phrases.where("phrase <> ''")
    spot = F.col("mark").bitwiseAND((1 << map_bits) - 1)
    words = (phrases.groupBy(F.shiftright(spot, 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(mark & 63))")).alias("bits")).toArrow())
    bits = np.zeros(1 << (map_bits - 6), np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    share = F.ceil(F.col("n") * buckets / total)
    cut = phrases.where(share > 1).select("mark", share.alias("parts")).toArrow()
    mark, first = np.unique(cut["mark"].to_numpy().view(np.uint64), return_index=True)
    return {"bits": bits.view(np.uint8), "cut": mark, "parts": cut["parts"].to_numpy()[first]}


def frequent_phrases(docs: DataFrame, min_count: int = 30, max_words: int = 4, map_bits: int = 27) -> DataFrame:
    """(lang, prefix, phrase, n): all phrases of up to ``max_words`` words that occur ``min_count`` times or more.

    prefix is the phrase without its last word.  The empty phrase stands for all
    words of a language.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    buckets = max(MIN_BUCKETS, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES)
    found = _merged(_packs(texts, 0, buckets, None), 0, min_count).checkpoint()
    total = found.where("phrase = ''").agg(F.sum("n")).first()[0] or 1
    # Each bucket has counted its own words.
    sizes = found.where("phrase = ''").groupBy("lang", "prefix", "phrase").agg(F.sum("n").alias("n"), F.max("mark").alias("mark"))
    out = found.where("phrase <> ''").union(sizes)
    for size in range(1, max_words):
        found = _merged(_packs(texts, size, buckets, _filters(found, buckets, total, map_bits)), size, min_count).checkpoint()
        out = out.union(found)
    return out.drop("mark")


def collocations(docs: DataFrame, min_count: int = 30, max_words: int = 4, part_of: int = 80, top: int = 2000) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Words are separated by spaces and tabs; other punctuation that ends a clause or
    line also ends a phrase.  A phrase of 2 to ``max_words`` words that occurs ``a``
    times is scored by the cut that separates it best: l and r count its two parts,
    and score is 2,000,000 a / (l + r), rounded down.  A phrase is dropped if a longer
    one around it occurs at least ``part_of`` percent as often.  n counts the words
    of the language.  A null language is ``und``, a null text is empty.  Repeated rows
    count each time.  Ties go to the more frequent phrase, then by bytes.
    """
    found = frequent_phrases(docs, min_count, max_words)
    counts = found.select("lang", F.col("phrase").alias("part"), F.col("n").alias("total"))
    phrases = found.where("prefix <> ''").select("lang", "prefix", "phrase", F.col("n").alias("a"))
    # A longer phrase that is frequent enough contains one that is longer by a single word and as frequent.
    suffix = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    longer = (phrases.select("lang", F.explode(F.array("prefix", suffix)).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longest")))
    exact = F.col("a").cast("decimal(20, 0)")
    whole = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("longest").isNull() | (F.col("longest").cast("decimal(20, 0)") * 100 < exact * part_of))

    words = F.split("phrase", " ")
    cuts = whole.select("lang", "phrase", "a", words.alias("w"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    sides = cuts.select("lang", "phrase", "a", "k", F.posexplode(F.array(
        F.array_join(F.expr("slice(w, 1, k)"), " "), F.array_join(F.expr("slice(w, k + 1, size(w))"), " "))).alias("side", "part"))
    scored = (sides.join(counts, ["lang", "part"]).groupBy("lang", "phrase", "a", "k")
              .agg(F.max(F.when(F.col("side") == 0, F.col("total"))).alias("l"),
                   F.max(F.when(F.col("side") == 1, F.col("total"))).alias("r"))
              .withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    # The best of each of 64 parts first, so that no task sorts a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    ranked = (scored.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
              .where(F.col("rank") <= top))
    sizes = counts.where("part = ''").select("lang", F.col("total").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
