"""How the vocabulary of each source of a corpus differs from the others, and which words set it apart.

Corpora hold many copies of the same texts.  Identical texts of a language are
first collapsed to one, with the number of copies in each source.  Each text is
then split into terms once, and its counts are weighted by those numbers.

Most terms are absent from most sources.  All absent terms of a source have the
same share, so the sum for a pair of sources starts from that case, and is then
corrected for the terms that one of them has and for those that both have.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankline.llm import text_bytes as tb
from rankline.session import checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def collapsed(docs: DataFrame) -> DataFrame:
    """(lang, text, copies): each distinct text of a language, with its number of rows per source.

    Only digests meet while rows are counted, so many copies of a text cost little;
    the text itself is sent once per task that holds it.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = (texts.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies")))
    return (texts.groupBy("lang", "digest").agg(F.first("text").alias("text")).join(copies, ["lang", "digest"])
            .select("lang", "text", "copies"))


def term_counts(texts: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): how often a term occurs in a source, and in how many documents, copies included.

    Terms are runs of letters and of all characters beyond ASCII, A-Z in lower case.
    """
    table = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.slices(batches, "text", 8 << 20):
            flat, offsets = tb.text_bytes(batch.column("text"))
            starts, ends, first = tb.word_bounds(flat, offsets, table)
            if not len(starts):
                continue
            sizes = ends - starts
            begins = np.cumsum(sizes) - sizes
            data = tb.lower_ascii(flat)[np.repeat(starts - begins, sizes) + np.arange(sizes.sum())]
            terms = pa.Array.from_buffers(pa.large_string(), len(starts), [
                None, pa.py_buffer(np.append(begins, sizes.sum())), pa.py_buffer(data)]).dictionary_encode()
            # One entry per text and term, then one per copy's source.
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
            entry, count = np.unique(text * len(terms.dictionary) + terms.indices.to_numpy(), return_counts=True)
            text, term = np.divmod(entry, len(terms.dictionary))
            copies = batch.column("copies")
            ends = np.cumsum(copies.value_lengths().to_numpy())
            times = copies.value_lengths().to_numpy()[text]
            at = np.repeat(ends[text] - np.cumsum(times), times) + np.arange(times.sum())
            rows = copies.flatten()
            sources, langs = rows.field("source").dictionary_encode(), batch.column("lang").dictionary_encode()
            term, count, copied = np.repeat(term, times), np.repeat(count, times), rows.field("n").to_numpy()[at]
            source, lang = sources.indices.to_numpy()[at], langs.indices.to_numpy()[np.repeat(text, times)]
            key = (term * len(sources.dictionary) + source) * len(langs.dictionary) + lang
            order = np.argsort(key, kind="stable")
            heads = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
            head = order[heads]
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(lang[head])), sources.dictionary.take(pa.array(source[head])),
                 terms.dictionary.take(pa.array(term[head])).cast(pa.string()),
                 pa.array(np.add.reduceat((count * copied)[order], heads)), pa.array(np.add.reduceat(copied[order], heads))],
                ["lang", "source", "term", "n", "docs"])

    # Counts are added up per block of text already.  Dealt by term, they can be grouped with and without the source.
    counted = texts.mapInArrow(run, "lang string, source string, term string, n long, docs long").repartition("lang", "term")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column | str, total: str, terms: str) -> Column:
    """A term's smoothed share of all terms, in billionths and at least 1."""
    count = F.col(count) if isinstance(count, str) else count
    return F.call_function("div", (count + 2).cast("decimal(20, 0)") * F.lit(10 ** 9),
                           F.col(total).cast("decimal(20, 0)") + F.col(terms) * 2) + 1


def apart(p: Column, q: Column) -> Column:
    """How far two shares lie apart: their squared difference by their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): each source against the others of its language, and its telling terms.

    Only terms in at least ``min_docs`` documents of a language count.  Part
    ``pair`` gives the distance from every other source, the sum over all terms of
    ``apart`` for the two shares.  Part ``term`` gives the ``top`` terms that a source
    uses more than its language as a whole, by the same measure.  Nulls in lang,
    source and text count as ''.  A source without such terms has pairs, but no terms.
    Repeated rows are documents of their own.  Ties go by bytes.
    """
    checkpoint_dir(docs.sparkSession)
    found = (term_counts(collapsed(docs)).groupBy("lang", "term")
             .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("s"))
             .where(F.col("docs") >= min_docs).select("lang", "term", "lang_n", "s").checkpoint())
    counts = found.select("lang", "term", "lang_n", F.inline("s"))
    langs = found.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    nothing = F.lit(0).cast("long")
    groups = (docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0, ["total", "terms"])
              .withColumn("absent", F.when(F.col("terms") > 0, share(nothing, "total", "terms"))).checkpoint())
    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "absent", share("n", "total", "terms").alias("p"), share("lang_n", "lang_total", "terms").alias("q"))

    telling = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                           apart(F.col("p"), F.col("q")).alias("value"))

    # Every sum is kept once, under the source that comes first.
    other = groups.select("lang", F.col("source").alias("b"), F.col("absent").alias("absent_b"))
    base = (groups.join(other, "lang").where("source < b")
            .select("lang", F.col("source").alias("a"), "b",
                    F.coalesce(F.col("terms") * apart(F.col("absent"), F.col("absent_b")), nothing).alias("value")))
    alike = shares.groupBy("lang", "source", "absent", "p").agg(F.count(F.lit(1)).alias("terms"))
    one = (alike.join(other, "lang").where("source <> b")
           .select("lang", F.least("source", "b").alias("a"), F.greatest("source", "b").alias("b"),
                   (F.col("terms") * (apart(F.col("p"), F.col("absent_b")) - apart(F.col("absent"), F.col("absent_b")))).alias("value")))
    both = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "absent")).alias("s"))
            .select("lang", "s", F.explode("s").alias("a"))
            .select("lang", "a", F.explode(F.filter("s", lambda b: b["source"] > F.col("a.source"))).alias("b"))
            .select("lang", F.col("a.source").alias("a"), F.col("b.source").alias("b"),
                    (apart(F.col("a.p"), F.col("b.p")) - apart(F.col("a.p"), F.col("b.absent"))
                     - apart(F.col("a.absent"), F.col("b.p")) + apart(F.col("a.absent"), F.col("b.absent"))).alias("value"))
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    sums = base.union(one).union(both).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    pairs = sums.select("lang", F.lit("pair").alias("part"), "value", F.explode(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("s"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    rank = F.row_number().over(order).cast("int").alias("rank")
    columns = ["lang", "source", "part", "item", "value"]
    return (telling.select(*columns, rank).where(F.col("rank") <= top)
            .union(pairs.select("lang", "s.source", "part", "s.item", "value").select(*columns, rank)))
