"""Quality rules for documents, and for the sources that publish them.

Base rules judge each text by its words, symbols and repetitions.  Failures are
then counted by source, and each source's failure rate is shrunk towards the
rate of all sources by a beta prior fitted to them, so that a source with a few
documents isn't condemned by chance.  A source whose shrunk rate is too high
loses its remaining documents too.

Everything is built-in column functions; texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankline.session import checkpoint_dir

WHITE_SPACE = " \t\n\x0b\f\r"


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    n_repeat_words counts the words covered by a window of three words that
    occurs at least twice in the text.  Windows are compared by 64-bit hashes.
    A hash list is sorted, with positions, only for texts that repeat one, so
    the cost per word stays the same for texts of any length.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    keep = [c for c in docs.columns if c != text_col]
    words = docs.select(
        *[F.col(f"`{c}`") for c in keep],
        F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
        .alias("_words"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("_lines"))
    windows = words.select(
        *[F.col(f"`{c}`") for c in keep], F.size("_words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""CASE WHEN size(_words) > 2 THEN slice(
                    transform(_words, (w, i) -> xxhash64(w, get(_words, i + 1), get(_words, i + 2))),
                    1, size(_words) - 2) END""").alias("_windows"))
    ordered = windows.withColumn("_ordered", F.expr(
        """CASE WHEN size(array_distinct(_windows)) < size(_windows)
                THEN array_sort(transform(_windows, (h, i) -> struct(h AS h, i AS i))) END"""))
    repeated = ordered.withColumn("_repeated", F.expr(
        """sort_array(transform(
             filter(sequence(0, size(_ordered) - 1),
                    k -> get(_ordered, k).h = get(_ordered, k - 1).h OR get(_ordered, k).h = get(_ordered, k + 1).h),
             k -> get(_ordered, k).i))"""))
    covered = F.expr("""aggregate(_repeated, struct(0L AS n, -3 AS last),
                                  (a, p) -> struct(a.n + least(3, p - a.last) AS n, p AS last), a -> a.n)""")
    return (repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_windows", "_ordered", "_repeated"))


def source_rates(judged: DataFrame, source_col: str = "source") -> DataFrame:
    """(source_col, documents, failures, failure_rate) per source; the rate is shrunk by a beta prior.

    The prior has the mean and spread of the sources' own rates (by moments,
    without the spread that sampling alone explains).  If sources differ no
    more than by chance, all get nearly the common rate.
    """
    counts = judged.groupBy(source_col).agg(F.count(F.lit(1)).alias("documents"),
                                            F.sum(F.col("base_failed").cast("long")).alias("failures"))
    prior = counts.agg(
        (F.sum("failures") / F.sum("documents")).alias("mean"), F.avg(1 / F.col("documents")).alias("inverse"),
        F.coalesce(F.var_samp(F.col("failures") / F.col("documents")), F.lit(0.0)).alias("spread")).first()
    mean = prior["mean"] or 0.0
    noise = mean * (1 - mean)
    true_spread = max(prior["spread"] - noise * (prior["inverse"] or 0.0), noise * 1e-4, 1e-12)
    weight = max(noise / true_spread - 1, 1.0)
    return counts.withColumn("failure_rate", (F.col("failures") + mean * weight) / (F.col("documents") + weight))


def quality_rules(docs: DataFrame, source_col: str = "source", text_col: str = "text", min_words: int = 50,
                  max_repeat_percent: int = 50, max_failure_rate: float = 0.5) -> DataFrame:
    """Every row of ``docs`` without its text, with its measures, base_failed, failure_rate and kept.

    A null text counts as empty and fails.  Rows with a null source form a
    source of their own.  The measures are stored once, as both the counts per
    source and the verdicts read them.
    """
    checkpoint_dir(docs.sparkSession)
    narrow = docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys(["doc_id", source_col, text_col])])
    measured = text_measures(narrow, text_col)
    judged = measured.withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))).checkpoint()
    rates = source_rates(judged, source_col).select(F.col(source_col).alias("_source"), "failure_rate")
    return (judged.join(rates, F.col(source_col).eqNullSafe(F.col("_source")), "left").drop("_source")
            .withColumn("kept", ~F.col("base_failed") & (F.col("failure_rate") <= max_failure_rate)))
