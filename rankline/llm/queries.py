"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.llm import (bpe, collocations, decontamination, divergence, language, line_dedup, mixing, pseudonyms, quality, simhash, suffix_dedup,
                          toxicity, url_filter)
from rankline.sources.tables import read_table

# Hosts (with their subdomains) and the beginnings of paths that are allowed or blocked.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
# Ties surrogates to this folder of synthetic tables; real corpora need a secret key.
SURROGATE_KEY = b"synthetic tables"


def _fold(parts: int) -> F.Column:
    """A number below ``parts`` that divides documents into parts by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def line_dedup_at(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, text): all documents without the passages of several lines that earlier documents hold."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicates_at(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, fingerprint, component_id): near-duplicate documents share a component."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_rules_at(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, by rules for texts and for their sources."""
    judged = quality.quality_rules(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "source", "failure_rate")


def url_filter_at(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, host, path, rule, verdict): whether each page's URL is allowed or blocked."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(read_table(spark, folder, "pages"), rules)


def decontamination_at(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, item_id, score): documents that hold a benchmark item, edited copies included."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def suffix_dedup_at(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256): what is left without strings of 100 bytes seen earlier."""
    left = suffix_dedup.remove_repeated_strings(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix_at(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, size, source_size, target, taken, source, shards): how many words of each document each shard gets."""
    taken = mixing.taken_words(mixing.mix_sources(read_table(spark, folder, "documents")))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source", "shards")


def toxicity_at(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, score, predicted): toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.train(docs, read_table(spark, folder, "labels").where(_fold(5) != 0))
    return toxicity.score(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def language_at(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    found = language.identify(docs, language.train(docs.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def pseudonyms_at(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, text, n_entities): all documents with surrogates in place of personal data."""
    return pseudonyms.pseudonymise(read_table(spark, folder, "documents"), SURROGATE_KEY)


def collocations_at(spark: SparkSession, folder: str) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's 2000 best phrases of 2 to 4 words."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def source_divergence_at(spark: SparkSession, folder: str) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source's words differ from other sources' and the language's."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def token_round_trip_at(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of every document's token ids and of the text they give.

    ``tokenizers`` is the folder of rank files, by default that in TOKENIZER_DIR.
    """
    ranks = bpe.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), ranks), ranks)
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return texts.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
