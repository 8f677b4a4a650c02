"""Language identification by cross-parsing texts against labelled text.

For each language, a suffix automaton holds every substring of some labelled
text.  A document is parsed into phrases: each is the longest piece that occurs
in that text.  The better the language fits, the longer and fewer the phrases;
the language that needs the fewest, normalised by the size of its labelled
text, wins.

Automata have a bounded size and are broadcast.  All texts of a batch are parsed
side by side, one character of each per step.  Texts are parsed whole, in blocks
of ``BLOCK`` characters, which costs at most one more phrase a block.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankline.llm import text_bytes as tb

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 1024
SYMBOLS = 96
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """names: languages; moves: per language, next state by state and symbol (0: none); bits: cost of a phrase."""

    names: list[str]
    alphabet: str
    moves: list[np.ndarray]
    bits: np.ndarray


def _symbols(alphabet: str) -> np.ndarray:
    """Symbol of every code point: 0 for all but letters, 1 for letters outside the alphabet."""
    table = np.zeros(0x110000, np.uint8)
    table[[c for c in range(0x20000) if chr(c).isalpha()]] = 1
    table[[ord(c) for c in alphabet]] = np.arange(2, 2 + len(alphabet))
    return table


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Moves of the smallest automaton that reads every substring of ``symbols``; state 1 is the start, 0 is none."""
    moves, link, size = [[0] * width, [0] * width], [0, 0], [0, 0]
    last = 1
    for c in symbols:
        new = len(moves)
        moves.append([0] * width)
        size.append(size[last] + 1)
        link.append(1)
        at = last
        while at and not moves[at][c]:
            moves[at][c] = new
            at = link[at]
        if at:
            to = moves[at][c]
            if size[to] == size[at] + 1:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(moves[to][:])
                size.append(size[at] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while at and moves[at][c] == to:
                    moves[at][c] = copy
                    at = link[at]
        last = new
    return np.array(moves, np.uint16)


def train(docs: DataFrame, max_chars: int = 12_000, texts: int = 48) -> LanguageModel:
    """Learn from rows with a text and a non-null ``lang``.

    Per language, at most ``texts`` documents are drawn by a hash of their id,
    and ``max_chars`` characters of them are used in equal shares, so the model
    has the same size for any corpus.  ``max_chars`` must stay below 32,768.
    """
    usable = docs.where("lang is not null and text is not null and doc_id is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("lang", "doc_id").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= texts)
              .select("lang", "doc_id"))
    sample = (usable.select("doc_id", F.lower(F.col("text").cast("string")).alias("text"))
              .join(F.broadcast(chosen), "doc_id")
              .select("lang", "doc_id", F.substring("text", 1, max_chars).alias("text")).orderBy("lang", "doc_id")
              .collect())
    by_lang: dict[str, list[str]] = {}
    for row in sample:
        by_lang.setdefault(row["lang"], []).append(row["text"])
    pieces = {}
    for name, held in sorted(by_lang.items()):
        left, parts = max_chars, []
        for i, text in enumerate(sorted(held, key=len)):  # what short texts leave goes to the longer ones
            parts.append(text[:left // (len(held) - i)])
            left -= len(parts[-1])
        pieces[name] = "\n".join(parts)
    letters: Counter = Counter()
    for text in pieces.values():
        letters.update({c: n / len(text) for c, n in Counter(text).items() if c.isalpha()})
    alphabet = "".join(sorted(c for c, _ in sorted(letters.items(), key=lambda x: (-x[1], x[0]))[:SYMBOLS - 2]))
    table = {c: i + 2 for i, c in enumerate(alphabet)}
    width = len(alphabet) + 2
    moves = [suffix_automaton([table.get(c, 1 if c.isalpha() else 0) for c in text], width) for text in pieces.values()]
    return LanguageModel(list(pieces), alphabet, moves, np.log([max(len(t), 2) for t in pieces.values()]))


def phrases(column: pa.Array, model: LanguageModel, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that each language needs for each text (languages x texts), and each text's number of letters."""
    lower = pc.utf8_lower(column.fill_null("") if column.null_count else column)
    flat, offsets = tb.text_bytes(lower)
    char_at = np.concatenate([[0], np.cumsum((flat & 0xC0) != 0x80)])[offsets]
    symbols = table[np.frombuffer(flat.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)]
    texts = len(column)
    letters = np.diff(np.concatenate([[0], np.cumsum(symbols > 0)])[char_at])
    blocks = -(-np.diff(char_at) // BLOCK)
    text = np.repeat(np.arange(texts), blocks)
    begin = char_at[:-1][text] + BLOCK * (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    size = np.minimum(begin + BLOCK, char_at[1:][text]) - begin
    order = np.argsort(-size, kind="stable")
    text, begin, size = text[order], begin[order], size[order]
    active = len(size) - np.searchsorted(size[::-1], np.arange(BLOCK), "right")
    width = len(model.alphabet) + 2
    counts = np.zeros((len(model.names), texts))
    for k, moves in enumerate(model.moves):
        flat_moves = moves.ravel()
        state, found = np.ones(len(size), np.int32), np.ones(len(size), np.int32)
        for step, n in enumerate(active.tolist()):
            if not n:
                break
            read = symbols[begin[:n] + step]
            to = flat_moves[state[:n] * width + read]
            stuck = np.flatnonzero(to == 0)
            found[stuck] += 1
            to[stuck] = np.maximum(moves[1][read[stuck]], 1)
            state[:n] = to
        counts[k] = np.bincount(text, found, minlength=texts)
    return counts, letters


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs``.

    lang_pred is ``und`` with score 0 if the text is null or has no letter, or if
    no language was learned.  The score is the share of the winner when each
    language weighs exp(-its cost per 100 characters).  Ties go to the
    language first in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.names, model.alphabet, model.moves, model.bits))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        table = _symbols(model.alphabet)
        names = np.array([*model.names, UNKNOWN], object)
        for part in tb.slices(batches, "text"):
            best, score = np.full(part.num_rows, len(names) - 1), np.zeros(part.num_rows)
            if model.names:
                counts, letters = phrases(part.column("text"), model, table)
                size = np.maximum(pc.fill_null(pc.utf8_length(part.column("text")), 0).to_numpy(zero_copy_only=False), 1)
                cost = counts * model.bits[:, None] / size * 100
                weight = np.exp(cost.min(axis=0) - cost)
                best = np.where(letters > 0, cost.argmin(axis=0), best)
                score = np.where(letters > 0, 1 / weight.sum(axis=0), 0.0)
            yield pa.RecordBatch.from_pandas(
                pd.DataFrame({"doc_id": part.column("doc_id").to_pandas(integer_object_nulls=True),
                              "lang_pred": names[best], "score": score}),
                schema=pa.schema([part.schema.field("doc_id"), ("lang_pred", pa.string()), ("score", pa.float64())]),
                preserve_index=False)

    return (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"doc_id {kind}, lang_pred string, score double"))
