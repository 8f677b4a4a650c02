"""Byte-level BPE: texts to token ids and back.

A vocabulary ranks byte strings.  BPE joins the two neighbouring tokens whose
union has the lowest rank, the leftmost ones on a tie, until nothing can be
joined.  A row of tokens is the encoding of its bytes exactly if every two
neighbours in it stay apart when encoded by themselves.  So the merges can be
compiled into a transducer that reads a text once, from left to right: it follows
every token that may have begun, with the token before it, and emits a token as
soon as all that may follow agree on it, which takes at most one token's length.
Its states are determinised when a text first reaches them.
"""

from __future__ import annotations

import base64
import codecs
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankline.llm import text_bytes as tb

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How a text is split into pieces that are encoded one by one: English contractions, words, numbers and other signs,
# each with a space before it, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts of more characters are split piece by piece, not at once, and long texts are decoded in blocks of tokens.
BLOCK = 1 << 20
MAX_STATES, MAX_PIECES, MAX_PAIRS = 1 << 18, 1 << 19, 1 << 20
ROOT = 0
NEVER = 1 << 40  # above all ranks


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks in a file of lines with a Base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merges(token: bytes, ranks: dict[bytes, int]) -> list[tuple[int, bytes, bytes]] | None:
    """How single bytes are joined to ``token``: after each step its rank, and the first and last part so far.

    None if joining them never gives the token.
    """
    parts = [token[i:i + 1] for i in range(len(token))]
    steps = [(-1, parts[0], parts[-1])]
    while len(parts) > 1:
        best, at = min((ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if best == NEVER:
            return None
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        steps.append((best, parts[0], parts[-1]))
    return steps


class Transducer:
    """Reads bytes and emits token ids; states and their moves are made when first needed.

    A state is a set of readings that are still possible.  Each has the last whole
    token, the place in the tree of tokens reached since then, and the tokens that
    it has over what all readings share, which is emitted already.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.tree: dict[int, int] = {}
        self.token_at: dict[int, int] = {}
        self.inner = {ROOT}
        for token, rank in ranks.items():
            node = ROOT
            for byte in token:
                self.inner.add(node)
                node = self.tree.setdefault(node << 8 | byte, len(self.tree) + 1)
            self.token_at[node] = rank
        self.steps: dict[int, list[tuple[int, bytes, bytes]] | None] = {}
        self.pairs: dict[int, bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.readings: list[tuple] = []
        self.ends: list[tuple[int, ...]] = []
        self.numbers: dict[tuple, int] = {}
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._number(((-1, ROOT, ()),))

    def _number(self, readings: tuple) -> int:
        if readings not in self.numbers:
            self.numbers[readings] = len(self.readings)
            self.readings.append(readings)
            self.ends.append(next(rest for _, node, rest in readings if node == ROOT))
        return self.numbers[readings]

    def _steps(self, token: int) -> list[tuple[int, bytes, bytes]] | None:
        if token not in self.steps:
            self.steps[token] = merges(self.tokens[token], self.ranks)
        return self.steps[token]

    def _apart(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before`` (-1: begin a text).

        Both are built side by side, the lowest rank first.  They stay apart if the
        parts that meet between them never have the lowest rank of all.
        """
        key = before << 32 | token
        if key in self.pairs:
            return self.pairs[key]
        right = self._steps(token)
        left = self._steps(before) if before >= 0 else [(-1, b"", b"")]
        apart, i, j = bool(left and right), 1, 1
        while apart:
            next_left = left[i][0] if i < len(left) else NEVER
            next_right = right[j][0] if j < len(right) else NEVER
            if before >= 0:
                across = self.ranks.get(left[i - 1][2] + right[j - 1][1], NEVER)
                apart = across >= next_left or across > next_right or across == NEVER
            if next_left == next_right == NEVER:
                break
            if next_left <= next_right:
                i += 1
            else:
                j += 1
        if len(self.pairs) > MAX_PAIRS:
            self.pairs.clear()
        self.pairs[key] = apart
        return apart

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        found = []
        for before, node, rest in self.readings[state]:
            below = self.tree.get(node << 8 | byte)
            if below is None:
                continue
            if below in self.inner:
                found.append((before, below, rest))
            token = self.token_at.get(below)
            if token is not None and self._apart(before, token):
                found.append((token, ROOT, (*rest, token)))
        shared = 0
        rests = [rest for _, _, rest in found]
        while all(len(rest) > shared and rest[shared] == rests[0][shared] for rest in rests):
            shared += 1
        readings = tuple((before, node, rest[shared:]) for before, node, rest in found)
        if len(self.readings) > MAX_STATES:
            self._forget()
            return self._number(readings), rests[0][:shared]
        move = self.moves[state << 8 | byte] = self._number(readings), rests[0][:shared]
        return move

    def __call__(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        out, state, moves = [], 0, self.moves
        for byte in piece:
            state, emitted = moves.get(state << 8 | byte) or self._move(state, byte)
            moves = self.moves
            if emitted:
                out += emitted
        return out + list(self.ends[state])


class Pieces(dict):
    """Token ids by piece; pieces are encoded when first asked for, and frequent ones found here from then on."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.encode = Transducer(ranks)

    def __missing__(self, piece: str) -> list[int]:
        ids = self.encode(piece.encode("utf-8"))
        if len(piece) < 100:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def encode(docs: DataFrame, ranks: dict[bytes, int], split: str = SPLIT) -> DataFrame:
    """(doc_id, tokens): the token ids of every whole text of ``docs``; a null text has none.

    Invalid UTF-8 counts as U+FFFD.  Every row gives a row, repeated ones too.  Each
    worker process compiles the vocabulary once and keeps its states and the
    pieces it has met, up to a fixed number, for its later tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex
        kept = shared.value
        if "pieces" not in kept:
            kept["pieces"] = Pieces(kept["ranks"])
        ids_of, pieces = kept["pieces"].__getitem__, regex.compile(split)
        for part in tb.slices(batches, "text"):
            ids = []
            for text in part.column("text").to_pylist():
                text = text or ""
                found = pieces.findall(text) if len(text) < BLOCK else (m.group() for m in pieces.finditer(text))
                ids.append(np.fromiter(chain.from_iterable(map(ids_of, found)), np.int32))
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), tokens], ["doc_id", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.make_valid_utf8(F.col("text").cast("string")).alias("text"))
    return texts.mapInArrow(run, f"doc_id {kind}, tokens array<int>")


def decoded(ids: np.ndarray, tokens: dict[int, bytes]) -> Iterator[str]:
    """The text of token ids, block by block.

    A block may end inside a character.  The decoder keeps its first bytes and
    gives the character with the next block; bytes that form none become U+FFFD.
    """
    reader = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(ids), BLOCK):
        yield reader.decode(b"".join(map(tokens.__getitem__, ids[at:at + BLOCK].tolist())))
    yield reader.decode(b"", final=True)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, tokens, text): the texts that the token ids of ``encoded`` stand for; null ids give an empty text.

    An id that the vocabulary lacks is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        if "tokens" not in kept:
            kept["tokens"] = {rank: token for token, rank in kept["ranks"].items()}
        for batch in batches:
            lists = batch.column("tokens")
            texts = ["".join(decoded(ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32), kept["tokens"]))
                     for ids in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "tokens").mapInArrow(run, f"doc_id {kind}, tokens array<int>, text string")
