import os
import random

import pytest
import tiktoken

from rankline.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_pieces_are_encoded_as_by_joining_neighbours(ranks):
    library = tiktoken.Encoding("test", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    encode = bpe.Transducer(ranks)
    for _ in range(5000):
        letters = rng.choice(["ab", "theings", "aeiouéèlrst", "0123", "日本語のテスト", "абвгд", "=-*#", "\n\t "])
        text = "".join(rng.choice(letters) for _ in range(rng.randint(1, 40)))
        assert encode(text.encode()) == library.encode_ordinary(text)


def test_vocabularies_whose_tokens_can_be_joined_in_several_ways():
    rng = random.Random(2)
    for _ in range(300):
        tokens = [b"a", b"b", b"c"]
        while len(tokens) < 16:
            joined = rng.choice(tokens) + rng.choice(tokens)
            if joined not in tokens:
                tokens.append(joined)
        ranks = {token: rank for rank, token in enumerate(tokens)} | {bytes([i]): 100 + i for i in range(256) if i not in b"abc"}
        library = tiktoken.Encoding("test", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={})
        encode = bpe.Transducer(ranks)
        for _ in range(30):
            text = "".join(rng.choice("abc") for _ in range(rng.randint(1, 30)))
            assert encode(text.encode()) == library.encode_ordinary(text)


def test_forgotten_states_are_made_again(ranks, library, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_STATES", 5)
    text = "unbelievablyinterconnected" * 3
    assert bpe.Transducer(ranks)(text.encode()) == library.encode_ordinary(text)


def test_documents_come_back_whole(spark, odd_docs, ranks, library):
    rows = bpe.decode(bpe.encode(odd_docs, ranks), ranks).collect()
    texts = sorted((r.doc_id, r.text or "") for r in odd_docs.collect())
    assert sorted((r.doc_id, r.text) for r in rows) == texts
    assert sorted((r.doc_id, r.tokens) for r in rows) == sorted((i, library.encode_ordinary(text)) for i, text in texts)


def test_empty_table(no_docs, ranks):
    assert bpe.decode(bpe.encode(no_docs, ranks), ranks).collect() == []


def test_characters_across_blocks(ranks, library, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK", 1)
    import numpy as np
    text = "naïve 🦜 𠮷𠮟"
    tokens = {rank: token for token, rank in ranks.items()}
    assert "".join(bpe.decoded(np.array(library.encode_ordinary(text)), tokens)) == text
    assert "".join(bpe.decoded(np.array([ranks[b"\xf0"], ranks[b"a"]]), tokens)) == "�a"
