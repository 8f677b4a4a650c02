"""Source targets, shard quotas and the texts drawn."""

from __future__ import annotations

import numpy as np
import pytest

from rankline.llm import mixing


def test_targets_stop_at_the_cap():
    got = mixing.targets([100, 100, 1000], [3, 1, 2], 1800, 2)
    assert got == [200, 200, 1400]
    assert mixing.targets([100, 0, 100], [1, 1, 1], 150, 2) == [75, 0, 75]
    assert sum(mixing.targets([10, 20, 30, 40], [3, 1, 2, 3], 150, 2)) == pytest.approx(150)


def test_shards_share_all_blocks_evenly():
    quotas = np.array([1000, 10, 0, 333])
    shards = mixing.shard_quotas(quotas, 7)
    assert (shards.sum(axis=0) == quotas).all() and (shards >= 0).all()
    assert np.ptp(shards.sum(axis=1)) <= 3
    assert (mixing.shard_quotas(quotas, 7) == shards).all()


def test_draws_from_many_blocks_follow_the_same_law():
    random = np.random.default_rng(1)
    held = np.array([300, 40, 0, 160])
    for limit in (10 ** 9, 50):  # all at once, and as for very many blocks
        draws = np.array([mixing.drawn(random, held, 200, limit) for _ in range(4000)])
        assert (draws.sum(axis=1) == 200).all() and (draws >= 0).all() and (draws <= held).all()
        mean = 200 * held / 500
        assert draws.mean(axis=0) == pytest.approx(mean, abs=0.6)
        assert draws.var(axis=0) == pytest.approx(mean * (1 - held / 500) * 300 / 499, rel=0.12, abs=0.01)


def test_quotas_of_a_very_large_corpus():
    quotas = np.array([7 * 10 ** 12, 12, 10 ** 11])
    shards = mixing.shard_quotas(quotas, 8)
    assert (shards.sum(axis=0) == quotas).all() and np.ptp(shards.sum(axis=1)) <= 3
    assert 0 < np.ptp(shards[:, 0]) < 10 ** 8  # by chance, not in proportion


def test_mix_meets_targets_and_repeats(spark, words):
    rows = [(i, " ".join(words(i, 20 + i % 300)), f"s{i % 4}" if i % 4 else None) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, block_words=64, shard_blocks=50)
    taken = mixing.taken_words(mix).collect()
    for source in {r.source for r in taken}:
        own = [r for r in taken if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 64
    assert all(r.taken <= 2 * r.size for r in taken)
    dealt = {(r.doc_id, s.shard): s.n_words for r in taken for s in r.shards}
    drawn = mix.draws.groupBy("doc_id", "shard").agg({"n_words": "sum"}).collect()
    assert dealt == {(r[0], r[1]): r[2] for r in drawn} and len({shard for _, shard in dealt}) > 1
    assert sorted(taken) == sorted(mixing.taken_words(mixing.mix_sources(docs, block_words=64, shard_blocks=50)).collect()) \
        if None not in {r.source for r in taken} else True
    drawn = mixing.mixed_texts(docs, mix).collect()
    text = {i: t.split() for i, t, _ in rows}
    assert all(r.text.split() == text[r.doc_id][r.first_word:r.first_word + 64] for r in drawn)
    assert len({(r.shard, r.position) for r in drawn}) == len(drawn) == len({(r.doc_id, r.first_word, r.copy) for r in drawn})


def test_mix_of_odd_rows(odd_docs, no_docs):
    taken = mixing.taken_words(mixing.mix_sources(odd_docs)).collect()
    assert len(taken) == 9  # the repeated row counts once
    assert all(r.taken == 0 for r in taken if r.doc_id in (1, 2, 3))
    assert mixing.taken_words(mixing.mix_sources(no_docs)).count() == 0
