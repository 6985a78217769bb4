"""Whole-document packing: exact round trips and limits kept. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from riskline.llm import tokens
from riskline.llm.best_fit import Sequence, best_fit, pack_whole, pieces


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("limits", [(2048, None, None), (2048, 3, None), (100, 5, 10_000)])
def test_every_capacity_holds(rule, limits):
    sequence = Sequence(*limits, rule=rule)
    sizes = np.sort(np.random.default_rng(3).integers(1, sequence.tokens, 3000))[::-1]
    chosen = best_fit(sizes, sequence)
    capacity = sequence.capacity()
    for need, most in zip((sizes, np.ones_like(sizes), sizes**2), capacity):
        assert np.bincount(chosen, need).max() <= most
    bins = chosen.max() + 1
    assert len(np.unique(chosen)) == bins and bins >= -(-sizes.sum() // sequence.tokens)


def test_few_sequences_are_needed():
    draw = np.random.default_rng(4)
    sizes = np.sort(np.minimum(draw.lognormal(5, 1.2, 20_000).astype(int) + 1, 2047))[::-1]
    assert best_fit(sizes).max() + 1 <= -(-sizes.sum() // 2048) * 1.002 + 1


def test_best_fit_takes_the_tightest_sequence():
    assert best_fit(np.array([1500, 1200, 800, 500, 48])).tolist() == [0, 1, 1, 0, 0]


def test_limits_without_room_are_refused():
    for wrong in (Sequence(10, 0), Sequence(10, 5, 99), Sequence(rule="first")):
        with pytest.raises(ValueError):
            wrong.capacity()


def test_only_longer_documents_are_cut():
    assert pieces(2048, 2048) == [(0, 2048)] and pieces(5, 2048) == [(0, 5)]
    assert pieces(5000, 2048) == [(0, 904), (904, 2048), (2952, 2048)] and pieces(4096, 2048) == [(0, 2048), (2048, 2048)]


def test_packed_pieces_rebuild_every_document(spark):
    draw = random.Random(2)
    texts = [None, "", " ", "a  b\n", "é" * 300, *[" ".join(draw.choices(["stone", "river", "é1"], k=draw.randrange(900))) for _ in range(60)],
             "word " * 9000]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate([*texts, *texts[:9]])], "doc_id long, text string, length string, place int")
    path = tokens.default_tokenizer()
    tokenizer = tokens.WordCache(tokens.tokenizer_json(path)).tokenizer
    found = pack_whole(docs, path).collect()
    for k, text in enumerate([*texts, *texts[:9]]):
        mine = sorted((r.piece, r.start, bytes(r.ids)) for r in found if r.doc_id == k)
        ids = np.frombuffer(b"".join(i for *_, i in mine), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(len(i) == 4 * 2048 for *_, i in mine[1:])
    sequences: dict = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.sequence_tokens))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, *_ in parts] == [sum(n for _, n, _ in parts[:k]) for k in range(len(parts))]
        assert {t for *_, t in parts} == {sum(n for _, n, _ in parts)} and parts[0][2] <= 2048
    total = sum(r.length for r in found)
    assert len(sequences) == -(-total // 2048)
    assert pack_whole(docs.limit(0), path).count() == 0
