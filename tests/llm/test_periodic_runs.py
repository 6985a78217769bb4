"""Periodic runs against a plain search over every lag. All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from riskline.llm.periodic_runs import collapse_repeats, find_periodic, summarise_runs


def plain_search(words: list) -> list[tuple[int, int, int]]:
    found: dict = {}
    for lag in range(1, len(words) // 2 + 1):
        i = 0
        while i + lag < len(words):
            start = i
            while i + lag < len(words) and words[i] == words[i + lag]:
                i += 1
            if i > start and i - start + lag >= max(12, 2 * lag):
                found.setdefault((start, i - start + lag), lag)
            i += 1
    return sorted((start, size, lag) for (start, size), lag in found.items())


def test_runs_of_random_words_equal_plain_search():
    draw = random.Random(4)
    for _ in range(400):
        docs = []
        for _ in range(draw.randrange(1, 4)):
            words = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.choice([0, 5, 12, 40, 150]))]
            phrase = words[: draw.randrange(1, 30)]
            docs.append(words + phrase * draw.randrange(5) + words[:3])
        edges = np.cumsum([0] + [len(d) for d in docs])
        row = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
        found = find_periodic(np.array(sum(docs, []), np.uint64), row)
        expected = sorted((s + int(edges[k]), size, lag) for k, d in enumerate(docs) for s, size, lag in plain_search(d))
        assert sorted(zip(*(c.tolist() for c in found))) == expected


def test_one_repeated_word_stays_cheap():
    start, length, period = find_periodic(np.ones(100_000, np.uint64), np.zeros(100_000, np.int64))
    assert (start.tolist(), length.tolist(), period.tolist()) == ([0], [100_000], [1])


def test_texts_collapse_to_one_copy(spark):
    texts = [None, "", " \n ", "one", "go " * 12, "go " * 11, "é ü " * 9 + "end", "x\ta b c d\n" * 3 + "x a b", "a b " * 12]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate([*texts, *texts])], "doc_id long, text string, runs string, period int")
    found = {r.doc_id: r for r in collapse_repeats(docs).collect()}
    assert [found[k].collapsed for k in range(9)] == ["", "", "", "one", "go", " ".join(["go"] * 11), "é ü end", "x a b c d", "a b"]
    assert found[7].runs[0].asDict() == {"start": 0, "length": 18, "period": 5} and found[0].n_words == 0 and not found[0].runs
    summary = {r.doc_id: r for r in summarise_runs(docs).collect()}
    assert (summary[7].start, summary[7].length, summary[7].exponent_milli) == (0, 18, 3600)
    assert summary[5].n_runs == 0 and summary[5].start is None and summary[5].runs_sha256 == summary[0].runs_sha256
    assert collapse_repeats(docs.limit(0)).count() == 0
