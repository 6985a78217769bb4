"""Find license notices in texts: exact phrases, and lines or windows that contain a notice's words.

Each line of a text is a set of words, each notice template another. A line matches when it holds
at least ``CONTAINMENT`` of the template's words in any order, whatever stands between them. The
join is exact: words are ordered by how many lines of the whole corpus hold them, rarest first; a
matching line must hold one of the template's few rarest words (prefix filter), have enough words
(length filter), and after the first shared word enough of the template must be left (positional
filter). Only lines that pass are compared.

Notices are often wrapped. So windows of twice as many words as a template has are compared in the
same way wherever they reach over a line's end: all windows around each of its rarest words.

The templates are a short fixed list and travel to the texts; texts are not shuffled. Where the
words found for one template include another's, only the better match explains the line. Null and empty texts match nothing;
repeated rows are reported each; with no documents there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .textbytes import LETTERS_DIGITS, flat, lower, rolling, slices, span_hash, words

#: Phrases whose words stand one after another, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Short notices by label; a line needs their words, not their order.
TEMPLATES = (
    ("mit", "licensed under the mit license"),
    ("mit", "released under the mit license"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3"),
    ("agpl-3", "licensed under the gnu affero general public license version 3"),
    ("mpl-2", "subject to the terms of the mozilla public license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc0", "dedicated to the public domain under cc0 1 0 universal"),
)
CONTAINMENT = 0.9

SCAN_SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, blocks array<struct<line: long, label: string, containment: double>>"
)


def hashes_of(text: str) -> list[int]:
    """The hashes of a phrase's words, as texts' words are hashed."""
    return _hashes(pa.array([text]))[0].tolist()


def _hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and row of every word, and the line it stands in, counted through all texts."""
    data, starts = flat(texts)
    begin, end, row = words(lower(data), starts, LETTERS_DIGITS)
    opens = np.zeros(len(data) + 1, bool)
    opens[1:] = np.append(data == 10, False)[:-1]
    opens[starts] = True
    return span_hash(rolling(lower(data)), begin, end), row, np.cumsum(opens)[begin]


def _known(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """The place of each hash in the sorted vocabulary, or -1."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, -1)


def word_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """For each word of the vocabulary, how many lines of all texts hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for part in slices(batch):
                hashes, _, line = _hashes(part.column(1))
                word = _known(hashes, vocabulary)
                pairs = np.unique(line[word >= 0] * len(vocabulary) + word[word >= 0])
                total += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(vocabulary)), "lines": total})

    counts = np.zeros(len(vocabulary), np.int64)
    for r in docs.mapInArrow(run, "word long, lines long").groupBy("word").sum("lines").collect():
        counts[r[0]] = r[1]
    return counts


class Notices:
    """The templates as sets of words in corpus order, with what each filter needs."""

    def __init__(self, templates: tuple[tuple[str, str], ...], vocabulary: np.ndarray, counts: np.ndarray, least: float):
        rank = np.empty(len(vocabulary), np.int64)
        rank[np.lexsort((vocabulary, counts))] = np.arange(len(vocabulary))
        self.rank, self.least = rank, least
        self.sets = [(label, np.sort(rank[np.unique(_known(np.array(hashes_of(text), np.uint64), vocabulary))]))
                     for label, text in templates]
        self.need = [ceil(least * len(s) - 1e-9) for _, s in self.sets]
        self.window = [2 * len(hashes_of(text)) for _, text in templates]
        self.prefix = np.zeros(len(vocabulary), bool)
        for (_, s), need in zip(self.sets, self.need):
            self.prefix[s[: len(s) - need + 1]] = True

    def match(self, line: np.ndarray, size: int) -> list[tuple[str, float, set[int]]]:
        """Labels, containment and shared words for a line with these known words (distinct ranks, sorted) and ``size`` words."""
        found = []
        for (label, notice), need in zip(self.sets, self.need):
            if size < need or len(line) < need:
                continue
            shared = np.flatnonzero(np.isin(notice[: len(notice) - need + 1], line, assume_unique=True))
            if not len(shared) or len(notice) - shared[0] < need or len(line) - np.searchsorted(line, notice[shared[0]]) < need:
                continue
            held = notice[np.isin(notice, line, assume_unique=True)]
            if len(held) >= need:
                found.append((label, len(held) / len(notice), set(held.tolist())))
        return [(a, c, s) for a, c, s in found if not _explained(c, s, found)]

    def windows(self, k: int, rank: np.ndarray, hits: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple]:
        """The fullest window of template ``k`` around each hit, if it holds enough: (hit, first and last shared
        word, shared words). The hits' texts reach from word ``low`` to ``high``."""
        notice, need, size = self.sets[k][1], self.need[k], self.window[k]
        place = np.full(len(self.rank) + 1, -1)  # the last one is for other words
        place[notice] = np.arange(len(notice))
        for start in range(0, len(hits), 4096):
            part = slice(start, start + 4096)
            at = hits[part, None] + np.arange(1 - size, size)
            inside = (at >= low[part, None]) & (at < high[part, None])
            word = np.where(inside, place[rank[np.clip(at, 0, len(rank) - 1)]], -1)
            enough = (word >= 0).sum(axis=1) >= need
            at, word = at[enough], word[enough]
            held = np.zeros((len(at), size), np.int64)
            for j in range(len(notice)):
                seen = np.cumsum(np.pad(word == j, ((0, 0), (1, 0))), axis=1)
                held += seen[:, size:] > seen[:, :size]
            for i in np.flatnonzero((held >= need).any(axis=1)).tolist():
                shared = held[i].argmax() + np.flatnonzero(word[i, held[i].argmax() :][:size] >= 0)
                yield int(at[i, size - 1]), int(at[i, shared[0]]), int(at[i, shared[-1]]), set(notice[word[i, shared]].tolist())


def _explained(containment: float, shared: set[int], others: list[tuple[str, float, set[int]]]) -> bool:
    """Whether another match shares more words, or the same ones and has fewer left."""
    return any(shared < t or shared == t and containment < d for _, d, t in others)


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                  containment: float = CONTAINMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: phrase places, labels of both kinds, and the matching lines;
    a notice that is wrapped counts for the line it begins in."""
    texts = docs.selectExpr(f"cast(`{id_col}` as long) doc_id", f"cast(`{text_col}` as string) text")
    vocabulary = np.unique(np.array([h for _, text in templates for h in hashes_of(text)], np.uint64))
    notices = Notices(templates, vocabulary, word_frequencies(texts, vocabulary), containment)
    wanted = [(label, np.array(hashes_of(phrase), np.uint64)) for phrase, label in phrases.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield _scan(part, vocabulary, notices, wanted)

    return texts.mapInArrow(run, SCAN_SCHEMA)


def _wrapped(notices: Notices, rank: np.ndarray, hits: np.ndarray, row: np.ndarray, first: np.ndarray, line: np.ndarray,
             matches: dict[int, list[tuple[str, float, set[int]]]]) -> list[tuple[int, str, float]]:
    """First word, label and containment of notices that reach over a line's end; ``matches`` are those within lines."""
    found: list[tuple] = []
    for k, ((label, notice), need) in enumerate(zip(notices.sets, notices.need)):
        done = np.array([n for n, m in matches.items() if any(a == label for a, _, _ in m)], np.int64)
        at = hits[np.isin(rank[hits], notice[: len(notice) - need + 1])]
        at = at[~np.isin(line[at], done)]
        found += [(hit, begin, end, label, len(shared) / len(notice), shared)
                  for hit, begin, end, shared in notices.windows(k, rank, at, first[row[at]], first[row[at] + 1])
                  if line[begin] != line[end]]
    across: dict[int, list[tuple]] = {}
    for match in found:
        for n in np.unique(line[match[1] : match[2] + 1]).tolist():
            across.setdefault(n, []).append(match)
    kept: dict[tuple[int, str], float] = {}
    for hit, begin, _, label, containment, shared in found:
        n = int(line[hit])
        others = matches.get(n, []) + [m[3:] for m in across[n] if m[1] <= hit <= m[2]]
        if not _explained(containment, shared, others):
            kept[begin, label] = max(containment, kept.get((begin, label), 0.0))
    return [(begin, label, containment) for (begin, label), containment in sorted(kept.items())]


def _scan(part: pa.RecordBatch, vocabulary: np.ndarray, notices: Notices, wanted: list[tuple[str, np.ndarray]]) -> pa.RecordBatch:
    hashes, row, line = _hashes(part.column(1))
    n = part.num_rows
    first = np.searchsorted(row, np.arange(n + 1))
    places: dict[int, list[tuple[int, str]]] = {}
    for label, phrase in wanted:
        last = len(hashes) - len(phrase) + 1
        if last <= 0:
            continue
        at = np.flatnonzero(hashes[:last] == phrase[0])
        for k in range(1, len(phrase)):
            at = at[hashes[at + k] == phrase[k]]
        for k in at[row[at] == row[at + len(phrase) - 1]].tolist():
            places.setdefault(int(row[k]), []).append((k - int(first[row[k]]), label))
    word = _known(hashes, vocabulary)
    rank = np.where(word >= 0, notices.rank[word], -1)
    hit = (rank >= 0) & notices.prefix[rank]
    blocks: dict[int, list[dict]] = {}
    matches: dict[int, list[tuple[str, float, set[int]]]] = {}
    for k in np.unique(line[hit]).tolist():
        low, high = np.searchsorted(line, k), np.searchsorted(line, k, side="right")
        held = np.unique(rank[low:high])
        doc = int(row[low])
        number = k - int(line[first[doc]])
        matches[k] = notices.match(held[held >= 0], high - low)
        blocks.setdefault(doc, []).extend({"line": number, "label": a, "containment": c}
                                          for a, c in sorted({(a, c) for a, c, _ in matches[k]}))
    for at, label, containment in _wrapped(notices, rank, np.flatnonzero(hit), row, first, line, matches):
        doc = int(row[at])
        blocks.setdefault(doc, []).append({"line": int(line[at] - line[first[doc]]), "label": label, "containment": containment})
    base = [sorted(places.get(k, [])) for k in range(n)]
    more = [blocks.get(k, []) for k in range(n)]
    labels = [{a for _, a in b} for b in base]
    return pa.RecordBatch.from_pydict({
        "doc_id": part.column(0), "n_words": np.diff(first), "n_base": [len(b) for b in base],
        "first_word": pa.array([b[0][0] if b else None for b in base], pa.int64()),
        "last_word": pa.array([b[-1][0] if b else None for b in base], pa.int64()),
        "base_labels": [",".join(sorted(s)) for s in labels],
        "labels": [",".join(sorted(s | {m["label"] for m in b})) for s, b in zip(labels, more)],
        "score": [1.0 if b else max((m["containment"] for m in c), default=0.0) for b, c in zip(base, more)],
        "blocks": pa.array(more, pa.list_(pa.struct([("line", pa.int64()), ("label", pa.string()), ("containment", pa.float64())]))),
    })


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet")).drop("blocks")
