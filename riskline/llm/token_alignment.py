"""Align the tokens of two tokenizers and count, over all documents, which of them meet.

Both tokenizers cut the same bytes. Places where tokens of both end cut a text into groups; within a
group, every pair of tokens whose bytes overlap is linked. How many documents link a pair tells which
tokens correspond, for instance to carry embeddings over to another vocabulary.

Counting must not gather documents by token, since some tokens stand in nearly all of them:

1. Documents are aligned in blocks. Both tokenizers always split before a lone space, so a word's
   alignment is worked out once and looked up afterwards. A block keeps its links in compressed form.
2. Each block's pairs, with the number of its documents that hold them, are cut by the low digits of the
   first token's id into sorted, zstd-compressed runs, which are all that is shuffled.
3. The runs of one part are merged with a heap. They are ordered by first token, so once its pairs have
   passed, their totals and the largest of them are known.
4. Each run gets its totals back, in its own order, and every block adds up what its documents need.

Null and empty texts, and texts that either tokenizer does not give back exactly, have no tokens. Repeated
rows count as documents of their own. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .textbytes import slices
from .tokens import LETTERS, LONE_SPACE, WordCache, default_tokenizer, tokenizer_json

#: Text bytes and documents of a block.
BLOCK_BYTES = 4 << 20
BLOCK_DOCS = 1 << 14
#: Parts that the first token's id is dealt to by its low digits.
PARTS = 256
#: Bits of a second token's id in a pair.
LOW = 20

DOC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")


def _split(text: str | None) -> list[str]:
    """What follows each lone space, once a space stands before the text."""
    if not text:
        return []
    if text[0] != " " and "  " not in text:
        return text.split(" ")
    first, *words = LONE_SPACE.split(f" {text}")
    return [first[1:], *words] if first else words


class Aligner:
    """Numbers words and keeps each one's alignment; ``bad`` marks words that a tokenizer changes."""

    #: Words remembered at most, about; beyond it the memory starts anew. It has no effect on results.
    LIMIT = 500_000

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor

        self.first, self.second = WordCache(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.first.tokenizer.encode_special_tokens = True
        letters = {chr(c): bytes([b]) for b, c in LETTERS.items()}
        letters |= {chr(b): bytes([b]) for b in range(256) if b not in LETTERS}
        vocabulary = self.first.tokenizer.get_vocab(with_added_tokens=True)
        first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            first_bytes[k] = b"".join(letters.get(c, c.encode()) for c in token)
        names = [self.second.id_to_piece(k) for k in range(self.second.get_piece_size())]
        second_bytes = [bytes([int(n[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", n) else n.replace("▁", " ").encode() for n in names]
        self.space = self.second.piece_to_id("▁")
        self.bytes = [np.array(table, object) for table in (first_bytes, second_bytes)]
        self.sizes = [np.array([len(t) for t in table]) for table in (first_bytes, second_bytes)]
        # Each id as text, with the mark that follows it within a group and at a group's end.
        self.within, self.closing = ([np.array([f"{k}{mark}" for k in range(len(t))], object) for t, mark in zip(self.sizes, marks)]
                                     for marks in (",,", "|;"))
        self.forget()

    @staticmethod
    @lru_cache(maxsize=1)
    def shared(byte_level: str, pieces: bytes) -> Aligner:
        """One aligner for all tasks that a Python worker runs."""
        return Aligner(byte_level, pieces)

    def forget(self) -> None:
        """Start anew with no words known."""
        self.known: dict[str, int] = {}
        self.groups: list[str] = []  # a word's groups as text, each with a mark at its end
        self.bad, self.pairs, self.ends = array("b"), array("q"), array("q", [0])
        self.counts = {name: array("q") for name in DOC_COLUMNS}

    def learn(self, words: list[str]) -> None:
        """Align words that are not known, each with the space before it."""
        encoded = [self.first.__missing__(w) for w in words]
        self.first.clear()
        rows = np.arange(len(words))
        sides = [(np.frombuffer(b"".join(encoded), "<u4").astype(np.int64), np.array([len(e) // 4 for e in encoded]))]
        found = [ids or [self.space] for ids in self.second.encode(words, num_threads=1)]
        sides.append((np.fromiter(chain.from_iterable(found), np.int64), np.array([len(f) for f in found])))
        raw = [f" {w}".encode() for w in words]
        bad = np.zeros(len(words), bool)
        for (ids, size), table in zip(sides, self.bytes):
            parts, edges = table[ids].tolist(), np.cumsum(size).tolist()
            bad |= np.array([b"".join(parts[a:b]) != r for a, b, r in zip([0, *edges], edges, raw)], bool)
        # All words but the bad ones end to end: their tokens' rows and ends, for both sides.
        row_a, row_b = (np.repeat(rows, size) for _, size in sides)
        (a, row_a), (b, row_b) = ((ids[~bad[row]], row[~bad[row]]) for (ids, _), row in zip(sides, (row_a, row_b)))
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        low = np.searchsorted(end_b, end_a - self.sizes[0][a], side="right")
        links = np.searchsorted(end_b, end_a) + 1 - low
        other = np.arange(links.sum()) + np.repeat(low - (np.cumsum(links) - links), links)
        per_word = np.bincount(row_a, links, len(words)).astype(np.int64)
        # A group ends where tokens of both sides end; its tokens are written side by side.
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        group = np.concatenate([2 * np.searchsorted(cuts, end_a), 2 * np.searchsorted(cuts, end_b) + 1])
        closes = np.concatenate([np.diff(g, append=-1) != 0 for g in (group[: len(a)], group[len(a) :])])
        text = np.concatenate([np.where(closes[: len(a)], self.closing[0][a], self.within[0][a]),
                               np.where(closes[len(a) :], self.closing[1][b], self.within[1][b])])
        text = text[np.argsort(group, kind="stable")].tolist()
        tokens = np.bincount(row_a, minlength=len(words)) + np.bincount(row_b, minlength=len(words))
        edges = np.cumsum(tokens).tolist()

        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += ["".join(text[low:high]) for low, high in zip([0, *edges], edges)]
        self.bad.frombytes(bad.astype(np.int8).tobytes())
        self.ends.frombytes((len(self.pairs) + np.cumsum(per_word)).tobytes())
        self.pairs.frombytes((np.repeat(a, links) << LOW | b[other]).tobytes())
        groups = np.bincount(row_a[np.searchsorted(end_a, cuts)], minlength=len(words))
        for name, values in zip(DOC_COLUMNS, (sides[0][1], sides[1][1], groups, per_word)):
            self.counts[name].frombytes(values.astype(np.int64).tobytes())

    def numbers(self, texts: pa.Array) -> list[list[int]]:
        """The numbers of each text's words; none if it is empty, or if a tokenizer changes it."""
        if len(self.known) > self.LIMIT:
            self.forget()
        split = [_split(text.as_py()) for text in texts]
        if new := list(set().union(*split) - self.known.keys()):
            self.learn(new)
        found = [list(map(self.known.__getitem__, words)) for words in split]
        return [[] if any(map(self.bad.__getitem__, numbers)) else numbers for numbers in found]

    def links(self, word: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(doc, pair, times) for every pair that a document links, given the number and document of each word."""
        key, times = np.unique(doc << 32 | word, return_counts=True)
        doc, word = key >> 32, key & 0xFFFFFFFF
        ends = np.frombuffer(self.ends, np.int64)
        size = ends[word + 1] - ends[word]
        at = np.arange(size.sum()) + np.repeat(ends[word] - (np.cumsum(size) - size), size)
        return np.repeat(doc, size), np.frombuffer(self.pairs, np.int64)[at], np.repeat(times, size)


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays of equal length, compressed; the first one, which rises, by its steps."""
    import zstandard

    first = np.diff(arrays[0], prepend=0)
    return zstandard.compress(b"".join(np.ascontiguousarray(a, "<i8" if k == 0 else "<u4") for k, a in enumerate((first, *arrays[1:]))), 1)


def _unpack(data: bytes, others: int) -> list[np.ndarray]:
    import zstandard

    raw = zstandard.decompress(data)
    n = len(raw) // (8 + 4 * others)
    rest = np.frombuffer(raw, "<u4", n * others, 8 * n).reshape(others, n)
    return [np.cumsum(np.frombuffer(raw, "<i8", n)), *(r.astype(np.int64) for r in rest)]


def align_documents(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The groups of every document as text: ``a1,a2|b1;a3|b2,b3`` for the ids of both tokenizers in order."""
    first, second = tokenizer_json(byte_level), Path(pieces).read_bytes()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.shared(first, second)
        for batch in batches:
            for part in slices(batch, limit=BLOCK_BYTES):
                groups = ["".join([aligner.groups[k] for k in found])[:-1] for found in aligner.numbers(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(groups, pa.string())], names=["doc_id", "groups"])

    return _texts(docs, id_col, text_col).mapInArrow(align, "doc_id long, groups string")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.selectExpr(f"cast(`{id_col}` as long) doc_id", f"cast(`{text_col}` as string) text")


BLOCK_SCHEMA = ("block long, doc_id array<long>, " + ", ".join(f"{c} array<long>" for c in DOC_COLUMNS) +
                ", groups_sha256 array<string>, links binary, runs array<struct<part: int, pairs: binary>>")


def align_blocks(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per block of documents: their figures, their links, and the runs of pairs to be counted."""
    first, second = tokenizer_json(byte_level), Path(pieces).read_bytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.shared(first, second)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for wide in slices(batch, limit=BLOCK_BYTES):
                for at in range(0, wide.num_rows, BLOCK_DOCS):
                    yield one(aligner, wide.slice(at, BLOCK_DOCS), block)
                    block += 1

    def one(aligner: Aligner, part: pa.RecordBatch, block: int) -> pa.RecordBatch:
        found = aligner.numbers(part.column(1))
        digests = [hashlib.sha256("".join([aligner.groups[k] for k in f])[:-1].encode()).hexdigest() if f else "" for f in found]
        size = [len(f) for f in found]
        word, doc = np.fromiter(chain.from_iterable(found), np.int64), np.repeat(np.arange(len(size)), size)
        figures = [np.bincount(doc, np.frombuffer(aligner.counts[c], np.int64)[word], len(size)).astype(np.int64) for c in DOC_COLUMNS]
        holder, pair, times = aligner.links(word, doc)
        # Pairs in the order of their parts, then of first and second token.
        pair = (pair >> LOW) % PARTS << 44 | pair
        known, index = np.unique(pair, return_inverse=True)
        key, entry = np.unique(holder * max(len(known), 1) + index, return_inverse=True)
        times = np.bincount(entry, times, len(key)).astype(np.int64)
        documents = np.bincount(key % max(len(known), 1), minlength=len(known))
        edges = np.searchsorted(known, np.arange(PARTS + 1) << 44)
        runs = [{"part": p, "pairs": _pack(known[a:b] & (1 << 44) - 1, documents[a:b])}
                for p, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())) if a < b]
        values = [[block], [part.column(0).to_pylist()], *([f.tolist()] for f in figures), [digests], [_pack(key, times)], [runs]]
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, schema)], schema=schema)

    run = pa.struct([("part", pa.int32()), ("pairs", pa.binary())])
    schema = pa.schema([("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), *((c, pa.list_(pa.int64())) for c in DOC_COLUMNS),
                        ("groups_sha256", pa.list_(pa.string())), ("links", pa.binary()), ("runs", pa.list_(run))])
    return _texts(docs, id_col, text_col).mapInArrow(rows, BLOCK_SCHEMA)


def merge_runs(runs: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first token, its second tokens, documents that link them) over all runs, by first token."""
    def sides(number: int, data: bytes) -> Iterator[tuple]:
        pair, documents = _unpack(data, 1)
        side = pair >> LOW
        edges = np.flatnonzero(np.diff(side, prepend=-1, append=-1)).tolist()
        for a, b in zip(edges[:-1], edges[1:]):
            yield int(side[a]), number, pair[a:b] & (1 << LOW) - 1, documents[a:b]

    for side, parts in groupby(heapq.merge(*(sides(k, r) for k, r in enumerate(runs)), key=lambda s: s[:2]), key=lambda s: s[0]):
        parts = list(parts)
        other, at = np.unique(np.concatenate([p[2] for p in parts]), return_inverse=True)
        yield side, other, np.bincount(at, np.concatenate([p[3] for p in parts])).astype(np.int64)


def _merged(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every pair of the runs, its documents, and whether they are the most of its first token."""
    pairs, totals, best = [], [], []
    for side, other, documents in merge_runs(runs):
        pairs.append(side << LOW | other)
        totals.append(documents)
        best.append(documents == documents.max())
    return np.concatenate(pairs), np.concatenate(totals), np.concatenate(best)


def _whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[int], list[bytes]]]:
    """(part, blocks, runs) of rows that are sorted by part."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for part, group in groupby(rows, key=lambda r: r[0]):
        _, blocks, runs = zip(*group)
        yield part, list(blocks), list(runs)


def _by_part(blocks: DataFrame) -> DataFrame:
    runs = blocks.select("block", F.explode("runs").alias("run")).select("run.part", "block", "run.pairs")
    return runs.repartition("part").sortWithinPartitions("part", "block")


def token_pairs(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """One row per pair of linked tokens: how many documents link them, and whether no other pair of ``a_id`` has more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, runs in _whole_parts(batches):
            pair, documents, best = _merged(runs)
            yield pa.RecordBatch.from_arrays([pa.array(pair >> LOW), pa.array(pair & (1 << LOW) - 1), pa.array(documents), pa.array(best)],
                                             names=["a_id", "b_id", "documents", "best"])

    return _by_part(align_blocks(docs, byte_level, pieces)).mapInArrow(count, "a_id long, b_id long, documents long, best boolean")


def alignment_figures(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document row: tokens, groups and links, how many links are the commonest of their first token (``n_best``),
    the sum of the links' counts over all documents (``count_sum``), and a digest of the groups ('' without tokens)."""
    blocks = stored(align_blocks(docs, byte_level, pieces, id_col, text_col), "aligned-blocks")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, numbers, runs in _whole_parts(batches):
            pair, documents, best = _merged(runs)
            for block, run in zip(numbers, runs):
                at = np.searchsorted(pair, _unpack(run, 1)[0])
                totals = _pack(2 * documents[at] + best[at])
                yield pa.RecordBatch.from_pydict({"block": [block], "part": pa.array([part], pa.int32()), "totals": [totals]})

    answers = _by_part(blocks).mapInArrow(answer, "block long, part int, totals binary").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("part", "totals"))).alias("answers"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, *figures, digests, links, answers = (c[k] for c in batch.columns)
                totals = np.concatenate([np.zeros(0, np.int64), *(_unpack(a["totals"], 0)[0] for a in answers.as_py() or [])])
                key, times = _unpack(links.as_py(), 1)
                doc, pair = np.divmod(key, max(len(totals), 1))
                sums = [np.bincount(doc, times * w[pair], len(ids)).astype(np.int64) for w in (totals & 1, totals >> 1)]
                yield pa.RecordBatch.from_arrays([ids.values, *(f.values for f in figures), *map(pa.array, sums), digests.values], names=names)

    names = ["doc_id", *DOC_COLUMNS, "n_best", "count_sum", "groups_sha256"]
    return blocks.drop("runs").join(answers, "block", "left").select("doc_id", *DOC_COLUMNS, "groups_sha256", "links", "answers").mapInArrow(
        add_up, ", ".join(f"{n} {'string' if n == 'groups_sha256' else 'long'}" for n in names))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a piece tokenizer align on every document."""
    path = Path(default_tokenizer())
    return alignment_figures(spark.read.parquet(f"{root}/documents.parquet"), str(path), str(path.with_name("piece_bpe_32k.model")))
