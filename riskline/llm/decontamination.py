"""Find benchmark passages in documents by greedy string tiling, whole or reordered.

A document and a benchmark item that share a seed (five consecutive words, compared by running
hash) are tiled: the longest common run of words is marked first, then the longest among what is
left, until no unmarked run of seed length remains. Tiles never overlap on either side, so the
marked share of the item's words, its coverage, also counts passages whose sentences were moved.

The benchmark is read in blocks of bounded size, which travel to the documents. Documents are
neither shuffled nor grouped; a passage that stands in a third of them costs each of them its own
tiling and nothing more. Words are runs of letters and digits without regard to case, so
punctuation wrapped around them does not hide a passage.

Null and empty texts match nothing, nor do items with fewer words than a seed: they prove nothing.
Repeated items or documents are judged one by one. An empty table on either side leaves every
document clean.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from .textbytes import LETTERS_DIGITS, flat, rolling, shingles, slices, span_hash, words

SEED_WORDS = 5
#: Share of an item's words that tiles must cover.
COVERAGE = 0.8
#: Benchmark text that travels to the tasks at once; a larger benchmark takes more passes.
BLOCK_BYTES = 16 << 20

MATCH_SCHEMA = "doc_id long, item_id long, coverage double, covered_words long, item_words long, tiles long, longest long"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the texts, and the row that each word stands in."""
    data, starts = flat(pc.utf8_lower(texts))
    begin, end, row = words(data, starts, LETTERS_DIGITS)
    return span_hash(rolling(data), begin, end), row


def tile(runs: list[tuple[int, int, int]], least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles among maximal common runs (length, place in the item, place in the text).

    The longest run comes first, ties by place. What an earlier tile leaves of a run goes back
    among the candidates while it is at least ``least`` long.
    """
    heap = [(-n, i, j) for n, i, j in runs]
    heapq.heapify(heap)
    item, text, tiles = set(), set(), []
    while heap:
        n, i, j = heapq.heappop(heap)
        free = [i + k not in item and j + k not in text for k in range(-n)]
        if all(free):
            tiles.append((-n, i, j))
            item.update(range(i, i - n))
            text.update(range(j, j - n))
            continue
        k = 0
        while k < len(free):
            if not free[k]:
                k += 1
                continue
            end = free.index(False, k) if False in free[k:] else len(free)
            if end - k >= least:
                heapq.heappush(heap, (k - end, i + k, j + k))
            k = end
    return tiles


class Benchmark:
    """Seeds of a block of benchmark items, ready to be joined with the seeds of texts."""

    def __init__(self, items: pa.Table, seed: int):
        self.seed = seed
        hashes, row = word_hashes(items.column(1).combine_chunks())
        self.ids = items.column(0).to_pylist()
        self.size = np.bincount(row, minlength=len(self.ids))
        first = np.cumsum(self.size) - self.size
        keys, at = shingles(hashes, row, seed)
        order = np.argsort(keys, kind="stable")
        self.keys, at = keys[order], at[order]
        self.item, self.place = row[at], at - first[row[at]]

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
        """(row of the text, row of the item, tiles) for all that share a seed."""
        hashes, row = word_hashes(texts)
        first = np.searchsorted(row, np.arange(len(texts)))
        found, at = shingles(hashes, row, self.seed)
        low, high = np.searchsorted(self.keys, found), np.searchsorted(self.keys, found, side="right")
        shared = high > low
        at, low, times = at[shared], low[shared], (high - low)[shared]
        if not len(at):
            return
        k = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        at = np.repeat(at, times)
        place = self.place[k]
        doc, item, diagonal, place = hits = np.stack([row[at], self.item[k], at - first[row[at]] - place, place])
        order = np.lexsort((place, diagonal, item, doc))
        doc, item, diagonal, place = hits[:, order]
        breaks = np.flatnonzero(np.diff(doc) | np.diff(item) | np.diff(diagonal) | (np.diff(place) != 1)) + 1
        begin, end = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(doc)]])
        runs = defaultdict(list)
        for b, e in zip(begin.tolist(), end.tolist()):
            runs[int(doc[b]), int(item[b])].append((e - b + self.seed - 1, int(place[b]), int(place[b] + diagonal[b])))
        for (d, i), common in runs.items():
            yield d, i, tile(common, self.seed)


def benchmark_blocks(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                     limit: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """The benchmark's distinct (id, text) rows in blocks of about ``limit`` bytes; no block is ever larger by
    more than one item."""
    rows = items.selectExpr(f"cast(`{id_col}` as long) item_id", f"cast(`{text_col}` as string) text").where(
        "text is not null")
    schema = pa.schema([("item_id", pa.int64()), ("text", pa.string())])
    block, size = [], 0
    for item_id, text in rows.toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= limit:
            yield pa.table([list(c) for c in zip(*block)], schema=schema)
            block, size = [], 0
    if block:
        yield pa.table([list(c) for c in zip(*block)], schema=schema)


def benchmark_matches(docs: DataFrame, items: DataFrame, seed: int = SEED_WORDS, coverage: float = COVERAGE,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row and benchmark item whose words its tiles cover to ``coverage`` or more."""
    schema = pa.schema([(n, pa.float64() if n == "coverage" else pa.int64()) for n in (
        "doc_id", "item_id", "coverage", "covered_words", "item_words", "tiles", "longest")])

    def scan(block: pa.Table):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Benchmark(block, seed)
            for batch in batches:
                rows = []
                for part in slices(batch):
                    ids = part.column(0)
                    for d, i, tiles in known.matches(part.column(1)):
                        covered, size = sum(t[0] for t in tiles), int(known.size[i])
                        if covered >= coverage * size:
                            rows.append((ids[d].as_py(), known.ids[i], covered / size, covered, size, len(tiles),
                                         max(t[0] for t in tiles)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                                     schema=schema)

        return run

    texts = docs.selectExpr(f"cast(`{id_col}` as long) doc_id", f"cast(`{text_col}` as string) text")
    found = [texts.mapInArrow(scan(block), MATCH_SCHEMA) for block in benchmark_blocks(items)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], MATCH_SCHEMA)


def drop_contaminated(docs: DataFrame, items: DataFrame, seed: int = SEED_WORDS, coverage: float = COVERAGE,
                      text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, without those that hold a benchmark item."""
    column = docs.columns.index(text_col)

    def scan(block: pa.Table):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Benchmark(block, seed)
            for batch in batches:
                for part in slices(batch, column):
                    clean = np.ones(part.num_rows, bool)
                    for d, i, tiles in known.matches(part.column(column)):
                        clean[d] &= sum(t[0] for t in tiles) < coverage * known.size[i]
                    yield part.filter(pa.array(clean))

        return run

    for block in benchmark_blocks(items):
        docs = docs.mapInArrow(scan(block), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with how much of each item they cover."""
    return benchmark_matches(spark.read.parquet(f"{root}/documents.parquet"),
                             spark.read.parquet(f"{root}/benchmark.parquet"))
