"""Pack tokenised documents into training windows of near-equal load.

Each document is encoded whole and closed by an end token. Its full windows stand alone; the
rest is cut into short pieces, which are dealt to windows by Karmarkar-Karp multiway
differencing. That method keeps a heap of partial partitions and always merges the two with the
largest spread, heaviest windows against lightest, so imbalances cancel. If a window still
exceeds the capacity, the pieces are dealt again to more windows.

Packing needs no shuffle: every task packs its own documents in groups of bounded size, so
neither a hot source nor a very long document gathers anywhere. Null and empty texts consist of
the end token alone; repeated rows are packed as often as they occur; an empty table gives no
rows.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from .tokens import WordCache, tokenizer_json

CAPACITY = 1024
#: Longest piece that a document's rest is cut into: short pieces let loads meet closely.
PIECE = 256
#: Tokens gathered before they are packed together (128 windows).
GROUP_TOKENS = 128 * CAPACITY

PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "sequence_tokens long, ids binary"
)


def differencing(sizes: np.ndarray, bins: int) -> np.ndarray:
    """The bin (0 to ``bins`` - 1) of each size, by Karmarkar-Karp multiway differencing.

    Equal spreads merge in the order of the sizes given, so the result is deterministic.
    """
    if len(sizes) == 0 or bins == 1:
        return np.zeros(len(sizes), np.int64)
    empty = -1
    left, right = [], []  # a node joins the contents of two slots; nodes under len(sizes) are the sizes themselves
    heap = []
    for k, size in enumerate(sizes.tolist()):
        loads, slots = np.zeros(bins, np.int64), np.full(bins, empty, np.int64)
        loads[-1], slots[-1] = size, k
        heap.append((-size, k, loads, slots))
    heapq.heapify(heap)
    node = order = len(sizes)
    while len(heap) > 1:
        _, _, loads, slots = heapq.heappop(heap)
        _, _, more, others = heapq.heappop(heap)
        loads, others = loads + more[::-1], others[::-1]
        both = np.flatnonzero((slots != empty) & (others != empty))
        merged = np.where(slots == empty, others, slots)
        left.append(slots[both])
        right.append(others[both])
        merged[both] = np.arange(node, node + len(both))
        node += len(both)
        by_load = np.argsort(loads, kind="stable")
        loads, merged = loads[by_load], merged[by_load]
        loads = loads - loads[0]
        heapq.heappush(heap, (-int(loads[-1]), order, loads, merged))
        order += 1
    slots = heap[0][3]
    bin_of = np.zeros(node, np.int64)
    bin_of[slots[slots != empty]] = np.flatnonzero(slots != empty)
    lefts, rights = np.concatenate(left or [slots[:0]]), np.concatenate(right or [slots[:0]])
    for k in range(len(lefts) - 1, -1, -1):
        bin_of[lefts[k]] = bin_of[rights[k]] = bin_of[len(sizes) + k]
    return bin_of[: len(sizes)]


def windows(sizes: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, int]:
    """A window for each size and their number: the fewest, or more while one is over ``capacity``."""
    total = int(sizes.sum())
    bins = max(1, -(-total // capacity))
    while True:
        dealt = differencing(sizes, bins)
        over = np.bincount(dealt, sizes, bins).max() - capacity if len(sizes) else 0
        if over <= 0:
            return dealt, bins
        bins += max(1, int(over * bins // capacity))


def cuts(tokens: int, capacity: int = CAPACITY, piece: int = PIECE) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full windows, then the rest in near-equal short ones."""
    full = tokens // capacity * capacity
    rest = tokens - full
    parts = -(-rest // piece)
    edges = [full + rest * k // parts for k in range(parts + 1)] if parts else []
    return [(s, capacity) for s in range(0, full, capacity)] + [(a, b - a) for a, b in zip(edges, edges[1:])]


def _pack(group: list[tuple], first: int, capacity: int) -> tuple[dict, int]:
    """Rows for a group of (doc_id, doc_tokens, start, length, ids) pieces, and the windows it took."""
    sizes = np.array([p[3] for p in group], np.int64)
    whole = sizes == capacity
    window = np.zeros(len(group), np.int64)
    window[~whole], used = windows(sizes[~whole], capacity)
    if whole.all():
        used = 0
    window[whole] = used + np.arange(int(whole.sum()))
    used += int(whole.sum())
    order = np.argsort(window, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    opens = np.concatenate([[True], window[order][1:] != window[order][:-1]])
    offset = before - np.maximum.accumulate(np.where(opens, before, 0))
    loads = np.bincount(window, sizes, used).astype(np.int64)
    rows = [group[k] for k in order.tolist()]
    return {
        "doc_id": [r[0] for r in rows], "start": [r[2] for r in rows], "length": [r[3] for r in rows],
        "ids_crc32": [zlib.crc32(r[4]) for r in rows], "doc_tokens": [r[1] for r in rows],
        "sequence_id": first + window[order], "offset": offset, "sequence_tokens": loads[window[order]],
        "ids": [r[4] for r in rows],
    }, used


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of every document with their place in a training window.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file. Each row is one piece: ``start`` and
    ``length`` in its document's ids, ``ids`` as little-endian unsigned 32-bit values, and
    ``offset`` in window ``sequence_id``, gapless from 0. Other columns of ``docs`` are ignored.
    """
    definition = tokenizer_json(tokenizer)
    end = int(end_id).to_bytes(4, "little")
    schema = pa.schema([(n, pa.int64()) for n in (
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_tokens",
    )] + [("ids", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache.shared(definition)
        first = TaskContext.get().partitionId() << 36
        group, gathered = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = cache.encode(text.as_py() or "") + end
                tokens = len(ids) // 4
                group += [(doc_id, tokens, s, n, ids[4 * s : 4 * (s + n)]) for s, n in cuts(tokens, capacity)]
                gathered += tokens
                if gathered >= GROUP_TOKENS:
                    rows, used = _pack(group, first, capacity)
                    yield pa.RecordBatch.from_pydict(rows, schema)
                    group, gathered, first = [], 0, first + used
        if group:
            yield pa.RecordBatch.from_pydict(_pack(group, first, capacity)[0], schema)

    return docs.selectExpr(f"cast(`{id_col}` as long) doc_id", f"cast(`{text_col}` as string) text").mapInArrow(
        pack, PIECES_SCHEMA)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document stands in training windows of 1,024 tokens."""
    from .tokens import default_tokenizer

    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), default_tokenizer()).drop("ids")
