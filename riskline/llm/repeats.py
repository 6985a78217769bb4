"""Remove long passages that stand earlier in the corpus, found as maximal repeats of suffix arrays.

A repeat is a string of ``length`` bytes that also starts earlier: in a smaller document id, or
before in the same document. Repeats may overlap themselves but never cross documents.

Every string of that length holds one *anchor*, the piece with the smallest hash in it, and equal
strings hold equal anchors at the same place. So strings can only be equal if their anchors are, and
the corpus falls into independent neighbourhoods, one for each anchor that occurs twice:

1. Neighbourhoods with equal bytes all around repeat as a whole. An aggregation keeps the first of
   them; the others are removed. Copied documents and the inside of shared passages end here.
2. Where neighbourhoods of one anchor differ, at the edges of passages, their bytes meet. A suffix array
   with common prefix lengths is scanned with a stack for its intervals; an interval whose strings are
   preceded by different bytes is a maximal repeat, and lists all of its occurrences.

Null and empty texts and texts shorter than ``length`` keep all. Rows that share an id count in the
order of the table. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .near_duplicates import whole_groups
from .textbytes import flat, rolling, slices, span_hash

LENGTH = 100
#: Bytes of an anchor.
PIECE = 20
#: Text bytes cut into neighbourhoods at a time; larger slices are faster here.
SLICE = 1 << 20
#: Suffixes sorted at a time, about.
SORTED = 50_000


def neighbourhoods(data: np.ndarray, starts: np.ndarray, length: int = LENGTH, piece: int = PIECE):
    """Runs of strings with the same anchor: row, first and last start in the text, hash of the anchor and of
    all bytes the strings cover."""
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    sums = rolling(data)
    at = np.arange(len(data) - piece + 1)
    hashes = span_hash(sums, at, at + piece)
    best, where = hashes, at
    span, width = 1, length - piece + 1
    while span < width:  # the smallest of ever wider stretches, the first one if equal
        step = min(span, width - span)
        a, b = best[:-step], best[step:]
        take = b < a
        best, where = np.where(take, b, a), np.where(take, where[step:], where[:-step])
        span += step
    begin = np.arange(len(best))
    row = np.searchsorted(starts, begin, side="right") - 1
    whole = begin + length <= starts[row + 1]
    begin, where, row = begin[whole], where[whole], row[whole]
    if not len(begin):
        return begin, begin, begin, best[:0], best[:0]
    new = np.concatenate([[True], (np.diff(where) != 0) | (np.diff(row) != 0)])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(begin)) - 1
    a, b, row = begin[first], begin[last], row[first]
    return row, a - starts[row], b - starts[row], hashes[where[first]], span_hash(sums, a, b + length)


def suffix_array(texts: list[bytes], at: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes at these (text, start) in order: text, start, common prefix with the one before, byte before (-1: none)."""
    suffixes = sorted((texts[t][s:], t, s) for t, s in at)
    width = max(len(s[0]) for s in suffixes)
    table = np.frombuffer(b"".join(s[0].ljust(width, b"\0") for s in suffixes), np.uint8).reshape(-1, width)
    size = np.array([len(s[0]) for s in suffixes])
    same = table[1:] == table[:-1]
    common = np.where(same.all(axis=1), width, same.argmin(axis=1))
    common = np.concatenate([[0], np.minimum(common, np.minimum(size[1:], size[:-1]))])
    text, start = (np.array([s[k] for s in suffixes]) for k in (1, 2))
    before = np.array([texts[t][s - 1] if s else -1 for _, t, s in suffixes])
    return text, start, common, before


def prefix_intervals(common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(length, low, high) of every interval of suffixes that share a prefix of ``least`` or more, inner ones first."""
    stack = [(0, 0)]
    for k in range(1, len(common) + 1):
        value = int(common[k]) if k < len(common) else 0
        low = k - 1
        while stack and stack[-1][0] > value:
            size, low = stack.pop()
            if size >= least:
                yield size, low, k - 1
        if not stack or stack[-1][0] < value:
            stack.append((value, low))


def maximal_repeats(texts: list[bytes], least: int = LENGTH) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """(length, all occurrences as text and start) of each repeat that cannot be extended to either side.

    Suffixes are sorted in portions by a hash of their first ``least`` bytes, which keeps equal ones
    together and memory small; suffixes whose start occurs once are left out.
    """
    data, starts = np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    begin = np.arange(max(len(data) - least + 1, 0))
    text = np.searchsorted(starts, begin, side="right") - 1
    begin, text = (x[begin + least <= starts[text + 1]] for x in (begin, text))
    if not len(begin):
        return
    _, kind, times = np.unique(span_hash(rolling(data), begin, begin + least), return_inverse=True, return_counts=True)
    begin, text, kind = (x[times[kind] > 1] for x in (begin, text, kind))
    portions = -(-len(begin) // SORTED)
    for k in range(portions):
        some = kind % portions == k
        if not some.any():
            continue
        place, start, common, before = suffix_array(texts, list(zip(text[some].tolist(), (begin - starts[text])[some].tolist())))
        for size, low, high in prefix_intervals(common, least):
            left = before[low : high + 1]
            if (left != left[0]).any() or (left == -1).any():
                yield size, list(zip(place[low : high + 1].tolist(), start[low : high + 1].tolist()))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(row, begin, end): bytes covered by strings that start earlier too. ``docs`` has row, doc_id and text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE):
                row, a, b, anchor, around = neighbourhoods(*flat(part.column(1)), length)
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchor.view(np.int64), "around": around.view(np.int64),
                    "doc_id": part.column(2).take(pa.array(row)), "row": part.column(0).take(pa.array(row)),
                    "a": pa.array(a, pa.int32()), "b": pa.array(b, pa.int32())})

    schema = "anchor long, around long, doc_id long, row long, a int, b int"
    places = docs.select("row", "text", "doc_id").mapInArrow(cut, schema)
    twice = places.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    met = stored(places.join(twice, "anchor"), "repeated-anchors")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "a", "b")
    first = stored(met.groupBy("anchor", "around").agg(F.min(place).alias("first")), "first-places")
    later = met.join(first, ["anchor", "around"]).where((F.col("row") != F.col("first.row")) | (F.col("a") != F.col("first.a"))).select(
        "row", F.col("a").alias("begin"), (F.col("b") + length).alias("end"))

    differ = first.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    wanted = first.join(differ, "anchor").select("anchor", "first.row", "first.a", "first.b")
    around = F.expr(f"substring(cast(text as binary), a + 1, b - a + {length})")
    # The same columns as where spans are removed, so that the texts are shuffled once for both joins.
    meet = docs.select("row", "doc_id", "text").join(wanted, "row").select(
        "anchor", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "row", "a", around.alias("bytes"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            anchor, row, a = (rows.column(c).to_numpy() for c in (0, 2, 3))
            texts = rows.column(4).to_pylist()
            edges = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1, [len(anchor)]])
            # A neighbourhood is shorter than two strings of the least length, so all its spans overlap and are one.
            begin, end = np.full(len(texts), 1 << 30), np.zeros(len(texts), np.int64)
            for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
                for size, places in maximal_repeats(texts[low:high], length):
                    # Rows are sorted by document and place, so the smallest text and start is the earliest.
                    earliest = min((t, int(a[low + t]) + s) for t, s in places)
                    for t, s in places:
                        if (t, int(a[low + t]) + s) != earliest:
                            begin[low + t], end[low + t] = min(begin[low + t], a[low + t] + s), max(end[low + t], a[low + t] + s + size)
            at = np.flatnonzero(end)
            if len(at):
                yield pa.RecordBatch.from_pydict({"row": row[at], "begin": pa.array(begin[at], pa.int32()), "end": pa.array(end[at], pa.int32())})

    edges = meet.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "row", "a").mapInArrow(compare, "row long, begin int, end int")
    return later.unionAll(edges)


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: doc_id, the text's bytes, removed runs (begin, end) and the bytes that stay."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                       F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    spans = repeated_spans(rows, length)
    # Runs are joined where they are made, so a document's list is no longer than the document asks.
    gathered = spans.distinct().groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                kept, runs = [], []
                for text, spans in zip(part.column(1), part.column(2)):
                    raw, merged, rest, at = (text.as_py() or "").encode(), [], [], 0
                    for s in sorted((s["begin"], s["end"]) for s in spans.as_py() or []):
                        if merged and s[0] <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], s[1])
                        else:
                            merged.append(list(s))
                    for begin, end in merged:
                        rest.append(raw[at:begin])
                        at = end
                    kept.append(b"".join([*rest, raw[at:]]))
                    runs.append([{"begin": b, "end": e} for b, e in merged])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(k) + sum(r["end"] - r["begin"] for r in rs) for k, rs in zip(kept, runs)], pa.int64()),
                     pa.array(runs, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "removed", "kept"])

    return rows.join(gathered, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, removed array<struct<begin: int, end: int>>, kept binary")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses when passages of 100 bytes that stand earlier are removed."""
    found = remove_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
