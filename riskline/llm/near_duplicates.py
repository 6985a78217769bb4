"""Exact similarity join of texts on word shingles, and their groups of near copies.

Two texts are linked when the Jaccard similarity of their shingle sets reaches a threshold. No link
is missed and no pair is judged by an estimate:

1. Every set is ordered by one rule for all texts, rare shingles first. Two linked sets must share
   one of the first few of that order, so texts meet in *tiles*, one for each such shingle. Shingles of
   passages that many texts quote come last and open no tiles. Tiles that hold only copies of one
   text are dropped by an aggregation.
2. In a tile, texts are sorted by size and only those of nearly equal size are compared, by bitmaps of
   their shingles, which are as wide as the size band asks. Bits that only one side has bound the overlap
   from above; pairs whose bound is too low are no candidates. Candidates form families.
3. Each family's texts meet once, and the candidates among them are decided by intersecting their
   sorted sets. Pairs that are already connected need no decision.

Equal texts are one member with many documents, never compared with each other. Tiles and families
beyond a block's size are split into pairs of blocks, so a task's memory is bounded. Texts are known
by a 64-bit hash.

Texts without words, empty and null ones are linked with nothing. A text with fewer words than a
shingle is one shingle. Repeated rows fall into one group. A null id never names a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .components import connected_components
from .textbytes import NOT_SPACE, flat, lower, mix, rolling, shingles, slices, span_hash, words

#: Counters of the table that tells common shingles from rare ones.
COUNTERS = 1 << 18
#: Most texts of a tile or family that are compared in one task with as many others.
BLOCK = 2048

_SHIFT = np.uint64(64 - 18)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text."""
    data, starts = flat(texts)
    data = lower(data)
    begin, end, row = words(data, starts, NOT_SPACE)
    hashes = span_hash(rolling(data), begin, end)
    found, at = shingles(hashes, row, size)
    word = np.searchsorted(row, np.arange(len(texts) + 1))
    edge = np.searchsorted(row[at], np.arange(len(texts) + 1))
    for k in range(len(texts)):
        n = int(word[k + 1] - word[k])
        if n >= size:
            yield np.unique(found[edge[k] : edge[k + 1]])
        elif n:
            with np.errstate(over="ignore"):
                whole = np.array([n], np.uint64)
                for h in hashes[word[k] : word[k + 1]]:
                    whole = mix(whole + h)
            yield whole
        else:
            yield np.zeros(0, np.uint64)


def shingle_levels(texts: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each counter are, in half powers of two above the mean; 0 for most.

    The counts cover every text. Any fixed levels give right results; these keep tiles small.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount((np.concatenate(list(shingle_sets(part.column(1), size))) >> _SHIFT).astype(np.int64),
                                     minlength=COUNTERS)
        if total.any():
            parts = total.astype("<i8").reshape(64, -1)
            yield pa.RecordBatch.from_pydict({"part": np.arange(64), "counts": [p.tobytes() for p in parts]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(counts, "<i8")
        for part, counts in total.items():
            yield pa.RecordBatch.from_pydict({"part": [part], "counts": [counts.tobytes()]})

    schema = "part long, counts binary"
    counts = np.zeros((64, COUNTERS // 64))
    for part, c in texts.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        counts[part] = np.frombuffer(c, "<i8")
    counts = counts.reshape(-1)
    return np.clip(2 * np.log2(np.maximum(counts, 1) / max(counts.mean(), 1)) - 1, 0, 120).astype(np.uint8)


def in_order(found: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """A shingle set sorted rare first: the level is the highest byte of each value."""
    return np.sort((levels[(found >> _SHIFT).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (found >> np.uint64(8)))


def least_overlap(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Shared shingles that sets of these sizes need."""
    return -(-percent * (a + b) // (100 + percent))


def bitmap(ordered: np.ndarray, width: int) -> bytes:
    """One bit for each shingle, by its hash."""
    bits = np.zeros(width, bool)
    bits[(ordered & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def band_width(size: int) -> int:
    """Bits for a set of this size; doubles with the size band."""
    return max(256, 1 << int(size).bit_length())


class Bitmaps:
    """Bitmaps of different widths, compared at the narrower one."""

    def __init__(self, maps: list[bytes]):
        self.size = np.array([len(m) for m in maps])
        self.place = np.zeros(len(maps), np.int64)
        self.by_size: dict[int, np.ndarray] = {}
        for size in np.unique(self.size).tolist():
            rows = np.flatnonzero(self.size == size)
            self.place[rows] = np.arange(len(rows))
            self.by_size[size] = np.frombuffer(b"".join([maps[k] for k in rows]), np.uint64).reshape(len(rows), -1)

    def _at(self, rows: np.ndarray, size: int) -> np.ndarray:
        out = np.empty((len(rows), size // 8), np.uint64)
        for own in np.unique(self.size[rows]).tolist():
            some = self.size[rows] == own
            bits = self.by_size[own][self.place[rows[some]]]
            out[some] = np.bitwise_or.reduce(bits.reshape(len(bits), own // size, -1), axis=1)
        return out

    def bound(self, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The most shingles that each pair can share: bits that one side lacks stand for at least one each."""
        out = np.empty(len(a), np.int64)
        narrow = np.minimum(self.size[a], self.size[b])
        for size in np.unique(narrow).tolist():
            some = narrow == size
            x, y = self._at(a[some], size), self._at(b[some], size)
            out[some] = np.minimum(n[a[some]] - np.bitwise_count(x & ~y).sum(axis=1), n[b[some]] - np.bitwise_count(y & ~x).sum(axis=1))
        return out


def links(group: np.ndarray, n: np.ndarray, maps: Bitmaps, percent: int,
          decide: Callable[[int, int], bool] | None = None) -> list[tuple[int, int]]:
    """(row, first row it is connected with) for all rows that links connect within their group.

    Rows are sorted by group and size. Pairs meet by growing distance in that order; those that are
    connected already are skipped. Without ``decide`` the bitmaps' bound is the verdict.
    """
    root = np.arange(len(n))
    low = np.arange(len(n))
    for distance in range(1, len(n)):
        low = low[: np.searchsorted(low, len(n) - distance)]
        high = low + distance
        near = (group[low] == group[high]) & (100 * n[low] >= percent * n[high])
        low = low[near]  # a larger distance only meets larger sets
        if not len(low):
            break
        a, b = low, low + distance
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
        for k in range(0, len(a), 1 << 16):
            x, y = a[k : k + (1 << 16)], b[k : k + (1 << 16)]
            alike = maps.bound(x, y, n) >= least_overlap(n[x], n[y], percent)
            for i, j in zip(x[alike].tolist(), y[alike].tolist()):
                r, s = i, j
                while root[r] != r:
                    r = root[r]
                while root[s] != s:
                    s = root[s]
                if r != s and (decide is None or decide(i, j)):
                    root[max(r, s)] = min(r, s)
        while (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(n)))
    return list(zip(root[moved].tolist(), moved.tolist()))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in portions that end where a group (the first column) ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        group = batch.column(0).to_numpy()
        last = int(np.searchsorted(group, group[-1])) if (np.diff(group) >= 0).all() else int(np.flatnonzero(np.diff(group))[-1]) + 1
        if held and held[-1].column(0)[-1].as_py() != group[0] or last:
            first = held and held[-1].column(0)[-1].as_py() != group[0]
            if first:
                yield pa.Table.from_batches(held)
                held = []
            if last:
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
                held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _blocks(df: DataFrame, group: str, rows: str, key: str) -> DataFrame:
    """``df`` with a column ``tile``: groups beyond BLOCK rows become all pairs of their blocks."""
    count = F.ceil(F.col(rows) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64(key), count).cast("int")
    other = F.explode(F.when(count > 1, F.sequence(F.lit(0), count - 1)).otherwise(F.array(F.lit(0))))
    return df.withColumn("__own", own).withColumn("__other", other).withColumn(
        "tile", F.when(F.col(rows) <= BLOCK, F.col(group)).otherwise(
            F.xxhash64(group, F.least("__own", "__other"), F.greatest("__own", "__other")))).drop("__own", "__other")


_EDGES = "a long, b long"


def _edges(keys: np.ndarray, found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_pydict({"a": keys[pairs[:, 0]], "b": keys[pairs[:, 1]]})


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per document row: doc_id, its text's key, n_shingles, and the key that names its group.

    Texts link when 100 * shared shingles >= ``percent`` * all shingles of both.
    """
    texts = docs.select(F.xxhash64(F.col(f"`{text_col}`").cast("string")).alias("key"), F.col(f"`{text_col}`").cast("string").alias("text"),
                        F.col(f"`{id_col}`").cast("long").alias("doc_id"))
    levels = shingle_levels(texts.select("key", "text"), words_per_shingle)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [in_order(s, levels) for s in shingle_sets(part.column(1), words_per_shingle)]
                yield pa.RecordBatch.from_pydict({
                    "key": part.column(0), "doc_id": part.column(2), "n": [len(s) for s in sets],
                    "bits": [bitmap(s, band_width(len(s))) for s in sets]})

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [in_order(s, levels) for s in shingle_sets(part.column(1), words_per_shingle)]
                first = [s[: len(s) + percent * -len(s) // 100 + 1] if len(s) else s for s in sets]
                yield pa.RecordBatch.from_pydict({
                    "shingle": np.concatenate(first).view(np.int64),
                    "key": np.repeat(part.column(0).to_numpy(), [len(s) for s in first])})

    described = stored(texts.mapInArrow(sizes, "key long, doc_id long, n long, bits binary"))
    members = described.where("n > 0").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.max("n").alias("n"), F.first("bits").alias("bits"))
    opened = texts.select("key", "text").mapInArrow(prefixes, "shingle long, key long")
    tiles = opened.groupBy("shingle").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count("*").alias("rows")).where(
        "low <> high").select("shingle", "rows")
    met = opened.join(tiles, "shingle").groupBy("shingle", "key").agg(F.max("rows").alias("rows"))
    met = _blocks(met.join(members.select("key", "n", "bits"), "key"), "shingle", "rows", "key").select("tile", "n", "key", "bits")

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            tile, n, key = (rows.column(c).to_numpy() for c in range(3))
            yield _edges(key, links(tile, n, Bitmaps(rows.column(3).to_pylist()), percent))

    families = stored(connected_components(
        met.repartition("tile").sortWithinPartitions("tile", "n", "key").mapInArrow(candidates, _EDGES)))
    rows = families.groupBy("component").agg(F.count("*").alias("rows"))
    needed = families.join(rows, "component").toDF("family", "key", "rows").join(members.select("key", "n", "doc_id"), "key")
    same_text = (F.col("x.key") == F.col("y.key")) & F.col("x.doc_id").eqNullSafe(F.col("y.doc_id"))
    family_texts = _blocks(texts.alias("x").join(needed.alias("y"), same_text).select("x.key", "x.text", "y.family", "y.rows", "y.n"),
                           "family", "rows", "key").select("tile", "n", "key", "text")

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            tile, n, key = (rows.column(c).to_numpy() for c in range(3))
            sets = [in_order(s, levels) for part in rows.to_batches() for piece in slices(part, 3)
                    for s in shingle_sets(piece.column(3), words_per_shingle)]

            def linked(i: int, j: int) -> bool:
                shared = len(sets[i]) + len(sets[j]) - len(np.union1d(sets[i], sets[j]))
                return 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared)

            maps = Bitmaps([bitmap(s, 4 * band_width(len(s))) for s in sets])
            yield _edges(key, links(tile, n, maps, percent, linked))

    found = connected_components(
        family_texts.repartition("tile").sortWithinPartitions("tile", "n", "key").mapInArrow(decide, _EDGES))
    return described.select("doc_id", "key", "n").join(found.toDF("key", "component"), "key", "left").select(
        "doc_id", "key", F.col("n").alias("n_shingles"), F.coalesce("component", "key").alias("group_key"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles are alike to 0.85 or more, by their smallest id."""
    groups = near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), words_per_shingle=4, percent=85)
    names = groups.where("n_shingles > 0").groupBy("group_key").agg(F.min("doc_id").alias("component_id"))
    alone: Column = F.col("n_shingles") == 0
    return groups.join(names, "group_key", "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with only the row of smallest id from each group; texts without words all stay."""
    row = "__row_of_near_duplicates"
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    groups = near_duplicate_groups(numbered, words_per_shingle, percent, row, text_col)
    order = F.struct(F.col(f"`{id_col}`").isNull(), F.col(f"`{id_col}`").cast("long"), F.col(row))
    known = groups.where("n_shingles > 0").join(numbered.select(F.col(row).alias("doc_id"), order.alias("rank"), row), "doc_id")
    first = known.groupBy("group_key").agg(F.min("rank").alias("first"))
    extra = known.join(first, "group_key").where(F.col("rank") != F.col("first")).select(row)
    return numbered.join(extra, row, "left_anti").drop(row)
