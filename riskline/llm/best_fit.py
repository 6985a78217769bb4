"""Pack documents whole into as few sequences as possible, by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of the
squared lengths of its documents. Documents come in order of falling length. Each goes to an open
sequence that has room for it under every capacity; among those the one that fits best is taken:

- ``norm``: the one that is left with the smallest weighted norm of what remains free, or
- ``dot``: the one whose free room has the largest weighted dot product with what the document needs.

Where none has room, a new sequence opens. Only documents longer than a sequence are cut, into full
pieces; the first piece takes what is left over.

Documents are encoded once, and their pieces written to the shared folder. Piece sizes are then dealt
to groups at random, each of a few thousand sequences, so a group is packed in one task of bounded
size, whatever the input's partitions or hot sources look like, and wastes one part-filled sequence.

Null and empty texts consist of the end token alone; repeated rows are packed as often as they occur; an
empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .tokens import WordCache, default_tokenizer, tokenizer_json

#: Tokens and pieces that are packed together in one task, about.
GROUP_TOKENS = 1 << 23
GROUP_PIECES = 1 << 18


@dataclass(frozen=True)
class Sequence:
    """What one sequence may hold, and how much each capacity counts in the choice of a sequence.

    Without a number of their own, documents and attention cost are limited only as far as the tokens limit them.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    rule: str = "norm"

    def capacity(self) -> np.ndarray:
        """Tokens, documents and attention cost that fit in."""
        documents = self.tokens if self.documents is None else self.documents
        attention = self.tokens**2 if self.attention is None else self.attention
        if documents < 1 or attention < self.tokens**2:
            raise ValueError("a sequence must have room for one document that fills it")
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"unknown rule {self.rule!r}: use 'norm' or 'dot'")
        return np.array([self.tokens, documents, attention], np.int64)


def best_fit(sizes: np.ndarray, sequence: Sequence = Sequence()) -> np.ndarray:
    """The sequence (from 0) of each size. Sizes are tokens and must come in falling order."""
    capacity = sequence.capacity()
    scale = np.array(sequence.weights) / capacity.astype(float) ** 2
    least = np.array([sizes[-1], 1, int(sizes[-1]) ** 2]) if len(sizes) else capacity
    free, names = np.zeros((3, 1024), np.int64), np.zeros(1024, np.int64)
    chosen, used, opened = np.zeros(len(sizes), np.int64), 0, 0
    for k, size in enumerate(sizes.tolist()):
        need = np.array([size, 1, size * size])
        room = free[:, :used] - need[:, None]
        fits = np.flatnonzero(room.min(axis=0) >= 0) if used else ()
        if len(fits):
            if sequence.rule == "norm":
                at = fits[np.argmin(scale @ np.square(room[:, fits].astype(float)))]
            else:
                at = fits[np.argmax((scale * need) @ free[:, fits])]
            free[:, at] -= need
        else:
            if used == len(names):  # drop what is full before making room for more
                open_ = np.flatnonzero((free >= least[:, None]).all(axis=0))
                spare = max(1024, len(open_))
                free = np.concatenate([free[:, open_], np.zeros((3, spare), np.int64)], axis=1)
                names = np.concatenate([names[open_], np.zeros(spare, np.int64)])
                used = len(open_)
            at = used
            free[:, at], names[at] = capacity - need, opened
            used, opened = used + 1, opened + 1
        chosen[k] = names[at]
    return chosen


def pieces(tokens: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but the first, which takes the remainder."""
    first = tokens % longest or longest
    return [(0, min(first, tokens))] + [(s, longest) for s in range(first, tokens, longest)]


def encode_pieces(docs: DataFrame, tokenizer: str, longest: int, end_id: int = 0, with_ids: bool = True,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's pieces with a number of their own, ``place``, that is only stable once the rows are stored."""
    definition, end = tokenizer_json(tokenizer), int(end_id).to_bytes(4, "little")
    names = ["place", "doc_id", "piece", "start", "length", "ids_crc32", "doc_tokens"]
    schema = pa.schema([(n, pa.int32() if n == "piece" else pa.int64()) for n in names] + [("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache.shared(definition)
        place = TaskContext.get().partitionId() << 36
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = cache.encode(text.as_py() or "") + end
                tokens = len(ids) // 4
                for piece, (start, length) in enumerate(pieces(tokens, longest)):
                    part = ids[4 * start : 4 * (start + length)]
                    rows.append((place, doc_id, piece, start, length, zlib.crc32(part), tokens, part if with_ids else None))
                    place += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.selectExpr(f"cast(`{id_col}` as long) doc_id", f"cast(`{text_col}` as string) text").mapInArrow(
        encode, "place long, doc_id long, piece int, start long, length long, ids_crc32 long, doc_tokens long, ids binary")


def pack_whole(docs: DataFrame, tokenizer: str, sequence: Sequence = Sequence(), end_id: int = 0, with_ids: bool = True,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of every document with their place in a sequence.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file. ``ids`` are little-endian unsigned 32-bit values, or null
    without ``with_ids``; ``offset`` counts from 0 without gaps in sequence ``sequence_id``. Other columns of ``docs``
    are ignored.
    """
    sequence.capacity()
    encoded = stored(encode_pieces(docs, tokenizer, sequence.tokens, end_id, with_ids, id_col, text_col), "pieces")
    total = encoded.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count("*")).first()
    groups = max(1, -(-total[0] // GROUP_TOKENS), -(-total[1] // GROUP_PIECES))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("place", "ascending")])
        length = group["length"].to_numpy()
        full = int(np.searchsorted(-length, -sequence.tokens, side="right"))
        which = np.concatenate([np.arange(full), full + best_fit(length[full:], sequence)])
        order = np.argsort(which, kind="stable")
        which, length = which[order], length[order]
        opens = np.flatnonzero(np.diff(which, prepend=-1))
        before = np.cumsum(length) - length
        loads = np.add.reduceat(length, opens)
        first = group["group"][0].as_py() << 32
        group = group.take(pa.array(order)).drop_columns(["place", "group"])
        for name, values in (("sequence_id", first + which), ("offset", before - before[opens][which]), ("sequence_tokens", loads[which])):
            group = group.append_column(name, pa.array(values, pa.int64()))
        return group

    dealt = encoded.withColumn("group", F.pmod(F.xxhash64("place"), F.lit(groups))).repartition(groups, "group")
    return dealt.groupBy("group").applyInArrow(
        pack, "doc_id long, piece int, start long, length long, ids_crc32 long, doc_tokens long, ids binary, "
              "sequence_id long, offset long, sequence_tokens long")


def packed_whole_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document stands in sequences of 2,048 tokens that keep documents whole."""
    return pack_whole(spark.read.parquet(f"{root}/documents.parquet"), default_tokenizer(), with_ids=False).drop("ids")
