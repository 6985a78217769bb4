"""Nearest neighbours by inner product with vantage-point trees, one for each shard of the vectors.

The largest inner product becomes the smallest distance once every vector gets one more component
that brings all of them to the same length. In that space each shard is a vantage-point tree: a node
splits its vectors at the median distance to one of them. A search leaves a branch out when the
triangle inequality shows that nothing there can be nearer than the worst neighbour held;
``relaxation`` widens or narrows that test: at 1 the search is exact, above 1 it prunes more and may
miss some. Scores are always inner products of the original vectors, in double precision.

Vectors are dealt to shards of bounded size by a hash, so a vector that a third of the rows repeat
spreads over all shards. Queries travel to the shards in blocks; each shard returns at most ``k``
rows for each query, and the best ``k`` over all shards remain.

Vectors that are null, zero, of another length than most, or hold null or non-finite components take
no part, and neither do rows without an id. Equal scores are ordered by id. A row never finds itself;
rows that repeat a query's id count as that query. No vectors give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

#: Vectors of a shard, and queries of a block, on average.
SHARD = 8192
QUERIES = 2048
LEAF = 256
NEAREST = 20

_FOUND = "query_id long, vec_id long, score double"


class VantageTree:
    """A vantage-point tree over the rows of ``points``; leaves hold up to LEAF rows."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.root = self._grow(np.arange(len(points)))

    def _grow(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF:
            return (rows,)
        # The row farthest from the first one sees the others at the most different distances.
        vantage = rows[np.argmax(((self.points[rows] - self.points[rows[0]]) ** 2).sum(axis=1))]
        distance = np.sqrt(((self.points[rows] - self.points[vantage]) ** 2).sum(axis=1))
        order = np.argsort(distance, kind="stable")
        half = len(rows) // 2
        near, far = order[:half], order[half:]
        return (vantage, distance[near].max(), distance[far].min(), self._grow(rows[near]), self._grow(rows[far]))

    def search(self, queries: np.ndarray, visit, radius: np.ndarray, relaxation: float) -> None:
        """Call ``visit(queries, rows)`` for each leaf that may hold something within ``radius`` of a query.

        ``visit`` may lower the radius as neighbours are found.
        """
        stack = [(self.root, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, who, bound = stack.pop()
            open_ = relaxation * bound <= radius[who]
            who, bound = who[open_], bound[open_]
            if not len(who):
                continue
            if len(node) == 1:
                visit(who, node[0])
                continue
            vantage, inner, outer, near, far = node
            distance = np.sqrt(((queries[who] - self.points[vantage]) ** 2).sum(axis=1))
            to_near, to_far = np.maximum(bound, distance - inner), np.maximum(bound, outer - distance)
            first = to_near <= to_far
            # The likelier branch of each query comes last on the stack, so it is searched first.
            stack += [(far, who[first], to_far[first]), (near, who[~first], to_near[~first]),
                      (near, who[first], to_near[first]), (far, who[~first], to_far[~first])]


def nearest_in_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                     relaxation: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, id, inner product) of up to ``k`` rows with the largest products for each query."""
    longest = np.sqrt((vectors**2).sum(axis=1).max())
    lift = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    tree = VantageTree(np.concatenate([vectors, lift[:, None]], axis=1))
    square = (queries**2).sum(axis=1) + longest**2
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    radius = np.full(len(queries), np.inf)

    def visit(who: np.ndarray, rows: np.ndarray) -> None:
        product = np.einsum("qd,rd->qr", queries[who], vectors[rows])
        product[query_ids[who][:, None] == ids[rows][None]] = -np.inf
        scores = np.concatenate([best[who], product], axis=1)
        names = np.concatenate([found[who], np.broadcast_to(ids[rows], product.shape)], axis=1)
        top = np.lexsort((names, -scores), axis=1)[:, :k]
        best[who], found[who] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
        # Slightly wider than the worst neighbour, so that rounding and ties lose nothing.
        worst = best[who, -1]
        radius[who] = np.where(np.isfinite(worst), np.sqrt(np.maximum(square[who] - 2 * worst, 0)) * (1 + 1e-9) + 1e-9, np.inf)

    tree.search(np.concatenate([queries, np.zeros((len(queries), 1))], axis=1), visit, radius, relaxation)
    row, place = np.nonzero(np.isfinite(best))
    return row, found[row, place], best[row, place]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, relaxation: float = 1.0,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Up to ``k`` rows of ``vectors`` for each row of ``queries``: query_id, rank from 1, vec_id, score."""
    def usable(df: DataFrame) -> DataFrame:
        v = F.col("v")
        return df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("v")).where(
            F.col("id").isNotNull() & v.isNotNull() & F.exists(v, lambda x: x != 0)
            & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))

    base, asked = usable(vectors), usable(queries)
    sizes = base.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").collect()
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    base, asked = (df.where(F.size("v") == sizes[0]["size"]) for df in (base, asked))
    shards = -(-sizes[0]["count"] // SHARD)
    blocks = max(1, -(-asked.count() // QUERIES))
    turn = F.struct(F.xxhash64("id").alias("h"), "id")
    shard = base.select(F.pmod(F.xxhash64("id", F.hash("v")), F.lit(shards)).alias("shard"), "id", "v")
    block = asked.dropDuplicates(["id"]).select(F.pmod(turn["h"], F.lit(blocks)).alias("block"), "id", "v")
    shard = shard.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("asks", F.lit(False))
    block = block.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("asks", F.lit(True))
    columns = ["shard", "block", "asks", "id", "v"]

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(parts))
        asks = table["asks"].to_numpy()
        ids = table["id"].to_numpy()
        v = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        if asks.any() and not asks.all():
            row, found, score = nearest_in_shard(ids[~asks], v[~asks], ids[asks], v[asks], k, relaxation)
            yield pa.RecordBatch.from_pydict({"query_id": ids[asks][row], "vec_id": found, "score": score})

    found = shard.select(columns).unionAll(block.select(*[F.col(c).cast(shard.schema[c].dataType) for c in columns])).groupBy(
        "shard", "block").applyInArrow(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every row whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
