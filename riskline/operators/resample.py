"""Bootstrap resampling as Poisson(1) weights.

Each (record, replicate) gets an independent Poisson(1) count from a seeded hash, so a
replicate is a weight column rather than a copied table: resample sizes vary around n,
the same replicate is shared by every model of a task, and nothing is collected.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import seeded_hash
from .ordered import unit_bucket


def _poisson1_cdf(kmax: int = 12) -> list[float]:
    out, acc, term = [], 0.0, math.exp(-1.0)
    for k in range(kmax + 1):
        acc += term
        out.append(acc)
        term /= k + 1
    return out


def poisson1(u: Column, kmax: int = 12) -> Column:
    """Inverse CDF of Poisson(1) at a uniform u in [0, 1)."""
    expr = F.lit(kmax)
    for k, c in reversed(list(enumerate(_poisson1_cdf(kmax)))):
        if k == kmax:
            continue
        expr = F.when(u < F.lit(c), F.lit(k)).otherwise(expr)
    return expr


def replicate_weights(records: DataFrame, keys: list[str], replicates: int, seed: int = 2024) -> DataFrame:
    """(keys, replicate, weight) for every record and replicate 0..replicates-1 with weight > 0."""
    r = records.select(*keys).distinct().withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))))
    key = F.concat_ws(":", *[F.col(k).cast("string") for k in keys], F.col("replicate").cast("string"))
    u = seeded_hash(seed, key) / F.lit(float(1 << 60))
    return r.withColumn("weight", poisson1(u)).where(F.col("weight") > 0)


def replicated_metrics(rows: DataFrame, keys: list[str], record: list[str], cuts: list[str] = (), replicates: int = 2000,
                       seed: int = 2024, buckets: int = 64) -> DataFrame:
    """(keys, replicate, auc, and tp_, fp_ and fn_ for each column of ``cuts``) of scored rows (target, probability).

    Rows that agree in the columns ``record`` have the same weight in a replicate. No row is repeated: a task takes the
    rows of one range of scores, in order, and adds up the weights of all replicates side by side; the sums of the
    ranges then make the whole area. Ties count half, a missing score is below all others, and the area is null with
    one class."""
    steps = np.searchsorted(np.array(_poisson1_cdf()), (np.arange(1 << 16) + 0.5) / (1 << 16), side="right").astype(np.uint8)
    sums = ["pos", "neg", "area", *[f"{n}_{c}" for c in cuts for n in ("tp", "fp", "fn")]]

    def weights(seeds: np.ndarray) -> np.ndarray:
        """Poisson(1) counts (seed, replicate): each mixed 64-bit number gives four of them."""
        with np.errstate(over="ignore"):
            x = seeds[:, None] + np.arange(1, -(-replicates // 4) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return steps[(x ^ (x >> np.uint64(31))).view(np.uint16)][:, :replicates].astype(float)

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("score", na_position="first")
        score, y, seeds = group["score"].to_numpy(float), group["y"].to_numpy(bool), group["seed"].to_numpy().view(np.uint64)
        masks = [y, ~y]
        for c in cuts:
            at = group[c].to_numpy(float)
            masks += [y & (score >= at), ~y & (score >= at), y & (score < at)]
        masks, order = np.array(masks, float), np.where(np.isnan(score), -np.inf, score)
        counts, area, below = np.zeros((len(masks), replicates)), np.zeros(replicates), np.zeros(replicates)
        last = None  # the highest score so far, with its positives and negatives
        for low in range(0, len(group), 256):
            part = slice(low, low + 256)
            w = weights(seeds[part])
            counts += masks[:, part] @ w
            first = np.flatnonzero(np.diff(order[part], prepend=np.nan) != 0)
            neg = np.add.reduceat(w * masks[1, part, None], first)
            pos = np.add.reduceat(w, first) - neg
            upto = below + np.cumsum(neg, axis=0)
            area += np.einsum("ij,ij->j", pos, upto - neg / 2)
            if last is not None and last[0] == order[low]:  # a tie that began in the part before
                area += (last[1] * neg[0] - pos[0] * last[2]) / 2
                if len(first) == 1:
                    pos, neg = pos + last[1], neg + last[2]
            last, below = (order[part][-1], pos[-1], neg[-1]), upto[-1]
        found = dict(zip(sums, [*counts[:2], area, *counts[2:]]))
        return group[[*keys, "bucket"]].head(1).assign(**{n: [v] for n, v in found.items()})

    def join_up(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("bucket")
        at = {n: np.stack(group[n]) for n in sums}
        pos, neg = at["pos"].sum(axis=0), at["neg"].sum(axis=0)
        area = at["area"].sum(axis=0) + (at["pos"] * (np.cumsum(at["neg"], axis=0) - at["neg"])).sum(axis=0)
        both = (pos > 0) & (neg > 0)
        found = {"auc": [a if b else None for a, b in zip((area / np.where(both, pos * neg, 1)).tolist(), both)]}
        found |= {n: at[n].sum(axis=0) for n in sums[3:]}
        return pd.DataFrame({**{k: [group[k].iloc[0]] * replicates for k in keys}, "replicate": range(replicates), **found})

    types = dict(rows.dtypes)
    named = ", ".join(f"{k} {types[k]}" for k in keys)
    scored = rows.select(
        *keys, *cuts, F.col("probability").cast("double").alias("score"), F.coalesce(F.col("target") == 1, F.lit(False)).alias("y"),
        F.xxhash64(F.lit(seed), *record).alias("seed"), unit_bucket(F.col("probability"), buckets).alias("bucket"))
    # Few bytes stand for much work here, so the ranges are spread by a fixed number of tasks.
    ranges = scored.repartition(2 * buckets, *keys, "bucket").groupBy(*keys, "bucket").applyInPandas(
        add_up, f"{named}, bucket INT, " + ", ".join(f"{n} ARRAY<DOUBLE>" for n in sums))
    return ranges.groupBy(*keys).applyInPandas(
        join_up, f"{named}, replicate INT, auc DOUBLE" + "".join(f", {n} DOUBLE" for n in sums[3:]))
