"""Mahalanobis novelty detectors.

The fit needs only O(d^2) moments: one pass for the mean, one for the centred Gram matrix
and the mean fourth power of the row norms. Every partition reduces its own rows with
NumPy; the driver receives one O(d^2) row per partition, adds them up and inverts a
d x d matrix. Scoring is a projection: an Arrow-batched quadratic form per row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .metrics import linear_quantile
from .ordered import positive_bucket

NOVELTY_QUANTILE = 0.975


@dataclass
class Detector:
    features: list[str]
    mean: list[float]
    precision: list[list[float]]
    shrinkage: float
    threshold: float | None = None
    n: int = 0

    def distance(self) -> Column:
        """sqrt(max(0, z' P z)) per row, as an Arrow-batched pandas UDF over the feature columns.

        The d x d state travels inside the UDF closure (it is O(d^2)); each batch is one matrix
        product in NumPy, so wide feature sets never become huge column expressions."""
        mean = np.array(self.mean, dtype=float)
        p = np.array(self.precision, dtype=float)
        p = (p + p.T) / 2
        return mahalanobis_udf(mean, p)(F.array(*[F.col(f).cast("double") for f in self.features]))

    def to_dict(self) -> dict:
        return {"features": self.features, "mean": self.mean, "precision": self.precision,
                "shrinkage": self.shrinkage, "threshold": self.threshold, "n": self.n}

    @staticmethod
    def from_dict(d: dict) -> "Detector":
        return Detector(d["features"], d["mean"], d["precision"], d["shrinkage"], d.get("threshold"), d.get("n", 0))


def mahalanobis_udf(mean: np.ndarray, precision: np.ndarray):
    @F.pandas_udf("double")
    def distance(x: pd.Series) -> pd.Series:
        if len(x) == 0:
            return pd.Series([], dtype=float)
        m = np.array([np.asarray(v, dtype=float) if v is not None else np.full(len(mean), np.nan) for v in x])
        z = m - mean
        q = np.einsum("ij,jk,ik->i", z, precision, z)
        return pd.Series(np.sqrt(np.maximum(q, 0.0)))

    return distance


def _partials(df: DataFrame, features: list[str], mean: np.ndarray | None) -> list:
    """Per-partition sums, computed with NumPy on Arrow batches and combined on the driver.

    Without a mean: (n, sum x). With a mean: (n, sum z z', sum ||z||^4) for z = x - mean.
    Each partition returns one row of O(d^2) numbers."""
    d = len(features)
    vec = df.select(F.array(*[F.col(f).cast("double") for f in features]).alias("x"))

    def part(batches):
        n, s1, s2, s4 = 0, np.zeros(d), np.zeros((d, d)), 0.0
        for b in batches:
            if len(b) == 0:
                continue
            x = np.array([np.asarray(v, dtype=float) for v in b["x"]])
            n += len(x)
            if mean is None:
                s1 += x.sum(axis=0)
            else:
                z = x - mean
                s2 += z.T @ z
                s4 += float(np.sum(np.sum(z * z, axis=1) ** 2))
        yield pd.DataFrame({"n": [n], "s1": [s1.tolist()], "s2": [s2.ravel().tolist()], "s4": [s4]})

    rows = vec.mapInPandas(part, "n long, s1 array<double>, s2 array<double>, s4 double").collect()
    return rows


def moments(df: DataFrame, features: list[str]) -> tuple[int, np.ndarray, np.ndarray, float]:
    """(n, mean, S = Z'Z / n, mean ||z||^4) in two passes over the rows."""
    d = len(features)
    first = _partials(df, features, None)
    n = sum(r["n"] for r in first)
    mean = np.sum([np.array(r["s1"]) for r in first], axis=0) / max(n, 1) if first else np.zeros(d)
    second = _partials(df, features, mean)
    s = np.sum([np.array(r["s2"]).reshape(d, d) for r in second], axis=0) / max(n, 1)
    m4 = sum(r["s4"] for r in second) / max(n, 1)
    return int(n), mean, s, float(m4)


def ledoit_wolf(n: int, s: np.ndarray, m4: float) -> tuple[np.ndarray, float]:
    """Shrunk covariance (1 - a) S + a m I (Ledoit and Wolf, 2004) and the shrinkage a."""
    d = s.shape[0]
    m = np.trace(s) / d
    delta = np.sum((s - m * np.eye(d)) ** 2) / d
    beta = (m4 - np.sum(s ** 2)) / (n * d)
    shrink = 0.0 if delta == 0 else min(beta, delta) / delta
    return (1 - shrink) * s + shrink * m * np.eye(d), float(shrink)


def fit_ledoit_wolf(df: DataFrame, features: list[str], known: tuple | None = None) -> Detector:
    """Shrunk covariance; ``known`` are the moments of the rows, if another fit has found them."""
    n, mean, s, m4 = known or moments(df, features)
    cov, shrink = ledoit_wolf(n, s, m4)
    return Detector(features, mean.tolist(), np.linalg.inv(cov).tolist(), shrink, None, n)


def fit_empirical(df: DataFrame, features: list[str], known: tuple | None = None) -> Detector:
    """Sample covariance (divisor n - 1) and its Moore-Penrose pseudo-inverse; ``known`` as above."""
    n, mean, s, _ = known or moments(df, features)
    cov = s * n / max(n - 1, 1)
    return Detector(features, mean.tolist(), np.linalg.pinv(cov).tolist(), 0.0, None, n)


def with_threshold(det: Detector, train: DataFrame, keys: list[str], q: float = NOVELTY_QUANTILE) -> Detector:
    """Set the threshold to the linear q-quantile of training distances (exact, bucketed)."""
    dist = train.select(*keys, det.distance().alias("distance"))
    r = linear_quantile(dist, keys, "distance", q, positive_bucket).collect()
    det.threshold = float(r[0]["quantile"]) if r else None
    return det
