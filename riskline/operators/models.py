"""The models' grids, and the logistic model of the task bundles, which is applied in Spark SQL functions alone."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Candidate penalties of the logistic model.
LOGISTIC_C = [0.01, 0.1, 1.0, 10.0, 100.0]
# Boosted trees: learning rate, depth (None is unlimited) and rounds.
BOOSTED_GRID = [{"stepSize": r, "maxDepth": d, "maxIter": n} for r in (0.03, 0.1) for d in (2, 3, None)
                for n in (100, 300)]
# Random forest: depth (None is unlimited) and minimum leaf size, 200 trees.
FOREST_GRID = [{"maxDepth": d, "minInstancesPerNode": leaf} for d in (5, None) for leaf in (1, 3)]
# Support vector classifier penalties.
SVM_C = [0.1, 1.0, 10.0]


def standardized(df: DataFrame, features: list[str], params: dict[str, tuple[float, float]]) -> DataFrame:
    """Features replaced by (x - mean) / scale; NULL (a derived value with none) becomes the mean."""
    cols = [F.coalesce((F.col(f) - F.lit(params[f][0])) / F.lit(params[f][1]), F.lit(0.0)).alias(f) for f in features]
    keep = [c for c in df.columns if c not in features]
    return df.select(*keep, *cols)


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression on standardised features."""

    coefficients: list[float]
    intercept: float

    def probability(self, df: DataFrame, features: list[str], params: dict[str, tuple[float, float]]) -> DataFrame:
        """``df`` with ``probability`` of the positive class in place of the features."""
        terms = [F.lit(w) * F.col(f) for w, f in zip(self.coefficients, features)]
        margin = reduce(add, terms, F.lit(0.0)) + F.lit(self.intercept)
        keep = [c for c in df.columns if c not in features]
        return standardized(df, features, params).select(*keep, (1 / (1 + F.exp(-margin))).alias("probability"))

    def to_dict(self) -> dict:
        return asdict(self)


def params_text(params: dict) -> str:
    return ",".join(f"{k}={params[k]}" for k in sorted(params))
