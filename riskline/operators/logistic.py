"""Many L2 logistic regressions fitted together, each Newton step one pass over the rows.

Rows carry ``problem`` (STRING), ``fold`` (INT, -1 for test rows), ``record_id``, ``target`` and
``features`` (ARRAY<DOUBLE>). A fit leaves one fold of its problem out and never sees test rows, so the
fit that leaves out fold -1 uses all training rows. Every partition adds up the gradients and Hessians
of all fits; only these sums, whose size depends on the features and not on the rows, meet on the way to
the solver. Features are standardised per fit, on the rows that it sees; a missing value takes the mean.

The fit minimises |w|^2 / 2 + C * summed log loss with a free intercept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .metrics import auc

TEST_FOLD = -1


@dataclass(frozen=True)
class Fit:
    problem: str
    held_out: int
    c: float


@dataclass
class Scorer:
    """Standardisation and weights of one fit, the intercept last."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def standardiser(mean: np.ndarray, scale: np.ndarray):
    """x -> its standardised columns and a column of ones. The function travels to the workers by value, so
    they need not have this package installed."""

    def design(x: np.ndarray) -> np.ndarray:
        z = np.nan_to_num((x - mean) / scale, nan=0.0)
        return np.hstack([z, np.ones((len(z), 1))])

    return design


def problem_cutter():
    """A function that cuts an Arrow batch into (problem, its rows, their features as a matrix, NaN where missing)."""

    def cut(batch):
        names = batch.column("problem")
        for problem in names.unique().to_pylist():
            part = batch.filter(pc.equal(names, problem))
            x = part.column("features").flatten().to_numpy(zero_copy_only=False)
            yield problem, part, x.astype(float, copy=False).reshape(part.num_rows, -1)

    return cut


def _summed(rows: DataFrame, partial, key: str) -> dict:
    """{key: summed vector} of the vectors that ``partial`` gives for each Arrow batch."""

    def per_partition(batches):
        total: dict = {}
        for batch in batches:
            for k, v in partial(batch):
                total[k] = total[k] + v if k in total else v
        if total:
            keys = pa.array(list(total), pa.string() if key == "STRING" else pa.int32())
            yield pa.RecordBatch.from_arrays([keys, pa.array(list(total.values()), pa.list_(pa.float64()))], ["key", "sums"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"key": group["key"].iloc[:1], "sums": [np.sum(np.stack(group["sums"]), axis=0).tolist()]})

    schema = f"key {key}, sums ARRAY<DOUBLE>"
    parts = rows.select("problem", "fold", "target", "features").mapInArrow(per_partition, schema)
    return {r.key: np.array(r.sums) for r in parts.groupBy("key").applyInPandas(add, schema).collect()}


def fold_moments(rows: DataFrame) -> dict[tuple[str, int], np.ndarray]:
    """Per (problem, fold): rows, positives, then known values, sums and sums of squares per feature."""
    cut = problem_cutter()

    def partial(batch):
        for problem, part, every in cut(batch):
            folds, y = part.column("fold").to_numpy(), part.column("target").to_numpy()
            for fold in np.unique(folds):
                x = every[folds == fold]
                yield f"{fold}:{problem}", np.concatenate([
                    [len(x), y[folds == fold].sum()], (~np.isnan(x)).sum(axis=0), np.nansum(x, axis=0), np.nansum(x * x, axis=0)])

    out = {}
    for key, sums in _summed(rows, partial, "STRING").items():
        fold, problem = key.split(":", 1)
        out[problem, int(fold)] = sums
    return out


def _start(fit: Fit, moments: dict, alike: bool) -> Scorer | None:
    """Standardisation (``alike``: by all training rows of the problem) and zero weights; None where the fit would see
    fewer than two classes."""
    seen = [m for (p, k), m in moments.items() if p == fit.problem and k not in (fit.held_out, TEST_FOLD)]
    if not seen:
        return None
    total = np.sum(seen, axis=0)
    if total[1] in (0, total[0]):
        return None
    if alike:
        total = np.sum([m for (p, k), m in moments.items() if p == fit.problem and k != TEST_FOLD], axis=0)
    known, sums, squares = np.split(total[2:], 3)
    known = np.maximum(known, 1)
    mean = sums / known
    variance = squares / known - mean ** 2
    constant = variance <= 1e-12 * np.maximum(squares / known, 1e-300)
    return Scorer(mean, np.where(constant, 1.0, np.sqrt(np.where(constant, 1.0, variance))), np.zeros(len(mean) + 1))


def _change(shared: Scorer, own: Scorer) -> np.ndarray:
    """The matrix that turns columns standardised by ``shared``, and their column of ones, into those of ``own``."""
    return np.block([[np.diag(shared.scale / own.scale), ((shared.mean - own.mean) / own.scale)[:, None]],
                     [np.zeros((1, len(own.mean))), np.ones((1, 1))]])


def fit_all(rows: DataFrame, fits: list[Fit], max_steps: int = 60, tol: float = 1e-7, alike: bool = False) -> dict[Fit, Scorer]:
    """A scorer per fit. A step that raises the loss is halved; a fit leaves the passes once its Newton
    step is below ``tol``, where the next error is of the order of its square. With ``alike``, all fits of a problem
    standardise by all its training rows, so that one standardisation serves them all."""
    moments = fold_moments(rows)
    scorers = {f: s for f in fits if (s := _start(f, moments, alike)) is not None}
    active = list(scorers)
    base = {f: (np.inf, scorers[f].weights, None) for f in active}  # last accepted loss, weights and step
    # All fits of a problem add up in the coordinates of one of them, so that a batch is standardised once for all.
    common = {f.problem: scorers[f] for f in active}
    change = {f: _change(common[f.problem], scorers[f]) for f in active}
    cut = problem_cutter()
    for _ in range(max_steps):
        if not active:
            return scorers
        by_problem: dict = {}
        for i, f in enumerate(active):
            shared = common[f.problem]
            held = by_problem.setdefault(f.problem, (shared.mean, shared.scale, []))
            held[2].append((i, f.held_out, change[f].T @ scorers[f].weights, np.append((scorers[f].mean - shared.mean) / shared.scale, 1.0)))

        def partial(batch, groups=by_problem):
            for problem, part, x in cut(batch):
                mean, scale, members = groups[problem]
                fold, y = part.column("fold").to_numpy(), part.column("target").to_numpy()
                z = np.hstack([(x - mean) / scale, np.ones((len(x), 1))])
                missing = np.isnan(z)
                gaps = missing.any()
                for i, held_out, weights, means in members:
                    if gaps:
                        np.copyto(z, means, where=missing)
                    use, m = fold != held_out, z @ weights
                    e = np.exp(-np.abs(m))
                    p = np.where(m >= 0, 1.0, e) / (1 + e)
                    hessian = (z * (p * (1 - p) * use)[:, None]).T @ z
                    loss = np.sum((np.maximum(m, 0) + np.log1p(e) - y * m) * use)
                    yield i, np.concatenate([[loss], z.T @ ((p - y) * use), hessian.ravel()])

        # Late steps concern few problems, and need not read the rows of the others.
        sums = _summed(rows.where((F.col("fold") != TEST_FOLD) & F.col("problem").isin(list(by_problem))), partial, "INT")
        still = []
        for i, f in enumerate(active):
            w, d = scorers[f].weights, len(scorers[f].weights)
            penalty = np.append(np.full(d - 1, 1 / f.c), 0.0)
            loss = sums[i][0] + 0.5 * np.sum(penalty * w * w)
            last, origin, step = base[f]
            if loss > last + 1e-9 * max(1.0, abs(last)):
                step = step / 2
                base[f] = (last, origin, step)
                scorers[f].weights = origin + step
                still.append(f)
                continue
            own = change[f]
            hessian = own @ sums[i][1 + d:].reshape(d, d) @ own.T + np.diag(penalty)
            step = -np.linalg.lstsq(hessian, own @ sums[i][1:1 + d] + penalty * w, rcond=None)[0]
            base[f] = (loss, w, step)
            scorers[f].weights = w + step
            if np.max(np.abs(step)) > tol:
                still.append(f)
        active = still
    if active:
        raise RuntimeError(f"{len(active)} logistic fits did not converge in {max_steps} steps")
    return scorers


def fit_or_constant(rows: DataFrame, problem: str, c: float, leave_out: bool = True) -> dict[Fit, Scorer]:
    """Scorers of one problem: for all its rows and, with ``leave_out``, for each fold that is left out. Where a fit would
    see one class only, its scorer gives that class probability 1."""
    sizes = {r.fold: (r.n, r.positive) for r in rows.groupBy("fold").agg(F.count("*").alias("n"), F.sum("target").alias("positive")).collect()}
    fits = [Fit(problem, k, c) for k in ([TEST_FOLD, *sorted(sizes)] if leave_out else [TEST_FOLD])]
    scorers = fit_all(rows, fits, alike=True)
    for f in [f for f in fits if f not in scorers]:
        seen = [v for k, v in sizes.items() if k != f.held_out]
        if not seen:
            raise ValueError(f"{problem} has no rows to learn from")
        d = len(rows.first().features)
        scorers[f] = Scorer(np.zeros(d), np.ones(d), np.append(np.zeros(d), np.inf if seen[0][1] else -np.inf))
    return scorers


def score_all(rows: DataFrame, scorers: dict[Fit, Scorer], test_rows: bool = False) -> DataFrame:
    """(problem, record_id, target, held_out, c, probability, log_loss): every row scored by the fits of its
    problem that left its fold out or, with ``test_rows``, every test row by all fits of its problem."""
    by_problem: dict = {}
    for f, s in scorers.items():
        by_problem.setdefault(f.problem, []).append((f.held_out, f.c, standardiser(s.mean, s.scale), s.weights))
    columns, cut = ["problem", "record_id", "target", "held_out", "c", "probability", "log_loss"], problem_cutter()

    def score(batches):
        for batch in batches:
            for problem, part, x in cut(batch):
                fold = part.column("fold").to_numpy()
                for held_out, c, design, weights in by_problem.get(problem, []):
                    use = fold == (TEST_FOLD if test_rows else held_out)
                    if not use.any():
                        continue
                    some, m = part.filter(pa.array(use)), design(x[use]) @ weights
                    loss = np.logaddexp(0, m) - some.column("target").to_numpy() * m
                    yield pa.RecordBatch.from_arrays(
                        [*[some.column(n) for n in columns[:3]], pa.array(np.full(len(m), held_out, np.int32)), pa.array(np.full(len(m), float(c))),
                         pa.array(0.5 * (1 + np.tanh(m / 2))), pa.array(loss)], columns)

    return rows.select("problem", "fold", "record_id", "target", "features").mapInArrow(
        score, "problem STRING, record_id BIGINT, target INT, held_out INT, c DOUBLE, probability DOUBLE, log_loss DOUBLE")


def penalty_scores(rows: DataFrame, penalties: list[float]) -> dict[str, dict[float, float]]:
    """{problem: {C: mean AUC over the inner folds}}; a fold with one class on either side does not count."""
    folds = rows.where(F.col("fold") != TEST_FOLD).select("problem", "fold").distinct().collect()
    scorers = fit_all(rows, [Fit(r.problem, r.fold, c) for r in folds for c in penalties])
    scored = score_all(rows.where(F.col("fold") != TEST_FOLD), scorers)
    means = auc(scored, ["problem", "held_out", "c"]).groupBy("problem", "c").agg(F.avg("auc").alias("auc"))
    out: dict = {r.problem: {} for r in folds}
    for r in means.where(F.col("auc").isNotNull()).collect():
        out[r.problem][r.c] = r.auc
    return out


def choose_penalty(means: dict[float, float], default: float = 1.0, tol: float = 1e-6) -> float:
    """The smallest C whose mean AUC is within ``tol`` of the best; the default where none has one."""
    if not means:
        return default
    best = max(means.values())
    return min(c for c, a in means.items() if a >= best - tol)
