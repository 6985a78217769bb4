"""Evaluation aggregates over scored rows: confusion counts, threshold metrics, ROC / PR
curves, exact AUC, decision thresholds and order statistics.

Scored rows are first reduced to one row per (group, distinct score) with positive and
negative counts (or weights) by a partial aggregate, so ties never travel twice. Curves
and thresholds then run on that table with the bucketed scan of `ordered`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import div0
from .ordered import magnitude_bucket, scan, unit_bucket


def score_counts(df: DataFrame, keys: list[str], score: str = "probability", label: str = "target",
                 weight: str | None = None) -> DataFrame:
    """(keys, score, pos, neg): positives and negatives (or their weights) at each distinct score."""
    w = F.col(weight) if weight else F.lit(1)
    y = F.col(label)
    return df.groupBy(*keys, F.col(score).alias("score")).agg(
        F.sum(F.when(y == 1, w).otherwise(0)).alias("pos"),
        F.sum(F.when(y == 1, 0).otherwise(w)).alias("neg"),
    )


def cumulative(counts: DataFrame, keys: list[str], bucket: Column | None = None, neighbours=()) -> DataFrame:
    """Add tp = cum_pos and fp = cum_neg (rows with score >= this score), totals P and N, and idx."""
    bucket = bucket if bucket is not None else unit_bucket(F.col("score"))
    cum = scan(counts, keys, "score", bucket, sums=["pos", "neg"], neighbours=list(neighbours))
    totals = counts.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(totals, keys)


def auc_from_counts(counts: DataFrame, keys: list[str], bucket: Column | None = None) -> DataFrame:
    """(keys, n_pos, n_neg, auc): exact Mann-Whitney AUC, ties counting half; NULL with one class."""
    c = cumulative(counts, keys, bucket)
    below = F.col("N") - F.col("cum_neg")
    return c.groupBy(*keys).agg(
        F.first("P").alias("n_pos"), F.first("N").alias("n_neg"),
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("_u"),
    ).select(*keys, "n_pos", "n_neg",
             F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                    F.col("_u") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))


def auc(df: DataFrame, keys: list[str], score: str = "probability", label: str = "target",
        weight: str | None = None, bucket: Column | None = None) -> DataFrame:
    return auc_from_counts(score_counts(df, keys, score, label, weight), keys, bucket)


def confusion(df: DataFrame, keys: list[str], threshold, strict: bool = False, score: str = "probability",
              label: str = "target", weight: str | None = None) -> DataFrame:
    """(keys, tn, fp, fn, tp) with positive iff score >= threshold (score > threshold when strict)."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    pred = (F.col(score) > t) if strict else (F.col(score) >= t)
    y = F.col(label) == 1
    w = F.col(weight) if weight else F.lit(1)

    def s(cond):
        return F.sum(F.when(cond, w).otherwise(0))

    return df.groupBy(*keys).agg(
        s(~y & ~pred).alias("tn"), s(~y & pred).alias("fp"), s(y & ~pred).alias("fn"), s(y & pred).alias("tp"))


def rates(tn="tn", fp="fp", fn="fn", tp="tp") -> dict[str, Column]:
    """Accuracy, precision, recall, F1 (0 on a zero denominator), specificity and balanced accuracy."""
    tn, fp, fn, tp = (F.col(x) for x in (tn, fp, fn, tp))
    n = tn + fp + fn + tp
    spec = F.when(tn + fp > 0, tn / (tn + fp))
    recall = div0(tp, tp + fn)
    return {
        "accuracy": F.when(n > 0, (tp + tn) / n),
        "precision": div0(tp, tp + fp),
        "recall": recall,
        "f1": div0(2 * tp, 2 * tp + fp + fn),
        "specificity": spec,
        "balanced_accuracy": F.when(spec.isNotNull(), (recall + spec) / 2),
    }


def youden(df: DataFrame, keys: list[str], score: str = "probability", label: str = "target") -> DataFrame:
    """(keys, threshold, j): the highest cut maximising TPR - FPR; 0.5 for one class or max J <= 0;
    clamped to [0.01, 0.99]. J is compared exactly as tp*N - fp*P in integers."""
    c = cumulative(score_counts(df, keys, score, label), keys)
    gain = F.col("cum_pos") * F.col("N") - F.col("cum_neg") * F.col("P")
    best = c.groupBy(*keys).agg(
        F.max(F.struct(gain.alias("g"), F.col("score").alias("t"))).alias("b"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    one_class = (F.col("P") == 0) | (F.col("N") == 0)
    j = F.when(~one_class, F.col("b.g") / (F.col("P") * F.col("N")))
    raw = F.when(one_class | (F.col("b.g") <= 0), F.lit(0.5)).otherwise(F.col("b.t"))
    return best.select(*keys, F.least(F.greatest(raw, F.lit(0.01)), F.lit(0.99)).alias("threshold"), j.alias("j"))


def roc_points(df: DataFrame, keys: list[str], score: str = "probability", label: str = "target") -> DataFrame:
    """ROC points from an infinite first cut, intermediate collinear points dropped.

    Columns: keys, position, threshold, fpr, tpr.
    """
    counts = score_counts(df, keys, score, label)
    c = cumulative(counts, keys)
    # Point 0 is the infinite cut (0, 0); point i >= 1 is the i-th distinct score, descending.
    start = counts.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).select(
        *keys, F.lit(float("inf")).alias("score"), F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("fp"), F.lit(-1).cast("long").alias("seq"), "P", "N")
    pts = c.select(*keys, "score", F.col("cum_pos").cast("long").alias("tp"),
                   F.col("cum_neg").cast("long").alias("fp"), F.col("idx").alias("seq"), "P", "N").unionByName(start)
    pts = pts.withColumn("fp_tp", F.struct("fp", "tp"))
    nb = scan(pts, keys, "seq", index_bucket(F.col("seq")), neighbours=["fp_tp"], descending=False)
    px, py = F.col("prev_fp_tp.fp"), F.col("prev_fp_tp.tp")
    nx, ny = F.col("next_fp_tp.fp"), F.col("next_fp_tp.tp")
    x, y = F.col("fp"), F.col("tp")
    collinear = (x - px) * (ny - y) == (y - py) * (nx - x)
    kept = nb.where(F.col("prev_fp_tp").isNull() | F.col("next_fp_tp").isNull() | ~collinear)
    kept = kept.select(*keys, F.col("score").alias("thr"), "tp", "fp", "P", "N", "seq")
    ranked = scan(kept, keys, "seq", index_bucket(F.col("seq")), descending=False)
    return ranked.select(
        *keys, F.col("idx").cast("int").alias("position"), F.col("thr").alias("threshold"),
        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"))


def pr_points(df: DataFrame, keys: list[str], score: str = "probability", label: str = "target") -> DataFrame:
    """Precision and recall at each distinct score (positive iff score >= it), plus the end point
    (recall 0, precision 1, threshold NULL); baseline = P / n on every row."""
    c = cumulative(score_counts(df, keys, score, label), keys)
    pts = c.select(*keys, F.col("score").alias("threshold"),
                   div0(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
                   F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("recall"),
                   (F.col("P") / (F.col("P") + F.col("N"))).alias("baseline"))
    end = c.groupBy(*keys).agg(F.first("P").alias("P"), F.first("N").alias("N")).select(
        *keys, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"), (F.col("P") / (F.col("P") + F.col("N"))).alias("baseline"))
    return pts.unionByName(end)


def kth_smallest(df: DataFrame, keys: list[str], value: str, k_of_n, bucket=unit_bucket) -> DataFrame:
    """(keys, n, k, value): the k-th smallest value per group (repeats counted), k = k_of_n(n) clamped
    to 1..n. Exact: distinct values with counts, a bucketed running count, first value reaching k."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("v")).agg(
        F.count(F.lit(1)).alias("cnt"))
    n = counts.groupBy(*keys).agg(F.sum("cnt").alias("n"))
    k = n.select(*keys, "n", F.least(F.greatest(k_of_n(F.col("n")), F.lit(1)), F.col("n")).cast("long").alias("k"))
    cum = scan(counts, keys, "v", bucket(F.col("v")), sums=["cnt"], descending=False)
    hit = cum.join(k, keys).where(F.col("cum_cnt") >= F.col("k")).groupBy(*keys).agg(F.min("v").alias("value"))
    return k.join(hit, keys, "left")


def conformal_k(alpha: float):
    """k = ceil((n + 1)(1 - alpha)) for a split-conformal quantile."""
    return lambda n: F.ceil((n + 1) * F.lit(1.0 - alpha))


def index_bucket(idx: Column, size: int = 4096) -> Column:
    """Bucket of a 0-based (or -1) position: consecutive runs of `size` positions."""
    return F.floor((idx + 1) / F.lit(size)).cast("int")


def linear_quantile(df: DataFrame, keys: list[str], value: str, q: float, bucket=unit_bucket) -> DataFrame:
    """(keys, n, quantile): the linearly interpolated q-quantile per group, exact.

    With sorted x[0..n-1] and h = (n - 1) q, the result is x[floor h] + (h - floor h)(x[floor h + 1] - x[floor h]).
    Both order statistics come from one bucketed running count."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("v")).agg(
        F.count(F.lit(1)).alias("cnt"))
    n = counts.groupBy(*keys).agg(F.sum("cnt").alias("n"))
    h = (F.col("n") - 1) * F.lit(q)
    pos = n.select(*keys, "n", (F.floor(h) + 1).cast("long").alias("k1"),
                   F.least(F.floor(h) + 2, F.col("n")).cast("long").alias("k2"), (h - F.floor(h)).alias("frac"))
    cum = scan(counts, keys, "v", bucket(F.col("v")), sums=["cnt"], descending=False)
    j = cum.join(pos, keys)
    g = j.groupBy(*keys, "n", "frac").agg(
        F.min(F.when(F.col("cum_cnt") >= F.col("k1"), F.col("v"))).alias("x1"),
        F.min(F.when(F.col("cum_cnt") >= F.col("k2"), F.col("v"))).alias("x2"))
    return g.select(*keys, "n", (F.col("x1") + F.col("frac") * (F.col("x2") - F.col("x1"))).alias("quantile"))


def linear_quantiles(counts: DataFrame, keys: list[str], qs: list[float], value: str = "v", count: str = "cnt",
                     bucket=magnitude_bucket) -> DataFrame:
    """(keys, n, quantiles): several linearly interpolated quantiles per group, exact, from one running count.

    ``counts`` has one row for each distinct value of a group, with the number of its rows."""
    n = counts.groupBy(*keys).agg(F.sum(count).alias("n"))
    cum = scan(counts, keys, value, bucket(F.col(value)), sums=[count], descending=False).join(n, keys)

    def nth(k):
        return F.min(F.when(F.col(f"cum_{count}") >= k, F.col(value)))

    found = []
    for q in qs:
        h = (F.col("n") - 1) * F.lit(q)
        low, high = nth(F.floor(h) + 1), nth(F.least(F.floor(h) + 2, F.col("n")))
        found.append(low + (h - F.floor(h)) * (high - low))
    return cum.groupBy(*keys, "n").agg(F.array(*found).alias("quantiles"))


def share_below(queries: DataFrame, reference: DataFrame, keys: list[str], value: str, bucket=unit_bucket) -> DataFrame:
    """For each query row, the share of reference values strictly below its value (an as-of rank).

    Reference values and query values are merged into one distinct-value table per group and
    scanned once in ascending order; no query is compared with the reference row by row."""
    ref = reference.groupBy(*keys, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("cnt"))
    qv = queries.select(*keys, F.col(value).alias("v")).distinct().withColumn("cnt", F.lit(0).cast("long"))
    allv = ref.unionByName(qv).groupBy(*keys, "v").agg(F.sum("cnt").alias("cnt"))
    cum = scan(allv, keys, "v", bucket(F.col("v")), sums=["cnt"], descending=False)
    tot = ref.groupBy(*keys).agg(F.sum("cnt").alias("_n"))
    below = cum.join(tot, keys).select(*keys, F.col("v").alias(value),
                                       ((F.col("cum_cnt") - F.col("cnt")) / F.col("_n")).alias("share_below"))
    return queries.join(below, [*keys, value], "left")
