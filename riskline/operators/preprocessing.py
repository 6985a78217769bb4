"""Fitted preprocessing: median / mode / mean fill, IQR clipping, ordinal codes and derived
features, in the fixed order impute, clip, encode, derive.

Fitting is two wide aggregates over the fitting rows (fills, then quartiles of the filled
columns). The fitted state is O(features) and is kept on the driver as literals, so applying
it to any number of rows, in batch or in a stream, is a single narrow projection.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..specs import TaskSpec


@dataclass
class FeatureState:
    feature: str
    kind: str  # "numeric" | "categorical"
    fill: object = None  # native value (float for numeric, native type for categorical)
    lo: float | None = None
    hi: float | None = None
    categories: list = field(default_factory=list)  # sorted native values
    text_categories: bool = False


@dataclass
class PreprocState:
    task: str
    features: list[FeatureState]

    def get(self, name: str) -> FeatureState:
        for f in self.features:
            if f.feature == name:
                return f
        raise KeyError(name)

    def to_json(self) -> str:
        return json.dumps({"task": self.task, "features": [asdict(f) for f in self.features]})

    @staticmethod
    def from_json(text: str) -> "PreprocState":
        d = json.loads(text)
        return PreprocState(d["task"], [FeatureState(**f) for f in d["features"]])


def fit_state(df: DataFrame, spec: TaskSpec, impute: str | None = "median", clip: bool = True) -> PreprocState:
    """Fit fills, fences and categories on the given rows (already cleaned)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    num = list(spec.numeric)
    cat = list(spec.categorical)
    aggs = []
    for c in num:
        x = F.col(c).cast("double")
        if impute == "median":
            aggs.append(F.median(x).alias(f"fill__{c}"))
        elif impute == "mean":
            aggs.append(F.avg(x).alias(f"fill__{c}"))
        else:
            aggs.append(F.lit(None).cast("double").alias(f"fill__{c}"))
    for c in cat:
        aggs.append((F.mode(F.col(c), True) if impute else F.lit(None).cast(types[c])).alias(f"fill__{c}"))
        aggs.append(F.array_sort(F.collect_set(F.col(c))).alias(f"cats__{c}"))
    first = df.agg(*aggs).collect()[0]
    fills = {c: first[f"fill__{c}"] for c in num + cat}
    fences = {}
    if clip and num:
        q = []
        for c in num:
            filled = F.coalesce(F.col(c).cast("double"), F.lit(fills[c]).cast("double"))
            q.append(F.percentile(filled, F.array(F.lit(0.25), F.lit(0.75))).alias(f"q__{c}"))
        second = df.agg(*q).collect()[0]
        for c in num:
            qs = second[f"q__{c}"]
            if qs is None or qs[0] is None:
                fences[c] = (None, None)
            else:
                iqr = qs[1] - qs[0]
                fences[c] = (qs[0] - 1.5 * iqr, qs[1] + 1.5 * iqr)
    feats = []
    for c in num:
        lo, hi = fences.get(c, (None, None))
        feats.append(FeatureState(c, "numeric", fills[c], lo, hi))
    for c in cat:
        feats.append(FeatureState(c, "categorical", fills[c], None, None, list(first[f"cats__{c}"] or []),
                                  isinstance(types[c], T.StringType)))
    return PreprocState(spec.key, feats)


def _lit(v, text: bool) -> Column:
    if v is None:
        return F.lit(None).cast("string" if text else "double")
    return F.lit(v) if text else F.lit(float(v))


def encoded_columns(state: PreprocState, zero_as_missing=()) -> dict[str, Column]:
    """Column expressions of the processed numeric and categorical features."""
    out = {}
    for f in state.features:
        c = F.col(f.feature)
        if f.kind == "numeric":
            x = c.cast("double")
            if f.feature in zero_as_missing:
                x = F.when(x == 0, F.lit(None).cast("double")).otherwise(x)
            if f.fill is not None:
                x = F.coalesce(x, F.lit(float(f.fill)))
            if f.lo is not None:
                x = F.when(x < F.lit(f.lo), F.lit(f.lo)).when(x > F.lit(f.hi), F.lit(f.hi)).otherwise(x)
            out[f.feature] = x
        else:
            v = c if f.text_categories else c.cast("double")
            if f.fill is not None:
                v = F.coalesce(v, _lit(f.fill, f.text_categories))
            cats = F.array(*[_lit(x, f.text_categories) for x in f.categories]) if f.categories else None
            if cats is None:
                code = F.when(v.isNotNull(), F.lit(-1.0))
            else:
                code = (F.array_position(cats, v) - 1).cast("double")
            out[f.feature] = F.when(v.isNull(), F.lit(None).cast("double")).otherwise(code)
    return out


def derived_columns(task: str, col) -> dict[str, Column]:
    """The task's derived features from (processed or raw) feature columns given by col(name)."""

    def d(name):
        return col(name).cast("double")

    if task == "heart":
        age = d("age")
        return {
            "rate_pressure_product": d("thalach") * d("trestbps") / 100.0,
            "heart_rate_reserve": 220.0 - age - d("thalach"),
            "chol_age_ratio": F.try_divide(d("chol"), F.when(age == 0, F.lit(0.001)).otherwise(age)),
        }
    if task == "diabetes":
        return {
            "glucose_bmi_interaction": d("glucose") * d("bmi") / 100.0,
            "insulin_glucose_ratio": F.try_divide(d("insulin"), d("glucose") + 0.001),
        }
    if task == "ckd":
        return {"comorbidity_count": d("htn") + d("dm") + d("cad")}
    if task == "liver":
        return {
            "ast_alt_ratio": F.try_divide(d("sgot"), d("sgpt") + 0.001),
            "bilirubin_ratio": F.try_divide(d("db"), d("tb") + 0.001),
        }
    return {}


def transform(df: DataFrame, spec: TaskSpec, state: PreprocState, keep=("record_id", "target"),
              zero_as_missing=(), derive: bool = True) -> DataFrame:
    """Processed rows: kept columns plus features in model order (numeric, derived, categorical)."""
    enc = encoded_columns(state, zero_as_missing)
    base = df.select(*[F.col(k) for k in keep if k in df.columns], *[e.alias(n) for n, e in enc.items()])
    if not derive:
        return base
    der = derived_columns(spec.key, F.col)
    with_der = base.select("*", *[e.alias(n) for n, e in der.items() if n in spec.derived])
    order = [k for k in keep if k in df.columns] + [f for f in spec.features if f in with_der.columns]
    return with_der.select(*order)


def feature_names(spec: TaskSpec, derive: bool = True) -> list[str]:
    return [f for f in spec.features if derive or f not in spec.derived]


def state_rows(state: PreprocState) -> list[tuple]:
    """(task, feature, kind, fill, lo, hi, categories) rows of a fitted state, fills and codes as text."""
    rows = []
    for f in state.features:
        if f.kind == "numeric":
            rows.append((state.task, f.feature, "numeric", _num_str(f.fill), f.lo, f.hi, None))
        else:
            conv = (lambda v: v) if f.text_categories else _num_str
            rows.append((state.task, f.feature, "categorical", None if f.fill is None else conv(f.fill), None, None,
                         [conv(v) for v in f.categories]))
    return rows


def _num_str(v) -> str | None:
    if v is None:
        return None
    x = float(v)
    if x == int(x) and abs(x) < 1e15:
        return str(int(x))
    return repr(x)


STATE_SCHEMA = "task STRING, feature STRING, kind STRING, fill STRING, lo DOUBLE, hi DOUBLE, categories ARRAY<STRING>"
