"""Drift of logged inputs against brute force over made-up values and over the tables."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest

from riskline.operators.drift import field_drift
from riskline.plans import drift as jobs
from riskline.plans.common import cleaned, specs
from riskline.plans.logbook import log_rows

SCHEMA = "task STRING, field STRING, period INT, number DOUBLE, word STRING"


def brute(new: list, old: list) -> tuple:
    """(psi, ks) of two lists of numbers or of words."""
    if not new or not old:
        return None, None
    if isinstance(old[0], str):
        bins, ks = sorted({*new, *old}), None
        a, b = ([side.count(x) / len(side) for x in bins] for side in (new, old))
    else:
        cuts = sorted({round(float(np.quantile(old, i / 10)), 9) for i in range(1, 10)})
        a, b = (np.bincount(np.searchsorted(cuts, side, side="left"), minlength=len(cuts) + 1) / len(side) for side in (new, old))
        ks = max(abs(np.mean(np.array(new) <= v) - np.mean(np.array(old) <= v)) for v in {*new, *old})
    a, b = np.maximum(a, 1e-4), np.maximum(b, 1e-4)
    return float(np.sum((a - b) * np.log(a / b))), ks


def same(got, expected) -> bool:
    return got is None if expected is None else got == pytest.approx(expected, abs=1e-9)


def test_made_up_values_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    old = [("t", "size", 0, float(v), None) for v in np.round(draw.normal(size=300) * 40, 1)]
    old += [("t", "flat", 0, 3.0, None)] * 50 + [("t", "word", 0, None, w) for w in ["a", "b", "b", "A"] * 9]
    new = [("t", "size", p, float(v), None) for p in (1, 2) for v in np.round(draw.normal(size=90) * 30 + 20 * p, 1)]
    new += [("t", "flat", 1, v, None) for v in (3.0, 3.0, 2.0, -1.0)] + [("t", "word", 1, None, w) for w in ("a", "c", "c")]
    new += [("t", "size", 3, None, None)] * 2 + [("t", "word", 1, None, None), ("t", "unknown", 1, 4.0, None)]
    got = {(r.field, r.period): r for r in field_drift(
        spark.createDataFrame(new, SCHEMA), spark.createDataFrame(old, SCHEMA).drop("period"), "period").collect()}
    assert set(got) == {(f, p) for _, f, p, _, _ in new}
    for (field, period), r in got.items():
        fresh = [v if v is not None else w for _, f, p, v, w in new if (f, p) == (field, period)]
        known = [x for x in fresh if x is not None]
        psi, ks = brute(known, [v if v is not None else w for _, f, _, v, w in old if f == field])
        assert (r.live, r.missing) == (len(known), len(fresh) - len(known))
        assert same(r.psi, psi) and same(r.ks, ks), (field, period)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_logged_inputs_equal_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    known = specs(spark, root)
    logged: dict = {}
    for r in log_rows(spark, root).collect():
        try:
            sent = json.loads(r.input_json or "{}")
        except ValueError:
            sent = {}
        for f in known[r.disease_key].fields if r.disease_key in known else []:
            value = sent.get(f.name)
            if value is not None:
                text = str(value).strip()
                text = dict(f.categories).get(text, text)
                value = text if f.dtype == "str" and f.kind == "categorical" else float(text)
                if value == 0 and f.name in known[r.disease_key].zero_as_missing:
                    value = None
            logged.setdefault((r.disease_key, r.ts.strftime("%Y-%m-01"), f.name), []).append(value)
    kinds = {(t, f.name): f for t, s in known.items() for f in s.fields}
    trained = {t: cleaned(spark, root, t).toPandas() for t in known}
    got = {(r.task, str(r.month), r.field): r for r in jobs.input_drift(spark, root).collect()}
    assert set(got) == set(logged)
    for (task, month, field), values in logged.items():
        old, new = trained[task][field].dropna().tolist(), [v for v in values if v is not None]
        if kinds[task, field].kind == "categorical":
            old, new = ([v if isinstance(v, str) else str(float(v)) for v in side] for side in (old, new))
        psi, ks = brute(new, old)
        r = got[task, month, field]
        assert (r.live, r.missing) == (len(new), len(values) - len(new)), (task, month, field)
        assert same(r.psi, psi) and same(r.ks, ks), (task, month, field)
