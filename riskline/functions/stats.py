"""Distribution functions written as Spark column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def student_t_two_sided(t: Column, df: Column) -> Column:
    """Two-sided p-value P(|T| >= |t|) of Student's t with integer df >= 1.

    Uses the finite series for integer degrees of freedom (Abramowitz and Stegun 26.7.3 / 26.7.4):
    with theta = atan(|t| / sqrt(df)), A = P(|T| < |t|) is
      odd df:  (2/pi) (theta + sin cos (1 + 2/3 c^2 + 2*4/(3*5) c^4 + ...))   (no bracket term for df = 1)
      even df: sin (1 + 1/2 c^2 + 1*3/(2*4) c^4 + ...)
    where c = cos(theta); the series has (df - 3) / 2 resp. (df - 2) / 2 terms after the first.
    """
    v = df.cast("int")
    theta = F.atan(F.abs(t) / F.sqrt(v.cast("double")))
    c2 = F.pow(F.cos(theta), 2)
    s = F.sin(theta)
    odd = (v % 2) == 1
    terms = F.when(odd, F.floor((v - 3) / 2)).otherwise(F.floor((v - 2) / 2)).cast("int")
    idx = F.when(terms >= 1, F.sequence(F.lit(1), terms)).otherwise(F.array().cast("array<int>"))

    def step(acc, j):
        jd = j.cast("double")
        ratio = F.when(odd, (2 * jd) / (2 * jd + 1)).otherwise((2 * jd - 1) / (2 * jd))
        term = acc["term"] * ratio * c2
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    series = F.aggregate(idx, start, step, lambda acc: acc["total"])
    a_odd = F.when(v == 1, 2 * theta / F.lit(math.pi)).otherwise(
        (2 / F.lit(math.pi)) * (theta + s * F.cos(theta) * series))
    a_even = s * series
    a = F.when(odd, a_odd).otherwise(a_even)
    return F.when(v >= 1, F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - a)))
