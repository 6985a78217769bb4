"""Column expressions used across the jobs. All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk bands of a probability: below LOW_CUT is Low, below HIGH_CUT is Moderate, else High.
LOW_CUT = 0.33
HIGH_CUT = 0.66


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace, tabs and newlines included (trim keeps tabs)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def num_text(c) -> Column:
    """A number as text in its shortest decimal form: 1.0 gives '1', 1.01 gives '1.01'."""
    x = col(c).cast("double")
    integral = (x == F.floor(x)) & (F.abs(x) < F.lit(1e15))
    return F.when(x.isNull(), F.lit(None).cast("string")).when(
        integral, x.cast("bigint").cast("string")
    ).otherwise(x.cast("string"))


def risk_level(p) -> Column:
    p = col(p)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < F.lit(LOW_CUT), F.lit("Low"))
        .when(p < F.lit(HIGH_CUT), F.lit("Moderate"))
        .otherwise(F.lit("High"))
    )


def seeded_hash(seed, key) -> Column:
    """A 60-bit hash of (seed, key), a pure function of its inputs, stable across engines and runs.

    The same value is cast('0x' || substr(md5(seed || ':' || key), 1, 15) AS BIGINT) in SQL engines
    with hex literals, which keeps test oracles simple.
    """
    seed_c = F.lit(str(seed)) if not isinstance(seed, Column) else seed.cast("string")
    text = F.concat(seed_c, F.lit(":"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def parse_iso_utc(c) -> Column:
    """ISO-8601 text with offset (fraction optional) to a UTC timestamp; NULL when unparseable."""
    s = col(c)
    with_frac = F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    no_frac = F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.coalesce(with_frac, no_frac, s.try_cast("timestamp"))


def safe_div(a, b) -> Column:
    return F.try_divide(col(a), col(b))


def div0(a, b) -> Column:
    """a / b, or 0 when b is 0 (the convention for precision, recall and F1)."""
    a, b = col(a), col(b)
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)
