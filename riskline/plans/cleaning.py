"""Cleaning jobs: cleaned task tables, the cleaning report, limit violations and the category audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning as op
from ..sources.tables import read_raw
from .common import cleaned, per_task, specs


def clean_heart(spark: SparkSession, root: str) -> DataFrame:
    """Heart records with a binary target (num > 0), no missing targets and no exact duplicates."""
    return cleaned(spark, root, "heart")


def clean_diabetes(spark: SparkSession, root: str) -> DataFrame:
    """Diabetes records with zero sentinels as NULL and exact duplicates removed."""
    return cleaned(spark, root, "diabetes")


def clean_kidney(spark: SparkSession, root: str) -> DataFrame:
    """Kidney records with strings stripped (tabs included), target from class, duplicates removed."""
    return cleaned(spark, root, "ckd")


def clean_liver(spark: SparkSession, root: str) -> DataFrame:
    """Liver records with gender stripped, target from selector, duplicates removed."""
    return cleaned(spark, root, "liver")


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """Per task: rows read, missing targets, duplicates, rows kept, sentinels nulled, strings stripped."""
    sp = specs(spark, root)
    return per_task(lambda t: op.cleaning_report(read_raw(spark, root, t), sp[t]))


def validate_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Every cell outside its field's declared limits or codes, one row per bad cell."""
    sp = specs(spark, root)
    return per_task(lambda t: op.validate_ranges(read_raw(spark, root, t), sp[t]))


def category_audit(spark: SparkSession, root: str) -> DataFrame:
    """Declared codes never used and used codes never declared, per task and field."""
    sp = specs(spark, root)
    return per_task(lambda t: op.category_audit(spark, cleaned(spark, root, t), sp[t]))


CLEAN_HEART_SQL = """
SELECT min(record_id) AS record_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak,
       slope, ca, thal, CAST(num > 0 AS INTEGER) AS target
FROM heart_records WHERE num IS NOT NULL
GROUP BY ALL
"""

CLEAN_DIABETES_SQL = """
SELECT min(record_id) AS record_id, pregnancies, nullif(glucose, 0) AS glucose,
       nullif(blood_pressure, 0) AS blood_pressure, nullif(skin_thickness, 0) AS skin_thickness,
       nullif(insulin, 0) AS insulin, nullif(bmi, 0) AS bmi, diabetes_pedigree_function, age,
       CAST(outcome = 1 AS INTEGER) AS target
FROM diabetes_records WHERE outcome IS NOT NULL
GROUP BY ALL
"""

_KIDNEY_STRINGS = ["rbc", "pc", "pcc", "ba", "htn", "dm", "cad", "appet", "pe", "ane"]


def _strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


CLEAN_KIDNEY_SQL = (
    "SELECT min(record_id) AS record_id, age, bp, sg, al, su, "
    + ", ".join(f"{_strip_sql(c)} AS {c}" for c in ["rbc", "pc", "pcc", "ba"])
    + ", bgr, bu, sc, sod, pot, hemo, pcv, wbcc, rbcc, "
    + ", ".join(f"{_strip_sql(c)} AS {c}" for c in ["htn", "dm", "cad", "appet", "pe", "ane"])
    + f", CAST({_strip_sql('class')} = 'ckd' AS INTEGER) AS target "
    "FROM kidney_records WHERE class IS NOT NULL GROUP BY ALL"
)

CLEAN_LIVER_SQL = f"""
SELECT min(record_id) AS record_id, age, {_strip_sql('gender')} AS gender, tb, db, alkphos, sgpt, sgot, tp, alb,
       ag_ratio, CAST(selector = 1 AS INTEGER) AS target
FROM liver_records WHERE selector IS NOT NULL
GROUP BY ALL
"""

CLEANING_REPORT_SQL = f"""
WITH kept AS (
  SELECT 'heart' AS task, count(*) AS n FROM ({CLEAN_HEART_SQL})
  UNION ALL SELECT 'diabetes', count(*) FROM ({CLEAN_DIABETES_SQL})
  UNION ALL SELECT 'ckd', count(*) FROM ({CLEAN_KIDNEY_SQL})
  UNION ALL SELECT 'liver', count(*) FROM ({CLEAN_LIVER_SQL})
), base AS (
  SELECT 'heart' AS task, count(*) AS rows_read, count(*) FILTER (WHERE num IS NULL) AS missing FROM heart_records
  UNION ALL SELECT 'diabetes', count(*), count(*) FILTER (WHERE outcome IS NULL) FROM diabetes_records
  UNION ALL SELECT 'ckd', count(*), count(*) FILTER (WHERE class IS NULL) FROM kidney_records
  UNION ALL SELECT 'liver', count(*), count(*) FILTER (WHERE selector IS NULL) FROM liver_records
)
SELECT task, 'rows_read' AS item, '' AS "column", rows_read AS count FROM base
UNION ALL SELECT task, 'missing_target', '', missing FROM base
UNION ALL SELECT b.task, 'duplicates', '', rows_read - missing - n FROM base b JOIN kept k USING (task)
UNION ALL SELECT task, 'rows_kept', '', n FROM kept
UNION ALL SELECT 'diabetes', 'zero_to_null', c, n FROM (
  SELECT unnest(['glucose', 'blood_pressure', 'skin_thickness', 'insulin', 'bmi']) AS c,
         unnest([count(*) FILTER (WHERE glucose = 0), count(*) FILTER (WHERE blood_pressure = 0),
                 count(*) FILTER (WHERE skin_thickness = 0), count(*) FILTER (WHERE insulin = 0),
                 count(*) FILTER (WHERE bmi = 0)]) AS n
  FROM diabetes_records)
UNION ALL SELECT 'ckd', 'stripped', c, n FROM (
  SELECT unnest([{', '.join(repr(c) for c in _KIDNEY_STRINGS + ['class'])}]) AS c,
         unnest([{', '.join(f"count(*) FILTER (WHERE {c} <> {_strip_sql(c)})" for c in _KIDNEY_STRINGS + ['class'])}]) AS n
  FROM kidney_records)
UNION ALL SELECT 'liver', 'stripped', 'gender', count(*) FILTER (WHERE gender <> {_strip_sql('gender')}) FROM liver_records
"""

