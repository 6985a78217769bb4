"""Readers for the raw task tables, the spec tables, the request stream and the log.

Every table is read with a declared schema, so a reader never infers types and a
column that drifts in type fails fast instead of silently changing meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Table holding each task's raw training records.
TASK_TABLES = {
    "heart": "heart_records",
    "diabetes": "diabetes_records",
    "ckd": "kidney_records",
    "liver": "liver_records",
}

TASKS = ["heart", "diabetes", "ckd", "liver"]


_ATOMIC = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "DOUBLE": T.DoubleType(), "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampType(), "ARRAY<STRING>": T.ArrayType(T.StringType()),
    "ARRAY<STRUCT<label: STRING, code: STRING>>": T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()), T.StructField("code", T.StringType())])),
}


def _schema(spec: str) -> T.StructType:
    """A StructType from "name TYPE, ..." text (types limited to those used by these tables)."""
    fields = []
    for part in spec.split(", ") if "STRUCT" not in spec else _split_struct_spec(spec):
        name, typ = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _ATOMIC[typ.strip()]))
    return T.StructType(fields)


def _split_struct_spec(spec: str) -> list[str]:
    head, tail = spec.split(", categories ", 1)
    return head.split(", ") + ["categories " + tail]


RAW_SCHEMAS = {
    "heart": _schema(
        "record_id BIGINT, age INT, sex INT, cp INT, trestbps INT, chol INT, fbs INT, restecg INT, "
        "thalach INT, exang INT, oldpeak DOUBLE, slope INT, ca DOUBLE, thal DOUBLE, num INT"
    ),
    "diabetes": _schema(
        "record_id BIGINT, pregnancies INT, glucose INT, blood_pressure INT, skin_thickness INT, "
        "insulin INT, bmi DOUBLE, diabetes_pedigree_function DOUBLE, age INT, outcome INT"
    ),
    "ckd": _schema(
        "record_id BIGINT, age DOUBLE, bp DOUBLE, sg DOUBLE, al DOUBLE, su DOUBLE, rbc STRING, pc STRING, "
        "pcc STRING, ba STRING, bgr DOUBLE, bu DOUBLE, sc DOUBLE, sod DOUBLE, pot DOUBLE, hemo DOUBLE, "
        "pcv DOUBLE, wbcc DOUBLE, rbcc DOUBLE, htn STRING, dm STRING, cad STRING, appet STRING, pe STRING, "
        "ane STRING, class STRING"
    ),
    "liver": _schema(
        "record_id BIGINT, age INT, gender STRING, tb DOUBLE, db DOUBLE, alkphos INT, sgpt INT, sgot INT, "
        "tp DOUBLE, alb DOUBLE, ag_ratio DOUBLE, selector INT"
    ),
}

TASK_SPECS_SCHEMA = _schema(
    "disease_key STRING, display_name STRING, target_column STRING, target_rule STRING, "
    "positive_label STRING, negative_label STRING, numeric_features ARRAY<STRING>, "
    "categorical_features ARRAY<STRING>, derived_features ARRAY<STRING>, zero_as_missing ARRAY<STRING>"
)

FIELD_SPECS_SCHEMA = _schema(
    "disease_key STRING, position INT, name STRING, label STRING, kind STRING, dtype STRING, "
    "min_value DOUBLE, max_value DOUBLE, default_value STRING, step DOUBLE, unit STRING, "
    "categories ARRAY<STRUCT<label: STRING, code: STRING>>"
)

SCORE_REQUESTS_SCHEMA = _schema(
    "request_id BIGINT, client_id STRING, channel STRING, disease_key STRING, requested_at TIMESTAMP, "
    "received_at TIMESTAMP, payload STRING"
)

PREDICTION_LOG_SCHEMA = _schema(
    "id BIGINT, timestamp STRING, disease_key STRING, disease_display_name STRING, probability DOUBLE, "
    "predicted_label STRING, risk_level STRING, confidence DOUBLE, patient_input STRING, "
    "probability_low DOUBLE, probability_high DOUBLE, decision_threshold DOUBLE, out_of_distribution INT, "
    "novelty_score DOUBLE"
)

MODEL_SCORES_SCHEMA = _schema(
    "study STRING, task STRING, model STRING, repeat INT, fold INT, role STRING, record_id BIGINT, "
    "target INT, probability DOUBLE"
)

SCHEMAS = {
    "task_specs": TASK_SPECS_SCHEMA,
    "field_specs": FIELD_SPECS_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
}
SCHEMAS.update({TASK_TABLES[t]: s for t, s in RAW_SCHEMAS.items()})


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Missing values are NULL here; NaN would sort above every number and break comparisons."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(F.isnan(F.col(f.name)), F.lit(None)).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table with its declared schema (Parquet)."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    return nan_to_null(df)


def read_raw(spark: SparkSession, root: str, task: str) -> DataFrame:
    """Raw records of one task."""
    return read_table(spark, root, TASK_TABLES[task])
