"""Import delimited text files that have a header but no key column into typed task tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.cleaning import union_all
from .tables import RAW_SCHEMAS, TASKS

#: Quotes stand for themselves when doubled; edge spaces, tabs and line breaks belong to the text.
FORMAT = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Bits of a row_id that count a task's rows.
ROW_BITS = 58


def header_of(spark: SparkSession, path: str, **options) -> tuple[str, ...]:
    """A file's column names in its own order."""
    first = spark.read.csv(path, **(FORMAT | options | {"header": False})).limit(1).collect()
    return tuple(first[0]) if first else ()


def _typed(name: str, kind: T.DataType) -> Column:
    text = F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        return text.alias(name)
    number = text.cast("double")
    if isinstance(kind, T.DoubleType):
        return F.when(~F.isnan(number), number).alias(name)
    whole = F.when(number % 1 != 0, F.raise_error(F.concat(F.lit(f"not a whole number in {name}: "), text)).cast("double")).otherwise(number)
    return whole.cast(kind).alias(name)


def import_files(spark: SparkSession, files: dict[str, list[str]], out_dir: str, **options) -> dict[str, DataFrame]:
    """Write the files of each task as one typed table with a ``row_id`` that is unique across tasks; {task: table}.

    Columns are matched by header name, whatever their order in each file; columns without a use are ignored. An empty
    cell is missing. Every other text stays as it is, and repeated lines all stay. A file that lacks a required column
    stops the import before anything is written. Numbers must be numbers, or the import fails with the value.
    """
    places = [(task, path) for task, paths in files.items() for path in paths]
    with ThreadPoolExecutor(max_workers=8) as pool:
        headers = dict(zip(places, pool.map(lambda p: header_of(spark, p[1], **options), places)))
    for (task, path), header in headers.items():
        wanted = [f.name for f in RAW_SCHEMAS[task].fields if f.name != "record_id"]
        if missing := [name for name in wanted if name not in header]:
            raise ValueError(f"{path} lacks {', '.join(missing)}")
    tables = {}
    for task, paths in files.items():
        alike: dict = {}
        for path in paths:
            alike.setdefault(headers[task, path], []).append(path)
        kinds = [(f.name, f.dataType) for f in RAW_SCHEMAS[task].fields if f.name != "record_id"]
        parts = [spark.read.schema(T.StructType([T.StructField(name, T.StringType()) for name in header])).csv(
            same, enforceSchema=True, **(FORMAT | options)).select(*[_typed(*k) for k in kinds]) for header, same in alike.items()]
        number = F.lit(list(TASKS).index(task) << ROW_BITS) + F.monotonically_increasing_id()
        union_all(parts).select(number.alias("row_id"), "*").write.parquet(f"{out_dir}/{task}")
        tables[task] = spark.read.parquet(f"{out_dir}/{task}")
    return tables


def column_figures(table: DataFrame, task: str) -> DataFrame:
    """(task, column, rows, missing, distinct, total): what each column holds, ``row_id`` aside. ``total`` adds up the
    numbers and is null for text or without any."""
    cells = F.array(*[F.struct(
        F.lit(f.name).alias("column"), F.col(f.name).cast("string").alias("text"),
        (F.lit(None) if isinstance(f.dataType, T.StringType) else F.col(f.name)).cast("double").alias("number"))
        for f in table.schema.fields if f.name != "row_id"])
    values = table.select(F.inline(cells)).groupBy("column", "text").agg(F.count("*").alias("n"), F.sum("number").alias("number"))
    return values.groupBy("column").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("text").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        F.count("text").alias("distinct"), F.sum("number").alias("total")).select(F.lit(task).alias("task"), "*")
