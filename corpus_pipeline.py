"""A staged pipeline that turns the documents table into packed training windows.

Stages run in order; each reads what the one before it kept, from Parquet:

1. toxicity: drop documents that the string-kernel model, fitted on the labels, finds toxic.
2. near_duplicates: keep one document of each group of near copies.
3. decontamination: drop documents that hold benchmark passages.
4. secrets: replace credentials and random-looking strings in the texts.
5. packing: encode and pack the documents into windows of 1,024 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.decontamination import drop_contaminated
from riskline.llm.near_duplicates import keep_one_of_each
from riskline.llm.packing import pack_documents
from riskline.llm.secrets import redact_secrets
from riskline.llm.tokens import default_tokenizer
from riskline.llm.toxicity import drop_toxic, fit_toxicity
from riskline.session import scratch_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are alike to 0.8 or more."""
    return keep_one_of_each(docs, words_per_shingle=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced; ``n_chars`` follows the text."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their ids and their place in the training windows."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{scratch_path(spark, 'corpus-' + name)}/documents"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
