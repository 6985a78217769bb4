"""Structured Streaming jobs: live monitoring totals over the prediction log, and scoring of
arriving requests with quarantine of bad ones and an append-only, restart-safe log.

Both run with a checkpoint location, so a stopped query resumes from its last committed
offsets: nothing is lost and nothing is counted or logged twice. Tests and batch backfills
drive them with trigger(availableNow=True).
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as mt
from ..operators import requests as rq
from ..operators.ordered import positive_bucket
from ..session import finished, materialize, use_utc
from ..sources.tables import PREDICTION_LOG_SCHEMA, SCORE_REQUESTS_SCHEMA


def source_path(root: str, name: str) -> str:
    """Path of a named table for the file stream source. The source globs its path; a one-file
    glob reads exactly that file (a plain file path would be taken as the base directory)."""
    return f"{root.rstrip('/')}/{name}.[p]arquet"


def monitor_totals(log: DataFrame) -> DataFrame:
    """Running totals per task and risk level: rows, mean probability, novel rows."""
    return log.groupBy("disease_key", "risk_level").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("probability").alias("mean_probability"),
        F.count_if(F.col("out_of_distribution") == 1).alias("novel"))


def run_monitor(spark: SparkSession, source: str, checkpoint: str, sink: str) -> None:
    """Keep the monitoring totals current: each micro-batch writes the complete result table in a folder of its own, and
    ``latest_totals`` reads the newest."""
    use_utc(spark)
    stream = spark.readStream.schema(PREDICTION_LOG_SCHEMA).parquet(source)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{sink}/batch={batch_id}/{uuid4().hex}")

    q = (monitor_totals(stream).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(write).trigger(availableNow=True).start())
    q.awaitTermination()


def latest_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The monitoring totals after the last micro-batch that was written whole."""
    tables = finished(spark, f"{sink}/batch=*/*")
    return spark.read.parquet(max(tables, key=lambda t: int(t.rsplit("batch=", 1)[1].split("/")[0])))


def _not_stored(batch: DataFrame, path: str, id_col: str) -> DataFrame:
    """Rows whose request is not yet in the table at ``path``; only the batch's arrival days are read."""
    spark = batch.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return batch
    days = [r.day for r in batch.select("day").distinct().collect()]
    stored = spark.read.schema(f"{id_col} BIGINT, day DATE").parquet(path).where(F.col("day").isin(days))
    return batch.join(stored.select(F.col(id_col).alias("request_id")), "request_id", "left_anti")


def run_scoring(spark: SparkSession, source: str, checkpoint: str, log_path: str, quarantine_path: str,
                bundles: dict, specs: dict, train_distances: dict[str, DataFrame]) -> None:
    """Score requests as they arrive, however late their file comes.

    A replay carries its original's arrival time, so it is found within its micro-batch or among the
    stored rows of that arrival day; no watermark drops anything. Invalid requests go to the
    quarantine table with their reason. Valid ones are scored with the task's bundle and appended
    to the prediction log in its own schema, by task and arrival day. A batch that runs again after a
    failure finds what it had stored and adds only the rest.
    """
    use_utc(spark)
    stream = spark.readStream.schema(SCORE_REQUESTS_SCHEMA).parquet(source)

    def write(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(F.to_date("received_at"), F.lit("1970-01-01").cast("date"))
        fresh = batch.dropDuplicates(["request_id"]).withColumn("day", day)
        fresh = materialize(_not_stored(_not_stored(fresh, log_path, "id"), quarantine_path, "request_id"))
        enc = materialize(rq.encode(fresh.drop("day"), specs)).withColumn("day", day)
        bad = enc.where(F.col("reason").isin("unknown_task", "bad_json", "missing_fields", "bad_value"))
        bad.select("request_id", "reason", "received_at", "payload", "day").write.mode("append").partitionBy("day").parquet(
            quarantine_path)
        good = enc.where(F.col("reason").isin("ok", "out_of_range"))
        parts = []
        for task, bundle in bundles.items():
            vals = rq.field_values(good, specs[task]).join(
                good.select("request_id", "payload", "received_at", "day"), "request_id")
            scored = bundle.score(vals, keep=("request_id", "payload", "received_at", "day"))
            scored = mt.share_below(scored.withColumn("task", F.lit(task)), train_distances[task], ["task"],
                                    "distance", positive_bucket)
            parts.append(scored.select(
                F.col("request_id").alias("id"), F.col("received_at").alias("ts"),
                F.lit(specs[task].display_name).alias("disease_display_name"), "probability", "predicted_label",
                "risk_level", F.greatest("probability", 1 - F.col("probability")).alias("confidence"),
                F.col("payload").alias("input_json"), "probability_low", "probability_high",
                F.lit(bundle.threshold).cast("double").alias("decision_threshold"), "out_of_distribution",
                F.col("share_below").alias("novelty_score"), F.col("task").alias("disease_key"), "day"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        out.write.mode("append").partitionBy("disease_key", "day").parquet(log_path)

    q = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
         .trigger(availableNow=True).start())
    q.awaitTermination()
