"""Incremental export of eligible policy transactions by creation time.

The eligible transaction stream (static lookups joined to the streaming fact) is deduplicated
per (policy_number, policy_sequence); the state store keeps every key sent, so a transaction that
arrives late is still sent, and sent once.  All batches of a run go to one dated folder
``run=<yyyyMMdd>_<token>``; a restart resumes after the last committed batch with neither repeats nor
gaps.  Each commit notes the latest creation time that it sent, for reports; it never filters anything.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossframe.plans.policy_feed import DATE_ROLES
from lossframe.streaming.tables import highest_committed, read_batches, use_rocksdb_state, write_batch


def eligible_stream(stream: DataFrame, brand: DataFrame, cal_day: DataFrame, system: str) -> DataFrame:
    df = stream.where((F.col("emergency_cover_flag") == 1) & (F.col("source_system") == system))
    df = df.join(F.broadcast(brand.select(F.col("brand_id").alias("_b"))), F.col("brand_id") == F.col("_b"))
    ids = cal_day.select("date_id")
    for role, key in DATE_ROLES.items():
        df = df.join(F.broadcast(ids.select(F.col("date_id").alias(f"_{role}"))),
                     F.col(key) == F.col(f"_{role}"), "left_semi")
    return df.select("policy_number", "policy_sequence", F.col("created_time").alias("exported_time"))


def run_policy_export(spark: SparkSession, stream: DataFrame, brand: DataFrame, cal_day: DataFrame,
                      checkpoint_dir: str, out_dir: str, system: str = "HPS2",
                      available_now: bool = True, run_date: dt.date | None = None):
    """Send what is new.  Records carry ``run_date``, or the date on which the run began."""
    use_rocksdb_state(spark)
    records = (eligible_stream(stream, brand, cal_day, system)
               .dropDuplicates(["policy_number", "policy_sequence"]))

    day = run_date or dt.date.today()
    run = f"{day:%Y%m%d}_{uuid.uuid4().hex[:8]}"

    def export(batch: DataFrame, batch_id: int) -> None:
        write_batch(spark, batch.withColumn("run_date", F.lit(day.isoformat())), f"{out_dir}/runs", batch_id,
                    run=run, high="exported_time")

    writer = (records.writeStream.outputMode("append").foreachBatch(export)
              .option("checkpointLocation", checkpoint_dir))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_exports(spark: SparkSession, out_dir: str) -> DataFrame:
    runs = read_batches(spark, f"{out_dir}/runs",
                        "policy_number string, policy_sequence int, exported_time timestamp, run_date string")
    return runs.select("policy_number", "policy_sequence", "exported_time")


def last_exported_time(spark: SparkSession, out_dir: str) -> dt.datetime | None:
    """The latest creation time of all transactions sent so far."""
    latest = highest_committed(spark, f"{out_dir}/runs")
    return dt.datetime.fromisoformat(latest) if latest else None
