"""Daily quote, decline and conversion counts kept current from a stream of quote
extractions.

Each extraction row becomes up to three (day, quote_reference, kind) facts; streaming
deduplication on those keys makes repeated rows change nothing, and a streaming aggregation
per creation day keeps the three distinct counts.  The state store keeps all keys and days, so an
extraction counts however late it arrives.  In update mode each micro-batch emits the days it
changed; ``foreachBatch`` commits them as ``days/batch_id=<id>`` and the published table is
the newest committed row of each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossframe.streaming.tables import (commit_new_version, committed_batches, committed_meta,
                                        read_batches, read_committed, use_rocksdb_state,
                                        write_batch)


def decline_facts(stream: DataFrame) -> DataFrame:
    kinds = F.array_compact(F.array(
        F.lit("quote"),
        F.when(F.col("rule_group_id").isNotNull(), F.lit("declined")),
        F.when(F.col("accepts_policy_number").isNotNull(), F.lit("converted"))))
    return stream.select(F.to_date("created_time").alias("day"), "quote_reference",
                         F.explode(kinds).alias("kind"))


def daily_counts(facts: DataFrame) -> DataFrame:
    """Distinct quotes, declines and conversions per creation day."""
    kinds = {"quotes": "quote", "declined": "declined", "converted": "converted"}
    return (facts.dropDuplicates(["day", "quote_reference", "kind"]).groupBy("day")
            .agg(*[F.count(F.when(F.col("kind") == kind, 1)).alias(name) for name, kind in kinds.items()]))


def run_decline_counts(spark: SparkSession, stream: DataFrame, checkpoint_dir: str, out_dir: str,
                       available_now: bool = True):
    use_rocksdb_state(spark)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(spark, batch, f"{out_dir}/days", batch_id)

    writer = (daily_counts(decline_facts(stream)).writeStream.outputMode("update")
              .foreachBatch(publish).option("checkpointLocation", checkpoint_dir))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


DAY_SCHEMA = "day date, quotes bigint, declined bigint, converted bigint"
DAY_COLS = ["day", "quotes", "declined", "converted"]


def _latest_per_day(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("day").orderBy(F.col("batch_id").desc())
    return (rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select(*DAY_COLS, "batch_id"))


def _rows_after_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    snap_dir = f"{out_dir}/snapshot"
    covered = committed_meta(spark, snap_dir).get("through_batch", -1)
    rows = read_batches(spark, f"{out_dir}/days", DAY_SCHEMA, since=covered).select(*DAY_COLS, "batch_id")
    snapshot = read_committed(spark, snap_dir)
    return rows if snapshot is None else snapshot.select(*DAY_COLS, "batch_id").unionByName(rows)


def read_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published daily counts: the newest committed row of each day."""
    return _latest_per_day(_rows_after_snapshot(spark, out_dir)).select(*DAY_COLS)


def compact_daily_counts(spark: SparkSession, out_dir: str) -> int:
    """Fold the committed day rows into a snapshot holding the newest row per day."""
    snap_dir = f"{out_dir}/snapshot"
    through = max(committed_batches(spark, f"{out_dir}/days"), default=-1)
    covered = committed_meta(spark, snap_dir).get("through_batch", -1)
    rows = read_batches(spark, f"{out_dir}/days", DAY_SCHEMA, since=covered, until=through)
    snapshot = read_committed(spark, snap_dir)
    base = rows.select(*DAY_COLS, "batch_id")
    if snapshot is not None:
        base = snapshot.select(*DAY_COLS, "batch_id").unionByName(base)
    commit_new_version(spark, _latest_per_day(base), snap_dir, {"through_batch": int(through)})
    return int(through)


def decline_counts_batch(quote_fact: DataFrame) -> DataFrame:
    """The same counts in one batch pass."""
    return daily_counts(decline_facts(quote_fact))
