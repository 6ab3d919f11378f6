"""Upsert claim versions into a current-state claim table keyed by claim number.

The table keeps, per claim, the newest non-retired version (largest ``scd_start``; ties go
to the smallest ``claim_state``, nulls first) and a side table of distinct version ids, so
the version count stays exact whatever the batch split or order.  Both merges are
idempotent: reapplying a batch selects the same best version and adds no new ids.

Both tables are kept in buckets by a hash of the claim number.  A batch reads and writes only the
buckets that its claims fall in, so its cost follows the batch where buckets outnumber its claims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossframe.streaming.tables import commit_parts, read_parts

KEPT = ["claim_state", "loss_cause_description", "business_code", "scd_start", "scd_end"]
#: A table must always be merged into with the number of buckets that it was begun with.
BUCKETS = 64


def _version_id(df: DataFrame) -> DataFrame:
    """A digest of all values; times count to the microsecond, which JSON text would cut off."""
    exact = [F.unix_micros(F.col(c)).alias(c) if kind == "timestamp" else F.col(c) for c, kind in df.dtypes]
    return df.withColumn("version_id", F.sha2(F.to_json(F.struct(*exact)), 256))


def best_versions(versions: DataFrame) -> DataFrame:
    """Per claim: the version with the largest scd_start, then smallest state (nulls first).

    Two partial aggregations (max start, then min_by over the tied versions) keep even a
    claim with very many versions to one row per input split before the shuffle.
    """
    newest = versions.groupBy("claim_number").agg(F.max("scd_start").alias("_m"))
    tied = versions.join(newest, (versions.claim_number == newest.claim_number)
                         & (versions.scd_start == F.col("_m")), "left_semi")
    order = F.struct(F.col("claim_state").isNotNull(), F.col("claim_state"))
    return tied.groupBy("claim_number").agg(F.min_by(F.struct(*KEPT), order).alias("k")).select(
        "claim_number", *[F.col(f"k.{c}").alias(c) for c in KEPT])


def _with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64("claim_number"), F.lit(buckets)).cast("int"))


def merge_claim_batch(spark: SparkSession, batch: DataFrame, table_dir: str, buckets: int = BUCKETS) -> DataFrame | None:
    """Merge one batch of claim_hist rows into the table and return the committed table (none while
    no batch has had a live version)."""
    cur_dir, ids_dir = f"{table_dir}/current", f"{table_dir}/version_ids"
    fresh = _version_id(batch.where(F.col("retired_flag") == 0).distinct())
    touched = [row.bucket for row in _with_bucket(fresh, buckets).select("bucket").distinct().collect()]
    if touched:
        current, ids_now = read_parts(spark, cur_dir, touched), read_parts(spark, ids_dir, touched)
        candidates, ids = fresh.select("claim_number", *KEPT), fresh.select("claim_number", "version_id")
        if current is not None:
            candidates = candidates.unionByName(current.select("claim_number", *KEPT))
        if ids_now is not None:
            ids = ids.unionByName(ids_now)
        commit_parts(spark, _with_bucket(ids.distinct(), buckets), ids_dir, "bucket", touched)
        counts = read_parts(spark, ids_dir, touched).groupBy("claim_number").agg(F.count(F.lit(1)).cast("int").alias("versions"))
        commit_parts(spark, _with_bucket(best_versions(candidates).join(counts, "claim_number"), buckets), cur_dir, "bucket", touched)
    return read_parts(spark, cur_dir)


def claim_table_batch(claim_hist: DataFrame) -> DataFrame:
    """The table a full merge produces, computed in one pass."""
    fresh = _version_id(claim_hist.where(F.col("retired_flag") == 0).distinct())
    counts = fresh.groupBy("claim_number").agg(F.countDistinct("version_id").cast("int").alias("versions"))
    return best_versions(fresh.select("claim_number", *KEPT)).join(counts, "claim_number")
