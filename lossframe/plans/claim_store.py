"""A store of the motor ledger and claim histories, laid out by claim for the monthly feed.

The feed restates every ledger line on the claim and exposure versions live at the month start.  Read from the
raw tables, that means shuffling the ledger and both histories each month.  The store does this work once per
load: the tables are saved in buckets by claim number, so that the monthly run joins and nets them where they
lie.

The ledger is kept as netted lines, one for each claim, exposure, loss day, transaction day and set of line
attributes.  Lines are netted before they are shuffled, so a claim with a large share of the ledger stays small
in its bucket.  Each line carries the order of its exposure within the claim, which does not change between
versions.  Any closed period can be run from the store, since lines keep their transaction day.

The store is made of new tables in a catalog database.  Each load writes a store of its own; nothing is
replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossframe.plans import reserving
from lossframe.sources import Tables
from lossframe.sources.tables import CATALOG_PREFIX, read_table

LEDGER = "motor_ledger_days"
#: Aim for buckets of 128 to 256 MB; a bucket is read by one task.
BUCKETS = 200


def _save(df: DataFrame, database: str, name: str, key: str, path: str, buckets: int) -> None:
    # Dealt by the same hash as the buckets, each task writes one bucket, and each bucket is one file.
    (df.repartition(buckets, key).write.format("parquet").mode("errorifexists").bucketBy(buckets, key).sortBy(key)
     .option("path", f"{path}/{name}").saveAsTable(f"{database}.{name}"))


def publish_claim_store(spark: SparkSession, data_dir: str, database: str, path: str, buckets: int = BUCKETS) -> None:
    """Write the store of one load: its tables go to ``database``, their files under ``path``."""
    t = Tables(spark, data_dir)
    lines = reserving.netted_motor_lines(t.claim_txn, t.cal_day)
    _save(reserving.with_line_exposure(lines, t.exposure_hist), database, LEDGER, "claim_key", path, buckets)
    for name, history in (("claim_hist", t.claim_hist), ("exposure_hist", t.exposure_hist)):
        _save(history.where(F.col("claim_number").isNotNull()), database, name, "claim_number", path, buckets)
    for name in ("cal_day", "brand"):
        read_table(spark, data_dir, name).write.mode("errorifexists").option("path", f"{path}/{name}").saveAsTable(f"{database}.{name}")


def motor_feed_from_store(spark: SparkSession, database: str, as_of: dt.date = reserving.DEFAULT_AS_OF,
                          underwriter: str = reserving.DEFAULT_UNDERWRITER, load_date: dt.date | None = None) -> DataFrame:
    """The monthly motor reserving feed, as from the raw tables that the store was made of."""
    t = Tables(spark, CATALOG_PREFIX + database)
    feed = reserving.motor_reserving_feed_of(t, as_of, underwriter, ledger=spark.table(f"{database}.{LEDGER}"))
    return feed if load_date is None else feed.withColumn("LOAD_DATE", F.lit(load_date))
