"""Control reports on the monthly reserving run: which ledger lines it counts, which cells each
run restates, and what large events have cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossframe.functions import RUN_AS_OF, as_of_month_start, month_start, pad_claim_key
from lossframe.functions.core import dev_period
from lossframe.operators.classify import event_peril
from lossframe.operators.ledger import MONEY, submitted_lines
from lossframe.operators.snapshots import latest_flagged_batch, live_claim_versions
from lossframe.plans.ledger_reports import signed_ledger
from lossframe.sources import Tables

COST_TYPES = ("Payment", "Reserve", "Recovery", "RecoveryReserve")


def transaction_days(cal_day: DataFrame) -> DataFrame:
    return F.broadcast(cal_day.select(F.col("date_id").alias("transaction_date_id"),
                                      F.col("cal_date").alias("transaction_date")))


def reconciliation_of(claim_txn: DataFrame, claim_hist: DataFrame, cal_day: DataFrame,
                      as_of: dt.date) -> DataFrame:
    submitted = F.coalesce((F.col("status_id") == 1) & (F.col("status_code") == "submitted"), F.lit(False))
    line_outcome = (F.when(~submitted, "status")
                    .when(F.col("line_of_business") == "Legal Protection", "excluded_line")
                    .when(F.col("transaction_date").isNull(), "no_date")
                    .when(F.col("transaction_date") >= F.lit(as_of_month_start(as_of)), "open_period"))
    has_value = F.col("amount").isNotNull() & F.coalesce(F.col("cost_type").isin(*COST_TYPES), F.lit(False))
    key = F.when(F.col("book") == "motor", pad_claim_key("claim_number")).otherwise(F.col("claim_number"))
    # Lines are counted per claim before they meet the claim history, so that a claim with a
    # large share of the ledger joins as a few rows.
    per_claim = (claim_txn.join(transaction_days(cal_day), "transaction_date_id", "left")
                 .select("book", "amount", line_outcome.alias("line_outcome"), has_value.alias("has_value"), key.alias("key"))
                 .withColumn("key", F.when(F.col("line_outcome").isNull(), F.col("key")))
                 .groupBy("book", "line_outcome", "has_value", "key")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount")))
    versions = (live_claim_versions(claim_hist, as_of).groupBy(F.col("claim_number").alias("key"))
                .agg(F.count(F.lit(1)).alias("versions")))
    outcome = (F.when(F.col("line_outcome").isNotNull(), F.col("line_outcome"))
               .when(F.col("versions").isNull(), "no_claim").when(F.col("versions") > 1, "doubled")
               .when(~F.col("has_value"), "no_value").otherwise("included"))
    return (per_claim.join(versions, "key", "left").groupBy("book", outcome.alias("outcome"))
            .agg(F.sum("lines").alias("lines"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount")))


def ledger_feed_reconciliation(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_AS_OF) -> DataFrame:
    """Every ledger line by what the monthly reserving run did with it: counted, counted more
    than once, or the first reason it was left out, with the money."""
    t = Tables(spark, data_dir)
    return reconciliation_of(t.claim_txn, t.claim_hist, t.cal_day, as_of)


def restatements_of(claim_txn: DataFrame, cal_day: DataFrame, as_of: dt.date, run_day: int = 15) -> DataFrame:
    content = [name for name in claim_txn.columns if name != "txn_id"]
    first = F.min_by(F.struct(*content), "loaded_at")
    lines = (claim_txn.where(F.col("loaded_at").isNotNull()).groupBy("txn_id").agg(first.alias("s"))
             .select("txn_id", "s.*"))
    # A line enters with the first run after its delivery whose month follows its transaction,
    # and stays in all later ones: a cell changes only in runs that lines enter with.
    in_month = F.date_add(F.trunc("loaded_at", "month"), run_day - 1)
    delivered = F.when(F.col("loaded_at") < in_month.cast("timestamp"), in_month).otherwise(
        F.date_add(F.add_months(F.trunc("loaded_at", "month"), 1), run_day - 1))
    closed = F.date_add(F.add_months(F.trunc("transaction_date", "month"), 1), run_day - 1)
    row_date = month_start(F.col("loss_date"))
    entered = (signed_ledger(lines, cal_day, None)
               .withColumns({"load_date": F.greatest(delivered, closed), "row_date": row_date,
                             "dev_period": dev_period(row_date, F.col("transaction_date"))})
               .where(F.col("load_date") <= F.lit(as_of))
               .groupBy("book", "row_date", "dev_period", "load_date").agg(F.sum("inc").alias("change")))
    cell = Window.partitionBy("book", "row_date", "dev_period").orderBy("load_date")
    total = F.sum("change").over(cell.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(MONEY)
    runs = entered.withColumn("inc_mov", total).withColumn("previous_inc_mov", F.lag("inc_mov").over(cell))
    return (runs.where(F.col("previous_inc_mov").isNull() | (F.col("change") != 0))
            .select("load_date", "book", "row_date", F.col("dev_period").cast("int"), "previous_inc_mov", "inc_mov"))


def reserving_run_restatements(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_AS_OF) -> DataFrame:
    """The triangle cells that each monthly run added or restated against the run before."""
    t = Tables(spark, data_dir)
    return restatements_of(t.claim_txn, t.cal_day, as_of)


def event_costs_of(claim_txn: DataFrame, claim_hist: DataFrame, cal_day: DataFrame,
                   event_list: DataFrame, as_of: dt.date) -> DataFrame:
    events = latest_flagged_batch(event_list).select("peril", "event_name", "start_date", "end_date")
    amount = lambda cost_type: F.sum(F.when(F.col("cost_type") == cost_type, F.col("amount")))
    claims = (submitted_lines(claim_txn).where(F.col("book") == "property")
              .join(transaction_days(cal_day), "transaction_date_id")
              .where(F.col("transaction_date") < F.lit(as_of_month_start(as_of)))
              .groupBy("claim_number", "loss_date_id")
              .agg(amount("Payment").alias("paid"), amount("Reserve").alias("outstanding")))
    perils = (live_claim_versions(claim_hist, as_of).select("claim_number", event_peril(F.col("loss_cause_description")).alias("peril"))
              .where(F.col("peril").isNotNull()).distinct())
    losses = F.broadcast(cal_day.select(F.col("date_id").alias("loss_date_id"), F.col("cal_date").alias("loss_date")))
    costs = (claims.join(perils, "claim_number").join(losses, "loss_date_id")
             .join(F.broadcast(events.withColumnRenamed("peril", "event_peril")),
                   (F.col("peril") == F.col("event_peril")) & F.col("loss_date").between(F.col("start_date"), F.col("end_date")))
             .groupBy("event_name").agg(F.countDistinct("claim_number").alias("claims"),
                                        F.sum("paid").alias("paid"), F.sum("outstanding").alias("outstanding")))
    paid, outstanding = [F.coalesce(F.col(name), F.lit(0)).cast(MONEY) for name in ("paid", "outstanding")]
    return events.join(costs, "event_name", "left").select(
        "peril", "event_name", "start_date", "end_date", F.coalesce("claims", F.lit(0)).alias("claims"),
        paid.alias("paid"), outstanding.alias("outstanding"), (paid + outstanding).cast(MONEY).alias("incurred"))


def event_cost_report(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_AS_OF) -> DataFrame:
    """Claims, paid, outstanding and incurred before recoveries of each large weather or water
    event, for catastrophe reporting."""
    t = Tables(spark, data_dir)
    return event_costs_of(t.claim_txn, t.claim_hist, t.cal_day, t.event_list, as_of)
