"""Reports that watch claims between monthly runs: how many are open, how well case estimates
foresee their cost, and which bursts of weather and water losses no listed event explains."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossframe.functions import RUN_AS_OF, as_of_month_start, month_start, pad_claim_key
from lossframe.operators.classify import event_peril
from lossframe.operators.ledger import MONEY, SIGNED, submitted_lines, with_signed_amounts
from lossframe.operators.snapshots import latest_flagged_batch, live_claim_versions
from lossframe.plans.run_control import transaction_days
from lossframe.sources import Tables

OPEN_STATES = ("Open", "Reopened")
AGES = (0, 3, 6, 12, 24)


def claim_inventory_of(claim_hist: DataFrame, as_of: dt.date) -> DataFrame:
    """A version counts from the month it starts in to the month before it ends in.  Each adds one
    row where it begins to count and one where it stops, so a claim takes as many rows as it has
    changes, however many months it stays open."""
    last = F.add_months(F.lit(as_of_month_start(as_of)), -1)
    is_open = F.col("claim_state").isin(*OPEN_STATES).cast("int")
    versions = (claim_hist.where((F.col("retired_flag") == 0) & (F.col("claim_state") != "Draft"))
                .select("book", "claim_number", is_open.alias("open"), month_start(F.col("scd_start")).alias("begin"),
                        month_start(F.col("scd_end")).alias("end"))
                .where((F.col("begin") < F.col("end")) & (F.col("begin") <= last)))
    step = lambda month, sign: F.struct(F.col(month).alias("month"), F.lit(sign).alias("live"), (F.col("open") * sign).alias("open"))
    changes = (versions.select("book", "claim_number", F.explode(F.array(step("begin", 1), step("end", -1))).alias("s"))
               .where(F.col("s.month") <= last).groupBy("book", "claim_number", "s.month")
               .agg(F.sum("s.live").alias("live"), F.sum("s.open").alias("open")))
    claim = Window.partitionBy("book", "claim_number").orderBy("month")
    so_far = lambda name: F.sum(name).over(claim.rowsBetween(Window.unboundedPreceding, Window.currentRow)) > 0
    before = lambda name: F.coalesce(F.lag(name).over(claim), F.lit(False))
    states = (changes.select("book", "claim_number", "month", so_far("live").alias("live"), so_far("open").alias("open"))
              .select("book", "month", "open", before("live").alias("was_live"), before("open").alias("was_open")))
    moves = states.groupBy("book", "month").agg(
        F.count_if(F.col("open") & ~F.col("was_live")).alias("opened"),
        F.count_if(F.col("open") & F.col("was_live") & ~F.col("was_open")).alias("reopened"),
        F.count_if(F.col("was_open") & ~F.col("open")).alias("closed"))
    quiet = (versions.groupBy("book").agg(F.min("begin").alias("first"))
             .select("book", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"),
                     *[F.lit(0).cast("long").alias(name) for name in ("opened", "reopened", "closed")]))
    months = moves.unionByName(quiet).groupBy("book", "month").agg(*[F.sum(n).alias(n) for n in ("opened", "reopened", "closed")])
    change = F.col("opened") + F.col("reopened") - F.col("closed")
    return months.withColumn("open_claims", F.sum(change).over(Window.partitionBy("book").orderBy("month")))


def claim_inventory_by_month(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_AS_OF) -> DataFrame:
    """Open claims at every month end by book, with those opened, reopened and closed since the
    month end before."""
    return claim_inventory_of(Tables(spark, data_dir).claim_hist, as_of)


def reserve_accuracy_of(claim_txn: DataFrame, cal_day: DataFrame, as_of: dt.date, ages: Sequence[int] = AGES) -> DataFrame:
    end = F.lit(as_of_month_start(as_of))
    lines = (submitted_lines(claim_txn).join(transaction_days(cal_day), "transaction_date_id")
             .where(F.col("transaction_date") < end))
    # Lines are summed by day first, so that a claim with very many lines is a few rows to the window.
    days = (with_signed_amounts(lines, null_as_zero=True)
            .groupBy("book", pad_claim_key("claim_number").alias("claim_key"), "transaction_date")
            .agg(F.sum(sum(F.col(name) for name in SIGNED)).alias("cost"),
                 F.sum("reserve").alias("reserve"), F.sum("recovery_reserve").alias("recovery_reserve")))
    start = F.min("transaction_date").over(Window.partitionBy("book", "claim_key"))
    by_age = [F.coalesce(F.sum(F.when(F.col("transaction_date") <= F.add_months("start", age), F.col("cost"))), F.lit(0)) for age in ages]
    claims = (days.withColumn("start", start).groupBy("book", "claim_key", "start")
              .agg(F.sum("cost").alias("cost"), F.sum("reserve").alias("reserve"),
                   F.sum("recovery_reserve").alias("recovery_reserve"),
                   F.array(*[F.struct(F.lit(age).alias("age_months"), estimate.alias("estimate"))
                             for age, estimate in zip(ages, by_age)]).alias("estimates"))
              .where((F.col("reserve") == 0) & (F.col("recovery_reserve") == 0)))
    totals = (claims.select("book", "start", "cost", F.inline("estimates"))
              .where(F.add_months("start", F.col("age_months")) < end)
              .groupBy("book", F.year("start").alias("start_year"), "age_months")
              .agg(F.count("*").alias("claims"), F.sum("estimate").cast(MONEY).alias("estimate"),
                   F.sum("cost").cast(MONEY).alias("cost"), F.sum(F.abs(F.col("estimate") - F.col("cost"))).cast(MONEY).alias("error")))
    ratio = F.when(F.col("cost") != 0, F.col("estimate").cast("double") / F.col("cost").cast("double"))
    return totals.withColumn("ratio", ratio)


def case_reserve_accuracy(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_AS_OF) -> DataFrame:
    """What settled claims were estimated at by age, against what they cost in the end, by book and
    year of notification."""
    t = Tables(spark, data_dir)
    return reserve_accuracy_of(t.claim_txn, t.cal_day, as_of)


def unlisted_events_of(claim_txn: DataFrame, claim_hist: DataFrame, cal_day: DataFrame, event_list: DataFrame,
                       as_of: dt.date, least: int = 5, times_usual: int = 5) -> DataFrame:
    """Weeks with at least ``least`` losses and ``times_usual`` times the peril's average week."""
    perils = (live_claim_versions(claim_hist, as_of)
              .select("claim_number", event_peril(F.col("loss_cause_description")).alias("peril"))
              .where(F.col("peril").isNotNull()).distinct())
    dates = F.broadcast(cal_day.select(F.col("date_id").alias("loss_date_id"), F.col("cal_date").alias("day")))
    losses = (claim_txn.where(F.col("book") == "property").select("claim_number", "loss_date_id").distinct()
              .join(perils, "claim_number").join(dates, "loss_date_id")
              .groupBy("peril", "day").agg(F.countDistinct("claim_number").alias("losses")))
    # From here on there is at most one row for each peril and calendar day.
    events = F.broadcast(latest_flagged_batch(event_list).select(F.col("peril").alias("listed"), "start_date", "end_date"))
    losses = losses.join(events, (F.col("peril") == F.col("listed")) & F.col("day").between(F.col("start_date"), F.col("end_date")), "left_anti")
    peril = Window.partitionBy("peril")
    span = F.datediff(F.max("day").over(peril), F.min("day").over(peril)) + 1
    weeks = (losses.withColumns({"total": F.sum("losses").over(peril), "span": span})
             .withColumn("week", F.explode(F.sequence(F.date_sub("day", 6), F.col("day"))))
             .withColumn("in_week", F.sum("losses").over(Window.partitionBy("peril", "week")))
             .where((F.col("in_week") >= least) & (F.col("in_week") * F.col("span") >= 7 * times_usual * F.col("total"))))
    # Weeks that start at most six days after another share a day with it.
    in_order = Window.partitionBy("peril").orderBy("week", "day")
    apart = F.coalesce(F.datediff("week", F.lag("week").over(in_order)) > 6, F.lit(True)).cast("int")
    period = F.sum("apart").over(in_order)
    return (weeks.withColumn("apart", apart).withColumn("period", period)
            .select("peril", "period", "day", "losses").distinct().groupBy("peril", "period")
            .agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.sum("losses").alias("losses"))
            .drop("period"))


def unlisted_event_candidates(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_AS_OF) -> DataFrame:
    """Periods with unusually many flood, storm or escape-of-water losses outside every listed
    event, which the property feed would book as ordinary losses."""
    t = Tables(spark, data_dir)
    return unlisted_events_of(t.claim_txn, t.claim_hist, t.cal_day, t.event_list, as_of)
