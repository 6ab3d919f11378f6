"""Closed-period ledger reports: triangles, development factors, chain-ladder ultimates,
claim positions, cost-type pivots, load lateness, deduplication, validation and sketches.

Unless stated otherwise a job counts submitted, live lines outside legal protection whose
transaction date falls on or before the closed-period cutoff (the last day of the month
before ``as_of``), signing amounts by exact cost type and recovery category.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossframe.functions import (RUN_AS_OF, as_of_month_start, closed_period_cutoff,
                                 indexed_threshold, month_start, on_or_before_key, pad_claim_key)
from lossframe.functions.core import dev_period
from lossframe.functions.core import timestamp_at
from lossframe.operators.ledger import (CENTS, MONEY, closed_period_lines as _closed_lines,
                                        submitted_lines, with_signed_amounts)
from lossframe.sources import Tables, write_table

DEFAULT_AS_OF = RUN_AS_OF


def _cal(cal_day: DataFrame, key: str, date_name: str, year_name: str | None = None) -> DataFrame:
    cols = [F.col("date_id").alias(key), F.col("cal_date").alias(date_name)]
    if year_name:
        cols.append(F.col("cal_year").alias(year_name))
    return F.broadcast(cal_day.select(*cols))


def signed_ledger(claim_txn: DataFrame, cal_day: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Submitted lines with transaction and loss calendar dates and exact signed parts
    (null amounts as zero).  Lines without a transaction or loss calendar date drop."""
    lines = (submitted_lines(claim_txn)
             .join(_cal(cal_day, "_t", "transaction_date", "txn_year"),
                   F.col("transaction_date_id") == F.col("_t"))
             .join(_cal(cal_day, "_l", "loss_date", "loss_year"),
                   F.col("loss_date_id") == F.col("_l")))
    if cutoff is not None:
        lines = lines.where(on_or_before_key("transaction_date_id", cutoff)
                            & (F.col("transaction_date") <= F.lit(cutoff)))
    lines = with_signed_amounts(lines, fold_case=False, null_as_zero=True)
    return lines.withColumns({
        "pay": F.col("payment") + F.col("recovery"),
        "est": F.col("reserve") + F.col("recovery_reserve"),
    }).withColumn("inc", F.col("pay") + F.col("est"))


# --- closed period lines --------------------------------------------------------------

def closed_period_lines(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every closed-period line with signed parts and net pay, est and inc."""
    t = Tables(spark, data_dir)
    return _closed_lines(t.claim_txn, t.cal_day, as_of)


# --- triangles ------------------------------------------------------------------------

def loss_triangle_of(claim_txn: DataFrame, cal_day: DataFrame, as_of: dt.date) -> DataFrame:
    lines = signed_ledger(claim_txn, cal_day, closed_period_cutoff(as_of))
    row_date = month_start(F.col("loss_date"))
    return (lines.withColumns({"row_date": row_date,
                               "dev_period": dev_period(row_date, F.col("transaction_date"))})
            .groupBy("book", "row_date", "dev_period")
            .agg(F.sum("pay").cast(CENTS).alias("pay_mov"),
                 F.sum("est").cast(CENTS).alias("est_mov"),
                 F.sum("inc").cast(CENTS).alias("inc_mov")))


def loss_triangle_basic(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Incremental paid, outstanding and incurred by book, loss month and development month."""
    t = Tables(spark, data_dir)
    return loss_triangle_of(t.claim_txn, t.cal_day, as_of)


def annual_cumulative(lines: DataFrame, last_year: int, measures: dict[str, Column]) -> DataFrame:
    """Cumulative annual triangle: for each book and loss year with lines, one row per
    development year k = 1 .. last_year - loss_year + 1 holding sums over lines whose
    transaction year is at most loss_year + k - 1 (earlier years count in k = 1)."""
    inc = (lines.withColumn("dev_year", F.greatest(F.col("txn_year") - F.col("loss_year") + 1,
                                                   F.lit(1)))
           .groupBy("book", "loss_year", "dev_year")
           .agg(*[F.sum(expr).alias(name) for name, expr in measures.items()]))
    # A loss year's few development years are gathered in one row and spread to all its cells,
    # so the ledger is read once.
    cell = F.struct(*measures)
    years = (inc.where(F.col("loss_year") <= F.lit(last_year)).groupBy("book", "loss_year")
             .agg(F.map_from_entries(F.collect_list(F.struct("dev_year", cell))).alias("cells"),
                  F.min("dev_year").alias("first_dev_year"))
             .withColumn("dev_year", F.explode(F.sequence(F.lit(1), F.lit(last_year) - F.col("loss_year") + 1))))
    w = (Window.partitionBy("book", "loss_year").orderBy("dev_year")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = F.try_element_at("cells", F.col("dev_year"))
    return years.select("book", "loss_year", "dev_year", "first_dev_year", *[
        F.coalesce(F.sum(found[name]).over(w), F.lit(0)).alias(name) for name in measures])


def cumulative_triangle_of(claim_txn: DataFrame, cal_day: DataFrame, as_of: dt.date) -> DataFrame:
    cutoff = closed_period_cutoff(as_of)
    lines = signed_ledger(claim_txn, cal_day, cutoff)
    tri = annual_cumulative(lines, cutoff.year, {"cum_paid": F.col("pay"), "cum_inc": F.col("inc")})
    return tri.select("book", F.col("loss_year").cast("int"), F.col("dev_year").cast("int"),
                      F.col("cum_paid").cast(CENTS), F.col("cum_inc").cast(CENTS))


def cumulative_triangle(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cumulative paid and incurred by book, loss year and development year, every cell filled."""
    t = Tables(spark, data_dir)
    return cumulative_triangle_of(t.claim_txn, t.cal_day, as_of)


def _factor_inputs(claim_txn: DataFrame, cal_day: DataFrame, as_of: dt.date,
                   filter_years: bool) -> tuple[DataFrame, int]:
    last_year = as_of.year - 1
    lines = signed_ledger(claim_txn, cal_day, None)
    if filter_years:
        lines = lines.where(on_or_before_key("transaction_date_id", dt.date(last_year, 12, 31))
                            & (F.col("txn_year") <= last_year))
    return lines, last_year


def _factors(tri: DataFrame, last_year: int) -> DataFrame:
    w = Window.partitionBy("book", "loss_year").orderBy("dev_year")
    pairs = (tri.withColumn("c_next", F.lead("c").over(w))
             .where(F.col("loss_year") + F.col("dev_year") <= last_year))
    den = F.sum("c").cast("double")
    return (pairs.groupBy("book", "dev_year")
            .agg((F.sum("c_next").cast("double") / F.when(den != 0, den)).alias("factor"),
                 F.count(F.lit(1)).cast("int").alias("loss_years")))


def complete_years_triangle(claim_txn: DataFrame, cal_day: DataFrame, as_of: dt.date) -> DataFrame:
    """Cumulative incurred ``c`` by book, loss year and development year, from lines up to the last
    complete year before ``as_of``."""
    lines, last_year = _factor_inputs(claim_txn, cal_day, as_of, filter_years=True)
    return annual_cumulative(lines, last_year, {"c": F.col("inc")})


def development_factors_of(claim_txn: DataFrame, cal_day: DataFrame, as_of: dt.date) -> DataFrame:
    tri = complete_years_triangle(claim_txn, cal_day, as_of)
    return _factors(tri, as_of.year - 1).select("book", F.col("dev_year").cast("int"), "factor",
                                           "loss_years")


def development_factors(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Volume-weighted age-to-age incurred factors by book from complete years."""
    t = Tables(spark, data_dir)
    return development_factors_of(t.claim_txn, t.cal_day, as_of)


def chain_ladder_of(claim_txn: DataFrame, cal_day: DataFrame, as_of: dt.date) -> DataFrame:
    lines, last_year = _factor_inputs(claim_txn, cal_day, as_of, filter_years=False)
    tri = annual_cumulative(lines, last_year, {"c": F.col("inc")})
    years, step = Window.partitionBy("book", "loss_year").orderBy("dev_year"), Window.partitionBy("book", "dev_year")
    base = F.when(F.col("next").isNotNull(), F.col("c"))
    cells = tri.withColumn("next", F.lead("c").over(years)).withColumn(
        "factor", F.try_divide(F.sum("next").over(step).cast("double"), F.sum(base).over(step).cast("double")))
    # A book's factors and latest values are a few dozen entries, so one row holds them all.
    latest = F.when(F.col("next").isNull(), F.struct("loss_year", "dev_year", F.col("c").cast("double").alias("latest")))
    books = cells.groupBy("book").agg(
        F.sort_array(F.collect_set(F.struct("dev_year", "factor"))).alias("factors"), F.collect_list(latest).alias("years"))
    ahead = F.filter("factors", lambda f: f["dev_year"] >= F.col("dev_year"))
    tail = F.aggregate(ahead, F.lit(1.0), lambda product, f: product * F.coalesce(f["factor"], F.lit(1.0)))
    out = books.select("book", "factors", F.inline("years")).withColumn("ultimate", F.col("latest") * tail)
    return out.select("book", F.col("loss_year").cast("int"), "latest", "ultimate",
                      (F.col("ultimate") - F.col("latest")).alias("ibnr"))


def chain_ladder_ultimates(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each loss year's incurred projected to ultimate with chained development factors."""
    t = Tables(spark, data_dir)
    return chain_ladder_of(t.claim_txn, t.cal_day, as_of)


# --- claim positions ------------------------------------------------------------------

def claim_position_of(claim_txn: DataFrame, cal_day: DataFrame, claim_hist: DataFrame,
                      as_of: dt.date) -> DataFrame:
    cutoff = closed_period_cutoff(as_of)
    cal = _cal(cal_day, "_t", "transaction_date")
    lines = (submitted_lines(claim_txn).where(on_or_before_key("transaction_date_id", cutoff))
             .join(cal, F.col("transaction_date_id") == F.col("_t"))
             .where(F.col("transaction_date") <= F.lit(cutoff)))
    lines = with_signed_amounts(lines, null_as_zero=True).withColumn(
        "claim_key", pad_claim_key("claim_number"))
    pos = lines.groupBy("claim_key").agg(
        F.sum(F.col("payment") + F.col("recovery")).alias("paid"),
        F.sum(F.col("reserve") + F.col("recovery_reserve")).alias("outstanding"))
    m = timestamp_at(as_of_month_start(as_of))
    states = (claim_hist.where((F.col("retired_flag") == 0) & (F.col("scd_start") < m)
                               & (F.col("scd_end") >= m))
              .groupBy(F.col("claim_number").alias("claim_key"))
              .agg(F.min("claim_state").alias("claim_state")))
    return pos.join(states, "claim_key", "left").select(
        "claim_key", F.col("paid").cast(CENTS), F.col("outstanding").cast(CENTS),
        (F.col("paid") + F.col("outstanding")).cast(CENTS).alias("incurred"), "claim_state")


def claim_position_as_of(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each claim's closed-period paid, outstanding and incurred with its live state."""
    t = Tables(spark, data_dir)
    return claim_position_of(t.claim_txn, t.cal_day, t.claim_hist, as_of)


# --- cost-type pivot ------------------------------------------------------------------

COST_TYPES = {"payment_mov": "Payment", "reserve_mov": "Reserve", "recovery_mov": "Recovery",
              "recovery_reserve_mov": "RecoveryReserve"}


def cost_type_pivot_of(claim_txn: DataFrame, cal_day: DataFrame, as_of: dt.date) -> DataFrame:
    cutoff = closed_period_cutoff(as_of)
    lines = (submitted_lines(claim_txn).where(on_or_before_key("transaction_date_id", cutoff))
             .join(_cal(cal_day, "_t", "transaction_date"), F.col("transaction_date_id") == F.col("_t"))
             .join(_cal(cal_day, "_l", "loss_date"), F.col("loss_date_id") == F.col("_l"))
             .where(F.col("transaction_date") <= F.lit(cutoff)))
    row_date = month_start(F.col("loss_date"))
    lines = lines.withColumns({"row_date": row_date,
                               "dev_period": dev_period(row_date, F.col("transaction_date"))})
    zero = F.lit(0).cast(MONEY)
    amt = F.coalesce(F.col("amount"), zero)
    known = F.coalesce(F.col("cost_type").isin(list(COST_TYPES.values())), F.lit(False))
    aggs = [F.sum(F.when(F.col("cost_type") == ct, amt).otherwise(zero)).cast(MONEY).alias(name)
            for name, ct in COST_TYPES.items()]
    aggs.append(F.sum(F.when(~known, amt).otherwise(zero)).cast(MONEY).alias("other_mov"))
    return lines.groupBy("book", "row_date", "dev_period").agg(*aggs)


def cost_type_pivot(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Closed-period movements spread into one zero-filled column per cost type."""
    t = Tables(spark, data_dir)
    return cost_type_pivot_of(t.claim_txn, t.cal_day, as_of)


# --- load lateness --------------------------------------------------------------------

def late_transactions_of(claim_txn: DataFrame, cal_day: DataFrame, run_day: int = 15) -> DataFrame:
    lines = claim_txn.join(_cal(cal_day, "_t", "d"), F.col("transaction_date_id") == F.col("_t"))
    txn_month = month_start(F.col("d"))
    run_at = F.to_timestamp(F.date_add(F.add_months(txn_month, 1), run_day - 1))
    late = F.col("loaded_at") >= run_at
    return (lines.withColumns({"txn_month": txn_month, "_late": late})
            .groupBy("book", "txn_month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("_late"), 1)).alias("late_lines"),
                 F.coalesce(F.sum(F.when(F.col("_late"), F.col("amount"))),
                            F.lit(0)).cast(MONEY).alias("late_amount"),
                 F.max(F.when(F.col("_late"), F.datediff(F.to_date("loaded_at"), F.col("d"))))
                 .cast("int").alias("max_delay_days")))


def late_transaction_report(spark: SparkSession, data_dir: str, run_day: int = 15) -> DataFrame:
    """Lines that arrived after the monthly run that should have included them."""
    t = Tables(spark, data_dir)
    return late_transactions_of(t.claim_txn, t.cal_day, run_day)


# --- first-load deduplication ---------------------------------------------------------

FIRST_LOAD_COLUMNS = ["claim_number", "book", "cost_type", "amount", "transaction_date_id"]


def first_loads_of(claim_txn: DataFrame) -> DataFrame:
    """One row per txn_id: its earliest delivery, with the number of copies delivered.

    ``min_by`` aggregates partially on the map side, so even a line delivered very many
    times reaches the shuffle as one row per input partition.
    """
    kept = F.min_by(F.struct(*FIRST_LOAD_COLUMNS, "loaded_at"), F.col("loaded_at"))
    return (claim_txn.groupBy("txn_id")
            .agg(kept.alias("k"), F.count(F.lit(1)).cast("int").alias("copies"))
            .select("txn_id", *[F.col(f"k.{c}").alias(c) for c in FIRST_LOAD_COLUMNS],
                    F.col("k.loaded_at").alias("loaded_at"), "copies"))


def ledger_dedup_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered ledger reduced to the first delivery of each transaction line."""
    return first_loads_of(Tables(spark, data_dir).claim_txn)


def publish_first_load_ledger(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the deduplicated ledger as a Parquet table and return it read back."""
    write_table(ledger_dedup_first_load(spark, data_dir), out_path)
    return spark.read.parquet(out_path)


# --- load validation ------------------------------------------------------------------

VALID_COST_TYPES = ("Payment", "Reserve", "Recovery", "RecoveryReserve")


def with_load_reason(claim_txn: DataFrame, cal_day: DataFrame) -> DataFrame:
    """Add ``reason``, the first check a delivered line fails (null when valid), and
    ``claim_key``, the padded claim number of lines whose number passes its check."""
    ids = cal_day.select("date_id")
    t_ok = F.broadcast(ids.select(F.col("date_id").alias("_t"), F.lit(True).alias("_t_ok")))
    l_ok = F.broadcast(ids.select(F.col("date_id").alias("_l"), F.lit(True).alias("_l_ok")))
    df = (claim_txn.join(t_ok, F.col("transaction_date_id") == F.col("_t"), "left")
          .join(l_ok, F.col("loss_date_id") == F.col("_l"), "left"))
    number_ok = F.coalesce(F.col("claim_number").rlike(r"\A[0-9]{1,9}\z"), F.lit(False))
    reason = (F.when(~number_ok, "claim_number")
              .when(~F.coalesce(F.col("book").isin("motor", "property"), F.lit(False)), "book")
              .when(~F.coalesce(F.col("cost_type").isin(*VALID_COST_TYPES), F.lit(False)), "cost_type")
              .when(F.col("amount").isNull(), "amount")
              .when(F.col("_t_ok").isNull(), "transaction_date")
              .when(F.col("_l_ok").isNull(), "loss_date"))
    return df.withColumns({
        "claim_key": F.when(number_ok, pad_claim_key("claim_number")),
        "reason": reason,
    }).drop("_t", "_t_ok", "_l", "_l_ok")


def validate_ledger_of(claim_txn: DataFrame, cal_day: DataFrame) -> DataFrame:
    return with_load_reason(claim_txn, cal_day).select(
        "txn_id", "claim_number", "claim_key", "loaded_at", "reason")


def ledger_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line tagged valid (null reason) or with its first failing check."""
    t = Tables(spark, data_dir)
    return validate_ledger_of(t.claim_txn, t.cal_day)


def split_validated_ledger(spark: SparkSession, data_dir: str, clean_path: str,
                           quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write valid lines (full rows plus claim key) to a clean table and failing lines with
    their reason to a quarantine table; both are read back.  The tagged rows are written
    once to the clean and once to the quarantine path, each a filter of the same plan."""
    t = Tables(spark, data_dir)
    tagged = with_load_reason(t.claim_txn, t.cal_day)
    write_table(tagged.where(F.col("reason").isNull()).drop("reason"), clean_path)
    write_table(tagged.where(F.col("reason").isNotNull()).drop("claim_key"), quarantine_path)
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)


# --- key reconciliation -----------------------------------------------------------------

def padded_claim_match_of(claim_txn: DataFrame, claim_hist: DataFrame) -> DataFrame:
    raw = (claim_txn.where(F.col("book") == "motor").groupBy("claim_number")
           .agg(F.count(F.lit(1)).alias("line_count"))
           .withColumn("claim_key", pad_claim_key("claim_number")))
    known = claim_hist.select(F.col("claim_number").alias("_k")).distinct().withColumn("_m", F.lit(True))
    return (raw.join(known, F.col("claim_key") == F.col("_k"), "left")
            .select("claim_number", "claim_key",
                    F.coalesce(F.col("_m"), F.lit(False)).alias("matched"), "line_count"))


def padded_claim_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw motor ledger claim numbers, their nine-digit keys and whether the history knows them."""
    t = Tables(spark, data_dir)
    return padded_claim_match_of(t.claim_txn, t.claim_hist)


# --- thresholds -------------------------------------------------------------------------

def indexed_threshold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The large-loss threshold of every calendar year."""
    cal = Tables(spark, data_dir).cal_day
    return (cal.select("cal_year").distinct()
            .select(F.col("cal_year").cast("int"), indexed_threshold(F.col("cal_year")).alias("threshold")))


# --- large losses, sketches and samples ---------------------------------------------------

def claim_incurred(claim_txn: DataFrame) -> DataFrame:
    """Incurred and line count of every claim (padded key within a book), all lines."""
    lines = with_signed_amounts(claim_txn, null_as_zero=True).withColumn(
        "claim_key", pad_claim_key("claim_number"))
    return lines.groupBy("book", "claim_key").agg(
        F.sum(F.col("payment") + F.col("recovery") + F.col("reserve") + F.col("recovery_reserve"))
        .cast(MONEY).alias("incurred"),
        F.count(F.lit(1)).alias("lines"))


def top_claims_of(claim_txn: DataFrame, k: int = 100) -> DataFrame:
    """The k largest claims of each book by incurred.

    The rank filter lets Spark insert a partial per-book limit before the shuffle
    (``WindowGroupLimit``), so each book's final task sees at most k rows per input split.
    """
    w = Window.partitionBy("book").orderBy(F.col("incurred").desc(), F.col("claim_key").asc())
    return (claim_incurred(claim_txn).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("book", "claim_key", "incurred", "lines", F.col("rank").cast("int")))


def top_claims_by_incurred(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The claims with the largest incurred in each book, for large-loss review."""
    return top_claims_of(Tables(spark, data_dir).claim_txn, k)


def claims_per_month_sketches(claim_txn: DataFrame, cal_day: DataFrame, lg_k: int = 14) -> DataFrame:
    """Mergeable HyperLogLog sketches of distinct claims by book and loss month.

    Sketches of separate loads can be merged later with ``hll_union_agg``.
    """
    lines = claim_txn.join(_cal(cal_day, "_l", "loss_date"), F.col("loss_date_id") == F.col("_l"))
    return (lines.withColumns({"month": month_start(F.col("loss_date")),
                               "claim_key": pad_claim_key("claim_number")})
            .groupBy("book", "month").agg(F.hll_sketch_agg("claim_key", lg_k).alias("sketch")))


def approx_claims_per_month_of(claim_txn: DataFrame, cal_day: DataFrame) -> DataFrame:
    s = claims_per_month_sketches(claim_txn, cal_day)
    return s.select("book", "month", F.hll_sketch_estimate("sketch").cast("double").alias("approx_claims"))


def approx_claims_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct claims with ledger activity by book and loss month."""
    t = Tables(spark, data_dir)
    return approx_claims_per_month_of(t.claim_txn, t.cal_day)


def approx_quantiles_of(claim_txn: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx(F.col("incurred").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (claim_incurred(claim_txn).groupBy("book")
            .agg(F.count(F.lit(1)).alias("claims"), q.alias("q"))
            .select("book", "claims", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_incurred_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of claim incurred by book."""
    return approx_quantiles_of(Tables(spark, data_dir).claim_txn)


SAMPLE_COLUMNS = ["txn_id", "claim_number", "book", "cost_type", "amount", "loaded_at"]


def audit_sample_of(claim_txn: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of the seed and the
    row's content, so the sample does not depend on partitioning or input order."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in claim_txn.columns])
    u = F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)
    return claim_txn.where(u < F.lit(fraction)).select(*SAMPLE_COLUMNS)


def ledger_audit_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                        seed: int = 17) -> DataFrame:
    """A reproducible one-percent audit sample of ledger lines in each book."""
    return audit_sample_of(Tables(spark, data_dir).claim_txn, fraction, seed)


# --- added reserving reports ---------------------------------------------------------------

def paid_incurred_ratios_of(claim_txn: DataFrame, cal_day: DataFrame, as_of: dt.date) -> DataFrame:
    """Closed-period paid, incurred and their ratio by book and loss year."""
    lines = signed_ledger(claim_txn, cal_day, closed_period_cutoff(as_of))
    agg = lines.groupBy("book", "loss_year").agg(
        F.sum("pay").cast(CENTS).alias("paid"), F.sum("inc").cast(CENTS).alias("incurred"),
        F.countDistinct(pad_claim_key("claim_number")).alias("claims"))
    ratio = F.col("paid").cast("double") / F.when(F.col("incurred") != 0, F.col("incurred").cast("double"))
    return agg.select("book", F.col("loss_year").cast("int"), "claims", "paid", "incurred",
                      ratio.alias("paid_to_incurred"))


def paid_incurred_ratios(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How much of each loss year's incurred has been paid, by book: a development check
    that flags loss years whose reserves look heavy or light against their age."""
    t = Tables(spark, data_dir)
    return paid_incurred_ratios_of(t.claim_txn, t.cal_day, as_of)
