"""The scalar functions the feeds rely on, applied over the warehouse tables so each family
can be checked on real values: strings, dates, exact decimal maths, nulls and casts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossframe.functions import LISTED_RECOVERY_CATEGORIES, cap_text, month_start, pad_claim_key
from lossframe.sources import Tables


def scalar_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, zero padding by repetition, prefix test and case folding of ledger keys."""
    txn = Tables(spark, data_dir).claim_txn
    upper = F.upper(F.col("line_category_code"))
    listed = [c.upper() for c in LISTED_RECOVERY_CATEGORIES]
    return (txn.select("claim_number", "line_category_code").distinct()
            .select("claim_number", "line_category_code",
                    F.length("claim_number").alias("n_chars"),
                    pad_claim_key("claim_number").alias("padded"),
                    F.col("claim_number").startswith("0").alias("leading_zero"),
                    upper.alias("category_upper"),
                    F.coalesce(upper.isin(*listed), F.lit(False)).alias("is_listed")))


def scalar_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month start, previous day, month differences and fixed text formats of ledger dates."""
    t = Tables(spark, data_dir)
    days = t.claim_txn.select("transaction_date_id").distinct()
    cal = F.broadcast(t.cal_day.select(F.col("date_id").alias("_d"), F.col("cal_date").alias("d")))
    m = month_start(F.col("d"))
    return days.join(cal, F.col("transaction_date_id") == F.col("_d")).select(
        "transaction_date_id", "d", m.alias("month_start"), F.date_sub("d", 1).alias("prev_day"),
        F.months_between(m, F.lit("2016-01-01").cast("date")).cast("int").alias("months_since_2016"),
        F.date_format("d", "ddMMyyyy").alias("ddmmyyyy"), F.date_format("d", "yyyy-MM-dd").alias("iso"))


def scalar_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute value, sign flip and half-away-from-zero rounding of exact decimal amounts."""
    txn = Tables(spark, data_dir).claim_txn
    a = F.col("amount")
    return txn.select("txn_id", "amount", F.abs(a).cast("decimal(20,4)").alias("abs_amount"),
                      (-a).cast("decimal(20,4)").alias("negated"),
                      F.round(a, 2).cast("decimal(20,2)").alias("amount_2dp"))


def scalar_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank defaults, first non-null choice and null-propagating concatenation."""
    ph = Tables(spark, data_dir).policy_holder
    missing = sum(F.col(c).isNull().cast("int") for c in
                  ("title", "email", "home_phone", "work_phone", "mobile_phone"))
    return ph.select(
        "holder_id", F.coalesce(F.col("home_phone"), F.lit(" ")).alias("home_or_blank"),
        F.coalesce("mobile_phone", "home_phone", "work_phone").alias("best_phone"),
        F.concat("title", F.lit(" "), "first_name", F.lit(" "), "last_name").alias("full_name"),
        missing.cast("int").alias("missing_fields"))


def scalar_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text capped at a length, integers to text and dates to text."""
    ph = Tables(spark, data_dir).policy_holder
    return ph.select("holder_id", cap_text(F.col("address_line1"), 50).alias("addr50"),
                     cap_text(F.col("address_line1"), 100).alias("addr100"),
                     cap_text(F.col("email"), 50).alias("email50"),
                     F.col("joint_sequence").cast("string").alias("seq_text"),
                     F.date_format("date_of_birth", "yyyy-MM-dd").alias("dob_text"))
