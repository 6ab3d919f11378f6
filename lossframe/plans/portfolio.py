"""Home portfolio reports: where policies in force lie, and how many are renewed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossframe.functions import RUN_AS_OF
from lossframe.sources import Tables

NOT_IN_FORCE = ("Cancellation", "Lapse")


def accumulation_of(insured_risk: DataFrame, risk_property: DataFrame, as_of_id: int) -> DataFrame:
    state = F.struct("transaction_type", "contract_start_date_id", "contract_end_date_id",
                     "property_id", "emergency_cover_flag")
    in_force = (insured_risk.where(F.col("effective_from_id") <= as_of_id)
                .groupBy("policy_number").agg(F.max_by(state, "policy_sequence").alias("s"))
                .select("policy_number", "s.*")
                .where(F.lit(as_of_id).between(F.col("contract_start_date_id"), F.col("contract_end_date_id"))
                       & ~F.coalesce(F.col("transaction_type").isin(*NOT_IN_FORCE), F.lit(False))))
    code = F.upper(F.regexp_replace("postcode", "[^A-Za-z0-9]", ""))
    district = F.when(F.length(code) >= 5, code.substr(F.lit(1), F.length(code) - 3))
    # Aggregated on the join key, so repeated property rows do not multiply policies.
    districts = risk_property.groupBy("property_id").agg(F.min(district).alias("district"))
    return (in_force.join(districts, "property_id", "left").groupBy("district")
            .agg(F.count(F.lit(1)).alias("policies"), F.countDistinct("property_id").alias("properties"),
                 F.count(F.when(F.col("emergency_cover_flag") == 1, 1)).alias("emergency_cover")))


def postcode_accumulation(spark: SparkSession, data_dir: str, as_of_id: int = 20260715) -> DataFrame:
    """Policies in force on a date by postcode district, to see how much one storm or flood
    could hit."""
    t = Tables(spark, data_dir)
    return accumulation_of(t.insured_risk, t.risk_property, as_of_id)


def retention_of(insured_risk: DataFrame, brand: DataFrame, cal_day: DataFrame, as_of: dt.date,
                 grace: int) -> DataFrame:
    def day(key: str, name: str) -> DataFrame:
        return F.broadcast(cal_day.select(F.col("date_id").alias(key), F.col("cal_date").alias(name)))

    last = F.max_by(F.struct("transaction_type", "brand_id"), "policy_sequence")
    terms = (insured_risk.join(day("contract_start_date_id", "term_start"), "contract_start_date_id")
             .join(day("contract_end_date_id", "term_end"), "contract_end_date_id")
             .groupBy("policy_number", "term_start", "term_end")
             .agg(last.alias("last"), F.max(F.col("transaction_type") == "Renewal").alias("is_renewal")))
    # A renewal transaction starts its own term, so the terms of a policy tell when it renewed.
    renewals = F.collect_set(F.when(F.col("is_renewal"), F.col("term_start"))).over(
        Window.partitionBy("policy_number"))
    terms = terms.withColumn("renewals", renewals).where(F.col("term_end") < F.lit(as_of))
    cancelled = F.coalesce(F.col("last.transaction_type") == "Cancellation", F.lit(False))
    renewed = F.exists("renewals", lambda start: F.datediff(start, F.col("term_end")).between(1, grace))
    outcome = F.when(cancelled, "cancelled").when(renewed, "renewed").otherwise("lapsed")
    codes = F.broadcast(brand.select("brand_id", "brand_code"))
    report = (terms.select(F.trunc("term_end", "month").alias("month"), F.col("last.brand_id").alias("brand_id"),
                           outcome.alias("outcome"))
              .join(codes, "brand_id", "left").groupBy("month", "brand_code")
              .agg(F.count(F.lit(1)).alias("terms"),
                   *[F.count(F.when(F.col("outcome") == name, 1)).alias(name)
                     for name in ("cancelled", "renewed", "lapsed")]))
    return report.withColumn("retention", F.try_divide(
        F.col("renewed").cast("double"), (F.col("renewed") + F.col("lapsed")).cast("double")))


def renewal_retention(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_AS_OF,
                      grace: int = 30) -> DataFrame:
    """Terms that ended by month and brand: cancelled, renewed within ``grace`` days, or lapsed,
    and the share renewed of those not cancelled."""
    t = Tables(spark, data_dir)
    return retention_of(t.insured_risk, t.brand, t.cal_day, as_of, grace)
