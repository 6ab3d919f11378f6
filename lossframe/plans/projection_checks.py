"""How far the chain-ladder projection can be trusted: a back-test and a standard error.

Both start from the annual triangle of complete years, which is small whatever the ledger's size:
one row per book, loss year and development year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossframe.functions import RUN_AS_OF
from lossframe.plans.ledger_reports import complete_years_triangle
from lossframe.sources import Tables


def back_test_of(claim_txn: DataFrame, cal_day: DataFrame, as_of: dt.date) -> DataFrame:
    years = Window.partitionBy("book", "loss_year").orderBy("dev_year")
    # At the end of year V = loss_year + dev_year - 1, the next step was known for earlier loss years only.
    known = Window.partitionBy("book", "dev_year").orderBy("loss_year").rangeBetween(Window.unboundedPreceding, -1)
    cells = (complete_years_triangle(claim_txn, cal_day, as_of).withColumn("next", F.lead("c").over(years))
             .where(F.col("next").isNotNull()))
    factor = F.try_divide(F.sum("next").over(known).cast("double"), F.sum("c").over(known).cast("double"))
    latest = F.col("c").cast("double")
    return (cells.withColumn("factor", F.coalesce(factor, F.lit(1.0))).where(F.col("dev_year") >= F.col("first_dev_year"))
            .select("book", (F.col("loss_year") + F.col("dev_year") - 1).cast("int").alias("valuation_year"),
                    F.col("loss_year").cast("int"), latest.alias("latest"), (latest * F.col("factor")).alias("expected"),
                    F.col("next").cast("double").alias("actual")))


def actual_vs_expected_incurred(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_AS_OF) -> DataFrame:
    """For every past year end, each loss year's incurred a year later against what the
    development factors then known predicted."""
    t = Tables(spark, data_dir)
    return back_test_of(t.claim_txn, t.cal_day, as_of)


def _with_variance(variances: Column, step: Column) -> Column:
    """Appends a step's variance; a step seen in one loss year only takes it from the two before."""
    last, before = F.get(variances, F.size(variances) - 1), F.get(variances, F.size(variances) - 2)
    carried = F.when(before > 0, F.least(last * last / before, last, before))
    return F.concat(variances, F.array(F.coalesce(F.when(step["n"] > 1, step["v"]).otherwise(carried), F.lit(0.0))))


def standard_error_of(claim_txn: DataFrame, cal_day: DataFrame, as_of: dt.date) -> DataFrame:
    years, step = Window.partitionBy("book", "loss_year").orderBy("dev_year"), Window.partitionBy("book", "dev_year")
    cells = (complete_years_triangle(claim_txn, cal_day, as_of).withColumn("c", F.col("c").cast("double"))
             .withColumn("next", F.lead("c").over(years))
             .withColumn("base", F.when(F.col("next").isNotNull(), F.col("c")))
             .withColumn("f", F.try_divide(F.sum("next").over(step), F.sum("base").over(step))))
    residual = F.try_divide(F.col("next"), F.col("base")) - F.col("f")
    steps = cells.groupBy("book", "dev_year").agg(
        F.count("base").alias("n"), F.sum("base").alias("s"), F.first("f").alias("f"),
        F.sum(F.col("base") * residual * residual).alias("squares"), F.min("c").alias("least"),
        # Of each development year, one loss year has its latest value there.
        F.first(F.when(F.col("next").isNull(), F.struct("loss_year", "dev_year", "c")), ignorenulls=True).alias("latest"))
    v = F.try_divide(F.col("squares"), (F.col("n") - 1).cast("double"))
    books = steps.withColumn("v", v).groupBy("book").agg(
        F.sort_array(F.collect_list(F.when(F.col("n") > 0, F.struct("dev_year", "n", "s", "f", "v")))).alias("steps"),
        F.collect_list("latest").alias("latest"), F.min("least").alias("least"))
    variances = F.aggregate("steps", F.array().cast("array<double>"), _with_variance)
    rows = books.withColumn("variances", variances).select("book", "steps", "variances", "least", F.inline("latest"))
    ahead = F.filter(F.arrays_zip("steps", "variances"), lambda x: x["steps"]["dev_year"] >= F.col("dev_year"))

    def onward(so_far: Column, x: Column) -> Column:
        f, s = x["steps"]["f"], x["steps"]["s"]
        error = x["variances"] / (f * f) * (1 / so_far["value"] + 1 / s)
        return F.struct((so_far["value"] * f).alias("value"), (so_far["error"] + error).alias("error"))

    start = F.struct(F.col("c").alias("value"), F.lit(0.0).alias("error"))
    projected = F.when(F.col("least") > 0, F.aggregate(ahead, start, onward))
    return rows.withColumn("end", projected).select(
        "book", F.col("loss_year").cast("int"), F.col("end.value").alias("ultimate"),
        F.round(F.col("end.value") * F.sqrt("end.error"), 2).alias("standard_error"))


def reserve_standard_error(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_AS_OF) -> DataFrame:
    """Each loss year's projected ultimate with the standard error of its chain-ladder projection."""
    t = Tables(spark, data_dir)
    return standard_error_of(t.claim_txn, t.cal_day, as_of)
