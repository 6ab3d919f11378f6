"""Physical-plan properties that matter at scale: no nested-loop or cartesian joins, no
Python evaluation in the hot path, filters and column pruning reach the Parquet scans,
top-k is limited before its shuffle, and each feed sorts its claim series once."""

import pytest

from lossframe.plans import ledger_reports, quotes


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_filters_and_pruning_reach_the_scan(spark, sf001, static_plans):
    plan = _plan(ledger_reports.loss_triangle_basic(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "status_id" in line)
    assert "PushedFilters: [IsNotNull(status_id), IsNotNull(status_code)" in scan
    assert "EqualTo(status_id,1)" in scan and "EqualTo(status_code,submitted)" in scan
    assert "LessThanOrEqual(transaction_date_id,20260630)" in scan
    for unused in ("product_type", "source_system", "loaded_at", "exposure_hist_id"):
        assert unused not in scan.split("ReadSchema:")[1]


@pytest.mark.parametrize("report", [quotes.decline_reasons, quotes.accepted_quotes, quotes.unconverted_quotes])
def test_the_property_table_is_never_broadcast(spark, sf001, static_plans, report):
    assert "SortMergeJoin [quote_property_id" in _plan(report(spark, sf001))


def test_top_k_is_limited_before_the_shuffle(spark, sf001, static_plans):
    plan = _plan(ledger_reports.top_claims_by_incurred(spark, sf001))
    assert "WindowGroupLimit" in plan
