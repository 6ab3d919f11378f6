"""Portfolio, run-control and projection reports: against SQL, and a worked projection."""

import datetime as dt
import decimal

import pytest
from pyspark.sql.types import StructType

from lossframe.plans import claim_monitoring, feed_exceptions, portfolio, projection_checks, result_sql, run_control
from lossframe.sources.tables import SCHEMAS
from tests.oracle import assert_same_rows, duck

REPORTS = {
    "postcode_accumulation": portfolio.postcode_accumulation,
    "renewal_retention": portfolio.renewal_retention,
    "ledger_feed_reconciliation": run_control.ledger_feed_reconciliation,
    "reserving_run_restatements": run_control.reserving_run_restatements,
    "event_cost_report": run_control.event_cost_report,
    "claim_inventory_by_month": claim_monitoring.claim_inventory_by_month,
    "case_reserve_accuracy": claim_monitoring.case_reserve_accuracy,
    "unlisted_event_candidates": claim_monitoring.unlisted_event_candidates,
    "policy_feed_exceptions": feed_exceptions.policy_feed_exceptions,
}


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_report_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(REPORTS[name](spark, data_dir), duck(data_dir), result_sql(name), float_tol=1e-9)


@pytest.fixture(scope="module")
def small_ledger(spark):
    """A made-up triangle: 100, 150, 165 for 2023; 200, 320 for 2024; 100 for 2025."""
    rows = []
    for loss_year, paid in {2023: [100, 50, 15], 2024: [200, 120], 2025: [100]}.items():
        for step, amount in enumerate(paid):
            rows.append({"txn_id": len(rows), "book": "motor", "cost_type": "Payment", "status_id": 1,
                         "status_code": "submitted", "loss_date_id": loss_year * 10000 + 101,
                         "transaction_date_id": (loss_year + step) * 10000 + 601, "amount": decimal.Decimal(amount)})
    schema = StructType.fromDDL(SCHEMAS["claim_txn"])
    names = [field.name for field in schema]
    ledger = spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], schema)
    days = [(y * 10000 + m * 100 + 1, dt.date(y, m, 1), y) for y in range(2023, 2027) for m in (1, 6)]
    return ledger, spark.createDataFrame(days, "date_id int, cal_date date, cal_year int")


def test_back_test_uses_only_factors_known_at_the_time(small_ledger):
    rows = projection_checks.back_test_of(*small_ledger, dt.date(2026, 7, 15)).collect()
    assert {(r.valuation_year, r.loss_year): (r.latest, r.expected, r.actual) for r in rows} == {
        (2023, 2023): (100, 100, 150), (2024, 2023): (150, 150, 165), (2024, 2024): (200, 300, 320)}


def test_standard_error_of_a_worked_triangle(small_ledger):
    rows = {r.loss_year: r for r in projection_checks.standard_error_of(*small_ledger, dt.date(2026, 7, 15)).collect()}
    first, second = 470 / 300, 165 / 150
    variance = 100 * (1.5 - first) ** 2 + 200 * (1.6 - first) ** 2
    assert rows[2023].ultimate == 165 and rows[2023].standard_error == 0
    assert rows[2024].ultimate == pytest.approx(320 * second)
    ultimate = 100 * first * second
    # The second step was seen once and has one step before it, so it adds no variance.
    assert rows[2025].ultimate == pytest.approx(ultimate)
    assert rows[2025].standard_error == pytest.approx(
        ultimate * (variance / first ** 2 * (1 / 100 + 1 / 300)) ** 0.5, abs=0.006)


def test_inventory_of_a_claim_that_reopens_after_a_quiet_month(spark):
    """A made-up claim: open in January, closed from February, reopened in April, withdrawn in May."""
    states = [("Open", (1, 10), (2, 5)), ("Closed", (2, 5), (4, 20)), ("Reopened", (4, 20), (5, 3))]
    rows = [("motor", "1", state, 0, dt.datetime(2026, *begin), dt.datetime(2026, *end)) for state, begin, end in states]
    hist = spark.createDataFrame(rows + rows[:1], "book string, claim_number string, claim_state string, "
                                 "retired_flag int, scd_start timestamp, scd_end timestamp")
    got = claim_monitoring.claim_inventory_of(hist, dt.date(2026, 7, 15)).orderBy("month").collect()
    assert [(r.month.month, r.opened, r.reopened, r.closed, r.open_claims) for r in got] == [
        (1, 1, 0, 0, 1), (2, 0, 0, 1, 0), (3, 0, 0, 0, 0), (4, 0, 1, 0, 1), (5, 0, 0, 1, 0), (6, 0, 0, 0, 0)]
