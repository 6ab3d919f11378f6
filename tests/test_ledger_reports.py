"""Closed-period ledger reports against their SQL statements, plus bound checks for the
approximate and sampling jobs."""

import decimal

import pytest
from pyspark.sql import functions as F

from lossframe.plans import ledger_reports as lr
from lossframe.plans import result_sql
from tests.oracle import assert_same_rows, duck

EXACT = {
    "closed_period_lines": lr.closed_period_lines,
    "loss_triangle_basic": lr.loss_triangle_basic,
    "cumulative_triangle": lr.cumulative_triangle,
    "claim_position_as_of": lr.claim_position_as_of,
    "cost_type_pivot": lr.cost_type_pivot,
    "late_transaction_report": lr.late_transaction_report,
    "ledger_dedup_first_load": lr.ledger_dedup_first_load,
    "ledger_load_validation": lr.ledger_load_validation,
    "padded_claim_match": lr.padded_claim_match,
    "indexed_threshold": lr.indexed_threshold_table,
    "top_claims_by_incurred": lr.top_claims_by_incurred,
}
APPROX = {
    "development_factors": lr.development_factors,
    "chain_ladder_ultimates": lr.chain_ladder_ultimates,
}


@pytest.mark.parametrize("name", sorted(APPROX))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_float_report_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(APPROX[name](spark, data_dir), duck(data_dir), result_sql(name),
                     float_tol=1e-9)


def test_threshold_is_exact_for_two_centuries(spark):
    decimal.getcontext().prec = 80
    years = list(range(1900, 2101))
    df = spark.createDataFrame([(y,) for y in years], "y int").select(
        "y", lr.indexed_threshold(F.col("y")).alias("t"))
    got = {r.y: r.t for r in df.collect()}
    for y in years:
        exact = decimal.Decimal(50000) * decimal.Decimal("1.07") ** (y - 1999)
        want = exact.quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)
        assert got[y] == want, (y, got[y], want)
    assert got[1998] == decimal.Decimal("46728.9720")
    assert got[2024] == decimal.Decimal("271371.6320")


def test_approx_claims_within_bound(spark, sf001):
    est = {(r.book, r.month): r.approx_claims
           for r in lr.approx_claims_per_month(spark, sf001).collect()}
    con = duck(sf001)
    exact = con.execute("""
        SELECT book, CAST(date_trunc('month', c.cal_date) AS DATE),
               count(DISTINCT repeat('0', greatest(9 - length(claim_number), 0)) || claim_number)
        FROM claim_txn t JOIN cal_day c ON c.date_id = t.loss_date_id GROUP BY 1, 2""").fetchall()
    assert len(exact) == len(est)
    for book, month, n in exact:
        assert abs(est[(book, month)] - n) <= max(0.05 * n, 2)


def test_approx_quantiles_within_rank_bound(spark, sf001):
    res = {r.book: r for r in lr.approx_incurred_quantiles(spark, sf001).collect()}
    inc = lr.claim_incurred(lr.Tables(spark, sf001).claim_txn).collect()
    for book, row in res.items():
        values = sorted(float(r.incurred) for r in inc if r.book == book)
        n = len(values)
        assert row.claims == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (book, q, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_audit_sample_is_reproducible_and_sized(spark, sf001):
    t = lr.Tables(spark, sf001).claim_txn
    a = lr.audit_sample_of(t, 0.05, seed=3)
    b = lr.audit_sample_of(t.repartition(7), 0.05, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {r.book: r["count"] for r in t.groupBy("book").count().collect()}
    got = {r.book: r["count"] for r in a.groupBy("book").count().collect()}
    for book, n in counts.items():
        assert 0.8 * 0.05 * n <= got.get(book, 0) <= 1.2 * 0.05 * n
