"""Column functions on small made-up values, including the awkward ones."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from lossframe import functions as lf
from lossframe.operators.ledger import cap_layer, excess_layer

D = decimal.Decimal


def test_pad_claim_key_never_truncates(spark):
    df = spark.createDataFrame([("7",), ("12345678",), ("123456789",), ("0123456789",), ("",), (None,)], "k string")
    got = [r.p for r in df.select(lf.pad_claim_key("k").alias("p")).collect()]
    assert got == ["000000007", "012345678", "123456789", "0123456789", "000000000", None]


def test_live_version_boundaries(spark):
    m = dt.datetime(2026, 7, 1)
    rows = [  # (start, end, retired, state) -> live?
        (dt.datetime(2026, 1, 1), m, 0, "Open"),                      # ends exactly at M: kept
        (m, dt.datetime(9999, 12, 31), 0, "Open"),                    # starts exactly at M: excluded
        (dt.datetime(2026, 1, 1), None, 0, "Open"),                   # null end fails
        (dt.datetime(2026, 1, 1), dt.datetime(9999, 12, 31), 1, "Open"),
        (dt.datetime(2026, 1, 1), dt.datetime(9999, 12, 31), 0, "Draft"),
        (dt.datetime(2026, 1, 1), dt.datetime(9999, 12, 31), 0, None),
    ]
    df = spark.createDataFrame(rows, "s timestamp, e timestamp, r int, st string")
    live = lf.is_live_version(F.col("s"), F.col("e"), F.col("r"), F.col("st"), dt.date(2026, 7, 1))
    got = [bool(r.l) for r in df.select(F.coalesce(live, F.lit(False)).alias("l")).collect()]
    assert got == [True, False, False, False, False, False]


def test_layers_without_threshold_keep_everything_capped(spark):
    df = spark.createDataFrame([(D("70000.00"), D("50000.0000")), (D("70000.00"), None), (D("-10.00"), D("5.0000"))],
                               "x decimal(20,2), t decimal(20,4)")
    got = [(r.c, r.e) for r in df.select(cap_layer(F.col("x"), F.col("t")).alias("c"),
                                         excess_layer(F.col("x"), F.col("t")).alias("e")).collect()]
    assert got == [(D("50000.0000"), D("20000.0000")), (D("70000.00"), D("0")), (D("-10.00"), D("0"))]


def test_dev_period_before_loss_month_is_not_positive(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1), dt.date(2024, 1, 31)), (dt.date(2024, 3, 1), dt.date(2024, 3, 31)),
                                (dt.date(2024, 3, 1), dt.date(2025, 2, 1))], "loss date, txn date")
    got = [r.d for r in df.select(lf.dev_period(F.col("loss"), F.col("txn")).alias("d")).collect()]
    assert got == [-1, 1, 12]


def test_date_keys(spark):
    df = spark.createDataFrame([(20240229,), (20230229,), (0,), (2024061,), (None,)], "k int")
    got = [r.d for r in df.select(lf.date_key_to_date(F.col("k")).alias("d")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None]
    assert lf.date_key(dt.date(2026, 6, 30)) == 20260630


def test_cap_text_counts_code_points(spark):
    # Made-up address text with non-ASCII letters for the test.
    df = spark.createDataFrame([("Zoë Ångström " * 10,), ("short",), (None,)], "a string")
    got = [r.c for r in df.select(lf.cap_text(F.col("a"), 20).alias("c")).collect()]
    assert got == [("Zoë Ångström " * 10)[:20], "short", None]


def test_signed_amounts_and_recovery_categories(spark):
    rows = [("Payment", D("10"), None), ("Reserve", D("5"), None), ("RecoveryReserve", D("3"), None),
            ("Recovery", D("2"), "salvage_Ins"), ("Recovery", D("2"), "SALVAGE_INS"), ("Recovery", D("2"), None),
            ("Payment ", D("7"), None), (None, D("1"), None), ("Payment", None, None)]
    df = spark.createDataFrame(rows, "ct string, a decimal(20,4), cat string")
    for fold, want_recovery in ((False, [2, -2, -2]), (True, [2, 2, -2])):
        cols = lf.signed_amount_columns(F.col("ct"), F.col("a"), F.col("cat"), fold_case=fold)
        got = df.select(*[v.alias(k) for k, v in cols.items()]).collect()
        assert [float(r.recovery) for r in got[3:6]] == want_recovery
        assert float(got[0].payment) == 10 and float(got[1].reserve) == 5 and float(got[2].recovery_reserve) == -3
        assert all(float(v) == 0 for r in got[6:8] for v in r)
        assert got[8].payment is None and float(got[8].reserve) == 0
