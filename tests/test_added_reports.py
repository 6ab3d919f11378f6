"""Added reserving reports against their SQL statements."""

import pytest

from lossframe.plans import ledger_reports, result_sql
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_paid_incurred_ratios(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_rows(ledger_reports.paid_incurred_ratios(spark, d), duck(d), result_sql("paid_incurred_ratios"),
                     float_tol=1e-9)
