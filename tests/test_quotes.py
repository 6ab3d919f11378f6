"""Quote reports against their SQL statements."""

import pytest

from lossframe.plans import quotes as qs
from lossframe.plans import result_sql
from tests.oracle import assert_same_rows, duck

EXACT = {
    "accepted_quotes": qs.accepted_quotes,
    "unconverted_quotes": qs.unconverted_quotes,
    "decline_reasons": qs.decline_reasons,
    "bound_channel_report": qs.bound_channel_report,
    "apply_decline_rules": qs.apply_decline_rules,
    "rule_groups": qs.rule_groups,
    "inception_banding": qs.inception_banding,
    "policy_excess_check": qs.policy_excess_check,
    "decode_employment_status": qs.decode_employment_status,
    "quote_latest_extraction": qs.quote_latest_extraction,
}
FLOAT = {
    "quote_conversion_by_channel": qs.quote_conversion_by_channel,
    "decline_rule_frequency": qs.decline_rule_frequency,
}


@pytest.mark.parametrize("name", sorted(FLOAT))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_quote_rates_match_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(FLOAT[name](spark, data_dir), duck(data_dir), result_sql(name), float_tol=1e-9)


def test_rule_agreement_is_consistent(spark, sf001):
    df = qs.decline_rule_agreement(spark, sf001)
    rows = df.collect()
    assert rows
    assert all(r.agree == (r.recorded == r.recomputed) for r in rows)
    assert all(r.recorded or r.recomputed for r in rows)
