"""Policy feed building blocks against their SQL statements, and the feed layouts."""


import pytest

from lossframe.plans import policy_feed as pf
from lossframe.plans import result_sql
from tests.oracle import assert_same_rows, duck

EXACT = {
    "eligible_policy_transactions": pf.eligible_policy_transactions,
    "policy_transaction_codes": pf.policy_transaction_codes,
    "brand_scheme_codes": pf.brand_scheme_codes,
    "holder_contact_details": pf.holder_contact_details,
    "joint_holder_slots": pf.joint_holder_slots,
    "joint_holder_indicator": pf.joint_holder_indicator,
    "feed_control_header": pf.feed_control_header,
    "policy_state_as_of": pf.policy_state_as_of,
    "policy_key_list": pf.policy_key_list,
    "property_attribute_extract": pf.property_attribute_extract,
}


@pytest.mark.parametrize("name", sorted(EXACT))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_policy_block_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(EXACT[name](spark, data_dir), duck(data_dir), result_sql(name))


@pytest.mark.parametrize("version,width", [(1, 53), (2, 51)])
def test_feed_layout(spark, sf001, version, width):
    feed = (pf.policy_feed_v1 if version == 1 else pf.policy_feed_v2)(spark, sf001)
    assert len(feed.columns) == width
    rows = feed.collect()
    assert rows[0]["POLICY-REF"].startswith("PL2701100630| 10012027| 063000| ")
    assert rows[0]["POLICY-SEQ"] is None
    assert all(not r["POLICY-REF"].startswith("PL") for r in rows[1:])
    start = "000000" if version == 1 else "000100"
    assert all(r["INCEP-TIME"] == start and r["OTHER-PHONE"] == " " for r in rows[1:])
    assert len(rows) == len(set(rows))
    eligible = pf.eligible_core(pf.Tables(spark, sf001)).count()
    assert int(rows[0]["POLICY-REF"].split("| ")[-1]) == eligible


def test_feed_restricted_to_key_list(spark, sf001):
    keys = pf.policy_key_list(spark, sf001).limit(5)
    feed = pf.policy_feed_v1(spark, sf001, policies=keys)
    wanted = {r.policy_number for r in keys.collect()}
    refs = {r["POLICY-REF"] for r in feed.collect()[1:]}
    assert refs <= wanted


def test_header_absent_without_eligible_rows(spark, sf001):
    feed = pf.policy_feed_v2(spark, sf001, system="NO-SUCH-SYSTEM")
    assert feed.count() == 0


def test_trimmed_brand_lookup_is_opt_in(spark, sf001):
    exact = pf.brand_scheme_codes(spark, sf001)
    trimmed = pf.brand_scheme_codes(spark, sf001, trim=True)
    unknown = lambda df: df.where(df.scheme.startswith("Unknown")).count()
    assert unknown(trimmed) < unknown(exact)
    assert trimmed.count() == exact.count()
