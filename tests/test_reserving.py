"""Reserving building blocks against their SQL statements, and feed invariants."""

import pytest


def test_policy_indicator_per_policy_sends_one_record(spark, sf001):
    from lossframe.plans import policy_feed as pf
    per_policy = pf.policy_feed_v2(spark, sf001, indicator_per_policy=True)
    per_holder = pf.policy_feed_v2(spark, sf001)
    rest = [c for c in per_policy.columns if c != "JOINT ACCOUNT HOLDER IND"]
    assert per_policy.groupBy(*rest).count().where("count > 1").count() == 0
    assert per_holder.groupBy(*rest).count().where("count > 1").count() > 0
    assert per_policy.select(*rest).distinct().count() == per_holder.select(*rest).distinct().count()
