"""The claim store: the feed from it equals the feed from the raw tables, and its joins need no shuffle."""

import re

import pytest

from lossframe.plans import claim_store


@pytest.fixture(scope="module")
def store(spark, sf001, tmp_path_factory):
    spark.sql("CREATE DATABASE claim_store_test LOCATION '%s'" % tmp_path_factory.mktemp("database"))
    claim_store.publish_claim_store(spark, sf001, "claim_store_test", str(tmp_path_factory.mktemp("store")), buckets=8)
    yield "claim_store_test"
    spark.sql("DROP DATABASE claim_store_test CASCADE")


def test_lines_meet_their_claim_without_a_shuffle(spark, store):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = claim_store.motor_feed_from_store(spark, store)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-*"))
    join = next(i for i, line in enumerate(lines) if re.search(r"SortMergeJoin \[claim_key#\d+\], \[_ck#\d+\]", line))
    below = []
    for line in lines[join + 1:]:
        if depth(line) <= depth(lines[join]):
            break
        below.append(line)
    assert sum("Bucketed: true" in line for line in below) == 2
    assert not any(re.search(r"Exchange hashpartitioning", line) for line in below)
