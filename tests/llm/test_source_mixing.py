"""Shares of the sources against a plain computation, and how near the mix comes to them."""

import random

import pytest
from pyspark.sql import functions as F

from lossframe.llm import source_mixing
from lossframe.llm.source_mixing import mix_sources, source_targets, take_mix

SCHEMA = "doc_id long, text string, source string"


def _plain_targets(sizes):
    """Shares by weight, the excess over three times a source's size dealt out again until none is above."""
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: i % 3 + 1 for i, name in enumerate(order)}
    left, open_ones, targets = sum(sizes.values()), set(sizes), {}
    while open_ones:
        share = left / sum(weight[name] for name in open_ones)
        full = {name for name in open_ones if share * weight[name] > 3 * sizes[name]}
        if not full:
            return targets | {name: share * weight[name] for name in open_ones}
        targets |= {name: 3 * sizes[name] for name in full}
        left, open_ones = left - sum(3 * sizes[name] for name in full), open_ones - full
    return targets


def _sums(mixed):
    return {row.source: row for row in mixed.groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"), F.max("copies").alias("most")).collect()}


def test_targets_match_a_plain_computation(spark):
    pick = random.Random(7)
    for count in (1, 2, 5, 12):
        sizes = {None if i == 3 else f"s{i}": pick.choice([1, 5, 40, 1000, 90_000]) for i in range(count)}
        found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
        assert {row.source: row.target for row in found} == pytest.approx(_plain_targets(sizes))


def test_long_documents_do_not_keep_a_source_from_its_target(spark):
    pick = random.Random(8)
    rows = [(i, "w " * (5000 if i == 0 else 5), "a" if i <= 1000 else "b") for i in range(1601)]
    # Sizes over four orders of magnitude; one source has hardly any short documents.
    rows += [(i, "w " * int(10 ** pick.uniform(0, 4)), "c") for i in range(2000, 2400)]
    rows += [(i, "w " * pick.randrange(900, 1100), "d") for i in range(3000, 3060)]
    for row in _sums(mix_sources(spark.createDataFrame(rows, SCHEMA))).values():
        assert abs(row.taken - row.target) <= max(0.002 * row.target, 5 if row.source in "ab" else 500) and row.most <= 3


def test_empty_texts_get_no_extra_copy_and_repeated_rows_stay_together(spark, monkeypatch):
    rows = [(i, "w " * 9, "small") for i in range(5)] + [(i, "", "small") for i in range(10, 40)] + [(i, None, "small") for i in range(40, 60)]
    rows += [(i, "w w w", "large") for i in range(100, 900)] + [(None, "one text", "large")] * 300
    docs = spark.createDataFrame(rows, SCHEMA)
    assert mix_sources(docs).agg(F.max("copies")).first()[0] == 3
    assert take_mix(docs).filter("doc_id is null").count() in (0, 300)
    monkeypatch.setattr(source_mixing, "FEW_SOURCES", 0)
    assert sorted(map(tuple, take_mix(docs).collect()), key=str) == sorted(map(tuple, take_mix(docs.repartition(5)).collect()), key=str)


def test_plans_stay_small_over_many_rounds(spark, monkeypatch):
    """Spark's size estimate of joined steps must not multiply from round to round."""
    monkeypatch.setattr(source_mixing, "TOLERANCE", 0)
    docs = spark.range(4000).selectExpr("id as doc_id", "repeat('w ', cast(1 + 3000 * pow(rand(3), 4) as int)) as text", "concat('s', id % 3) as source")
    plan = mix_sources(docs)._jdf.queryExecution().optimizedPlan()
    assert int(str(plan.stats().sizeInBytes())).bit_length() < 200
