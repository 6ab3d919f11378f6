"""Scalar function families against their SQL statements."""

import pytest

from lossframe.plans import result_sql
from lossframe.plans import scalars
from tests.oracle import assert_same_rows, duck

NAMES = ["scalar_string", "scalar_date", "scalar_math", "scalar_null", "scalar_cast"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_scalar_family_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(scalars, name)(spark, data_dir), duck(data_dir), result_sql(name))


def test_half_away_from_zero(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("2.345",), ("-2.345",), ("0.005",)], "a string").select(
        F.round(F.col("a").cast("decimal(20,4)"), 2).alias("r"))
    assert [str(r.r) for r in df.collect()] == ["2.35", "-2.35", "0.01"]
