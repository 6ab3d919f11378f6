"""Splitting large groups, so that comparing all members of a group never lands in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_groups(rows: DataFrame, keys: list[str], member: str, most: int) -> DataFrame:
    """``rows`` with columns low, high and own: a group (same ``keys``) of more than ``most``
    rows is cut into parts by a hash of ``member``, and every two parts meet in one task
    (keys, low, high).  A row's part is ``own``; it is in the task of its part alone (low = high)
    and once in the task with each other part."""
    large = (rows.groupBy(*keys).count().filter(F.col("count") > most)
             .select(*keys, F.ceil(F.col("count") / most).cast("int").alias("parts")).checkpoint())
    parts = F.coalesce("parts", F.lit(1))
    return (rows.join(large, keys, "left")
            .withColumn("own", F.pmod(F.xxhash64(member), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("parts", "other"))
