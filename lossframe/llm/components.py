"""Connected components of a link table, by distributed label passing.

Every node starts with its own id as label.  A round gives each node the smallest label
among its neighbours and then follows that label to its own label, which halves long chains.
Each round is checkpointed, so a lost executor costs one round, and its joins read two plain
shuffles that adaptive execution can split on a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossframe.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``links`` (a, b): the smallest id it is joined to
    by a chain of links.  Ids without links are absent."""
    checkpoint_root(links.sparkSession)
    links = links.filter("a <> b").select("a", "b")
    links = links.union(links.select("b", "a")).distinct().checkpoint()
    labels = links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("label"))
    labels = labels.select("id", F.least("id", "label").alias("label")).checkpoint()
    total = None
    while total != (total := labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]):
        offered = links.join(labels, links.b == labels.id).select(links.a.alias("id"), "label")
        labels = labels.union(offered).groupBy("id").agg(F.min("label").alias("label")).checkpoint()
        target = labels.select(F.col("id").alias("label"), F.col("label").alias("next"))
        labels = labels.join(target, "label").select("id", F.col("next").alias("label")).checkpoint()
    return labels.withColumnRenamed("label", "component_id")
