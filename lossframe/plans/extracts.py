"""Combining and comparing repeated runs of the same extract.

Saved extract runs drift: later runs add columns or reorder them.  ``union_extracts``
stacks runs by column name into one typed table (columns a run lacks are null) and tags
each row with its run; ``diff_extracts`` lists rows added, removed or changed between two
runs, ignoring row order, with a full outer join on the key columns (null-safe) or, without
keys, multiset differences.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_extracts(runs: Sequence[tuple[str, DataFrame]], schema: StructType | None = None) -> DataFrame:
    """Stack ``(run_name, frame)`` pairs by column name.

    With ``schema`` every run is cast to those types and columns come out in its order;
    otherwise the first run's order is kept and new columns are appended as they appear.
    """
    if not runs:
        raise ValueError("no extract runs to union")
    tagged = [df.withColumn("extract_run", F.lit(name)) for name, df in runs]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    if schema is not None:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name in out.columns
                else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        out = out.select(*cols, "extract_run")
    return out


def diff_extracts(before: DataFrame, after: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Rows ``added``, ``removed`` or ``changed`` between two runs of one extract.

    With keys: one row per key present in either run whose values differ (nulls compare
    equal), carrying the after-values (before-values for removed rows) and the list of
    changed columns.  Without keys: the multiset differences, each row tagged added or
    removed.
    """
    cols = [c for c in after.columns if c in before.columns]
    if not keys:
        added = after.select(*cols).exceptAll(before.select(*cols)).withColumn("change", F.lit("added"))
        removed = before.select(*cols).exceptAll(after.select(*cols)).withColumn("change", F.lit("removed"))
        return added.unionByName(removed).withColumn("changed_columns", F.lit(None).cast("array<string>"))
    values = [c for c in cols if c not in keys]
    a, b = before.alias("a"), after.alias("b")
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    j = (a.withColumn("_in_a", F.lit(True)).alias("a")
         .join(b.withColumn("_in_b", F.lit(True)).alias("b"), cond, "full_outer"))
    diffs = F.array_compact(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c))
                                      for c in values])) if values else F.array().cast("array<string>")
    change = (F.when(F.col("a._in_a").isNull(), "added").when(F.col("b._in_b").isNull(), "removed")
              .when(F.size(diffs) > 0, "changed"))
    pick = lambda c: F.when(F.col("b._in_b").isNull(), F.col(f"a.{c}")).otherwise(F.col(f"b.{c}")).alias(c)
    return (j.select(*[pick(c) for c in cols], change.alias("change"),
                     F.when(change == "changed", diffs).alias("changed_columns"))
            .where(F.col("change").isNotNull()))
