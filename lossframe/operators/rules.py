"""First-match decision tables folded into native CASE expressions.

Rule rows are small, caller-supplied data (brand and product codes); each table becomes one
``when`` chain evaluated inside whole-stage codegen, so no lookup join is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ANY = None  # a rule product of ANY matches every product, null included


def first_match(rules: Iterable[tuple], brand: Column, product: Column, value_index: int,
                otherwise: Column) -> Column:
    """``rules`` rows are ``(brand, product or ANY, *values)``; the first row whose brand
    equals ``brand`` (exact text) and whose product matches gives ``values[value_index]``."""
    expr = None
    for rule in rules:
        b, p, values = rule[0], rule[1], rule[2:]
        cond = brand == F.lit(b)
        if p is not ANY:
            cond = cond & (product == F.lit(p))
        v = F.lit(values[value_index])
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return otherwise if expr is None else expr.otherwise(otherwise)


def map_or_keep(mapping: Mapping[str, str], col: Column) -> Column:
    """Many-to-one code map; values without an entry pass through unchanged."""
    if not mapping:
        return col
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(lookup[col], col)
