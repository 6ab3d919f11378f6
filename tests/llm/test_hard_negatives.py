"""Hard negatives against a plain search over all pairs, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lossframe.llm import hard_negatives
from lossframe.llm.hard_negatives import ResidueMatrix, mine_hard_negatives, primes_needed

SCHEMA = "vec_id long, embedding array<double>, label int, row long, scores int"


def _rows():
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((4, 70))
    rows = [(i, (centres[i % 4] + rng.standard_normal(70)).tolist(), int(rng.integers(3))) for i in range(150)]
    rows += [(200 + i, rows[0][1], i % 2) for i in range(30)]                   # many equal scores
    rows += [rows[10], rows[10], (10, rows[3][1], 1)]                            # repeated rows and a repeated id
    rows += [(300, None, 1), (301, rows[1][1], None), (None, rows[1][1], 1), (302, [None] * 70, 1), (303, [float("nan")] * 70, 0),
             (310, [1.0, 2.0], 1), (320, [2.0, 1.0], 1), (330, [1.0, 1.0], 0), (340, [], 1), (350, [1e300] * 70, 1), (360, [0.0] * 70, 2)]
    return rows


def _expected(rows):
    used = [(i, tuple(int(np.floor(256 * x)) for x in v), label) for i, v, label in rows
            if i is not None and label is not None and v is not None and all(x is not None and abs(x) < 1e100 for x in v)]
    found = []
    for at, (anchor, vector, label) in enumerate(used):
        if anchor % 10:
            continue
        scored = [(-sum(x * y for x, y in zip(vector, v)), i, lab) for k, (i, v, lab) in enumerate(used) if k != at and len(v) == len(vector)]
        for score, positive, _ in sorted(row for row in scored if row[2] == label)[:5]:
            hard = sorted(row for row in scored if row[2] != label and 50 * -score <= 100 * -row[0] <= 95 * -score)[:3]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("block_values", [1 << 22, 70 * 40])
def test_hard_negatives_match_a_plain_search(spark, monkeypatch, block_values):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block_values)
    vectors = spark.createDataFrame([(*row, 1, 2) for row in _rows()], SCHEMA)
    # Adaptive execution would put all blocks of so small a table into one task.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(map(tuple, got)) == _expected(_rows())


def test_no_rows_or_no_anchors_give_no_negatives(spark):
    vectors = spark.createDataFrame([(*row, 1, 2) for row in _rows()], SCHEMA)
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(vectors, F.lit(None).cast("boolean")).count() == 0


def test_residue_products_are_exact_up_to_64_bits():
    rng = np.random.default_rng(6)
    for size, largest in ((64, 300), (200, 2**20), (3, 2**30)):
        a, b = rng.integers(-largest, largest, (7, size)), rng.integers(-largest, largest, (9, size))
        longest = float(max((a.astype(float)**2).sum(axis=1).max(), (b.astype(float)**2).sum(axis=1).max()))
        primes = primes_needed(longest)
        assert (ResidueMatrix(a, primes).scores(ResidueMatrix(b, primes)) == a @ b.T).all()
