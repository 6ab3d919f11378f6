"""Append-only commits: uncommitted output is invisible, a replayed batch counts once, and
table versions advance without replacing earlier files."""

import os

from lossframe.streaming import tables as T


def test_batches_and_versions(spark, tmp_path):
    root = str(tmp_path / "log")
    one = spark.createDataFrame([(1, "a")], "k int, v string")
    T.write_batch(spark, one, root, 0)
    # A stopped attempt: data written, never committed.
    one.write.parquet(f"{root}/batch_id=1/attempt=orphan")
    # A replayed batch commits a second, identical attempt.
    T.write_batch(spark, one, root, 0)
    T.write_batch(spark, spark.createDataFrame([(2, "b")], "k int, v string"), root, 2)
    got = sorted((r.k, r.v, r.batch_id) for r in T.read_batches(spark, root, "k int, v string").collect())
    assert got == [(1, "a", 0), (2, "b", 2)]
    assert sorted(T.committed_batches(spark, root)) == [0, 2]
    assert T.read_batches(spark, root, "k int, v string", since=0).count() == 1

    table = str(tmp_path / "table")
    assert T.read_committed(spark, table) is None
    assert T.commit_new_version(spark, one, table, {"note": "first"}) == 1
    assert T.commit_new_version(spark, one.union(one), table) == 2
    assert T.read_committed(spark, table).count() == 2
    assert T.committed_meta(spark, table)["version"] == 2
    folders = [d for d in os.listdir(table) if d.startswith("v=")]
    assert len(folders) == 2
