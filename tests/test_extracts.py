"""Extract-run union and diff on small runs built by the test, compared with brute force."""

from lossframe.plans.extracts import diff_extracts, union_extracts
from lossframe.sources import read_extract, write_tsv


def test_union_aligns_drifting_columns(spark, tmp_path):
    # Made-up extract rows for the test; the second run adds a column and reorders.
    a = spark.createDataFrame([("007", 1), ("010", None)], "ref string, n int")
    b = spark.createDataFrame([(2, "008", "None")], "n int, ref string, roof string")
    out = union_extracts([("a", a), ("b", b)])
    assert out.columns == ["ref", "n", "extract_run", "roof"]
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [("007", 1, "a", None), ("008", 2, "b", "None"), ("010", None, "a", None)]


def test_tsv_round_trip_keeps_zeros_spaces_and_none(spark, tmp_path):
    df = spark.createDataFrame([("007", " ", "None", None)], "a string, b string, c string, d string")
    path = str(tmp_path / "x")
    write_tsv(df, path, header=True, line_sep="\r\n")
    back = read_extract(spark, path, "a string, b string, c string, d string")
    assert back.collect()[0] == ("007", " ", "None", None)
    raw = b"".join(p.read_bytes() for p in sorted((tmp_path / "x").glob("part-*")))
    assert b"007\t \tNone\t\r\n" in raw


def test_diff_by_key_and_without(spark):
    before = spark.createDataFrame([("q1", 1), ("q2", 2), ("q3", None)], "k string, v int")
    after = spark.createDataFrame([("q2", 5), ("q3", None), ("q4", 4)], "k string, v int")
    got = {(r.k, r.change, tuple(r.changed_columns or ())) for r in diff_extracts(before, after, ["k"]).collect()}
    assert got == {("q1", "removed", ()), ("q2", "changed", ("v",)), ("q4", "added", ())}
    nokey = {(r.k, r.v, r.change) for r in diff_extracts(before, after).collect()}
    assert nokey == {("q1", 1, "removed"), ("q2", 2, "removed"), ("q2", 5, "added"), ("q4", 4, "added")}
