"""Streaming and incremental jobs: the end state after a stop and restart equals the
one-pass batch result, and re-applying input changes nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from lossframe.sources import Tables
from lossframe.sources.tables import SCHEMAS
from lossframe.streaming import claim_merge, claim_positions, decline_counts, policy_export
from lossframe.streaming import triangle_upsert
from lossframe.streaming.tables import committed_meta
from tests.oracle import rows_of_spark


def _chunks(df, col, folder, lo, hi):
    keyed = df.withColumn("_c", F.year(col))
    years = sorted(r[0] for r in keyed.select("_c").distinct().collect() if r[0] is not None)
    for y in years[lo:hi]:
        keyed.where(F.col("_c") == y).drop("_c").coalesce(1).write.parquet(os.path.join(folder, f"y={y}"))
    return len(years)


def _stream(spark, name, folder):
    return (spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", 2).parquet(folder))


def _run_in_two_halves(spark, df, col, name, start):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, ck, out = (os.path.join(root, x) for x in ("src", "ck", "out"))
    n = _chunks(df, col, src, 0, 0)
    _chunks(df, col, src, 0, n // 2)
    start(_stream(spark, name, src), ck, out)
    _chunks(df, col, src, n // 2, n)
    start(_stream(spark, name, src), ck, out)
    # A further run with nothing new changes nothing.
    start(_stream(spark, name, src), ck, out)
    return out


def test_claim_positions_stream_matches_batch(spark, sf0001):
    t = Tables(spark, sf0001)
    out = _run_in_two_halves(spark, t.claim_txn, "loaded_at", "claim_txn",
                             lambda s, ck, o: claim_positions.run_claim_positions(spark, s, ck, o))
    got = claim_positions.read_positions(spark, out)
    want = claim_positions.claim_positions_batch(t.claim_txn)
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(want))
    # Compacting the delta log into a snapshot (twice) leaves the published table unchanged.
    claim_positions.compact_positions(spark, out)
    claim_positions.compact_positions(spark, out)
    assert sorted(rows_of_spark(claim_positions.read_positions(spark, out))) == sorted(rows_of_spark(want))


def test_decline_counts_stream_matches_batch(spark, sf0001):
    t = Tables(spark, sf0001)
    out = _run_in_two_halves(spark, t.quote_fact, "created_time", "quote_fact",
                             lambda s, ck, o: decline_counts.run_decline_counts(spark, s, ck, o))
    got = decline_counts.read_daily_counts(spark, out)
    want = decline_counts.decline_counts_batch(t.quote_fact)
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(want))
    decline_counts.compact_daily_counts(spark, out)
    assert sorted(rows_of_spark(decline_counts.read_daily_counts(spark, out))) == sorted(rows_of_spark(want))


def test_policy_export_sends_each_transaction_once(spark, sf0001):
    t = Tables(spark, sf0001)
    out = _run_in_two_halves(spark, t.insured_risk, "created_time", "insured_risk",
                             lambda s, ck, o: policy_export.run_policy_export(spark, s, t.brand, t.cal_day, ck, o))
    got = policy_export.read_exports(spark, out)
    from lossframe.plans.policy_feed import eligible_core
    want = eligible_core(t).select("policy_number", "policy_sequence",
                                   F.col("created_time").alias("exported_time")).distinct()
    g, w = rows_of_spark(got), rows_of_spark(want)
    assert len(g) == len(set(g))
    assert sorted(g) == sorted(w)
    # One dated folder for each of the two runs, and the latest creation time on record.
    runs = [name for name in os.listdir(f"{out}/runs") if name.startswith("run=")]
    assert len(runs) == 2 and all(name[4:12].isdigit() for name in runs)
    assert policy_export.last_exported_time(spark, out) == want.agg(F.max("exported_time")).first()[0]


def test_triangle_upsert_matches_batch_and_is_rerunnable(spark, sf0001):
    t = Tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = triangle_upsert.apply_loads(spark, t.claim_txn, t.cal_day, root)
    again = triangle_upsert.apply_loads(spark, t.claim_txn, t.cal_day, root)
    want = triangle_upsert.incremental_triangle_batch(t.claim_txn, t.cal_day)
    assert sorted(rows_of_spark(first)) == sorted(rows_of_spark(want))
    assert sorted(rows_of_spark(again)) == sorted(rows_of_spark(want))


def test_claim_merge_any_split_and_rerun(spark, sf0001):
    hist = Tables(spark, sf0001).claim_hist
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    keyed = hist.withColumn("_b", F.pmod(F.xxhash64(*hist.columns), F.lit(3)))
    for b in (2, 0, 1, 1):
        table = claim_merge.merge_claim_batch(spark, keyed.where(F.col("_b") == b).drop("_b"), root)
    want = claim_merge.claim_table_batch(hist)
    assert sorted(rows_of_spark(table)) == sorted(rows_of_spark(want.select(*table.columns)))


def test_claim_merge_writes_only_the_buckets_it_touches(spark, sf0001):
    hist = Tables(spark, sf0001).claim_hist
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    claim_merge.merge_claim_batch(spark, hist, root)
    before = committed_meta(spark, f"{root}/current")["parts"]
    claim = hist.where("retired_flag = 0 and claim_number is not null").first()["claim_number"]
    claim_merge.merge_claim_batch(spark, hist.where(F.col("claim_number") == claim), root)
    table = claim_merge.merge_claim_batch(spark, hist.limit(0), root)
    after = committed_meta(spark, f"{root}/current")["parts"]
    assert len(before) > 1 and sum(after[bucket] != folder for bucket, folder in before.items()) == 1
    assert sorted(rows_of_spark(table)) == sorted(rows_of_spark(claim_merge.claim_table_batch(hist).select(*table.columns)))


def test_triangle_upsert_applies_new_loads_incrementally(spark, sf0001):
    import datetime as dt
    t = Tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    early = t.claim_txn.where(F.col("loaded_at") < F.lit(dt.datetime(2021, 1, 1)))
    triangle_upsert.apply_loads(spark, early, t.cal_day, root)
    final = triangle_upsert.apply_loads(spark, t.claim_txn, t.cal_day, root)
    want = triangle_upsert.incremental_triangle_batch(t.claim_txn, t.cal_day)
    assert sorted(rows_of_spark(final)) == sorted(rows_of_spark(want))


def test_triangle_stream_matches_batch(spark, sf0001):
    t = Tables(spark, sf0001)
    out = _run_in_two_halves(spark, t.claim_txn, "loaded_at", "claim_txn",
                             lambda s, ck, o: triangle_upsert.run_triangle_stream(spark, s, t.cal_day, ck, o))
    got = triangle_upsert.read_committed(spark, f"{out}/triangle")
    want = triangle_upsert.incremental_triangle_batch(t.claim_txn, t.cal_day)
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(want))


def _append(rows, folder):
    rows.coalesce(1).write.mode("append").parquet(folder)


def _deliveries(spark, ledger, folder, parts, start):
    """Runs ``start`` over the parts of a few ledger lines, each delivered as its own file."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in parts:
        _append(part, folder)
        start(spark.readStream.schema(ledger.schema).parquet(folder), f"{out}/checkpoint", f"{out}/out")
    return f"{out}/out"


def test_lines_of_one_load_count_in_any_batch(spark, sf0001):
    t = Tables(spark, sf0001)
    # Made-up deliveries: three lines with one load time, an older line that comes last, and a repeat.
    base = t.claim_txn.limit(1).crossJoin(spark.range(4).withColumnRenamed("id", "n"))
    lines = base.withColumns({"txn_id": F.col("n"), "claim_number": F.lit("000000001"), "cost_type": F.lit("Payment"), "status_id": F.lit(1),
                              "status_code": F.lit("submitted"), "amount": F.lit(100).cast("decimal(20,4)"), "loss_date_id": F.lit(20200105),
                              "transaction_date_id": F.lit(20200106), "line_of_business": F.lit("Motor"),
                              "loaded_at": F.expr("if(n = 3, timestamp'2020-01-01 00:00:00', timestamp'2020-02-01 00:00:00')")})
    parts = [lines.where(F.col("n") == n).drop("n") for n in (0, 1, 2, 3, 1)]
    out = _deliveries(spark, t.claim_txn, tempfile.mkdtemp(prefix="run-", dir="/tmp"), parts,
                      lambda s, ck, o: claim_positions.run_claim_positions(spark, s, ck, o))
    row = claim_positions.read_positions(spark, out).first()
    assert (row["paid"], row["lines"]) == (400, 4)
    out = _deliveries(spark, t.claim_txn, tempfile.mkdtemp(prefix="run-", dir="/tmp"), parts,
                      lambda s, ck, o: triangle_upsert.run_triangle_stream(spark, s, t.cal_day, ck, o))
    assert triangle_upsert.read_committed(spark, f"{out}/triangle").agg(F.sum("lines")).first()[0] == 4
    # Two runs of the table job on one load date count both lines, and a third changes nothing.
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for upto, want in ((1, 1), (2, 2), (2, 2)):
        got = triangle_upsert.apply_loads(spark, lines.where(F.col("n") < upto).drop("n"), t.cal_day, root)
        assert got.agg(F.sum("lines")).first()[0] == want


def test_positions_need_no_state_store_and_count_each_line_once(spark, sf0001):
    ledger = Tables(spark, sf0001).claim_txn
    # Made-up lines of one claim: ids 0 to 2 and a missing id, each of which is delivered again with another amount.
    lines = ledger.limit(1).crossJoin(spark.range(8).withColumnRenamed("id", "n")).withColumns({
        "txn_id": F.expr("if(n % 4 = 3, null, n % 4)"), "claim_number": F.lit("1"), "cost_type": F.lit("Payment"),
        "amount": F.when(F.col("n") < 4, 100).otherwise(7).cast("decimal(20,4)"),
        "loaded_at": F.expr("timestamp_ntz'2020-01-01 00:00:00' + make_interval(0, 0, 0, n)")})
    runs = []

    def start(stream, checkpoint, out):
        runs.append(claim_positions.run_claim_positions(spark, stream, checkpoint, out))
        if len(runs) == 2:
            claim_positions.compact_positions(spark, out)

    parts = [lines.where(F.col("n").isin(ns)).drop("n") for ns in ([0, 4, 3], [1, 7, 5], [4, 2, 7], [0, 6])]
    out = _deliveries(spark, ledger, tempfile.mkdtemp(prefix="run-", dir="/tmp"), parts, start)
    want = [("000000001", 400, 0, 400, 4)]
    got = claim_positions.read_positions(spark, out).drop("last_loaded")
    assert [tuple(row) for row in got.collect()] == want
    assert all(not progress["stateOperators"] for run in runs for progress in run.recentProgress)
    # A batch that is replayed after its commit adds nothing.
    claim_positions._book_batch(spark, out)(parts[3].withColumn("txn_id", F.lit(9).cast("long")), 3)
    assert [tuple(row) for row in claim_positions.read_positions(spark, out).drop("last_loaded").collect()] == want


def test_late_quotes_and_transactions_are_not_lost(spark, sf0001):
    t = Tables(spark, sf0001)
    newest_first = t.quote_fact.withColumn("part", F.year("created_time") % 3)
    parts = [newest_first.where(F.col("part") == p).drop("part") for p in (2, 0, 1, 0)]
    out = _deliveries(spark, t.quote_fact, tempfile.mkdtemp(prefix="run-", dir="/tmp"), parts,
                      lambda s, ck, o: decline_counts.run_decline_counts(spark, s, ck, o))
    want = decline_counts.decline_counts_batch(t.quote_fact)
    assert sorted(rows_of_spark(decline_counts.read_daily_counts(spark, out))) == sorted(rows_of_spark(want))
    late = t.insured_risk.withColumn("part", F.year("created_time") % 3)
    parts = [late.where(F.col("part") == p).drop("part") for p in (2, 0, 1, 0)]
    out = _deliveries(spark, t.insured_risk, tempfile.mkdtemp(prefix="run-", dir="/tmp"), parts,
                      lambda s, ck, o: policy_export.run_policy_export(spark, s, t.brand, t.cal_day, ck, o))
    from lossframe.plans.policy_feed import eligible_core
    want = eligible_core(t).select("policy_number", "policy_sequence").distinct()
    assert sorted(rows_of_spark(policy_export.read_exports(spark, out).select("policy_number", "policy_sequence"))) == sorted(rows_of_spark(want))


def test_versions_microseconds_apart_are_two(spark, sf0001):
    one = Tables(spark, sf0001).claim_hist.where("retired_flag = 0").limit(1)
    two = one.unionByName(one.withColumn("scd_start", F.col("scd_start") + F.expr("interval 100 microseconds")))
    assert claim_merge.claim_table_batch(two).first()["versions"] == 2


def test_a_load_that_lands_late_is_applied(spark, sf0001):
    t = Tables(spark, sf0001)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    days = [row[0] for row in t.claim_txn.select(F.to_date("loaded_at").alias("day")).distinct().orderBy("day").collect()]
    late = F.to_date("loaded_at") == F.lit(days[len(days) // 2])
    before = triangle_upsert.apply_loads(spark, t.claim_txn.where(~late), t.cal_day, root)
    want = sorted(rows_of_spark(triangle_upsert.incremental_triangle_batch(t.claim_txn, t.cal_day)))
    assert sorted(rows_of_spark(before)) != want
    for _ in range(2):
        assert sorted(rows_of_spark(triangle_upsert.apply_loads(spark, t.claim_txn, t.cal_day, root))) == want
