"""Maintain the loss triangle by merging ledger loads into the stored cells.

Loads are the ledger rows delivered on one ``loaded_at`` date.  A transaction line counts once,
in its first delivery; later loads that re-deliver it add nothing.

``apply_loads`` works from a ledger table.  It reads only loads from the newest applied date on,
compares them with a narrow table of lines already counted, and stores each load date's cells
separately; the newest date is applied again whole, so lines that arrive in a second load of one
day count too, and a rerun changes nothing.  ``run_triangle_stream`` works from a stream of
deliveries and keeps first-delivery state per line in the state store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossframe.functions import month_start
from lossframe.functions.core import dev_period, timestamp_at
from lossframe.operators.ledger import submitted_lines, with_signed_amounts
from lossframe.session import scratch_path
from lossframe.sources import Tables
from lossframe.streaming.tables import (commit_new_version, committed_batches, committed_meta,
                                        read_batches, read_committed, use_rocksdb_state, write_batch)

MONEY = "decimal(20,4)"
CELL = ["book", "row_date", "dev_period"]


def _cells_of(lines: DataFrame, cal_day: DataFrame, keys: list[str] = CELL) -> DataFrame:
    cal_t = F.broadcast(cal_day.select(F.col("date_id").alias("_t"), F.col("cal_date").alias("_td")))
    cal_l = F.broadcast(cal_day.select(F.col("date_id").alias("_l"), F.col("cal_date").alias("_ld")))
    lines = (with_signed_amounts(submitted_lines(lines), null_as_zero=True)
             .join(cal_t, F.col("transaction_date_id") == F.col("_t"), "left")
             .join(cal_l, F.col("loss_date_id") == F.col("_l")))
    row_date = month_start(F.col("_ld"))
    signed = F.col("payment") + F.col("recovery") + F.col("reserve") + F.col("recovery_reserve")
    return (lines.select("book", row_date.alias("row_date"), dev_period(row_date, F.col("_td")).alias("dev_period"),
                         signed.alias("v"), "load_date")
            .groupBy(*keys).agg(F.sum("v").cast(MONEY).alias("inc_mov"), F.count(F.lit(1)).alias("lines"),
                                F.max("load_date").alias("last_load")))


def merge_cells(current: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Upsert delta cells into the current triangle: matching cells add up, new ones insert."""
    if current is None:
        return delta
    a, b = current.alias("a"), delta.alias("b")
    joined = a.join(b, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in CELL], "full_outer")
    zero = F.lit(0)
    return joined.select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in CELL],
        (F.coalesce(F.col("a.inc_mov"), zero) + F.coalesce(F.col("b.inc_mov"), zero)).cast(MONEY).alias("inc_mov"),
        (F.coalesce(F.col("a.lines"), zero) + F.coalesce(F.col("b.lines"), zero)).alias("lines"),
        F.greatest(F.col("a.last_load"), F.col("b.last_load")).alias("last_load"))


def first_deliveries(claim_txn: DataFrame) -> DataFrame:
    """Every transaction line at its first delivery, with that delivery's load date.

    ``min_by`` aggregates partially on the map side, so a line delivered many times
    collapses before the shuffle.
    """
    rest = [c for c in claim_txn.columns if c != "txn_id"]
    first = (claim_txn.groupBy("txn_id").agg(F.min_by(F.struct(*rest), F.col("loaded_at")).alias("r"))
             .select("txn_id", "r.*"))
    return first.withColumn("load_date", F.to_date("loaded_at"))


def apply_loads(spark: SparkSession, claim_txn: DataFrame, cal_day: DataFrame, table_dir: str) -> DataFrame:
    """Apply the loads of ``claim_txn`` that are new since the last run and return the triangle.

    Each commit notes how many lines every load date had.  Where an earlier date has more now, lines
    of it arrived late, and all loads from that date on are applied again.

    A stop before the cells are committed leaves the old ones in force; the line ids of that run
    are then written again, and only ids of loads before the newest applied date are ever used.
    """
    cells_dir, ids_dir = f"{table_dir}/cells", f"{table_dir}/lines"
    applied = committed_meta(spark, cells_dir)
    through = applied.get("applied_through")
    by_date = claim_txn.where("loaded_at is not null").groupBy(F.to_date("loaded_at").cast("string").alias("day")).count()
    loads = {row["day"]: row["count"] for row in by_date.collect()}
    if through and "loads" in applied:
        through = min([through, *(day for day, lines in loads.items() if lines > applied["loads"].get(day, 0))])
    since = dt.date.fromisoformat(through) if through else None
    pending = claim_txn if since is None else claim_txn.where(F.col("loaded_at") >= timestamp_at(since))
    lines = first_deliveries(pending)
    if since is not None:
        counted = read_batches(spark, ids_dir, "txn_id bigint, load_date date").where(F.col("load_date") < F.lit(since))
        lines = lines.join(counted.select("txn_id"), "txn_id", "left_anti")
    lines = lines.persist()
    last = lines.agg(F.max("load_date")).first()[0]
    if last is not None:
        write_batch(spark, lines.select("txn_id", "load_date"), ids_dir, max(committed_batches(spark, ids_dir), default=-1) + 1)
        cells = _cells_of(lines, cal_day, [*CELL, "load_date"])
        if since is not None:
            cells = cells.unionByName(read_committed(spark, cells_dir).where(F.col("load_date") < F.lit(since)))
        commit_new_version(spark, cells, cells_dir, {"applied_through": last.isoformat(), "loads": loads})
    lines.unpersist()
    return read_triangle(spark, table_dir)


def read_triangle(spark: SparkSession, table_dir: str) -> DataFrame:
    """The triangle of all applied loads."""
    return (read_committed(spark, f"{table_dir}/cells").groupBy(*CELL)
            .agg(F.sum("inc_mov").cast(MONEY).alias("inc_mov"), F.sum("lines").alias("lines"), F.max("last_load").alias("last_load")))


def incremental_triangle_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the loss triangle in a fresh table under the session's checkpoint folder: first the
    loads up to the middle of the ledger's time, then, as a second run, the rest."""
    t = Tables(spark, data_dir)
    table_dir = scratch_path(spark, "loss-triangle")
    first, last = t.claim_txn.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if first is not None:
        apply_loads(spark, t.claim_txn.where(F.col("loaded_at") < timestamp_at(first + (last - first) / 2)), t.cal_day, table_dir)
    return apply_loads(spark, t.claim_txn, t.cal_day, table_dir)


def incremental_triangle_batch(claim_txn: DataFrame, cal_day: DataFrame) -> DataFrame:
    """The triangle all loads produce, computed in one pass."""
    return _cells_of(first_deliveries(claim_txn), cal_day)


def _line_state(stream: DataFrame) -> DataFrame:
    """Per txn_id: its first delivery, and whether the current micro-batch is the first to see it."""
    rest = [c for c in stream.columns if c not in ("txn_id", "loaded_at")]
    return stream.withColumn("batch_time", F.current_timestamp()).groupBy("txn_id").agg(
        F.min_by(F.struct(*rest, "loaded_at"), F.col("loaded_at")).alias("r"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"))


def run_triangle_stream(spark: SparkSession, stream: DataFrame, cal_day: DataFrame, checkpoint_dir: str,
                        table_dir: str, available_now: bool = True):
    """Keep the loss triangle current from a stream of ledger deliveries, in any order.

    A keyed streaming aggregation per txn_id (RocksDB state) remembers each line, so a run reads only
    new deliveries.  A micro-batch merges the cells of the lines it is the first to see into the
    stored triangle and commits a new version with its id; a replayed batch finds its id already
    committed and merges nothing twice.
    """
    use_rocksdb_state(spark)
    tri_dir = f"{table_dir}/triangle"

    def merge(batch: DataFrame, batch_id: int) -> None:
        if committed_meta(spark, tri_dir).get("batch_id", -1) >= batch_id:
            return
        lines = batch.where("is_new").select("txn_id", "r.*").withColumn("load_date", F.to_date("loaded_at"))
        merged = merge_cells(read_committed(spark, tri_dir), _cells_of(lines, cal_day))
        commit_new_version(spark, merged, tri_dir, {"batch_id": batch_id})

    writer = (_line_state(stream).writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint_dir))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query
