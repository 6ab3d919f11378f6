"""Live claim positions from a stream of ledger deliveries.

Each transaction line counts once, in its first delivery (smallest ``loaded_at``), however
late a re-delivery arrives.  Every micro-batch keeps the first delivery of each ``txn_id`` it
holds, drops the ids that earlier batches have counted, and writes the rest to
``lines/batch_id=<id>``, which later batches compare only by id.  One join on a narrow column
takes far less time and disk than keyed state that holds every line ever seen, but each
micro-batch reads all counted ids, so few large batches suit it better than many small ones.

The per-claim movement of the new lines is then committed as ``deltas/batch_id=<id>``.  A replayed
batch whose movement is committed does nothing; otherwise it finds the same lines again, since it
is compared with earlier batches only.  The published positions table is an append-only,
mergeable delta log with periodic snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossframe.functions import pad_claim_key, signed_amount_columns
from lossframe.streaming.tables import (commit_new_version, committed_batches, committed_meta,
                                        read_batches, read_committed, write_batch)

MONEY = "decimal(20,4)"
LINE_FIELDS = ["claim_number", "cost_type", "line_category_code", "amount"]
# A missing txn_id is one id like any other; a plain join would never match it.
LINE_ID = ["id", "no_id"]
LINE_SCHEMA = ("id bigint, no_id boolean, claim_key string, paid decimal(20,4), outstanding decimal(20,4), "
               "first_loaded timestamp_ntz")


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Per txn_id: the claim, the signed amounts and the time of its earliest delivery."""
    first = (lines.groupBy(F.coalesce("txn_id", F.lit(0)).alias("id"), F.isnull("txn_id").alias("no_id"))
             .agg(F.min_by(F.struct(*LINE_FIELDS), F.col("loaded_at")).alias("line"),
                  F.min("loaded_at").alias("first_loaded")))
    parts = signed_amount_columns(F.col("line.cost_type"), F.col("line.amount"),
                                  F.col("line.line_category_code"), null_as_zero=True)
    return first.select(*LINE_ID, pad_claim_key(F.col("line.claim_number")).alias("claim_key"),
                        (parts["payment"] + parts["recovery"]).alias("paid"),
                        (parts["reserve"] + parts["recovery_reserve"]).alias("outstanding"), "first_loaded")


def _movement(lines: DataFrame) -> DataFrame:
    """What counted lines add to the position of each claim."""
    return (lines.groupBy("claim_key")
            .agg(F.sum("paid").cast(MONEY).alias("paid"), F.sum("outstanding").cast(MONEY).alias("outstanding"),
                 F.count(F.lit(1)).alias("lines"), F.max("first_loaded").alias("last_loaded")))


def _counted_ids(spark: SparkSession, out_dir: str, through: int) -> DataFrame:
    """The ids of all lines counted up to the batch ``through``: the folded ones and those of newer batches."""
    folded = read_committed(spark, f"{out_dir}/counted")
    covered = committed_meta(spark, f"{out_dir}/counted").get("through_batch", -1)
    ids = read_batches(spark, f"{out_dir}/lines", LINE_SCHEMA, since=covered, until=through).select(*LINE_ID)
    return ids if folded is None else folded.unionByName(ids)


def _book_batch(spark: SparkSession, out_dir: str):
    lines_dir, deltas_dir = f"{out_dir}/lines", f"{out_dir}/deltas"

    def book(batch: DataFrame, batch_id: int) -> None:
        if batch_id in committed_batches(spark, deltas_dir, since=batch_id - 1):
            return
        if batch_id and batch_id - 1 not in committed_batches(spark, lines_dir, since=batch_id - 2):
            raise RuntimeError(f"{lines_dir} lacks the lines of earlier batches; start with a new checkpoint and output folder")
        lines = first_deliveries(batch)
        if batch_id:
            lines = lines.join(_counted_ids(spark, out_dir, batch_id - 1), LINE_ID, "left_anti")
        write_batch(spark, lines, lines_dir, batch_id)
        new = read_batches(spark, lines_dir, LINE_SCHEMA, since=batch_id - 1, until=batch_id)
        write_batch(spark, _movement(new), deltas_dir, batch_id)

    return book


def run_claim_positions(spark: SparkSession, stream: DataFrame, checkpoint_dir: str, out_dir: str,
                        available_now: bool = True):
    """Start (and, with ``available_now``, finish) the positions stream over ``stream``."""
    writer = (stream.select("txn_id", *LINE_FIELDS, "loaded_at").writeStream
              .foreachBatch(_book_batch(spark, out_dir))
              .option("checkpointLocation", checkpoint_dir))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def _merge(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("claim_key")
            .agg(F.sum("paid").cast(MONEY).alias("paid"), F.sum("outstanding").cast(MONEY).alias("outstanding"),
                 F.sum("lines").alias("lines"), F.max("last_loaded").alias("last_loaded")))


DELTA_SCHEMA = "claim_key string, paid decimal(20,4), outstanding decimal(20,4), lines bigint, last_loaded timestamp"
DELTA_COLS = ["claim_key", "paid", "outstanding", "lines", "last_loaded"]


def _parts_after_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The compacted snapshot (if any) plus the deltas of batches it does not cover."""
    snap_dir = f"{out_dir}/snapshot"
    covered = committed_meta(spark, snap_dir).get("through_batch", -1)
    parts = read_batches(spark, f"{out_dir}/deltas", DELTA_SCHEMA, since=covered).select(*DELTA_COLS)
    snapshot = read_committed(spark, snap_dir)
    return parts if snapshot is None else snapshot.select(*DELTA_COLS).unionByName(parts)


def compact_positions(spark: SparkSession, out_dir: str) -> int:
    """Fold every committed delta into a new snapshot version and return the last batch id
    it covers.  Readers then merge the snapshot with newer deltas only; a stop before the
    commit leaves the previous snapshot in force.  The ids of counted lines are folded likewise."""
    snap_dir = f"{out_dir}/snapshot"
    through = max(committed_batches(spark, f"{out_dir}/deltas"), default=-1)
    covered = committed_meta(spark, snap_dir).get("through_batch", -1)
    new = read_batches(spark, f"{out_dir}/deltas", DELTA_SCHEMA, since=covered, until=through).select(*DELTA_COLS)
    snapshot = read_committed(spark, snap_dir)
    base = new if snapshot is None else snapshot.select(*DELTA_COLS).unionByName(new)
    commit_new_version(spark, _merge(base), snap_dir, {"through_batch": int(through)})
    commit_new_version(spark, _counted_ids(spark, out_dir, through), f"{out_dir}/counted", {"through_batch": int(through)})
    return int(through)


def read_positions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published positions: the compacted snapshot merged with newer deltas per claim."""
    deltas = _parts_after_snapshot(spark, out_dir)
    return (deltas.groupBy("claim_key")
            .agg(F.sum("paid").cast(MONEY).alias("paid"), F.sum("outstanding").cast(MONEY).alias("outstanding"),
                 F.sum("lines").alias("lines"), F.max("last_loaded").alias("last_loaded"))
            .select("claim_key", "paid", "outstanding",
                    (F.col("paid") + F.col("outstanding")).cast(MONEY).alias("incurred"),
                    "lines", "last_loaded"))


def claim_positions_batch(claim_txn: DataFrame) -> DataFrame:
    """The same positions computed in one batch pass (the stream's end state)."""
    return (_movement(first_deliveries(claim_txn))
            .select("claim_key", "paid", "outstanding",
                    (F.col("paid") + F.col("outstanding")).cast(MONEY).alias("incurred"),
                    "lines", "last_loaded"))
