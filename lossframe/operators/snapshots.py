"""Type-2 history snapshots and the newest-batch filter for reloaded lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossframe.functions import as_of_month_start, is_live_version

CLAIM_SNAPSHOT_COLUMNS = [
    "claim_number", "book", "claim_state", "loss_cause_description", "sub_loss_cause_description",
    "line_of_business", "business_code", "policy_number", "policy_source_system", "source_system",
    "policy_effective_date", "reported_date", "scd_start", "scd_end",
]
EXPOSURE_SNAPSHOT_COLUMNS = [
    "exposure_hist_id", "claim_number", "exposure_order", "exposure_type", "loss_party_type",
    "exposure_state", "head_of_damage", "coverage_sub_type", "scd_start", "scd_end",
]


def live_claim_versions(claim_hist: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct claim versions live at the start of ``as_of``'s month.

    Identical delivered rows collapse to one; two different live versions of one claim both
    stay (the feeds then count that claim twice, which ``claim_version_conflicts`` reports).
    """
    m = as_of_month_start(as_of)
    live = is_live_version(F.col("scd_start"), F.col("scd_end"), F.col("retired_flag"),
                           F.col("claim_state"), m)
    return claim_hist.where(live).distinct()


def live_exposure_versions(exposure_hist: DataFrame, as_of: dt.date) -> DataFrame:
    """Exposure versions live at the start of ``as_of``'s month (state is exposure_state)."""
    m = as_of_month_start(as_of)
    live = is_live_version(F.col("scd_start"), F.col("scd_end"), F.col("retired_flag"),
                           F.col("exposure_state"), m)
    return exposure_hist.where(live)


def month_end_claim_snapshot(claim_hist: DataFrame, as_of: dt.date) -> DataFrame:
    return live_claim_versions(claim_hist, as_of).select(*CLAIM_SNAPSHOT_COLUMNS)


def month_end_exposure_snapshot(exposure_hist: DataFrame, as_of: dt.date) -> DataFrame:
    return live_exposure_versions(exposure_hist, as_of).select(*EXPOSURE_SNAPSHOT_COLUMNS)


def latest_flagged_batch(event_list: DataFrame) -> DataFrame:
    """Flagged events of the newest load batch.

    The newest ``processed_ts`` is taken over all rows before the flag test, so a newest
    batch without flagged rows yields nothing and older batches are never used.  The max
    is a one-row aggregate joined back on equality (no cross join).
    """
    newest = event_list.agg(F.max("processed_ts").alias("_newest_ts"))
    return (event_list.join(F.broadcast(newest), F.col("processed_ts") == F.col("_newest_ts"))
            .where(F.col("event_flag") == "Y").drop("_newest_ts"))


def claim_version_conflicts(claim_hist: DataFrame, as_of: dt.date) -> DataFrame:
    """Claims with two or more different live versions at the month start."""
    live = live_claim_versions(claim_hist, as_of)
    return (live.groupBy("claim_number")
            .agg(F.count(F.lit(1)).cast("int").alias("live_versions"),
                 F.sort_array(F.collect_set("claim_state")).alias("states"))
            .where(F.col("live_versions") >= 2))
