"""Claim-ledger operators: signed lines, daily netting, running positions, layers,
claim-count movements and settled amounts.

A *series* is the unit a running position is kept for (a claim, or a claim and peril).
Lines are first netted to one row per series and day with a partial-then-final
aggregate, so even a claim holding a large share of all ledger lines reaches the window
stage as at most one row per calendar day.  All windows share one partitioning and one
sort order, so Spark evaluates them over a single exchange and sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossframe.functions import (closed_period_cutoff, indexed_threshold, on_or_before_key,
                                 pad_claim_key, signed_amount_columns)

MONEY = "decimal(20,4)"
CENTS = "decimal(20,2)"


def _zero() -> Column:
    return F.lit(0).cast(MONEY)

SIGNED = ("payment", "reserve", "recovery", "recovery_reserve")


def submitted_lines(claim_txn: DataFrame) -> DataFrame:
    """Live, submitted ledger lines outside legal protection (a null line of business stays)."""
    return claim_txn.where(
        (F.col("status_id") == 1) & (F.col("status_code") == "submitted")
        & (F.coalesce(F.col("line_of_business"), F.lit("")) != "Legal Protection"))


def with_signed_amounts(lines: DataFrame, fold_case: Column | bool = False,
                        null_as_zero: bool = False) -> DataFrame:
    """Add signed payment, reserve, recovery and recovery_reserve columns.

    ``fold_case`` may be a boolean Column (for example ``book == 'property'``) so that one
    pass serves books that match recovery categories differently.
    """
    exact = signed_amount_columns(F.col("cost_type"), F.col("amount"),
                                  F.col("line_category_code"), False, null_as_zero)
    if isinstance(fold_case, bool):
        cols = exact if not fold_case else signed_amount_columns(
            F.col("cost_type"), F.col("amount"), F.col("line_category_code"), True, null_as_zero)
    else:
        folded = signed_amount_columns(F.col("cost_type"), F.col("amount"),
                                       F.col("line_category_code"), True, null_as_zero)
        cols = {k: F.when(fold_case, folded[k]).otherwise(exact[k]) for k in SIGNED}
    return lines.withColumns(cols)


def closed_period_lines(claim_txn: DataFrame, cal_day: DataFrame, as_of: dt.date) -> DataFrame:
    """Ledger lines of the closed period with signed amounts and net pay, est and inc.

    Motor matches recovery categories exactly; property ignores their case.
    """
    cutoff = closed_period_cutoff(as_of)
    cal = F.broadcast(cal_day.select(F.col("date_id").alias("_tdid"),
                                     F.col("cal_date").alias("transaction_date")))
    lines = (submitted_lines(claim_txn).where(on_or_before_key("transaction_date_id", cutoff))
             .join(cal, F.col("transaction_date_id") == F.col("_tdid"))
             .where(F.col("transaction_date") <= F.lit(cutoff)))
    lines = with_signed_amounts(lines, fold_case=F.col("book") == "property")
    return lines.select(
        "txn_id", "claim_number", "book", "transaction_date", *SIGNED,
        (F.col("payment") + F.col("recovery")).cast(MONEY).alias("pay"),
        (F.col("reserve") + F.col("recovery_reserve")).cast(MONEY).alias("est"),
        (F.col("payment") + F.col("recovery") + F.col("reserve")
         + F.col("recovery_reserve")).cast(MONEY).alias("inc"))


# ---------------------------------------------------------------------------------------
# Claim series of the motor ledger: (claim_key, loss_date_id), one row per transaction day.
# ---------------------------------------------------------------------------------------

SERIES = ["claim_key", "loss_date_id"]
DAY = "transaction_date_id"


def motor_series_lines(claim_txn: DataFrame) -> DataFrame:
    """Every motor ledger line (repeats kept) with its padded claim key and signed parts.

    Null amounts count as zero; recovery categories match exactly.
    """
    lines = claim_txn.where(F.col("book") == "motor").withColumn(
        "claim_key", pad_claim_key("claim_number"))
    return with_signed_amounts(lines, fold_case=False, null_as_zero=True)


def daily_rollup(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Net signed lines to one row per ``keys`` (series and day).

    Besides the four sums and the net movements it keeps the day's smallest reserve and
    recovery-reserve line (other lines count as zero) and whether any line moved a reserve,
    which the nil-settlement test needs.
    """
    p, c, r, v = (F.col(x) for x in ("payment", "recovery", "reserve", "recovery_reserve"))
    return lines.groupBy(*keys).agg(
        F.sum(p).cast(MONEY).alias("gross_payment"),
        F.sum(c).cast(MONEY).alias("recovery"),
        F.sum(r).cast(MONEY).alias("gross_reserve"),
        F.sum(v).cast(MONEY).alias("recovery_reserve"),
        F.sum(p + c).cast(MONEY).alias("pay_mov"),
        F.sum(r + v).cast(MONEY).alias("est_mov"),
        F.sum(p + c + r + v).cast(MONEY).alias("inc_mov"),
        F.min(r).cast(MONEY).alias("min_reserve"),
        F.min(v).cast(MONEY).alias("min_recovery_reserve"),
        F.max(F.when((r != 0) | (v != 0), 1).otherwise(0)).alias("reserve_line_flag"),
    )


def running_positions(daily: DataFrame, partition: list[str], order: list[str],
                      rank_order: list[str] | None = None) -> DataFrame:
    """Running sums of the four signed parts through each row of a series.

    ``order`` fixes a total order inside the series (ties broken by the extra keys);
    ``rank_order`` is what ``day_rank`` ranks on (ties share a rank).
    """
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    wr = Window.partitionBy(*partition).orderBy(*(rank_order or order))
    return daily.withColumns({
        "cum_payment": F.coalesce(F.sum("gross_payment").over(w), _zero()).cast(MONEY),
        "cum_recovery": F.coalesce(F.sum("recovery").over(w), _zero()).cast(MONEY),
        "cum_reserve": F.coalesce(F.sum("gross_reserve").over(w), _zero()).cast(MONEY),
        "cum_recovery_reserve": F.coalesce(F.sum("recovery_reserve").over(w), _zero()).cast(MONEY),
        "day_rank": F.rank().over(wr).cast("int"),
    })


def motor_daily_positions(claim_txn: DataFrame) -> DataFrame:
    """Day rows of every motor claim series with running sums (unrounded)."""
    daily = daily_rollup(motor_series_lines(claim_txn), SERIES + [DAY])
    return running_positions(daily, SERIES, [DAY])


def with_rounded_state(pos: DataFrame) -> DataFrame:
    """Cent-rounded running parts and the derived activity and net measures.

    ``x_gross`` is the gross activity |P|+|C|+|R|+|V|; ``closed`` means no reserve and no
    recovery reserve remain.
    """
    rp, rc, rr, rv = (F.round(F.col(c), 2) for c in
                      ("cum_payment", "cum_recovery", "cum_reserve", "cum_recovery_reserve"))
    out = pos.withColumns({"r_pay_part": rp, "r_rec_part": rc, "r_res_part": rr,
                           "r_rres_part": rv})
    p, c, r, v = (F.col(x) for x in ("r_pay_part", "r_rec_part", "r_res_part", "r_rres_part"))
    return out.withColumns({
        "x_gross": F.abs(p) + F.abs(c) + F.abs(r) + F.abs(v),
        "closed": (r == 0) & (v == 0),
        "r_pay": p + c,
        "r_est": r + v,
        "r_inc": p + c + r + v,
    })


def count_movements(x_nonzero: Column, closed: Column, w: Window, first_day_reserve: Column) -> dict:
    """INCN, SACN and SANN movements for a basis (x != 0) and a closed test.

    incn: +1 when the basis becomes non-zero, -1 when it returns to zero.
    sacn: +1 on settling at a cost (non-zero and closed), -1 on leaving that state.
    sann: +1 on closing at nil (or a first day that opened and closed a reserve at nil),
          -1 when a nil-closed series revives.
    """
    ind_x = F.when(x_nonzero, 1).otherwise(0)
    prev_x = F.lag(ind_x).over(w)
    settled = F.when(x_nonzero & closed, 1).otherwise(0)
    prev_closed = F.lag(F.when(closed, 1).otherwise(0)).over(w)
    incn = ind_x - F.coalesce(prev_x, F.lit(0))
    sacn = settled - F.coalesce(F.lag(settled).over(w), F.lit(0))
    sann = (F.when(prev_x.isNull() & ~x_nonzero & closed & first_day_reserve, 1)
            .when(prev_x.isNotNull() & ~x_nonzero & (prev_x == 1) & closed, 1)
            .when(prev_x.isNotNull() & x_nonzero & (prev_x == 0) & (prev_closed == 1), -1)
            .otherwise(0))
    return {"incn": incn.cast("int"), "sacn": sacn.cast("int"), "sann": sann.cast("int")}


def with_loss_threshold(df: DataFrame, cal_day: DataFrame, loss_key: str = "loss_date_id") -> DataFrame:
    """Attach the indexed large-loss threshold of the loss year (null without a calendar match).

    The calendar is a fixed-size lookup, so it is broadcast.
    """
    thr = F.broadcast(cal_day.select(F.col("date_id").alias("_ldid"),
                                     indexed_threshold(F.col("cal_year")).alias("threshold")))
    return df.join(thr, F.col(loss_key) == F.col("_ldid"), "left").drop("_ldid")


def cap_layer(x: Column, t: Column) -> Column:
    """Capped layer: the threshold when x exceeds it, else x (also when there is no threshold)."""
    return F.when(x > t, t).otherwise(x)


def excess_layer(x: Column, t: Column) -> Column:
    """Excess layer: x above the threshold, else 0 (also when there is no threshold)."""
    return F.when(x > t, x - t).otherwise(F.lit(0))


def series_window(partition: list[str] = SERIES, order: list[str] = (DAY,)) -> Window:
    return Window.partitionBy(*partition).orderBy(*order)


def counts_sql(x: str, px: str, closed: str, pclosed: str, first_day_reserve: str) -> dict[str, str]:
    """INCN, SACN and SANN as SQL expressions over a basis ``x`` and its previous-row value
    ``px`` (null on a series' first row), closed tests and the first-day reserve test.

    Same rules as :func:`count_movements`; used where many measures are projected at once
    and every lag is already a column.
    """
    first = f"({px}) IS NULL"
    nz, pnz = f"(({x}) <> 0)", f"(({px}) <> 0)"
    return {
        "incn": f"CAST((CASE WHEN {nz} THEN 1 ELSE 0 END) - (CASE WHEN {first} THEN 0 WHEN {pnz} THEN 1 ELSE 0 END) AS INT)",
        "sacn": (f"CAST((CASE WHEN {nz} AND ({closed}) THEN 1 ELSE 0 END) - "
                 f"(CASE WHEN {first} THEN 0 WHEN {pnz} AND ({pclosed}) THEN 1 ELSE 0 END) AS INT)"),
        "sann": (f"CAST(CASE WHEN {first} AND NOT {nz} AND ({closed}) AND ({first_day_reserve}) THEN 1 "
                 f"WHEN NOT {first} AND NOT {nz} AND {pnz} AND ({closed}) THEN 1 "
                 f"WHEN NOT {first} AND {nz} AND NOT {pnz} AND ({pclosed}) THEN -1 ELSE 0 END AS INT)"),
    }


def settled_layers(incurred: Column, threshold: Column) -> tuple[Column, Column]:
    """The capped and the excess part of a settled claim's incurred.  The excess is what lies above
    the threshold and the capped part is the rest; without a threshold neither is booked."""
    excess = F.greatest(incurred - threshold, F.lit(0))
    return tuple(F.when(threshold.isNotNull(), F.coalesce(part, F.lit(0))).otherwise(0) for part in (incurred - excess, excess))
