"""Scalar expressions shared by the reserving, policy-feed and quote jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default run date of the monthly jobs; the month start is the restatement point and the
# day before it is the closed-period cutoff.
RUN_AS_OF = dt.date(2026, 7, 15)

# Recovery line categories that are booked as received money (kept positive); every other
# recovery category is a refund of cost and is negated.
LISTED_RECOVERY_CATEGORIES = ("salvage_Ins", "subrog_Ins", "excesscoll_Ins", "othercoll_Ins")

MONEY = "decimal(20,4)"


def as_of_month_start(as_of: dt.date) -> dt.date:
    return as_of.replace(day=1)


def closed_period_cutoff(as_of: dt.date) -> dt.date:
    """Last day of the month before ``as_of``."""
    return as_of_month_start(as_of) - dt.timedelta(days=1)


def date_key(d: dt.date) -> int:
    """The ``yyyyMMdd`` integer key of a date."""
    return int(d.strftime("%Y%m%d"))


def on_or_before_key(key_col: str, d: dt.date) -> Column:
    """``key <= yyyyMMdd(d)`` on a date-key column.  Keys order like their dates, so this
    predicate reaches the Parquet scan (row-group statistics, date partitions) while the
    calendar join still decides which keys are valid dates."""
    return F.col(key_col) <= F.lit(date_key(d))


def pad_claim_key(col: Column | str, width: int = 9) -> Column:
    """Left-pad a digit-string key with zeros to ``width``; longer keys are kept whole.

    ``lpad`` would truncate an over-long key, so the padding is built by repetition
    (``repeat`` with a negative count yields the empty string).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.repeat(F.lit("0"), F.lit(width) - F.length(c)), c)


def signed_amount_columns(cost_type: Column, amount: Column, category: Column,
                          fold_case: bool = False, null_as_zero: bool = False) -> dict[str, Column]:
    """Split one ledger amount into signed payment, reserve, recovery and recovery reserve.

    Payments and reserves keep their sign, recovery reserves are negated, and recoveries are
    negated unless their category is one of the listed received-money categories (matched
    exactly, or ignoring case when ``fold_case``).  Any other cost type gives zeros.  A null
    amount stays null in its own field unless ``null_as_zero``.
    """
    amt = F.coalesce(amount, F.lit(0).cast(MONEY)) if null_as_zero else amount
    zero = F.lit(0).cast(MONEY)
    if fold_case:
        listed = F.upper(category).isin([c.upper() for c in LISTED_RECOVERY_CATEGORIES])
    else:
        listed = category.isin(list(LISTED_RECOVERY_CATEGORIES))
    listed = F.coalesce(listed, F.lit(False))
    return {
        "payment": F.when(cost_type == "Payment", amt).otherwise(zero).cast(MONEY),
        "reserve": F.when(cost_type == "Reserve", amt).otherwise(zero).cast(MONEY),
        "recovery": F.when((cost_type == "Recovery") & listed, amt)
                     .when(cost_type == "Recovery", -amt).otherwise(zero).cast(MONEY),
        "recovery_reserve": F.when(cost_type == "RecoveryReserve", -amt).otherwise(zero).cast(MONEY),
    }


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def dev_period(loss_month: Column, txn_date: Column) -> Column:
    """One-based months from the loss month to the transaction month (0 or less if earlier)."""
    return (F.months_between(month_start(txn_date), loss_month).cast("int") + F.lit(1))


def indexed_threshold(year: Column, base: int = 50000, rate: str = "1.07",
                      base_year: int = 1999) -> Column:
    """Large-loss threshold ``round(base * rate^(year - base_year), 4)`` as ``decimal(20,4)``.

    The power is evaluated in double precision and then rounded to four places.  For a
    rate with two decimals the exact value has ``2n`` decimals and never sits on a rounding
    tie; the test suite checks the result against exact decimal arithmetic for 1900-2100.
    """
    raw = F.pow(F.lit(float(rate)), (year - F.lit(base_year)).cast("double")) * F.lit(float(base))
    return F.round(raw.cast("decimal(38,10)"), 4).cast(MONEY)


def timestamp_at(at: dt.date | dt.datetime) -> Column:
    """A timestamp literal in the session's time zone, whatever zone the machine is in; a date
    means its midnight."""
    return F.lit(f"{at:%Y-%m-%d %H:%M:%S.%f}").cast("timestamp")


def is_live_version(scd_start: Column, scd_end: Column, retired: Column, state: Column,
                    at: dt.date | dt.datetime) -> Column:
    """Type-2 version test at ``at``: not retired, state neither null nor Draft, and
    ``scd_start < at <= scd_end`` (a null end fails)."""
    ts = timestamp_at(at)
    return ((retired == 0) & state.isNotNull() & (state != "Draft")
            & (scd_start < ts) & (scd_end >= ts))


def date_key_to_date(key: Column) -> Column:
    """``yyyyMMdd`` integer key to a date; null when the key is not a valid date."""
    eight_digits = key.between(10000101, 99991231)
    return F.when(eight_digits, F.try_to_date(key.cast("string"), "yyyyMMdd"))


def concat_strict(*parts: Column) -> Column:
    """Concatenation that is null when any part is null (the SQL ``||`` operator)."""
    return F.concat(*parts)


def cap_text(col: Column, n: int) -> Column:
    """A ``varchar(n)`` cast: the first ``n`` characters of the text, null stays null."""
    return F.substring(col.cast("string"), 1, n)


def to_ddmmyyyy(d: Column) -> Column:
    return F.date_format(d, "ddMMyyyy")
