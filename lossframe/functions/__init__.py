"""Column-level building blocks.  Every function returns a native Spark ``Column``."""

from lossframe.functions.core import (
    LISTED_RECOVERY_CATEGORIES, RUN_AS_OF, as_of_month_start, cap_text, closed_period_cutoff,
    concat_strict, date_key, date_key_to_date, dev_period, indexed_threshold, is_live_version,
    month_start, on_or_before_key, pad_claim_key, signed_amount_columns, to_ddmmyyyy,
)

__all__ = [
    "LISTED_RECOVERY_CATEGORIES", "RUN_AS_OF", "as_of_month_start", "cap_text",
    "closed_period_cutoff", "concat_strict", "date_key", "date_key_to_date", "dev_period",
    "indexed_threshold", "is_live_version", "month_start", "on_or_before_key", "pad_claim_key",
    "signed_amount_columns", "to_ddmmyyyy",
]
