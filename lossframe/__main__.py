"""Command line: run one job over a warehouse folder and write its result.

    python -m lossframe list
    python -m lossframe run motor_reserving_feed --data /warehouse --out /out/motor --format csv
    python -m lossframe run policy_feed_v2 --data /warehouse --out /out/he --format csv --single-file

Formats: ``csv`` (feed layout: header, ISO dates), ``tsv`` (extract layout; ``--crlf`` for
CRLF line ends, ``--no-header`` for headerless files), ``parquet`` (a table) or ``show``
(print the first rows).  Existing output is never replaced.
"""

from __future__ import annotations

import argparse
import sys

from lossframe.plans import claim_series, conversion_model, ledger_reports, policy_feed, quotes
from lossframe.plans import reserving, scalars
from lossframe.session import build_session
from lossframe.sources import write_feed_csv, write_table, write_tsv
from lossframe.streaming import triangle_upsert

JOBS = {
    **{name: getattr(reserving, name) for name in (
        "motor_reserving_feed", "property_reserving_feed", "weather_claim_detail", "motor_peril_triangle",
        "motor_peril_lines", "claim_version_conflicts", "property_exposure_class", "latest_event_batch",
        "event_loss_match", "overlapping_event_report", "property_final_peril", "sub_brand_labels")},
    "month_end_claim_snapshot": reserving.month_end_claim_snapshot_job,
    "month_end_exposure_snapshot": reserving.month_end_exposure_snapshot_job,
    **{name: getattr(claim_series, name) for name in (
        "daily_claim_position", "cumulative_claim_position", "layer_split_movements", "claim_count_movements",
        "settled_count_movements", "excess_breach_flags", "layer_count_movements", "settled_amounts",
        "settled_layer_amounts", "large_loss_register", "claim_settlement_speed")},
    **{name: getattr(ledger_reports, name) for name in (
        "closed_period_lines", "padded_claim_match", "loss_triangle_basic", "cumulative_triangle",
        "development_factors", "chain_ladder_ultimates", "claim_position_as_of", "cost_type_pivot",
        "late_transaction_report", "ledger_dedup_first_load", "ledger_load_validation",
        "approx_claims_per_month", "approx_incurred_quantiles", "ledger_audit_sample",
        "top_claims_by_incurred", "paid_incurred_ratios")},
    "indexed_threshold": ledger_reports.indexed_threshold_table,
    **{name: getattr(policy_feed, name) for name in (
        "policy_feed_v1", "policy_feed_v2", "eligible_policy_transactions", "policy_transaction_codes",
        "brand_scheme_codes", "holder_contact_details", "joint_holder_slots", "joint_holder_indicator",
        "feed_control_header", "policy_state_as_of", "policy_key_list", "property_attribute_extract")},
    **{name: getattr(quotes, name) for name in (
        "accepted_quotes", "unconverted_quotes", "decline_reasons", "bound_channel_report",
        "apply_decline_rules", "rule_groups", "inception_banding", "policy_excess_check",
        "decode_employment_status", "quote_latest_extraction", "quote_conversion_by_channel",
        "decline_rule_frequency", "decline_rule_agreement")},
    "quote_conversion_model": conversion_model.quote_conversion_model,
    "incremental_triangle_upsert": triangle_upsert.incremental_triangle_upsert,
    **{name: getattr(scalars, name) for name in (
        "scalar_string", "scalar_date", "scalar_math", "scalar_null", "scalar_cast")},
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lossframe", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding the warehouse tables")
    run.add_argument("--out", help="output path (not needed for --format show)")
    run.add_argument("--format", default="parquet", choices=["csv", "tsv", "parquet", "show"])
    run.add_argument("--single-file", action="store_true", help="write one file (bounded results only)")
    run.add_argument("--crlf", action="store_true", help="CRLF line ends for tsv")
    run.add_argument("--no-header", action="store_true", help="omit the header row for csv/tsv")
    run.add_argument("--master", default=None, help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.data)
    if args.format == "show":
        df.show(20, truncate=False)
    elif not args.out:
        parser.error("--out is required unless --format show")
    elif args.format == "csv":
        write_feed_csv(df, args.out, header=not args.no_header, single_file=args.single_file)
    elif args.format == "tsv":
        write_tsv(df, args.out, header=not args.no_header, line_sep="\r\n" if args.crlf else "\n",
                  single_file=args.single_file)
    else:
        write_table(df, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
