"""Home-emergency policy feed: eligible policy transactions in a fixed 51- or 53-column
text layout with a control-total header record, plus its building blocks.

Scale notes: the transaction fact and the holder and property dimensions grow with the data
and are joined by key; the calendar (six roles) and brand lookups are fixed-size and
broadcast.  Joint-holder rows are reduced to distinct values per policy before they are
joined back, since the feed is a distinct record set; the control header is a single
partial-then-final aggregate, never a whole-table window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossframe.functions import cap_text
from lossframe.operators.rules import ANY, first_match, map_or_keep
from lossframe.sources import Tables, write_key_list, write_ordered_csv, write_tsv

DEFAULT_SYSTEM = "HPS2"
DEFAULT_RUN_TS = dt.datetime(2027, 1, 10, 6, 30, 0)

# Feed brand code of each warehouse brand name; unlisted brands pass through.
DEFAULT_BRAND_CODES = {"Northgate": "NG", "Harbour Mutual": "NG", "Kestrel Direct": "NG",
                       "Tidewell": "TW", "Larkspur": "LK"}
# Ordered (brand, product or ANY, scheme, cover level) rules; the first match wins.
DEFAULT_SCHEME_RULES = [
    ("Northgate", "Standard", "101", "2312"),
    ("Northgate", "Enhanced", "102", "2288"),
    ("Harbour Mutual", ANY, "201", "2312"),
    ("Tidewell", "Renters", "301", "2312"),
    ("Tidewell", ANY, "302", "2288"),
    ("Larkspur", ANY, "401", "2312"),
]

DATE_ROLES = {"created": "created_date_id", "accepted": "accepted_date_id",
              "contract_start": "contract_start_date_id", "contract_end": "contract_end_date_id",
              "effective_from": "effective_from_id", "effective_to": "effective_to_id"}


def _emergency(insured_risk: DataFrame, system: str) -> DataFrame:
    return insured_risk.where((F.col("emergency_cover_flag") == 1) & (F.col("source_system") == system))


def eligible_core(t: Tables, system: str = DEFAULT_SYSTEM) -> DataFrame:
    """Emergency-cover transactions of one source system with a known brand and all six
    calendar roles known (inner joins to broadcast lookups), with the role dates."""
    df = _emergency(t.insured_risk, system).join(
        F.broadcast(t.brand.select(F.col("brand_id").alias("_bid"), "brand_code")),
        F.col("brand_id") == F.col("_bid")).drop("_bid")
    for role, key in DATE_ROLES.items():
        cal = F.broadcast(t.cal_day.select(F.col("date_id").alias(f"_{role}_id"),
                                           F.col("cal_date").alias(role)))
        df = df.join(cal, F.col(key) == F.col(f"_{role}_id")).drop(f"_{role}_id")
    return df


def with_primary_and_property(df: DataFrame, t: Tables) -> DataFrame:
    holder = t.policy_holder.where(F.col("holder_type") == "Primary Holder").select(
        F.col("holder_id").alias("_hid"), "title", "first_name", "last_name", "date_of_birth",
        "home_phone", "work_phone", "mobile_phone", "email", "vulnerable_ind")
    prop = t.risk_property.select(
        F.col("property_id").alias("_pid"), "postcode", F.col("address_line1").alias("risk_address_line1"),
        F.col("address_line2").alias("risk_address_line2"), F.col("address_line3").alias("risk_address_line3"))
    return (df.join(holder, F.col("holder_id") == F.col("_hid"), "left")
            .join(prop, F.col("property_id") == F.col("_pid"), "left").drop("_pid"))


def eligible_policy_transactions(spark: SparkSession, data_dir: str,
                                 system: str = DEFAULT_SYSTEM) -> DataFrame:
    """Eligible transactions joined to brand, calendar roles, primary holder and property."""
    t = Tables(spark, data_dir)
    df = with_primary_and_property(eligible_core(t, system), t)
    # Holder columns, the id included, come from the matched primary-holder row.
    return df.select("policy_number", "policy_sequence", "brand_code", "coverage_product",
                     "transaction_type", "cancel_reason_id", F.col("_hid").alias("holder_id"),
                     "first_name", "last_name", "postcode", "contract_start", "contract_end",
                     "effective_from", "created_time")


# --- codes --------------------------------------------------------------------------------

TYPE_CODES = [("New Business", "N", "NEW"), ("Policy Change", "A", "AMD"), ("Amendment", "A", "AMD"),
              ("Renewal", "R", "REN"), ("Cancellation", "C", "CAN"), ("Reinstatement", "I", "RIN")]


def transaction_code_columns(ttype: Column, cancel_reason: Column, product: Column) -> dict[str, Column]:
    code, desc = None, None
    for name, c, d in TYPE_CODES:
        code = F.when(ttype == name, c) if code is None else code.when(ttype == name, c)
        desc = F.when(ttype == name, d) if desc is None else desc.when(ttype == name, d)
    flag = lambda *names: F.when(ttype.isin(*names), 1).otherwise(0)
    return {
        "trans_type": code.otherwise(ttype),
        "trans_desc": desc.otherwise(ttype),
        "policy_status": F.when(cancel_reason == 0, "C").otherwise("Z"),
        "renters_flag": F.when(product == "Renters", "Y").otherwise("N"),
        "nbs_flag": flag("New Business"), "mta_flag": flag("Policy Change", "Amendment"),
        "ren_flag": flag("Renewal"), "can_flag": flag("Cancellation"),
        "rin_flag": flag("Reinstatement"),
    }


def policy_transaction_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, description, status, renters and transaction-type flag codes per transaction."""
    ir = Tables(spark, data_dir).insured_risk
    cols = transaction_code_columns(F.col("transaction_type"), F.col("cancel_reason_id"),
                                    F.col("coverage_product"))
    return ir.select("policy_number", "policy_sequence", *[v.alias(k) for k, v in cols.items()])


def brand_scheme_columns(brand: Column, product: Column, brand_codes=None, rules=None,
                         trim: bool = False) -> dict[str, Column]:
    """Feed brand, scheme and cover level.  Matching is exact by default (a trailing space
    makes a different brand); ``trim`` ignores surrounding spaces on both sides."""
    codes = DEFAULT_BRAND_CODES if brand_codes is None else brand_codes
    rules = DEFAULT_SCHEME_RULES if rules is None else rules
    if trim:
        codes = {k.strip(): v for k, v in codes.items()}
        rules = [(r[0].strip(), *r[1:]) for r in rules]
        brand = F.trim(brand)
    unknown = lambda label: F.concat(F.lit(f"Unknown {label}:  for "), brand, F.lit(" "), product)
    return {
        "brand": map_or_keep(codes, brand),
        "scheme": first_match(rules, brand, product, 0, unknown("Scheme")),
        "cover_level": first_match(rules, brand, product, 1, unknown("Coverlevel")),
    }


def brand_scheme_codes(spark: SparkSession, data_dir: str, brand_codes: dict | None = None,
                       rules: Sequence[tuple] | None = None, trim: bool = False) -> DataFrame:
    """Feed brand, scheme and cover-level codes of each transaction with a known brand."""
    t = Tables(spark, data_dir)
    df = t.insured_risk.join(F.broadcast(t.brand.select(F.col("brand_id").alias("_b"), "brand_code")),
                             F.col("brand_id") == F.col("_b"))
    cols = brand_scheme_columns(F.col("brand_code"), F.col("coverage_product"), brand_codes, rules, trim)
    return df.select("policy_number", "policy_sequence", *[v.alias(k) for k, v in cols.items()])


# --- holders ------------------------------------------------------------------------------

def contact_columns() -> dict[str, Column]:
    full = F.concat(F.col("title"), F.lit(" "), F.col("first_name"), F.lit(" "), F.col("last_name"))
    return {
        "contact_detail": cap_text(full, 50),
        "dob": F.date_format("date_of_birth", "ddMMyyyy"),
        "home_phone": F.coalesce(F.col("home_phone"), F.lit(" ")),
        "work_phone": F.coalesce(F.col("work_phone"), F.lit(" ")),
        "mobile_phone": F.coalesce(F.col("mobile_phone"), F.lit(" ")),
        "email": cap_text(F.col("email"), 50),
    }


def holder_contact_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed contact fields of each policy holder."""
    ph = Tables(spark, data_dir).policy_holder
    return ph.select("holder_id", "policy_number", *[v.alias(k) for k, v in contact_columns().items()])


def joint_slots_of(policy_holder: DataFrame, max_slot: int = 2) -> DataFrame:
    """Joint holders ranked by sequence within their policy (ties share a rank, nulls
    last); the rank filter lets Spark limit each policy's rows before sorting."""
    w = Window.partitionBy("policy_number").orderBy(F.col("joint_sequence").asc_nulls_last())
    return (policy_holder.where(F.col("holder_type") == "Joint Policy Holder")
            .withColumn("slot", F.rank().over(w)).where(F.col("slot") <= max_slot)
            .select("policy_number", F.col("slot").cast("int"), "holder_id", "first_name", "last_name"))


def joint_holder_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and second joint holders of each policy (customer 2 and 3 of the feed)."""
    return joint_slots_of(Tables(spark, data_dir).policy_holder)


def joint_indicator_column() -> Column:
    return F.when((F.col("holder_type") == "Joint Policy Holder") & F.col("joint_sequence").isNotNull()
                  & (F.col("joint_sequence") != 0), "1").otherwise("0")


def joint_holder_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint-account indicator of every policy-holder row."""
    ph = Tables(spark, data_dir).policy_holder
    return ph.select("holder_id", "policy_number", joint_indicator_column().alias("indicator"))


# --- header -------------------------------------------------------------------------------

def control_header_of(eligible: DataFrame, run_ts: dt.datetime, time_pattern: str = "HHmmss") -> DataFrame:
    """The one-row control record, or no row when nothing is eligible.  ``time_pattern`` is
    a Spark datetime pattern for the run time (24-hour ``HHmmss`` by default)."""
    ttype = F.col("transaction_type")
    counts = eligible.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(ttype == "New Business", 1)).alias("nb"),
        F.count(F.when(ttype.isin("Policy Change", "Amendment"), 1)).alias("mta"),
        F.count(F.when(ttype == "Renewal", 1)).alias("ren"),
        F.count(F.when(ttype == "Cancellation", 1)).alias("can"),
        F.count("policy_number").alias("total"))
    stamp = F.concat(F.lit(f"PL{run_ts:%y%m%d%H%M}| {run_ts:%d%m%Y}| "),
                     F.date_format(F.to_timestamp(F.lit(f"{run_ts:%Y-%m-%d %H:%M:%S}")), time_pattern),
                     F.lit("| "))
    header = F.concat(stamp, F.col("nb").cast("string"), F.lit("| "), F.col("mta").cast("string"),
                      F.lit("| "), F.col("ren").cast("string"), F.lit("| "), F.col("can").cast("string"),
                      F.lit("| "), F.col("total").cast("string"))
    return counts.where(F.col("n") > 0).select(header.alias("header"))


def feed_control_header(spark: SparkSession, data_dir: str, system: str = DEFAULT_SYSTEM,
                        run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The feed's control record: run stamp, run date and time, and transaction counts."""
    return control_header_of(eligible_core(Tables(spark, data_dir), system), run_ts)


# --- the feed -----------------------------------------------------------------------------

def _restrict(df: DataFrame, policies) -> DataFrame:
    if policies is None:
        return df
    if isinstance(policies, DataFrame):
        return df.join(policies.select(F.col("policy_number").alias("_pk")).distinct(),
                       F.col("policy_number") == F.col("_pk"), "left_semi")
    return df.where(F.col("policy_number").isin(list(policies)))


def policy_feed(t: Tables, run_ts: dt.datetime, version: int, system: str = DEFAULT_SYSTEM,
                policies=None, brand_codes=None, rules=None, indicator_per_policy: bool = False,
                time_pattern: str = "HHmmss") -> DataFrame:
    """Header plus detail records of the policy feed, distinct, header first.

    ``version`` 2 is the current 51-column layout (one joint holder, start times 000100);
    version 1 is the earlier 53-column layout (two joint holders, start times 000000).
    The joint-account indicator is joined per holder row by default, so a joint policy
    sends a '0' and a '1' record; ``indicator_per_policy`` sends one record with '1' when
    the policy has any joint holder with a non-zero sequence.
    """
    core = _restrict(eligible_core(t, system), policies)
    # Repeated transaction rows are identical copies and the detail records are distinct,
    # so copies are collapsed (map-side) before the holder and property joins; the control
    # header below still counts every eligible row.
    tx = with_primary_and_property(core.dropDuplicates(["policy_number", "policy_sequence"]), t)
    codes = transaction_code_columns(F.col("transaction_type"), F.col("cancel_reason_id"),
                                     F.col("coverage_product"))
    scheme = brand_scheme_columns(F.col("brand_code"), F.col("coverage_product"), brand_codes, rules)
    contact = contact_columns()
    tx = tx.withColumns({**{k: codes[k] for k in ("trans_type", "trans_desc", "policy_status",
                                                     "renters_flag")},
                         "feed_brand": scheme["brand"], "scheme": scheme["scheme"],
                         "cover_level": scheme["cover_level"],
                         "contact_detail": contact["contact_detail"], "dob": contact["dob"],
                         "home_phone": contact["home_phone"], "work_phone": contact["work_phone"],
                         "mobile_phone": contact["mobile_phone"]})
    holders = t.policy_holder
    slots = joint_slots_of(holders, 2 if version == 1 else 1)
    s1 = slots.where(F.col("slot") == 1).select(
        F.col("policy_number").alias("_p1"), F.col("first_name").alias("c2_first"),
        F.col("last_name").alias("c2_last")).distinct()
    tx = tx.join(s1, F.col("policy_number") == F.col("_p1"), "left").drop("_p1")
    if version == 1:
        s2 = slots.where(F.col("slot") == 2).select(
            F.col("policy_number").alias("_p2"), F.col("first_name").alias("c3_first"),
            F.col("last_name").alias("c3_last")).distinct()
        tx = tx.join(s2, F.col("policy_number") == F.col("_p2"), "left").drop("_p2")
    ind = holders.select(F.col("policy_number").alias("_pi"),
                         joint_indicator_column().alias("joint_ind")).distinct()
    if indicator_per_policy:
        ind = ind.groupBy("_pi").agg(F.max("joint_ind").alias("joint_ind"))
    tx = tx.join(ind, F.col("policy_number") == F.col("_pi"), "left").drop("_pi")

    start_time = "000000" if version == 1 else "000100"
    s50 = lambda c: cap_text(c if isinstance(c, Column) else F.col(c), 50)
    s100 = lambda c: cap_text(F.col(c), 100)
    ddmmyyyy = lambda c: F.date_format(F.col(c), "ddMMyyyy")
    blank = F.lit("")
    layout = [
        ("POLICY-REF", s50("policy_number")), ("POLICY-PROD", F.lit("HE")),
        ("POLICY-SEQ", F.col("policy_sequence").cast("string")),
        ("TRANS-DATE", ddmmyyyy("created")), ("TRANS-TIME", F.date_format("created_time", time_pattern)),
        ("AMEND-SEQ", F.col("policy_sequence").cast("string")),
        ("TRANS-TYPE", s50("trans_type")), ("TRANS-DESC", s50("trans_desc")),
        ("POLICY-STATUS", s50("policy_status")), ("SCHEME", s50("scheme")), ("BRAND", s50("feed_brand")),
        ("INCEP-DATE", ddmmyyyy("contract_start")), ("INCEP-TIME", F.lit(start_time)),
        ("EFF-DATE", ddmmyyyy("effective_from")), ("EFF-TIME", F.lit(start_time)),
        ("EXPIRY-DATE", ddmmyyyy("contract_end")),
        ("CLIENT-REF", s50("account_number")), ("RENTERS-FLAG", s50("renters_flag")),
        ("HOME-POL-IND", F.lit("Y")), ("CONTACT-DETAIL", s50("contact_detail")),
        ("TITLE", s50("title")), ("FORENAME", s50("first_name")), ("SURNAME", s50("last_name")),
        ("DOB-DATE", F.col("dob")), ("CLIENT-VIP", blank),
        ("HOME-PHONE", s50("home_phone")), ("WORK-PHONE", s50("work_phone")),
        ("MOBILE-PHONE", s50("mobile_phone")), ("OTHER-PHONE", F.lit(" ")),
        ("CLIENT-ADD-1", s100("risk_address_line1")), ("CLIENT-ADD-2", s100("risk_address_line2")),
        ("CLIENT-ADD-3", s100("risk_address_line3")), ("CLIENT-ADD-4", blank), ("CLIENT-ADD-5", blank),
        ("CLIENT-PST-CDE", s50("postcode")),
        ("HEAT-SOURCE", blank), ("BOILER-AGE", blank), ("BOILER-MAKE", blank), ("BOILER-MODEL", blank),
        ("HEAT-TYPE", blank), ("COVER-LEVEL", s50("cover_level")), ("LEVEL-DESC", blank),
        ("HEAT", blank), ("WATER", blank), ("ELECTRICITY", blank), ("LOCKS", blank),
        ("EMAIL-ADDRESS", s50("email")),
        ("CUSTOMER2 FORENAME", s50("c2_first")), ("CUSTOMER2 SURNAME", s50("c2_last")),
    ]
    if version == 1:
        layout += [("CUSTOMER3 FORENAME", s50("c3_first")), ("CUSTOMER3 SURNAME", s50("c3_last"))]
    layout += [("VULNERABLE-CUSTOMER", s50("vulnerable_ind")),
               ("JOINT ACCOUNT HOLDER IND", s50("joint_ind"))]
    detail = tx.select(*[c.alias(n) for n, c in layout]).withColumn("_kind", F.lit(1))
    header = control_header_of(core, run_ts, time_pattern)
    head_cols = [F.col("header").alias("POLICY-REF")]
    for name, _ in layout[1:]:
        if name in ("POLICY-SEQ", "AMEND-SEQ"):
            head_cols.append(F.lit(None).cast("string").alias(name))
        else:
            head_cols.append(F.lit("").alias(name))
    header = header.select(*head_cols).withColumn("_kind", F.lit(0))
    records = header.unionByName(detail).distinct()
    return (records.orderBy(F.col("_kind").asc(), F.col("POLICY-REF").desc_nulls_first())
            .drop("_kind"))


def policy_feed_v2(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                   system: str = DEFAULT_SYSTEM, indicator_per_policy: bool = False) -> DataFrame:
    """The current 51-column policy feed over all eligible transactions."""
    return policy_feed(Tables(spark, data_dir), run_ts, 2, system,
                       indicator_per_policy=indicator_per_policy)


def policy_feed_v1(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                   system: str = DEFAULT_SYSTEM, policies=None) -> DataFrame:
    """The earlier 53-column policy feed, optionally restricted to listed policies (a list of
    numbers or a DataFrame with a ``policy_number`` column, such as ``policy_key_list``)."""
    return policy_feed(Tables(spark, data_dir), run_ts, 1, system, policies)


def export_policy_feed(feed: DataFrame, out_path: str, records_per_file: int = 5_000_000) -> None:
    """Write the feed as comma-separated part files that make one feed when read in order of
    their names: the column names and the control record come first, in the first file.  The
    files are written in parallel, each with ``records_per_file`` records at most."""
    control = F.col("POLICY-PROD") == ""
    write_ordered_csv(feed, out_path, first=control, records_per_file=records_per_file)


# --- side extracts --------------------------------------------------------------------------

def policy_state_of(insured_risk: DataFrame, as_of_id: int) -> DataFrame:
    latest = F.max_by(F.struct("policy_sequence", "transaction_type", "coverage_product",
                               "contract_start_date_id", "contract_end_date_id", "cancel_reason_id"),
                      F.col("policy_sequence"))
    return (insured_risk.where(F.col("effective_from_id") <= as_of_id)
            .groupBy("policy_number").agg(latest.alias("s"))
            .select("policy_number", "s.*"))


def policy_state_as_of(spark: SparkSession, data_dir: str, as_of_id: int = 20260715) -> DataFrame:
    """Each policy's latest transaction in effect on a date."""
    return policy_state_of(Tables(spark, data_dir).insured_risk, as_of_id)


def policy_keys_of(insured_risk: DataFrame, from_id: int, to_id: int) -> DataFrame:
    return (insured_risk.where((F.col("emergency_cover_flag") == 1)
                               & F.col("created_date_id").between(from_id, to_id))
            .select("policy_number").distinct())


def policy_key_list(spark: SparkSession, data_dir: str, from_id: int = 20100101,
                    to_id: int = 20281231) -> DataFrame:
    """Distinct policy numbers with emergency cover transacted in a date-key range."""
    return policy_keys_of(Tables(spark, data_dir).insured_risk, from_id, to_id)


def export_policy_key_list(spark: SparkSession, data_dir: str, out_path: str, **params) -> None:
    """Write the key list as a one-column text file with a header."""
    write_key_list(policy_key_list(spark, data_dir, **params), out_path)


def property_attributes_of(insured_risk: DataFrame, risk_property: DataFrame) -> DataFrame:
    pairs = insured_risk.where(F.col("property_id").isNotNull()).select(
        "policy_number", "property_id").distinct()
    attrs = risk_property.select("property_id", "postcode", "property_type", "bedrooms", "bathrooms",
                                 "built_year")
    return pairs.join(attrs, "property_id").select(
        "policy_number", "property_id", "postcode", "property_type", "bedrooms", "bathrooms", "built_year")


def property_attribute_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property attributes of every insured policy, one row per policy and property."""
    t = Tables(spark, data_dir)
    return property_attributes_of(t.insured_risk, t.risk_property)


def export_property_attributes(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the pre-population file: tab-separated, no header, LF line ends."""
    write_tsv(property_attribute_extract(spark, data_dir), out_path, header=False, line_sep="\n")
