"""Quote reporting: accepted and unconverted quote extracts, underwriting declines and the
rules behind them, channel reports, quote hygiene checks and conversion analytics.

Scale notes: quote rows grow with the data; channel and underwriting-rule lookups are
fixed-size and broadcast, risk properties are joined by key.  Repeated extractions of one
quote are identical per (quote_reference, created_time), so deduplication happens on the
small projected outputs (or through partial aggregation) rather than on whole rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossframe.functions import date_key_to_date
from lossframe.sources import Tables, write_table, write_tsv

DEFAULT_CHANNEL = "Price Comparison Website"
DEFAULT_SINCE = 20240619

REPORT_COLUMNS = [
    ("policy_number", "q.policy_number"), ("accepts_policy_number", "q.accepts_policy_number"),
    ("policy_transaction_type_id", "q.transaction_type_id"), ("ownership", "p.ownership"),
    ("claim_free_year_buildings", "q.claim_free_year_buildings"),
    ("claim_free_year_contents", "q.claim_free_year_contents"), ("property_type", "p.property_type"),
    ("property_sub_type", "p.property_sub_type"), ("exterior_wall_type", "p.wall_type"),
    ("flat_roof", "p.flat_roof"), ("listed_building", "p.listed_building"), ("roof_type", "p.roof_type"),
    ("employment_status", "q.employment_status"), ("property_built_year", "p.built_year"),
    ("claims_history_count", "q.claims_history_count"),
    ("voluntary_excess_amount", "q.voluntary_excess_amount"),
    ("compulsory_excess_amount", "q.compulsory_excess_amount"),
    ("policy_excess_amount", "q.policy_excess_amount"),
    ("subsidence_excess_amount", "q.subsidence_excess_amount"),
    ("escape_of_water_excess_amount", "q.escape_of_water_excess_amount"),
    ("policyholder_age", "q.policyholder_age"), ("accepts_coverage_product_id", "q.coverage_product_id"),
    ("preferred_payment_schedule_id", "q.preferred_payment_schedule_id"),
    ("accepts_payment_schedule_id", "q.accepts_payment_schedule_id"),
    ("contract_renewal_flag", "q.contract_renewal_flag"), ("flood_ceded_flag", "q.flood_ceded_flag"),
    ("auto_renewal_intent_flag", "q.auto_renewal_intent_flag"), ("flat_roof_2", "p.flat_roof"),
    ("credit_risk_group", "q.credit_risk_group"), ("credit_score", "q.credit_score"),
    ("point_of_quote_score", "q.point_of_quote_score"),
]


def _quote_report(t: Tables, converted: bool, channel: str, postcodes: Sequence[str] | None,
                  since: int) -> DataFrame:
    q = t.quote_fact.alias("q")
    ch = F.broadcast(t.channel.where(F.col("channel_code") == channel).select(F.col("channel_id").alias("_cid")))
    props = t.risk_property.where(F.col("postcode").isNotNull()).hint("merge")
    if postcodes is not None:
        props = props.where(F.col("postcode").isin(list(postcodes)))
    accepted = F.col("q.accepts_policy_number")
    df = (q.where((F.col("q.transaction_type_id") == 2) & (F.col("q.effective_from_id") >= since)
                  & (accepted.isNotNull() if converted else accepted.isNull()))
          .join(ch, F.col("q.originating_channel_id") == F.col("_cid"))
          .join(props.alias("p"), F.col("q.quote_property_id") == F.col("p.property_id")))
    return df


def accepted_quotes_of(t: Tables, channel: str = DEFAULT_CHANNEL, postcodes=None,
                       since: int = DEFAULT_SINCE) -> DataFrame:
    df = _quote_report(t, True, channel, postcodes, since)
    return df.select(*[F.col(src).alias(name) for name, src in REPORT_COLUMNS])


def accepted_quotes(spark: SparkSession, data_dir: str, channel: str = DEFAULT_CHANNEL,
                    postcodes: Sequence[str] | None = None, since: int = DEFAULT_SINCE) -> DataFrame:
    """Risk, excess, payment and credit attributes of converted quotes from one originating
    channel and a postcode list (all postcodes when None), effective since a date key."""
    return accepted_quotes_of(Tables(spark, data_dir), channel, postcodes, since)


def unconverted_quotes_of(t: Tables, channel: str = DEFAULT_CHANNEL, postcodes=None,
                          since: int = DEFAULT_SINCE) -> DataFrame:
    df = _quote_report(t, False, channel, postcodes, since)
    return df.select(F.col("q.quote_reference").alias("quote_reference"),
                     *[F.col(src).alias(name) for name, src in REPORT_COLUMNS],
                     F.col("p.bedrooms").alias("bedrooms"), F.col("q.created_date_id").alias("created_date_id"))


def unconverted_quotes(spark: SparkSession, data_dir: str, channel: str = DEFAULT_CHANNEL,
                       postcodes: Sequence[str] | None = None, since: int = DEFAULT_SINCE) -> DataFrame:
    """The accepted-quote report for quotes that never became a policy."""
    return unconverted_quotes_of(Tables(spark, data_dir), channel, postcodes, since)


def export_quote_report(report: DataFrame, out_path: str) -> None:
    """Tab-separated extract with a header row and empty text for null."""
    write_tsv(report, out_path, header=True)


# --- declines -------------------------------------------------------------------------------

TRANSACTION_TYPE_NAMES = {2: "New Business", 3: "Renewal", 4: "Policy Change"}


def distinct_extractions(quote_fact: DataFrame) -> DataFrame:
    """One row per (quote_reference, created_time).  Rows sharing those are identical copies,
    so any one is kept; the dedup combines map-side, collapsing a heavily repeated quote
    before any join shuffles it."""
    return quote_fact.dropDuplicates(["quote_reference", "created_time"])


def decline_reasons_of(t: Tables) -> DataFrame:
    q = distinct_extractions(t.quote_fact.where(F.col("rule_group_id").isNotNull()))
    rules = F.broadcast(t.uw_rule_group.select(F.col("rule_group_id").alias("_g"), "rule_code",
                                               "rule_description"))
    ch = F.broadcast(t.channel.select(F.col("channel_id").alias("_c"), "channel_code", "sub_channel_code"))
    # Two narrow columns look small enough to broadcast long after their rows outgrow one machine.
    props = t.risk_property.select(F.col("property_id").alias("_p"), "postcode").hint("merge")
    ttype = None
    for k, v in TRANSACTION_TYPE_NAMES.items():
        ttype = F.when(F.col("transaction_type_id") == k, v) if ttype is None else ttype.when(
            F.col("transaction_type_id") == k, v)
    df = (q.join(rules, F.col("rule_group_id") == F.col("_g"))
          .join(props, F.col("quote_property_id") == F.col("_p"), "left")
          .join(ch, F.col("originating_channel_id") == F.col("_c"), "left"))
    return df.select(
        "quote_reference", "policy_number", "rule_group_id", "postcode",
        ttype.alias("transaction_type_code"), F.col("cover_type").alias("cover_type_code"),
        F.col("effective_from_id").alias("transaction_effective_from_id"), "contract_start_date_id",
        F.col("accepted_date_id").alias("contract_accepted_date_id"), "rule_code", "channel_code",
        "sub_channel_code", "rule_description", F.col("created_date_id").alias("transaction_created_date_id"),
        F.col("created_time").alias("transaction_created_time")).distinct()


def decline_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per declined quote and underwriting rule it hit."""
    return decline_reasons_of(Tables(spark, data_dir))


def export_decline_reasons(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Tab-separated extract with a header row, CRLF line ends and empty text for null."""
    write_tsv(decline_reasons(spark, data_dir), out_path, header=True, line_sep="\r\n")


def _norm(c: str) -> Column:
    return F.upper(F.trim(F.col(c)))


# The home underwriting decline rules: code and the condition on the quote's answers and
# its property.  Text tests ignore case and surrounding spaces.
NON_STANDARD_ROOFS = ("THATCH", "FELT", "METAL")
NON_STANDARD_WALLS = ("Flint", "Timber", "Cob", "Wattle and daub", "Prefabricated - combustible",
                      "Prefabricated - non combustible", "Asbestos")


def decline_rule_predicates() -> list[tuple[str, Column]]:
    walls = [w.upper() for w in NON_STANDARD_WALLS]
    return [
        ("UW0003", F.col("bedrooms") >= 7),
        ("UW0004", F.col("bedrooms") >= 6),
        ("UW0006", F.col("bathrooms") >= 6),
        ("UW0011", (_norm("subsidence") == "Y") & (_norm("cover_type") != "CONTENTS")),
        ("UW0014", (_norm("property_type") == "FLAT") & (_norm("self_contained") == "N")),
        ("UW0018", _norm("roof_type").isin(*NON_STANDARD_ROOFS)),
        ("UW0022", _norm("repair_state") != "GOOD"),
        ("UW0023", _norm("repair_state") == "UNDERGOING BUILDING WORK"),
        ("UW0036", _norm("wall_type").isin(*walls)),
        ("UW0041", F.col("adults") >= 6),
        ("UW0042", (F.col("adults") + F.col("children")) > 10),
        ("UW0051", _norm("business_use") == "Y"),
        ("UW0057", _norm("unspent_convictions") == "Y"),
        ("UW0083", _norm("permanent_home") == "N"),
        ("UW0085", F.col("unoccupied_days") > 30),
        ("UW0090", _norm("prior_cancelled") == "Y"),
        ("UW0097", (F.col("contents_sum_insured") != 25000) & (F.col("max_bicycle_value") > 5000)),
        ("UW0101", _norm("high_risk_item") == "Y"),
        ("UW0106", _norm("bankrupt") == "Y"),
        ("UW0114", (F.col("premium_before_tax") > 1000) & (_norm("cover_level") == "STANDARD")),
    ]


def rule_hits_of(t: Tables, quotes: DataFrame | None = None) -> DataFrame:
    """Every (quote_reference, created_time, rule_code) whose rule fires on the given ``quotes``,
    or on all.

    All twenty predicates are evaluated in one projection; ``array_compact`` keeps the codes
    that fired and ``explode`` emits one row each, so the work is a single narrow stage plus
    the property join.
    """
    props = t.risk_property.select(F.col("property_id").alias("_p"), "bedrooms", "bathrooms",
                                   "property_type", "self_contained", "roof_type", "wall_type")
    quotes = t.quote_fact if quotes is None else quotes
    df = distinct_extractions(quotes).join(props, F.col("quote_property_id") == F.col("_p"), "left")
    codes = F.array_compact(F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(code))
                                      for code, p in decline_rule_predicates()]))
    return (df.select("quote_reference", "created_time", F.explode(codes).alias("rule_code"))
            .distinct())


def apply_decline_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the twenty home decline rules on every quote; one row per rule hit."""
    return rule_hits_of(Tables(spark, data_dir))


def rule_groups_of(uw_rule_group: DataFrame) -> DataFrame:
    sets = uw_rule_group.groupBy("rule_group_id").agg(
        F.sort_array(F.collect_set("rule_code")).alias("rule_set"))
    w = Window.partitionBy("rule_set")
    return sets.select("rule_group_id", "rule_set", F.size("rule_set").cast("int").alias("set_size"),
                       F.min("rule_group_id").over(w).alias("canonical_group_id"))


def rule_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Underwriting rule groups with identical rule sets merged under one canonical id."""
    return rule_groups_of(Tables(spark, data_dir).uw_rule_group)


def decline_rule_frequency_of(t: Tables) -> DataFrame:
    rules = F.broadcast(t.uw_rule_group.select(F.col("rule_group_id").alias("_g"), "rule_code"))
    pairs = (t.quote_fact.where(F.col("rule_group_id").isNotNull())
             .select("quote_reference", "rule_group_id").distinct()
             .join(rules, F.col("rule_group_id") == F.col("_g"))
             .select("quote_reference", "rule_code").distinct())
    # One rollup gives the distinct declined quotes per rule and over all rules.  Its
    # result has one row per rule code plus the total, bounded by the fixed-size rule
    # lookup, so the total is spread to the rule rows with a window over that small set.
    counts = pairs.rollup("rule_code").agg(F.countDistinct("quote_reference").alias("quotes"),
                                           F.grouping_id().alias("_level"))
    total = F.max(F.when(F.col("_level") == 1, F.col("quotes"))).over(Window.partitionBy())
    per_rule = counts.withColumn("_total", total).where(F.col("_level") == 0)
    desc = F.broadcast(t.uw_rule_group.groupBy(F.col("rule_code").alias("_rc"))
                       .agg(F.min("rule_description").alias("rule_description")))
    return (per_rule.join(desc, F.col("rule_code") == F.col("_rc"), "left")
            .select("rule_code", "rule_description", "quotes",
                    (F.col("quotes") / F.col("_total")).alias("share")))


def decline_rule_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many declined quotes each rule took part in and its share of all declined quotes."""
    return decline_rule_frequency_of(Tables(spark, data_dir))


def decline_rule_agreement_of(t: Tables) -> DataFrame:
    rules = F.broadcast(t.uw_rule_group.select(F.col("rule_group_id").alias("_g"), "rule_code"))
    declined = t.quote_fact.where(F.col("rule_group_id").isNotNull())
    recorded = (declined.join(rules, F.col("rule_group_id") == F.col("_g"))
                .select("quote_reference", "created_time", "rule_code").distinct()
                .withColumn("recorded", F.lit(True)))
    recomputed = rule_hits_of(t, declined).withColumn("recomputed", F.lit(True))
    both = recorded.join(recomputed, ["quote_reference", "created_time", "rule_code"], "full_outer")
    r = F.coalesce(F.col("recorded"), F.lit(False))
    c = F.coalesce(F.col("recomputed"), F.lit(False))
    return both.select("quote_reference", "created_time", "rule_code", r.alias("recorded"),
                       c.alias("recomputed"), (r == c).alias("agree"))


def decline_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every declined quote extraction and rule: whether the quote engine recorded it,
    whether the rules recomputed from the quote's answers fire, and whether they agree."""
    return decline_rule_agreement_of(Tables(spark, data_dir))


# --- quote hygiene --------------------------------------------------------------------------

def bound_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bound and transaction channel of each converted policy, flagging differences."""
    q = Tables(spark, data_dir).quote_fact
    return (q.where(F.col("accepts_policy_number").isNotNull())
            .select("accepts_policy_number", "bound_channel_id", "transaction_channel_id").distinct()
            .withColumn("channels_differ",
                        ~F.col("bound_channel_id").eqNullSafe(F.col("transaction_channel_id"))))


def inception_band(days: Column) -> Column:
    """Report bands of days from quote to policy start; values outside 0-10 get their own
    stable labels."""
    return (F.when(days.isNull(), F.lit(None).cast("string"))
            .when(days < 0, "<0").when(days == 0, "0").when(days == 1, "1")
            .when(days <= 5, "2-5").when(days <= 10, "6-10").when(days <= 30, "11-30")
            .otherwise("31+"))


def inception_banding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from quote creation to policy start for each quote extraction, banded."""
    q = Tables(spark, data_dir).quote_fact
    days = F.datediff(date_key_to_date(F.col("effective_from_id")), date_key_to_date(F.col("created_date_id")))
    return (q.select("quote_reference", "created_time", days.alias("days"))
            .withColumn("band", inception_band(F.col("days"))).distinct())


def policy_excess_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each quote's policy excess equals voluntary plus compulsory excess."""
    q = Tables(spark, data_dir).quote_fact
    expected = F.col("voluntary_excess_amount") + F.col("compulsory_excess_amount")
    return q.select("quote_reference", "created_time", "voluntary_excess_amount",
                    "compulsory_excess_amount", "policy_excess_amount", expected.alias("expected"),
                    (F.col("policy_excess_amount") == expected).alias("matches")).distinct()


# One-letter employment codes that some extracts carry, and their labels.
EMPLOYMENT_CODES = {"E": "Employed (Full time)", "P": "Employed (Part time)", "S": "Self employed",
                    "R": "Retired", "U": "Unemployed", "F": "Full time education (student)",
                    "H": "Household duties"}


def decode_employment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment status of every quote extraction as a label, decoding one-letter codes."""
    q = Tables(spark, data_dir).quote_fact
    lookup = F.create_map(*[F.lit(x) for kv in EMPLOYMENT_CODES.items() for x in kv])
    label = lookup[F.col("employment_status")]
    return q.select("quote_reference", "created_time", "employment_status",
                    F.coalesce(label, F.col("employment_status")).alias("employment_label"),
                    label.isNotNull().alias("was_code")).distinct()


def latest_extractions_of(quote_fact: DataFrame) -> DataFrame:
    """The newest extraction of each quote and how many distinct extractions it had.

    Extractions are first reduced to distinct (quote reference, time) rows with a partial
    aggregate, so a quote delivered very many times collapses before the shuffle.
    """
    cols = ["accepts_policy_number", "rule_group_id", "premium_before_tax"]
    per_time = quote_fact.groupBy("quote_reference", "created_time").agg(
        *[F.first(c).alias(c) for c in cols])
    latest = F.max_by(F.struct("created_time", *cols), F.col("created_time"))
    return (per_time.groupBy("quote_reference")
            .agg(latest.alias("k"), F.count(F.lit(1)).cast("int").alias("extractions"))
            .select("quote_reference", *[F.col(f"k.{c}").alias(c) for c in ["created_time"] + cols],
                    "extractions"))


def quote_latest_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent extraction of each quote."""
    return latest_extractions_of(Tables(spark, data_dir).quote_fact)


def publish_latest_quotes(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the latest quote rows as a Parquet table and return it read back."""
    write_table(quote_latest_extraction(spark, data_dir), out_path)
    return spark.read.parquet(out_path)


def quote_conversion_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote volumes, declines and conversions by originating channel and creation month."""
    t = Tables(spark, data_dir)
    ch = F.broadcast(t.channel.select(F.col("channel_id").alias("_c"), "channel_code", "sub_channel_code"))
    month = F.trunc(date_key_to_date(F.col("created_date_id")), "month")
    per_quote = (t.quote_fact.join(ch, F.col("originating_channel_id") == F.col("_c"), "left")
                 .groupBy("channel_code", "sub_channel_code", month.alias("month"), "quote_reference")
                 .agg(F.max(F.col("rule_group_id").isNotNull().cast("int")).alias("d"),
                      F.max(F.col("accepts_policy_number").isNotNull().cast("int")).alias("c")))
    return (per_quote.groupBy("channel_code", "sub_channel_code", "month")
            .agg(F.count(F.lit(1)).alias("quotes"), F.sum("d").cast("bigint").alias("declined"),
                 F.sum("c").cast("bigint").alias("converted"))
            .withColumn("conversion_rate", F.col("converted") / F.col("quotes")))
