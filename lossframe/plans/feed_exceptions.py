"""Policy transactions that the policy feed would send with missing, cut or unmapped data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossframe.operators.rules import first_match
from lossframe.plans.policy_feed import DEFAULT_SCHEME_RULES, DEFAULT_SYSTEM, eligible_core, with_primary_and_property
from lossframe.sources import Tables

# The feed's layout cuts longer names and e-mail addresses.
TEXT_WIDTH = 50


def feed_exceptions_of(t: Tables, system: str = DEFAULT_SYSTEM) -> DataFrame:
    core = eligible_core(t, system).select("policy_number", "policy_sequence", "holder_id", "property_id",
                                           "brand_code", "coverage_product").distinct()
    names = [F.col(name) for name in ("title", "first_name", "last_name")]
    no_scheme = first_match(DEFAULT_SCHEME_RULES, F.col("brand_code"), F.col("coverage_product"), 0, F.lit(None)).isNull()
    holder = F.col("_hid").isNotNull()
    defects = {
        "holder": ~holder,
        "birth_date": holder & F.col("date_of_birth").isNull(),
        "email": F.length("email") > TEXT_WIDTH,
        "name": holder & F.coalesce(F.length(F.concat(names[0], F.lit(" "), names[1], F.lit(" "), names[2])) > TEXT_WIDTH, F.lit(True)),
        "phone": holder & F.coalesce("home_phone", "work_phone", "mobile_phone").isNull(),
        "postcode": F.col("postcode").isNull(),
        "scheme": no_scheme,
    }
    found = F.array_compact(F.array(*[F.when(test, name) for name, test in defects.items()]))
    # A transaction delivered in several versions has the defects of all of them.
    return (with_primary_and_property(core, t).select("policy_number", "policy_sequence", F.explode(found).alias("defect"))
            .groupBy("policy_number", "policy_sequence").agg(F.sort_array(F.collect_set("defect")).alias("defects")))


def policy_feed_exceptions(spark: SparkSession, data_dir: str, system: str = DEFAULT_SYSTEM) -> DataFrame:
    """Each policy transaction that the feed would send with defects, and which, so that they can be
    corrected first."""
    return feed_exceptions_of(Tables(spark, data_dir), system)
