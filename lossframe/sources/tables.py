"""Explicit schemas for the warehouse tables and a lazy per-folder table loader.

Every table is read with a fixed schema: digit-string identifiers stay strings (so leading
zeros survive), money stays ``decimal(20,4)`` and the zoneless load timestamps are read as
``timestamp`` values in the UTC session zone.  Reading through a fixed schema also means a
drifting upstream file fails loudly instead of silently changing the jobs' types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "claim_txn": (
        "txn_id bigint, claim_number string, book string, exposure_hist_id bigint, "
        "loss_cause_desc string, brand_id int, cost_type string, loss_date_id int, "
        "transaction_date_id int, status_id int, status_code string, line_of_business string, "
        "line_category_code string, product_type string, amount decimal(20,4), "
        "source_system string, loaded_at timestamp"),
    "claim_hist": (
        "claim_number string, book string, loss_time timestamp, claim_state string, "
        "loss_cause_description string, sub_loss_cause_description string, "
        "line_of_business string, brand_name string, business_code string, policy_number string, "
        "policy_source_system string, source_system string, policy_effective_date date, "
        "policy_inception_date date, policy_expiration_date date, reported_date timestamp, "
        "scd_start timestamp, scd_end timestamp, retired_flag int"),
    "exposure_hist": (
        "exposure_hist_id bigint, claim_number string, exposure_order int, exposure_type string, "
        "loss_party_type string, exposure_state string, head_of_damage string, "
        "coverage_sub_type string, source_system string, scd_start timestamp, scd_end timestamp, "
        "retired_flag int"),
    "insured_risk": (
        "policy_number string, policy_sequence int, account_number string, brand_id int, "
        "coverage_product string, transaction_type string, holder_id bigint, property_id bigint, "
        "cancel_reason_id int, emergency_cover_flag int, source_system string, "
        "created_time timestamp, accepted_time timestamp, created_date_id int, "
        "accepted_date_id int, contract_start_date_id int, contract_end_date_id int, "
        "effective_from_id int, effective_to_id int"),
    "policy_holder": (
        "holder_id bigint, policy_number string, holder_type string, joint_sequence int, "
        "title string, first_name string, last_name string, date_of_birth date, "
        "home_phone string, work_phone string, mobile_phone string, email string, "
        "address_line1 string, address_line2 string, address_line3 string, vulnerable_ind string"),
    "risk_property": (
        "property_id bigint, postcode string, address_line1 string, address_line2 string, "
        "address_line3 string, property_type string, property_sub_type string, bedrooms int, "
        "bathrooms int, built_year int, wall_type string, roof_type string, flat_roof string, "
        "listed_building string, ownership string, self_contained string"),
    "quote_fact": (
        "quote_reference string, policy_number string, accepts_policy_number string, "
        "transaction_type_id int, quote_property_id bigint, originating_channel_id int, "
        "bound_channel_id int, transaction_channel_id int, rule_group_id int, "
        "effective_from_id int, contract_start_date_id int, accepted_date_id int, "
        "created_date_id int, created_time timestamp, cover_type string, cover_level string, "
        "coverage_product_id int, preferred_payment_schedule_id int, "
        "accepts_payment_schedule_id int, employment_status string, policyholder_age int, "
        "claim_free_year_buildings int, claim_free_year_contents int, claims_history_count int, "
        "voluntary_excess_amount int, compulsory_excess_amount int, policy_excess_amount int, "
        "subsidence_excess_amount int, escape_of_water_excess_amount int, "
        "contract_renewal_flag int, flood_ceded_flag int, auto_renewal_intent_flag int, "
        "credit_risk_group int, credit_score decimal(10,2), point_of_quote_score decimal(10,2), "
        "adults int, children int, business_use string, unspent_convictions string, "
        "permanent_home string, unoccupied_days int, prior_cancelled string, "
        "contents_sum_insured int, max_bicycle_value int, high_risk_item string, bankrupt string, "
        "subsidence string, repair_state string, premium_before_tax decimal(10,2)"),
    "cal_day": "date_id int, cal_date date, cal_year int",
    "brand": "brand_id int, brand_code string",
    "channel": "channel_id int, channel_code string, sub_channel_code string",
    "uw_rule_group": "rule_group_id int, rule_code string, rule_description string",
    "event_list": (
        "peril string, event_name string, start_date date, end_date date, event_flag string, "
        "change_date date, processed_ts timestamp"),
}

# Lookups with a fixed, small number of rows.  Only these may be broadcast without a
# runtime size check; everything else grows with the data and is left to the planner.
FIXED_SIZE_LOOKUPS = frozenset({"cal_day", "brand", "channel", "uw_rule_group", "event_list"})


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one warehouse table.

    ``data_dir`` is either a folder holding ``<name>.parquet`` (a file or folder) or
    ``catalog:<database>``, in which case the catalog table ``<database>.<name>`` is read and
    its columns are conformed to the fixed schema (selected by name and cast), so both
    sources give the jobs identical types.
    """
    if data_dir.startswith(CATALOG_PREFIX):
        database = data_dir[len(CATALOG_PREFIX):]
        df = spark.table(f"{database}.{name}")
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(name).fields])
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(data_dir, f"{name}.parquet"))


class Tables:
    """Lazy, cached access to the tables of one warehouse folder or catalog database."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
