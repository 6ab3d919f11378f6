"""Quote conversion model: learn from past quotes which convert to policies and score recent
quotes with a conversion probability.

Each quote is taken at its latest extraction.  Features come from the quote's answers, its
property and its originating channel; columns that reveal the outcome (policy numbers, bound
and transaction channels, accepted date, product and accepted payment schedule) are never
used.  The model is a Spark ML pipeline (string indexing, one-hot encoding, assembling and a
regularised logistic regression), so training and scoring run distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossframe.functions.core import timestamp_at
from lossframe.sources import Tables

SPLIT = dt.datetime(2026, 1, 1)

NUMERIC = ["transaction_type_id", "policyholder_age", "claim_free_year_buildings",
           "claim_free_year_contents", "claims_history_count", "voluntary_excess_amount",
           "compulsory_excess_amount", "policy_excess_amount", "subsidence_excess_amount",
           "escape_of_water_excess_amount", "contract_renewal_flag", "flood_ceded_flag",
           "auto_renewal_intent_flag", "credit_risk_group", "credit_score", "point_of_quote_score",
           "adults", "children", "unoccupied_days", "contents_sum_insured", "max_bicycle_value",
           "premium_before_tax", "preferred_payment_schedule_id", "bedrooms", "bathrooms", "built_year"]
CATEGORICAL = ["cover_type", "cover_level", "employment_status", "business_use", "permanent_home",
               "prior_cancelled", "high_risk_item", "bankrupt", "subsidence", "repair_state",
               "channel_code", "sub_channel_code", "property_type", "ownership", "roof_type", "wall_type"]


def quote_features(t: Tables) -> DataFrame:
    """Latest extraction of each quote with its features, label and creation time."""
    q = t.quote_fact
    keep = [c for c in q.columns if c != "quote_reference"]
    latest = (q.groupBy("quote_reference")
              .agg(F.max_by(F.struct(*keep), F.col("created_time")).alias("r"))
              .select("quote_reference", "r.*"))
    props = t.risk_property.select(F.col("property_id").alias("_p"), "bedrooms", "bathrooms", "built_year",
                                   "property_type", "ownership", "roof_type", "wall_type")
    ch = F.broadcast(t.channel.select(F.col("channel_id").alias("_c"), "channel_code", "sub_channel_code"))
    df = (latest.join(props, F.col("quote_property_id") == F.col("_p"), "left")
          .join(ch, F.col("originating_channel_id") == F.col("_c"), "left"))
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC]
    cols += [F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC]
    cols += [F.coalesce(F.upper(F.trim(F.col(c))), F.lit("<null>")).alias(c) for c in CATEGORICAL]
    cols.append(F.col("rule_group_id").isNotNull().cast("double").alias("declined"))
    return df.select("quote_reference", "created_time",
                     F.col("accepts_policy_number").isNotNull().cast("double").alias("label"), *cols)


def conversion_pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                        outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    inputs = NUMERIC + [f"{c}_missing" for c in NUMERIC] + [f"{c}_vec" for c in CATEGORICAL] + ["declined"]
    asm = VectorAssembler(inputCols=inputs, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                            elasticNetParam=0.0, standardization=True, maxIter=100)
    return Pipeline(stages=[idx, ohe, asm, lr])


def quote_conversion_scores(t: Tables, split: dt.datetime = SPLIT) -> DataFrame:
    feats = quote_features(t)
    # Indexing and every step of the fit read the training features, so they are kept until it ends.
    train = feats.where(F.col("created_time") < timestamp_at(split)).persist()
    score = feats.where(F.col("created_time") >= timestamp_at(split))
    model = conversion_pipeline().fit(train)
    train.unpersist()
    return model.transform(score).select(
        "quote_reference", vector_to_array("probability")[1].alias("p_convert"))


def quote_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion probability of every quote created on or after the split date, from a
    model trained on the quotes created before it."""
    return quote_conversion_scores(Tables(spark, data_dir))
