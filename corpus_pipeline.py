"""From raw documents to a training mix, in five stages.

Each stage takes all documents that the one before it kept, and its result is written before the
next begins.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossframe.llm.decontamination import mark_contaminated
from lossframe.llm.language_id import UNKNOWN, held_out, learn_profiles, predict_language
from lossframe.llm.line_dedup import drop_repeated_lines
from lossframe.llm.simhash_dedup import near_duplicate_groups
from lossframe.llm.source_mixing import take_mix
from lossframe.llm.tables import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that can have no language: null texts and texts without letters.  Where there
    are no labels to learn from, no language is known, and all texts with letters stay."""
    profiles = learn_profiles(docs.filter(~held_out(4, 2)))
    lettered = (F.col("lang_pred") != UNKNOWN) | F.col("text").rlike("\\p{L}")
    return predict_language(docs, profiles).filter(lettered).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that repeat an earlier one, and documents of which nothing else is left."""
    left = drop_repeated_lines(docs)
    empty = (F.col("n_removed") > 0) & (F.trim("text", F.lit(" \t\n\x0b\f\r")) == "")
    return left.filter(~F.coalesce(empty, F.lit(False))).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    groups = near_duplicate_groups(docs)
    later = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a window of a benchmark item."""
    marked = mark_contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return marked.filter("n_hit = 0").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with how many copies of each."""
    return take_mix(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_text),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
