"""Mixing the sources of a corpus to target weights by hash thresholds.

Each document has a fixed pseudo-random place, a hash of its id and text.  A source whose target is ``r``
times its size gives every document floor(r) times, and once more those placed below a threshold.

The threshold comes from histograms, without sorting documents: words are summed by source and leading
hash bits, the running total shows the bucket in which the budget runs out, and only that bucket is split
by the next bits.  After the last bits, the threshold stands at a document that does not fit.

What is left of the budget goes to shorter documents behind it, by another threshold for those of at most
an eighth of it.  So each round leaves an eighth at most, until a source is within a thousandth of its
target; larger corpora need fewer rounds.  Where a source has too few short documents, the few that fit best
are added one by one.

Targets share the corpus total by weight; a target stops at ``most`` times its source's size and
the excess goes to the others by weight.  Sources are taken in code-point order, null last, and
their weights repeat 1, 2, 3.

A null or empty text has size 0, is taken as 0 words, and never once more.  Repeated rows have the same
place and are taken together.  Other columns of the input may be kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossframe.llm.tables import read_table, stored

WEIGHTS = (1, 2, 3)
MOST = 3
BUCKET_BITS = 12
LEVELS = 3
#: A source is done when its words are within this share of its target.
TOLERANCE = 0.001
#: Behind a threshold, documents of at most this part of the budget left are taken.
PART = 8
#: More rounds are only possible where repeated rows, which are taken together, fill many places.
ROUNDS = 16
SPANS = "array<struct<at:bigint,until:bigint,longest:bigint>>"
#: Up to so many sources their budgets are broadcast; more are joined by key.
FEW_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    words = F.size(F.split(F.trim(text, F.lit(" \t\n\x0b\f\r")), "[ \\t-\\r]+"))
    return F.when(F.coalesce(F.trim(text, F.lit(" \t\n\x0b\f\r")), F.lit("")) == "", 0).otherwise(words).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """(source, source_size, target): one row a source, from rows of (source, size)."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most
    # Sources reach their limit in order of limit / weight.  With the first k of them at their
    # limit, the rest share what is left.  The first k at which the next one stays within its
    # own limit is right, and gives the largest share of all that fit.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    shares = (sources.withColumn("weight", weight).withColumn("limit", limit)
              .withColumn("total", F.sum("source_size").over(everything))
              .withColumn("full", F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("open", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", (F.col("total") - F.col("full")) / F.col("open"))
              .withColumn("fits", F.col("level") * F.col("weight") <= F.col("limit"))
              .withColumn("level", F.max(F.when(F.col("fits"), F.col("level"))).over(everything)))
    return shares.select("source", "source_size",
                         F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies): how often the mix takes each document."""
    sized = stored(_sized(docs, "doc_id"), "document-sizes")
    return _taken(sized, sized, weights, most).select("doc_id", "source", "size", "source_size", "target", "copies")


def take_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with all their columns and how many ``copies`` of each."""
    whole = _sized(docs, F.struct(*docs.columns).alias("row"))
    return _taken(whole, stored(whole.drop("row"), "document-sizes"), weights, most).filter("copies > 0").select("row.*", "copies")


def _sized(docs: DataFrame, kept: Column | str) -> DataFrame:
    """What is ``kept`` of each document, with its source, size and place."""
    text = F.col("text").cast("string")
    place = F.shiftrightunsigned(F.xxhash64("doc_id", text), 64 - BUCKET_BITS * LEVELS)
    return docs.select(kept, F.col("source").cast("string").alias("source"), word_count(text).alias("size"), place.alias("place"))


def _taken(rows: DataFrame, sized: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``rows`` with their source's size and target and their copies, planned from the same rows in ``sized``."""
    targets = stored(source_targets(sized, weights, most), "source-targets")
    few = targets.count() <= FEW_SOURCES

    def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(plan) if few else plan, F.col("source").eqNullSafe(F.col("of")))

    plan = _best_fits(sized, _thresholds(sized, targets, with_plan), with_plan)
    plan = plan.join(targets, F.col("source").eqNullSafe(F.col("of"))).select("of", "whole", "spans", "also", "source_size", "target")
    return with_plan(rows, plan).withColumn("copies", F.col("whole") + _once_more().cast("long"))


def _once_more() -> Column:
    """Whether a document is among those that its source's ``spans`` and ``also`` take once more."""
    within = F.exists("spans", lambda span: (F.col("place") >= span["at"]) & (F.col("place") < span["until"]) & (F.col("size") <= span["longest"]))
    return (F.col("size") > 0) & (within | F.array_contains("also", F.col("place")))


def _thresholds(sized: DataFrame, targets: DataFrame, with_plan: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """(of, whole, spans, budget, tolerance): for each source, how often all is taken, the places and sizes
    taken once more, and the words still missing then.

    Each step is written and read again: Spark's size estimate of a chain of joins multiplies with every step."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    limits = targets.select(F.col("source").alias("of"), whole.alias("whole"), F.array().cast(SPANS).alias("spans"), F.lit(0).cast("long").alias("at"),
                            F.lit(0).cast("long").alias("threshold"), F.lit(2**63 - 1).alias("longest"),
                            (F.col("target") - whole * F.col("source_size")).alias("budget"), (F.col("target") * TOLERANCE).alias("tolerance"))
    left = None
    for _ in range(ROUNDS):
        for level in reversed(range(LEVELS)):
            limits = stored(_refined(sized, limits, BUCKET_BITS * level, with_plan), "mix-thresholds")
        before, left = left, limits.agg(F.sum(F.when(F.col("budget") > F.col("tolerance"), F.col("budget")))).first()[0]
        span = F.struct("at", F.col("threshold").alias("until"), "longest")
        limits = limits.withColumn("spans", F.concat("spans", F.array(span)))
        if left is None or left == before:
            break
        # The document at the threshold does not fit.
        limits = (limits.withColumn("threshold", F.col("threshold") + 1).withColumn("at", F.col("threshold"))
                  .withColumn("longest", F.floor(F.col("budget") / PART)))
    return limits.select("of", "whole", "spans", "budget", "tolerance")


def _refined(sized: DataFrame, limits: DataFrame, shift: int, with_plan: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Each source's threshold moved up by the whole buckets of 2**shift places that its
    remaining budget pays for; the next call splits the bucket after them."""
    bucket = F.shiftright(F.col("place") - F.col("threshold"), shift)
    counts = (with_plan(sized, limits).filter("size > 0 and size <= longest and place >= threshold").filter(bucket < 1 << BUCKET_BITS)
              .groupBy("of", bucket.alias("bucket")).agg(F.sum("size").alias("words"), F.first("budget").alias("limit")))
    upto = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
    over = (counts.withColumn("upto", upto).groupBy(F.col("of").alias("source"))
            .agg(F.min(F.when(F.col("upto") > F.col("limit"), F.col("bucket"))).alias("first_over"),
                 F.max(F.when(F.col("upto") <= F.col("limit"), F.col("upto"))).alias("paid")))
    steps = F.coalesce("first_over", F.lit(1 << BUCKET_BITS))
    return (limits.join(over, F.col("source").eqNullSafe(F.col("of")), "left").drop("source")
            .withColumn("threshold", F.col("threshold") + steps * (1 << shift))
            .withColumn("budget", F.col("budget") - F.coalesce("paid", F.lit(0))).drop("first_over", "paid"))


def _best_fits(sized: DataFrame, limits: DataFrame, with_plan: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """``limits`` with the places taken ``also``: as long as one brings a source nearer its target, the one that
    brings it nearest.  Only sources without enough short documents come here, and few places fit them."""
    limits = stored(limits.withColumn("also", F.array().cast("array<bigint>")), "mix-plan")
    for _ in range(PART):
        open_ones = limits.filter("budget > tolerance")
        if open_ones.isEmpty():
            break
        places = (with_plan(sized.filter("size > 0"), open_ones).filter(F.col("size") < 2 * F.col("budget")).filter(~_once_more())
                  .groupBy("of", "place").agg(F.sum("size").alias("words"), F.first("budget").alias("limit")))
        nearest = F.min(F.struct(F.abs(F.col("limit") - F.col("words")).alias("missed"), "place", "words"))
        found = places.filter(F.col("words") < 2 * F.col("limit")).groupBy(F.col("of").alias("source")).agg(nearest.alias("next"))
        limits = stored(limits.join(found, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "of", "whole", "spans", (F.col("budget") - F.coalesce("next.words", "budget")).alias("budget"), "tolerance",
            F.when(F.col("next").isNull(), F.col("also")).otherwise(F.concat("also", F.array("next.place"))).alias("also")), "mix-plan")
    return limits


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
