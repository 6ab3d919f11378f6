"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Components are scaled and rounded down to integers, and a row's score is its exact inner product with
the anchor.  An anchor's positives are its highest-scoring other rows of the same label.  The negatives
of a positive are the highest-scoring rows of other labels whose score lies in a window, given as a share
of the positive's score: near enough to be hard, far enough not to be a missed match.

Scores come from a matrix product in a residue number system.  Both matrices are reduced modulo a few
primes below 1024; a product of residues over 64 components stays below 2**24, where float32 is exact.
The residues of a product are put together again by Chinese remaindering.  The largest vector decides how
many primes are needed.

Rows and anchors are dealt into blocks, and each task multiplies one block of both.  It keeps only the
best few rows of each anchor, so that what leaves it is small.  Rows are multiplied twice: once to find
the positives, and once to find what lies in their windows.

Rows without id or label, null vectors, and vectors with a null or non-finite component take no part;
nor do vectors so long that a score might not fit 64 bits.  Vectors of different lengths are not compared.
Every other row counts as itself, also if it repeats another: it may be that one's positive, and a repeated
anchor has its results repeated.  Equal scores are ordered by id.  Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossframe.llm.tables import read_table, stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
WINDOW_PERCENT = (50, 95)
#: The largest primes below 1024; all seven together tell any two 64-bit numbers apart.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
#: So many products of two residues can be added exactly in float32.
EXACT_TERMS = 64
#: A block holds about so many vector components.
BLOCK_VALUES = 1 << 22
#: Small tables are cut into blocks of at least so many rows, to keep all cores busy.
LEAST_BLOCK = 2048
#: Squared length from which a score might not fit 64 bits.
LONGEST = 2.0**62
COLUMNS = ("row", "vec_id", "label", "vector")
#: So many scores are worked on at once.
SCORES_AT_ONCE = 1 << 21


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Integers in float32 or float64, reduced modulo ``prime`` to the nearest residue to 0."""
    return values - prime * np.rint(values * values.dtype.type(1 / prime))


class ResidueMatrix:
    """Rows of integers as residues modulo the first few of PRIMES."""

    def __init__(self, values: np.ndarray, primes: int):
        self.parts = []
        for prime in PRIMES[:primes]:
            residues = np.mod(values, prime)
            self.parts.append(np.where(residues > prime // 2, residues - prime, residues).astype(np.float32))

    def rows(self, part: slice | np.ndarray) -> ResidueMatrix:
        chosen = object.__new__(ResidueMatrix)
        chosen.parts = [residues[part] for residues in self.parts]
        return chosen

    def scores(self, other: ResidueMatrix) -> np.ndarray:
        """The exact inner product of each own row with each row of ``other``."""
        total, digits, scale = np.int64(0), [], 1
        for prime, a, b in zip(PRIMES, self.parts, other.parts):
            product = np.zeros((len(a), len(b)), dtype=np.float32)
            for at in range(0, a.shape[1], EXACT_TERMS):
                product = centred(product + centred(a[:, at:at + EXACT_TERMS] @ b[:, at:at + EXACT_TERMS].T, prime), prime)
            # Mixed-radix digits: each one is what the earlier ones leave open modulo its prime.
            for earlier, digit in zip(PRIMES, digits):
                inverse = centred(np.float32(pow(earlier, -1, prime)), prime)
                product = centred(centred(product - digit, prime) * inverse, prime)
            digits.append(product)
            total = total + product.astype(np.int64) * np.int64(scale)
            scale *= prime
        return total


def primes_needed(largest_score: float) -> int:
    """How many primes tell apart all scores up to this one, of either sign."""
    needed = 1
    while needed < len(PRIMES) and math.prod(PRIMES[:needed]) < 4 * largest_score + 4:
        needed += 1
    return needed


def best(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, highest first; of equal ones, the first."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        above = np.flatnonzero(scores > least)
        places = np.concatenate([above, np.flatnonzero(scores == least)[:count - len(above)]])
    else:
        places = np.arange(len(scores))
    return places[np.argsort(-scores[places], kind="stable")]


class Block:
    """The rows of an Arrow table, ordered by label and id, with their vectors as residues."""

    def __init__(self, table: pa.Table, primes: int):
        self.table = table.sort_by([("label", "ascending"), ("vec_id", "ascending"), ("row", "ascending")])
        self.row, self.vec_id, self.label = (self.table.column(name).to_numpy() for name in ("row", "vec_id", "label"))
        values = self.table.column("vector").combine_chunks().flatten().to_numpy()
        self.vectors = ResidueMatrix(values.reshape(len(table), -1), primes)


def _scored(anchors: Block, places: np.ndarray, vectors: ResidueMatrix, rows: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each of the anchors at ``places`` with its scores for all ``rows``, a bounded number at once."""
    step = max(1, SCORES_AT_ONCE // rows)
    for at in range(0, len(places), step):
        yield from zip(places[at:at + step], anchors.vectors.rows(places[at:at + step]).scores(vectors))


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    """One table of all the parts found, each a single anchor's: its columns are arrays or one value for all."""
    parts = [np.broadcast_arrays(*part) for part in found]
    columns = [np.concatenate(column) for column in zip(*parts)] or [np.zeros(0, dtype=np.int64)] * len(names)
    return pa.table({name: column.astype(np.int64) for name, column in zip(names, columns)})


def _positives(anchors: Block, rows: Block, count: int) -> list[tuple]:
    """The ``count`` best other rows of each anchor's own label."""
    found = []
    for label in np.intersect1d(anchors.label, rows.label):
        own = slice(np.searchsorted(rows.label, label), np.searchsorted(rows.label, label, side="right"))
        ids, row = rows.vec_id[own], rows.row[own]
        for anchor, scores in _scored(anchors, np.flatnonzero(anchors.label == label), rows.vectors.rows(own), len(ids)):
            top = best(scores, count + 1)
            top = top[row[top] != anchors.row[anchor]][:count]
            found.append((anchors.row[anchor], anchors.vec_id[anchor], scores[top], ids[top], row[top]))
    return found


def _negatives(anchors: Block, rows: Block, count: int, window_percent: tuple[int, int]) -> list[tuple]:
    """For each of an anchor's positive scores, the ``count`` best rows of other labels within its window."""
    positives, found = anchors.table.column("scores").to_pylist(), []
    order = np.lexsort((rows.row, rows.vec_id))
    ids, row, label = rows.vec_id[order], rows.row[order], rows.label[order]
    for anchor, scores in _scored(anchors, np.arange(len(anchors.row)), rows.vectors.rows(order), len(ids)):
        low, high = window_percent
        windows = [(-(-low * score // 100), high * score // 100, score) for score in positives[anchor]]
        near = np.flatnonzero((scores >= min(windows)[0]) & (scores <= max(window[1] for window in windows)) & (label != anchors.label[anchor]))
        for least, most, score in windows:
            within = near[(scores[near] >= least) & (scores[near] <= most)]
            top = within[best(scores[within], count)]
            found.append((anchors.row[anchor], score, scores[top], ids[top], row[top]))
    return found


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window_percent: tuple[int, int] = WINDOW_PERCENT, scale: int = SCALE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows of
    ``vectors`` (vec_id, embedding, label) that ``is_anchor`` holds for; ranks count from 1."""
    rows = _prepared(vectors, is_anchor, scale)
    counts = rows.agg(F.count("*").alias("rows"), F.sum(F.col("is_anchor").cast("int")).alias("anchors"),
                      F.max("length").alias("length"), F.max(F.size("vector")).alias("size")).first()
    primes = primes_needed(counts["length"] or 0)
    most = max(1, BLOCK_VALUES // max(1, counts["size"] or 0))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(1, math.ceil(counts["rows"] / most), min(2 * cores, counts["rows"] // LEAST_BLOCK))
    anchor_blocks = max(1, math.ceil((counts["anchors"] or 0) / most))

    def in_blocks(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side.  Both sides must number
        their blocks in the same type: Spark deals an int and a long to different tasks."""
        return (table.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))))

    def compared(anchors: DataFrame, search: Callable[[Block, Block], list[tuple]], names: list[str]) -> DataFrame:
        def search_blocks(anchors: pa.Table, rows: pa.Table) -> pa.Table:
            return _table(search(Block(anchors, primes), Block(rows, primes)) if len(anchors) and len(rows) else [], names)

        keys = ["size", "row_block", "anchor_block"]
        left = in_blocks(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).withColumn("size", F.size("vector"))
        right = in_blocks(rows.select(*COLUMNS), "row_block", row_blocks, "anchor_block", anchor_blocks).withColumn("size", F.size("vector"))
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search_blocks, ", ".join(f"{name} long" for name in names))

    def first(found: DataFrame, keys: list[str], score: str, name: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), f"{name}_id", name)
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    # New names keep Spark from taking both sides of the comparison for the same columns.
    anchors = rows.filter("is_anchor").select(*[F.col(name).alias(name) for name in COLUMNS])
    near = compared(anchors, lambda a, b: _positives(a, b, positives), ["anchor", "anchor_id", "positive_score", "positive_id", "positive"])
    near = stored(first(near, ["anchor"], "positive_score", "positive", positives).drop("rank"), "positives")
    scores = near.groupBy(F.col("anchor").alias("row")).agg(F.collect_set("positive_score").alias("scores"))
    hard = compared(anchors.join(scores, "row"), lambda a, b: _negatives(a, b, negatives, window_percent),
                    ["anchor", "positive_score", "negative_score", "negative_id", "negative"])
    hard = first(hard, ["anchor", "positive_score"], "negative_score", "negative", negatives)
    return near.join(hard, ["anchor", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _prepared(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """The rows that take part, numbered, with integer vectors and their squared length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                           F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
            .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .withColumn("vector", F.transform("embedding", lambda x: F.floor(x * scale)))
            .withColumn("length", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)).filter(F.col("length") < LONGEST))
    return stored(rows.select(F.monotonically_increasing_id().alias("row"), "vec_id", "label", F.col("vector").cast("array<int>").alias("vector"),
                              "length", "is_anchor"), "integer-vectors")


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh label is moved on by one, as noise."""
    vectors = read_table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    found = mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)
    return found.withColumn("rank", F.col("rank").cast("int"))
