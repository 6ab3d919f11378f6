"""Ranked search of a corpus for the terms of query texts, scoring equal documents once.

Only the query terms matter to a score, so each document is reduced to its bag: how often it has each
query term, and how long it is next to the average.  Documents whose bag and length measure are the same
have the same score for every query.  They are grouped by hash and compared in full, each class is scored
once, and the members of the best classes are listed by doc_id.

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.  Rare terms weigh
more, repeats in a document count less and less, and long documents count a little less.  All weights are
whole numbers, so that ranks are the same on every run.

Queries are worked on in blocks of bounded size, each against all documents; a small query table is one block.

A null text has no terms, and a document or query without terms is in no result.  Documents without doc_id
count for the statistics and come last among equal scores.  Repeated documents rank one after the other;
repeated queries count once, and queries that share only their item_id are ranked each by itself.  Only the
columns doc_id, item_id and text are used.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossframe.llm.tables import read_table, stored

TOP = 20
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Query texts of about so many bytes are searched for in one pass over the documents.
BLOCK_BYTES = 4 << 20
#: About so many scores, or term matches, are worked on at once.
SCORES_AT_ONCE = 1 << 20
#: Up to so many winning classes are broadcast; more are joined by key.
BROADCAST_CLASSES = 50_000
NO_ID = 2**63 - 1


def terms(text: bytes | None) -> list[bytes]:
    return TERM.findall(text.lower()) if text else []


def _bags(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, bag): a document's number of terms, and its query terms as pairs of number and count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, bags = [], []
            for text in batch.column("text").cast(pa.binary()):
                found = terms(text.as_py())
                bag = sorted((numbers[term], n) for term, n in Counter(found).items() if term in numbers)
                lengths.append(len(found))
                bags.append(np.array(bag, dtype=np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(bags, pa.binary())], ["doc_id", "n", "bag"])

    return docs.mapInArrow(count, "doc_id long, n long, bag binary").filter("n > 0")


def _document_counts(bags: DataFrame, size: int) -> np.ndarray:
    """In how many documents each query term is."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("bag").to_pylist()), dtype=np.int32)[::2], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "n"])

    counts = bags.select("bag").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(size, dtype=np.int64)
    found[counts.column("term").to_numpy()] = counts.column("n").to_numpy()
    return found


class QueryTerms:
    """Numbers for the distinct terms of some queries, and for each term the queries that hold it and how often."""

    def __init__(self, texts: list[bytes]):
        counts = [Counter(terms(text)) for text in texts]
        self.numbers = {term: number for number, term in enumerate(sorted(set().union(*counts)))}
        held = sorted((self.numbers[term], query, n) for query, bag in enumerate(counts) for term, n in bag.items())
        term, self.query, self.times = np.array(held, dtype=np.int64).reshape(-1, 3).T
        self.bounds = np.searchsorted(term, np.arange(len(self.numbers) + 1))
        self.queries = len(texts)

    def slices(self, bags: list[np.ndarray]) -> Iterator[slice]:
        """Consecutive bags of which the scores and the term matches are not too many to hold at once."""
        matches = [self.queries + int((self.bounds[bag[:, 0] + 1] - self.bounds[bag[:, 0]]).sum()) for bag in bags]
        start, held = 0, 0
        for at, more in enumerate(matches):
            if held and held + more > SCORES_AT_ONCE:
                yield slice(start, at)
                start, held = at, 0
            held += more
        yield slice(start, len(bags))

    def scores(self, bags: list[np.ndarray], measures: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The score of each bag for each query."""
        term, times = np.concatenate([*bags, np.zeros((0, 2), dtype=np.int32)]).astype(np.int64).T
        owner = np.repeat(np.arange(len(bags)), [len(bag) for bag in bags])
        worth = weights[term] * (10**9 * times // (1000 * times + 12 * measures[owner]))
        found = self.bounds[term + 1] - self.bounds[term]
        at = np.arange(found.sum()) + np.repeat(self.bounds[term] - np.cumsum(found) + found, found)
        total = np.zeros(len(bags) * self.queries, dtype=np.int64)
        np.add.at(total, np.repeat(owner * self.queries, found) + self.query[at], np.repeat(worth, found) * self.times[at])
        return total.reshape(len(bags), self.queries)


def _best_classes(classes: DataFrame, queries: QueryTerms, weights: np.ndarray, top: int) -> DataFrame:
    """(query, score, first_id, m, bag): each task's ``top`` classes of every query."""
    def first(found: pa.Table) -> pa.Table:
        found = found.sort_by([("query", "ascending"), ("score", "descending"), ("first_id", "ascending")])
        query = found.column("query").to_numpy()
        return found.filter(pa.array(np.arange(len(query)) - np.searchsorted(query, query) < top))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least = None, np.ones(queries.queries, dtype=np.int64)
        for batch in batches:
            bags = [np.frombuffer(bag, dtype=np.int32).reshape(-1, 2) for bag in batch.column("bag").to_pylist()]
            for part in queries.slices(bags):
                scores = queries.scores(bags[part], batch.column("m").to_numpy()[part], weights)
                rows, query = np.nonzero(scores >= least)
                found = pa.Table.from_batches([batch]).slice(part.start).take(pa.array(rows))
                found = found.append_column("query", pa.array(query)).append_column("score", pa.array(scores[rows, query]))
                best = first(pa.concat_tables([best, found]) if best else found)
                full = np.flatnonzero(np.bincount(best.column("query").to_numpy(), minlength=queries.queries) == top)
                last = np.searchsorted(best.column("query").to_numpy(), full, side="right") - 1
                least[full] = best.column("score").to_numpy()[last]
        if best:
            yield from best.select(["query", "score", "first_id", "m", "bag"]).combine_chunks().to_batches()

    return classes.mapInArrow(score, "query long, score long, first_id long, m long, bag binary")


def _search(docs: DataFrame, queries: QueryTerms, top: int) -> DataFrame:
    """(query, rank, doc_id, score) for the queries of one block."""
    bags = stored(_bags(docs, queries.numbers), "query-term-bags")
    n_docs, n_terms = bags.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in _document_counts(bags, len(queries.numbers))], dtype=np.int64)
    measure = F.expr(f"75 + cast(cast(25 * n as decimal(19, 0)) * {n_docs} div {n_terms} as long)")
    bags = bags.filter(F.length("bag") > 0).select("doc_id", measure.alias("m"), "bag")

    classes = bags.groupBy("m", "bag").agg(F.min("doc_id").alias("first_id"))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "first_id", "m", "bag")
    best = (_best_classes(classes, queries, weights, top).withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top))
    best = stored(best.select("query", "score", "m", "bag"), "best-classes")
    # Each class before a document's own holds one that ranks before it, so that no other class is needed;
    # nor is any member beyond the first few.
    winners = best.select("m", "bag").distinct()
    few = best.count() <= BROADCAST_CLASSES
    members = bags.join(F.broadcast(winners) if few else winners, ["m", "bag"], "left_semi")
    members = members.withColumn("rank", F.row_number().over(Window.partitionBy("m", "bag").orderBy("doc_id"))).filter(F.col("rank") <= top).drop("rank")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (best.join(members, ["m", "bag"]).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("query", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def best_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of each query text, ranks counting from 1."""
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    queries = queries.select("item_id", F.col("text").cast("string").alias("text")).filter("text is not null").distinct()
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks, results = max(1, math.ceil(size / BLOCK_BYTES)), []
    for block in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        ids = spark.createDataFrame([(number, row["item_id"]) for number, row in enumerate(rows)], f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        found = _search(docs, QueryTerms([row["text"].encode() for row in rows]), top)
        results.append(found.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, results)


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that best match each benchmark item."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
