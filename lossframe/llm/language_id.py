"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (one to three letters, with word edges) in
order.  A document is compared with each language by how far out of place its own most
frequent n-grams are in that language's profile; an n-gram missing there counts as the
farthest.  The nearest language wins, ties going to the first name in order.

Profiles count all n-grams of all labelled documents outside the held-out fold.  Texts that are
null or hold no letter are ``und`` with score 0; so is every text when there is nothing to learn
from.  Columns other than doc_id, text and (for learning) lang are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossframe.llm.tables import read_table

PROFILE_SIZE = 400
UNKNOWN = "und"
EDGE = np.uint64(0x1FFFFF)
SLICE_CHARS = 1 << 19


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: itself if it is a letter, else the word edge."""
    points = np.arange(0x110000, dtype=np.uint64)
    points[[not chr(i).isalpha() for i in range(0x110000)]] = EDGE
    return points


def _ngrams(text: str) -> np.ndarray:
    """All n-grams of one to three letters, packed 21 bits a letter; none spans two words."""
    codes = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    edge = codes == EDGE
    keep = ~edge
    keep[1:] |= ~edge[:-1]
    keep[0] = True
    codes, edge = codes[keep], edge[keep]
    two = codes[:-1] | codes[1:] << np.uint64(21)
    three = two[:-1] | codes[2:] << np.uint64(42)
    return np.concatenate([codes[~edge], two[~(edge[:-1] & edge[1:])], three[~edge[1:-1]]])


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each value of ``lang``, most frequent first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                held = waiting.setdefault(lang, [])
                held.append(_ngrams(text.as_py()))
                if sum(map(len, held)) > SLICE_CHARS:
                    yield _counted(lang, waiting.pop(lang))
            for lang, held in waiting.items():
                yield _counted(lang, held)

    counts = (labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
              .filter("text is not null and lang is not null")
              .mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size).collect()
    profiles: dict[str, list[int]] = {}
    for row in sorted(top, key=lambda row: (row["lang"], row["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def _counted(lang: str, held: list[np.ndarray]) -> pa.RecordBatch:
    grams, n = np.unique(np.concatenate(held), return_counts=True)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n, pa.int64())],
        ["lang", "gram", "n"])


def predict_language(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with two more columns, lang_pred and score (1: same order, 0: nothing in common)."""
    names = list(profiles)

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sorted_grams = [np.argsort(np.array(grams, dtype=np.uint64)) for grams in profiles.values()]
        tables = [(np.array(grams, dtype=np.uint64)[order], order) for grams, order in zip(profiles.values(), sorted_grams)]
        for batch in texts:
            found = [_nearest(text.as_py(), tables, size) for text in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([UNKNOWN if i is None else names[i] for i, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], ["lang_pred", "score"])

    guess = F.arrow_udf(predict, "lang_pred string, score double")
    return docs.withColumn("_guess", guess(F.col("text").cast("string"))).withColumns(
        {"lang_pred": F.col("_guess.lang_pred"), "score": F.col("_guess.score")}).drop("_guess")


def _nearest(text: str | None, tables: list[tuple[np.ndarray, np.ndarray]], size: int) -> tuple[int | None, float]:
    grams = _ngrams(text or "")
    if not len(grams) or not tables:
        return None, 0.0
    grams, counts = np.unique(grams, return_counts=True)
    grams = grams[np.argsort(-counts, kind="stable")[:size]]
    places, best = np.arange(len(grams)), (None, -1.0)
    for i, (known, ranks) in enumerate(tables):
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        away = np.where(known[at] == grams, np.minimum(np.abs(ranks[at] - places), size), size)
        score = 1.0 - float(away.mean()) / size
        if score > best[1]:
            best = (i, score)
    return best


def held_out(divisor: int, remainder: int):
    """Whether a document belongs to the held-out fold, by the checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % divisor == remainder


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three of four folds."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(4, 2))
    profiles = learn_profiles(docs.filter(~F.col("held_out")))
    return predict_language(docs.select("doc_id", "held_out", "text"), profiles).drop("text")
