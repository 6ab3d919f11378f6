"""Removal of long word passages that an earlier document already has.

A window is ``window`` consecutive words.  Any two equal windows, wherever they start, hold
two equal shorter runs whose positions both lie in a difference cover: a few residues modulo
``period`` whose differences give every residue.  So the search hashes runs at cover
positions only (about a fifth of all words), finds those that several documents share, and
hashes full windows just around them.  A window counts as a repeat when a document with a
smaller doc_id has it as well; every word it covers goes.

Null and empty texts have no words.  A row without doc_id has no place in the order: it is
kept whole and makes nothing else a repeat.  Rows with equal doc_id never repeat each other.
Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossframe.llm import token_arrays as ta
from lossframe.llm.shared_hashes import in_earlier_documents, in_other_rows
from lossframe.llm.tables import read_table, stored

WINDOW = 50
PERIOD = 31
#: Every residue modulo 31 is the difference of two of these.
COVER = (1, 5, 11, 24, 25, 27)


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, period: int = PERIOD,
                           cover: tuple[int, ...] = COVER) -> DataFrame:
    """(doc_id, text, n_words, n_removed): each document's kept words, joined by one space."""
    if window < period or {(a - b) % period for a in cover for b in cover} != set(range(period)):
        raise ValueError("cover must be a difference cover of a period no longer than the window")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    width = window - period + 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, hashes, bounds in _hashed(batches):
            (runs,), inside = ta.run_hashes(hashes, width), ta.whole_runs(bounds, width)
            yield ta.hash_rows(rows, bounds, runs, inside & _at_cover(bounds, len(runs), period, cover))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, hashes, bounds in _hashed(batches):
            (runs, full), inside = ta.run_hashes(hashes, width, window), ta.whole_runs(bounds, width)
            found = ta.listed(rows, bounds, runs) & inside & _at_cover(bounds, len(runs), period, cover)
            # A window starts at most period - 1 words before an anchor that it holds.
            near = ta.spread(found, 0, period - 1)[:len(full)]
            yield ta.hash_rows(rows, bounds, full, near & ta.whole_runs(bounds, window))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, text_bounds in ta.text_slices(batch):
                starts, ends, bounds = ta.find_words(data, text_bounds)
                full, = ta.run_hashes(ta.word_hashes(data, starts, ends), window)
                repeat = ta.listed(rows, bounds, full) & ta.whole_runs(bounds, window)
                gone = np.zeros(len(starts), dtype=bool)
                gone[:len(repeat)] = repeat
                gone = ta.spread(gone, window - 1, 0)
                whole = np.asarray(rows.column("is_copy").fill_null(False)) & (np.diff(bounds) >= window)
                gone |= np.repeat(whole, np.diff(bounds))
                yield _kept(rows, data, starts, ends, bounds, gone)

    keyed = docs.filter("doc_id is not null and text is not null")
    # A text that an earlier document has word for word needs no search.
    copies = in_earlier_documents(keyed.select(F.xxhash64("text").alias("hash"), "doc_id")).select("doc_id", F.lit(True).alias("is_copy"))
    shared = in_other_rows(keyed.mapInArrow(anchors, "hash long, doc_id long"))
    searched = keyed.join(shared, "doc_id").join(copies, "doc_id", "left_anti")
    repeats = in_earlier_documents(stored(searched.mapInArrow(windows, "hash long, doc_id long"), "windows"))
    return docs.join(repeats, "doc_id", "left").join(copies, "doc_id", "left").mapInArrow(
        strip, "doc_id long, text string, n_words long, n_removed long")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for rows, data, text_bounds in ta.text_slices(batch):
            starts, ends, bounds = ta.find_words(data, text_bounds)
            yield rows, ta.word_hashes(data, starts, ends), bounds


def _at_cover(bounds: np.ndarray, count: int, period: int, cover: tuple[int, ...]) -> np.ndarray:
    """Which words, counted from the start of their text, are at a cover position."""
    chosen = np.zeros(period, dtype=bool)
    chosen[list(cover)] = True
    position = np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))
    return chosen[position % period][:count]


def _kept(rows: pa.RecordBatch, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
          bounds: np.ndarray, gone: np.ndarray) -> pa.RecordBatch:
    raw, texts, removed = data.tobytes(), [], []
    for first, last in zip(bounds[:-1], bounds[1:]):
        left = np.flatnonzero(~gone[first:last]) + first
        texts.append(b" ".join([raw[a:b] for a, b in zip(starts[left].tolist(), ends[left].tolist())]))
        removed.append(int(last - first) - len(left))
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()),
         pa.array(np.diff(bounds), pa.int64()), pa.array(removed, pa.int64())],
        ["doc_id", "text", "n_words", "n_removed"])


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 50-word passages of earlier ones, as counts and a digest
    of the kept words."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
