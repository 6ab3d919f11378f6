"""Removal of repeated byte strings by a depth-limited radix sort of suffixes.

Only the first ``width`` bytes of a suffix matter: suffixes that agree on them are exactly the
repeated strings.  The sort goes from the most significant digit to the least, and after every
pass groups of one drop out.

1. The first digit is a run of ``GRAM`` bytes.  Of every ``width`` bytes, the run with the smallest
   hash is the string's anchor, wherever the string lies; neighbouring strings share it, so this pass
   orders one entry for about thirty suffixes instead of each.
2. The second digit is all text of the strings that share the anchor.  Where an earlier document
   has the same, all of them are repeats.
3. Where an anchor has several such texts, the strings of one copy of each are ordered in full.

Repeats within one document are found inside it.  A string counts as a repeat when it also starts in
a document with a smaller doc_id, or earlier in the same one; every byte it covers goes.

Null and empty texts have no bytes.  A row without doc_id only loses what it repeats itself, and rows
with equal doc_id do not repeat each other.  Columns other than doc_id and text are ignored.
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

WIDTH = 100
GRAM = 40
PLACE = np.uint64((1 << 32) - 1)


class _Strings:
    """The strings of ``width`` bytes of some texts, grouped into stretches with one anchor."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, width: int, gram: int, anchors_only: bool = False):
        grams, *strings = ta.run_hashes(ta.BYTE_HASH[data], gram, *[] if anchors_only else [width])
        self.whole = ta.whole_runs(bounds, width)
        # The place in the low half lets one sliding minimum find both the hash and where it is.
        least = grams & ~PLACE | np.arange(len(grams), dtype=np.uint64)
        reach, span = width - gram + 1, 1
        while span < reach:
            step = min(span, reach - span)
            least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
            span += step
        anchors = (least & PLACE).astype(np.int64)
        new = self.whole.copy()
        new[1:] &= ~self.whole[:-1] | (anchors[1:] != anchors[:-1])
        self.first = np.flatnonzero(new)
        last = self.whole.copy()
        last[:-1] &= ~self.whole[1:] | new[1:]
        self.last = np.flatnonzero(last)
        self.anchors = grams[anchors[self.first]]
        self.bounds = np.searchsorted(self.first, bounds)
        if anchors_only:
            return
        self.strings = strings[0]
        # The first and the last string of a stretch cover all its bytes.
        self.texts = ta.mix(self.strings[self.first] * np.uint64(3) + ta.mix(self.strings[self.last])
                            + (self.last - self.first).astype(np.uint64))

    def members(self, stretches: np.ndarray) -> np.ndarray:
        """Marks the strings of the marked stretches."""
        steps = np.zeros(len(self.strings) + 1, dtype=np.int64)
        steps[self.first[stretches]] += 1
        steps[self.last[stretches] + 1] -= 1
        return np.cumsum(steps)[:-1] > 0


def drop_repeated_strings(docs: DataFrame, width: int = WIDTH, gram: int = GRAM) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans): the bytes left, and how many maximal runs went."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch], anchors_only: bool = False) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, _Strings]]:
        for batch in batches:
            for rows, data, bounds in ta.text_slices(batch):
                yield rows, data, bounds, _Strings(data, bounds, width, gram, anchors_only)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _, found in cut(batches, anchors_only=True):
            yield ta.hash_rows(rows, found.bounds, found.anchors, np.ones(len(found.first), dtype=bool))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _, found in cut(batches):
            wanted = ta.listed(rows, found.bounds, found.anchors)
            part = ta.hash_rows(rows, found.bounds, found.texts, wanted)
            yield part.append_column("anchor", pa.array(found.anchors[wanted].view(np.int64)))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, bounds, found in cut(batches):
            yield ta.hash_rows(rows, bounds, found.strings, found.members(ta.listed(rows, found.bounds, found.texts)))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds, found in cut(batches):
            repeats = found.members(ta.listed(rows, found.bounds, found.texts, "stretches"))
            repeats |= ta.listed(rows, bounds, found.strings, "strings") & found.whole
            repeats[_again(found.strings, found.whole, bounds)] = True
            gone = np.zeros(len(data), dtype=bool)
            gone[:len(repeats)] = repeats
            gone = ta.spread(gone, width - 1, 0)
            copies = np.asarray(rows.column("is_copy").fill_null(False)) & (np.diff(bounds) >= width)
            yield _kept(rows, data, bounds, gone | np.repeat(copies, np.diff(bounds)))

    keyed = docs.filter("doc_id is not null and text is not null")
    copies = in_earlier_documents(keyed.select(F.xxhash64("text").alias("hash"), "doc_id")).select("doc_id", F.lit(True).alias("is_copy"))
    shared = in_other_rows(keyed.mapInArrow(anchors, "hash long, doc_id long"))
    searched = keyed.join(shared, "doc_id").join(copies, "doc_id", "left_anti")
    texts = stored(searched.mapInArrow(stretches, "hash long, doc_id long, anchor long"), "stretches")
    repeated_texts = in_earlier_documents(texts.select("hash", "doc_id"))

    one_each = texts.groupBy("anchor", "hash").agg(F.min("doc_id").alias("doc_id"))
    several = stored(one_each.groupBy("anchor").count().filter("count > 1").select("anchor"), "anchors")
    open_texts = one_each.join(several, "anchor").groupBy("doc_id").agg(F.collect_set("hash").alias("hashes"))
    repeated = in_earlier_documents(stored(keyed.join(open_texts, "doc_id").mapInArrow(strings, "hash long, doc_id long"), "strings"))
    return (docs.join(repeated_texts.withColumnRenamed("hashes", "stretches"), "doc_id", "left")
            .join(repeated.withColumnRenamed("hashes", "strings"), "doc_id", "left").join(copies, "doc_id", "left")
            .mapInArrow(strip, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))


def _again(strings: np.ndarray, whole: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where strings start that also start earlier in the same text."""
    at = np.flatnonzero(whole)
    owned = strings[at] + ta.mix(np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))[at])
    ordered = np.sort(owned)
    doubles = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(doubles):
        return doubles.astype(np.int64)
    # A small table of their low bits leaves few places to look at closely.
    marks = np.zeros(1 << 16, dtype=bool)
    marks[doubles & np.uint64(0xFFFF)] = True
    near = np.flatnonzero(marks[owned & np.uint64(0xFFFF)])
    near = near[np.isin(owned[near], doubles)]
    _, first = np.unique(owned[near], return_index=True)
    return at[np.delete(near, first)]


def _kept(rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray, gone: np.ndarray) -> pa.RecordBatch:
    before = np.concatenate([[False], gone[:-1]]) if len(gone) else gone
    before[bounds[:-1][bounds[:-1] < len(gone)]] = False
    removed, spans = [np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds]) for marks in (gone, gone & ~before)]
    left = np.concatenate([[0], np.cumsum(~gone)])[bounds].astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id"), kept, pa.array(np.diff(bounds), pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
        ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 100-byte strings that start earlier, as counts and a digest."""
    kept = drop_repeated_strings(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
