"""Removal of lines that repeat an earlier line, by an exact set-similarity join.

A line is the set of its words.  Two lines match when the Jaccard similarity of their sets is at
least ``similarity``; a line goes when any earlier one (by doc_id, then line number) matches it.

Lines with equal sets are one entry, standing at its first line.  The words of an entry are ordered
by rarity, and a match must share a word among the rarest of both: only those are joined.  A pair is
dropped before its sets are compared when its sizes differ too much, when too many words come before
the shared one, or when 128 parity bits of the two sets already differ in more places than the sets may.

Large groups of near copies are settled first: each of their entries is compared with the group's
earliest, found by the smallest hashes of their words.  Only entries still unmatched look for others.

Rarity comes from word counts in about a million hash buckets over all texts.  It only decides how much is
compared, never what matches.

Null and empty texts have no lines, and lines without words always stay.  A row without doc_id is
left as it is and makes no line a repeat.  Rows with equal doc_id count as one document whose equally
numbered lines do not repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossframe.llm import token_arrays as ta
from lossframe.llm.tables import read_table, stored

SIMILARITY = 0.8
BUCKETS = 1 << 20
#: Lists of up to so many line numbers in all are broadcast; longer ones are joined by key.
BROADCAST_LINES = 1_000_000
#: Entries that share a smallest hash with more others than this are compared with the earliest first.
LARGE_GROUP = 16
LINE_BLOCK = 1 << 17
#: The columns of parity bits.
PARITY = ("bits", "more_bits")


def _bucket_ranks(docs: DataFrame) -> np.ndarray:
    """For every hash bucket of words, its place from the rarest to the most frequent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, data, bounds in ta.text_slices(batch):
                starts, ends, _ = ta.find_words(data, bounds)
                total += np.bincount((ta.word_hashes(data, starts, ends) & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = (docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(BUCKETS, dtype=np.int64)
    total[counts.column("bucket").to_numpy()] = counts.column("n").to_numpy()
    ranks = np.empty(BUCKETS, dtype=np.uint64)
    ranks[np.argsort(total, kind="stable")] = np.arange(BUCKETS, dtype=np.uint64)
    return ranks


def _line_sets(data: np.ndarray, bounds: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, line, words, word_bounds) of the lines that have words: each line's distinct words,
    rarest first, as numbers of 47 bits: the bucket's rank and 27 bits of the word's hash."""
    breaks = np.flatnonzero(data == ord("\n"))
    starts, ends, _ = ta.find_words(data, bounds)
    hashes = ta.word_hashes(data, starts, ends)
    words = ranks[(hashes & np.uint64(BUCKETS - 1)).astype(np.int64)] << np.uint64(27) | hashes >> np.uint64(37)
    # Lines are numbered through all texts of the slice; a new text starts a new line.
    line = np.searchsorted(breaks, starts) + np.searchsorted(bounds, starts, side="right") - 1
    sets, owners = [], []
    for at in range(0, int(line[-1]) + 1 if len(line) else 0, LINE_BLOCK):
        part = slice(*np.searchsorted(line, [at, at + LINE_BLOCK]))
        packed = np.unique((line[part] - at).astype(np.uint64) << np.uint64(47) | words[part])
        sets.append(packed & np.uint64((1 << 47) - 1))
        owners.append((packed >> np.uint64(47)).astype(np.int64) + at)
    if not sets:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(3)) + (np.zeros(1, dtype=np.int64),)
    owners = np.concatenate(owners)
    first = np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1]]))
    numbers = owners[first]
    begins = np.searchsorted(breaks, bounds[:-1]) + np.arange(len(bounds) - 1)
    row = np.searchsorted(begins, numbers, side="right") - 1
    return row, numbers - begins[row], np.concatenate(sets), np.append(first, len(owners))


def _overlap_needed(similarity: float, size: Column, other: Column) -> Column:
    return F.ceil(similarity / (1 + similarity) * (size + other) - 1e-9)


def _with_lists(docs: DataFrame, lines: DataFrame, name: str, how: str = "left") -> DataFrame:
    """``docs`` with the numbers of each document's ``lines`` (doc_id, line) as the array ``name``."""
    lists = stored(lines.groupBy("doc_id").agg(F.collect_set(F.col("line").cast("long")).alias(name)), name)
    few = (lists.agg(F.sum(F.size(name))).first()[0] or 0) <= BROADCAST_LINES
    return docs.join(F.broadcast(lists) if few else lists, "doc_id", how)


def _parity_bits(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Some words of 64 bits for each set: every member flips one of all the bits."""
    bits, word = np.uint64(1) << (hashes >> np.uint64(58)), (hashes >> np.uint64(32) & np.uint64(0xFFFF)) % np.uint64(len(PARITY))
    return [np.bitwise_xor.reduceat(np.where(word == n, bits, np.uint64(0)), first[:-1]).view(np.int64) for n in range(len(PARITY))]


def _rarest(hashes: np.ndarray, first: np.ndarray, similarity: float) -> pa.ListArray:
    """For each set, 32 bits of the hash of each word by which it must be found: a match leaves at most
    size - ceil(similarity * size) words unshared."""
    sizes = np.diff(first)
    kept = sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1
    ends = np.cumsum(kept)
    words = hashes[np.arange(ends[-1]) + np.repeat(first[:-1] - ends + kept, kept)]
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(words.astype(np.uint32).view(np.int32)))


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, line): the lines, numbered from 0, that repeat an earlier one."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.filter("doc_id is not null and text is not null")
    ranks = _bucket_ranks(docs)

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for rows, data, bounds in ta.text_slices(batch):
                row, line, words, first = _line_sets(data, bounds, ranks)
                if len(row):
                    yield rows, np.searchsorted(row, np.arange(len(rows) + 1)), rows.column("doc_id").take(pa.array(row)), line, words, first

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each line with a hash of its set, its parity bits, its rarest words, and two groups: each the smallest word by two orders, and the rough size."""
        for _, _, ids, line, words, first in sets_of(batches):
            hashes, sizes = ta.mix(words), np.diff(first)
            band = np.floor(np.log(sizes) / -np.log(similarity)).astype(np.uint64)
            keys = [ta.mix(np.add.reduceat(hashes, first[:-1]) + sizes.astype(np.uint64))]
            least = [np.minimum.reduceat(hashes * np.uint64(pow(ta.BASE, n, ta.WORD)), first[:-1]) for n in range(4)]
            keys += [ta.mix(ta.mix(one + band) + other) for one, other in (least[:2], least[2:])]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(line, pa.int32()), pa.array(np.diff(first), pa.int32()), *[pa.array(key.view(np.int64)) for key in keys],
                 *map(pa.array, _parity_bits(hashes, first)), _rarest(hashes, first, similarity)],
                ["doc_id", "line", "size", "key", "group", "other_group", *PARITY, "rarest"])

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds, ids, line, words, first in sets_of(batches):
            wanted = np.flatnonzero(ta.listed(rows, bounds, line.astype(np.uint64), "wanted"))
            sets = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(words.astype(np.int64))).take(pa.array(wanted))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(wanted)), pa.array(line[wanted], pa.int32()), sets], ["doc_id", "line", "words"])

    def matched(pairs: DataFrame) -> DataFrame:
        """(doc_id, line) of the entries ``entry`` whose sets are similar enough to those of ``earlier``."""
        pairs = stored(pairs.select("entry", "earlier").distinct(), "line-pairs")
        wanted = pairs.select("entry.*").union(pairs.select("earlier.*"))
        sets = _with_lists(docs, wanted, "wanted", "inner").mapInArrow(whole_sets, "doc_id long, line int, words array<long>")
        sets = stored(sets.select(F.struct("doc_id", "line").alias("entry"), "words"), "line-sets")
        others = sets.select(F.col("entry").alias("earlier"), F.col("words").alias("others"))
        enough = F.size(F.array_intersect("words", "others")) >= _overlap_needed(similarity, F.size("words"), F.size("others"))
        return stored(pairs.join(sets, "entry").join(others, "earlier").filter(enough).select("entry.*").distinct(), "matched-lines")

    # What two entries x and y must fulfil before their sets are compared.  A negative size only fails for x.
    size, other = F.col("x.size"), F.abs("y.size")
    needed = _overlap_needed(similarity, size, other)
    differing = sum(F.bit_count(F.col(f"x.{name}").bitwiseXOR(F.col(f"y.{name}"))) for name in PARITY)
    later = (F.col("y.doc_id") < F.col("x.doc_id")) | (F.col("y.doc_id") == F.col("x.doc_id")) & (F.col("y.line") < F.col("x.line"))
    possible = later & (F.least(size, other) >= needed) & (differing <= size + other - 2 * needed)
    pair = [F.struct("x.doc_id", "x.line").alias("entry"), F.struct("y.doc_id", "y.line").alias("earlier")]

    lines = stored(docs.mapInArrow(identify, f"doc_id long, line int, size int, key long, group long, other_group long, {' long, '.join(PARITY)} long, rarest array<int>"), "lines")
    firsts = stored(lines.groupBy("key").agg(F.min(F.struct("doc_id", "line", "size", "group", "other_group", *PARITY)).alias("first")), "first-lines")
    copies = lines.select("key", "doc_id", "line").join(firsts.select("key", F.struct("first.doc_id", "first.line").alias("first")), "key")
    copies = stored(copies.filter(F.struct("doc_id", "line") != F.col("first")).select("doc_id", "line"), "copied-lines")

    members = firsts.select("first.*").withColumn("group", F.explode(F.array("group", "other_group"))).drop("other_group")
    # Counting moves only the groups' keys; the entries of small groups never move.
    large = stored(members.groupBy("group").count().filter(F.col("count") > LARGE_GROUP).select("group"), "large-groups")
    members = stored(members.join(large, "group"), "large-group-members")
    large = members.groupBy("group").agg(F.min(F.struct("doc_id", "line", "size", *PARITY)).alias("first")).select("group", "first.*")
    settled = matched(members.alias("x").join(large.alias("y"), (F.col("x.group") == F.col("y.group")) & possible).select(*pair))

    # The size is negative where an entry is known to repeat another.
    marked = _with_lists(_with_lists(lines.select("doc_id", "line", "size", *PARITY, "rarest"), copies, "copies"), settled, "settled")
    listed = lambda name: F.coalesce(F.array_contains(name, F.col("line").cast("long")), F.lit(False))
    rare = (marked.filter(~listed("copies")).withColumn("size", F.when(listed("settled"), -F.col("size")).otherwise(F.col("size")))
            .select("doc_id", "line", "size", *PARITY, F.posexplode("rarest").alias("place", "word")))
    # Both sides are the same rows, so that they share one shuffle.
    in_reach = F.col("x.place") + F.col("y.place") <= size + other - 2 * needed
    near = matched(rare.alias("x").join(rare.alias("y"), (F.col("x.word") == F.col("y.word")) & in_reach & possible).select(*pair))
    return copies.union(settled).union(near).distinct()


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, and n_lines and n_removed."""
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda _, i: ~F.array_contains("_lines", i.cast("long")))
    marked = docs.withColumn("text", F.col("text").cast("string")).drop("n_lines", "n_removed", "_lines")
    return (_with_lists(marked, repeated_lines(docs, similarity), "_lines")
            .withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)))
            .withColumn("n_removed", F.coalesce(F.size("_lines"), F.lit(0)))
            .withColumn("text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))).drop("_lines"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")
