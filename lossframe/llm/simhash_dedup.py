"""Near-duplicate documents by SimHash fingerprints searched with BK-trees.

A fingerprint bit is set when more than half of the document's word shingles set it in their
hash.  Documents whose fingerprints differ in at most ``radius`` bits are linked, and chains
of links form a group.

Equal fingerprints are one entry.  Two fingerprints within the radius agree on at least
``keep`` of ``radius + keep`` blocks of bits, so each entry goes to one shard for every choice
of ``keep`` blocks and its bits there.  Each shard is a BK-tree: a child hangs under its parent
by their Hamming distance, and a search follows only the distances that the radius allows.  A
shard above ``tree_size`` entries is cut into parts, and every two parts meet in a task of
their own, so no tree outgrows a task.  A tree reports a link only when it joins two groups
that the tree has not joined yet; that keeps all groups without listing all pairs.

A null or empty text has the fingerprint zero.  A row without doc_id gets the group of its
fingerprint but never names one.  Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossframe.llm.components import connected_components
from lossframe.llm.shards import split_groups
from lossframe.llm.tables import read_table
from lossframe.session import checkpoint_root

SHINGLE = 4
RADIUS = 4
SEED = 42
TREE_SIZE = 1000


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS,
                          tree_size: int = TREE_SIZE) -> DataFrame:
    """(doc_id, fingerprint, component_id): 16 hex digits, and the smallest doc_id reachable."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [_fingerprint(text.as_py(), shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))], ["doc_id", "print"])

    prints = docs.mapInArrow(fingerprints, "doc_id long, print long").checkpoint()
    entries = prints.groupBy("print").agg(F.min("doc_id").alias("id")).filter("id is not null").checkpoint()
    groups = connected_components(_links(entries, radius, tree_size))
    entries = (entries.join(groups, "id", "left")
               .select("print", F.coalesce("component_id", "id").alias("component_id")).checkpoint())
    return prints.join(entries, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    runs = max(1, len(words) - shingle + 1)
    ends = ends[-runs:] - 1
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, runs, 1 << 16):
        spans = zip(starts[at:min(runs, at + (1 << 16))].tolist(), ends[at:at + (1 << 16)].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<u8")[0])


def _links(entries: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """(a, b): enough links between entries within the radius to join every group."""
    count, keep = entries.count(), 1
    while keep < 4 and count >> (64 * keep // (radius + keep)) > tree_size // 4:
        keep += 1
    edges = np.linspace(0, 64, radius + keep + 1).astype(int).tolist()
    masks = [sum((1 << hi) - (1 << lo) for lo, hi in blocks)
             for blocks in combinations(list(zip(edges, edges[1:])), keep)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    shards = entries.select("id", "print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "bits"))
    tasks = split_groups(shards, ["choice", "bits"], "print", tree_size).select(
        "choice", "bits", "low", "high", "own", "id", "print")
    tree = ["choice", "bits", "low", "high"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, forest = None, None
        for batch in batches:
            found = []
            for *key, own, id_, print_ in zip(*[column.to_pylist() for column in batch.columns]):
                if key != current:
                    current, forest = key, _Tree(radius)
                found += forest.link(id_, print_ & (1 << 64) - 1, insert=own == key[2])
            yield pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], ["a", "b"])

    return tasks.repartition(*tree).sortWithinPartitions(*tree, "own").mapInArrow(search, "a long, b long")


class _Tree:
    """A BK-tree that also remembers which of its entries are already joined."""

    def __init__(self, radius: int):
        self.radius, self.root, self.parent = radius, None, {}

    def group(self, id_: int) -> int:
        while (above := self.parent.setdefault(id_, id_)) != id_:
            self.parent[id_] = id_ = self.parent[above]
        return id_

    def link(self, id_: int, print_: int, insert: bool) -> list[tuple[int, int]]:
        """Links of an entry to groups within the radius; then adds the entry if asked to."""
        found, radius = [], self.radius
        stack = [self.root] if self.root else []
        while stack:
            near, near_id, children = stack.pop()
            distance = (near ^ print_).bit_count()
            if distance <= radius and (a := self.group(near_id)) != (b := self.group(id_)):
                self.parent[max(a, b)] = min(a, b)
                found.append((id_, near_id))
            if children:
                stack += [child for step, child in children.items() if -radius <= step - distance <= radius]
        if insert:
            self._insert(id_, print_)
        return found

    def _insert(self, id_: int, print_: int) -> None:
        entry, place = (print_, id_, {}), self.root
        if place is None:
            self.root = entry
        while place is not None:
            distance = (place[0] ^ print_).bit_count()
            place, children = place[2].get(distance), place[2]
            if place is None:
                children[distance] = entry


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate group that it belongs to."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
