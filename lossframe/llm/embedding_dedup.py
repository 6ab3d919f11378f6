"""Near-duplicate vectors by random-hyperplane hashing with exact cosine verification.

A vector's signature in a table is the sides of ``bits`` random hyperplanes on which it lies;
two vectors share a bucket of a table with a probability that grows with their cosine.  More
vectors get more bits, so that buckets stay small, and more tables, so that a pair just at the
threshold is missed in all of them with probability ``miss`` at most.  Within a bucket every
pair's cosine is computed in double precision.  A pair counts in the first table that has it in
one bucket, so it is never counted twice.

Equal vectors are one entry with a count, so copies are not compared with each other.  Links
are summed, and their chains give each vector the smallest vec_id it can reach.

Null vectors, vectors holding null, NaN or infinite components, and zero vectors link with
nothing; nor do vectors of different lengths or rows without vec_id.  Only the columns vec_id and
embedding are used.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossframe.llm.components import connected_components
from lossframe.llm.shards import split_groups
from lossframe.llm.tables import read_table
from lossframe.session import checkpoint_root

COSINE = 0.9
MISS = 1e-4
BUCKET_SIZE = 500
SEED = 42


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE, miss: float = MISS,
                           bucket_size: int = BUCKET_SIZE, seed: int = SEED) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row."""
    checkpoint_root(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    entries = (vectors.filter(usable).groupBy("embedding")
               .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint())

    bits = max(4, math.ceil(math.log2(max(1, entries.count()) / bucket_size)))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    tables = math.ceil(math.log(miss) / math.log(1 - together))

    def sign(batches):
        for batch in batches:
            lists = batch.column("embedding")
            lengths = np.diff(lists.offsets.to_numpy())
            signed = np.zeros((len(batch), tables), dtype=np.int32)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                block = np.array(lists.take(pa.array(at)).flatten()).reshape(len(at), length)
                planes = np.random.default_rng([seed, int(length)]).standard_normal((length, tables * bits))
                sides = (block @ planes > 0).reshape(len(at), tables, bits)
                signed[at] = sides @ (1 << np.arange(bits, dtype=np.int32))
            sides = pa.FixedSizeListArray.from_arrays(pa.array(signed.ravel()), tables).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, sides], [*batch.schema.names, "sides"])

    def compare(group: pa.Table) -> pa.Table:
        ids, own = group.column("id").to_numpy(), group.column("own").to_numpy()
        copies, table = group.column("copies").to_numpy(), group.column("table")[0].as_py()
        block = np.array(group.column("embedding").combine_chunks().flatten()).reshape(len(ids), -1)
        # Scaling by the largest component keeps squares of very large or small values finite.
        block = block / np.abs(block).max(axis=1, keepdims=True)
        norms = np.sqrt((block * block).sum(axis=1))
        near = (block @ block.T) / np.outer(norms, norms) >= cosine
        np.fill_diagonal(near, False)
        if group.column("low")[0].as_py() != group.column("high")[0].as_py():
            near &= own[:, None] != own[None, :]
        sides = np.array(group.column("sides").combine_chunks().flatten()).reshape(len(ids), -1)
        a, b = np.nonzero(near)
        for earlier in range(table):
            new = sides[a, earlier] != sides[b, earlier]
            a, b = a[new], b[new]
        links = np.bincount(a, weights=copies[b], minlength=len(ids)).astype(np.int64)
        group_of = np.arange(len(ids))
        while True:
            smallest = group_of.copy()
            np.minimum.at(smallest, a, group_of[b])
            smallest = smallest[smallest]
            if (smallest == group_of).all():
                break
            group_of = smallest
        found = np.flatnonzero(links)
        return pa.table({"id": ids[found], "links": links[found], "peer": ids[group_of[found]]})

    columns = "embedding array<double>, id long, copies long"
    buckets = (entries.mapInArrow(sign, f"{columns}, sides array<int>")
               .select("*", F.posexplode("sides").alias("table", "bucket"), F.size("embedding").alias("length")))
    keys = ["length", "table", "bucket"]
    links = (split_groups(buckets, keys, "id", 2 * bucket_size).groupBy(*keys, "low", "high")
             .applyInArrow(compare, "id long, links long, peer long").checkpoint())
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("peer").alias("b")))
    found = (entries.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(groups, "id", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "id").alias("component_id")).checkpoint())
    usable_key = F.when(usable, F.col("embedding"))
    return (vectors.select("vec_id", usable_key.alias("embedding")).join(found, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's number of near duplicates and the group that it belongs to."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
