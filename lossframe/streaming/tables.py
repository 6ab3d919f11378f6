"""Versioned tables and per-batch outputs with append-only commit files.

Nothing is ever overwritten or deleted.  Data is written to a fresh folder named by a
unique token; a small JSON commit file, created only after the data is complete, names the
folder.  Readers follow the commit files, so a stop at any point leaves the last committed
state readable, and a rerun writes a new attempt instead of touching an earlier one.  File
operations go through Spark's Hadoop FileSystem API, so the same code works on a local
disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def _path(spark: SparkSession, p: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(p)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _list_commits(spark: SparkSession, root: str) -> list[str]:
    path, fs = _path(spark, f"{root}/{COMMITS}")
    if not fs.exists(path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().endswith(".json"))


def _read_json(spark: SparkSession, p: str) -> dict:
    path, fs = _path(spark, p)
    stream = fs.open(path)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return json.loads(reader.readLine())
    finally:
        stream.close()


def _create_json(spark: SparkSession, p: str, payload: dict) -> None:
    """Create a new commit file (never replacing one): write a uniquely named temporary
    file, then rename it into place."""
    tmp, fs = _path(spark, f"{p}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(json.dumps(payload).encode("utf-8")))
    finally:
        out.close()
    dst, _ = _path(spark, p)
    if not fs.rename(tmp, dst):
        raise RuntimeError(f"commit {p} already exists")


# --- versioned tables ---------------------------------------------------------------------

def committed_meta(spark: SparkSession, root: str) -> dict:
    commits = _list_commits(spark, root)
    return _read_json(spark, f"{root}/{COMMITS}/{commits[-1]}") if commits else {}


def read_committed(spark: SparkSession, root: str) -> DataFrame | None:
    meta = committed_meta(spark, root)
    return spark.read.parquet(f"{root}/{meta['folder']}") if meta else None


def commit_new_version(spark: SparkSession, df: DataFrame, root: str, meta: dict | None = None) -> int:
    """Write ``df`` as the next version of the table at ``root`` and commit it."""
    version = committed_meta(spark, root).get("version", 0) + 1
    folder = f"v={version:08d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(f"{root}/{folder}")
    _create_json(spark, f"{root}/{COMMITS}/{version:08d}.json",
                 {"version": version, "folder": folder, **(meta or {})})
    return version


def read_parts(spark: SparkSession, root: str, values: list | None = None) -> DataFrame | None:
    """The committed parts of a table kept in parts: all of them, or those of the given values."""
    meta = committed_meta(spark, root)
    folders = [f"{root}/{folder}" for value, folder in meta.get("parts", {}).items()
               if values is None or value in map(str, values)]
    return spark.read.schema(meta["columns"]).parquet(*folders) if folders else None


def commit_parts(spark: SparkSession, df: DataFrame, root: str, column: str, values: list) -> None:
    """Replace the parts of the given ``values`` of ``column`` by the rows of ``df``, which has no
    others.  One commit names every part's newest folder; the other parts are not written again."""
    meta = committed_meta(spark, root)
    version = meta.get("version", 0) + 1
    folder = f"v={version:08d}-{uuid.uuid4().hex[:12]}"
    df.repartition(column).write.mode("errorifexists").partitionBy(column).parquet(f"{root}/{folder}")
    parts = meta.get("parts", {}) | {str(value): f"{folder}/{column}={value}" for value in values}
    columns = ", ".join(f"`{name}` {kind}" for name, kind in df.drop(column).dtypes)
    _create_json(spark, f"{root}/{COMMITS}/{version:08d}.json", {"version": version, "parts": parts, "columns": columns})


# --- per-batch outputs of a stream ------------------------------------------------------------

def write_batch(spark: SparkSession, df: DataFrame, root: str, batch_id: int, run: str = "",
                high: str | None = None) -> None:
    """Write one micro-batch's output to a fresh attempt folder and commit it.  A replayed batch
    writes another attempt with the same content; readers take one per batch.  The batches of one
    ``run`` share a folder of that name.  The commit also notes the largest value of the column
    ``high``."""
    folder = f"{f'run={run}/' if run else ''}batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}"
    note = {"batch_id": batch_id, "folder": folder}
    df.write.mode("errorifexists").parquet(f"{root}/{folder}")
    if high:
        written = spark.read.schema(df.schema).parquet(f"{root}/{folder}")
        note["high"] = written.agg(F.max(high).cast("string")).first()[0]
    _create_json(spark, f"{root}/{COMMITS}/{batch_id:012d}-{uuid.uuid4().hex[:12]}.json", note)


def highest_committed(spark: SparkSession, root: str) -> str | None:
    """The largest value that the commits of all batches have noted."""
    notes = [_read_json(spark, f"{root}/{COMMITS}/{name}").get("high") for name in _list_commits(spark, root)]
    return max(filter(None, notes), default=None)


def committed_batches(spark: SparkSession, root: str, since: int = -1) -> dict[int, str]:
    """Committed folder of every batch id above ``since`` (one attempt per batch)."""
    out: dict[int, str] = {}
    for name in _list_commits(spark, root):
        if int(name.split("-")[0]) <= since:
            continue
        meta = _read_json(spark, f"{root}/{COMMITS}/{name}")
        out.setdefault(int(meta["batch_id"]), meta["folder"])
    return out


def read_batches(spark: SparkSession, root: str, schema: str, since: int = -1,
                 until: int | None = None) -> DataFrame:
    """Committed batch outputs with ``since < batch_id <= until`` and a ``batch_id`` column."""
    folders = [f"{root}/{f}" for b, f in committed_batches(spark, root, since).items()
               if until is None or b <= until]
    if not folders:
        return spark.createDataFrame([], schema + ", batch_id int")
    df = spark.read.option("basePath", root).parquet(*folders)
    return df.drop("attempt", "run").withColumn("batch_id", F.col("batch_id").cast("int"))


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark) -> None:
    """Keep streaming state in RocksDB (off-heap, spilled to local disk and checkpointed)
    unless the session already names a state store; keyed state per transaction line is
    far larger than executor memory at warehouse scale."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
