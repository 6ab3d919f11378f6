"""Reading the text tables, and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lossframe.session import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet file or folder of a table, by any path that Spark can read."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new Parquet folder under the shared checkpoint folder and read back:
    later stages neither compute them again nor lose them with an executor.  The files are much
    smaller than a checkpoint's; they stay until the checkpoint folder is cleared."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
