"""File sinks and sources for feeds, extracts and intermediate tables.

Writers never replace existing output unless the caller passes ``mode="overwrite"``.
The writers keep text exactly as computed: a single space stays a single space, an empty
string stays empty (not quoted), and NULL is written as empty text.  Readers bind extract
columns by position to an explicit schema so identifiers such as ``007`` keep their zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "escapeQuotes": "true",
}


def _writer(df: DataFrame, single_file: bool):
    # One output file is only asked for on bounded results (feeds, key lists); large
    # results keep their partitioning and are written in parallel.
    return (df.coalesce(1) if single_file else df).write


def write_feed_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False,
                   mode: str = "errorifexists") -> None:
    """Comma-separated feed file: ``"`` quoting, ``.`` decimals and ISO dates."""
    (_writer(df, single_file).mode(mode).options(**_TEXT_OPTIONS)
     .option("header", str(header).lower()).option("sep", ",").option("quote", '"')
     .csv(path))


def write_ordered_csv(df: DataFrame, path: str, first: Column, records_per_file: int = 0,
                      mode: str = "errorifexists") -> None:
    """Comma-separated part files, written in parallel, that make one file when put together in
    order of their names.

    ``df`` must be sorted as a whole, with text columns only: a sorted result has one range of
    rows in each partition, and each partition is one part file (or several, numbered, where it
    has more than ``records_per_file`` rows; 0 sets no limit).  Every row is written where it
    stands, so nothing is shuffled again.  ``first`` holds for the one row that comes first, such
    as a control record; the column names are written as a line before it.  A result without such
    a row has no line of names.
    """
    names = F.struct(*[F.lit(name).alias(name) for name in df.columns])
    row = F.struct(*[F.col(f"`{name}`").alias(name) for name in df.columns])
    lines = df.select(F.inline(F.when(first, F.array(names, row)).otherwise(F.array(row))))
    (lines.write.mode(mode).options(**_TEXT_OPTIONS).option("header", "false").option("sep", ",").option("quote", '"')
     .option("maxRecordsPerFile", records_per_file).csv(path))


def write_tsv(df: DataFrame, path: str, header: bool = True, line_sep: str = "\n",
              single_file: bool = False, mode: str = "errorifexists") -> None:
    """Tab-separated extract; ``line_sep="\\r\\n"`` gives the CRLF endings of the reports."""
    (_writer(df, single_file).mode(mode).options(**_TEXT_OPTIONS)
     .option("header", str(header).lower()).option("sep", "\t").option("lineSep", line_sep)
     .csv(path))


def write_key_list(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One-column text file with a header, reusable as a run filter."""
    write_tsv(df, path, header=True, mode=mode)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Persist an intermediate or final table as Parquet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_extract(spark: SparkSession, path: str, schema: StructType | str, header: bool = True,
                 sep: str = "\t") -> DataFrame:
    """Load a saved extract as a typed table, binding columns by position.

    Extract headers may repeat a column name, so the header row (when present) is skipped
    and the caller's schema names the columns.  The text ``None`` is an ordinary value.
    A quoted value may hold line breaks, so one task reads each file.  A value that does not
    parse as its column's type is an error.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return (spark.read.schema(schema).option("header", str(header).lower()).option("sep", sep)
            .option("encoding", "UTF-8").option("nullValue", "").option("emptyValue", "")
            .option("enforceSchema", "true").option("multiLine", "true").option("mode", "FAILFAST").csv(path))


def blank_nulls(df: DataFrame) -> DataFrame:
    """Cast every column to text with NULL as empty, for byte-stable extracts."""
    return df.select([F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns])
