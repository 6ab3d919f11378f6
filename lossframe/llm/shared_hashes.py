"""Which hashes of a document also occur in another one.

Input rows are (hash, doc_id).  Each hash is counted by a map-side combined aggregate, so a
passage shared by a third of all documents stays one row per task.  Only hashes found more than
once go on; they are stored, which leaves the following join two plain shuffles that adaptive
execution can split on a hot hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossframe.llm.tables import stored


def in_other_rows(hashes: DataFrame) -> DataFrame:
    """(doc_id, hashes): the hashes of each document that another row has too."""
    shared = hashes.groupBy("hash").count().filter("count > 1").select("hash")
    return _by_document(hashes.join(stored(shared, "shared-hashes"), "hash"))


def in_earlier_documents(hashes: DataFrame) -> DataFrame:
    """(doc_id, hashes): the hashes of each document that one with a smaller doc_id has too."""
    shared = (hashes.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
              .filter("first_id < last_id").select("hash", "first_id"))
    return _by_document(hashes.join(stored(shared, "earlier-hashes"), "hash").filter("doc_id > first_id"))


def _by_document(hashes: DataFrame) -> DataFrame:
    return stored(hashes.groupBy("doc_id").agg(F.collect_set("hash").alias("hashes")), "document-hashes")
