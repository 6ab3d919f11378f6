"""Warehouse tables read from a folder or from a catalog database give the same jobs."""

from lossframe.plans import ledger_reports
from lossframe.sources import read_table
from lossframe.sources.tables import SCHEMAS
from tests.oracle import rows_of_spark


def test_catalog_tables_match_folder_tables(spark, sf0001):
    for name in ("claim_txn", "cal_day"):
        # Registered under the session's global temporary database for the test.
        spark.read.parquet(f"{sf0001}/{name}.parquet").createOrReplaceGlobalTempView(name)
    from_catalog = ledger_reports.loss_triangle_basic(spark, "catalog:global_temp")
    from_folder = ledger_reports.loss_triangle_basic(spark, sf0001)
    assert sorted(rows_of_spark(from_catalog)) == sorted(rows_of_spark(from_folder))
    t = read_table(spark, "catalog:global_temp", "claim_txn")
    assert t.schema.simpleString() == read_table(spark, sf0001, "claim_txn").schema.simpleString()
    assert [f.name for f in t.schema.fields] == [c.split()[0] for c in SCHEMAS["claim_txn"].split(", ")]
