"""Typed readers for the warehouse tables and the writers for feeds and extracts."""

from lossframe.sources.tables import SCHEMAS, Tables, read_table
from lossframe.sources.files import (read_extract, write_feed_csv, write_key_list,
                                     write_ordered_csv, write_table, write_tsv)

__all__ = ["SCHEMAS", "Tables", "read_table", "read_extract", "write_feed_csv",
           "write_key_list", "write_ordered_csv", "write_table", "write_tsv"]
