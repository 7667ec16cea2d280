"""Typed reads of the ERP tables, sinks, published views and JDBC access."""

from rentledger.sources.sinks import publish_view, read_partitioned, write_partitioned, write_table
from rentledger.sources.tables import ErpTables, read_table, source, table_path

__all__ = [
    "ErpTables", "read_table", "source", "table_path",
    "publish_view", "read_partitioned", "write_partitioned", "write_table",
]
