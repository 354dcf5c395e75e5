"""Inputs: Parquet folders, relational databases over JDBC, and the raw-table ingest job."""

from shelfspark.sources.tables import (
    RetailTables,
    Tables,
    as_tables,
    load_tables,
    read_table,
    register_views,
    table_path,
)

__all__ = [
    "RetailTables",
    "Tables",
    "as_tables",
    "load_tables",
    "read_table",
    "register_views",
    "table_path",
]
