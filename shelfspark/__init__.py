"""shelfspark: retail analytics for a grocery chain, written as Spark DataFrame jobs.

Every analysis is a function ``f(spark, tables, ...) -> DataFrame``. ``tables`` is either a
folder holding one Parquet dataset per retail table (``<folder>/<table>.parquet``) or a
:class:`~shelfspark.sources.tables.RetailTables` built from DataFrames. Results are lazy
DataFrames; nothing is collected to the driver by the library.
"""

from shelfspark.sources.tables import RetailTables, Tables, as_tables, load_tables

__all__ = ["RetailTables", "Tables", "as_tables", "load_tables"]
