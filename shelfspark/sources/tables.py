"""Access to the retail tables, from Parquet folders or from existing DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfspark.schema import READABLE_SCHEMAS, TABLE_SCHEMAS

# What every analysis accepts as its tables: a folder of ``<table>.parquet`` datasets, or a
# mapping from table name to DataFrame (such as ``RetailTables``).
Tables = str | Mapping[str, DataFrame]


def table_path(folder: str, name: str, suffix: str = ".parquet") -> str:
    """Where a table lives inside a data folder: ``<folder>/<name><suffix>``."""
    return f"{folder.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, folder: str, name: str, suffix: str = ".parquet") -> DataFrame:
    """Read one retail table with its declared schema.

    Giving the schema up front spares Spark a footer-inference pass and makes a file whose
    column types differ from the declaration fail loudly instead of drifting.
    """
    return spark.read.schema(READABLE_SCHEMAS[name]).parquet(table_path(folder, name, suffix))


class RetailTables(Mapping):
    """A lazily loaded mapping from table name to DataFrame.

    Built from a folder (each table read on first use, from ``<folder>/<table><suffix>``)
    and/or explicit DataFrames, which take precedence. Tests and callers with tables in a
    catalog pass DataFrames directly. Where tables are in neither, ``reader`` reads one by its name,
    on first use too.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        suffix: str = ".parquet",
        reader: Callable[[str], DataFrame] | None = None,
    ):
        self.spark = spark
        self.reader = reader
        self.folder = folder
        self.suffix = suffix
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if (self.folder is None and self.reader is None) or name not in READABLE_SCHEMAS:
                raise KeyError(name)
            read = self.reader or (lambda name: read_table(self.spark, self.folder, name, self.suffix))
            self._frames[name] = read(name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        names = set(self._frames)
        if self.folder is not None or self.reader is not None:
            names |= set(READABLE_SCHEMAS)
        return iter(sorted(names))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def source_path(self, name: str) -> str:
        """The Parquet location of a table; only for folder-backed tables."""
        if self.folder is None:
            raise ValueError("these tables were not loaded from a folder")
        return table_path(self.folder, name, self.suffix)


def load_tables(spark: SparkSession, folder: str) -> RetailTables:
    return RetailTables(spark, folder=folder)


def as_tables(spark: SparkSession, tables: Tables) -> RetailTables:
    """Accept a folder path, a :class:`RetailTables` or a plain ``{name: DataFrame}`` dict."""
    if isinstance(tables, RetailTables):
        return tables
    if isinstance(tables, str):
        return RetailTables(spark, folder=tables)
    return RetailTables(spark, frames=tables)


def register_views(spark: SparkSession, tables: Tables) -> RetailTables:
    """Expose every retail table as a temporary view under its own name.

    Tables beside the ten main ones are left out where there are none.
    """
    t = as_tables(spark, tables)
    for name in READABLE_SCHEMAS:
        try:
            df = t[name]
        except KeyError:
            continue
        except (AnalysisException, Py4JJavaError):
            if name in TABLE_SCHEMAS:
                raise
            continue
        df.createOrReplaceTempView(name)
    return t
