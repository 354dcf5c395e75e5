"""Ingest the raw retail tables: check each against its declared schema and publish it,
unchanged, as the table later jobs read."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.schema import TABLE_SCHEMAS
from shelfspark.session import work_dir
from shelfspark.sinks.publish import publish
from shelfspark.sources.tables import table_path

_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}
_INTEGRAL_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


def readable_as(actual: T.DataType, declared: T.DataType) -> bool:
    """Whether values stored as ``actual`` convert to ``declared`` without loss: the same
    type, a wider integer, float to double, a decimal with room for every digit, or an
    integer into a decimal wide enough."""
    if actual == declared:
        return True
    a, d = type(actual), type(declared)
    if a in _INTEGRAL_RANK and d in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[a] <= _INTEGRAL_RANK[d]
    if a is T.FloatType and d is T.DoubleType:
        return True
    if isinstance(declared, T.DecimalType):
        if isinstance(actual, T.DecimalType):
            return (
                actual.scale <= declared.scale
                and actual.precision - actual.scale <= declared.precision - declared.scale
            )
        if a in _INTEGRAL_DIGITS:
            return _INTEGRAL_DIGITS[a] <= declared.precision - declared.scale
    return False


def schema_problems(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Declared columns that are missing or held in a type that cannot be read as declared."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not readable_as(found[field.name], field.dataType):
            problems.append(
                f"{field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return problems


def _file_problems(spark: SparkSession, files: list[str], declared: T.StructType) -> list[str]:
    """The problems of every file of a table. Only footers are read, many at a time."""
    with ThreadPoolExecutor(max_workers=32) as pool:
        schemas = pool.map(lambda file: spark.read.parquet(file).schema, files)
        return sorted({problem for schema in schemas for problem in schema_problems(schema, declared)})


def conform(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Declared columns in declared order and types, then any extra columns unchanged."""
    names = {f.name for f in declared.fields}
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields],
        *[F.col(c) for c in df.columns if c not in names],
    )


def ingest_retail_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    schemas=None,
    concurrent_jobs: int = 4,
) -> DataFrame:
    """Load each table's Parquet files from ``source``, refuse a table whose files lack a
    declared column or hold one in an unreadable type, and publish accepted tables whole to
    ``<target>/<table>.parquet``, where the analyses look for it. A rerun replaces each target table whole (the previous one is moved
    aside), so no row is doubled or lost. Tables are independent, so up to
    ``concurrent_jobs`` of them are written at once.

    Returns one row per table: table_name, rows_read, rows_written, accepted.
    """
    target = (target or work_dir(spark, "ingest_retail_tables")).rstrip("/")
    schemas = schemas or TABLE_SCHEMAS
    checked = {}
    for name, declared in schemas.items():
        try:
            raw = spark.read.parquet(table_path(source, name))
            checked[name] = (raw, _file_problems(spark, raw.inputFiles(), declared))
        except AnalysisException as e:
            checked[name] = (None, [str(e).splitlines()[0]])
    accepted = [n for n, (_, problems) in checked.items() if not problems]
    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        done = [
            pool.submit(
                publish, spark, conform(checked[n][0], schemas[n]), table_path(target, n), "parquet", True
            )
            for n in accepted
        ]
        for future in done:
            future.result()
    reports = []
    for name, (raw, problems) in checked.items():
        if raw is None:
            read = spark.range(1).select(F.lit(0).cast("long").alias("rows_read"))
        else:
            read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
        if problems:
            written = spark.range(1).select(F.lit(0).cast("long").alias("rows_written"))
        else:
            written = spark.read.parquet(table_path(target, name)).agg(
                F.count(F.lit(1)).alias("rows_written")
            )
        reports.append(
            read.crossJoin(written).select(
                F.lit(name).alias("table_name"),
                "rows_read",
                "rows_written",
                F.lit(not problems).alias("accepted"),
            )
        )
    return reduce(DataFrame.unionByName, reports)
