"""Rule checks over the raw retail tables.

Each table is read once into a frame of per-row rule flags. Duplicate keys are found by
counting keys and joining the repeated ones back (a hot key is split by adaptive skew-join
handling, where a window over the key would pile it into one task); orphan references by a
left join with the distinct ids of the dimension. The violating rows go to a quarantine and
the per-rule report is counted from it. The source tables are never changed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.schema import CLOSED_LISTS, DIMENSIONS, REFERENCES, TABLE_SCHEMAS
from shelfspark.session import work_dir
from shelfspark.sinks.publish import JobRun
from shelfspark.sources.tables import Tables, as_tables

def applicable_rules(table: str, columns: list[str]) -> list[str]:
    rules = ["null_key"]
    if table in DIMENSIONS or table == "sales_fact":
        rules.append("duplicate_key")
    if table not in DIMENSIONS:
        rules.append("orphan_ref")
    if table in CLOSED_LISTS:
        rules.append("unknown_value")
    if "store_sales" in columns or "store_cost" in columns:
        rules.append("negative_amount")
    return rules


def _any(flags: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, flags) if flags else F.lit(False)


def rule_flags(t, table: str) -> tuple[DataFrame, list[str]]:
    """The table's rows with one boolean column per applicable rule (``_rule_<name>``)."""
    df = t[table]
    columns = list(df.columns)
    rules = applicable_rules(table, columns)
    flags: dict[str, Column] = {}
    id_cols = [c for c in columns if c.endswith("_id")]
    flags["null_key"] = _any([F.col(c).isNull() for c in id_cols])

    if "duplicate_key" in rules:
        key = columns[0]
        repeated = (
            df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .where((F.col("_n") > 1) & F.col(key).isNotNull())
            .select(key, F.lit(True).alias("_repeated"))
        )
        df = df.join(repeated, key, "left")
        flags["duplicate_key"] = F.coalesce(F.col("_repeated"), F.lit(False))

    if "orphan_ref" in rules:
        orphan = []
        for c in id_cols:
            if c not in REFERENCES:
                continue
            dim, dim_col = REFERENCES[c]
            known = (
                t[dim]
                .select(F.col(dim_col).alias(c))
                .where(F.col(c).isNotNull())
                .distinct()
                .withColumn(f"_known_{c}", F.lit(True))
            )
            df = df.join(known, c, "left")
            orphan.append(F.col(c).isNotNull() & F.col(f"_known_{c}").isNull())
        flags["orphan_ref"] = _any(orphan)

    if "unknown_value" in rules:
        flags["unknown_value"] = _any(
            [
                F.col(c).isNotNull() & ~F.col(c).isin(*values)
                for c, values in CLOSED_LISTS[table].items()
            ]
        )

    if "negative_amount" in rules:
        flags["negative_amount"] = _any(
            [F.coalesce(F.col(c) < 0, F.lit(False)) for c in ("store_sales", "store_cost")]
        )

    flagged = df.select(*columns, *[flags[r].alias(f"_rule_{r}") for r in rules])
    return flagged, rules


def quarantine_rows(flagged: DataFrame, rules: list[str], table: str) -> DataFrame:
    """Violating rows of a flagged table, one row per broken rule, with ``table_name`` and
    ``rule`` columns after the table's own."""
    rule_cols = [f"_rule_{r}" for r in rules]
    broken = F.array_compact(
        F.array(*[F.when(F.col(c), F.lit(r)) for c, r in zip(rule_cols, rules)])
    )
    data_cols = [c for c in flagged.columns if not c.startswith("_rule_")]
    return flagged.where(_any([F.col(c) for c in rule_cols])).select(
        *data_cols, F.lit(table).alias("table_name"), F.explode(broken).alias("rule")
    )


def validate_retail_tables(
    spark: SparkSession,
    tables: Tables,
    out: str | None = None,
    concurrent_jobs: int = 4,
) -> DataFrame:
    """Report rule violations per table and rule, and set violating rows aside.

    Each table is read once: its violating rows are written to ``<out>/quarantine/<table>``
    with ``table_name`` and ``rule`` columns, one row per broken rule. The report is then counted from the
    quarantine, which holds only violations, and from the table's row count, which Parquet
    answers from file footers; nothing is cached. Tables are checked independently, up to
    ``concurrent_jobs`` at once. Returns (and writes to ``<out>/report``) table_name, rule,
    violating_rows (rows breaking the rule, each counted once) and total_rows.
    """
    out = out or work_dir(spark, "validate_retail_tables")
    run = JobRun(spark, out)
    t = as_tables(spark, tables)
    checks = {table: rule_flags(t, table) for table in TABLE_SCHEMAS}
    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        done = [
            pool.submit(run.publish, quarantine_rows(flagged, rules, table), f"quarantine/{table}")
            for table, (flagged, rules) in checks.items()
        ]
        for future in done:
            future.result()
    reports = []
    for table, (_, rules) in checks.items():
        path = f"{out}/quarantine/{table}"
        violations = spark.read.parquet(path).groupBy("rule").agg(
            F.count(F.lit(1)).alias("violating_rows")
        )
        applicable = spark.createDataFrame([(r,) for r in rules], "rule string")
        total = t[table].agg(F.count(F.lit(1)).alias("total_rows"))
        reports.append(
            applicable.join(violations, "rule", "left")
            .crossJoin(total)
            .select(
                F.lit(table).alias("table_name"),
                "rule",
                F.coalesce(F.col("violating_rows"), F.lit(0)).alias("violating_rows"),
                "total_rows",
            )
        )
    report_path = f"{out}/report"
    run.publish(reduce(DataFrame.unionByName, reports), "report")
    run.finish()
    return spark.read.parquet(report_path)
