"""Read-only ad-hoc SQL over the retail tables, in Spark's dialect.

The user's text is placed inside a common table expression under an outer ``SELECT``, so
Spark's own grammar accepts exactly one query: a command (``DROP``, ``INSERT``, ``SET``,
``CACHE`` ...), a second statement or text that tries to close the parenthesis early fails
to parse and is refused before anything runs. Queries that would start an external script
(``TRANSFORM ... USING``) or call Java methods by reflection are refused after analysis, and
direct queries on file paths are switched off while the text is analysed. This prevents
accidents; it is not a security boundary, so untrusted users also need read-only storage
credentials.
"""

from __future__ import annotations

import re

from py4j.java_gateway import is_instance_of
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from shelfspark.sources.tables import Tables, register_views

# A query a store manager might type: sales and rows per store type.
EXAMPLE_QUERY = """
SELECT si.store_type,
       COUNT(*) AS sales_rows,
       SUM(sf.store_sales) AS total_sales
FROM sales_fact sf
JOIN store_info si ON sf.store_id = si.store_id
GROUP BY si.store_type
ORDER BY total_sales DESC NULLS LAST, si.store_type NULLS LAST
"""

_TRAILING_END = re.compile(r";\s*(--[^\n]*)?\s*$")

# Plan nodes of queries that reach outside the tables: external scripts and reflection.
_FORBIDDEN_NODES = ("ScriptTransformation", "Reflect")
_PLAN_CLASS = "org.apache.spark.sql.catalyst.plans.QueryPlan"

# Session settings applied while the user's text is parsed and analysed.
_QUERY_SETTINGS = {
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.runSQLOnFiles": "false",
}


class NotAQueryError(ValueError):
    """Raised for text that is not exactly one read-only query."""


def _body(text: str) -> str:
    body = text.strip()
    body = _TRAILING_END.sub("", body).rstrip()
    if not body:
        raise NotAQueryError("empty query")
    return body


def _reaches_outside(spark: SparkSession, plan) -> bool:
    """Walk an analysed plan with its expressions and subqueries, looking for forbidden nodes."""
    nodes = [plan]
    while nodes:
        node = nodes.pop()
        if any(name in node.getClass().getSimpleName() for name in _FORBIDDEN_NODES):
            return True
        parts = [node.children()]
        if is_instance_of(spark.sparkContext._gateway, node, _PLAN_CLASS):
            parts += [node.expressions(), node.subqueries()]
        nodes += [part.apply(i) for part in parts for i in range(part.size())]
    return False


def run_readonly_sql(spark: SparkSession, tables: Tables, text: str) -> DataFrame:
    """Run one user query over the retail tables (registered as views) and return its rows
    as a lazy DataFrame; refuse anything that is not a single query.

    Double-quoted names are identifiers, as in standard SQL, while the text is parsed.
    """
    body = _body(text)
    register_views(spark, tables)
    wrapped = f"SELECT * FROM (\nWITH user_query AS (\n{body}\n)\nSELECT * FROM user_query\n)"
    previous = {key: spark.conf.get(key, None) for key in _QUERY_SETTINGS}
    for key, value in _QUERY_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        df = spark.sql(wrapped)
        forbidden = _reaches_outside(spark, df._jdf.queryExecution().analyzed())
    except ParseException as e:
        raise NotAQueryError(f"only a single read-only query is accepted: {e}") from None
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    if forbidden:
        raise NotAQueryError("queries may not run external scripts or Java methods")
    return df


def adhoc_sql(spark: SparkSession, tables: Tables, text: str = EXAMPLE_QUERY) -> DataFrame:
    """Run a user's query (by default, sales per store type) through the read-only gate."""
    return run_readonly_sql(spark, tables, text)
