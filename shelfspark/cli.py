"""Command line: run an analysis or a job over a folder of retail tables.

    spark-submit shelfspark/cli.py list
    spark-submit shelfspark/cli.py run top_brands_per_store --tables /data/retail --out /out/top
    spark-submit shelfspark/cli.py run income_profile --tables /data/retail --out /out/i --format csv
    spark-submit shelfspark/cli.py refresh --tables /data/retail --out /out/dashboard
    spark-submit shelfspark/cli.py validate --tables /data/retail --out /out/checks
    spark-submit shelfspark/cli.py ingest --tables /landing/retail --out /warehouse/retail
    spark-submit shelfspark/cli.py export top_brands_per_store --tables /data/retail --out /out/t.csv
    spark-submit shelfspark/cli.py sql "SELECT ..." --tables /data/retail --out /out/q

Results are written by Spark (Parquet by default); the session comes from spark-submit's
settings with the library's defaults filled in where they are unset, and runs without the
web UI.
"""

from __future__ import annotations

import argparse
import os
import sys


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="shelfspark", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named analyses")
    run = sub.add_parser("run", help="run one analysis and write its result")
    run.add_argument("name")
    export = sub.add_parser("export", help="write one analysis as CSV text for download")
    export.add_argument("name")
    sql = sub.add_parser("sql", help="run one read-only query over the tables")
    sql.add_argument("text")
    for name in ("refresh", "validate", "ingest"):
        sub.add_parser(name, help=f"the {name} job")
    for cmd in sub.choices.values():
        if cmd.prog.endswith(" list"):
            continue
        source = cmd.add_mutually_exclusive_group(required=True)
        source.add_argument("--tables", help="folder holding <table>.parquet")
        if not cmd.prog.endswith(" ingest"):
            source.add_argument("--database", metavar="URL", help="JDBC URL of the retail database")
            cmd.add_argument(
                "--property", action="append", default=[], metavar="NAME=VALUE", help="a JDBC connection property"
            )
        cmd.add_argument("--out", required=True, help="output folder (or file folder for export)")
        cmd.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    return p


def main(argv: list[str] | None = None) -> int:
    if __package__ in (None, ""):
        # Run as a script (spark-submit shelfspark/cli.py): make the package importable.
        sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    from shelfspark.plans import adhoc, catalog, quality, refresh
    from shelfspark.session import build_session
    from shelfspark.sinks.publish import publish
    from shelfspark.sources import ingest
    from shelfspark.sources.jdbc import database_tables

    args = _parser().parse_args(argv)
    if args.command == "list":
        for entry in catalog.ANALYSES.values():
            print(f"{entry.name:30s} {entry.description}")
        return 0
    # Batch runs are headless: no web UI; stage and task times go to the event log if enabled.
    spark = build_session("shelfspark", conf={"spark.ui.enabled": "false"})
    tables = args.tables
    if tables is None:
        properties = dict(item.split("=", 1) for item in args.property)
        tables = database_tables(spark, args.database, properties)
    if args.command == "run":
        df = catalog.run_analysis(spark, tables, args.name)
        options = {"header": "true"} if args.format == "csv" else {}
        publish(spark, df, args.out, fmt=args.format, options=options, replace=True)
    elif args.command == "sql":
        publish(spark, adhoc.run_readonly_sql(spark, tables, args.text), args.out, fmt=args.format, replace=True)
    elif args.command == "export":
        catalog.export_query_csv(spark, tables, args.name, args.out)
    elif args.command == "refresh":
        refresh.dashboard_refresh(spark, tables, args.out).show(100, truncate=False)
    elif args.command == "validate":
        quality.validate_retail_tables(spark, tables, args.out).show(100, truncate=False)
    elif args.command == "ingest":
        ingest.ingest_retail_tables(spark, args.tables, args.out).show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
