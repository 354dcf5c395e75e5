"""The command line runs analyses and jobs into output folders."""

import os

from shelfspark import cli


def test_list(capsys):
    assert cli.main(["list"]) == 0
    assert "top_brands_per_store" in capsys.readouterr().out


def test_run_and_sql(spark, sf0001, scratch):
    out = os.path.join(scratch, "top")
    assert cli.main(["run", "top_brands_per_store", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    out = os.path.join(scratch, "q")
    text = "SELECT COUNT(*) AS n FROM sales_fact"
    assert cli.main(["sql", text, "--tables", sf0001, "--out", out, "--format", "json"]) == 0
    assert spark.read.json(out).first().n == spark.read.parquet(os.path.join(sf0001, "sales_fact.parquet")).count()


def test_jobs_from_the_command_line(spark, sf0001, scratch):
    for command in ("refresh", "validate"):
        out = os.path.join(scratch, command)
        assert cli.main([command, "--tables", sf0001, "--out", out]) == 0
        assert os.listdir(out)
    out = os.path.join(scratch, "ingested")
    assert cli.main(["ingest", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(os.path.join(out, "sales_fact.parquet")).count() > 0
    out = os.path.join(scratch, "top.csv")
    assert cli.main(["export", "top_brands_per_store", "--tables", sf0001, "--out", out]) == 0
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    assert open(os.path.join(out, parts[0])).readline().strip() == "store_id,brand_name,brand_popularity"
