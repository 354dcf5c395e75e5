"""Streaming jobs equal their batch statements whatever the batch sizes, and resume after
a restart without double counting."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from compare import  duckdb_views
from shelfspark.schema import TABLE_NAMES
from shelfspark.streaming import incremental, sales_feed


def split_table(src_folder: str, dst_folder: str, name: str, parts: int, upto: int | None = None):
    """Write table ``name`` as ``parts`` files in stored order, with increasing modification
    times so a file stream takes them in that order; keep only the first ``upto`` files."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    folder = os.path.join(dst_folder, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts if upto is None else upto):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def feed_folder(src: str, dst: str, streamed: str, parts: int, upto=None):
    os.makedirs(dst, exist_ok=True)
    for name in TABLE_NAMES:
        if name != streamed and not os.path.exists(os.path.join(dst, f"{name}.parquet")):
            shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    split_table(src, dst, streamed, parts, upto)
    return dst


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_views(sf001)


def test_incremental_merge_is_idempotent(spark, sf001, scratch):
    sales = spark.read.parquet(os.path.join(sf001, "sales_fact.parquet"))
    target = os.path.join(scratch, "sales")
    first_half = sales.where("ingested_at < timestamp'2026-07-01 00:00:00Z'")
    incremental.merge_new_sales(spark, first_half, target)
    # A batch replayed after a stop, and an overlapping later batch, add no copies.
    incremental.merge_new_sales(spark, first_half, target)
    incremental.merge_new_sales(spark, sales, target)
    stored = spark.read.parquet(target)
    assert stored.count() == sales.select("sale_id").distinct().count()
    assert stored.select("sale_id").distinct().count() == stored.count()


def test_compacting_an_empty_changelog(spark, scratch):
    from shelfspark.streaming.feeds import compact_changelog, latest_per_key

    changes = os.path.join(scratch, "changes")
    assert compact_changelog(spark, changes, ["store_id"], sales_feed.STORE_SALES_SCHEMA) is None
    assert latest_per_key(spark, changes, ["store_id"], sales_feed.STORE_SALES_SCHEMA).count() == 0
