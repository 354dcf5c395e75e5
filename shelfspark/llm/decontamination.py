"""Finding benchmark passages in training documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.positional_index import build_index, indexed_documents, search
from shelfspark.sources.tables import table_path

WINDOW = 10


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Mark the words of ``docs`` that belong to a passage of a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``. A passage is a run of
    ``window`` words of an item, or all of an item that has fewer. Returns one row per
    document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a passage), ``items`` (ids of the items
    found, as sorted text) and ``contaminated``. A text that is null or has no words is never hit. An item
    without an id marks words but isn't named.
    """
    index = build_index(docs)
    phrases = items.select(F.col("item_id").alias("phrase_id"), "text")
    matches = search(index, phrases, window=window)
    # Passages of several items can overlap, so the words that each adds are counted in order.
    added = F.aggregate(
        F.sort_array(F.collect_list(F.struct("first", "last"))),
        F.struct(F.lit(-1).alias("last"), F.lit(0).cast("long").alias("words")),
        lambda seen, run: F.struct(
            F.greatest(seen["last"], run["last"]).alias("last"),
            (seen["words"] + F.greatest(run["last"] - F.greatest(seen["last"] + 1, run["first"]) + 1, F.lit(0))).alias("words"),
        ),
        lambda seen: seen["words"],
    )
    hits = matches.groupBy("segment", "place").agg(
        added.alias("n_hit"), F.sort_array(F.collect_set(F.col("phrase_id").cast("string"))).alias("items")
    )
    return indexed_documents(index).join(hits, ["segment", "place"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items found."""
    found = contamination(
        spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark"))
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
