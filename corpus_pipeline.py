"""From raw documents to training shards, in five stages.

Every stage reads what the one before kept. Run all of them with :func:`run`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.decontamination import contamination
from shelfspark.llm.language import held_out, identify, train
from shelfspark.llm.mixing import mixed_documents
from shelfspark.llm.near_duplicates import near_duplicates
from shelfspark.llm.sharding import assign_shards
from shelfspark.llm.steps import broadcast_if_small, distilled, measured, written
from shelfspark.sources.tables import table_path

# Near copies share four fifths of their runs of five words.
SHINGLE_WORDS = 5


def text_key() -> Column:
    """A text's hash. Stages join and sort these, not the texts."""
    return F.xxhash64("text")


def without_texts(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose text has its hash in ``texts`` (``_text``)."""
    rows = docs.withColumn("_text", text_key())
    return rows.join(broadcast_if_small(texts, texts.count()), "_text", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language that the labelled documents teach.

    Those are null texts, texts without any letter, and texts that resemble none of the languages, such as
    encoded data. A document that may be in one of two languages stays.
    """
    model = train(docs.where(~held_out(F.col("doc_id"))))

    def unknown() -> DataFrame:
        found = docs.select(text_key().alias("_text"), identify(F.col("text"), model).alias("found"))
        return found.where("not found.fits").select("_text").distinct()

    return without_texts(docs, distilled(spark, "unknown-languages", unknown))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies.

    Of different texts, a hash decides which one stays; of equal texts, the smallest doc_id. Texts
    that aren't similar stay, whether or not they share a doc_id or have none, and so do texts
    without words.
    """

    def judged() -> DataFrame:
        groups = near_duplicates(docs.select(text_key().alias("doc_id"), "text"), SHINGLE_WORDS).where("n_shingles > 0")
        groups = groups.groupBy(F.col("doc_id").alias("_text")).agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        ids = docs.select(text_key().alias("_text"), "doc_id").groupBy("_text", "doc_id").count()
        first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "count")).alias("first")
        return groups.where("not kept or rows > 1").join(ids.groupBy("_text").agg(first), "_text")

    repeated = F.count_if(F.col("kept") & (F.col("first.count") > 1)).alias("repeated")
    judged, seen = measured(distilled(spark, "copies", judged), "copies", repeated)
    judged = judged.select("_text", F.struct("kept", "first").alias("_copies"))
    rows = docs.withColumn("_text", text_key()).join(broadcast_if_small(judged, seen["rows"]), "_text", "left")
    rows = rows.where("_copies is null or (_copies.kept and doc_id <=> _copies.first.doc_id)")
    if seen.get("repeated"):
        again = F.coalesce(F.col("_copies.first.count") > 1, F.lit(False))
        rows = rows.where(~again).unionByName(rows.where(again).dropDuplicates(["_text"]))
    return rows.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))

    def leaks() -> DataFrame:
        found = contamination(docs.select(text_key().alias("doc_id"), "text"), items)
        return found.where("contaminated").select(F.col("doc_id").alias("_text")).distinct()

    return without_texts(docs, distilled(spark, "leaks", leaks))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its target, repeating documents where it has too few."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document the shard that it is written to."""
    return assign_shards(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``. Each stage's result is written before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
