"""Mixing the sources of a corpus to target weights.

The documents of each source are laid out in the order of a hash of their id, as one long
run of words. A source gives the words up to its target, going round again from the start
if the target is more than it has. Only running sums decide where to cut, and they are taken in two
levels: hash ranges small enough for a task, then documents within a range. So a
source of any size is mixed in parallel, and a rerun cuts in the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.steps import numbered, written
from shelfspark.sources.tables import table_path

# Weights given to the sources in turn, in the order of their names.
WEIGHTS = (3, 1, 2)
# Share of all words that the mix takes.
SHARE = 1.5
# Times that a document may be repeated.
EPOCHS = 2
# Documents in one hash range of a source.
RANGE_ROWS = 2_000

WORD = r"[^\x20\x09-\x0D]+"


def target_words(sources: DataFrame, share: float = SHARE, epochs: int = EPOCHS) -> DataFrame:
    """Words to take from each source: in proportion to ``weight``, at most ``epochs`` rounds.

    ``sources`` has one row per source: ``source``, ``weight``, ``words``. What a source
    cannot give is shared by weight among those that still can. That makes every target
    the lesser of the source's limit and one common level times its weight. The level is
    found by filling the sources up in the order of limit per weight. Adds ``target``.
    """
    limit = epochs * F.col("words")
    ratio = limit / F.col("weight")
    filled = Window.orderBy(ratio, "source").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    rest = share * F.sum("words").over(whole) - F.coalesce(F.sum(limit).over(filled), F.lit(0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(filled), F.lit(0))
    levels = sources.withColumn("level", rest / open_weight).withColumn("full", F.col("level") >= ratio)
    # The first source that is not filled to its limit sets the level of all after it.
    level = F.min_by(F.when(~F.col("full"), F.col("level")), F.when(~F.col("full"), ratio)).over(whole)
    return levels.withColumn(
        "target", F.coalesce(F.least(limit.cast("double"), level * F.col("weight")), limit.cast("double"))
    ).drop("level", "full")


def weigh_sources(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Give ``weights`` to the sources in turn, by code point, a null source last."""
    # One row per source: the sources are few, however many documents they hold.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    epochs: int = EPOCHS,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Say how many words of every document go into the mix.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``source``, ``size`` (words in the text), ``source_size``, ``target`` and
    ``taken`` (words the mix takes, repeats counted). The words taken from a source add up to
    its target, rounded down. A text that is null or has no words has size 0 and gives none.
    Rows with a null source are a source of their own. Repeated rows each count.
    """
    return _taken(docs, weights, share, epochs, range_rows)


def _taken(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    epochs: int = EPOCHS,
    range_rows: int = RANGE_ROWS,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """As :func:`mix_sources`, with the columns ``carried`` of ``docs`` besides."""
    sized = written(
        docs.select(
            *carried,
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("doc_id").alias("key"),
        ),
        "sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
    targets = written(target_words(weigh_sources(totals, weights), share, epochs), "targets")
    placed = sized.join(F.broadcast(targets), sized.source.eqNullSafe(targets.source)).drop(targets.source)
    # The key is uniform, so equal ranges of its upper bits hold about equally many documents.
    ranges = F.ceil(F.col("docs") / range_rows)
    placed = placed.withColumn("range", F.floor(F.shiftrightunsigned("key", 33) * ranges / 2**31))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("source", "range")
        .agg(F.sum("size").alias("held"))
        .select(F.col("source").alias("of"), F.col("range").alias("at"), F.sum("held").over(before).alias("offset"))
    )
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size", *carried).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce("offset", F.lit(0)) + F.coalesce(F.sum("size").over(within), F.lit(0))
    budget = F.floor("target")
    rounds = F.floor(budget / F.greatest("words", F.lit(1)))
    last = F.least(F.greatest(budget - rounds * F.col("words") - F.col("start"), F.lit(0)), F.col("size"))
    return (
        placed.join(offsets, placed.source.eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
        .withColumn("start", start)
        .select(
            *carried,
            "doc_id",
            "source",
            "size",
            F.col("words").alias("source_size"),
            "target",
            (rounds * F.col("size") + last).cast("long").alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that the mix takes, repeated as often as it takes them.

    The document that a source's cut falls into is taken whole if at least half of it is due.
    A document that has no words is not taken. Takes the settings of :func:`mix_sources`.
    Rows without a ``doc_id`` and rows that share one are each taken for themselves.
    """
    rows = numbered(docs, "_row")
    taken = _taken(rows, carried=("_row",), **settings).where("taken > 0")
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = taken.select("_row", F.array_repeat(F.lit(0), times).alias("_rounds"))
    return rows.join(taken, "_row").select(*docs.columns, F.explode("_rounds").alias("_round")).drop("_round")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document."""
    return mix_sources(spark.read.parquet(table_path(folder, "documents")))
