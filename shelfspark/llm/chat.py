"""Formatting reply trees as training conversations.

Messages that answer one another form trees. Every path from a first message to one without answers
is a possible conversation. The paths of a tree are ranked by the scores of their messages and
the best ones are written out with turn markers and a loss mask over the assistant's texts.

Paths are followed by doubling: each message knows an ancestor and what lies between, and a
self-join of that table doubles the distance. So a path of n messages takes log2(n) joins and
no row ever holds a whole path until the chosen ones are written out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.steps import measured, written

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Make sure that ``text`` holds no control string: ``<|`` gets a backslash inside.

    Where backslashes stand there already, one more is added, so nothing is ambiguous.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def reply_chain(messages: DataFrame) -> DataFrame:
    """Turn plain conversations into trees of one path, each message answering the one before.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows are ordered by turn, null turns first,
    and rows of equal turn by role and text, so repeated rows follow one another.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("long")
    return messages.select("conv_id", "role", "text", place.alias("node")).select(
        F.col("conv_id").alias("tree_id"),
        "node",
        F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def format_reply_trees(messages: DataFrame, paths: int = 1) -> DataFrame:
    """Write the ``paths`` best conversations of every reply tree.

    ``messages`` has ``tree_id``, ``node`` (unique within its tree), ``parent`` (null for a first message), ``role``,
    ``text`` and ``score``; other columns are ignored. A path is as good as the mean score of its
    messages, null counting as 0; ties go to the longer path, then to the smaller last node. A message whose parent is
    missing begins a conversation. Messages that answer one another in a circle have no
    beginning and are left out. A null role or text is empty; null tree ids are one tree.

    Returns ``tree_id``, ``rank``, ``score`` and ``segments``: pieces of text with ``loss``, true for what an
    assistant says. Joined together, the pieces are the formatted conversation.
    """
    nodes = written(messages.select("tree_id", "node", "parent", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score")), "messages")
    jumps, ends = _follow(nodes)
    answered = nodes.select("tree_id", F.col("parent").alias("node")).where("node is not null").distinct()
    leaves = ends.join(answered, _same(ends, answered, "node"), "left_anti")
    best = Window.partitionBy("tree_id").orderBy(F.desc("mean"), F.desc("length"), "node")
    chosen = (
        leaves.withColumn("mean", F.col("sum") / F.col("length"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= paths)
        .select("tree_id", "rank", "mean", F.col("node").alias("at"), F.col("length").alias("depth"))
    )
    # Each round is written, or the plan would double with every jump as the paths do.
    found = [written(chosen, "path-ends")]
    for distance, table in jumps:
        steps = reduce(DataFrame.unionByName, found)
        table = table.select(F.col("tree_id").alias("_tree"), F.col("node").alias("_node"), "above")
        further = steps.join(table, steps.tree_id.eqNullSafe(F.col("_tree")) & (F.col("at") == F.col("_node"))).select(
            "tree_id", "rank", "mean", F.col("above").alias("at"), (F.col("depth") - distance).alias("depth")
        )
        found.append(written(further, "path-steps"))
    steps = reduce(DataFrame.unionByName, found)
    texts = nodes.select(F.col("tree_id").alias("_tree"), F.col("node").alias("_node"), "role", "text")
    turns = steps.join(texts, steps.tree_id.eqNullSafe(F.col("_tree")) & (F.col("at") == F.col("_node")))
    return (
        turns.groupBy("tree_id", "rank")
        .agg(F.first("mean").alias("score"), F.sort_array(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))
        .select("tree_id", "rank", "score", F.flatten(F.transform("turns", _turn_segments)).alias("segments"))
    )


def _same(left: DataFrame, right: DataFrame, node: str) -> Column:
    return left.tree_id.eqNullSafe(right.tree_id) & (left[node] == right[node])


def _follow(nodes: DataFrame) -> tuple[list[tuple[int, DataFrame]], DataFrame]:
    """Follow every message up to its first one.

    Returns the ancestors at distance 1, 2, 4 and so on, and for every message the length and
    summed score of its path.
    """
    parents = nodes.select(F.col("tree_id").alias("_tree"), F.col("node").alias("_parent"))
    known = nodes.join(parents, nodes.tree_id.eqNullSafe(F.col("_tree")) & (F.col("parent") == F.col("_parent")), "left")
    state = known.select("tree_id", "node", F.col("_parent").alias("above"), F.lit(1).cast("long").alias("length"), F.col("score").alias("sum"))
    jumps, distance = [], 1
    open_paths = F.count("above").alias("open")
    state, seen = measured(state, "paths", open_paths)
    done, messages = [state.where("above is null")], seen["rows"]
    # A path without a circle is at most as long as there are messages.
    while seen.get("open") and distance <= messages:
        # Only paths that have not reached their first message go on.
        going = state.where("above is not null")
        jumps.append((distance, going))
        upper = reduce(DataFrame.unionByName, done, going).select(
            F.col("tree_id").alias("_tree"), F.col("node").alias("_node"), F.col("above").alias("_above"),
            F.col("length").alias("_length"), F.col("sum").alias("_sum"),
        )
        state = going.join(upper, going.tree_id.eqNullSafe(F.col("_tree")) & (F.col("above") == F.col("_node"))).select(
            "tree_id",
            "node",
            F.col("_above").alias("above"),
            (F.col("length") + F.col("_length")).alias("length"),
            (F.col("sum") + F.col("_sum")).alias("sum"),
        )
        state, seen = measured(state, "paths", open_paths)
        done.append(state.where("above is null"))
        distance *= 2
    return jumps, reduce(DataFrame.unionByName, done)


def _turn_segments(turn: Column) -> Column:
    role = F.coalesce(turn["role"], F.lit(""))
    # A role is one line of the format, so a line break in it is written as a control string.
    header = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit("<|n|>")), F.lit("\n"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.array(
        piece(header, F.lit(False)),
        piece(escape(F.coalesce(turn["text"], F.lit(""))), role == LEARNED_ROLE),
        piece(F.lit(END + "\n"), F.lit(False)),
    )


def formatted(segments: Column) -> Column:
    """The conversation as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """Read the turns back from a formatted conversation, as an array of ``role`` and ``text``."""
    turns = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda turn: turn != "")
    body = lambda turn: F.substring(turn, F.lit(len(START) + 1), F.length(turn))
    parts = lambda turn: F.split(body(turn), "\n", 2)
    return F.transform(
        turns,
        lambda turn: F.struct(
            unescape(F.replace(parts(turn)[0], F.lit("<|n|>"), F.lit("\n"))).alias("role"),
            unescape(parts(turn)[1]).alias("text"),
        ),
    )


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format plain conversations and describe what can be read back from the result.

    ``messages`` is as for :func:`reply_chain`. Returns per conversation ``conv_id``, ``n_turns``,
    ``turns_sha256`` (of role, line break, text, line break for every turn), ``loss_chars`` and
    ``loss_sha256`` (of the texts under the loss mask) and ``formatted_chars``.
    """
    found = format_reply_trees(reply_chain(messages)).select(
        F.col("tree_id").alias("conv_id"),
        formatted(F.col("segments")).alias("text"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""
        ).alias("loss"),
    )
    turns = found.withColumn("turns", read_turns(F.col("text")))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
