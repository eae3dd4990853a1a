"""Turns reply trees into conversations: one per chosen path from a root to a leaf.

Everything runs as DataFrame operations. Paths are enumerated by self-joins that double
the distance they reach each time, so a thread of n replies takes log2(n) joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN = "<|im_start|>"
END = "<|im_end|>"
TURN_END = END + "\n"


def escaped(text: Column) -> Column:
    r"""Text without control strings: ``\`` becomes ``\\`` and ``<|`` becomes ``<\|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given, also for several of them joined."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def reply_paths(messages: DataFrame) -> DataFrame:
    """(tree, leaf, message, height) for messages (tree, message, parent).

    One row for each message on each path from a leaf up to its root; the leaf has height
    0. A message whose parent is null or missing is a root. Messages in a circle of
    parents have no root, so paths that end in one are left out.
    """
    nodes = messages.select("tree", "message", "parent")
    names = nodes.select(F.col("message").alias("parent"))
    jumps = nodes.select("message", "parent").join(names, "parent", "left_semi").select("message", F.col("parent").alias("upper")).checkpoint()
    leaves = nodes.select("tree", "message").join(jumps.select(F.col("upper").alias("message")), "message", "left_anti")
    paths = leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("height")).checkpoint()
    reach, longest = 1, nodes.count()
    while reach <= longest and not jumps.isEmpty():
        further = paths.join(jumps, "message").select("tree", "leaf", F.col("upper").alias("message"), (F.col("height") + reach).alias("height"))
        paths = paths.unionByName(further).checkpoint()
        next_jumps = jumps.select(F.col("message").alias("upper"), F.col("upper").alias("top"))
        jumps = jumps.join(next_jumps, "upper").select("message", F.col("top").alias("upper")).checkpoint()
        reach *= 2
    if not jumps.isEmpty():
        circling = jumps.select(F.col("message").alias("leaf")).distinct()
        paths = paths.join(circling, "leaf", "left_anti")
    return paths


def format_reply_trees(
    messages: DataFrame,
    tree: str = "tree_id",
    message: str = "message_id",
    parent: str = "parent_id",
    role: str = "role",
    text: str = "text",
    score: str | None = None,
    branches: int = 1,
    trained_role: str = "assistant",
) -> DataFrame:
    r"""Formats the ``branches`` best paths of each tree as conversations.

    Returns (tree_id, leaf, branch, branch_score, segments). A path's score is the mean of
    its messages' scores (null: 0), ties go to the smaller leaf, and ``branch`` counts from
    1. The conversation is the concatenation of the segments' ``text``: each message stands
    as ``<|im_start|>role\ntext<|im_end|>\n``, with control strings inside role and text
    escaped (see :func:`escaped`; a line break in a role becomes a space). ``loss`` is true
    for the segments to train on, the texts of ``trained_role``. Null texts and roles are
    empty. Message ids must be unique.
    """
    named = messages.select(
        F.col(tree).alias("tree"),
        F.col(message).alias("message"),
        F.col(parent).alias("parent"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        (F.coalesce(F.col(score), F.lit(0.0)) if score else F.lit(0.0)).cast("double").alias("score"),
    )
    paths = reply_paths(named)
    scored = paths.join(named.select("message", "score"), "message") if score else paths.withColumn("score", F.lit(0.0))
    best = Window.partitionBy("tree").orderBy(F.desc("branch_score"), "leaf")
    chosen = (
        scored.groupBy("tree", "leaf")
        .agg(F.avg("score").alias("branch_score"))
        .withColumn("branch", F.row_number().over(best))
        .where(F.col("branch") <= branches)
        .select("leaf", "branch", "branch_score")
    )

    def turn(m: Column) -> Column:
        head = F.concat(F.lit(BEGIN), escaped(F.translate(m["role"], "\n", " ")), F.lit("\n"))
        parts = [(head, F.lit(False)), (escaped(m["text"]), m["role"] == trained_role), (F.lit(TURN_END), F.lit(False))]
        return F.array(*[F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts])

    return (
        paths.join(chosen, "leaf")
        .join(named.select("message", "role", "text"), "message")
        .groupBy("tree", "leaf", "branch", "branch_score")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("height")).alias("order"), "role", "text"))).alias("turns"))
        .select(F.col("tree").alias(tree), "leaf", "branch", "branch_score", F.flatten(F.transform("turns", turn)).alias("segments"))
    )


def conversation_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return unescaped(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def conversation_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: structs (role, text), unescaped."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        return F.struct(
            unescaped(F.substr(head, F.lit(len(BEGIN) + 1))).alias("role"),
            unescaped(F.substr(piece, F.length(head) + 2)).alias("text"),
        )

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def conversation_digests(formatted: DataFrame, tree: str = "tree_id") -> DataFrame:
    """Lengths and SHA-256 digests of formatted conversations, read back from their text.

    ``turns_sha256`` covers role, line break, text, line break of each turn; ``loss_chars``
    and ``loss_sha256`` cover the text under the loss mask.
    """
    read = formatted.select(tree, conversation_text(F.col("segments")).alias("whole"), trained_text(F.col("segments")).alias("trained"))
    read = read.withColumn("turns", conversation_turns(F.col("whole")))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        tree,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"),
    )
