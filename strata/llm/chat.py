"""Reply trees to formatted conversations, with DataFrame operations only.

A tree of replies holds many conversations, one for each leaf. Self-joins double each node's
reach towards the root, so a path of a thousand replies takes ten of them. The sums gathered
on the way rank the leaves, and the same jumps then list the nodes of each chosen path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import written

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: Strings that this and other common templates treat as control tokens begin like this.
_CONTROL = r"([<\[])(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Break up control strings with a backslash, so that none is left in the text."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def thread_replies(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Plain conversations as reply trees: each turn answers the one before it.

    Turns with equal numbers follow each other by role and text; a null number comes first.
    """
    order = Window.partitionBy(id_col).orderBy("turn", "role", "text")
    nodes = turns.select(F.col(id_col).alias("tree"), F.row_number().over(order).cast("bigint").alias("node"),
                         "role", "text")
    return nodes.select("tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"),
                        F.lit(0.0).alias("score"), "role", "text")


def best_paths(replies: DataFrame, branches: int = 1) -> DataFrame:
    """The nodes of each tree's best root-to-leaf paths.

    ``replies`` has tree, node, parent (null for a root) and score. A path's score is the mean
    of its nodes'; ties go to the smaller leaf. Returns tree, leaf, rank (from 1), node and
    height (steps above the leaf). Trees must not be null. A missing parent makes its child a root, a null score counts
    as zero, and nodes on a cycle are on no path.
    """
    nodes = written(replies.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score")), "nodes")
    known = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known")).distinct()
    rising = written(nodes.join(known, ["tree", "parent"], "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), "score", F.lit(1).alias("length")), "jumps")
    jumps, n, at_root = [], rising.count(), rising.filter("up IS NULL")
    rising = rising.filter("up IS NOT NULL")
    while (1 << len(jumps)) <= n and not rising.isEmpty():
        jumps.append(rising.select("tree", "node", "up"))
        above = at_root.union(rising).select("tree", F.col("node").alias("up"), F.col("up").alias("next"),
                                             F.col("score").alias("more"), F.col("length").alias("further"))
        joined = written(rising.join(above, ["tree", "up"]).select(
            "tree", "node", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"),
            (F.col("length") + F.col("further")).alias("length")), "jumps")
        at_root, rising = at_root.union(joined.filter("up IS NULL")), joined.filter("up IS NOT NULL")
    inner = nodes.select("tree", F.col("parent").alias("node")).distinct()
    leaves = at_root.join(inner, ["tree", "node"], "left_anti")
    order = Window.partitionBy("tree").orderBy((F.col("score") / F.col("length")).desc(), "node")
    paths = leaves.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= branches).select(
        "tree", F.col("node").alias("leaf"), "rank", "node", F.lit(0).alias("height"))
    paths = written(paths, "paths")
    for level, jump in enumerate(jumps):  # from the lowest 2**level nodes of each path to the next ones
        higher = paths.join(jump, ["tree", "node"]).select(
            "tree", "leaf", "rank", F.col("up").alias("node"), (F.col("height") + (1 << level)).alias("height"))
        paths = paths.union(written(higher, "paths"))
    return paths


def format_conversations(replies: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One formatted conversation for each chosen path of the reply trees.

    Returns tree, leaf, rank, ``formatted`` and ``pieces``: its consecutive parts as (text,
    loss), where loss marks what a model learns to say, the texts of ``trained_role``. Control
    strings within texts and roles are escaped; :func:`read_turns` gives the originals back.
    A null text or role is empty, rows with a null tree are one tree, and an empty table gives
    no rows.
    """
    # Joins never match a null, so trees go by a text that is empty only for the null one.
    tree, kind = F.col("tree"), replies.schema["tree"].dataType
    replies = replies.withColumn("tree", F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit("")))
    paths = best_paths(replies, branches)
    said = paths.join(replies.select("tree", "node", "role", "text"), ["tree", "node"])
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))

    def piece(c: Column, loss: Column) -> Column:
        return F.struct(c.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    turn = F.struct((-F.col("height")).alias("at"), F.array(
        piece(F.concat(F.lit(START), escape(role), F.lit(MIDDLE)), no),
        piece(escape(text), role == trained_role), piece(F.lit(END), no)).alias("pieces"))
    whole = said.groupBy("tree", "leaf", "rank").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    named = F.when(tree != "", F.substring(tree, 2, 1 << 30).cast(kind)).alias("tree")
    return whole.select(named, "leaf", "rank", F.flatten("turns.pieces").alias("pieces")).withColumn(
        "formatted", F.array_join("pieces.text", ""))


def read_turns(formatted: Column) -> Column:
    """A formatted conversation's turns as an array of (role, text)."""
    turns = F.split(formatted, END.replace("|", r"\|"))
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape(F.substring(F.substring_index(t, MIDDLE, 1), len(START) + 1, 1 << 30)).alias("role"),
        unescape(F.substring_index(t, MIDDLE, -1)).alias("text")))


def read_loss_text(pieces: Column) -> Column:
    """All text under the loss mask, joined and without escapes."""
    return unescape(F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: p["text"]), ""))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as counts and SHA-256 digests."""
    turns = read_turns(F.col("formatted"))
    read = formatted.select("tree", "formatted", turns.alias("turns"), read_loss_text(F.col("pieces")).alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
