"""A trie of conversations: which beginnings they share, and what sharing them saves.

A node stands for one distinct sequence of first turns. Every turn of a conversation gets a key
made of all turns up to it, so equal beginnings meet by key, whatever the conversations around
them. Totals over subtrees are rolled up in bands of a few depths: inside a band every node
reports straight to its ancestors there; then, from the deepest band up, the totals of each band's
topmost nodes go to the ancestors in the band above. With bands as high as the root of the
greatest depth, both the rounds and the reports of a node grow only with that root.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.llm.staging import staged

COUNTS = ["n_children", "n_leaves", "saved"]


def _shared_turns(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, node, bytes, ends): every beginning of every conversation, the empty one included."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # Texts stay where they are: only their hashes and lengths are shuffled.
    short = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), F.octet_length(text).cast("long").alias("bytes"),
        F.xxhash64(role, F.lit(0), text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "a", "b")
    numbered = short.withColumn("depth", F.row_number().over(in_order))
    roots = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("bytes"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")
    )
    every = roots.unionByName(numbered.select("conv_id", "depth", "bytes", "a", "b"))
    # Each hash is mixed with its depth, so the combination of a beginning's hashes keeps their order.
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    so_far = by_depth.rowsBetween(Window.unboundedPreceding, 0)
    node = F.struct("depth", *(F.bit_xor(F.xxhash64(h, "depth")).over(so_far).alias(h) for h in ("a", "b")))
    return every.select("conv_id", "depth", "bytes", node.alias("node"), F.lead("depth").over(by_depth).isNull().alias("ends"))


def _nodes(beginnings: DataFrame, height: int) -> DataFrame:
    """One row per node, with the nodes above it: to the top of its band, or of the next band for a band's topmost node."""
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(-height, -1)
    in_band = F.when(F.col("depth") % height == 0, height).otherwise(F.col("depth") % height)
    # The list reaches `height` depths up; what lies beyond the band is cut off.
    path = beginnings.withColumn("above", F.collect_list("node").over(above))
    path = path.withColumn("above", F.filter("above", lambda n: n["depth"] >= F.col("depth") - in_band))
    return path.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if("ends").alias("n_ends"),
        F.any_value("bytes").alias("bytes"),
        F.any_value("above").alias("above"),
    )


def _to_ancestors(totals: DataFrame, itself: bool) -> DataFrame:
    """What each node adds to the nodes in its list `above`, and to itself if asked."""
    receivers = F.concat("above", F.array("node")) if itself else F.col("above")
    sent = totals.select("node", "n_leaves", "saved", F.explode(receivers).alias("to"))
    is_child = (F.col("to.depth") == F.col("node.depth") - 1).cast("long")
    return sent.groupBy(F.col("to").alias("node")).agg(
        F.sum(is_child).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")
    )


def _plus(column: str) -> Column:
    return (F.col(column) + F.coalesce(F.col(f"more_{column}"), F.lit(0))).alias(column)


def _added(totals: DataFrame, more: DataFrame) -> DataFrame:
    more = more.select("node", *(F.col(c).alias(f"more_{c}") for c in COUNTS))
    rest = [c for c in totals.columns if c not in COUNTS]
    return totals.join(more, "node", "left").select(*rest, *map(_plus, COUNTS))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie over `turns` (conv_id, turn, role, text), and where conversations end.

    Nodes: node (its key), depth, conv_id (the smallest with this beginning), parent_conv_id (the
    parent's; null for the root), n_convs, n_children, n_leaves (nodes without children in its
    subtree, itself included) and saved_tokens (over its subtree: the UTF-8 bytes of a node's last
    text times the conversations that need not store it again). Ends: node and conv_id, one row per
    conversation.

    Turns go by `turn`, null first, equal ones by role and then in a fixed order. A null role or
    text is empty. `conversations` (conv_id) names those that may have no turn; they end at the
    root. Rows without conv_id are left out, repeated rows are turns each. No conversations, no
    nodes. `height` is that of a band.
    """
    beginnings = staged(_shared_turns(turns, turns if conversations is None else conversations), "beginnings")
    deepest = beginnings.agg(F.max("depth")).first()[0] or 0
    height = height or max(2, math.isqrt(deepest) + 1)
    nodes = staged(_nodes(beginnings, height), "trie-nodes")
    own = nodes.select(
        "node", "above", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")
    )
    topmost = F.col("node.depth") % height == 0
    # Within bands, all at once. The topmost nodes' lists lead out of their band and wait.
    inside = _to_ancestors(own.withColumn("above", F.when(topmost, F.array().cast(own.schema["above"].dataType)).otherwise(F.col("above"))), itself=True)
    totals = staged(nodes.select("node", "above", "conv_id", "n_convs").join(inside, "node"), "band-totals")
    received = None
    for depth in range(deepest // height * height, 0, -height):
        tops = totals.where(F.col("node.depth") == depth)
        if received is not None:
            tops = _added(tops, received.where(F.col("node.depth") == depth))
        step = staged(_to_ancestors(tops, itself=False), "band-step")
        received = step if received is None else received.unionByName(step)
    if received is not None:
        totals = _added(totals, received)
    parent = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = totals.withColumn("parent", F.try_element_at("above", F.lit(-1))).join(parent, "parent", "left")
    ends = beginnings.where("ends").select("node", "conv_id")
    return found.select(
        "node", F.col("node.depth").cast("long").alias("depth"), "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens")
    ), ends
