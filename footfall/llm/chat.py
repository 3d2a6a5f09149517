"""Conversations from reply trees, formatted for training with a loss mask."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Template(NamedTuple):
    """Control strings around each turn; all begin with ``<|``, which a text never shows unescaped."""

    opening: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    trained: str = "assistant"


TEMPLATE = Template()


def escaped(text: Column) -> Column:
    """``text`` with ``<|`` written as ``<||``; null becomes empty."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def threads(messages: DataFrame) -> DataFrame:
    """Reply trees for tables without replies: each row answers the row before it.

    Takes conv_id, turn, role and text; rows of one conversation are ordered
    by turn (nulls first), then role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = messages.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("node"))
    return numbered.select("conv_id", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role",
                           "text", F.lit(0.0).alias("score"))


def root_to_leaf_paths(nodes: DataFrame) -> DataFrame:
    """Every path of each tree as rows (conv_id, leaf, node, up), up counting steps from the leaf.

    Takes conv_id, node and parent.  Each round joins the table of jumps with
    itself and so doubles the steps covered, which takes as many rounds as the
    longest path has binary digits.  A parent that does not exist makes its
    child a root.  Messages that answer each other in a circle are on no path.
    """
    known = nodes.select("conv_id", F.col("node").alias("to"))
    jumps = nodes.select("conv_id", "node", F.col("parent").alias("to")).join(known, ["conv_id", "to"]).select(
        "conv_id", "node", "to").checkpoint()
    parents = jumps.select("conv_id", F.col("to").alias("node")).distinct()
    roots = nodes.select("conv_id", "node").join(jumps, ["conv_id", "node"], "left_anti")
    paths = nodes.select("conv_id", "node").join(parents, ["conv_id", "node"], "left_anti").select(
        "conv_id", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up")).checkpoint()
    deepest = nodes.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step < deepest and not jumps.isEmpty():
        further = paths.join(jumps, ["conv_id", "node"]).select("conv_id", "leaf", F.col("to").alias("node"),
                                                                (F.col("up") + step).alias("up"))
        paths = paths.union(further).checkpoint()
        jumps = jumps.alias("a").join(jumps.alias("b"), (F.col("a.conv_id") == F.col("b.conv_id"))
                                      & (F.col("a.to") == F.col("b.node"))).select("a.conv_id", "a.node", "b.to").checkpoint()
        step *= 2
    whole = paths.join(roots, ["conv_id", "node"]).select("conv_id", "leaf")
    return paths.join(whole, ["conv_id", "leaf"])


def best_branches(messages: DataFrame, branches: int = 1, template: Template = TEMPLATE) -> DataFrame:
    """The ``branches`` best paths of each reply tree, one formatted conversation in each row.

    Takes conv_id, node, parent, role, text and score; (conv_id, node) is
    unique and node not null.  Rows without a conv_id are one conversation.  A path's score is the sum over its messages, null
    counting 0; ties go to the smaller leaf.  Returns conv_id, leaf, rank,
    formatted, and loss_spans: start and length in UTF-8 bytes of the texts
    that the model learns to write.  Null and empty texts become empty turns.
    """
    messages = messages.withColumn("conv_id", F.struct("conv_id"))  # as a field, null equals null in joins
    scored = root_to_leaf_paths(messages).join(messages.select("conv_id", "node", "score"), ["conv_id", "node"])
    order = Window.partitionBy("conv_id").orderBy(F.desc("total"), "leaf")
    chosen = (scored.groupBy("conv_id", "leaf").agg(F.sum(F.coalesce("score", F.lit(0.0))).alias("total"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches))
    turns = scored.drop("score").join(chosen.select("conv_id", "leaf", "rank"), ["conv_id", "leaf"]).join(
        messages.select("conv_id", "node", "role", "text"), ["conv_id", "node"])
    head = F.concat(F.lit(template.opening), escaped(F.col("role")), F.lit(template.middle))
    parts = turns.select("conv_id", "leaf", "rank", "up", head.alias("head"), escaped(F.col("text")).alias("body"),
                         F.coalesce(F.col("role") == template.trained, F.lit(False)).alias("learned"))
    size = F.octet_length("head") + F.octet_length("body") + len(template.closing)
    earlier = Window.partitionBy("conv_id", "leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("start", F.coalesce(F.sum(size).over(earlier), F.lit(0)) + F.octet_length("head"))
    listed = placed.groupBy("conv_id", "leaf", "rank").agg(F.sort_array(F.collect_list(F.struct(
        "start", F.octet_length("body").cast("long").alias("length"), "learned",
        F.concat("head", "body", F.lit(template.closing)).alias("turn")))).alias("turns"))
    return listed.select("conv_id.conv_id", "leaf", "rank", F.array_join("turns.turn", "").alias("formatted"),
                         F.transform(F.filter("turns", lambda t: t["learned"]),
                                     lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
                         .alias("loss_spans"))


def parsed_turns(formatted: Column, template: Template = TEMPLATE) -> Column:
    """The (role, text) turns of a formatted conversation, texts as they were."""
    turns = F.filter(F.split(formatted, f"\\Q{template.opening}\\E"), lambda x: x != "")
    return F.transform(turns, lambda x: F.struct(
        unescaped(F.substring_index(x, template.middle, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(x, template.middle, -1), template.closing, 1)).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was, nothing between."""
    return F.transform(F.array(formatted.cast("binary")), lambda b: F.array_join(F.transform(
        loss_spans, lambda s: unescaped(F.substring(b, (s["start"] + 1).cast("int"), s["length"].cast("int")).cast("string"))), ""))[0]
