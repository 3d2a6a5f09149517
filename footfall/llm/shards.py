"""Contiguous shards of near equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.prefix import in_blocks, running_sums


def balanced_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each document goes: its id, size, text_crc32, shard and slot.

    Documents are laid out by id (nulls first, ties by checksum and size) and
    the line is cut at ``shards`` equal targets of bytes, so each shard is one
    range of ids and misses its target by at most half a document at each end.  size is the
    text's UTF-8 bytes plus 1; a null text counts as empty.  slot numbers the
    documents of a shard from 0 without gaps.  Repeated rows each get a slot,
    and a document larger than a target leaves other shards empty.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    sized = docs.select(F.col(f"`{id_col}`").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    order = [F.col("id"), F.col("text_crc32"), F.col("size")]
    laid = running_sums(in_blocks(sized, *order), [], order, {"before": F.col("size"), "row": F.lit(1)})
    cut = laid.withColumn("shard", F.floor((F.col("before") + F.col("size") / 2) * shards / F.col("before_all")).cast("int")).drop("block")
    first = cut.groupBy("shard").agg(F.min("row").alias("first"))  # one row for each shard
    return cut.join(first, "shard").select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                                           (F.col("row") - F.col("first")).alias("slot"))
