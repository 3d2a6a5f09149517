"""Batches of documents of like length, with the least padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.prefix import running_sums

#: Documents of a bucket that are numbered together.
BLOCK_ROWS = 1 << 12
#: Columns that packing adds.
ADDED = ("bucket", "padded_length", "batch", "slot")


def best_buckets(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that leave the least padding.

    Distinct lengths come in ascending order with their number of documents.
    best[j] is the padded size of the first j lengths; each round allows one
    more bucket.  The longer the last length of a bucket, the later its best
    start, so the starts of every second length bound those between them.
    """
    before = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    n = len(counts)
    best, cuts = np.concatenate([[0.0], np.full(n, np.inf)]), []
    for _ in range(min(buckets, n)):
        start, size = np.full(n + 2, n - 1), np.full(n + 1, np.inf)  # by the number of lengths so far
        start[0] = size[0] = 0
        step = 1 << n.bit_length()
        while step > 1:
            step //= 2
            ends = np.arange(step, n + 1, 2 * step)
            low = start[ends - step]
            high = np.minimum(start[np.minimum(ends + step, n + 1)], ends - 1)
            sizes = high - low + 1
            first = np.cumsum(sizes) - sizes
            each = np.repeat(np.arange(len(ends)), sizes)
            tried = np.arange(len(each)) - first[each] + low[each]
            whole = best[tried] + (before[ends[each]] - before[tried]) * lengths[ends[each] - 1]
            size[ends] = np.minimum.reduceat(whole, first)
            hits = np.flatnonzero(whole == size[ends][each])
            start[ends] = tried[hits[np.searchsorted(hits, first)]]
        best = size
        cuts.append(start)
    edges, j = [], n
    for start in reversed(cuts):
        if j:
            edges.append(int(lengths[j - 1]))
            j = int(start[j])
    return edges[::-1]


def packed(rows: DataFrame, id_col: str = "doc_id", length_col: str = "n_tokens", buckets: int = 16,
           budget: int = 65_536) -> DataFrame:
    """Put every row into a length bucket and a batch of it: adds bucket, padded_length, batch and slot.

    ``rows`` should be narrow: it is written to the checkpoint folder once.
    Dynamic programming over the counts of all distinct lengths chooses the buckets.
    Rows of a bucket are padded to padded_length; a batch takes as many as
    ``budget`` tokens allow.  A longer row makes a batch by itself.  A null
    length counts as 0.  Batches count from 0 in each bucket, mix the rows in
    hashed order of id, and are full but for the last.  Columns of ``rows``
    that are named like an added one give way to it.
    """
    row_id = F.col(f"`{id_col}`")
    # Rows without an id are told apart by their place, so that they spread over all blocks.
    mixed = F.xxhash64(row_id, F.when(row_id.isNull(), F.monotonically_increasing_id()))
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ADDED]
    rows = rows.select(F.struct(*kept).alias("doc"), row_id.alias("id"), mixed.alias("mixed"),
                       F.coalesce(F.col(f"`{length_col}`"), F.lit(0)).cast("long").alias("length")).checkpoint()
    n = F.col("length")
    table = rows.groupBy("length").agg(F.count("*").alias("n")).orderBy("length").toPandas()  # one row for each distinct length
    edges = best_buckets(table.length.to_numpy(), table.n.to_numpy(), buckets) or [0]
    blocks = max(1, int(table.n.sum()) // BLOCK_ROWS)
    bucket = sum((F.when(n > e, 1).otherwise(0) for e in edges[:-1]), F.lit(0))
    placed = rows.withColumns({"bucket": bucket, "block": F.pmod("mixed", F.lit(blocks))})
    numbered = running_sums(placed, ["bucket"], [F.col("mixed"), F.col("id")], {"row": F.lit(1)})
    padded = F.element_at(F.array(*map(F.lit, edges)), F.col("bucket") + 1).cast("long")
    rows_each = F.greatest(F.floor(F.lit(budget) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    return numbered.withColumn("padded_length", padded).select(
        "doc.*", "bucket", "padded_length",
        F.floor(F.col("row") / rows_each).alias("batch"), (F.col("row") % rows_each).cast("int").alias("slot"))
