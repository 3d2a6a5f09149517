"""Running sums over a whole table, from one total per block of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with a column block that numbers ranges of near equal size in the given order.

    The result is written to the checkpoint folder, so that every later step
    and every retry sees the same blocks.
    """
    return rows.repartitionByRange(*order).withColumn("block", F.spark_partition_id()).checkpoint()


def running_sums(rows: DataFrame, group: list[str], order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """Add for each entry of ``sums`` its total over all earlier rows, and the whole total as <name>_all.

    Rows come in the order of their column block, then of ``order``.  Each
    group counts by itself.  Rows stay in their blocks; only one total for
    each block meets the others.
    """
    inside = Window.partitionBy(*group, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(*group)
    none = F.lit(0).cast("long")
    totals = rows.groupBy(*group, "block").agg(*(F.sum(c).alias(f"{n}_sum") for n, c in sums.items()))
    starts = totals.select(*group, "block", *(x for n in sums for x in (
        F.coalesce(F.sum(f"{n}_sum").over(before), none).alias(f"{n}_start"),
        F.sum(f"{n}_sum").over(every).alias(f"{n}_all"))))
    local = rows.select("*", *(F.coalesce(F.sum(c).over(inside), none).alias(f"{n}_local") for n, c in sums.items()))
    return local.join(starts, [*group, "block"]).select(
        *(local[c] for c in rows.columns), *(x for n in sums for x in (
            (F.col(f"{n}_start") + F.col(f"{n}_local")).alias(n), F.col(f"{n}_all"))))
