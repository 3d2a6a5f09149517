"""Activity analytics over stored probes and frames.

Sorting every probe of a device or sensor in one task does not survive a
device or sensor that holds a large share of all rows, so these operators
first collapse rows into bounded pieces (time buckets, sequence blocks) and
only then order what is left.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.frames import with_frame_fields
from footfall.functions.timing import MICROS, has_clock, seconds_between_exact, utc_day, window_start
from footfall.operators.presence import clocked


def first_probes(probes: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` distinct probes of each sensor by (ts, seq).

    ``dense_rank`` gives copies of one row the same rank, so the rank filter
    can run before deduplication; Spark applies it per partition ahead of the
    shuffle (a partial window group limit), so each task ships at most ``n``
    ranks per sensor.
    """
    w = Window.partitionBy("site", "serial").orderBy("ts", "seq")
    ranked = probes.select("site", "serial", "seq", "ts", "mac", "ssid", F.dense_rank().over(w).alias("rank"))
    return (ranked.where(F.col("rank") <= n).dropDuplicates(["seq"])
            .select("site", "serial", F.col("rank").cast("int").alias("rank"), "seq", "ts", "mac", "ssid"))


def late_probe_audit(probes: DataFrame, late_s: int = 60, block: int = 1 << 20) -> DataFrame:
    """Per sensor: probes, late ones, clockless ones and the worst lateness in seconds.

    A clocked row is late when its ts is more than ``late_s`` earlier than the
    greatest clocked ts among the sensor's rows with a smaller seq.  That
    running maximum is computed in two levels: within blocks of ``block``
    consecutive seq values, then across the blocks of a sensor, so no window
    holds more than one block of a sensor's rows.
    """
    rows = (probes.select("site", "serial", "seq", "ts").dropDuplicates(["seq"])
            .withColumn("clocked_ts", F.when(has_clock("ts"), F.col("ts")))
            .withColumn("block", F.expr(f"seq div {int(block)}")))
    in_block = Window.partitionBy("site", "serial", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("prev_in_block", F.max("clocked_ts").over(in_block))
    blocks = rows.groupBy("site", "serial", "block").agg(F.max("clocked_ts").alias("block_max"))
    across = Window.partitionBy("site", "serial").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("site", "serial", "block", F.max("block_max").over(across).alias("prev_blocks"))
    prev = F.greatest("prev_in_block", "prev_blocks")
    behind_us = F.unix_micros(prev) - F.unix_micros("clocked_ts")
    late = F.col("clocked_ts").isNotNull() & (behind_us > F.lit(late_s * MICROS))
    return (
        rows.join(blocks, ["site", "serial", "block"])
        .select("site", "serial", "clocked_ts", late.alias("late"),
                F.when(late, F.floor(behind_us / F.lit(MICROS))).alias("late_s"))
        .groupBy("site", "serial")
        .agg(F.count("*").alias("probes"), F.count(F.when(F.col("late"), 1)).alias("late_probes"),
             F.count(F.when(F.col("clocked_ts").isNull(), 1)).alias("clockless_probes"),
             F.coalesce(F.max("late_s"), F.lit(0)).cast("bigint").alias("max_late_s"))
    )


def dwell_sessions(probes: DataFrame, gap_s: int = 300) -> DataFrame:
    """Visits of each device at each site, cut where probes are more than ``gap_s`` apart.

    Probes are first collapsed per (site, mac, serial, bucket of ``gap_s``):
    no gap inside a bucket can exceed ``gap_s``, so a session can only start
    at the first probe of a bucket row.  The ordered pass then sees at most one
    row per sensor and bucket, bounded by time rather than by probe volume.
    """
    if gap_s <= 0:
        raise ValueError("gap must be positive")
    pieces = (clocked(probes)
              .groupBy("site", "mac", "serial", window_start("ts", gap_s).alias("bucket"))
              .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                   F.count_distinct("seq").alias("probes")))
    w = Window.partitionBy("site", "mac").orderBy("first_ts", "last_ts", "serial")
    before = F.max("last_ts").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros("first_ts") - F.unix_micros(before)
    starts = pieces.withColumn("new", F.when(before.isNull() | (gap > F.lit(gap_s * MICROS)), 1).otherwise(0))
    numbered = starts.withColumn("session", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("site", "mac", "session")
            .agg(F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"),
                 F.sum("probes").cast("bigint").alias("probes"), F.count_distinct("serial").alias("sensors"))
            .drop("session"))


def dwell_quantiles(sessions: DataFrame, relative_error: float = 0.005,
                    percents: tuple[int, ...] = (50, 90)) -> DataFrame:
    """Per site: sessions and estimates of the 50th and 90th percentile dwell (seconds).

    Dwell times go into logarithmic bins of relative width ``relative_error``
    (zero has a bin of its own); one aggregation counts sessions per site and
    bin, a cumulative sum over each site's bins finds the bin holding each
    quantile, and the bin's smallest observed dwell is reported.  The exact
    quantile lies in the same bin, so the estimate is within the bin's
    relative width of it, with no sort of the sessions themselves.
    """
    gamma = (1 + relative_error) / (1 - relative_error)
    dwell = seconds_between_exact("session_start", "session_end")
    binned = sessions.select("site", dwell.alias("dwell")).select(
        "site", "dwell",
        F.when(F.col("dwell") <= 0, F.lit(-(1 << 30)))
        .otherwise(F.ceil(F.log(F.col("dwell")) / F.lit(math.log(gamma)))).cast("bigint").alias("bin"))
    bins = binned.groupBy("site", "bin").agg(F.count("*").alias("k"), F.min("dwell").alias("low"))
    w = Window.partitionBy("site").orderBy("bin")
    cum = bins.select("site", "bin", "low", F.sum("k").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                      F.sum("k").over(Window.partitionBy("site")).alias("sessions"))
    # At least pct% of sessions at or below: 100 * cum >= pct * sessions, in integers.
    aggs = [F.min(F.when(F.col("cum") * 100 >= F.col("sessions") * pct, F.struct("bin", "low")))
            .getField("low").alias(f"p{pct}_s") for pct in percents]
    return cum.groupBy("site").agg(F.max("sessions").cast("bigint").alias("sessions"), *aggs)


def approx_site_reach(probes: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct devices per site and UTC day, from mergeable HLL sketches."""
    return (probes.groupBy("site", utc_day("ts").alias("day"))
            .agg(F.hll_sketch_agg("mac", lg_config_k).alias("sketch"))
            .select("site", "day", F.hll_sketch_estimate("sketch").cast("double").alias("devices_est")))


def sensor_health(frames: DataFrame, probes: DataFrame, locations: DataFrame) -> DataFrame:
    """Daily per-sensor capture health from frames and probes, with registration."""
    fr = (with_frame_fields(frames).select("seq", "site", "serial", utc_day("ts").alias("day"), "damaged",
                                           F.col("is_probe_request").alias("probe"))
          .dropDuplicates(["seq"])
          .groupBy("site", "serial", "day")
          .agg(F.count("*").alias("frames"), F.count(F.when(F.col("probe"), 1)).alias("probe_frames"),
               F.count(F.when(F.col("damaged"), 1)).alias("damaged_frames")))
    pr = (probes.select("seq", "site", "serial", "mac", utc_day("ts").alias("day"),
                        window_start("ts", 60).alias("minute"))
          .dropDuplicates(["seq"])
          .groupBy("site", "serial", "day")
          .agg(F.count("*").alias("probes"), F.count_distinct("mac").alias("devices"),
               F.count_distinct("minute").alias("active_minutes")))
    registered = locations.select("serial").distinct().withColumn("registered", F.lit(True))
    zero = F.lit(0).cast("bigint")
    return (fr.join(pr, ["site", "serial", "day"], "full")
            .join(registered, "serial", "left")
            .select("site", "serial", "day",
                    *[F.coalesce(c, zero).cast("bigint").alias(c) for c in
                      ["frames", "probe_frames", "damaged_frames", "probes", "devices", "active_minutes"]],
                    F.coalesce("registered", F.lit(False)).alias("registered")))


def probe_archive(probes: DataFrame) -> DataFrame:
    """Distinct clocked probes with their UTC day, ready to store by day and site."""
    return (probes.where(has_clock("ts")).dropDuplicates(["seq"])
            .select("seq", "serial", "site", "ts", "mac", "ssid", utc_day("ts").alias("day")))


def clockless_probes(probes: DataFrame) -> DataFrame:
    return probes.where(~has_clock("ts")).dropDuplicates(["seq"])
