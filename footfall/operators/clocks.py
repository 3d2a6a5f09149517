"""Sensors' clocks: how far probe times are from the arrival of the messages that carried them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.timing import has_clock, utc_day

#: Sequence numbers are cut into blocks of 2**12, so that a probe meets only the uploads of its block.
BLOCK_BITS = 12


def upload_offsets(uploads: DataFrame, probes: DataFrame) -> DataFrame:
    """(serial, upload_id, newest, offset_us) for each upload that carries a probe with a set clock.

    An upload carries its sensor's probes from first_seq to last_seq.  The
    offset is its arrival minus its newest probe time.
    """
    once = uploads.select("upload_id", "serial", "arrived", "first_seq", "last_seq").distinct().where("first_seq <= last_seq")
    ranges = once.select("*", F.explode(F.sequence(F.shiftright("first_seq", BLOCK_BITS), F.shiftright("last_seq", BLOCK_BITS)))
                         .alias("block"))
    rows = probes.where(has_clock("ts")).select("serial", "seq", "ts", F.shiftright("seq", BLOCK_BITS).alias("block"))
    return (rows.join(ranges, ["serial", "block"]).where(F.col("seq").between(F.col("first_seq"), F.col("last_seq")))
            .groupBy("serial", "upload_id", "arrived").agg(F.max("ts").alias("newest"))
            .select("serial", "upload_id", "newest", (F.unix_micros("arrived") - F.unix_micros("newest")).alias("offset_us")))


def sensor_clock_drift(uploads: DataFrame, probes: DataFrame) -> DataFrame:
    """Per serial and UTC day: uploads, their median offset, and its change since the last day with uploads.

    Of an even number of offsets the lower middle one is the median.
    """
    day = Window.partitionBy("serial", "day")
    ranked = upload_offsets(uploads, probes).withColumn("day", utc_day("newest")).select(
        "serial", "day", "offset_us", F.row_number().over(day.orderBy("offset_us", "upload_id")).alias("rank"),
        F.count("*").over(day).alias("uploads"))
    middle = ranked.where(F.col("rank") == F.floor((F.col("uploads") + 1) / 2))
    before = F.lag("offset_us").over(Window.partitionBy("serial").orderBy("day"))
    return middle.select("serial", "day", "uploads", "offset_us", (F.col("offset_us") - before).alias("drift_us"))
