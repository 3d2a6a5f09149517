"""Stored raw captures: frame census, probe extraction and damaged-frame rejects.

Header fields are computed on every row before deduplication by ``seq``
(repeated uploads are exact copies), so the shuffle that collapses copies
carries a few small columns rather than the packet bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.frames import with_frame_fields


def frame_decode(frames: DataFrame) -> DataFrame:
    return (with_frame_fields(frames)
            .select("seq", "serial", "site", "ts", "frame_type", "frame_subtype", "damaged")
            .dropDuplicates(["seq"]))


def frames_to_probes(frames: DataFrame) -> DataFrame:
    return (with_frame_fields(frames).where(F.col("is_probe_request"))
            .select("seq", "serial", "site", "ts", "mac", "ssid")
            .dropDuplicates(["seq"]))


def frame_rejects(frames: DataFrame) -> DataFrame:
    return (with_frame_fields(frames).where(F.col("damaged"))
            .select("seq", "serial", "site", "ts", F.col("damage_reason").alias("reason"))
            .dropDuplicates(["seq"]))
