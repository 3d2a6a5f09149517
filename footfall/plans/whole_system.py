"""The whole system in one run: from captures and probes to what the screens show.

Several jobs read the messages that sensors and audience counts publish.  As on
the topic log, each message is made once and stored, and its readers share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import frames, history, messages, playlist, registry
from footfall.plans import jobs, writers
from footfall.sources.tables import read_registry, read_table
from footfall.streaming.workspace import new_run


def all_probes(spark: SparkSession, root: str) -> DataFrame:
    """Probes that sensors uploaded, decoded or as raw frames."""
    return read_table(spark, root, "probes").unionByName(frames.frames_to_probes(read_table(spark, root, "frames")))


def published(spark: SparkSession, log_rows: DataFrame, path: str) -> DataFrame:
    """Store messages, classified and decoded, in the new table ``path`` and return them as jobs read them from the log."""
    log = messages.ingest_view(messages.normalize(log_rows))
    log.write.parquet(path)
    return spark.read.schema(log.schema).parquet(path)


def snapshot_messages(probes: DataFrame) -> DataFrame:
    """The messages that the sensors publish for these probes."""
    return messages.as_log_rows(jobs.snapshots_of(probes), ["site", "serial", "ts", "routing_key"])


def count_messages(spark: SparkSession, root: str, log: DataFrame) -> DataFrame:
    """The count lists that are published for the audiences in these snapshot messages."""
    reg = read_registry(spark, root)
    counts = jobs.counts_of(log, registry.device_types(reg.devices, reg.persons, reg.person_types))
    return messages.as_log_rows(messages.count_encode(counts), ["routing_key", "window_start"])


def screens(spark: SparkSession, root: str, lists: DataFrame, k: int = 10) -> DataFrame:
    """What each display shows for these count lists, with the request that brought it."""
    displays = read_table(spark, root, "displays")
    slotted = messages.slotted_counts(lists)
    shown = playlist.visible_playlist(playlist.display_playlists(
        slotted, displays, read_table(spark, root, "responses"), read_table(spark, root, "assets")), k)
    requests = playlist.content_requests(slotted, displays).select("display_serial", "window_start", "request")
    return shown.join(requests, ["display_serial", "window_start"]).select(
        "display_serial", "position", "window_start", "image", "file_name", "content", "request")


def captures_to_screens(spark: SparkSession, root: str) -> DataFrame:
    """Run the system over stored frames and probes.

    Damaged frames, the published messages, the visit history and its rejects
    are written to tables of a new run; the result is what the screens show.
    """
    out = new_run(spark, "whole_system")
    writers.append_new(spark, frames.frame_rejects(read_table(spark, root, "frames")), f"{out}/frame_rejects", ["seq"])
    log = published(spark, snapshot_messages(all_probes(spark, root)), f"{out}/snapshots")
    parsed = history.parse_history(log)
    resolved = history.resolved_sightings(parsed, read_registry(spark, root))
    writers.append_visits(spark, history.stamped_visits(resolved), f"{out}/history")
    writers.append_rejects(spark, history.sighting_rejects(parsed, resolved), parsed, f"{out}/quarantine")
    return screens(spark, root, published(spark, count_messages(spark, root, log), f"{out}/count_lists"))
