"""The system's batch jobs, one function per report or table.

Every function takes a SparkSession and the root folder of the tables
(``<root>/<table>.parquet``) and returns a DataFrame.  Parameters have the
system's defaults; the operators in ``footfall.operators`` take the same
inputs as DataFrames for composition in other pipelines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import config
from footfall.functions.timing import plus_seconds, window_start
from footfall.operators import (activity, audience, clocks, frames, heartbeats, history, messages, movement, playlist, presence,
                                registry, routing, screens)
from footfall.sources.tables import read_registry, read_table


def _types(spark: SparkSession, root: str) -> DataFrame:
    reg = read_registry(spark, root)
    return registry.device_types(reg.devices, reg.persons, reg.person_types)


def ingested_log(spark: SparkSession, root: str) -> DataFrame:
    """The topic log, one row per message, classified and decoded."""
    return messages.ingest(read_table(spark, root, "messages"))


# --- presence -------------------------------------------------------------

def device_last_seen(spark: SparkSession, root: str, period_s: int = config.PERIOD_S) -> DataFrame:
    return presence.device_last_seen(read_table(spark, root, "probes"), period_s)


def present_devices(spark: SparkSession, root: str, period_s: int = config.PERIOD_S,
                    expiry_s: int = config.EXPIRY_S) -> DataFrame:
    return presence.present_devices(read_table(spark, root, "probes"), period_s, expiry_s)


def present_devices_last_probe(spark: SparkSession, root: str) -> DataFrame:
    return presence.present_devices_last_probe(read_table(spark, root, "probes"))


def sensor_latest_probe(spark: SparkSession, root: str) -> DataFrame:
    return presence.sensor_latest_probe(read_table(spark, root, "probes"))


def snapshot_ticks_filled(spark: SparkSession, root: str, mode: str = "tick") -> DataFrame:
    return presence.snapshot_ticks_filled(read_table(spark, root, "probes"), mode)


def site_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return presence.site_occupancy(read_table(spark, root, "probes"))


def hourly_occupancy_profile(spark: SparkSession, root: str) -> DataFrame:
    return presence.hourly_occupancy_profile(site_occupancy(spark, root))


def sensor_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return presence.sensor_occupancy(read_table(spark, root, "probes"))


def sensor_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much the sensors of a site hear the same devices, and how often the audience counts them twice."""
    return presence.sensor_overlap(read_table(spark, root, "probes"))


def sensor_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's per-minute presence snapshot as an audience and a history message."""
    return snapshots_of(read_table(spark, root, "probes"))


def snapshots_of(probes: DataFrame) -> DataFrame:
    p, e = config.PERIOD_S, config.EXPIRY_S
    # Only a probe near the window's end can make its device present.  Without their addresses,
    # all earlier probes of a window take one row together.
    late = F.col("ts") > plus_seconds(window_start("ts", p), p - e)
    seen = presence.device_last_seen(probes.withColumn("mac", F.when(late, F.col("mac"))), p)
    present = F.col("last_seen") > plus_seconds("window_start", p - e)
    snaps = (seen.groupBy("site", "serial", "window_start")
             .agg(F.sort_array(F.collect_set(F.when(present, F.col("mac")))).alias("macs"))
             .select("site", "serial", plus_seconds("window_start", p).alias("ts"),
                     F.array_join("macs", ", ").alias("body")))
    return messages.fan_out_snapshots(snaps).select("site", "serial", "ts", "routing_key", "body")


def snapshot_heartbeats(spark: SparkSession, root: str) -> DataFrame:
    """Both messages of every sensor at every tick, silent ticks included."""
    filled = snapshot_ticks_filled(spark, root, "tick")
    snaps = filled.select("site", "serial", F.col("tick").alias("ts"), F.array_join("macs", ", ").alias("body"))
    return messages.fan_out_snapshots(snaps).select("site", "serial", "ts", "routing_key", "body")


# --- audience -------------------------------------------------------------

def site_audience_slots(spark: SparkSession, root: str, period_s: int = config.PERIOD_S,
                        expiry_s: int = config.EXPIRY_S) -> DataFrame:
    return audience.site_audience_slots(read_table(spark, root, "probes"), _types(spark, root), period_s, expiry_s)


def hourly_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return audience.hourly_type_mix(site_audience_slots(spark, root))


def daily_site_audience(spark: SparkSession, root: str) -> DataFrame:
    return audience.daily_site_audience(present_devices(spark, root), _types(spark, root))


def unknown_audience(spark: SparkSession, root: str) -> DataFrame:
    """Person types of the unregistered devices at each site; registered addresses ending in 0 to 3 test the estimate."""
    return audience.unknown_audience(present_devices(spark, root), _types(spark, root), read_registry(spark, root).person_types,
                                     F.substring("mac", -1, 1).isin("0", "1", "2", "3"))


def unregistered_share(spark: SparkSession, root: str) -> DataFrame:
    return audience.unregistered_share(present_devices(spark, root), _types(spark, root))


def returning_devices(spark: SparkSession, root: str) -> DataFrame:
    return audience.returning_devices(present_devices(spark, root))


def device_type_lookup(spark: SparkSession, root: str) -> DataFrame:
    return _typed_sightings(ingested_log(spark, root), _types(spark, root))


def _typed_sightings(ingested: DataFrame, types: DataFrame) -> DataFrame:
    return audience.label_types(messages.snapshot_tokens(ingested), types).select(
        "msg_id", "position", "site", "window_start", "mac", "type_name")


def audience_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sightings per site, minute and type from snapshot messages."""
    return counts_of(ingested_log(spark, root), _types(spark, root))


def counts_of(ingested: DataFrame, types: DataFrame) -> DataFrame:
    return (_typed_sightings(ingested, types).groupBy("site", "window_start", "type_name")
            .agg(F.count("*").alias("n")))


def unknown_labels_alternate(spark: SparkSession, root: str) -> DataFrame:
    return audience.alternate_unknown_labels(audience_counts(spark, root))


def count_encode(spark: SparkSession, root: str) -> DataFrame:
    return messages.count_encode(audience_counts(spark, root))


# --- messages -------------------------------------------------------------

def message_ingest(spark: SparkSession, root: str) -> DataFrame:
    return messages.ingest_view(ingested_log(spark, root))


def message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return messages.message_quarantine(ingested_log(spark, root))


def snapshot_tokens(spark: SparkSession, root: str, trim: bool = True, keep_empty: bool = False) -> DataFrame:
    return messages.snapshot_tokens(ingested_log(spark, root), trim=trim, keep_empty=keep_empty)


def heartbeat_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of minutes in which a sensor published nothing."""
    return heartbeats.silent_gaps(heartbeats.heard_runs(ingested_log(spark, root)))


def history_parse(spark: SparkSession, root: str) -> DataFrame:
    return messages.history_parse(ingested_log(spark, root))


def count_decode(spark: SparkSession, root: str) -> DataFrame:
    return messages.count_decode(ingested_log(spark, root))


def count_message_slots(spark: SparkSession, root: str) -> DataFrame:
    return messages.count_message_slots(ingested_log(spark, root))


def lost_messages(spark: SparkSession, root: str) -> DataFrame:
    """Sensor messages that reached only one of their two destinations, per site and minute."""
    return messages.lost_messages(ingested_log(spark, root))


# --- registry -------------------------------------------------------------

def registry_load(spark: SparkSession, root: str) -> DataFrame:
    return registry.registry_load(read_registry(spark, root))


def sensor_locations(spark: SparkSession, root: str) -> DataFrame:
    return registry.sensor_locations(read_table(spark, root, "locations"))


def registry_quality(spark: SparkSession, root: str) -> DataFrame:
    return registry.registry_quality(read_registry(spark, root))


# --- history --------------------------------------------------------------

def history_parts(spark: SparkSession, root: str, start=None, end=None) -> tuple[DataFrame, DataFrame]:
    """Parsed history messages stamped in [start, end), and their sightings with what they resolve to."""
    ingested = ingested_log(spark, root)
    if start is not None:
        ingested = ingested.where(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        ingested = ingested.where(F.col("ts") < F.lit(end).cast("timestamp"))
    parsed = history.parse_history(ingested)
    resolved = history.resolved_sightings(parsed, read_registry(spark, root))
    return parsed, resolved


def visit_history(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Visits (msg_id, position, created, location_id, user_id) from history messages in [start, end)."""
    _, resolved = history_parts(spark, root, start, end)
    return history.visits(resolved)


def sighting_rejects(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    parsed, resolved = history_parts(spark, root, start, end)
    return history.sighting_rejects(parsed, resolved)


def location_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    return history.location_daily_visitors(visit_history(spark, root))


def probe_visits(spark: SparkSession, root: str) -> DataFrame:
    return history.probe_visits(present_devices(spark, root), read_registry(spark, root))


# --- displays -------------------------------------------------------------

def _slotted(spark: SparkSession, root: str) -> DataFrame:
    return messages.slotted_counts(ingested_log(spark, root))


def content_requests(spark: SparkSession, root: str) -> DataFrame:
    return playlist.content_requests(_slotted(spark, root), read_table(spark, root, "displays"))


def content_selection(spark: SparkSession, root: str) -> DataFrame:
    """Each display's content request with the content service's recorded reply."""
    return playlist.select_content(content_requests(spark, root), read_table(spark, root, "responses"))


def display_slot_log(spark: SparkSession, root: str) -> DataFrame:
    return playlist.display_slot_log(_slotted(spark, root), read_table(spark, root, "displays"))


def requested_content(spark: SparkSession, root: str) -> DataFrame:
    """Each display's requested minutes: whether the content service answered, its reply, and how many items it has."""
    return playlist.requested_content(playlist.requested_windows(_slotted(spark, root), read_table(spark, root, "displays")),
                                      read_table(spark, root, "responses"))


def response_items(spark: SparkSession, root: str) -> DataFrame:
    return playlist.response_items(read_table(spark, root, "responses"))


def display_playlists(spark: SparkSession, root: str, base_url: str = "") -> DataFrame:
    return playlist.display_playlists(_slotted(spark, root), read_table(spark, root, "displays"),
                                      read_table(spark, root, "responses"), read_table(spark, root, "assets"),
                                      base_url)


def visible_playlist(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return playlist.visible_playlist(display_playlists(spark, root), k)


def content_misses(spark: SparkSession, root: str) -> DataFrame:
    return playlist.content_misses(_slotted(spark, root), read_table(spark, root, "displays"),
                                   read_table(spark, root, "responses"), read_table(spark, root, "assets"))


def news_audience(spark: SparkSession, root: str) -> DataFrame:
    """For each news image, the audience it was shown to by person type."""
    return screens.news_audience(_slotted(spark, root), read_table(spark, root, "displays"), read_table(spark, root, "responses"))


def screen_time(spark: SparkSession, root: str) -> DataFrame:
    """How long each news image was on each screen per day."""
    requests = playlist.requested_windows(_slotted(spark, root), read_table(spark, root, "displays"))
    return screens.screen_time(requests, read_table(spark, root, "responses"))


def display_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per site and hour, how many displays got a count list and how many had news to show."""
    return screens.display_coverage(ingested_log(spark, root), _slotted(spark, root), read_table(spark, root, "displays"),
                                    read_table(spark, root, "responses"))


# --- frames ---------------------------------------------------------------

def frame_decode(spark: SparkSession, root: str) -> DataFrame:
    return frames.frame_decode(read_table(spark, root, "frames"))


def frames_to_probes(spark: SparkSession, root: str) -> DataFrame:
    return frames.frames_to_probes(read_table(spark, root, "frames"))


# --- routing --------------------------------------------------------------

def topic_match(spark: SparkSession, root: str, pattern: str = "campusnet.*.main-hall") -> DataFrame:
    return routing.topic_match(read_table(spark, root, "messages"), pattern)


def topic_subscribe(spark: SparkSession, root: str) -> DataFrame:
    return routing.topic_subscribe(read_table(spark, root, "messages"), read_table(spark, root, "bindings"))


def prefix_flag(spark: SparkSession, root: str, prefix: str = "ef") -> DataFrame:
    return routing.prefix_flag(read_table(spark, root, "messages"), prefix)


# --- activity -------------------------------------------------------------

def first_probes(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return activity.first_probes(read_table(spark, root, "probes"), n)


def late_probe_audit(spark: SparkSession, root: str, late_s: int = 60) -> DataFrame:
    return activity.late_probe_audit(read_table(spark, root, "probes"), late_s)


def dwell_sessions(spark: SparkSession, root: str, gap_s: int = 300) -> DataFrame:
    return activity.dwell_sessions(read_table(spark, root, "probes"), gap_s)


def site_flows(spark: SparkSession, root: str) -> DataFrame:
    """How many devices move from one site to another each day."""
    return movement.site_flows(dwell_sessions(spark, root))


def peak_crowd(spark: SparkSession, root: str) -> DataFrame:
    """The largest crowd at each site per day, and when it was there."""
    return movement.peak_crowd(dwell_sessions(spark, root))


def audience_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each site's audience for every hour of a day, forecast from the days before."""
    return movement.audience_forecast(site_occupancy(spark, root))


def dwell_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return activity.dwell_quantiles(dwell_sessions(spark, root))


def approx_site_reach(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_site_reach(read_table(spark, root, "probes"))


def sensor_health(spark: SparkSession, root: str) -> DataFrame:
    return activity.sensor_health(read_table(spark, root, "frames"), read_table(spark, root, "probes"),
                                  read_table(spark, root, "locations"))


def sensor_clock_drift(spark: SparkSession, root: str) -> DataFrame:
    return clocks.sensor_clock_drift(read_table(spark, root, "uploads"), read_table(spark, root, "probes"))


def probe_archive(spark: SparkSession, root: str) -> DataFrame:
    return activity.probe_archive(read_table(spark, root, "probes"))
