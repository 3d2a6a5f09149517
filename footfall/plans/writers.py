"""Write job outputs to tables: merges by key, period replacement and upserts.

Parquet tables have no MERGE, so each writer states its rule:

* ``append_new``: append only rows whose key is not in the table yet
  (archives, quarantines, requests, the message log).  Running it again with
  the same input adds nothing.
* ``replace_period``: rewrite the day partitions a period touches, keeping
  their rows outside the period (history backfill, probe visits).
* ``upsert_latest``: keep the latest row per key (the display playlists).

Rewrites go through a staging folder under ``spark.checkpoint.dir`` so a
table is never overwritten by a plan that is still reading it; the staging
folder is made by the writer and removed by it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.timing import utc_day
from footfall.operators import activity, erasure, frames, history
from footfall.plans import jobs
from footfall.sources.pcap import read_captures
from footfall.sources.tables import read_registry, read_table
from footfall.streaming.workspace import checkpoint_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def _staging(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/footfall/staging/{uuid.uuid4().hex}"


def _remove_staging(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def append_new(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
               partition_by: list[str] | None = None, within: Column | None = None) -> None:
    """Append the rows of ``df`` whose key is not yet in the table at ``path``.

    When the table is partitioned, the existing keys are read only from the
    partitions the new rows fall into.  To find these, ``df`` is computed once
    more, unless ``within`` tells them: a condition on the partition columns.
    """
    parts = partition_by or []
    if exists(spark, path):
        existing = spark.read.schema(df.schema).parquet(path)
        if within is not None:
            existing = existing.where(within)
        elif parts:
            touched = df.select(*parts).distinct()
            existing = existing.join(touched, parts, "left_semi")
        df = df.join(existing.select(*keys), keys, "left_anti")
    writer = df.write.mode("append")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


def replace_period(spark: SparkSession, df: DataFrame, path: str, time_col: str, start, end,
                   day_col: str = "day", only: Column | None = None) -> None:
    """Replace the rows of [start, end) in a table partitioned by the day of ``time_col``.

    ``df`` holds the period's new rows.  Rows of the touched days outside the
    period, or for which ``only`` does not hold, are kept; other days are not
    touched.  A day that loses its last row becomes empty.
    """
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    new = df.withColumn(day_col, utc_day(time_col))
    if not exists(spark, path):
        new.write.partitionBy(day_col).parquet(path)
        return
    table = spark.read.schema(new.schema).parquet(path)
    first, last = spark.range(1).select(utc_day(lo), utc_day(hi)).first()
    touched = table.where(F.col(day_col).between(first, last))
    replaced = (F.col(time_col) >= lo) & (F.col(time_col) < hi)
    if only is not None:
        replaced &= only
    staging = _staging(spark)
    touched.where(~replaced).unionByName(new.select(*table.columns)).write.partitionBy(day_col).parquet(staging)
    staged = spark.read.schema(table.schema).parquet(staging)
    emptied = touched.select(day_col).distinct().join(staged.select(day_col).distinct(), day_col, "left_anti").collect()
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(path))
    for (day,) in emptied:  # at most one for each day of the period
        staged.drop(day_col).limit(0).write.mode("overwrite").parquet(f"{path}/{day_col}={day}")
    _remove_staging(spark, staging)


def upsert_latest(spark: SparkSession, df: DataFrame, path: str, keys: list[str], order_col: str) -> None:
    """Keep, per key, the row with the greatest ``order_col`` among the table and ``df``."""
    rows = df
    if exists(spark, path):
        rows = spark.read.parquet(path).unionByName(df.select(*spark.read.parquet(path).columns))
    values = [c for c in rows.columns if c not in keys]
    latest = (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), order_col).alias("_v"))
              .select(*keys, *[F.col("_v")[v].alias(v) for v in values]))
    staging = _staging(spark)
    latest.write.mode("overwrite").parquet(staging)
    spark.read.parquet(staging).write.mode("overwrite").parquet(path)
    _remove_staging(spark, staging)


# --- the jobs' table outputs ------------------------------------------------

def save_frames_to_probes(spark: SparkSession, root: str, probes_path: str, rejects_path: str) -> None:
    """Decode stored captures: probe rows to one table, damaged frames with a reason to another."""
    raw = read_table(spark, root, "frames")
    append_new(spark, frames.frames_to_probes(raw).withColumn("day", utc_day("ts")), probes_path, ["seq"], ["day"])
    append_new(spark, frames.frame_rejects(raw).select("seq", "reason"), rejects_path, ["seq"])


def import_captures(spark: SparkSession, captures: str, frames_path: str) -> None:
    """Append the packets of capture files to a frame table (by day), each file's position once.

    The table has the columns of ``frames`` and can be read as such.
    """
    first = 0
    if exists(spark, frames_path):
        stored = spark.read.schema("seq bigint").parquet(frames_path)
        first = stored.agg(F.coalesce(F.max("seq") + 1, F.lit(0))).first()[0]
    append_new(spark, read_captures(spark, captures, first), frames_path, ["site", "serial", "day", "position"], ["day"])


def archive_probes(spark: SparkSession, root: str, archive_path: str, quarantine_path: str) -> None:
    """Merge an upload into the probe archive (by day and site) and set clockless rows aside."""
    probes = read_table(spark, root, "probes")
    append_new(spark, activity.probe_archive(probes), archive_path, ["seq"], ["day", "site"])
    append_new(spark, activity.clockless_probes(probes), quarantine_path, ["seq"])


def save_message_quarantine(spark: SparkSession, root: str, path: str) -> None:
    append_new(spark, jobs.message_quarantine(spark, root), path, ["msg_id"])


def save_content_requests(spark: SparkSession, root: str, path: str) -> None:
    """Requests for the content service, one row per display and count message."""
    append_new(spark, jobs.content_requests(spark, root).withColumn("day", utc_day("window_start")), path,
               ["display_serial", "msg_id"], ["day"])


def append_to_log(spark: SparkSession, log_rows: DataFrame, log_path: str, within: Column | None = None) -> None:
    """Append published messages (msg_id, ts, exchange, routing_key, body) to the log, once each.

    ``within`` is a condition on the days of the messages, if the caller knows them.
    """
    append_new(spark, log_rows.withColumn("day", utc_day("ts")), log_path, ["msg_id"], ["day"], within)


def publish_sensor_snapshots(spark: SparkSession, root: str, log_path: str) -> None:
    from footfall.operators.messages import as_log_rows
    snaps = jobs.sensor_snapshots(spark, root)
    append_to_log(spark, as_log_rows(snaps, ["site", "serial", "ts", "routing_key"]), log_path)


def publish_count_lists(spark: SparkSession, root: str, log_path: str) -> None:
    from footfall.operators.messages import as_log_rows
    append_to_log(spark, as_log_rows(jobs.count_encode(spark, root), ["routing_key", "window_start"]), log_path)


#: Where a visit comes from: a history message, or the probes of a device at a sensor.
FROM_LOG, FROM_PROBES = "log", "probes"
#: ``ts`` is the exact time of the message, or the end of the minute; ``created`` is cut to the second.
_HISTORY_COLUMNS = {"source": "string", "msg_id": "string", "position": "int", "serial": "string", "mac": "string",
                    "ts": "timestamp", "created": "timestamp", "location_id": "bigint", "user_id": "bigint"}
HISTORY_SCHEMA = ", ".join(f"{c} {kind}" for c, kind in _HISTORY_COLUMNS.items()) + ", day date"
HISTORY_KEYS = ["source", "msg_id", "position"]
# Whole-message rejects have no position; ``entry`` is the position, or 0 for them.
QUARANTINE_KEYS = ["msg_id", "entry"]


def _reject_rows(rejects: DataFrame, messages: DataFrame) -> DataFrame:
    """Rejects stamped with their message time and keyed by (msg_id, entry)."""
    return (rejects.join(messages.select("msg_id", F.col("ts").alias("msg_ts")), "msg_id")
            .withColumn("entry", F.coalesce(F.col("position"), F.lit(0))))


def _history_rows(visits: DataFrame, source: str) -> DataFrame:
    """Visits with all columns of the history table but the day."""
    given = visits.withColumn("source", F.lit(source))
    return given.select(*(F.col(c) if c in given.columns else F.lit(None).cast(kind).alias(c)
                          for c, kind in _HISTORY_COLUMNS.items()))


def append_visits(spark: SparkSession, visits: DataFrame, history_path: str) -> None:
    """Append visits from messages to the history table (by day), once per (msg_id, position)."""
    rows = _history_rows(visits, FROM_LOG).withColumn("day", utc_day("ts"))
    append_new(spark, rows, history_path, HISTORY_KEYS, ["day"])


def append_rejects(spark: SparkSession, rejects: DataFrame, messages: DataFrame, quarantine_path: str) -> None:
    """Append sighting rejects to the quarantine table (by day of the message), once per key."""
    rows = _reject_rows(rejects, messages).withColumn("day", utc_day("msg_ts"))
    append_new(spark, rows, quarantine_path, QUARANTINE_KEYS, ["day"])


def backfill_history(spark: SparkSession, root: str, history_path: str, quarantine_path: str, start, end) -> None:
    """Rebuild the visits and rejects of the history messages stamped in [start, end); visits from probes stay."""
    parsed, resolved = jobs.history_parts(spark, root, start, end)
    replace_period(spark, _history_rows(history.stamped_visits(resolved), FROM_LOG), history_path, "ts", start, end,
                   only=F.col("source") == FROM_LOG)
    rejects = history.sighting_rejects(parsed, resolved)
    replace_period(spark, _reject_rows(rejects, parsed), quarantine_path, "msg_ts", start, end)


def append_probe_visits(spark: SparkSession, root: str, history_path: str, start, end) -> None:
    """Write the visits that probes give for minutes ending in [start, end); visits from messages stay.

    They stand in the same table; running it again replaces the period's
    earlier visits from probes.
    """
    visits = jobs.probe_visits(spark, root).where(
        (F.col("created") >= F.lit(start).cast("timestamp")) & (F.col("created") < F.lit(end).cast("timestamp")))
    replace_period(spark, _history_rows(visits.withColumn("ts", F.col("created")), FROM_PROBES), history_path, "ts",
                   start, end, only=F.col("source") == FROM_PROBES)


def save_display_playlists(spark: SparkSession, root: str, requests_path: str, playlist_path: str,
                           base_url: str = "") -> None:
    """Write the content requests, then upsert each display's playlist by position."""
    save_content_requests(spark, root, requests_path)
    upsert_latest(spark, jobs.display_playlists(spark, root, base_url), playlist_path,
                  ["display_serial", "position"], "window_start")


def erase_people(spark: SparkSession, root: str, people: DataFrame, out: str) -> None:
    """Write the tables under ``root`` to the new folder ``out`` without ``people`` (person_id) and their devices.

    ``out`` holds the registry, probes, frames and message log, which all jobs
    read like ``root``, and the visit history rebuilt from the cleaned log.
    The tables under ``root`` stay as they are until they are swapped.
    """
    registry = read_registry(spark, root)

    def write(name: str, rows: DataFrame) -> None:
        rows.write.parquet(f"{out}/{name}.parquet")

    write("erased", erasure.addresses_of(registry.devices, people))
    erased = spark.read.parquet(f"{out}/erased.parquet")
    gone = people.select("person_id")
    write("persons", registry.persons.join(gone, "person_id", "left_anti").select(registry.persons.columns))
    write("devices", erasure.without_addresses(registry.devices, erased, erasure.plain_address()))
    write("person_types", registry.person_types)
    write("locations", registry.locations)
    write("probes", erasure.without_addresses(read_table(spark, root, "probes"), erased, F.col("mac")))
    write("frames", erasure.frames_without(read_table(spark, root, "frames"), erased))
    write("messages", erasure.masked_log(read_table(spark, root, "messages"), erased))
    _, resolved = jobs.history_parts(spark, out)
    append_visits(spark, history.stamped_visits(resolved), f"{out}/visits.parquet")
    _remove_staging(spark, f"{out}/erased.parquet")
