"""Table writers: reruns leave tables unchanged, periods are replaced, playlists upserted."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F
from footfall.plans import jobs, writers
from tests.helpers import at, messages, probes, table


def test_archive_merge_is_idempotent(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    archive, quarantine = f"{scratch}/archive", f"{scratch}/clockless"
    writers.archive_probes(spark, root, archive, quarantine)
    first = spark.read.parquet(archive).count()
    writers.archive_probes(spark, root, archive, quarantine)
    got = spark.read.parquet(archive)
    assert got.count() == first == jobs.probe_archive(spark, root).count()
    assert got.select("seq").distinct().count() == first
    assert sorted(c for c in got.columns) == sorted(["seq", "serial", "site", "ts", "mac", "ssid", "day"])
    assert spark.read.parquet(quarantine).where(F.year("ts") >= 2001).count() == 0


def test_backfill_twice_keeps_one_copy_and_other_periods(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    hist, quar = f"{scratch}/history", f"{scratch}/quarantine"
    all_visits = jobs.visit_history(spark, root)
    writers.backfill_history(spark, root, hist, quar, "2026-03-01 00:00:00", "2026-03-10 00:00:00")
    total = spark.read.parquet(hist).count()
    assert total == all_visits.count()
    writers.backfill_history(spark, root, hist, quar, "2026-03-03 06:00:00", "2026-03-04 18:30:00")
    got = spark.read.parquet(hist)
    assert got.count() == total
    assert got.groupBy("msg_id", "position").count().where("count > 1").count() == 0
    expected = sorted(map(tuple, all_visits.collect()))
    assert sorted(map(tuple, got.select(*all_visits.columns).collect())) == expected


def _history_messages(spark, root, rows):
    """Made-up history messages of one registered device at one registered sensor."""
    table(spark, "devices", [("aa", 1)]).write.parquet(f"{root}/devices.parquet")
    table(spark, "persons", [(1, 1, 77)]).write.parquet(f"{root}/persons.parquet")
    table(spark, "person_types", [(1, "staff")]).write.parquet(f"{root}/person_types.parquet")
    table(spark, "locations", [(3, "s1")]).write.parquet(f"{root}/locations.parquet")
    _replace_log(spark, root, rows)


def _replace_log(spark, root, rows):
    log = [(m, t, "campusnet.historico.coletor.hall", "aa:s1") for m, t in rows]
    messages(spark, log).write.mode("overwrite").parquet(f"{root}/messages.parquet")


def test_backfill_clears_days_and_cuts_within_a_second(spark, scratch):
    root, hist, quar = f"{scratch}/tables", f"{scratch}/history", f"{scratch}/quarantine"
    day = 24 * 3600
    _history_messages(spark, root, [("a", 0.25), ("b", 0.75), ("c", day), ("d", 2 * day)])
    stored = lambda: sorted(r.msg_id for r in spark.read.parquet(hist).collect())
    writers.backfill_history(spark, root, hist, quar, at(0), at(3 * day))
    assert stored() == ["a", "b", "c", "d"]
    # The log lost its messages of the second day, and those of the first second on both sides of the cut.
    _replace_log(spark, root, [("d", 2 * day)])
    writers.backfill_history(spark, root, hist, quar, at(0.5), at(1.5 * day))
    assert stored() == ["a", "d"]
    writers.backfill_history(spark, root, hist, quar, at(-day), at(4 * day))
    assert stored() == ["d"]


def test_visits_from_probes_and_messages_share_a_table(spark, scratch):
    root, hist, quar = f"{scratch}/tables", f"{scratch}/history", f"{scratch}/quarantine"
    _history_messages(spark, root, [("a", 60), ("b", 120)])
    probes(spark, [(1, "s1", "hall", 55, "aa"), (2, "s1", "hall", 115, "aa"), (3, "s9", "hall", 55, "aa")]).write.parquet(
        f"{root}/probes.parquet")
    period = at(0), at(3600)
    writers.backfill_history(spark, root, hist, quar, *period)
    for _ in range(2):
        writers.append_probe_visits(spark, root, hist, *period)
    writers.backfill_history(spark, root, hist, quar, *period)
    got = sorted((r.source, r.ts, r.location_id, r.user_id) for r in spark.read.parquet(hist).collect())
    assert got == [(source, at(t), 3, 77) for source in ("log", "probes") for t in (60, 120)]


def test_playlist_upsert_keeps_latest_per_position(spark, scratch):
    path = f"{scratch}/playlist"
    cols = "display_serial string, position int, window_start timestamp, image string, url string, " \
           "file_name string, content binary"
    w1, w2 = dt.datetime(2026, 3, 2, 10, 0), dt.datetime(2026, 3, 2, 10, 5)
    first = spark.createDataFrame([("d", i, w1, f"x{i}", f"x{i}", f"00{i}.png", None) for i in (1, 2, 3)], cols)
    second = spark.createDataFrame([("d", i, w2, f"p{i}", f"p{i}", f"00{i}.png", None) for i in (1, 2)], cols)
    writers.upsert_latest(spark, first, path, ["display_serial", "position"], "window_start")
    writers.upsert_latest(spark, second, path, ["display_serial", "position"], "window_start")
    writers.upsert_latest(spark, second, path, ["display_serial", "position"], "window_start")
    got = sorted((r.position, r.image) for r in spark.read.parquet(path).collect())
    assert got == [(1, "p1"), (2, "p2"), (3, "x3")]


def test_log_append_is_once_per_message(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    log = f"{scratch}/log"
    writers.publish_sensor_snapshots(spark, root, log)
    writers.publish_sensor_snapshots(spark, root, log)
    got = spark.read.parquet(log)
    assert got.count() == jobs.sensor_snapshots(spark, root).count()
    assert got.select("msg_id").distinct().count() == got.count()


def test_content_selection_pairs_requests_with_replies(spark, data_dir):
    root = str(data_dir / "sf0.001")
    sel = jobs.content_selection(spark, root)
    assert sel.count() == jobs.content_requests(spark, root).count()
    with_items = sel.where(F.size("images") > 0).count()
    assert with_items > 0
