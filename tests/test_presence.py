"""Presence under both expiry rules, on the sensor example A@45 B@46 C@55 A@70 B@230 C@231."""

import random

import pytest
from pyspark.sql import functions as F

from footfall.operators import presence
from tests.helpers import BASE, at, probes

A, B, C = "020000000001", "020000000002", "020000000003"
# BASE is minute-aligned, so these offsets are seconds within epoch-aligned windows.
EXAMPLE = [(1, "s1", "hall", 45, A), (2, "s1", "hall", 46, B), (3, "s1", "hall", 55, C),
           (4, "s1", "hall", 70, A), (5, "s1", "hall", 230, B), (6, "s1", "hall", 231, C)]


def _by_tick(rows, tick_col="tick"):
    out = {}
    for r in rows:
        out.setdefault(int((r[tick_col] - BASE).total_seconds()), set()).add(r["mac"])
    return out


def test_tick_expiry(spark):
    df = presence.present_devices(probes(spark, EXAMPLE))
    got = _by_tick(df.withColumn("tick", F.col("window_start") + F.expr("INTERVAL 60 SECONDS")).collect())
    assert got == {60: {C}, 240: {C}}


def test_last_probe_expiry(spark):
    df = presence.present_devices_last_probe(probes(spark, EXAMPLE))
    assert _by_tick(df.collect()) == {60: {B, C}, 120: {A}, 180: {A}, 240: {B, C}}


def test_ticks_filled_both_modes(spark):
    tick = {int((r.tick - BASE).total_seconds()): r.macs
            for r in presence.snapshot_ticks_filled(probes(spark, EXAMPLE), "tick").collect()}
    last = {int((r.tick - BASE).total_seconds()): r.macs
            for r in presence.snapshot_ticks_filled(probes(spark, EXAMPLE), "last_probe").collect()}
    assert tick == {60: [C], 120: [], 180: [], 240: [C]}
    assert last == {60: [B, C], 120: [A], 180: [A], 240: [B, C]}


def test_latest_probe_staleness(spark):
    rows = {int((r.tick - BASE).total_seconds()): (r.staleness_s, r.probes_in_window)
            for r in presence.sensor_latest_probe(probes(spark, EXAMPLE)).collect()}
    assert rows == {60: (5, 3), 120: (50, 1), 180: (110, 0), 240: (9, 2)}


def test_expiry_longer_than_period_is_refused(spark):
    with pytest.raises(ValueError):
        presence.present_devices(probes(spark, EXAMPLE), period_s=60, expiry_s=61)


def test_repeated_rows_and_clockless_rows(spark):
    import datetime as dt
    rows = EXAMPLE + [(1, "s1", "hall", 45, A), (9, "s1", "hall", dt.datetime(1970, 1, 1, 0, 5, 7), A)]
    seen = presence.device_last_seen(probes(spark, rows)).collect()
    first = [r for r in seen if r.mac == A and r.window_start == BASE]
    assert first[0].probes == 1
    assert any(r.window_start.year == 1970 for r in seen)
    # Clockless rows never create ticks.
    assert all(r.tick.year == 2026 for r in presence.snapshot_ticks_filled(probes(spark, rows)).collect())


def test_site_occupancy_counts_a_device_once_across_sensors(spark):
    rows = [(1, "s1", "hall", 55, A), (2, "s2", "hall", 56, A), (3, "s2", "hall", 57, B), (4, "s1", "hall", 175, C)]
    occ = {(int((r.tick - BASE).total_seconds())): (r.devices, r.sensors)
           for r in presence.site_occupancy(probes(spark, rows)).collect()}
    assert occ == {60: (2, 2), 120: (0, 1), 180: (1, 1)}


def test_partitioning_does_not_change_results(spark):
    df = probes(spark, EXAMPLE)
    a = sorted(map(tuple, presence.present_devices_last_probe(df).collect()))
    b = sorted(map(tuple, presence.present_devices_last_probe(df.repartition(5)).collect()))
    assert a == b


def test_window_start_is_epoch_aligned(spark):
    df = probes(spark, [(1, "s", "x", at(0.5) .replace(second=7), A)])
    ws = presence.device_last_seen(df, period_s=300).first().window_start
    assert ws.minute % 5 == 0 and ws.second == 0


def test_tick_jobs_from_a_stored_last_seen_table(spark, data_dir, scratch):
    from footfall.sources.tables import read_table
    probes = read_table(spark, str(data_dir / "sf0.001"), "probes")
    presence.device_last_seen(probes).write.parquet(f"{scratch}/seen")
    seen = spark.read.parquet(f"{scratch}/seen")
    pairs = [(presence.present_devices_last_probe(probes), presence.present_devices_last_probe(None, seen=seen)),
             (presence.sensor_latest_probe(probes), presence.sensor_latest_probe(None, seen=seen)),
             (presence.snapshot_ticks_filled(probes), presence.snapshot_ticks_filled(None, seen=seen)),
             (presence.site_occupancy(probes), presence.site_occupancy(None, seen=seen)),
             (presence.sensor_occupancy(probes), presence.sensor_occupancy(None, seen=seen))]
    for direct, stored in pairs:
        assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, stored.collect()))


@pytest.mark.parametrize("expiry_s", [1, 10, 60])
def test_last_probe_sets_equal_a_search_through_all_probes(spark, expiry_s):
    pick = random.Random(expiry_s)
    rows = [(k, pick.choice(["s1", "s2"]), "hall", pick.choice([0, 60, 120, 600]) + pick.randrange(60), pick.choice([A, B, C])) for k in range(60)]
    expected = set()
    for serial in ("s1", "s2"):
        heard = [(t, mac) for _, s, _, t, mac in rows if s == serial]
        for tick in range(min(heard)[0] // 60 * 60 + 60, max(heard)[0] // 60 * 60 + 61, 60):
            anchor = max(t for t, _ in heard if t < tick)
            expected |= {("hall", serial, at(tick), mac, at(anchor)) for t, mac in heard if anchor - expiry_s < t <= anchor}
    found = presence.present_devices_last_probe(probes(spark, rows + rows[:9]), expiry_s=expiry_s).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_last_probe_sets_leave_out_unknown_sensors(spark):
    rows = [("hall", "s1", at(0), A, at(50)), ("hall", "s1", at(0), None, at(51)), ("hall", None, at(0), B, at(52)), (None, "s1", at(0), C, at(53))]
    seen = spark.createDataFrame(rows, "site string, serial string, window_start timestamp, mac string, last_seen timestamp")
    found = presence.present_devices_last_probe(None, seen=seen).collect()
    assert {(r.site, r.serial, r.mac, r.anchor) for r in found} == {("hall", "s1", A, at(51)), ("hall", "s1", None, at(51))}
    assert [tuple(r) for r in presence.snapshot_ticks_filled(None, "last_probe", seen=seen).collect()] == [("hall", "s1", at(60), [A], 1)]
    assert presence.present_devices_last_probe(None, seen=seen.limit(0)).count() == 0
