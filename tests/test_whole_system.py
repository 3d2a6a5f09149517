"""The run from captures to screens equals its jobs run one after the other over stored tables."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from footfall import schemas
from footfall.plans import jobs, whole_system
from tests.test_streaming import _copy, _sorted


def _store_log(published, path):
    """Published messages as a log table of their own."""
    (published.select(F.concat_ws("|", "routing_key", "body", F.unix_micros("ts")).alias("msg_id"), "ts",
                      F.lit("campusnet.data").alias("exchange"), "routing_key", F.col("body").cast("binary").alias("body"))
     .write.parquet(path))


def test_one_plan_equals_its_stored_steps(spark, data_dir, scratch):
    src = str(data_dir / "sf0.001")
    got = whole_system.captures_to_screens(spark, src)
    for step in "abc":
        _copy(spark, src, f"{scratch}/{step}", "devices", "persons", "person_types", "locations", "displays", "responses", "assets")
    columns = ["seq", "serial", "site", "ts", "mac", "ssid"]
    (spark.read.parquet(f"{src}/probes.parquet").select(columns).union(jobs.frames_to_probes(spark, src).select(columns))
     .write.parquet(f"{scratch}/a/probes.parquet"))
    _store_log(jobs.sensor_snapshots(spark, f"{scratch}/a"), f"{scratch}/b/messages.parquet")
    _store_log(jobs.count_encode(spark, f"{scratch}/b"), f"{scratch}/c/messages.parquet")
    requests = jobs.content_requests(spark, f"{scratch}/c").select("display_serial", "window_start", "request")
    expected = jobs.visible_playlist(spark, f"{scratch}/c").join(requests, ["display_serial", "window_start"]).select(got.columns)
    assert _sorted(got) == _sorted(expected) != []


def test_messages_are_made_once_for_all_their_readers(spark, scratch):
    at = datetime(2026, 3, 2, 10, 0, 55, tzinfo=timezone.utc)
    rows = {"probes": [{"seq": 1, "serial": "s1", "site": "hall", "ts": at, "mac": "0a0000000001"}]}
    for name in ("frames", "probes", "devices", "persons", "person_types", "locations", "displays", "responses", "assets"):
        spark.createDataFrame(rows.get(name, []), schemas.TABLES[name]).write.parquet(f"{scratch}/{name}.parquet")
    read = whole_system.captures_to_screens(spark, scratch).inputFiles()
    assert any("/displays.parquet/" in f for f in read)
    assert not [f for f in read if "/probes.parquet/" in f or "/frames.parquet/" in f]


def test_devices_heard_only_early_in_a_window_leave_an_empty_snapshot(spark):
    def probe(seq, serial, second, mac):
        return seq, serial, "hall", datetime(2026, 3, 2, 10, 0, second, tzinfo=timezone.utc), mac

    probes = spark.createDataFrame(
        [probe(1, "s1", 5, "a"), probe(2, "s1", 55, "a"), probe(3, "s1", 50, "b"), probe(4, "s1", 51, "c"), probe(5, "s2", 5, "a")],
        "seq long, serial string, site string, ts timestamp, mac string")
    history = jobs.snapshots_of(probes).where(F.col("routing_key").contains("historico"))
    assert sorted(r.body for r in history.collect()) == [":s2", "a, c:s1"]
