"""Moves between sites and forecasts of their audience."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from footfall.operators import movement
from footfall.plans import jobs
from tests.helpers import at


def test_overlapping_sessions_still_count(spark):
    sessions = spark.createDataFrame(
        [("m", "b", at(0)), ("m", "a", at(0)), ("m", "a", at(50)), ("m", "c", at(60)), ("m", "b", at(70)), ("m", "a", at(80)),
         ("n", "a", at(5)), ("n", "b", at(9)), ("n", "a", at(24 * 3600))], "mac string, site string, session_start timestamp")
    got = sorted((r.from_site, r.to_site, r.moves, r.devices) for r in movement.site_flows(sessions).collect())
    assert got == [("a", "b", 2, 2), ("a", "c", 1, 1), ("b", "a", 2, 1), ("c", "b", 1, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecast_is_better_than_the_mean_and_ignores_the_future(spark, data_dir, folder):
    occupancy = jobs.site_occupancy(spark, str(data_dir / folder)).persist()
    hours, found = movement.hourly_audience(occupancy), movement.audience_forecast(occupancy).collect()
    last = hours.agg(F.max("day")).first()[0]
    target = last - dt.timedelta(days=1)
    means = {r.site: r.m for r in hours.where(F.col("day") < target).groupBy("site").agg(F.avg("devices").alias("m")).collect()}
    actual = {(r.site, r.hour): r.devices for r in hours.where(F.col("day") == target).collect()}
    assert {(r.site, r.hour) for r in found} == {(s, h) for s in means for h in range(24)}
    assert all(r.predicted >= 0 and r.actual == actual.get((r.site, r.hour), 0) for r in found)
    assert sum(abs(r.predicted - r.actual) for r in found) <= 1.1 * sum(abs(means[r.site] - r.actual) for r in found)
    # Other numbers on the day itself and later change no forecast.
    changed = occupancy.withColumn("devices", F.when(F.col("tick") > F.lit(target).cast("timestamp") + F.expr("INTERVAL 1 MINUTE"),
                                                     F.lit(7)).otherwise(F.col("devices")))
    assert {(r.site, r.hour): r.predicted for r in movement.audience_forecast(changed).collect()} == {
        (r.site, r.hour): r.predicted for r in found}
    occupancy.unpersist()


def test_forecast_needs_a_day_before(spark):
    rows = [("a", at(0), 3), ("a", at(24 * 3600), 5)]
    ticks = spark.createDataFrame(rows, "site string, tick timestamp, devices long")
    assert movement.audience_forecast(ticks).count() == 0
    one = ticks.union(spark.createDataFrame([("a", at(2 * 24 * 3600), 1)], ticks.schema))
    got = {r.hour: (r.predicted, r.actual) for r in movement.audience_forecast(one).collect()}
    hour = 9  # a tick at 10:00 ends the last minute of the hour before
    assert len(got) == 24 and got[hour] == (pytest.approx((3 / 60 + 3 / 60 / 24) / 2), pytest.approx(5 / 60))


def test_peak_crowd_counts_who_stays_over_midnight(spark):
    midnight = 14 * 3600  # seconds after the base time of the tests
    rows = [("a", at(0), at(10)), ("a", at(10), at(10)), ("a", at(11), at(midnight + 5)), ("a", at(midnight - 1), at(midnight + 24 * 3600)),
            ("a", at(midnight + 6), at(midnight + 7)), ("b", at(3), at(3))]
    sessions = spark.createDataFrame(rows, "site string, session_start timestamp, session_end timestamp")
    got = sorted((r.site, r.day.day, r.peak, r.peak_at) for r in movement.peak_crowd(sessions).collect())
    assert got == [("a", 2, 2, at(10)), ("a", 3, 2, at(midnight)), ("a", 4, 1, at(midnight + 24 * 3600)), ("b", 2, 1, at(3))]


@pytest.mark.parametrize("block_s", [900, 7000])
def test_peak_crowd_equals_a_count_at_every_instant(spark, block_s):
    pick, day_s = random.Random(7), 24 * 3600
    rows = [("a" if k % 3 else "b", at(start := pick.randrange(0, 3 * day_s, 600)), at(start + pick.choice([0, 600, 5400, day_s, 3 * day_s])))
            for k in range(60)]
    rows += [*rows[:5], (None, at(0), at(600))]  # equal sessions of several devices; a missing site has no crowd
    expected = {}
    for site in "ab":
        there = [(start, end) for name, start, end in rows if name == site]
        midnights = [dt.datetime(2026, 3, 2) + dt.timedelta(days=d) for d in range(9)]
        for t in sorted({t for session in there for t in session} | set(midnights)):
            n = sum(start <= t <= end for start, end in there)
            if n > expected.get((site, t.date()), (0,))[0]:
                expected[site, t.date()] = (n, t)
    sessions = spark.createDataFrame(rows, "site string, session_start timestamp, session_end timestamp")
    assert {(r.site, r.day): (r.peak, r.peak_at) for r in movement.peak_crowd(sessions, block_s).collect()} == expected
    assert movement.peak_crowd(sessions.limit(0)).count() == 0
