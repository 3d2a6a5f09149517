"""Presence: which devices each sensor hears, window by window.

Sensors keep, per device, the time of its latest probe and drop devices not
heard for ``expiry`` seconds.  Every ``period`` seconds they publish the set
of devices still present.  Two expiry rules exist:

* ``tick`` (default): age is measured from the end of the window, so a silent
  room empties;
* ``last_probe`` (the original sensors): age is measured from the sensor's
  latest probe, so a silent room keeps reporting its last occupants.

All operators aggregate before they join or sort: one device or sensor may
produce a large share of the rows, but after the first aggregation it holds at
most one row per window, so no task receives more than time allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall import config
from footfall.functions.timing import has_clock, plus_seconds, utc_day, utc_hour, window_start


def check_expiry(period_s: int, expiry_s: int) -> None:
    if period_s <= 0 or expiry_s < 0:
        raise ValueError("period must be positive and expiry non-negative")
    if expiry_s > period_s:
        raise ValueError(f"expiry ({expiry_s} s) must not exceed the period ({period_s} s)")


def device_last_seen(probes: DataFrame, period_s: int = config.PERIOD_S) -> DataFrame:
    """One row per (site, serial, window_start, mac): latest probe and distinct probes."""
    return (
        probes.groupBy("site", "serial", window_start("ts", period_s).alias("window_start"), "mac")
        .agg(F.max("ts").alias("last_seen"), F.count_distinct("seq").alias("probes"))
    )


def present_devices(probes: DataFrame, period_s: int = config.PERIOD_S,
                    expiry_s: int = config.EXPIRY_S) -> DataFrame:
    """Devices present at each sensor at the end of each window (expiry from the tick).

    A device is present when its latest probe in the window is later than the
    window end minus ``expiry``.  Repeated rows cannot change a maximum, so no
    deduplication is needed.
    """
    check_expiry(period_s, expiry_s)
    ws = window_start("ts", period_s)
    return (
        probes.groupBy("site", "serial", ws.alias("window_start"), "mac")
        .agg(F.max("ts").alias("last_seen"))
        .where(F.col("last_seen") > plus_seconds("window_start", period_s - expiry_s))
    )


def clocked(probes: DataFrame) -> DataFrame:
    """Probes from sensors with a set clock."""
    return probes.where(has_clock("ts"))


def seen_per_window(probes: DataFrame, period_s: int = config.PERIOD_S, with_probes: bool = False) -> DataFrame:
    """(site, serial, window_start, mac, last_seen[, probes]): the one aggregation over raw probes.

    Every tick-based job derives its sensor windows, anchors and present sets
    from this, so the probe table is scanned and shuffled once.
    """
    aggs = [F.max("ts").alias("last_seen")]
    if with_probes:
        aggs.append(F.count_distinct("seq").alias("probes"))
    ws = window_start("ts", period_s)
    # The keys are never null; saying so once keeps every consumer's plan of
    # this aggregation identical, so Spark computes its shuffle once and reuses it.
    keyed = probes.where(F.col("site").isNotNull() & F.col("serial").isNotNull() & F.col("mac").isNotNull()
                         & ws.isNotNull())
    return keyed.groupBy("site", "serial", ws.alias("window_start"), "mac").agg(*aggs)


def clocked_seen(probes: DataFrame | None, seen: DataFrame | None, period_s: int,
                 with_probes: bool = False) -> DataFrame:
    """Per-device window rows of clocked sensors, from raw probes or a stored ``device_last_seen`` table.

    A deployment that stores ``device_last_seen`` (for example once a day)
    can hand it to every tick job instead of re-reading the probes; windows
    before the clock bound hold only clockless rows, as the bound is
    minute-aligned.
    """
    if seen is not None:
        return seen.where(has_clock("window_start"))
    return seen_per_window(clocked(probes), period_s, with_probes)


def windows_of(seen: DataFrame) -> DataFrame:
    """Per (site, serial, window_start) with probes: the latest probe (and distinct probes if counted)."""
    aggs = [F.max("last_seen").alias("anchor")]
    if "probes" in seen.columns:
        # A seq belongs to one address, so per-address distinct counts add up.
        aggs.append(F.sum("probes").cast("bigint").alias("probes_in_window"))
    return seen.groupBy("site", "serial", "window_start").agg(*aggs)


def is_present(period_s: int, expiry_s: int) -> Column:
    """Whether a device of a window is still present at the window's end."""
    return F.col("last_seen") > plus_seconds("window_start", period_s - expiry_s)


def present_of(seen: DataFrame, period_s: int, expiry_s: int) -> DataFrame:
    return seen.where(is_present(period_s, expiry_s))


def tick_grid(windows: DataFrame, period_s: int = config.PERIOD_S) -> DataFrame:
    """Every tick of every sensor, from its first to its last window, silent ones included.

    ``windows`` holds one row per non-empty (site, serial, window_start).  Each
    one is repeated for the silent windows that follow it, with all its
    columns: ``source_window`` is its own start, ``window_start`` and ``tick``
    are the start and end of the window reported.  Rows per sensor are bounded
    by its time span, not by how many probes it sent.
    """
    step = F.expr(f"INTERVAL {int(period_s)} SECONDS")
    following = F.lead("window_start").over(Window.partitionBy("site", "serial").orderBy("window_start"))
    until = F.coalesce(plus_seconds(following, -period_s), F.col("window_start"))
    return (
        windows.withColumn("until", until).withColumnRenamed("window_start", "source_window")
        .withColumn("window_start", F.explode(F.sequence("source_window", "until", step))).drop("until")
        .withColumn("tick", plus_seconds("window_start", period_s))
    )


def _last_probe_sets(seen: DataFrame, period_s: int, expiry_s: int) -> DataFrame:
    """Present set at the tick ending each non-empty window, under the last-probe rule.

    The anchor is the window's latest probe.  Devices whose latest probe lies
    in ``(anchor - expiry, anchor]`` are present; since expiry <= period they
    were heard in this window or within ``expiry`` before it.
    """
    candidates = seen.where(F.col("site").isNotNull() & F.col("serial").isNotNull()).select(
        "site", "serial", "mac", "last_seen",
        F.explode(F.array(F.col("window_start"), plus_seconds("window_start", period_s))).alias("window_start")
    ).where(F.col("last_seen") > plus_seconds("window_start", -expiry_s))
    anchor = F.max("last_seen").over(Window.partitionBy("site", "serial", "window_start"))
    return (
        candidates.withColumn("anchor", anchor)
        # An earlier anchor means that nothing was heard in the window itself.
        .where((F.col("anchor") >= F.col("window_start")) & (F.col("last_seen") > plus_seconds("anchor", -expiry_s)))
        .groupBy("site", "serial", "window_start", "mac").agg(F.max("anchor").alias("anchor"))
    )


def present_devices_last_probe(probes: DataFrame | None, period_s: int = config.PERIOD_S,
                               expiry_s: int = config.EXPIRY_S, seen: DataFrame | None = None) -> DataFrame:
    """(site, serial, tick, mac, anchor) for every tick, silent ticks included."""
    check_expiry(period_s, expiry_s)
    seen = clocked_seen(probes, seen, period_s)
    sets = _last_probe_sets(seen, period_s, expiry_s)
    grid = tick_grid(windows_of(seen).select("site", "serial", "window_start"), period_s)
    return (
        grid.join(sets.withColumnRenamed("window_start", "source_window"), ["site", "serial", "source_window"])
        .select("site", "serial", "tick", "mac", "anchor")
    )


def sensor_latest_probe(probes: DataFrame | None, period_s: int = config.PERIOD_S,
                        seen: DataFrame | None = None) -> DataFrame:
    """For every tick of every sensor: latest probe so far, staleness and probes in the window."""
    windows = windows_of(clocked_seen(probes, seen, period_s, with_probes=True))
    return tick_grid(windows, period_s).select(
        "site", "serial", "tick", "anchor",
        F.floor((F.unix_micros("tick") - F.unix_micros("anchor")) / F.lit(1_000_000)).cast("bigint").alias("staleness_s"),
        _unless_silent("probes_in_window", F.lit(0).cast("bigint")).alias("probes_in_window"))


def _unless_silent(value: str, otherwise: Column) -> Column:
    """A column of ``tick_grid`` for the window that it describes, ``otherwise`` for silent windows after it."""
    return F.when(F.col("window_start") == F.col("source_window"), F.col(value)).otherwise(otherwise)


def snapshot_ticks_filled(probes: DataFrame | None, mode: str = "tick", period_s: int = config.PERIOD_S,
                          expiry_s: int = config.EXPIRY_S, seen: DataFrame | None = None) -> DataFrame:
    """Every sensor's present set at every tick: (site, serial, tick, macs, n)."""
    if mode not in ("tick", "last_probe"):
        raise ValueError("mode must be 'tick' or 'last_probe'")
    check_expiry(period_s, expiry_s)
    seen = clocked_seen(probes, seen, period_s)
    if mode == "tick":
        present = F.when(is_present(period_s, expiry_s), F.col("mac"))
        sets = seen.groupBy("site", "serial", "window_start").agg(F.sort_array(F.collect_set(present)).alias("macs"))
        macs = _unless_silent("macs", F.array().cast("array<string>"))
    else:
        # Every window's latest probe is present, so no window is missing here.
        sets = (_last_probe_sets(seen, period_s, expiry_s)
                .groupBy("site", "serial", "window_start").agg(F.sort_array(F.collect_set("mac")).alias("macs")))
        macs = F.col("macs")
    return tick_grid(sets, period_s).select("site", "serial", "tick", macs.alias("macs")).withColumn("n", F.size("macs"))


def site_occupancy(probes: DataFrame | None, period_s: int = config.PERIOD_S,
                   expiry_s: int = config.EXPIRY_S, seen: DataFrame | None = None) -> DataFrame:
    """Per site and tick: distinct devices present at any of its sensors, and sensors reporting."""
    check_expiry(period_s, expiry_s)
    seen = clocked_seen(probes, seen, period_s)
    sensors = tick_grid(windows_of(seen), period_s).groupBy("site", "tick").agg(F.count("*").alias("sensors"))
    devices = (present_of(seen, period_s, expiry_s)
               .groupBy("site", plus_seconds("window_start", period_s).alias("tick"))
               .agg(F.count_distinct("mac").alias("devices")))
    return (sensors.join(devices, ["site", "tick"], "left")
            .select("site", "tick", F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices"),
                    F.col("sensors").cast("bigint").alias("sensors")))


def hourly_occupancy_profile(occupancy: DataFrame, period_s: int = config.PERIOD_S) -> DataFrame:
    """Per site and UTC hour of day: peak and mean devices, silent minutes counted as 0."""
    w = occupancy.withColumn("w", plus_seconds("tick", -period_s))
    days = w.groupBy("site").agg(F.count_distinct(utc_day("w")).alias("days"))
    ticks_per_hour = 3600 // period_s
    return (
        w.groupBy("site", utc_hour("w").alias("hour"))
        .agg(F.max("devices").alias("peak_devices"), F.sum("devices").alias("device_minutes"))
        .join(days, "site")
        .select("site", "hour", F.col("peak_devices").cast("bigint"),
                (F.col("device_minutes") / (F.lit(ticks_per_hour) * F.col("days"))).cast("double")
                .alias("mean_devices"))
    )


def sensor_occupancy(probes: DataFrame | None, period_s: int = config.PERIOD_S,
                     expiry_s: int = config.EXPIRY_S, seen: DataFrame | None = None) -> DataFrame:
    """Per sensor and tick: devices present, with silent ticks as 0 (site, serial, tick, devices)."""
    check_expiry(period_s, expiry_s)
    seen = clocked_seen(probes, seen, period_s)
    counts = seen.groupBy("site", "serial", "window_start").agg(F.count_if(is_present(period_s, expiry_s)).alias("devices"))
    return tick_grid(counts, period_s).select(
        "site", "serial", "tick", _unless_silent("devices", F.lit(0).cast("bigint")).alias("devices"))


def sensor_overlap(probes: DataFrame | None, period_s: int = config.PERIOD_S, expiry_s: int = config.EXPIRY_S,
                   seen: DataFrame | None = None) -> DataFrame:
    """How much each two sensors of a site hear the same devices in the same windows.

    Returns site, serial_a, serial_b, hearings_a, hearings_b (devices and
    windows that each heard), shared (that both heard), devices (distinct ones
    among these) and counted_twice (shared ones present at both sensors).
    The sensors that heard a device in one window meet in one short list, so
    no table of hearings is joined with itself.
    """
    check_expiry(period_s, expiry_s)
    seen = clocked_seen(probes, seen, period_s)
    hearings = seen.groupBy("site", "serial").agg(F.count("*").alias("hearings"))
    a, b = (hearings.select("site", F.col("serial").alias(f"serial_{x}"), F.col("hearings").alias(f"hearings_{x}")) for x in "ab")
    sensors = a.join(b, "site").where("serial_a < serial_b")
    heard_by = F.sort_array(F.collect_list(F.struct("serial", is_present(period_s, expiry_s).alias("present"))))
    together = seen.groupBy("site", "mac", "window_start").agg(heard_by.alias("by")).where(F.size("by") > 1)
    pairs = F.flatten(F.transform("by", lambda x, i: F.transform(F.slice("by", i + 2, F.size("by")), lambda y: F.struct(
        x["serial"].alias("serial_a"), y["serial"].alias("serial_b"), (x["present"] & y["present"]).alias("twice")))))
    shared = (together.select("site", "mac", F.inline(pairs)).groupBy("site", "serial_a", "serial_b", "mac")
              .agg(F.count("*").alias("shared"), F.count_if("twice").alias("twice"))
              .groupBy("site", "serial_a", "serial_b")
              .agg(F.sum("shared").alias("shared"), F.count("*").alias("devices"), F.sum("twice").alias("counted_twice")))
    return sensors.join(shared, ["site", "serial_a", "serial_b"], "left").select(
        "site", "serial_a", "serial_b", "hearings_a", "hearings_b",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("shared", "devices", "counted_twice")))
