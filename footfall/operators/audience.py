"""Audience: who is present at each site, by person type, and the display slots.

The path from probes to slots is: latest probe per device and window,
presence test, type lookup on the pre-aggregated rows, count per type, share
of the window's total, slots.  The type lookup joins after the first
aggregation, so a device that sends a third of all probes contributes one row
per sensor and window to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall import config
from footfall.functions.slots import display_slots, share
from footfall.functions.timing import utc_day, utc_hour
from footfall.operators.presence import present_devices


def label_types(rows: DataFrame, types: DataFrame, mac_col: str = "mac") -> DataFrame:
    """Attach ``type_name`` by exact address; unregistered addresses are ``unknown``."""
    return (rows.join(types.withColumnRenamed("mac", mac_col), mac_col, "left")
            .withColumn("type_name", F.coalesce(F.col("type_name"), F.lit(config.UNKNOWN_TYPE))))


def with_totals_and_slots(counts: DataFrame, group: list[str]) -> DataFrame:
    """Add ``total`` (sum of n over the group) and ``slots``.

    The window spans one site and window, which holds at most one row per
    person type, so it stays small whatever the data volume.
    """
    w = Window.partitionBy(*group)
    return (counts.withColumn("total", F.sum("n").over(w).cast("bigint"))
            .withColumn("slots", display_slots("n", "total")))


def site_audience_slots(probes: DataFrame, types: DataFrame, period_s: int = config.PERIOD_S,
                        expiry_s: int = config.EXPIRY_S) -> DataFrame:
    """(site, window_start, type_name, n, total, slots) from stored probes."""
    present = present_devices(probes, period_s, expiry_s).select("site", "serial", "window_start", "mac")
    counts = (label_types(present, types)
              .groupBy("site", "window_start", "type_name").agg(F.count("*").alias("n")))
    return with_totals_and_slots(counts, ["site", "window_start"]).select(
        "site", "window_start", "type_name", "n", "total", "slots")


def daily_site_audience(present: DataFrame, types: DataFrame) -> DataFrame:
    """Distinct devices per site, UTC day and type, and each type's share of the day."""
    daily = present.select("site", utc_day("window_start").alias("day"), "mac").distinct()
    counts = label_types(daily, types).groupBy("site", "day", "type_name").agg(F.count("*").alias("devices"))
    w = Window.partitionBy("site", "day")
    return counts.select("site", "day", "type_name", "devices",
                         share("devices", F.sum("devices").over(w)).alias("share"))


def unregistered_share(present: DataFrame, types: DataFrame) -> DataFrame:
    """Per site and day: present rows, those of unregistered devices, and their share."""
    known = types.select("mac", F.lit(True).alias("_registered"))
    return (
        present.join(known, "mac", "left")
        .groupBy("site", utc_day("window_start").alias("day"))
        .agg(F.count("*").alias("present"), F.count(F.when(F.col("_registered").isNull(), 1)).alias("unregistered"))
        .select("site", "day", "present", F.col("unregistered").cast("bigint"),
                share("unregistered", "present").alias("share"))
    )


def returning_devices(present: DataFrame) -> DataFrame:
    """Per site and day: devices present, those seen there on an earlier day, and new ones."""
    daily = present.select("site", "mac", utc_day("window_start").alias("day")).distinct()
    first = daily.groupBy("site", "mac").agg(F.min("day").alias("first_day"))
    return (
        daily.join(first, ["site", "mac"])
        .groupBy("site", "day")
        .agg(F.count("*").alias("devices"), F.count(F.when(F.col("day") > F.col("first_day"), 1)).alias("returning"))
        .select("site", "day", "devices", F.col("returning").cast("bigint"),
                (F.col("devices") - F.col("returning")).cast("bigint").alias("new_devices"))
    )


def alternate_unknown_labels(counts: DataFrame) -> DataFrame:
    """Replace each window's ``unknown`` count u by Aluno (u+1) div 2 and Professor u div 2."""
    first, second = config.ALTERNATE_LABELS
    is_unknown = F.col("type_name") == F.lit(config.UNKNOWN_TYPE)
    parts = F.when(
        is_unknown,
        F.array(F.struct(F.lit(first).alias("t"), F.floor((F.col("n") + 1) / 2).cast("bigint").alias("k")),
                F.struct(F.lit(second).alias("t"), F.floor(F.col("n") / 2).cast("bigint").alias("k"))),
    ).otherwise(F.array(F.struct(F.col("type_name").alias("t"), F.col("n").cast("bigint").alias("k"))))
    return (
        counts.select("site", "window_start", F.inline(parts))
        .where(F.col("k") > 0)
        .groupBy("site", "window_start", F.col("t").alias("type_name"))
        .agg(F.sum("k").cast("bigint").alias("n"))
    )


def hourly_type_mix(slots: DataFrame) -> DataFrame:
    """Per site, UTC hour of day and type: mean share and mean slots over the windows with an audience.

    Input: rows of ``site_audience_slots``.  A window where a type has no
    present device counts as share 0 and 0 slots for that type, so the means
    are over all of the site's windows in that hour.
    """
    hours = slots.select("site", "window_start", "type_name", "n", "total", "slots",
                         utc_hour("window_start").alias("hour"))
    windows = (hours.select("site", "hour", "window_start").distinct()
               .groupBy("site", "hour").agg(F.count("*").alias("windows")))
    sums = hours.groupBy("site", "hour", "type_name").agg(
        F.sum(F.col("n") / F.col("total")).alias("share_sum"), F.sum("slots").alias("slot_sum"),
        F.sum("n").alias("sightings"))
    return (sums.join(windows, ["site", "hour"])
            .select("site", "hour", "type_name", F.col("windows").cast("bigint"),
                    F.col("sightings").cast("bigint"),
                    (F.col("share_sum") / F.col("windows")).alias("mean_share"),
                    (F.col("slot_sum") / F.col("windows")).alias("mean_slots")))


def unknown_audience(present: DataFrame, types: DataFrame, person_types: DataFrame, held_out: Column,
                     prior: float = 20.0) -> DataFrame:
    """Estimate which person types the unregistered devices at each site belong to.

    They are taken to have the types of the registered devices seen at their
    site.  A site with few of those leans on the types of the whole registry,
    which count as ``prior`` devices.  Registered addresses for which
    ``held_out`` holds teach nothing and are estimated too, which shows the
    error.  Returns, per site, day and type: registered, estimated,
    test_actual and test_estimated devices; no rows without a registry.
    """
    names = person_types.select("type_name").distinct()
    known = types.withColumn("test", held_out)
    taught = known.where(~F.col("test"))
    overall = taught.groupBy("type_name").agg(F.count("*").alias("n"))
    overall = overall.select("type_name", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("overall"))  # one row per type
    daily = present.select("site", utc_day("window_start").alias("day"), "mac").distinct().join(known, "mac", "left")
    counts = daily.groupBy("site", "day", "type_name").agg(F.count("*").alias("n"), F.count_if("test").alias("tests"))
    days = counts.groupBy("site", "day").agg(
        F.sum(F.when(F.col("type_name").isNull(), F.col("n")).otherwise(0)).alias("unknown"), F.sum("tests").alias("all_tests"))
    seen = (present.select("site", "mac").distinct().join(taught, "mac").groupBy("site", "type_name").agg(F.count("*").alias("here")))
    at_site = seen.groupBy("site").agg(F.sum("here").alias("all_here"))
    zero = F.lit(0).cast("bigint")
    weight = (F.coalesce("here", zero) + prior * F.coalesce("overall", F.lit(0.0))) / (F.coalesce("all_here", zero) + prior)
    return (days.join(F.broadcast(names), F.lit(not overall.isEmpty())).join(F.broadcast(overall), "type_name", "left")
            .join(at_site, "site", "left").join(seen, ["site", "type_name"], "left")
            .join(counts, ["site", "day", "type_name"], "left")
            .select("site", "day", "type_name", F.coalesce("n", zero).alias("registered"), (F.col("unknown") * weight).alias("estimated"),
                    F.coalesce("tests", zero).alias("test_actual"), (F.col("all_tests") * weight).alias("test_estimated")))
