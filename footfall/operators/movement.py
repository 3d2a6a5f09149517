"""People's ways between sites, and how many of them to expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.timing import plus_seconds, utc_day, utc_hour, window_start

DAY_S = 86_400

#: How much of a forecast may come from the same hour of other days; the rest is the site's mean.
WEIGHTS = [i / 10 for i in range(11)]


def site_flows(sessions: DataFrame) -> DataFrame:
    """(day, from_site, to_site, moves, devices) from sessions (site, mac, session_start).

    A move leads from one session of a device to its next one, in order of
    their starts, if the sites differ and both start on one UTC date.
    """
    order = Window.partitionBy("mac").orderBy("session_start", "site")
    steps = sessions.select("mac", "site", utc_day("session_start").alias("day"), F.lead("site").over(order).alias("to_site"),
                            utc_day(F.lead("session_start").over(order)).alias("to_day"))
    return (steps.where((F.col("site") != F.col("to_site")) & (F.col("day") == F.col("to_day")))
            .groupBy("day", F.col("site").alias("from_site"), "to_site", "mac").agg(F.count("*").alias("n"))
            .groupBy("day", "from_site", "to_site").agg(F.sum("n").alias("moves"), F.count("*").alias("devices")))


def hourly_audience(occupancy: DataFrame, period_s: int = 60) -> DataFrame:
    """(site, day, hour, devices): mean devices present, for all 24 hours of each day on which a site has a tick."""
    start = plus_seconds("tick", -period_s)
    hours = occupancy.groupBy("site", utc_day(start).alias("day"), utc_hour(start).alias("hour")).agg(F.sum("devices").alias("n"))
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "n")))
    return hours.groupBy("site", "day").agg(by_hour.alias("n")).select(
        "site", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), "n").select(
        "site", "day", "hour", (F.coalesce(F.col("n")[F.col("hour")], F.lit(0)) * period_s / 3600).alias("devices"))


def forecast(history: DataFrame) -> DataFrame:
    """(site, hour, predicted) for a day after ``history`` (site, day, hour, devices).

    A forecast mixes the mean of its hour with the mean of the site.  Each
    site's mix is the one that would have forecast its past days best, each
    from the others; with one day only, both count the same.
    """
    site, day, hour = (Window.partitionBy(*k) for k in (["site"], ["site", "day"], ["site", "hour"]))
    sums = history.select("site", "hour", "devices", F.count("*").over(hour).alias("days"), F.sum("devices").over(hour).alias("of_hour"),
                          F.sum("devices").over(site).alias("of_site"), F.sum("devices").over(day).alias("of_day"))
    others = F.col("days") - 1
    same_hour = F.try_divide(F.col("of_hour") - F.col("devices"), others)
    whole_site = F.try_divide(F.col("of_site") - F.col("of_day"), 24 * others)
    errors = [F.struct(F.sum(F.abs(w * same_hour + (1 - w) * whole_site - F.col("devices"))).alias("error"), F.lit(w).alias("weight"))
              for w in WEIGHTS]
    best = sums.groupBy("site").agg(F.array_min(F.filter(F.array(*errors), lambda e: e["error"].isNotNull()))["weight"].alias("weight"))
    means = sums.groupBy("site", "hour").agg(F.avg(F.col("of_hour") / F.col("days")).alias("same_hour"),
                                             F.avg(F.col("of_site") / (24 * F.col("days"))).alias("whole_site"))
    weight = F.coalesce("weight", F.lit(0.5))
    return means.join(best, "site").select("site", "hour", (weight * F.col("same_hour") + (1 - weight) * F.col("whole_site")).alias("predicted"))


def audience_forecast(occupancy: DataFrame) -> DataFrame:
    """(site, hour, predicted, actual) for the last complete day, forecast from the days before it."""
    hours = hourly_audience(occupancy)
    target = hours.agg(F.date_sub(F.max("day"), 1).alias("day"))
    known = hours.join(F.broadcast(target.withColumnRenamed("day", "target")), F.col("day") <= F.col("target"))
    actual = known.where("day = target").select("site", "hour", F.col("devices").alias("actual"))
    return forecast(known.where("day < target").select("site", "day", "hour", "devices")).join(
        actual, ["site", "hour"], "left").select("site", "hour", "predicted", F.coalesce("actual", F.lit(0.0)).alias("actual"))


def peak_crowd(sessions: DataFrame, block_s: int = 900) -> DataFrame:
    """(site, day, peak, peak_at): the most devices at a site at one instant of each day, and the first such instant.

    A device is there from session_start to session_end, both included.  The
    crowd is the running sum of arrivals less departures: within blocks of
    ``block_s`` seconds, and over the blocks before, so that no task sorts all
    the sessions of a busy site.  No block reaches over midnight.
    """
    changes = sessions.where(F.col("site").isNotNull()).select("site", F.inline(F.array(
        F.struct(F.col("session_start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("session_end").alias("at"), F.lit(-1).alias("change"))))).withColumn(
        "block", F.greatest(window_start("at", block_s), window_start("at", DAY_S)))
    # Who leaves at an instant is still there at that instant: arrivals come first, and a departure is not yet taken off.
    within = Window.partitionBy("site", "block").orderBy("at", F.desc("change")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    crowd = F.sum("change").over(within) - F.least("change", F.lit(0))
    blocks = (changes.select("site", "block", "change", _peak(crowd, F.col("at")).alias("most"))
              .groupBy("site", "block").agg(F.sum("change").alias("net"), F.max("most").alias("most")))
    order = Window.partitionBy("site").orderBy("block")
    after = F.sum("net").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    blocks = blocks.select("site", "most", "net", after.alias("after"), utc_day("block").alias("day"),
                           utc_day(F.lead("block").over(order)).alias("next_day"))
    in_block = F.struct("day", F.struct((F.col("after") - F.col("net") + F.col("most.n")).alias("n"), "most.earliest").alias("peak"))
    # Who stays over midnight is there when the day begins.
    midnights = F.when((F.col("after") > 0) & (F.col("day") < F.col("next_day")), F.transform(
        F.sequence(F.date_add("day", 1), F.col("next_day")),
        lambda day: F.struct(day.alias("day"), _peak(F.col("after"), F.timestamp_seconds(
            F.unix_date(day).cast("bigint") * DAY_S)).alias("peak")))).otherwise(F.array())
    return (blocks.select("site", F.inline(F.concat(F.array(in_block), midnights)))
            .groupBy("site", "day").agg(F.max("peak").alias("peak"))
            .select("site", "day", F.col("peak.n").alias("peak"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at")))


def _peak(n: Column, at: Column) -> Column:
    """A crowd and its time; the greatest one is the first of the largest crowds."""
    return F.struct(n.alias("n"), (-F.unix_micros(at)).alias("earliest"))
