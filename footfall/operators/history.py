"""Visit history: resolve history sightings into (time, location, owner) rows.

A history message is ``addresses:serial``.  Each kept address becomes a
visit when its device resolves to an owner and the serial to a location;
otherwise it becomes a reject with a reason.  Every kept address lands in
exactly one of the two outputs.  Visits are keyed by (msg_id, position), not
by value: two identical visits in one message are legitimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import envelope
from footfall.functions.timing import plus_seconds, utc_day
from footfall.functions.tokens import history_fields, split_tokens
from footfall.operators.messages import of_kind
from footfall.operators.registry import resolved_owners, sensor_locations
from footfall.sources.tables import Registry


def parse_history(ingested: DataFrame) -> DataFrame:
    """History messages with (serial, tokens, status); undecodable bodies are malformed."""
    hist = of_kind(ingested, envelope.HISTORY)
    addresses, serial, has_colon = history_fields("text")
    tokens = split_tokens(addresses)
    status = (F.when(F.col("text").isNull() | ~has_colon, F.lit("malformed"))
              .when(F.size(tokens) == 0, F.lit("empty")).otherwise(F.lit("ok")))
    return hist.select("msg_id", "site", "ts", serial.alias("serial"), tokens.alias("tokens"),
                       status.alias("status"))


def resolved_sightings(parsed: DataFrame, reg: Registry) -> DataFrame:
    """Every kept address of an ok message, with user_id and location_id where they resolve."""
    sightings = parsed.where(F.col("status") == "ok").select(
        "msg_id", "site", "ts", "serial", F.posexplode("tokens").alias("pos", "mac"))
    owners = resolved_owners(reg.devices, reg.persons)
    places = sensor_locations(reg.locations).select("serial", "location_id")
    return (sightings.join(owners, "mac", "left").join(places, "serial", "left")
            .select("msg_id", (F.col("pos") + 1).cast("int").alias("position"), "site", "ts", "mac", "serial",
                    "user_id", "location_id"))


def stamped_visits(resolved: DataFrame) -> DataFrame:
    """Sightings that resolve, with the time of their message and that time cut to the second (created)."""
    return (resolved.where(F.col("user_id").isNotNull() & F.col("location_id").isNotNull())
            .withColumn("created", F.date_trunc("second", "ts")))


def visits(resolved: DataFrame) -> DataFrame:
    return stamped_visits(resolved).select("msg_id", "position", "created", "location_id", "user_id")


def sighting_rejects(parsed: DataFrame, resolved: DataFrame) -> DataFrame:
    """Rejected messages (position null) and rejected sightings, with the reason."""
    whole = parsed.where(F.col("status") != "ok").select(
        "msg_id", F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("mac"),
        "serial", F.col("status").alias("reason"))
    per_token = resolved.where(F.col("user_id").isNull() | F.col("location_id").isNull()).select(
        "msg_id", "position", "mac", "serial",
        F.when(F.col("user_id").isNull(), F.lit("unknown_device")).otherwise(F.lit("unknown_sensor"))
        .alias("reason"))
    return whole.unionByName(per_token)


def location_daily_visitors(visit_rows: DataFrame) -> DataFrame:
    return (visit_rows.groupBy("location_id", utc_day("created").alias("day"))
            .agg(F.count("*").alias("visits"), F.count_distinct("user_id").alias("visitors"),
                 F.min("created").alias("first_visit"), F.max("created").alias("last_visit")))


def probe_visits(present: DataFrame, reg: Registry, period_s: int = 60) -> DataFrame:
    """Visits straight from presence: each present registered device at a registered sensor."""
    owners = resolved_owners(reg.devices, reg.persons)
    places = sensor_locations(reg.locations).select("serial", "location_id")
    return (present.join(owners, "mac").join(places, "serial")
            .select("site", "serial", "mac", plus_seconds("window_start", period_s).alias("created"),
                    "location_id", "user_id"))
