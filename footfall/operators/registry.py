"""Registry lookups: device to person, type and owner; sensor serial to location.

Addresses and serials are compared exactly as entered.  Where a key matches
several rows the lowest id wins, so a lookup never multiplies the rows it
enriches.  The dimension tables are aggregated to one row per key before any
join; Spark chooses a broadcast or a shuffled join from their measured size
(``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution), so a large
device registry is never forced into memory.  Person types are a fixed, tiny
table and are broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall import config
from footfall.sources.tables import Registry


def device_types(devices: DataFrame, persons: DataFrame, person_types: DataFrame) -> DataFrame:
    """(mac, type_name): the type of the lowest person_id that joins persons and person_types.

    The aggregation keeps the numeric type_id (a hash aggregation over the
    registry); the name is attached afterwards from the broadcast type table.
    """
    types = F.broadcast(person_types.select("type_id", "type_name"))
    return (
        devices.where(F.col("person_id").isNotNull())
        .join(persons.select("person_id", "type_id"), "person_id")
        .join(types.select("type_id"), "type_id", "left_semi")
        .groupBy("mac").agg(F.min_by("type_id", "person_id").alias("type_id"))
        .join(types, "type_id")
        .select("mac", "type_name")
    )


def type_periods(registrations: DataFrame, persons: DataFrame, person_types: DataFrame) -> DataFrame:
    """(mac, type_name, since, until): the type of each address over time.

    ``registrations`` (mac, person_id, registered_at) take effect at
    registered_at.  From then on the lowest person_id so far that joins
    persons and person_types counts; the last period has no end.
    """
    types = F.broadcast(person_types.select("type_id", "type_name"))
    changes = (registrations.where(F.col("registered_at").isNotNull())
               .join(persons.select("person_id", "type_id"), "person_id").join(types, "type_id")
               .groupBy("mac", "registered_at").agg(F.min(F.struct("person_id", "type_name")).alias("person")))
    by_time = Window.partitionBy("mac").orderBy("registered_at")
    return changes.select("mac", F.min("person").over(by_time)["type_name"].alias("type_name"),
                          F.col("registered_at").alias("since"), F.lead("registered_at").over(by_time).alias("until"))


def label_types_as_of(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Attach to rows (mac, ts) the type that the address had at ``ts``; ``unknown`` before its first registration."""
    p = periods.withColumnRenamed("mac", "registered_mac")
    then = (F.col("ts") >= F.col("since")) & (F.col("until").isNull() | (F.col("ts") < F.col("until")))
    return (rows.join(p, (F.col("mac") == F.col("registered_mac")) & then, "left")
            .withColumn("type_name", F.coalesce(F.col("type_name"), F.lit(config.UNKNOWN_TYPE)))
            .drop("registered_mac", "since", "until"))


def device_owners(devices: DataFrame, persons: DataFrame) -> DataFrame:
    """(mac, person_id, owner_id): the lowest person_id that joins persons, with its owner."""
    return (
        devices.where(F.col("person_id").isNotNull())
        .join(persons.select("person_id", "owner_id"), "person_id")
        .groupBy("mac")
        .agg(F.min("person_id").alias("person_id"),
             F.min_by("owner_id", "person_id").alias("owner_id"))
    )


def resolved_owners(devices: DataFrame, persons: DataFrame) -> DataFrame:
    """(mac, user_id) for addresses whose counting person has an owner."""
    return (device_owners(devices, persons).where(F.col("owner_id").isNotNull())
            .select("mac", F.col("owner_id").alias("user_id")))


def registry_load(reg: Registry) -> DataFrame:
    """Device dimension: mac, person_id, owner_id, type_name (null when no typed person)."""
    return (
        device_owners(reg.devices, reg.persons)
        .join(device_types(reg.devices, reg.persons, reg.person_types), "mac", "left")
        .select("mac", "person_id", "owner_id", "type_name")
    )


def sensor_locations(locations: DataFrame) -> DataFrame:
    """(serial, location_id, registrations): the lowest location_id per serial."""
    return locations.groupBy("serial").agg(
        F.min("location_id").alias("location_id"), F.count("*").alias("registrations"))


def registry_quality(reg: Registry) -> DataFrame:
    """Defect counts per (table_name, issue), zeros included."""
    d, p, t, loc = reg.devices, reg.persons, reg.person_types, reg.locations
    person_ids = p.select("person_id").distinct()
    type_ids = t.select("type_id").distinct()

    d_flags = d.join(person_ids.withColumn("_known", F.lit(True)), "person_id", "left")
    devices_row = d_flags.agg(
        F.count(F.when(F.col("person_id").isNull(), 1)).alias("null_person"),
        F.count(F.when(F.col("person_id").isNotNull() & F.col("_known").isNull(), 1)).alias("dangling_person"),
        F.count(F.when(~F.coalesce(F.col("mac").rlike(r"\A[0-9a-f]{12}\z"), F.lit(False)), 1))
        .alias("mac_not_canonical"),
    )
    repeated = (d.groupBy("mac", "person_id").count()
                .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeated_row")))
    multi = (d.where(F.col("person_id").isNotNull()).groupBy("mac")
             .agg(F.count_distinct("person_id").alias("k"))
             .agg(F.count(F.when(F.col("k") >= 2, 1)).alias("mac_multi_person")))

    p_flags = p.join(type_ids.withColumn("_known", F.lit(True)), "type_id", "left")
    persons_row = p_flags.agg(
        F.count(F.when(F.col("type_id").isNull(), 1)).alias("null_type"),
        F.count(F.when(F.col("type_id").isNotNull() & F.col("_known").isNull(), 1)).alias("dangling_type"),
        F.count(F.when(F.col("owner_id").isNull(), 1)).alias("null_owner"),
    )
    loc_row = loc.groupBy("serial").count().agg(
        F.count(F.when(F.col("count") >= 2, 1)).alias("serial_multi_location"))
    loc_canon = loc.agg(F.count(F.when(~F.coalesce(F.col("serial").rlike(r"\A[0-9a-f]{8}\z"), F.lit(False)), 1))
                        .alias("serial_not_canonical"))
    used = p.select("type_id").where(F.col("type_id").isNotNull()).distinct().withColumn("_used", F.lit(True))
    unused = t.join(used, "type_id", "left").agg(F.count(F.when(F.col("_used").isNull(), 1)).alias("unused_type"))

    def rows(df: DataFrame, table_name: str, issues: list[str]) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(table_name).alias("table_name"), F.lit(issue).alias("issue"),
                     F.col(issue).cast("bigint").alias("defects")) for issue in issues])))

    parts = [
        rows(devices_row, "devices", ["null_person", "dangling_person", "mac_not_canonical"]),
        rows(repeated, "devices", ["repeated_row"]),
        rows(multi, "devices", ["mac_multi_person"]),
        rows(persons_row, "persons", ["null_type", "dangling_type", "null_owner"]),
        rows(loc_row, "locations", ["serial_multi_location"]),
        rows(loc_canon, "locations", ["serial_not_canonical"]),
        rows(unused, "person_types", ["unused_type"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
