"""Erasing people: take the addresses of their devices out of everything stored.

Tables of sightings lose the rows of these addresses.  In the message log each
address becomes twelve zeros, so a message keeps its number of sightings and
the erased ones count as unregistered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.frames import with_frame_fields

ERASED = "0" * 12
#: A run of exactly 12 hexadecimal digits.
_ADDRESS = "(?<![0-9A-Fa-f])[0-9A-Fa-f]{12}(?![0-9A-Fa-f])"
#: Maps every byte to one character and back, so damaged text survives.
_BYTES = "ISO-8859-1"


def plain_address(mac: str = "mac") -> Column:
    """An address as sensors write it: lowercase, without colons and outer spaces."""
    return F.lower(F.replace(F.trim(mac), F.lit(":")))


def addresses_of(devices: DataFrame, people: DataFrame) -> DataFrame:
    """(mac): every address registered to one of ``people`` (person_id), also if others share it."""
    return devices.join(people.select("person_id"), "person_id", "left_semi").select(plain_address().alias("mac")).distinct()


def without_addresses(rows: DataFrame, erased: DataFrame, address: Column) -> DataFrame:
    """``rows`` but for those whose ``address`` is erased; rows without an address stay."""
    return rows.withColumn("_address", address).join(erased.select(F.col("mac").alias("_address")), "_address", "left_anti").select(rows.columns)


def frames_without(frames: DataFrame, erased: DataFrame) -> DataFrame:
    """Captured frames of any kind but those sent by an erased address."""
    return without_addresses(with_frame_fields(frames), erased, F.col("mac")).select(frames.columns)


def masked_log(messages: DataFrame, erased: DataFrame) -> DataFrame:
    """Each message once, with erased addresses in its body replaced by zeros and all other bytes as they were."""
    rows = messages.select("msg_id", "ts", "exchange", "routing_key", "body").distinct()
    text = F.decode("body", _BYTES)
    named = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_ADDRESS), F.lit(0)), F.lower))
    found = (rows.select("msg_id", F.explode(named).alias("mac")).join(erased, "mac", "left_semi")
             .groupBy("msg_id").agg(F.array_join(F.collect_list("mac"), "|").alias("macs")))
    pattern = F.concat(F.lit("(?i)(?<![0-9a-f])(?:"), F.col("macs"), F.lit(")(?![0-9a-f])"))
    masked = F.encode(F.regexp_replace(text, pattern, F.lit(ERASED)), _BYTES)
    return rows.join(found, "msg_id", "left").select(
        "msg_id", "ts", "exchange", "routing_key", F.when(F.col("macs").isNull(), F.col("body")).otherwise(masked).alias("body"))
