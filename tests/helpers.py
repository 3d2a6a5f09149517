"""Builders for small hand-made tables."""

import datetime as dt

from footfall import schemas

BASE = dt.datetime(2026, 3, 2, 10, 0, 0)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def probes(spark, rows):
    """rows: (seq, serial, site, seconds after BASE or a datetime, mac)."""
    data = [(seq, serial, site, t if isinstance(t, dt.datetime) else at(t), mac, None)
            for seq, serial, site, t, mac in rows]
    return spark.createDataFrame(data, schemas.PROBES)


def messages(spark, rows):
    """rows: (msg_id, seconds after BASE, routing_key, body str or bytes)."""
    data = [(m, at(t), "campusnet.data", key, bytearray(b.encode() if isinstance(b, str) else b))
            for m, t, key, b in rows]
    return spark.createDataFrame(data, schemas.MESSAGES)


def table(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])
