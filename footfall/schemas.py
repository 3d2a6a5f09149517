"""Declared schemas of every input table.

Reading with a declared schema keeps jobs from inferring types from the data
(serials and addresses must stay strings) and lets the Parquet reader prune
columns and push filters down.
"""

from pyspark.sql import types as T

_S, _L, _TS, _B = T.StringType(), T.LongType(), T.TimestampType(), T.BinaryType()


def _schema(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


PROBES = _schema(("seq", _L), ("serial", _S), ("site", _S), ("ts", _TS), ("mac", _S), ("ssid", _B))
FRAMES = _schema(("seq", _L), ("serial", _S), ("site", _S), ("ts", _TS), ("packet", _B))
MESSAGES = _schema(("msg_id", _S), ("ts", _TS), ("exchange", _S), ("routing_key", _S), ("body", _B))
DEVICES = _schema(("mac", _S), ("person_id", _L))
PERSONS = _schema(("person_id", _L), ("type_id", _L), ("owner_id", _L))
PERSON_TYPES = _schema(("type_id", _L), ("type_name", _S))
LOCATIONS = _schema(("location_id", _L), ("serial", _S))
DISPLAYS = _schema(("display_serial", _S), ("site", _S))
RESPONSES = _schema(("display_serial", _S), ("window_start", _TS), ("body", _S))
ASSETS = _schema(("path", _S), ("content", _B))
BINDINGS = _schema(("queue", _S), ("binding_key", _S))
UPLOADS = _schema(("upload_id", _L), ("serial", _S), ("arrived", _TS), ("first_seq", _L), ("last_seq", _L))

TABLES = {
    "probes": PROBES,
    "frames": FRAMES,
    "messages": MESSAGES,
    "devices": DEVICES,
    "persons": PERSONS,
    "person_types": PERSON_TYPES,
    "locations": LOCATIONS,
    "displays": DISPLAYS,
    "responses": RESPONSES,
    "assets": ASSETS,
    "bindings": BINDINGS,
    "uploads": UPLOADS,
}
