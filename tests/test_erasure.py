"""Erased people leave no trace in the stored tables, and nothing else changes."""

import re

from pyspark.sql import functions as F

from footfall.operators import erasure
from footfall.plans import jobs, writers
from footfall.sources.tables import read_registry, read_table
from tests.helpers import messages


def test_only_whole_addresses_are_masked(spark):
    # Addresses and bodies made up for the test, one of them with bytes that are not UTF-8.
    erased = spark.createDataFrame([("aabbccddeeff",), ("001122334455",)], "mac string")
    bodies = {"a": b"AABBCCddeeff, 001122334455,001122334456:s", "b": b"aabbccddeeff0 xaabbccddeeff\xff\x85\n", "c": b"\xfe", "d": b""}
    log = messages(spark, [(k, 0, "k", b) for k, b in bodies.items()] * 2)
    once = erasure.masked_log(log, erased)
    got = {r.msg_id: bytes(r.body) for r in once.collect()}
    zeros = b"0" * 12
    assert got == bodies | {"a": zeros + b", " + zeros + b",001122334456:s", "b": b"aabbccddeeff0 x" + zeros + b"\xff\x85\n"}
    assert {r.msg_id: bytes(r.body) for r in erasure.masked_log(once, erased).collect()} == got


def test_cleaned_tables_hold_no_erased_address(spark, data_dir, scratch):
    root, out = str(data_dir / "sf0.001"), f"{scratch}/clean"
    registry = read_registry(spark, root)
    people = registry.persons.where("person_id % 15 = 0")
    writers.erase_people(spark, root, people, out)
    gone = {r.person_id for r in people.collect()}
    erased = {r.mac.strip(" ").replace(":", "").lower() for r in registry.devices.collect() if r.person_id in gone}
    address = re.compile(rb"(?<![0-9A-Fa-f])[0-9A-Fa-f]{12}(?![0-9A-Fa-f])")
    expected = {r.msg_id: address.sub(lambda m: b"0" * 12 if m[0].decode().lower() in erased else m[0], bytes(r.body))
                for r in read_table(spark, root, "messages").collect()}
    assert {r.msg_id: bytes(r.body) for r in read_table(spark, out, "messages").collect()} == expected
    seen = read_table(spark, root, "probes")
    assert seen.where(F.col("mac").isin(*erased)).count() > 0
    assert read_table(spark, out, "probes").count() == seen.where(~F.col("mac").isin(*erased)).count()
    heard = jobs.frames_to_probes(spark, root)
    assert jobs.frames_to_probes(spark, out).count() == heard.where(~F.col("mac").isin(*erased)).count()
    assert read_registry(spark, out).persons.where("person_id % 15 = 0").count() == 0
    visits = spark.read.parquet(f"{out}/visits.parquet")
    assert 0 < visits.count() == jobs.visit_history(spark, out).count() < jobs.visit_history(spark, root).count()
