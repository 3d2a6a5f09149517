"""Streams equal their batch jobs across several files, late rows and a restart."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from footfall import schemas
from footfall.operators import  registry
from footfall.plans import jobs
from footfall.streaming import content
from tests.helpers import at, messages, probes, table


def _split_table(spark, src_root, dst_root, name, parts, order="ts"):
    """Write a table as several files, so a stream sees it arrive in pieces."""
    df = spark.read.schema(schemas.TABLES[name]).parquet(f"{src_root}/{name}.parquet")
    ordered = df.withColumn("_k", F.ntile(parts).over(Window.orderBy(order)))
    for k in range(1, parts + 1):
        ordered.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(
            f"{dst_root}/{name}.parquet")


def _copy(spark, src_root, dst_root, *names):
    for name in names:
        spark.read.parquet(f"{src_root}/{name}.parquet").write.parquet(f"{dst_root}/{name}.parquet")


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_silent_stream_still_retries(spark, scratch):
    root, out = f"{scratch}/tables", f"{scratch}/out"
    table(spark, "displays", [("d1", "hall")]).write.parquet(f"{root}/displays.parquet")
    table(spark, "responses", []).coalesce(1).write.parquet(f"{root}/responses.parquet")
    messages(spark, [("m", 0, "campusnet.frequencia.hall", "[('staff', 3)]")]).write.parquet(f"{root}/messages.parquet")
    ready = f"{scratch}/ready"

    def service(texts):
        # Made-up service for the test: it answers once a file exists.
        return texts.map(lambda t: "[]" if os.path.exists(ready) else None)

    query, = content.start_content_loop(spark, root, out, f"{scratch}/ckpt", client=service, available_now=False, every="1 second")
    try:
        deadline = time.monotonic() + 120
        while query.lastProgress is None and time.monotonic() < deadline:
            time.sleep(0.5)
        assert content.content_view(spark, out).where("answered").count() == 0
        open(ready, "w").close()
        while content.content_view(spark, out).where("answered").count() == 0 and time.monotonic() < deadline:
            time.sleep(1)
        assert content.content_view(spark, out).where("answered").count() == 1
    finally:
        query.stop()


def test_types_follow_the_registry_over_time(spark):
    registered = spark.createDataFrame([("a", 5, at(100)), ("a", 2, at(200)), ("a", 9, at(300)), ("a", 1, None), ("b", 7, at(0)),
                                        ("a", 2, at(200))], "mac string, person_id long, registered_at timestamp")
    persons = table(spark, "persons", [(5, 1, 0), (2, 2, 0), (9, 1, 0), (1, 2, 0), (7, 3, 0)])
    periods = registry.type_periods(registered, persons, table(spark, "person_types", [(1, "staff"), (2, "student")]))
    sightings = spark.createDataFrame([(m, at(t)) for m, t in (("a", 99), ("a", 100), ("a", 199), ("a", 200), ("a", 400), ("b", 50))],
                                      "mac string, ts timestamp")
    got = {(r.mac, r.ts): r.type_name for r in registry.label_types_as_of(sightings, periods).collect()}
    assert got == {("a", at(99)): "unknown", ("a", at(100)): "staff", ("a", at(199)): "staff", ("a", at(200)): "student",
                   ("a", at(400)): "student", ("b", at(50)): "unknown"}
