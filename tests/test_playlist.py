"""Content replies, numbered playlists, overwrite by position and routing."""

import datetime as dt

from footfall.operators import routing
from tests.helpers import messages as msgs, table

W1, W2 = dt.datetime(2026, 3, 2, 10, 0), dt.datetime(2026, 3, 2, 10, 1)


def test_subscribe_delivers_once_per_queue(spark):
    log = msgs(spark, [("1", 1, "a.z", "x"), ("2", 2, "a.b.z", "x"), ("3", 3, "a.b.c.z", "x"), ("4", 4, "ab.z", "x"),
                       ("4", 4, "ab.z", "x")])
    bindings = table(spark, "bindings", [("q", "a.*.z"), ("q", "a.#.z"), ("q", "#"), ("r", "a.*.z")])
    got = sorted(tuple(r) for r in routing.topic_subscribe(log, bindings).collect())
    assert got == [("q", "1", 2), ("q", "2", 3), ("q", "3", 2), ("q", "4", 1), ("r", "2", 1)]


def test_subscribe_takes_any_number_of_bindings(spark):
    log = msgs(spark, [("1", 1, "k7.a", "x"), ("2", 2, "k12000/b", "x"), ("3", 3, "other", "x"), ("4", 4, "k7", "x")])
    many = spark.range(12_001).selectExpr("'q' AS queue", "concat('k', id, '.*') AS binding_key")
    more = table(spark, "bindings", [("two", "*.*"), ("some", "*.#"), ("odd", "k7.a+"), ("odd", "k.")])
    got = sorted(tuple(r) for r in routing.topic_subscribe(log, many.union(more)).collect())
    assert got == [("q", "1", 1), ("q", "2", 1), ("some", "1", 1), ("some", "2", 1), ("some", "3", 1), ("some", "4", 1),
                   ("two", "1", 1), ("two", "2", 1)]


def test_prefix_flag(spark):
    log = msgs(spark, [("1", 1, "k", "ef0011, 02aa"), ("2", 2, "k", "02aa, ef0011"), ("3", 3, "k", ""),
                       ("4", 4, "k", "EF00"), ("5", 5, "k", b"ef\xff")])
    got = {r.msg_id: r.flagged for r in routing.prefix_flag(log).collect()}
    assert got == {"1": True, "2": False, "3": False, "4": False, "5": True}


def test_read_messages_by_exchange_and_pattern(spark, data_dir):
    from footfall.sources.tables import read_messages
    root = str(data_dir / "sf0.001")
    hist = read_messages(spark, root, exchange="campusnet.data", pattern="campusnet.historico.#")
    rows = hist.select("exchange", "routing_key").distinct().collect()
    assert rows and all(r.exchange == "campusnet.data" and r.routing_key.replace("/", ".").startswith(
        "campusnet.historico") for r in rows)
