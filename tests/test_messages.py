"""Message ingest, snapshot tokens, history parsing, counts, audience and visit history."""

from pyspark.sql import functions as F

from footfall.functions.timing import utc_day, utc_hour
from footfall.operators import audience, history, messages, registry
from footfall.sources.tables import Registry
from tests.helpers import messages as msgs, table

A, B, C = "020000000001", "020000000002", "020000000003"


def registry_fixture(spark):
    # A and B are staff owned by users 7 and 8; C is unregistered; sensor 00000001 is location 1.
    return Registry(
        devices=table(spark, "devices", [(A, 1), (B, 2), (B, 2)]),
        persons=table(spark, "persons", [(1, 10, 7), (2, 10, 8)]),
        person_types=table(spark, "person_types", [(10, "Staff")]),
        locations=table(spark, "locations", [(1, "00000001"), (5, "00000001")]),
    )


def test_ingest_classifies_and_collapses_redeliveries(spark):
    df = msgs(spark, [
        ("m1", 1, "campusnet.coletor.hall", "a"), ("m1", 1, "campusnet.coletor.hall", "a"),
        ("m2", 2, "campusnet/historico/coletor/hall", "a:1"), ("m3", 3, "campusnet.frequencia.hall", "[]"),
        ("m4", 4, "campusnet.coletor.", "a"), ("m5", 5, "Campusnet.coletor.hall", "a"),
        ("m6", 6, "campusnet.coletor.hall.x", "a"), ("m7", 7, "campusnet.coletor.hall", b"\xff\xfe"),
    ])
    got = {r.msg_id: (r.kind, r.site, r.text) for r in messages.ingest(df).collect()}
    assert got == {"m1": ("snapshot", "hall", "a"), "m2": ("history", "hall", "a:1"),
                   "m3": ("counts", "hall", "[]"), "m4": ("other", None, "a"), "m5": ("other", None, "a"),
                   "m6": ("other", None, "a"), "m7": ("snapshot", "hall", None)}


def _counts(spark, bodies, policy="unknown"):
    rows = [(f"m{i}", 1 + i, "campusnet.coletor.hall", b) for i, b in enumerate(bodies)]
    reg = registry_fixture(spark)
    types = registry.device_types(reg.devices, reg.persons, reg.person_types)
    tokens = messages.snapshot_tokens(messages.ingest(msgs(spark, rows)))
    counts = audience.label_types(tokens, types).groupBy("site", "window_start", "type_name").agg(
        F.count("*").alias("n"))
    if policy == "alternate":
        counts = audience.alternate_unknown_labels(counts)
    return {r.type_name: r.n for r in counts.collect()}


def test_audience_counts_cases(spark):
    assert _counts(spark, [f"{A},{B}"]) == {"Staff": 2}
    assert _counts(spark, [f"{A}, {B}"]) == {"Staff": 2}
    assert _counts(spark, [A, A]) == {"Staff": 2}
    assert _counts(spark, [f"{C},{C},{C}"]) == {"unknown": 3}
    assert _counts(spark, [""]) == {}


def test_alternate_labels(spark):
    assert _counts(spark, [f"{C},{C},{C}"], "alternate") == {"Aluno": 2, "Professor": 1}
    assert _counts(spark, [f"{C},{A}"], "alternate") == {"Aluno": 1, "Staff": 1}


def test_untrimmed_tokens_keep_the_space(spark):
    df = messages.ingest(msgs(spark, [("m", 1, "campusnet.coletor.hall", f"{A}, {B}")]))
    assert [r.mac for r in messages.snapshot_tokens(df, trim=False).orderBy("position").collect()] == [A, " " + B]


def test_history_visits_and_rejects(spark):
    reg = registry_fixture(spark)
    rows = [("h1", 1, f"{A}:00000001"), ("h2", 2, f"{A}, {B}:00000001"), ("h3", 3, f"{A},{A}:00000001"),
            ("h4", 4, f"{A}:00000009"), ("h5", 5, f"{C}:00000009"), ("h6", 6, ":00000001"), ("h7", 7, A),
            ("h8", 8, b"\xff:00000001"), ("h9", 9, f"{A}:00000001:fw2")]
    df = messages.ingest(msgs(spark, [(m, t, "campusnet.historico.coletor.hall", b) for m, t, b in rows]))
    parsed = history.parse_history(df)
    resolved = history.resolved_sightings(parsed, reg)
    visits = sorted((r.msg_id, r.position, r.location_id, r.user_id) for r in history.visits(resolved).collect())
    rejects = sorted(((r.msg_id, r.position, r.reason) for r in history.sighting_rejects(parsed, resolved).collect()),
                     key=str)
    assert visits == [("h1", 1, 1, 7), ("h2", 1, 1, 7), ("h2", 2, 1, 8), ("h3", 1, 1, 7), ("h3", 2, 1, 7),
                      ("h9", 1, 1, 7)]
    assert rejects == sorted([("h4", 1, "unknown_sensor"), ("h5", 1, "unknown_device"), ("h6", None, "empty"),
                              ("h7", None, "malformed"), ("h8", None, "malformed")], key=str)
    # Every kept token of an accepted message is a visit or a reject.
    kept = resolved.count()
    assert kept == history.visits(resolved).count() + history.sighting_rejects(parsed, resolved).where(
        F.col("position").isNotNull()).count()


def test_visit_time_is_cut_to_the_second(spark):
    reg = registry_fixture(spark)
    df = messages.ingest(msgs(spark, [("h", 1.75, "campusnet.historico.coletor.hall", f"{A}:00000001")]))
    created = history.visits(history.resolved_sightings(history.parse_history(df), reg)).first().created
    assert created.microsecond == 0 and created.second == 1


def test_count_encode_orders_by_code_point(spark):
    counts = spark.createDataFrame(
        [("hall", None, "staff", 2), ("hall", None, "Staff", 1), ("hall", None, "it's", 3),
         ("hall", None, "técnico", 1)], "site string, window_start timestamp, type_name string, n bigint")
    body = messages.count_encode(counts).first().body
    assert body == "[('Staff', 1), (\"it's\", 3), ('staff', 2), ('técnico', 1)]"


def test_long_count_lists_and_large_counts(spark):
    long = "[" + ", ".join(f"('t{i}', 1)" for i in range(50_000)) + "]"
    rows = [("a", 0, "campusnet.frequencia.hall", long), ("b", 1, "campusnet.frequencia.hall", "[('staff', 99999999999999999999)]"),
            ("c", 2, "campusnet.frequencia.hall", "[('a', 9223372036854775807), ('b', 1)]")]
    log = messages.ingest(msgs(spark, rows))
    assert messages.count_decode(log).groupBy("msg_id").count().collect() == [("a", 50_000)]
    rejected = {(r.msg_id, r.reason) for r in messages.message_quarantine(log).collect()}
    assert rejected == {("b", "unparsed"), ("c", "unparsed")}


def test_log_filters_apply_before_the_shuffle(spark, data_dir):
    log = messages.ingest(spark.read.parquet(str(data_dir / "sf0.001" / "messages.parquet")))
    late = log.where("ts >= timestamp'2026-03-05 00:00:00'").where("kind = 'counts'")
    plan = late._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter")
    assert "GreaterThanOrEqual(ts" in late._jdf.queryExecution().executedPlan().toString()


def test_message_ids_and_days_do_not_follow_the_session_time_zone(spark):
    rows = spark.sql("select 'k' routing_key, 'b' body, timestamp_seconds(1793512800 + 3600 * id) ts from range(2)")
    found = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            ids = messages.as_log_rows(rows, ["routing_key", "ts"]).select("msg_id", utc_day("ts"), utc_hour("ts"))
            found.append(sorted(map(tuple, ids.collect())))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]
    assert len({i for i, *_ in found[0]}) == 2


def test_lost_messages_pair_off_one_to_one(spark):
    sent = [("a", 0, "campusnet.coletor.x", "m1, m2"), ("b", 1, "campusnet/coletor/x", "m1,m2"), ("c", 2, "campusnet.historico.coletor.x", "m1, m2:s"),
            ("d", 3, "campusnet.historico.coletor.x", "m3"), ("e", 4, "campusnet.coletor.x", "m3"), ("f", 5, "campusnet.coletor.x", b"\xff"),
            ("g", 60, "campusnet.coletor.x", ""), ("h", 61, "campusnet.historico.coletor.x", ":s")]
    got = messages.lost_messages(messages.ingest(msgs(spark, [*sent, sent[0]]))).collect()
    assert [tuple(r)[2:] for r in got] == [(3, 1, 3, 1)]
