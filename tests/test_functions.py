"""Column functions: slots, count lists, topics, frames, tokens and file names."""

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from footfall.functions import counts, frames, slots, tokens, topics


@pytest.mark.parametrize("n,total,expected", [
    (10, 60, 1), (20, 60, 3), (30, 60, 5), (5, 5, 10), (1, 3, 3), (1, 100, 0), (99, 100, 9),
    (2, 21, 1), (19, 21, 9), (59, 200, 2), (141, 200, 7), (19, 200, 1), (181, 200, 9), (0, 7, 0),
])
def test_slot_cases(spark, n, total, expected):
    got = spark.range(1).select(slots.display_slots(F.lit(n), F.lit(total)).alias("s")).first()["s"]
    assert got == expected == slots.python_slots(n, total)


def test_slots_match_python_rounding_exhaustively(spark):
    rows = [(n, t) for t in range(1, 401) for n in range(0, t + 1)]
    df = spark.createDataFrame(rows, "n long, t long").select("n", "t", slots.display_slots("n", "t").alias("s"))
    bad = [(r.n, r.t) for r in df.collect() if r.s != slots.python_slots(r.n, r.t)]
    assert bad == []


def test_zero_total_gives_no_share_and_zero_slots(spark):
    r = spark.range(1).select(slots.share(F.lit(0), F.lit(0)).alias("sh"),
                              slots.display_slots(F.lit(0), F.lit(0)).alias("s")).first()
    assert r["sh"] is None and r["s"] == 0


def _decode(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r["p"] for r in df.select(counts.parse_pairs("t").alias("p")).collect()]


def test_count_list_accepts_the_grammar(spark):
    got = _decode(spark, ["[('a', 10), ('b', 20), ('c', 30)]", "[]", "[(u'x', 1)]", "[(\"it's\", 2)]", "[('', 0)]"])
    assert [[(p.position, p.type_name, p.n) for p in ps] for ps in got] == [
        [(1, "a", 10), (2, "b", 20), (3, "c", 30)], [], [(1, "x", 1)], [(1, "it's", 2)], [(1, "", 0)]]


@pytest.mark.parametrize("text", [
    "junk [('a', 1)]", "[('a', 1),('b', 2)]", "[('a', -1)]", "[('a', 1)", "[ ('a', 1)]", "[('a',1)]",
    "[('a', 1), ]", "[('a\", 1)]", "('a', 1)", "[('a', 1)]\n", "",
])
def test_count_list_rejects_other_text(spark, text):
    assert _decode(spark, [text]) == [None]


names = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8).filter(
    lambda s: not ("'" in s and '"' in s))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(names, st.integers(min_value=0, max_value=10 ** 12)), max_size=6))
def test_encode_then_decode_is_identity(spark, pairs):
    df = spark.createDataFrame([(pairs,)], "p array<struct<type_name:string,n:bigint>>")
    text = df.select(counts.encode_pairs("p").alias("t")).first()["t"]
    decoded = _decode(spark, [text])[0]
    assert [(p.type_name, p.n) for p in decoded] == [(a, b) for a, b in pairs]


def test_encode_quotes_names(spark):
    df = spark.createDataFrame([([("staff", 2), ("it's", 1), ("técnico", 3)],)],
                               "p array<struct<type_name:string,n:bigint>>")
    assert df.select(counts.encode_pairs("p")).first()[0] == "[('staff', 2), (\"it's\", 1), ('técnico', 3)]"


@pytest.mark.parametrize("key,expected", [
    ("a.z", (False, True, True)), ("a.b.z", (True, True, True)), ("a.b.c.z", (False, True, True)),
    ("ab.z", (False, False, True)), ("a/b/z", (True, True, True)), ("a..z", (True, True, True)),
])
def test_topic_wildcards(spark, key, expected):
    df = spark.createDataFrame([(key,)], "routing_key string")
    got = df.select(*[topics.matches(p) for p in ("a.*.z", "a.#.z", "#")]).first()
    assert tuple(got) == expected


def test_topic_literal_words_are_not_regex(spark):
    df = spark.createDataFrame([("a+b.c",), ("aab.c",), ("a(b.c",)], "routing_key string")
    got = [r[0] for r in df.select(topics.matches("a+b.*")).collect()]
    assert got == [True, False, False]


TEMPLATE = bytes.fromhex("0000080000000000" "4000" "0000" "ffffffffffff" "020000000001" "ffffffffffff" "0000"
                         "00" "03" "6c6162")


def _frames(spark, packets):
    df = spark.createDataFrame([(bytearray(p) if p is not None else None,) for p in packets], "packet binary")
    f = frames.frame_fields("packet")
    return df.select(*[v.alias(k) for k, v in f.items()]).collect()


def test_frame_template_cases(spark):
    beacon = TEMPLATE[:8] + bytes.fromhex("8000") + TEMPLATE[10:]
    data = TEMPLATE[:8] + bytes.fromhex("4800") + TEMPLATE[10:]
    empty_name = TEMPLATE[:32] + bytes.fromhex("0000")
    no_element = TEMPLATE[:32]
    rows = _frames(spark, [TEMPLATE, beacon, data, empty_name, no_element, TEMPLATE[:3], TEMPLATE[:33],
                           TEMPLATE[:35], None])
    ok = rows[0]
    assert (ok.frame_type, ok.frame_subtype, ok.mac, bytes(ok.ssid), ok.damaged) == (0, 4, "020000000001", b"lab", False)
    assert (rows[1].frame_type, rows[1].frame_subtype, rows[1].is_probe_request) == (0, 8, False)
    assert (rows[2].frame_type, rows[2].frame_subtype, rows[2].is_probe_request) == (2, 4, False)
    assert rows[3].is_probe_request and bytes(rows[3].ssid) == b""
    assert rows[4].is_probe_request and rows[4].ssid is None
    assert [r.damaged for r in rows[5:]] == [True, True, True, True]
    assert [r.damage_reason for r in rows[5:]] == ["too_short", "truncated_element", "truncated_element",
                                                     "null_packet"]


def test_radiotap_length_is_little_endian(spark):
    # 18-byte radiotap header, length stored as 0x12 0x00.
    pkt = bytes.fromhex("00001200") + bytes(14) + TEMPLATE[8:]
    r = _frames(spark, [pkt])[0]
    assert (r.frame_type, r.frame_subtype, r.mac, bytes(r.ssid)) == (0, 4, "020000000001", b"lab")


@pytest.mark.parametrize("trim,keep_empty,expected", [
    (True, False, ["a", "b", "c"]), (False, False, ["a", " b", "c", " "]), (True, True, ["a", "b", "c", ""]),
])
def test_split_tokens(spark, trim, keep_empty, expected):
    df = spark.createDataFrame([("a, b,c, ",)], "t string")
    assert df.select(tokens.split_tokens("t", trim, keep_empty)).first()[0] == expected


def test_empty_snapshot_gives_one_empty_token_only_when_kept(spark):
    df = spark.createDataFrame([("",)], "t string")
    got = df.select(tokens.split_tokens("t"), tokens.split_tokens("t", keep_empty=True)).first()
    assert (got[0], got[1]) == ([], [""])
