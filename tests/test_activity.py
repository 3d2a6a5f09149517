"""Analytics checked against brute-force Python versions on small hand-built probes."""

import datetime as dt
import random

import pytest

from footfall.operators import activity
from tests.helpers import BASE, probes


def _random_probes(seed=7, n=400):
    rnd = random.Random(seed)
    rows, seq = [], 0
    for _ in range(n):
        seq += 1
        t = rnd.choice([rnd.uniform(0, 4000), rnd.uniform(20000, 20600), rnd.uniform(0, 30)])
        rows.append((seq, rnd.choice(["s1", "s2", "s3"]), rnd.choice(["hall", "lib"]), t,
                     rnd.choice(["a1", "a2", "a3", "b1"])))
    # Copies of uploaded rows, and a clockless row.
    rows += rows[:20]
    rows.append((seq + 1, "s1", "hall", dt.datetime(1970, 1, 1, 0, 3), "a1"))
    return rows


def _brute_sessions(rows, gap):
    distinct = {r[0]: r for r in rows if not isinstance(r[3], dt.datetime)}
    by_key = {}
    for seq, serial, site, t, mac in distinct.values():
        by_key.setdefault((site, mac), []).append((t, seq, serial))
    out = set()
    for (site, mac), ps in by_key.items():
        ps.sort()
        cur = [ps[0]]
        for p in ps[1:]:
            if p[0] - cur[-1][0] > gap:
                out.add((site, mac, round(cur[0][0], 3), round(cur[-1][0], 3), len(cur), len({x[2] for x in cur})))
                cur = [p]
            else:
                cur.append(p)
        out.add((site, mac, round(cur[0][0], 3), round(cur[-1][0], 3), len(cur), len({x[2] for x in cur})))
    return out


@pytest.mark.parametrize("gap", [300, 45, 7])
def test_sessions_match_brute_force(spark, gap):
    rows = _random_probes()
    got = {(r.site, r.mac, round((r.session_start - BASE).total_seconds(), 3),
            round((r.session_end - BASE).total_seconds(), 3), r.probes, r.sensors)
           for r in activity.dwell_sessions(probes(spark, rows), gap).collect()}
    assert got == _brute_sessions(rows, gap)


def test_quantiles_within_two_percent(spark):
    rows = _random_probes(seed=3, n=3000)
    sessions = activity.dwell_sessions(probes(spark, rows), 45)
    durations = {}
    for r in sessions.collect():
        durations.setdefault(r.site, []).append((r.session_end - r.session_start).total_seconds())
    for r in activity.dwell_quantiles(sessions).collect():
        ds = sorted(durations[r.site])
        assert r.sessions == len(ds)
        for pct, est in ((50, r.p50_s), (90, r.p90_s)):
            exact = next(d for i, d in enumerate(ds) if 100 * (i + 1) >= pct * len(ds))
            assert est == exact if exact == 0 else abs(est - exact) <= 0.02 * exact


def test_first_probes_ranks_distinct_rows(spark):
    rows = [(3, "s", "x", 5, "m3"), (1, "s", "x", 5, "m1"), (2, "s", "x", 1, "m2"), (1, "s", "x", 5, "m1"),
            (4, "s", "x", 9, "m4")]
    got = [(r.rank, r.seq) for r in activity.first_probes(probes(spark, rows), 3).orderBy("rank").collect()]
    assert got == [(1, 2), (2, 1), (3, 3)]


def test_late_audit_small_case(spark):
    rows = [(1, "s", "x", 100, "m"), (2, "s", "x", 200, "m"), (3, "s", "x", 120, "m"), (4, "s", "x", 150, "m"),
            (5, "s", "x", dt.datetime(1970, 1, 1, 0, 0, 9), "m"), (6, "s", "x", 10.5, "m"), (6, "s", "x", 10.5, "m")]
    r = activity.late_probe_audit(probes(spark, rows), 60).first()
    assert (r.probes, r.late_probes, r.clockless_probes, r.max_late_s) == (6, 2, 1, 189)


def test_late_audit_blocks_agree(spark):
    rows = _random_probes(seed=11, n=500)
    df = probes(spark, rows)
    a = sorted(map(tuple, activity.late_probe_audit(df, 60, block=1 << 20).collect()))
    b = sorted(map(tuple, activity.late_probe_audit(df, 60, block=16).collect()))
    assert a == b


def test_reach_estimate_within_five_percent(spark):
    rows = [(i, "s", "hall", (i % 50) * 60.0, f"{i:012x}") for i in range(20000)]
    r = activity.approx_site_reach(probes(spark, rows)).first()
    assert abs(r.devices_est - 20000) <= 0.05 * 20000
