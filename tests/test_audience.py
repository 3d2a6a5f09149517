"""Estimated person types of unregistered devices."""

from collections import Counter

import pytest

from footfall.operators import audience
from footfall.plans import jobs
from tests.helpers import at


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_estimates_add_up_and_are_as_good_as_the_overall_shares(spark, data_dir, folder):
    root = str(data_dir / folder)
    found = jobs.unknown_audience(spark, root).collect()
    types = {r.mac: r.type_name for r in jobs._types(spark, root).collect()}
    taught = Counter(t for m, t in types.items() if m[-1] not in "0123")
    macs = {(r.site, r.window_start.date(), r.mac) for r in jobs.present_devices(spark, root).select("site", "window_start", "mac").collect()}
    registered = Counter((s, d, types[m]) for s, d, m in macs if m in types)
    tests = Counter((s, d, types[m]) for s, d, m in macs if m in types and m[-1] in "0123")
    unsure = Counter((s, d) for s, d, m in macs if m not in types)
    all_tests = Counter()
    for (s, d, _), n in tests.items():
        all_tests[s, d] += n
    days = {(s, d) for s, d, _ in macs}
    assert {(r.site, r.day) for r in found} == days and len(found) == len(days) * len({r.type_name for r in found})
    estimated, tested = Counter(), Counter()
    for r in found:
        assert r.estimated >= 0 and r.test_estimated >= 0
        assert (r.registered, r.test_actual) == (registered[r.site, r.day, r.type_name], tests[r.site, r.day, r.type_name])
        estimated[r.site, r.day] += r.estimated
        tested[r.site, r.day] += r.test_estimated
    assert all(estimated[k] == pytest.approx(unsure[k]) and tested[k] == pytest.approx(all_tests[k]) for k in days)
    plain = sum(abs(all_tests[r.site, r.day] * taught[r.type_name] / taught.total() - r.test_actual) for r in found)
    error = sum(abs(r.test_estimated - r.test_actual) for r in found)
    assert error <= 1.05 * plain


def test_no_estimate_without_a_registry(spark):
    present = spark.createDataFrame([("a", at(0), "m")], "site string, window_start timestamp, mac string")
    types = spark.createDataFrame([], "mac string, type_name string")
    names = spark.createDataFrame([(1, "staff")], "type_id long, type_name string")
    assert audience.unknown_audience(present, types, names, types.mac == "x").count() == 0
