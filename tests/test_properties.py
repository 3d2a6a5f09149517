"""Laws that hold between jobs, checked on the smallest tables."""

from pyspark.sql import functions as F

from footfall.operators import audience, registry
from footfall.plans import jobs
from footfall.sources.tables import read_registry, read_table


def _root(data_dir):
    return str(data_dir / "sf0.001")


def test_slots_never_exceed_ten(spark, data_dir):
    root = _root(data_dir)
    for df, keys in ((jobs.site_audience_slots(spark, root), ["site", "window_start"]),
                     (jobs.count_message_slots(spark, root), ["msg_id"])):
        assert df.groupBy(*keys).agg(F.sum("slots").alias("s")).where("s > 10").count() == 0
        assert df.where("slots < 0 OR slots > 10").count() == 0


def test_typed_sightings_add_up_to_counts(spark, data_dir):
    root = _root(data_dir)
    per_type = jobs.device_type_lookup(spark, root).groupBy("site", "window_start", "type_name").count()
    counts = jobs.audience_counts(spark, root)
    diff = per_type.join(counts, ["site", "window_start", "type_name"], "full").where(
        F.coalesce("count", F.lit(-1)) != F.coalesce("n", F.lit(-2)))
    assert diff.count() == 0


def test_alternate_labels_keep_window_totals(spark, data_dir):
    root = _root(data_dir)
    a = jobs.audience_counts(spark, root).groupBy("site", "window_start").agg(F.sum("n").alias("t"))
    b = jobs.unknown_labels_alternate(spark, root).groupBy("site", "window_start").agg(F.sum("n").alias("t"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert jobs.unknown_labels_alternate(spark, root).where("type_name = 'unknown'").count() == 0


def test_daily_shares_sum_to_one(spark, data_dir):
    sums = jobs.daily_site_audience(spark, _root(data_dir)).groupBy("site", "day").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_frame_census_agrees_with_probe_extraction(spark, data_dir):
    root = _root(data_dir)
    census = jobs.frame_decode(spark, root).where("frame_type = 0 AND frame_subtype = 4").select("seq")
    probes = jobs.frames_to_probes(spark, root).select("seq")
    assert sorted(r.seq for r in census.collect()) == sorted(r.seq for r in probes.collect())


def test_encoded_counts_decode_back(spark, data_dir):
    from footfall.functions.counts import parse_pairs
    encoded = jobs.count_encode(spark, _root(data_dir))
    decoded = encoded.select("site", "window_start", F.inline(parse_pairs("body")))
    counts = jobs.audience_counts(spark, _root(data_dir))
    assert sorted((r.site, r.window_start, r.type_name, r.n) for r in decoded.collect()) == \
        sorted((r.site, r.window_start, r.type_name, r.n) for r in counts.collect())


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = _root(data_dir)
    reg = read_registry(spark, root)
    types = registry.device_types(reg.devices, reg.persons, reg.person_types)
    probes = read_table(spark, root, "probes")
    results = []
    for parts, shuffle in ((1, "3"), (13, "16")):
        spark.conf.set("spark.sql.shuffle.partitions", shuffle)
        df = audience.site_audience_slots(probes.repartition(parts), types.repartition(parts))
        results.append(sorted(map(tuple, df.collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1] and results[0]


def test_every_probe_row_counts_in_one_session(spark, data_dir):
    root = _root(data_dir)
    sessions = jobs.dwell_sessions(spark, root)
    probes = read_table(spark, root, "probes")
    clocked = probes.where(F.col("ts") >= F.lit("2001-01-01").cast("timestamp")).select("seq").distinct().count()
    assert sessions.agg(F.sum("probes")).first()[0] == clocked
