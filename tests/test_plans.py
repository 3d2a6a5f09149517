"""Physical plans: no Python evaluation on the main paths, filters and columns pushed to the scan."""

from footfall.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_audience_and_history_paths_stay_in_the_jvm(spark, data_dir):
    root = str(data_dir / "sf0.001")
    for df in (jobs.site_audience_slots(spark, root), jobs.visit_history(spark, root),
               jobs.count_message_slots(spark, root), jobs.frames_to_probes(spark, root)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    root = str(data_dir / "sf0.001")
    plan = _plan(jobs.site_audience_slots(spark, root))
    scans = [line.split("ReadSchema:")[1] for line in plan.splitlines() if "probes.parquet" in line]
    assert scans and all("ssid" not in s and "seq" not in s for s in scans)


def test_clock_filter_is_pushed_to_the_scan(spark, data_dir):
    root = str(data_dir / "sf0.001")
    plan = _plan(jobs.probe_archive(spark, root))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan


def test_first_probes_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.first_probes(spark, str(data_dir / "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_tick_jobs_scan_the_probes_once(spark, data_dir):
    root = str(data_dir / "sf0.001")
    for job in (jobs.sensor_latest_probe, jobs.snapshot_ticks_filled, jobs.sensor_occupancy):
        assert _plan(job(spark, root)).count("FileScan parquet") == 1


def test_peak_crowd_makes_the_sessions_once(spark, data_dir):
    plan = _plan(jobs.peak_crowd(spark, str(data_dir / "sf0.001")))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan


def test_last_probe_sets_are_not_joined_with_their_windows(spark, data_dir):
    plan = _plan(jobs.present_devices_last_probe(spark, str(data_dir / "sf0.001")))
    assert plan.count("Join ") == 1  # with the ticks
