"""The incremental job: batch cuts, checkpoints, empty batches and retries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridtally.plans.incremental import (
    create_totals_table,
    current_resume_point,
    incremental_run,
    read_run_log,
    read_totals_table,
)
from gridtally.sources.schemas import RUN_LOG_SCHEMA, TOTALS_SCHEMA
from tests.helpers import local, samples_frame

DAY = dt.date(2025, 10, 6)
UTC = dt.timezone.utc
NOW = dt.datetime(2025, 10, 7, 0, 0, tzinfo=UTC)


def _store(spark, scratch, log_rows=()):
    totals, log = f"{scratch}/totals", f"{scratch}/log"
    create_totals_table(spark.createDataFrame([], TOTALS_SCHEMA), totals)
    spark.createDataFrame(list(log_rows), RUN_LOG_SCHEMA).write.parquet(log)
    return totals, log


def _run(spark, samples, totals, log, scratch, **kw):
    args = dict(
        spark=spark, samples=samples, totals_path=totals, log_path=log, work=scratch,
        run_date=DAY, now=NOW, prefix="INV", key_suffix="qx", run_time=0.0,
    )
    args.update(kw)
    return incremental_run(**args)


def _two_devices(spark):
    rows = []
    for i, op in enumerate((1.0, 1.125, 1.25, 1.375)):
        rows.append(("INVA", local(DAY, f"10:{5 * i:02d}"), 1200.0, op, 0.0, 0.0))
        rows.append(("INVB", local(DAY, f"10:{5 * i + 1:02d}"), 1200.0, op, 0.0, 0.0))
    return samples_frame(spark, rows)


def _totals(spark, path):
    return {r["Topic"]: (r["PV_kWh"], r["OP_kWh"]) for r in read_totals_table(spark, path).collect()}


def test_batch_cuts_change_totals(spark, scratch):
    samples = _two_devices(spark)
    totals, log = _store(spark, scratch)
    cut = local(DAY, "10:06").astimezone(UTC)
    first = _run(spark, samples, totals, log, scratch, window=(local(DAY, "00:00"), cut))
    assert first.status == "success" and first.log_row["shape"] == "(2, 12)"
    second = _run(spark, samples, totals, log, scratch, window=(cut, local(DAY, "23:59")))
    assert second.log_row["shape"] == "(2, 14)"
    got = _totals(spark, totals)
    assert got["INVA"] == pytest.approx((0.15, 0.25))
    assert got["INVB"] == pytest.approx((0.25, 0.375))


def test_resume_point_and_cold_start(spark, scratch):
    def row(end, status):
        return (None, end, "(1, 12)", "OnGrid_report_metrics_log", status, None, 1.0, end)

    t = lambda hh, mm: dt.datetime(2025, 10, 6, hh, mm, tzinfo=UTC)
    _, log = _store(spark, scratch, [row(t(9, 50), "success"), row(t(10, 0), "success"), row(t(10, 10), "failure")])
    assert current_resume_point(spark, log, DAY, "Asia/Kolkata") == t(10, 0)
    _, empty_log = _store(spark, scratch + "/b")
    assert current_resume_point(spark, empty_log, DAY, "Asia/Kolkata") == dt.datetime(2025, 10, 5, 18, 29, 59, tzinfo=UTC)


def test_singleton_and_night_batches(spark, scratch):
    totals, log = _store(spark, scratch)
    one = samples_frame(spark, [("INV1", local(DAY, "10:00"), 1.0, 1.0, 1.0, 1.0)])
    assert _run(spark, one, totals, log, scratch).status == "empty"
    assert read_run_log(spark, log).count() == 0
    night = samples_frame(
        spark, [("INV1", local(DAY, "20:00"), 1.0, 1.0, 1.0, 1.0), ("INV1", local(DAY, "21:00"), 1.0, 2.0, 1.0, 1.0)]
    )
    res = _run(spark, night, totals, log, scratch)
    assert res.status == "success" and res.log_row["shape"] == "(0, 12)"
    assert read_totals_table(spark, totals).count() == 0
    assert current_resume_point(spark, log, DAY, "Asia/Kolkata") == local(DAY, "21:00").astimezone(UTC)


def test_rerun_after_stop_adds_nothing_twice(spark, scratch):
    samples = _two_devices(spark)
    totals, log = _store(spark, scratch)
    clean_dir = scratch + "/clean"
    clean_totals, clean_log = _store(spark, clean_dir)
    _run(spark, samples, clean_totals, clean_log, clean_dir)

    def stop():
        raise KeyboardInterrupt("stopped after the upsert")

    with pytest.raises(KeyboardInterrupt):
        _run(spark, samples, totals, log, scratch, hooks={"after_upsert": stop})
    assert read_run_log(spark, log).count() == 0
    _run(spark, samples, totals, log, scratch)
    assert _totals(spark, totals) == _totals(spark, clean_totals)
    assert read_run_log(spark, log).where(F.col("status") == "success").count() == 1


def test_failed_upsert_logs_and_raises(spark, scratch):
    samples = _two_devices(spark)
    totals, log = _store(spark, scratch)
    before = current_resume_point(spark, log, DAY, "Asia/Kolkata")

    def refuse():
        raise OSError("refused")

    with pytest.raises(OSError):
        _run(spark, samples, totals, log, scratch, hooks={"before_upsert": refuse})
    rows = read_run_log(spark, log).collect()
    assert [r["status"] for r in rows] == ["failure"] and "refused" in rows[0]["error"]
    assert read_totals_table(spark, totals).count() == 0
    assert current_resume_point(spark, log, DAY, "Asia/Kolkata") == before


def test_broken_off_run_leaves_other_families_alone(spark, scratch):
    samples = _two_devices(spark)
    totals, log = _store(spark, scratch)

    def stop():
        raise KeyboardInterrupt("stopped after the upsert")

    with pytest.raises(KeyboardInterrupt):
        _run(spark, samples, totals, log, scratch, prefix="INVA", hooks={"after_upsert": stop})
    window = (local(DAY, "00:00"), local(DAY, "23:59"))
    _run(spark, samples, totals, log, scratch, prefix="INVB", window=window, now=NOW + dt.timedelta(minutes=1))
    assert set(_totals(spark, totals)) == {"INVB"}
    _run(spark, samples, totals, log, scratch, prefix="INVA", window=window, now=NOW + dt.timedelta(minutes=2))
    got = _totals(spark, totals)
    assert got["INVA"] == pytest.approx((0.3, 0.375)) and got["INVB"] == pytest.approx((0.3, 0.375))


def test_retry_computes_the_window_it_is_given(spark, scratch):
    samples = _two_devices(spark)
    totals, log = _store(spark, scratch)
    start = local(DAY, "00:00")

    def refuse():
        raise OSError("refused")

    with pytest.raises(OSError):
        _run(spark, samples, totals, log, scratch, window=(start, local(DAY, "10:06")), hooks={"before_upsert": refuse})
    _run(spark, samples, totals, log, scratch, window=(start, local(DAY, "23:59")), now=NOW + dt.timedelta(minutes=1))
    clean_totals, clean_log = _store(spark, scratch + "/clean")
    _run(spark, samples, clean_totals, clean_log, scratch, window=(start, local(DAY, "23:59")))
    assert _totals(spark, totals) == _totals(spark, clean_totals)
