"""Positions over several partitions, split fallbacks and empty families."""

import datetime as dt

from gridtally.operators.series import series_positions, with_slices
from gridtally.plans import energy_reports as er
from gridtally.settings import EnergyParams
from tests.helpers import local, samples_frame

DAY = dt.date(2025, 10, 6)


def test_positions_have_no_gaps_without_coalescing(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [(f"INV{i % 7}", local(DAY, f"{8 + i // 60:02d}:{i % 60:02d}"), 1.0, 1.0, 1.0, 1.0) for i in range(600)]
        got = series_positions(samples_frame(spark, rows)).orderBy("Topic", "createdAt", "seq").select("pos").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r[0] for r in got] == list(range(1, 601))


def test_shuffled_split_list_spreads_a_device_day(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = [("INV1", local(DAY, f"{5 + i // 60:02d}:{i % 60:02d}"), 1.0, 1.0, 1.0, 1.0) for i in range(300)]
    kept = samples_frame(spark, rows).withColumn("Date", F.lit(DAY))
    params = EnergyParams(rows_per_segment=50, max_split_keys=0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sliced, _ = with_slices(kept, params)
        out = sliced.withColumn("n", F.row_number().over(Window.partitionBy("Topic", "Date", "_slice").orderBy("createdAt")))
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert out.count() == 300 and out.select("_slice").distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    above_join = plan[: plan.index("Join")]
    assert "Exchange hashpartitioning(Topic" in above_join and "_slice" in above_join


def test_reports_on_an_empty_family(spark, scratch):
    samples_frame(spark, [("OTHER", local(DAY, "10:00"), 1.0, 1.0, 1.0, 1.0)]).write.parquet(f"{scratch}/inverter_samples.parquet")
    for report in (er.pv_energy_report, er.capped_gaps_report, er.outage_gaps_report):
        assert report(spark, scratch).count() == 0
