"""The command line runs the daily job and an incremental run."""

import datetime as dt
import os

from gridtally.__main__ import main
from gridtally.plans.incremental import read_run_log, read_totals_table


def test_daily_and_run_commands(spark, data_dir, scratch):
    store = os.path.join(data_dir, "sf0.001")
    samples = f"{store}/inverter_samples.parquet"
    assert main(["daily", "--samples", samples, "--out", f"{scratch}/daily", "--prefix", "QXOG"], spark) == 0
    daily = spark.read.parquet(f"{scratch}/daily")
    assert daily.count() > 0 and "PV_kWh" in daily.columns
    assert main(["init-totals", "--source", f"{store}/energy_totals.parquet", "--totals", f"{scratch}/totals"], spark) == 0
    before = read_totals_table(spark, f"{scratch}/totals").count()
    spark.read.parquet(f"{store}/run_log.parquet").write.parquet(f"{scratch}/log")
    args = [
        "run", "--samples", samples, "--totals", f"{scratch}/totals", "--log", f"{scratch}/log",
        "--key-suffix", "qx", "--prefix", "QXOG", "--run-date", dt.date(2026, 3, 10).isoformat(),
    ]
    assert main(args, spark) == 0
    assert read_totals_table(spark, f"{scratch}/totals").count() >= before
    assert read_run_log(spark, f"{scratch}/log").count() == spark.read.parquet(f"{store}/run_log.parquet").count() + 1
