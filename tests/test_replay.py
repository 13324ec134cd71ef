"""The one-plan schedule replay equals running the job run by run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridtally.plans.incremental import create_totals_table, incremental_run, read_run_log, read_totals_table
from gridtally.plans.replay import replay_schedule, schedule
from gridtally.settings import EnergyParams
from gridtally.sources.schemas import MERGED_TOTALS_COLUMNS, RUN_LOG_SCHEMA, SAMPLES_SCHEMA, TOTALS_SCHEMA
from tests.helpers import normalized_rows, spark_pandas

UTC = dt.timezone.utc
IST = dt.timezone(dt.timedelta(hours=5, minutes=30))
STEP = dt.timedelta(minutes=10)


def _samples(spark):
    """Two devices over two local days, with late, early-clock, repeated and
    checkpoint-instant rows, and a quiet stretch that gives one-row batches."""
    base = dt.datetime(2025, 10, 6, 9, 0, tzinfo=IST)
    rows, seq = [], 0

    def add(topic, created, arrived, pv, op, imp, exp):
        nonlocal seq
        seq += 1
        rows.append((seq, topic, created, arrived, None, None, pv, exp, imp, op, None))

    for i in range(40):
        t = base + dt.timedelta(minutes=3 * i)
        add("INVA", t, t + dt.timedelta(seconds=20), 1000.0 + i, 1.0 + 0.05 * i, 10.0 + 0.01 * i, 5.0 + 0.02 * i)
        if i % 2 == 0:
            add("INVB", t + dt.timedelta(seconds=30), t + dt.timedelta(minutes=1), 500.0, 2.0 + 0.03 * i, 1.0, 1.0)
    # a late row (arrives two hours after it was taken)
    add("INVA", base + dt.timedelta(minutes=31), base + dt.timedelta(hours=2, minutes=31), 900.0, 2.4, 10.2, 5.5)
    # a redelivered copy
    rows.append(rows[10])
    # a clock running 30 minutes ahead
    add("INVB", base + dt.timedelta(hours=3), base + dt.timedelta(hours=2, minutes=30), 400.0, 4.0, 1.0, 1.0)
    # next local day, after a quiet night
    nxt = base + dt.timedelta(days=1)
    for i in range(12):
        t = nxt + dt.timedelta(minutes=5 * i)
        add("INVA", t, t + dt.timedelta(seconds=5), 800.0, 0.1 * i, 11.0 + 0.01 * i, 6.0)
    # a device of another family
    add("AUX1", base, base, 1.0, 1.0, 1.0, 1.0)
    return spark.createDataFrame(rows, SAMPLES_SCHEMA)


def _stored(spark):
    return spark.createDataFrame(
        [
            (1, "INVA", dt.date(2025, 10, 6), 1.0, 2.0, 0.5, 0.25, 1.75, 2.25, "solar",
             dt.datetime(2025, 10, 6, 3, 0, tzinfo=UTC), "OnGrid_report_metrics", "INVA_2025-10-06_solar_qx", "kept"),
            (2, "INVC", dt.date(2025, 10, 5), 1.0, 1.0, 1.0, 1.0, 0.0, 1.0, "solar",
             dt.datetime(2025, 10, 5, 3, 0, tzinfo=UTC), "OnGrid_report_metrics", None, None),
        ],
        TOTALS_SCHEMA,
    )


@pytest.mark.parametrize("with_log", [True])
def test_replay_equals_sequential_runs(spark, scratch, with_log):
    samples = _samples(spark)
    runs = schedule(dt.datetime(2025, 10, 6, 3, 40, tzinfo=UTC), dt.datetime(2025, 10, 7, 6, 0, tzinfo=UTC), STEP)
    log_rows = []
    if with_log:
        end = dt.datetime(2025, 10, 6, 3, 45, tzinfo=UTC)
        log_rows = [(None, end, "(1, 12)", "OnGrid_report_metrics_log", "success", None, 1.0, end)]
    totals, log = f"{scratch}/totals", f"{scratch}/log"
    create_totals_table(_stored(spark), totals)
    spark.createDataFrame(log_rows, RUN_LOG_SCHEMA).write.parquet(log)
    params = EnergyParams()
    for r in runs:
        arrived = samples.where(F.col("ingestedAt") <= F.lit(r))
        incremental_run(
            spark, arrived, totals, log, f"{scratch}/work", r.astimezone(IST).date(), r, "INV", "qx", params,
            run_time=0.0,
        )
    want = spark_pandas(read_totals_table(spark, totals).select(*MERGED_TOTALS_COLUMNS))
    want_log = spark_pandas(read_run_log(spark, log))

    result = replay_schedule(
        spark, samples, _stored(spark), spark.createDataFrame(log_rows, RUN_LOG_SCHEMA), runs, STEP, "INV", "qx", params
    )
    got = spark_pandas(result.totals)
    assert normalized_rows(got, MERGED_TOTALS_COLUMNS) == normalized_rows(want, MERGED_TOTALS_COLUMNS)
    got_log = spark_pandas(result.log_rows)
    cols = list(got_log.columns)
    # the starting log row is the only one without a start time
    expected_log = want_log[want_log["starttime"].notna()]
    assert normalized_rows(got_log, cols) == normalized_rows(expected_log, cols)
    assert len(result.writes) == len(expected_log)
