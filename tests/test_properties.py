"""Properties of the daily energy rules on generated series."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridtally.plans.daily import daily_energy, energy_context, kept_samples
from gridtally.settings import EnergyParams
from gridtally.sources.schemas import SAMPLES_SCHEMA
from tests.helpers import local, normalized_rows, spark_pandas

DAY = dt.date(2025, 10, 6)

readings = st.one_of(st.none(), st.floats(min_value=0, max_value=50, allow_nan=False))
sample = st.tuples(
    st.sampled_from(["INV1", "INV2"]),
    st.integers(min_value=0, max_value=14 * 60),  # minutes after 05:00 local
    st.one_of(st.none(), st.floats(min_value=-5, max_value=4000, allow_nan=False)),
    readings,
    readings,
    readings,
)


def _data(rows):
    data = []
    for i, (topic, minute, pv, op, imp, exp) in enumerate(rows, start=1):
        ts = local(DAY, "05:00") + dt.timedelta(minutes=minute)
        data.append((i, topic, ts, ts, None, None, pv, exp, imp, op, None))
    return data


def _frame(spark, rows):
    return spark.createDataFrame(_data(rows), SAMPLES_SCHEMA)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(sample, min_size=2, max_size=40))
def test_order_and_partitions_do_not_matter(spark, rows):
    data = _data(rows)
    a = spark_pandas(daily_energy(spark.createDataFrame(data, SAMPLES_SCHEMA), "INV"))
    shuffled = spark.createDataFrame(list(reversed(data)), SAMPLES_SCHEMA).repartition(7)
    b = spark_pandas(daily_energy(shuffled, "INV"))
    assert normalized_rows(a, a.columns) == normalized_rows(b, a.columns)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(sample, min_size=2, max_size=40))
def test_counter_totals(spark, rows):
    params = EnergyParams()
    ctx = energy_context(kept_samples(_frame(spark, rows), "INV", params), params)
    per_day = {}
    for r in ctx.collect():
        key = (r["Topic"], r["Date"])
        clean, ceiling = r["OP_Wh_clean"], r["ceiling_wh"]
        clamp, drop = min(clean, ceiling), (0.0 if clean > ceiling else clean)
        c, d = per_day.get(key, (0.0, 0.0))
        per_day[key] = (c + clamp, d + drop)
        assert clean >= 0
    for clamp, drop in per_day.values():
        assert clamp >= drop >= 0


def test_clean_rising_counter_totals_last_minus_first(spark):
    rows = [("INV1", 5 * i, 100.0, 1.0 + 0.05 * i, 0.0, 0.0) for i in range(30)]
    got = daily_energy(_frame(spark, rows), "INV").first()
    assert got["OP_kWh"] == round(0.05 * 29, 3)
