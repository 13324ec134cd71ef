"""Clean samples, hourly means, repaired clocks and relative yield on hand-worked rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridtally.plans.curate import curated_samples, distinct_messages, hourly_means, read_curated, repaired_clocks, write_curated, write_hourly
from gridtally.plans.metered import metered_energy
from gridtally.plans.yields import relative_yield
from gridtally.settings import EnergyParams
from gridtally.sources.schemas import SAMPLES_SCHEMA
from tests.helpers import local

DAY = dt.date(2025, 10, 6)
NAN = float("nan")


def message(seq, topic, hhmm, pac=1.0, ct=1.0, pv=1.0, today=1.0, arrived=0, status=None):
    at = local(DAY, hhmm)
    return (seq, topic, at, at + dt.timedelta(minutes=arrived), pac, ct, pv, 1.0, 1.0, today, status)


def test_curated_rows_and_reasons(spark, scratch):
    rows = [
        message(1, " qxogä1\r\n", "10:00", pac=NAN, pv=65535.0, today=6553.5),
        message(1, " qxogä1\r\n", "10:00", pac=NAN, pv=65535.0, today=6553.5),
        message(2, "QXOGä1", "10:00", pac=65535.0, pv=-4.0, today=6553.4),
        message(3, " \t", "10:00"),
        message(4, None, "10:00", arrived=-5),
        message(5, "B", "10:00", arrived=-5),
    ]
    samples = spark.createDataFrame(rows, SAMPLES_SCHEMA)
    write_curated(samples, f"{scratch}/curated")
    both = read_curated(spark, f"{scratch}/curated")
    got = {r["seq"]: (r["Topic"], r["PAC"], r["PV1_POWER"], r["ENERGY_TODAY_AC"], r["reason"]) for r in both.collect()}
    assert got == {
        1: ("QXOGä1", None, None, None, None),
        2: ("QXOGä1", 65535.0, -4.0, 6553.4, None),
        3: ("", 1.0, 1.0, 1.0, "no device"),
        4: (None, 1.0, 1.0, 1.0, "no device"),
        5: ("B", 1.0, 1.0, 1.0, "future time"),
    }
    assert both.count() == 5 and read_curated(spark, f"{scratch}/curated", "clean").count() == 2
    again = curated_samples(both).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, both.collect()))


def test_hourly_means(spark, scratch):
    rows = [
        message(1, "A", "10:00", pac=10.0, pv=65535.0),
        message(1, "A", "10:00", pac=10.0, pv=65535.0),
        message(2, "A", "10:59", pac=20.0, pv=NAN),
        message(3, "A", "11:00", pac=None, pv=-6.0),
        message(4, "a", "23:30", pac=4.0),
        message(5, None, "10:00"),
    ]
    samples = spark.createDataFrame(rows, SAMPLES_SCHEMA)
    hourly = hourly_means(samples)
    got = {(r["Topic"], r["hour_start"]): (r["samples"], r["PAC_W"], r["PV_W"]) for r in hourly.collect()}
    hour = lambda hhmm: local(DAY, hhmm).astimezone(dt.timezone.utc).replace(tzinfo=None)
    assert got == {("A", hour("10:00")): (2, 15.0, None), ("A", hour("11:00")): (1, None, -6.0), ("a", hour("23:00")): (1, 4.0, 1.0)}
    for _ in range(2):  # writing the same dates again replaces them
        write_hourly(hourly, f"{scratch}/hourly")
        assert spark.read.parquet(f"{scratch}/hourly").count() == 3


def test_clocks_are_set_right_once(spark):
    # device A runs 5.5 hours ahead, B is late but right, C is 15 minutes ahead: a tie, so half an hour
    rows = [message(i, " a" if i % 2 else "A", "12:00", arrived=-330 + i) for i in range(5)]
    rows += [message(10, "B", "12:00", arrived=45), message(11, "C", "12:00", arrived=-15), message(12, None, "12:00", arrived=-99)]
    once = repaired_clocks(spark.createDataFrame(rows, SAMPLES_SCHEMA))
    got = {r["seq"]: r["offset_s"] for r in once.collect()}
    assert got == {**dict.fromkeys(range(5), 19800), 10: 0, 11: 1800, 12: 0}
    assert once.where("seq = 1").first()["createdAt"] == local(DAY, "06:30").astimezone(dt.timezone.utc).replace(tzinfo=None)
    assert repaired_clocks(once).where("offset_s <> 0").count() == 0


def test_relative_yield(spark):
    days = [DAY + dt.timedelta(days=i) for i in range(3)]
    energy = {"A": (10.0, 20.0, 30.0), "B": (1.0, 2.0, 0.3), "C": (5.0, 10.0, 15.0), "off": (0.0, 0.0, 9.0)}
    rows = [(t, d, e) for t, values in energy.items() for d, e in zip(days, values)]
    got = {(r["Topic"], r["Date"]): r for r in relative_yield(spark.createDataFrame(rows, "Topic string, Date date, PV_kWh double")).collect()}
    assert {t for t, _ in got} == {"A", "B", "C"}
    assert got["A", days[0]]["fleet_ratio"] == 0.5 and got["A", days[0]]["relative_yield"] == 1.0
    assert got["B", days[2]]["norm_kWh"] == 1.0 and got["B", days[2]]["relative_yield"] == pytest.approx(0.2)
    bigger = [(t, d, 2 * e if t == "B" else e) for t, d, e in rows]
    again = relative_yield(spark.createDataFrame(bigger, "Topic string, Date date, PV_kWh double"))
    assert {(r["Topic"], r["Date"]): r["relative_yield"] for r in again.collect()} == {k: r["relative_yield"] for k, r in got.items()}


def test_metered_days_add_up(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    readings = [  # day, time, import, export
        (0, "22:00", 100.0, 5.0), (0, "23:00", 0.0, None), (1, "01:00", 103.0, 6.0),  # a dip; three hours over midnight
        (1, "01:30", 103.0, 6.0), (1, "02:00", 91.0, 6.5), (1, "03:00", 91.0, 7.0),  # a restart for good: the fall counts as 0
        (4, "03:00", 91.0 + 72, 7.0 + 7000), (4, "04:00", 91.0 + 72, 7007.0),  # three days of outage; export above the ceiling
    ]
    rows = [(n, "A", local(day(d), t), i, e) for n, (d, t, i, e) in enumerate(readings)]
    rows += [(50, "B", local(day(2), "12:00"), None, None), (51, "C", local(day(2), "12:00"), 1.0, 1.0), (52, "C", local(day(2), "12:00"), 9.0, 1.0)]
    clean = spark.createDataFrame(rows, "seq long, Topic string, createdAt timestamp, ENERGY_EXP_IN double, ENERGY_EXP_OUT double")
    want = {
        ("A", day(0)): (2, 2.0, 2 / 3), ("A", day(1)): (4, 1.0 + 21.0, 1 / 3 + 1.0), ("A", day(2)): (0, 24.0, 0.0),
        ("A", day(3)): (0, 24.0, 0.0), ("A", day(4)): (2, 3.0, 0.0), ("B", day(2)): (1, 0.0, 0.0), ("C", day(2)): (2, 0.0, 0.0),
    }
    for per_segment in (2_000_000, 1):  # whole days, and days cut into slices
        got = {(r.Topic, r.Date): r[2:] for r in metered_energy(clean, EnergyParams(rows_per_segment=per_segment)).collect()}
        assert got.keys() == want.keys()
        for key, values in want.items():
            assert got[key] == pytest.approx(values), key
    assert metered_energy(clean.limit(0)).count() == 0


def test_messages_are_spread_before_copies_are_sought(spark):
    plan = distinct_messages(spark.createDataFrame([message(1, "A", "10:00")], SAMPLES_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Aggregate") < plan.rindex("Exchange")


def test_clock_repair_keeps_a_busy_device_spread(spark):
    rows = [message(k, "A", "10:00") for k in range(1, 50)]
    plan = repaired_clocks(spark.createDataFrame(rows, SAMPLES_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_device" not in plan
