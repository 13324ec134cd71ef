"""Hand-worked cases of the daily energy rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridtally.functions.times import day_bounds, localize_for_write, to_local_time, local_date_hour
from gridtally.operators.aggregates import merge_additive
from gridtally.operators.filters import drop_singleton_batch, filter_local_hours
from gridtally.plans.daily import daily_energy, energy_context, kept_samples
from gridtally.settings import EnergyParams
from tests.helpers import local, samples_frame

DAY = dt.date(2025, 10, 6)
UTC = dt.timezone.utc


def _daily(spark, rows, params=EnergyParams(), prefix="INV"):
    return {
        (r["Topic"], r["Date"]): r.asDict()
        for r in daily_energy(samples_frame(spark, rows), prefix, params).collect()
    }


FAULTS = [
    ("INV1", local(DAY, "04:55"), 0.0, 0.0, 100.0, 50.0),
    ("INV1", local(DAY, "10:00"), 1200.0, 1.0, 100.0, 50.0),
    ("INV1", local(DAY, "10:05"), 1200.0, 1.25, 100.125, 50.125),
    ("INV1", local(DAY, "10:10"), 2400.0, 0.0, 100.25, 50.25),
    ("INV1", local(DAY, "10:15"), 2400.0, 1.5, 200.25, 50.25),
    ("INV1", local(DAY, "10:20"), None, 1.75, 200.5, None),
    ("INV1", local(DAY, "10:50"), 3000.0, 2.5, 200.5, 51.0),
    ("INV1", local(DAY, "10:55"), 600.0, 12.5, 200.75, 51.125),
    ("INV1", local(DAY, "19:00"), 0.0, 13.0, 201.0, 52.0),
]


@pytest.mark.parametrize("rows_per_segment", [2_000_000, 2])
def test_one_day_with_every_fault(spark, rows_per_segment):
    got = _daily(spark, FAULTS, EnergyParams(rows_per_segment=rows_per_segment))
    r = got[("INV1", DAY)]
    assert r["PV_kWh"] == 0.8
    assert r["OP_kWh"] == 6.75
    assert r["Grid_to_load_kWh"] == 0.75
    assert r["PV_to_grid_kWh"] == 0.375
    assert r["PV_to_load_kWh"] == 6.375
    assert r["Total_Load_kWh"] == 7.125


def _counter_totals(spark, readings, same_instant=False):
    rows = []
    for i, x in enumerate(readings):
        ts = local(DAY, "10:00") + dt.timedelta(seconds=0 if same_instant else 300 * i)
        rows.append(("INV1", ts, 0.0, None if x is None else x / 1000, None if x is None else x / 1000, 0.0))
    r = _daily(spark, rows)[("INV1", DAY)]
    return round(r["OP_kWh"] * 1000, 3), round(r["Grid_to_load_kWh"] * 1000, 3)


@pytest.mark.parametrize(
    "readings,drop,clamp",
    [
        ([1000], 0, 0),
        ([0, 100, 250], 250, 250),
        ([500, 0, 600, 700], 100, 100),
        ([500, 400, 300, 900, 1000], 100, 100),
        ([500, 0, 0, 600], 600, 600),
        ([0, None, 200, 300], 100, 100),
        ([0, 5500], 5500, 5500),
        ([0, 5501], 0, 5500),
    ],
)
def test_counter_cleaning(spark, readings, drop, clamp):
    op, imp = _counter_totals(spark, readings)
    assert op == clamp
    assert imp == drop


def test_equal_instants_have_zero_ceiling(spark):
    assert _counter_totals(spark, [0, 100], same_instant=True) == (0, 0)


def _interval(spark, rows):
    from gridtally.plans.daily import batch_interval

    kept = kept_samples(samples_frame(spark, rows), "INV", EnergyParams())
    ctx = energy_context(kept, EnergyParams(), counters=False)
    return batch_interval(kept, ctx, EnergyParams())


def test_interval_detection(spark):
    t0 = local(DAY, "10:00")

    def series(topic, n, step):
        return [(topic, t0 + dt.timedelta(seconds=step * i), 100.0, 0.0, 0.0, 0.0) for i in range(n)]

    assert _interval(spark, series("INV1", 4, 300)) == 300
    assert _interval(spark, series("INV1", 2, 300)) == 150
    assert _interval(spark, [(f"INV{i}", t0, 1.0, 0.0, 0.0, 0.0) for i in range(3)]) == 0
    fallback = series("INVA", 301, 60) + [(f"INVB{i:03d}", t0, 1.0, 0.0, 0.0, 0.0) for i in range(100)]
    assert _interval(spark, fallback) == 60
    assert _interval(spark, series("INVA", 50, 600) + series("INVB", 101, 60)) == 60


def test_across_midnight(spark):
    nxt = DAY + dt.timedelta(days=1)
    rows = [
        ("INV1", local(DAY, "18:50"), 1200.0, 5.0, 0.0, 0.0),
        ("INV1", local(DAY, "18:55"), 1200.0, 5.125, 0.0, 0.0),
        ("INV1", local(nxt, "05:00"), 1200.0, 0.125, 0.0, 0.0),
        ("INV1", local(nxt, "05:05"), 1200.0, 0.25, 0.0, 0.0),
    ]
    got = _daily(spark, rows)
    assert (got[("INV1", DAY)]["PV_kWh"], got[("INV1", DAY)]["OP_kWh"]) == (0.1, 0.125)
    assert (got[("INV1", nxt)]["PV_kWh"], got[("INV1", nxt)]["OP_kWh"]) == (0.2, 0.125)


def test_merge_and_upsert_semantics(spark):
    at9 = dt.datetime(2025, 10, 6, 9, 0, tzinfo=UTC)
    at10 = dt.datetime(2025, 10, 6, 10, 0, tzinfo=UTC)
    old = spark.createDataFrame(
        [("k1", 1.5, 7, None, at9), ("k2", 2.0, 8, "old", at9)],
        "key string, PV_kWh double, id bigint, note string, insert_datetime timestamp",
    )
    new = spark.createDataFrame(
        [("k1", 0.25, "new", at10), ("k3", 0.5, "new", at10)],
        "key string, PV_kWh double, note string, insert_datetime timestamp",
    )
    from gridtally.operators.aggregates import lookup_by_keys

    stored = lookup_by_keys(old, new)
    got = {r["key"]: r.asDict() for r in merge_additive(stored, new).collect()}
    assert set(got) == {"k1", "k3"}
    assert got["k1"]["PV_kWh"] == 1.75 and got["k1"]["id"] == 7 and got["k1"]["note"] == "new"
    assert got["k1"]["insert_datetime"].replace(tzinfo=None) == at9.replace(tzinfo=None)
    assert got["k3"]["PV_kWh"] == 0.5 and got["k3"]["id"] is None


def test_times(spark):
    df = spark.createDataFrame(
        [("2025-10-05 23:30:00",), ("2025-10-06 13:30:00",), ("junk",)], "starttime string"
    )
    out = to_local_time(df, ("starttime",)).collect()
    assert out[0]["starttime_local"] == dt.datetime(2025, 10, 6, 5, 0)
    assert out[1]["starttime_local"] == dt.datetime(2025, 10, 6, 19, 0)
    assert out[2]["starttime_local"] is None

    inst = spark.createDataFrame(
        [(dt.datetime(2025, 10, 5, 23, 30, tzinfo=UTC),), (dt.datetime(2025, 10, 6, 13, 30, tzinfo=UTC),)],
        "createdAt timestamp",
    )
    hours = [(r["Date"], r["hour"]) for r in local_date_hour(inst).collect()]
    assert hours == [(dt.date(2025, 10, 6), 5), (dt.date(2025, 10, 6), 19)]
    assert filter_local_hours(inst).count() == 1

    w = spark.createDataFrame([("2025-10-06 10:00:00",), ("2025-10-06T10:00:00+02:00",)], "timestamp string")
    got = [r[0].astimezone(UTC) if r[0].tzinfo else r[0] for r in localize_for_write(w, ("timestamp",)).collect()]
    assert [g.replace(tzinfo=None) for g in got] == [dt.datetime(2025, 10, 6, 4, 30), dt.datetime(2025, 10, 6, 8, 0)]
    bad = spark.createDataFrame([("junk",)], "timestamp string")
    with pytest.raises(Exception):
        localize_for_write(bad, ("timestamp",)).collect()

    lo, hi = day_bounds(DAY)
    assert (lo, hi) == (dt.datetime(2025, 10, 5, 18, 29, 59, tzinfo=UTC), dt.datetime(2025, 10, 6, 18, 29, 59, tzinfo=UTC))


def test_times_do_not_depend_on_session_zone(spark):
    inst = spark.createDataFrame([(dt.datetime(2026, 3, 5, 23, 30, tzinfo=UTC),)], "createdAt timestamp")
    before = local_date_hour(inst).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = local_date_hour(inst).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(r["Date"], r["hour"]) for r in before] == [(r["Date"], r["hour"]) for r in after] == [
        (dt.date(2026, 3, 6), 5)
    ]


def test_singleton_guard(spark):
    one = spark.createDataFrame([(1,)], "x int")
    two = spark.createDataFrame([(1,), (1,)], "x int")
    assert drop_singleton_batch(one).count() == 0
    assert drop_singleton_batch(two).count() == 2
    assert drop_singleton_batch(one.limit(0)).columns == ["x"]
    batches = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2)], "b string, x int")
    assert sorted(r["b"] for r in drop_singleton_batch(batches, ["b"]).collect()) == ["b", "b"]
