"""Jobs on the stored totals: broken runs, turns, device lists, carried readings, restating, other formats."""

import datetime as dt
import threading
import time

import pytest
from pyspark.sql import functions as F

from gridtally.operators.filters import LISTED_IDS, select_devices
from gridtally.plans.daily import daily_energy
from gridtally.plans.incremental import create_totals_table, incremental_run, read_run_log, read_totals_table
from gridtally.plans.restate import energy_of_days, repair_late_days, restate_totals
from gridtally.settings import KWH_COLUMNS
from gridtally.sources.lease import TableBusy, exclusive
from gridtally.sources.schemas import RUN_LOG_SCHEMA, TOTALS_SCHEMA
from gridtally.sources.tables import child_names, save_folder, touch
from gridtally.sources.totals_store import upsert_totals
from tests.helpers import IST, local, normalized_rows, samples_frame, spark_pandas

DAY = dt.date(2025, 10, 6)
UTC = dt.timezone.utc
NOW = dt.datetime(2025, 10, 9, 0, 0, tzinfo=UTC)
COLUMNS = [f.name for f in TOTALS_SCHEMA.fields]


def stored(topic, date, pv, key="auto", id=1, note=None, at=NOW - dt.timedelta(days=1)):
    key = f"{topic}_{date}_solar_qx" if key == "auto" else key
    return (id, topic, date, pv, 1.0, 1.0, 1.0, 1.0, 1.0, "solar", at, "OnGrid_report_metrics", key, note)


def store(spark, scratch, totals=(), log=(), fmt="parquet"):
    paths = f"{scratch}/totals", f"{scratch}/log"
    create_totals_table(spark.createDataFrame(list(totals), TOTALS_SCHEMA), paths[0], fmt)
    save_folder(spark.createDataFrame(list(log), RUN_LOG_SCHEMA), paths[1], fmt)
    return paths


def run(spark, samples, paths, scratch, **kw):
    args = dict(work=scratch, run_date=DAY + dt.timedelta(days=2), now=NOW, prefix="INV", key_suffix="qx", run_time=0.0)
    return incremental_run(spark, samples, *paths, **{**args, **kw})


def readings(spark, days=2, devices=("INVA", "INVB"), every=20):
    """Counters that rise unevenly, dip now and then, and pause for hours."""
    rows = []
    for d, name in enumerate(devices):
        for day in range(days):
            for i in range(0, 36):
                if (i + d) % 11 == 5:
                    continue
                at = local(DAY + dt.timedelta(days=day), "06:00") + dt.timedelta(minutes=every * i)
                up = 0.25 * i + 0.125 * d - (3.0 if i % 13 == 7 else 0.0)
                rows.append((name, at, 1000.0 + i, up, 5.0 + up / 2, 7.0 + up / 4))
    return samples_frame(spark, rows)


def table(spark, path, fmt="parquet"):
    return normalized_rows(spark_pandas(read_totals_table(spark, path, fmt)), COLUMNS)


def refuse():
    raise OSError("refused")


class Stopped(BaseException):
    """Stands for a process that ends between the upsert and the log row."""


def stop():
    raise Stopped


@pytest.mark.parametrize("hook,error", [({"before_upsert": refuse}, OSError), ({"after_upsert": stop}, Stopped)])
def test_rows_written_after_a_broken_run_stay(spark, scratch, hook, error):
    samples, paths = readings(spark), store(spark, scratch, [stored("INVA", DAY, 5.0)])
    window = (local(DAY, "00:00"), local(DAY, "23:59"))
    with pytest.raises(error):
        run(spark, samples, paths, scratch, window=window, hooks=hook)
    other = spark.createDataFrame([stored("OTHER", DAY, 9.0, id=7)], TOTALS_SCHEMA)
    upsert_totals(other, paths[0], f"{scratch}/stage")
    run(spark, samples, paths, scratch, window=window, prefix="INVB")
    left = {r["Topic"]: r["PV_kWh"] for r in read_totals_table(spark, paths[0]).collect()}
    assert left["OTHER"] == 9.0 and left["INVA"] == 5.0 and set(left) == {"OTHER", "INVA", "INVB"}


def test_a_finished_run_leaves_no_journal_and_few_files(spark, scratch):
    paths = store(spark, scratch)
    result = run(spark, readings(spark, days=3), paths, scratch, window=(local(DAY, "00:00"), NOW))
    assert child_names(spark, f"{paths[0]}_runs") == [] and child_names(spark, f"{paths[0]}_lease") == []
    assert child_names(spark, f"{scratch}/runs/{child_names(spark, f'{scratch}/runs')[0]}") == ["merged"]
    assert result.merged.count() == 6
    for part in child_names(spark, paths[0]):
        if part.startswith("key_date="):
            assert len([n for n in child_names(spark, f"{paths[0]}/{part}") if n.startswith("part-")]) == 1


def test_writers_take_turns_and_free_the_table(spark, scratch):
    path, seen = f"{scratch}/t", []

    def work(name):
        with exclusive(spark, path):
            seen.append(name)
            time.sleep(0.3)
            seen.append(name)

    threads = [threading.Thread(target=work, args=(i,)) for i in range(4)]
    [t.start() for t in threads]
    [t.join() for t in threads]
    assert len(seen) == 8 and all(a == b for a, b in zip(seen[::2], seen[1::2]))
    with pytest.raises(OSError):
        with exclusive(spark, path):
            refuse()
    with exclusive(spark, path):
        with pytest.raises(TableBusy):
            with exclusive(spark, path, wait_s=0.2):
                pass


def test_a_dead_writer_is_passed_by(spark, scratch):
    touch(spark, f"{scratch}/t_lease/ticket-{1:012d}-dead")
    time.sleep(1.5)
    with exclusive(spark, f"{scratch}/t", wait_s=10, dead_s=1):
        pass


def test_listed_devices_match_exactly_however_many(spark):
    df = spark.createDataFrame([("a",), ("A",), ("a ",), (None,), ("b",)], "Topic string")
    few = {r[0] for r in select_devices(df, devices=["b", "a", "a", None, "zz"]).collect()}
    many = {r[0] for r in select_devices(df, devices=["b", "a", *map(str, range(LISTED_IDS))]).collect()}
    assert few == many == {"a", "b"}
    assert select_devices(df, devices=[]).count() == 0
    assert select_devices(df).count() == 4 and select_devices(df, "a").count() == 2


@pytest.mark.parametrize("cuts", [["12:10"], ["06:00", "06:20", "13:07", "17:59"]])
def test_carried_readings_lose_nothing_at_cuts(spark, scratch, cuts):
    samples, end = readings(spark), local(DAY + dt.timedelta(days=2), "00:00")
    start = [(None, local(DAY, "00:00"), "(0, 12)", "OnGrid_report_metrics_log", "success", None, 0.0, NOW - dt.timedelta(days=3))]
    whole, cut = store(spark, f"{scratch}/whole", log=start), store(spark, f"{scratch}/cut", log=start)
    run(spark, samples, whole, scratch)
    for i, until in enumerate([*(local(DAY, c) for c in cuts), end]):
        if i == 1:  # a run that breaks off leaves readings that the next one doesn't use
            with pytest.raises(Stopped):
                run(spark, samples, cut, scratch, until=until, readings_path=f"{scratch}/readings", hooks={"after_upsert": stop})
        run(spark, samples, cut, scratch, until=until, readings_path=f"{scratch}/readings")
    a, b = ({(r["Topic"], r["Date"]): r for r in read_totals_table(spark, p[0]).collect()} for p in (whole, cut))
    assert a.keys() == b.keys() and len(a) == 4
    for key, row in a.items():
        for c in KWH_COLUMNS[1:]:
            assert b[key][c] == pytest.approx(row[c], abs=0.0006 * (len(cuts) + 1))


def test_restating_replaces_device_days_once(spark, scratch):
    early, late = NOW - dt.timedelta(days=2), NOW - dt.timedelta(days=1)
    rows = [
        stored("INVA", DAY, 99.0, id=3, note="second", at=late),
        stored("INVA", DAY, 50.0, id=4, at=early),
        stored("INVA", DAY, 1.0, key=None, id=5, note="third", at=late),
        stored("INVA", DAY - dt.timedelta(days=9), 7.0, key=None, id=6),
        stored("GONE", DAY, 8.0, id=7),
        stored("GONE", DAY, 8.0, id=8),
    ]
    samples, paths = readings(spark, devices=("INVA",)), store(spark, scratch, rows)
    args = (spark, samples, *paths, scratch, NOW, "INV", "qx")
    restate_totals(*args)
    got = {(r["Topic"], r["Date"], r["id"]): r for r in read_totals_table(spark, paths[0]).collect()}
    fresh = {r["Date"]: r for r in daily_energy(samples, "INV").collect()}
    assert set(got) == {
        ("INVA", DAY, 4), ("INVA", DAY + dt.timedelta(days=1), None), ("INVA", DAY - dt.timedelta(days=9), 6), ("GONE", DAY, 7), ("GONE", DAY, 8)
    }
    new = got[("INVA", DAY, 4)]
    assert new["note"] == "second" and new["insert_datetime"] == early.replace(tzinfo=None)
    assert all(new[c] == fresh[DAY][c] for c in KWH_COLUMNS)
    before = table(spark, paths[0])
    restate_totals(*args)
    assert table(spark, paths[0]) == before
    log = read_run_log(spark, paths[1]).collect()
    assert {r["endtime"] for r in log} == {samples.agg(F.max("createdAt")).first()[0]} and len(log) == 2


def test_late_days_alone_are_repaired(spark, scratch):
    reached = local(DAY + dt.timedelta(days=2), "12:00")
    log = [(None, reached, "(1, 12)", "OnGrid_report_metrics_log", "success", None, 0.0, reached)]
    days = [DAY + dt.timedelta(days=i) for i in range(3)]
    rows = [stored(t, d, 1.0, id=i) for i, (t, d) in enumerate((t, d) for t in ("INVA", "INVB") for d in days)]
    samples, paths = readings(spark, days=3), store(spark, scratch, rows, log)
    args = (spark, samples, *paths, scratch, days[2], NOW, "INV", "qx")
    before = table(spark, paths[0])
    assert repair_late_days(*args).count() == 0 and table(spark, paths[0]) == before
    late = (F.col("Topic") == "INVB") & (F.col("createdAt").between(local(days[1], "10:00"), local(days[1], "11:00")))
    samples = samples.withColumn("ingestedAt", F.when(late, F.lit(reached + dt.timedelta(hours=1))).otherwise(F.col("createdAt")))
    repair_late_days(spark, samples, *args[2:])
    got = {(r["Topic"], r["Date"]): r for r in read_totals_table(spark, paths[0]).collect()}
    full = {(r["Topic"], r["Date"]): r for r in daily_energy(samples.where(F.col("createdAt") <= F.lit(reached)), "INV").collect()}
    for key, row in got.items():
        assert row["PV_kWh"] == (full[key]["PV_kWh"] if key == ("INVB", days[1]) else 1.0)
    assert read_run_log(spark, paths[1]).count() == 1


def test_only_touched_days_reach_the_computation(spark, scratch):
    samples = readings(spark, days=6)
    samples.write.parquet(f"{scratch}/samples")
    samples = spark.read.schema(samples.schema).parquet(f"{scratch}/samples")
    days = spark.createDataFrame([("INVA", DAY + dt.timedelta(days=2)), ("INVB", DAY + dt.timedelta(days=5))], "Topic string, Date date")
    some = energy_of_days(samples, days)
    full = daily_energy(samples, None).join(days, ["Topic", "Date"], "left_semi")
    assert normalized_rows(spark_pandas(some), some.columns) == normalized_rows(spark_pandas(full), some.columns)
    plan = some._jdf.queryExecution().executedPlan().toString()
    readers = [line for line in plan.splitlines() if "FileScan" in line and "ENERGY_TODAY_AC" in line]
    assert readers and all("Or(And(GreaterThanOrEqual(createdAt" in line for line in readers)


def test_json_keeps_every_value(spark, scratch):
    # odd values, made up for the test
    note = " \t two\nlines\r\n  über \U0001f600 \"quoted\" \\ "
    odd = [
        (2**63 - 1, " INV ", DAY, 0.1 + 0.2, 1e-300, -0.0, 1.7976931348623157e308, None, 5e-324, "", dt.datetime(2025, 10, 6, 1, 2, 3, 123457, UTC), "", "INV_2025-10-06_solar_qx", note),
        (-(2**63), "null", DAY, None, None, None, None, None, None, "NaN", NOW, "x", None, None),
    ]
    want = spark.createDataFrame(odd, TOTALS_SCHEMA)
    create_totals_table(want, f"{scratch}/json", "json")
    got = read_totals_table(spark, f"{scratch}/json", "json")
    assert got.schema == want.schema
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_runs_on_json_equal_runs_on_parquet(spark, scratch):
    samples, rows = readings(spark), [stored("INVA", DAY, 5.0, note="kept"), stored("INVB", DAY, 5.0, key=None, id=2)]
    left = []
    for fmt in ("parquet", "json"):
        paths = store(spark, f"{scratch}/{fmt}", rows, fmt=fmt)
        for end in ("11:00", "23:59"):
            run(spark, samples, paths, scratch, fmt=fmt, window=(local(DAY, "00:00" if end == "11:00" else "11:00"), local(DAY, end)))
        left.append((table(spark, paths[0], fmt), read_run_log(spark, paths[1], fmt).count()))
    assert left[0] == left[1] and left[0][1] == 2
