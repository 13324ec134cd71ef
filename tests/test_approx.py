"""Approximate reports against exact brute-force answers."""

import os

import numpy as np

from gridtally.plans import energy_reports as er
from gridtally.plans import store_reports as sr
from gridtally.plans.daily_sql import daily_sql
from tests.helpers import duck


def _rank_ok(values, v, q):
    s = np.sort(np.asarray(values, dtype=float))
    n = len(s)
    lo, hi = np.searchsorted(s, v, "left"), np.searchsorted(s, v, "right")
    target = q * n
    return v in set(s.tolist()) and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_approx_interval(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    row = er.approx_logging_interval_report(spark, folder).first()
    gaps = duck(folder, daily_sql("SELECT gap_s FROM ctx"))["gap_s"].tolist()
    assert _rank_ok(gaps, row["all_gaps_median_s"], 0.5)
    exact = duck(folder, daily_sql("SELECT interval_s FROM iv"))["interval_s"][0]
    assert row["last100_median_s"] == exact


def test_approx_gap_quantiles(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    gaps = duck(folder, daily_sql("SELECT Topic, gap_s FROM ctx WHERE prev_at IS NOT NULL"))
    by_topic = gaps.groupby("Topic")["gap_s"].apply(list).to_dict()
    rows = er.approx_gap_quantiles_report(spark, folder).collect()
    assert {r["Topic"] for r in rows} == set(by_topic)
    for r in rows:
        values = by_topic[r["Topic"]]
        assert r["n"] == len(values)
        for q, name in ((0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")):
            assert _rank_ok(values, r[name], q), (r["Topic"], name)


def test_approx_devices_per_day(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = duck(
        folder,
        "SELECT CAST(timezone('Asia/Kolkata', createdAt) AS DATE) AS Date, count(DISTINCT Topic) AS d, count(*) AS n"
        " FROM inverter_samples WHERE Topic IS NOT NULL GROUP BY 1",
    )
    want = {r.Date.date() if hasattr(r.Date, "date") else r.Date: (r.d, r.n) for r in exact.itertuples()}
    got = {r["Date"]: (r["devices"], r["rows"]) for r in sr.approx_devices_per_day_report(spark, folder).collect()}
    assert set(got) == set(want)
    for day, (d, n) in want.items():
        assert got[day][1] == n
        assert abs(got[day][0] - d) <= 0.05 * d
