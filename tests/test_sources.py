"""Declared-schema reads, empty appends and partition-local upserts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridtally.plans.incremental import create_totals_table, read_totals_table
from gridtally.sources.schemas import SAMPLES_SCHEMA, TOTALS_SCHEMA
from gridtally.sources.tables import append_rows, scan_table
from gridtally.sources.totals_store import upsert_totals

UTC = dt.timezone.utc


def test_scan_rejects_missing_or_retyped_columns(spark, scratch):
    good = spark.createDataFrame([], SAMPLES_SCHEMA)
    good.write.parquet(f"{scratch}/good")
    assert scan_table(spark, f"{scratch}/good", SAMPLES_SCHEMA).columns == SAMPLES_SCHEMA.fieldNames()
    good.drop("PAC").write.parquet(f"{scratch}/missing")
    with pytest.raises(ValueError, match="missing column PAC"):
        scan_table(spark, f"{scratch}/missing", SAMPLES_SCHEMA)
    good.withColumn("seq", F.col("seq").cast("string")).write.parquet(f"{scratch}/retyped")
    with pytest.raises(ValueError, match="column seq is string"):
        scan_table(spark, f"{scratch}/retyped", SAMPLES_SCHEMA)


def test_empty_append_writes_nothing(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    assert append_rows(df, f"{scratch}/t")
    assert not append_rows(df.limit(0), f"{scratch}/t")
    assert append_rows(df, f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 2


def _row(i, day, key, pv):
    return (i, "D1", day, pv, 0.0, 0.0, 0.0, 0.0, 0.0, "solar", dt.datetime(2026, 3, 1, tzinfo=UTC),
            "OnGrid_report_metrics", key, None)


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


K1, K2, K3 = (f"D1_2026-03-0{i}_solar_qx" for i in (1, 2, 3))
K4 = "D2_2026-03-02_solar_qx"


def test_upsert_rewrites_only_touched_partitions(spark, scratch):
    d1, d2, d3 = dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    # the second k2 row carries another Date than its key: it is still found
    stored = spark.createDataFrame(
        [_row(1, d1, K1, 1.0), _row(2, d2, K2, 2.0), _row(3, d3, K2, 2.5), _row(4, d2, None, 9.0), _row(5, d3, K3, 3.0)],
        TOTALS_SCHEMA,
    )
    path = f"{scratch}/totals"
    create_totals_table(stored, path)
    before = _files(path)
    new = spark.createDataFrame([_row(None, d2, K2, 7.0), _row(None, d2, K4, 4.0)], TOTALS_SCHEMA)
    keys = upsert_totals(new, path, f"{scratch}/stage")
    assert sorted(r["key"] for r in keys.collect()) == sorted([K2, K4])
    order = lambda x: (x[0] is None, x[0] or "", x[1])
    got = sorted(((r["key"], r["PV_kWh"]) for r in read_totals_table(spark, path).collect()), key=order)
    assert got == sorted([(K1, 1.0), (K2, 7.0), (K4, 4.0), (None, 9.0), (K3, 3.0)], key=order)
    after = _files(path)
    untouched = [p for p in before if "key_date=2026-03-02" not in p]
    assert untouched and all(after.get(p) == before[p] for p in untouched)
    # a retry re-applies the same staged content
    upsert_totals(new, path, f"{scratch}/stage")
    got = sorted(((r["key"], r["PV_kWh"]) for r in read_totals_table(spark, path).collect()), key=order)
    assert got == sorted([(K1, 1.0), (K2, 7.0), (K4, 4.0), (None, 9.0), (K3, 3.0)], key=order)
