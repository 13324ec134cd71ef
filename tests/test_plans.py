"""Shape of the physical plans: pushdown, pruning, no Python, no global window."""

import os

from gridtally import fleet
from gridtally.plans.daily import daily_energy


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _sample_scans(plan):
    """Scans of the samples; those of saved device-days read no sample times."""
    return [line for line in plan.splitlines() if "FileScan" in line and "createdAt" in line]


def test_daily_energy_plan(spark, data_dir):
    df = daily_energy(fleet.samples(spark, os.path.join(data_dir, "sf0.01")), "QXOG")
    plan = _plan(df)
    assert "StringStartsWith(Topic,QXOG)" in plan
    assert "status_text" not in plan.split("ReadSchema")[1].split("\n")[0]
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert len(_sample_scans(plan)) == 1
    # every window is partitioned by a key
    for line in plan.splitlines():
        if "Window [" in line or line.strip().startswith("Window"):
            assert "[Topic" in line or "Topic#" in line, line


def test_totals_lookup_prunes_partitions(spark, data_dir, scratch):
    from pyspark.sql import functions as F

    from gridtally.sources.totals_store import create_totals_table, stored_for_keys

    path = f"{scratch}/totals"
    create_totals_table(fleet.totals(spark, os.path.join(data_dir, "sf0.01")), path)
    keys = spark.createDataFrame([("QXOG0000000001_2026-03-04_solar_qx",)], "key string")
    df = stored_for_keys(spark, path, keys)
    plan = _plan(df)
    pruning = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "key_date" in pruning and "2026-03-04" in pruning
    assert df.where(F.col("key") != "QXOG0000000001_2026-03-04_solar_qx").count() == 0


def test_family_batches_push_their_prefixes(spark, data_dir):
    from gridtally.plans.daily import family_daily_energy

    plan = _plan(family_daily_energy(fleet.samples(spark, os.path.join(data_dir, "sf0.01")), ("QXOG", "QXHY")))
    scans = _sample_scans(plan)
    assert len(scans) == 1
    for line in scans:
        assert "StringStartsWith(Topic,QXOG)" in line and "StringStartsWith(Topic,QXHY)" in line


def test_last_gaps_read_the_last_devices_only(spark):
    from pyspark.sql import functions as F

    from gridtally.operators.series import _newest_part, day_extents, last_gaps

    at = F.timestamp_seconds(F.lit(1_760_000_000) + F.col("id") * 600 + F.col("id") % 7)
    topic = F.when(F.col("id") % 10 > 0, F.concat(F.lit("D"), (F.col("id") % 5).cast("string")))
    rows = spark.range(3000).select(F.col("id").alias("seq"), topic.alias("Topic"), at.alias("createdAt")).withColumn("Date", F.to_date("createdAt"))
    days = day_extents(rows)
    for n in (1, 20, 150, 2900, 5000):
        assert last_gaps(rows, n, days=days) == last_gaps(rows, n)
    part = _newest_part(rows, days, 100)
    assert 100 <= part.count() < 150 and part.select("Topic").distinct().count() == 1
