"""Streaming counts: same result as the batch count, and after a restart."""

import datetime as dt

from pyspark.sql import functions as F

from gridtally.streaming.counts import read_device_day_counts, start_device_day_counts
from tests.helpers import local, samples_frame, spark_pandas

DAY = dt.date(2025, 10, 6)


def _rows(start, n):
    return [
        (f"INV{i % 3}", local(DAY, "06:00") + dt.timedelta(minutes=7 * (start + i)), 1.0, 1.0, 1.0, 1.0)
        for i in range(n)
    ]


def test_counts_survive_restart(spark, scratch):
    source, out, cp = f"{scratch}/source", f"{scratch}/counts", f"{scratch}/cp"
    first = samples_frame(spark, _rows(0, 40) + [("other", local(DAY, "07:00"), 1.0, 1.0, 1.0, 1.0)])
    second = samples_frame(spark, _rows(40, 60) + _rows(0, 5))
    first.coalesce(1).write.parquet(source)
    start_device_day_counts(spark, source, out, cp, "INV").awaitTermination()
    second.coalesce(1).write.mode("append").parquet(source)
    start_device_day_counts(spark, source, out, cp, "INV").awaitTermination()
    got = {(r["Topic"], r["Date"]): (r["samples"], r["first_at"], r["last_at"]) for r in read_device_day_counts(spark, out).collect()}
    both = first.unionByName(second).where(F.col("Topic").startswith("INV"))
    want = {
        (r["Topic"], DAY): (r["n"], r["a"], r["b"])
        for r in both.groupBy("Topic").agg(F.count("*").alias("n"), F.min("createdAt").alias("a"), F.max("createdAt").alias("b")).collect()
    }
    assert got == want


def test_stream_totals_equal_runs_per_micro_batch(spark, scratch):
    from gridtally.plans.incremental import create_totals_table, incremental_run, read_run_log, read_totals_table
    from gridtally.sources.schemas import MERGED_TOTALS_COLUMNS, RUN_LOG_SCHEMA, TOTALS_SCHEMA
    from gridtally.streaming.totals import start_stream_totals
    from tests.helpers import normalized_rows

    ist = dt.timezone(dt.timedelta(hours=5, minutes=30))
    first_rows = _rows(0, 30)
    # the second delivery holds new rows and one row older than the
    # checkpoint the first delivery leaves (it is skipped as late)
    second_rows = _rows(30, 30) + [("INV0", local(DAY, "06:01"), 1.0, 1.0, 1.0, 1.0)]
    first = samples_frame(spark, first_rows).withColumn("ingestedAt", F.col("createdAt") + F.expr("INTERVAL 1 MINUTE"))
    second = samples_frame(spark, second_rows).withColumn("seq", F.col("seq") + 1000).withColumn(
        "ingestedAt", F.lit(local(DAY, "13:00"))
    )

    def store(name):
        totals, log = f"{scratch}/{name}/totals", f"{scratch}/{name}/log"
        create_totals_table(spark.createDataFrame([], TOTALS_SCHEMA), totals)
        spark.createDataFrame([], RUN_LOG_SCHEMA).write.parquet(log)
        return totals, log

    s_totals, s_log = store("stream")
    source = f"{scratch}/source"
    first.coalesce(1).write.parquet(source)
    second.coalesce(1).write.mode("append").parquet(source)
    start_stream_totals(
        spark, source, s_totals, s_log, f"{scratch}/late", f"{scratch}/stream/work", f"{scratch}/cp", "INV", "qx"
    ).awaitTermination()

    b_totals, b_log = store("runs")
    for delivery in (first, second):
        now = delivery.agg(F.max("ingestedAt")).first()[0]
        incremental_run(
            spark, delivery, b_totals, b_log, f"{scratch}/runs/work", now.astimezone(ist).date(), now, "INV", "qx"
        )

    cols = list(MERGED_TOTALS_COLUMNS)
    assert normalized_rows(spark_pandas(read_totals_table(spark, s_totals)), cols) == normalized_rows(
        spark_pandas(read_totals_table(spark, b_totals)), cols
    )
    log_cols = ["starttime", "endtime", "shape", "status"]
    assert normalized_rows(spark_pandas(read_run_log(spark, s_log)), log_cols) == normalized_rows(
        spark_pandas(read_run_log(spark, b_log)), log_cols
    )
    late = spark.read.parquet(f"{scratch}/late").collect()
    assert [(r["Topic"], r["createdAt"]) for r in late] == [("INV0", local(DAY, "06:01").astimezone(dt.timezone.utc).replace(tzinfo=None))]


def test_stream_totals_keep_rows_of_a_later_day_for_the_next_batch(spark, scratch):
    from gridtally.plans.incremental import create_totals_table, read_totals_table
    from gridtally.sources.schemas import RUN_LOG_SCHEMA, TOTALS_SCHEMA
    from gridtally.streaming.totals import start_stream_totals

    totals, log, source = f"{scratch}/totals", f"{scratch}/log", f"{scratch}/source"
    create_totals_table(spark.createDataFrame([], TOTALS_SCHEMA), totals)
    spark.createDataFrame([], RUN_LOG_SCHEMA).write.parquet(log)
    after = DAY + dt.timedelta(days=1)
    # a device whose clock runs ahead stamps two rows with the next day
    early = [("INV9", local(after, f"10:0{5 * i}"), 1200.0, 1.0 + i, 0.0, 0.0) for i in range(2)]
    first = samples_frame(spark, _rows(0, 10) + early).withColumn("ingestedAt", F.lit(local(DAY, "12:00")))
    last = samples_frame(spark, [("INV8", local(after, f"11:0{5 * i}"), 1200.0, 1.0, 0.0, 0.0) for i in range(2)])
    last = last.withColumn("ingestedAt", F.lit(local(after, "12:00")))
    for part in (first, last):
        part.coalesce(1).write.mode("append").parquet(source)
        start_stream_totals(spark, source, totals, log, f"{scratch}/late", f"{scratch}/work", f"{scratch}/cp", "INV", "qx").awaitTermination()
    days = {r["Topic"]: r["Date"] for r in read_totals_table(spark, totals).collect()}
    assert days["INV9"] == after and days["INV8"] == after and days["INV0"] == DAY
