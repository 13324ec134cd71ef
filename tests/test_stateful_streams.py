"""Streams that remember devices: any cut and any replay gives the same rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridtally.streaming.energy import read_counter_energy, start_counter_energy
from gridtally.streaming.status import device_status, read_device_status, start_device_status
from tests.helpers import local, normalized_rows, samples_frame, spark_pandas

DAY = dt.date(2025, 10, 6)


def arrivals(spark):
    """Two days of two devices; some samples come twice, late or at night."""
    rows = []
    for i in range(80):
        for d, name in enumerate(("INVA", "INVB")):
            day, k = divmod(i, 40)
            rows.append((name, local(DAY + dt.timedelta(days=day), "06:00") + dt.timedelta(minutes=20 * k + d), None if k % 9 == 4 else 100.0, 0.5 * k - (2 if k % 12 == 7 else 0), k / 4, k / 8))
            if i % 10 == 3:
                rows.append(rows[-5] if len(rows) > 5 else rows[-1])
    samples = samples_frame(spark, rows).withColumn("ingestedAt", F.timestamp_micros(F.lit(1_760_000_000_000_000) + F.col("seq") * 60_000_000))
    return samples


def deliver(samples, source, low, high):
    samples.where(F.col("seq").between(low + 1, high)).coalesce(1).write.mode("append").parquet(source)


def forget_last_commit(checkpoint):
    """Makes the query run its last micro-batch again, as after a failure."""
    commits = f"{checkpoint}/query/commits"
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


@pytest.mark.parametrize("kind", ["energy", "status"])
def test_cuts_and_replays_make_no_difference(spark, scratch, kind):
    samples, results = arrivals(spark), []
    total = samples.count()
    for name, cuts in (("one", [total]), ("three", [37, 38, total]), ("many", [5, 60, 61, 120, total])):
        source, out, checkpoint = f"{scratch}/{name}/source", f"{scratch}/{name}/out", f"{scratch}/{name}/cp"
        low = 0
        for high in cuts:
            deliver(samples, source, low, high)
            for replay in (False, name == "many"):
                if replay:
                    forget_last_commit(checkpoint)
                if kind == "energy":
                    start_counter_energy(spark, source, out, checkpoint, "INV").awaitTermination()
                else:
                    start_device_status(spark, source, out, checkpoint).awaitTermination()
                if name != "many":
                    break
            low = high
        got = read_counter_energy(spark, out) if kind == "energy" else read_device_status(spark, out)
        results.append(normalized_rows(spark_pandas(got), got.columns))
    assert results[0] == results[1] == results[2]
    if kind == "status":
        want = device_status(samples)
        assert results[0] == normalized_rows(spark_pandas(want), got.columns)
    else:
        days = {(r[0], r[1].date()): r[2] for r in (tuple(x[got.columns.index(c)] for c in ("Topic", "Date", "samples")) for x in results[0])}
        assert len(days) == 4 and sum(days.values()) < total


def test_energy_of_a_stream_by_hand(spark, scratch):
    at = lambda hhmm: local(DAY, hhmm)
    # 1.0 -> 1.5 counts; the late row is skipped; the dip and the step after it count 0; then 0.5
    ops = [("10:00", 1.0), ("10:20", 1.5), ("10:10", 9.0), ("10:40", 0.5), ("11:00", 1.0), ("11:20", 1.5), ("20:00", 7.0)]
    samples = samples_frame(spark, [("INVA", at(t), 0.0, op, 0.0, 0.0) for t, op in ops])
    samples = samples.withColumn("ingestedAt", F.timestamp_micros(F.col("seq") * 1_000_000))
    for low in range(len(ops)):
        deliver(samples, f"{scratch}/source", low, low + 1)
    start_counter_energy(spark, f"{scratch}/source", f"{scratch}/out", f"{scratch}/cp", "INV", max_files_per_trigger=3).awaitTermination()
    row = read_counter_energy(spark, f"{scratch}/out").first()
    assert row["samples"] == 5 and row["OP_kWh"] == 1.0
