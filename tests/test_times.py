"""Time text with and without offsets, and dates, under two session zones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridtally.functions.times import localize_for_write, to_local_time

UTC = dt.timezone.utc


@pytest.fixture(params=["UTC", "America/Los_Angeles"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_offsets_count_on_read(spark, zone):
    rows = [("2026-03-06 10:00:00+02:00",), ("2026-03-06T10:00:00Z",), ("2026-03-06 10:00:00",), ("2026-03-06",), ("soon",), (None,)]
    out = to_local_time(spark.createDataFrame(rows, "createdAt string"), ["createdAt"])
    got = [r[0] for r in out.select(F.col("createdAt_local").cast("string")).collect()]
    assert got == ["2026-03-06 13:30:00", "2026-03-06 15:30:00", "2026-03-06 15:30:00", "2026-03-06 05:30:00", None, None]


def test_dates_are_local_midnight_on_write(spark, zone):
    df = spark.createDataFrame([("2026-03-06", dt.date(2026, 3, 6), "2026-03-06 10:00:00+02:00")], "a string, b date, c string")
    row = localize_for_write(df, ["a", "b", "c"]).select(*[F.unix_micros(c) for c in "abc"]).first()
    midnight = int(dt.datetime(2026, 3, 5, 18, 30, tzinfo=UTC).timestamp() * 1e6)
    assert list(row) == [midnight, midnight, int(dt.datetime(2026, 3, 6, 8, tzinfo=UTC).timestamp() * 1e6)]


def test_zone_names_count(spark, zone):
    texts = ["2026-03-06 10:00:00 UTC", "2026-03-06 10:00:00 Europe/Berlin", "2026-03-06T10:00:00.5 GMT+2"]
    df = spark.createDataFrame([(t,) for t in texts], "createdAt string")
    got = [r[0] for r in localize_for_write(df, ["createdAt"]).select(F.unix_micros("createdAt")).collect()]
    want = [dt.datetime(2026, 3, 6, 10, tzinfo=UTC), dt.datetime(2026, 3, 6, 9, tzinfo=UTC), dt.datetime(2026, 3, 6, 8, 0, 0, 500_000, tzinfo=UTC)]
    assert got == [int(t.timestamp() * 1e6) for t in want]
    read = to_local_time(df, ["createdAt"]).select(F.col("createdAt_local").cast("string")).first()[0]
    assert read == "2026-03-06 15:30:00"
    with pytest.raises(Exception, match="unparseable"):
        localize_for_write(spark.createDataFrame([("2026-03-06 10:00:00 Nowhere",)], "createdAt string"), ["createdAt"]).collect()
