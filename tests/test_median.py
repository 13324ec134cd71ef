"""The bracketed exact median equals Spark's exact median."""

import random

from pyspark.sql import functions as F

from gridtally.operators.aggregates import exact_median
from tests.helpers import most_shuffled


def test_exact_median_matches_spark(spark):
    rng = random.Random(7)
    rows = []
    # one group holding most rows, many ties, a group of nulls, tiny groups
    rows += [("hot", float(rng.choice([60, 300, 300, 301, 299.5, 900]) + rng.random() * 1e-3)) for _ in range(3000)]
    rows += [("ties", float(rng.choice([1, 2, 2, 3]))) for _ in range(501)]
    rows += [("one", 4.0), ("two", 1.0), ("two", 2.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    want = {r[0]: r[1] for r in df.groupBy("g").agg(F.median("v")).collect() if r[1] is not None}
    got = {r[0]: r[1] for r in exact_median(df, ["g"], "v").collect()}
    assert got == want
    assert exact_median(df, [], "v").first()[0] == df.agg(F.median("v")).first()[0]


def test_narrow_band_falls_back(spark):
    df = spark.createDataFrame([(float(i % 17),) for i in range(2000)], "v double")
    got = exact_median(df, [], "v", band=0.0, accuracy=10).first()[0]
    assert got == df.agg(F.median("v")).first()[0]


def test_large_groups_stay_spread(spark):
    rng = random.Random(11)
    rows = [(rng.choice("aaaaab"), float(rng.choice([rng.random(), 0.5]))) for _ in range(20_000)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(4)
    for groups in (["g"], []):
        found = exact_median(df, groups, "v", crowded=1000)
        want = df.groupBy(*groups).agg(F.median("v").alias("median"))
        assert sorted(found.collect()) == sorted(want.collect())
        # the values themselves stay in their tasks: only counts, sketches and the middle move
        assert most_shuffled(found) < 1000
