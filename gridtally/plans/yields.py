"""How a device's generation compares with its own norm and with the fleet's day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.operators.aggregates import exact_median
from gridtally.sources.tables import new_folder


def relative_yield(daily: DataFrame) -> DataFrame:
    """Finds devices that fall behind, whatever their size and the weather.

    ``own_ratio`` is a day's generation divided by the device's median day
    (``norm_kWh``; devices with a norm of 0 or less are left out), and
    ``fleet_ratio`` the median of that over all devices on the date.  Their
    quotient ``relative_yield`` is around 1 on a normal day, far below 1 where
    panels fail, and null if the fleet's ratio is 0 or less.

    Both medians are exact.  A date holds the whole fleet, so its median comes
    from counts and never gathers the date's rows in one task.
    """
    spark = daily.sparkSession
    path = new_folder(spark, "daily")  # both medians and the result read it
    daily.select("Topic", "Date", "PV_kWh").write.parquet(path)
    days = spark.read.parquet(path)
    norms = exact_median(days, ["Topic"], "PV_kWh", "norm_kWh", materialize=False).where("norm_kWh > 0")
    ratios = days.join(norms, "Topic").withColumn("own_ratio", F.col("PV_kWh") / F.col("norm_kWh"))
    fleet = exact_median(ratios, ["Date"], "own_ratio", "fleet_ratio")
    relative = F.when(F.col("fleet_ratio") > 0, F.col("own_ratio") / F.col("fleet_ratio"))
    return ratios.join(fleet, "Date").select(
        "Topic", "Date", "PV_kWh", "norm_kWh", "own_ratio", "fleet_ratio", relative.alias("relative_yield")
    )
