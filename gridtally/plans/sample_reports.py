"""Reports and tables made from the raw samples of a store folder, one function each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally import fleet
from gridtally.plans.curate import curated_samples, hourly_means, read_curated, repaired_clocks, write_curated, write_hourly
from gridtally.plans.daily import daily_energy
from gridtally.plans.metered import metered_energy
from gridtally.plans.yields import relative_yield
from gridtally.sources.tables import new_folder


def curate_samples_report(spark: SparkSession, folder: str) -> DataFrame:
    """The clean and the quarantined messages, read back from their tables."""
    path = new_folder(spark, "curated")
    write_curated(fleet.samples(spark, folder), path)
    return read_curated(spark, path)


def hourly_rollup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means per device, read back from their table."""
    path = new_folder(spark, "hourly")
    write_hourly(hourly_means(fleet.samples(spark, folder)), path)
    return spark.read.parquet(path).drop("day")


def relative_yield_report(spark: SparkSession, folder: str) -> DataFrame:
    """Generation of every on-grid device-day against the device's norm and the fleet's day."""
    return relative_yield(daily_energy(fleet.samples(spark, folder), fleet.ONGRID_PREFIX))


def repair_clocks_report(spark: SparkSession, folder: str) -> DataFrame:
    """All messages with fast device clocks set right, read back from their table."""
    path = new_folder(spark, "repaired")
    repaired_clocks(fleet.samples(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def metered_energy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Metered import and export of every device and day, clocks set right, read back from their table."""
    clean = curated_samples(repaired_clocks(fleet.samples(spark, folder))).where("reason is null")
    path = new_folder(spark, "metered")
    metered_energy(clean).write.parquet(path)
    return spark.read.parquet(path)
