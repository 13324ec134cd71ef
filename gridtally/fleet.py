"""Configuration of the fleet whose store the reports read.

Device ids carry a family prefix: ``QXOG`` on-grid inverters, ``QXHY``
hybrids, ``QXMT`` meters.  Stored keys end in the vendor tag ``qx``.  The
store folder holds the tables ``inverter_samples``, ``energy_totals`` and
``run_log`` as ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from gridtally.sources.schemas import RUN_LOG_SCHEMA, SAMPLES_SCHEMA, TOTALS_SCHEMA
from gridtally.sources.tables import RUN_LOG, SAMPLES, TOTALS, scan_table, table_path

ONGRID_PREFIX = "QXOG"
HYBRID_PREFIX = "QXHY"
METER_PREFIX = "QXMT"
KEY_SUFFIX = "qx"

# Run date and write time of the reports that stand for one scheduled run.
REPORT_RUN_DATE = _dt.date(2026, 3, 10)
REPORT_NOW = _dt.datetime(2026, 3, 11, 0, 0, 0, tzinfo=_dt.timezone.utc)


def samples(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, table_path(folder, SAMPLES), SAMPLES_SCHEMA)


def totals(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, table_path(folder, TOTALS), TOTALS_SCHEMA)


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, table_path(folder, RUN_LOG), RUN_LOG_SCHEMA)
