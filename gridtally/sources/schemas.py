"""Declared schemas of the three tables the job reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

READINGS = ("PAC", "CT_POWER", "PV1_POWER", "ENERGY_EXP_OUT", "ENERGY_EXP_IN", "ENERGY_TODAY_AC")

# The eight telemetry fields plus the tie-breaker, in output order.
TELEMETRY_FIELDS = ("seq", "Topic", "createdAt") + READINGS

SAMPLES_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("Topic", StringType()),
        StructField("createdAt", TimestampType()),
        StructField("ingestedAt", TimestampType()),
    ]
    + [StructField(c, DoubleType()) for c in READINGS]
    + [StructField("status_text", StringType())]
)

TOTALS_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("Topic", StringType()),
        StructField("Date", DateType()),
        StructField("PV_kWh", DoubleType()),
        StructField("OP_kWh", DoubleType()),
        StructField("Grid_to_load_kWh", DoubleType()),
        StructField("PV_to_grid_kWh", DoubleType()),
        StructField("PV_to_load_kWh", DoubleType()),
        StructField("Total_Load_kWh", DoubleType()),
        StructField("solar_flag", StringType()),
        StructField("insert_datetime", TimestampType()),
        StructField("type", StringType()),
        StructField("key", StringType()),
        StructField("note", StringType()),
    ]
)

# Columns of a freshly computed, tagged and keyed daily total.
NEW_TOTALS_COLUMNS = (
    "Topic",
    "Date",
    "PV_kWh",
    "OP_kWh",
    "Grid_to_load_kWh",
    "PV_to_grid_kWh",
    "PV_to_load_kWh",
    "Total_Load_kWh",
    "solar_flag",
    "insert_datetime",
    "type",
    "key",
)

# Column order of a merged totals row as the incremental job returns it.
MERGED_TOTALS_COLUMNS = NEW_TOTALS_COLUMNS + ("id", "note")

RUN_LOG_SCHEMA = StructType(
    [
        StructField("starttime", TimestampType()),
        StructField("endtime", TimestampType()),
        StructField("shape", StringType()),
        StructField("type", StringType()),
        StructField("status", StringType()),
        StructField("error", StringType()),
        StructField("run_time", DoubleType()),
        StructField("insert_datetime", TimestampType()),
    ]
)
