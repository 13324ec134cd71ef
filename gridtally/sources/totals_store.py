"""The stored daily totals table.

A folder table partitioned by ``key_date``, the date written inside each
row's key (``<Topic>_<yyyy-MM-dd>_<flag>_<tag>``); rows whose key is null or
has no date sit in the null partition.  Because the partition is a function
of the key, all rows of one key share a partition, so a keyed lookup or
upsert reads and rewrites only the partitions of the keys it touches, and
stays exact even for rows whose ``Date`` column disagrees with their key.

Every write of a run goes through a journal beside the table: the partitions
it is about to touch are noted as they are, and the entry goes once the run
is logged.  An entry that is still there belongs to a run that broke off; the
next writer puts its partitions back first.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from gridtally.settings import STATUS_SUCCESS
from gridtally.sources.schemas import RUN_LOG_SCHEMA, TOTALS_SCHEMA
from gridtally.sources.tables import (
    child_names,
    exists,
    in_partitions,
    is_complete,
    read_folder,
    remove_own,
    replace_partitions,
    save_folder,
    touch,
    upsert_by_key,
)

PARTITION = "key_date"
TABLE_SCHEMA = StructType(list(TOTALS_SCHEMA.fields) + [StructField(PARTITION, DateType())])
OPEN_SCHEMA = "starttime timestamp, endtime timestamp, insert_datetime timestamp, log_path string, log_format string"
_COLUMNS = [f.name for f in TOTALS_SCHEMA.fields]
# the date inside a key: the yyyy-MM-dd followed by two more parts at its end
_KEY_DATE = r"_([0-9]{4}-[0-9]{2}-[0-9]{2})_[^_]*_[^_]*$"


def key_date(key: str = "key") -> Column:
    """The date written in a key, or null when there is none."""
    text = F.regexp_extract(F.col(key), _KEY_DATE, 1)
    return F.when(text != "", F.to_date(text, "yyyy-MM-dd"))


def create_totals_table(totals: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes existing daily totals as a new totals table."""
    save_folder(totals.select(*_COLUMNS).withColumn(PARTITION, key_date()), path, fmt, partition_by=PARTITION)


def read_totals_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The totals table in its declared column order (empty when missing)."""
    return read_folder(spark, path, TABLE_SCHEMA, fmt).select(*_COLUMNS)


def touched_dates(rows: DataFrame) -> list:
    """The partitions that the keys of ``rows`` belong to: one small value per day."""
    return [r[0] for r in rows.select(key_date().alias(PARTITION)).distinct().collect()]


def stored_for_keys(spark: SparkSession, path: str, keys: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Stored rows whose key is among ``keys`` (a frame with ``key``).

    Only the partitions of those keys' dates are read (one small collect of
    distinct dates), then a left semi join picks the rows.
    """
    wanted = keys.select("key").where(F.col("key").isNotNull())
    table = read_folder(spark, path, TABLE_SCHEMA, fmt).where(in_partitions(PARTITION, touched_dates(wanted)))
    return table.join(wanted, "key", "left_semi").select(*_COLUMNS)


def upsert_rows(new: DataFrame, path: str, stage: str, fmt: str = "parquet") -> DataFrame:
    """The bare upsert of a run that has noted itself in the journal."""
    return upsert_by_key(new.select(*_COLUMNS).withColumn(PARTITION, key_date()), path, TABLE_SCHEMA, stage, "key", PARTITION, fmt)


def upsert_totals(new: DataFrame, path: str, stage: str, fmt: str = "parquet") -> DataFrame:
    """Replaces stored rows by key or inserts them; returns the keys written.

    What a run that broke off has left is put back first, so no later run
    undoes the rows written here.
    """
    settle_runs(new.sparkSession, path, fmt)
    return upsert_rows(new, path, stage, fmt)


def replaced_days(spark: SparkSession, path: str, new: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Stored rows of the device-days of ``new``, whatever their key, with their partition."""
    days = new.select("Topic", "Date")
    return read_folder(spark, path, TABLE_SCHEMA, fmt).join(days, ["Topic", "Date"], "left_semi").select(*_COLUMNS, PARTITION)


def replace_device_days(new: DataFrame, path: str, dates: Sequence, stage: str, fmt: str = "parquet") -> None:
    """Puts ``new`` in the place of all stored rows of the same Topic and Date.

    ``dates`` are the partitions that hold these rows or will hold the new
    ones; only they are read and rewritten.  All other rows stay.
    """
    spark, days = new.sparkSession, new.select("Topic", "Date")
    kept = read_folder(spark, path, TABLE_SCHEMA, fmt).where(in_partitions(PARTITION, dates)).join(days, ["Topic", "Date"], "left_anti")
    columns = [*_COLUMNS, PARTITION]
    kept.select(*columns).unionByName(new.select(*_COLUMNS).withColumn(PARTITION, key_date())).write.parquet(stage)
    replace_partitions(spark.read.schema(TABLE_SCHEMA).parquet(stage), path, PARTITION, dates, fmt)


def _journal(path: str) -> str:
    return f"{path.rstrip('/')}_runs"


def open_run(
    spark: SparkSession, path: str, dates: Sequence, log_row: dict, log_path: str, fmt: str = "parquet"
) -> str:
    """Notes in the table's journal that a run is about to rewrite partitions.

    The entry holds the partitions ``dates`` as they are and what identifies
    the run's row in its log.  Returns its name.
    """
    entry = f"{_journal(path)}/{uuid.uuid4().hex}"
    read_folder(spark, path, TABLE_SCHEMA, fmt).where(in_partitions(PARTITION, dates)).write.parquet(f"{entry}/rows")
    spark.createDataFrame([(d,) for d in dates], f"{PARTITION} date").coalesce(1).write.parquet(f"{entry}/dates")
    row = (log_row["starttime"], log_row["endtime"], log_row["insert_datetime"], log_path, fmt)
    spark.createDataFrame([row], OPEN_SCHEMA).coalesce(1).write.parquet(f"{entry}/open")
    return entry


def close_run(spark: SparkSession, entry: str) -> None:
    """Removes the journal entry that the calling run has opened."""
    touch(spark, f"{entry}/closed")
    for part in ("open", "rows", "dates"):
        remove_own(spark, f"{entry}/{part}")
    remove_own(spark, entry)


def undo_run(spark: SparkSession, path: str, entry: str, fmt: str = "parquet") -> None:
    """Gives the partitions of a journal entry the rows back that they had before it."""
    dates = [r[0] for r in spark.read.parquet(f"{entry}/dates").collect()]
    replace_partitions(spark.read.schema(TABLE_SCHEMA).parquet(f"{entry}/rows"), path, PARTITION, dates, fmt)


def settle_runs(spark: SparkSession, path: str, fmt: str = "parquet") -> int:
    """Undoes the writes of runs that stopped before they were logged as a success.

    Call it before any other write to the table; returns how many runs were
    undone.  Their entries are marked, so that this happens once.
    """
    undone = 0
    for name in child_names(spark, _journal(path)):
        entry = f"{_journal(path)}/{name}"
        if exists(spark, f"{entry}/closed") or not is_complete(spark, f"{entry}/open"):
            continue
        run = spark.read.schema(OPEN_SCHEMA).parquet(f"{entry}/open").first()
        log = read_folder(spark, run["log_path"], RUN_LOG_SCHEMA, run["log_format"]).where(F.col("status") == STATUS_SUCCESS)
        same = [F.col(c).eqNullSafe(F.lit(run[c])) for c in ("starttime", "endtime", "insert_datetime")]
        if log.where(same[0] & same[1] & same[2]).isEmpty():
            undo_run(spark, path, entry, fmt)
            undone += 1
        touch(spark, f"{entry}/closed")
    return undone
