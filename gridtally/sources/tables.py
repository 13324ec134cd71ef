"""Reads and writes of folder tables.

Tables are kept as Parquet unless the caller names another format; JSON is
tested to keep every value.  Keyed tables are partitioned by a column that the
key determines, so that an upsert reads and rewrites only the partitions its
keys touch.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.functions.times import localize_for_write
from gridtally.settings import BUSINESS_TZ

SAMPLES = "inverter_samples"
TOTALS = "energy_totals"
RUN_LOG = "run_log"

# What a text format needs to keep microseconds, whatever the session time zone.
FORMAT_OPTIONS = {
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd", "timeZone": "UTC"},
}


def table_path(folder: str, name: str) -> str:
    """Path of a single-file table ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, declared: StructType, where: str) -> None:
    """Raises when a declared column is missing or has another type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{where}: " + "; ".join(problems))


def scan_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    where: Column | None = None,
    fields: Sequence[str] | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    validate: bool = True,
) -> DataFrame:
    """Reads a table with a declared schema, an optional filter and projection.

    With ``validate`` the stored schema is compared with the declared one
    first (footer metadata only), and a missing or retyped column fails the
    read instead of turning into nulls.  Filters and projections are plain
    DataFrame operations, so Catalyst pushes them into the scan.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if validate:
        check_schema(reader.load(path).schema, schema, path)
    df = reader.schema(schema).load(path)
    if where is not None:
        df = df.where(where)
    if fields is not None:
        df = df.select(*fields)
    return df


def read_folder(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """A folder table with its declared schema; no rows when it doesn't exist yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).options(**FORMAT_OPTIONS.get(fmt, {})).schema(schema).load(path)


def save_folder(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists", partition_by: str | None = None) -> None:
    """Writes a folder table.

    With ``partition_by``, rows are first gathered by that column, so each
    partition gets few files; Spark splits partitions that are too large for
    one task.  In mode ``overwrite`` only the partitions of the given rows are
    replaced.
    """
    if partition_by:
        df = df.hint("rebalance", partition_by)
    writer = df.write.format(fmt).mode(mode).options(**FORMAT_OPTIONS.get(fmt, {}))
    if partition_by:
        writer = writer.partitionBy(partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop file system)."""
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a folder table was committed (holds Spark's ``_SUCCESS``)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def remove_own(spark: SparkSession, path: str) -> None:
    """Deletes a file or folder that the calling run made itself."""
    fs, p = _jvm_fs(spark, path)
    fs.delete(p, True)


def touch(spark: SparkSession, path: str) -> None:
    """Writes an empty marker file."""
    fs, p = _jvm_fs(spark, path)
    fs.create(p, True).close()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none when it is missing."""
    fs, p = _jvm_fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def modified_times(spark: SparkSession, path: str) -> dict[str, int]:
    """When each file in a folder was last written, in epoch milliseconds of the storage's clock."""
    fs, p = _jvm_fs(spark, path)
    return {s.getPath().getName(): s.getModificationTime() for s in fs.listStatus(p)} if fs.exists(p) else {}


def work_root(spark: SparkSession) -> str:
    """Shared scratch folder of the session: ``spark.checkpoint.dir``.

    The checkpoint folder a cluster names is visible to every executor.  In
    local mode, a session without one gets a folder under the system temporary
    directory; on a cluster, that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")

        root = tempfile.mkdtemp(prefix="gridtally-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the session's work root."""
    return f"{work_root(spark)}/gridtally/{label}-{uuid.uuid4().hex[:12]}"


def append_rows(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> bool:
    """Appends all rows of ``df`` to a folder table; does nothing when empty.

    Returns whether anything was written.  Appending the same rows twice
    stores them twice.
    """
    if df.isEmpty():
        return False
    writer = df.write.mode("append").format(fmt).options(**FORMAT_OPTIONS.get(fmt, {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return True


def append_run_log(log: DataFrame, path: str, tz: str | None = None, fmt: str = "parquet") -> bool:
    """Appends run log rows after reading naive times as local wall clock."""
    return append_rows(localize_for_write(log, tz=tz or BUSINESS_TZ), path, fmt)


def in_partitions(column: str, values: Sequence) -> Column:
    """Whether a partition column has one of the values, null included."""
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


def replace_partitions(rows: DataFrame, path: str, column: str, values: Sequence, fmt: str = "parquet") -> None:
    """Makes ``rows`` the whole content of the partitions ``values`` of a table.

    ``rows`` must be stored apart from the table and lie in these partitions.
    A partition for which there are none is emptied.  Doing it again gives the
    same table.
    """
    left = {r[0] for r in rows.select(column).distinct().collect()}
    if left:
        save_folder(rows, path, fmt, "overwrite", column)
    for value in set(values) - left:
        part = f"{path.rstrip('/')}/{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        if exists(rows.sparkSession, part):
            save_folder(rows.drop(column).limit(0), part, fmt, "overwrite")


def upsert_by_key(
    new: DataFrame,
    path: str,
    schema: StructType,
    stage: str,
    key: str = "key",
    partition_col: str = "Date",
    fmt: str = "parquet",
) -> DataFrame:
    """Replaces stored rows by key or inserts them; other rows stay.

    The target is a folder table partitioned by ``partition_col``, whose
    value must be determined by the key (all rows of a key share a
    partition).  Only the partitions of the new rows are read and
    rewritten:

    1. Their new content (stored rows without the new keys, plus the new
       rows) is written to ``stage`` and committed there.
    2. The staged rows replace those partitions with a dynamic partition
       overwrite.

    A retry after a failure in step 2 re-applies the committed stage, so the
    result is the same.  Returns the keys written, read back from the stage.
    ``schema`` describes the stored rows, partition column included.
    """
    spark = new.sparkSession
    content, keys_path = f"{stage}/content", f"{stage}/keys"
    cols = [f.name for f in schema.fields]
    if not is_complete(spark, content):
        new_keys = new.select(key).where(F.col(key).isNotNull())
        new_keys.write.mode("overwrite").parquet(keys_path)
        parts = [r[0] for r in new.select(partition_col).distinct().collect()]
        stored = read_folder(spark, path, schema, fmt).where(in_partitions(partition_col, parts))
        kept = stored.join(new_keys, key, "left_anti").select(*cols)
        kept.unionByName(new.select(*cols)).write.mode("overwrite").parquet(content)
    save_folder(spark.read.schema(schema).parquet(content), path, fmt, "overwrite", partition_col)
    return spark.read.parquet(keys_path)
