"""Writes the rows that a micro-batch changed into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gridtally.sources.tables import remove_own, upsert_by_key


def upsert_batch(batch: DataFrame, path: str, schema: StructType, stage: str, key: str, partition_col: str) -> None:
    """Upserts a micro-batch whose rows hold current values, so that writing it again changes nothing.

    The micro-batch is always computed in full first, also when it is run
    again after its rows were staged: its state counts as saved only then.
    The stage goes once the table is written.
    """
    batch.write.mode("overwrite").parquet(f"{stage}/batch")
    rows = batch.sparkSession.read.schema(batch.schema).parquet(f"{stage}/batch")
    upsert_by_key(rows, path, schema, stage, key, partition_col)
    remove_own(batch.sparkSession, stage)
