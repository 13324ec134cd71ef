"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.sources.tables import new_folder


def saved(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Writes ``df`` to the session's shared work folder and reads it back.

    Later steps then start from committed files, so a lost executor costs
    only its own tasks, and nothing upstream runs twice.  Token ids take about
    half the disk with ``compression="zstd"``.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """A 64-bit key of a text's content; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def with_fields(schema: StructType, more: str) -> StructType:
    """A schema followed by the columns of a DDL string."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in parts of at most ``rows``, so that what is made of them stays small."""
    for batch in batches:
        for k in range(0, batch.num_rows, rows):
            yield batch.slice(k, rows)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Cuts rows that arrive sorted by ``keys`` into one table per key.

    Cheaper than a grouped function call where most groups are small.
    """
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        new = np.zeros(batch.num_rows, bool)
        for key in keys:
            new[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        if held and any(held[-1][key][-1] != batch[key][0] for key in keys):
            yield pa.concat_tables(held)
            held = []
        for start, end in zip(cuts[:-2], cuts[1:-1]):
            yield pa.concat_tables([*held, rows.slice(start, end - start)])
            held = []
        held.append(rows.slice(cuts[-2]))
    if held:
        yield pa.concat_tables(held)
