"""Compresses vectors to short codes: per part, the number of the nearest codebook entry.

The nearest entry is found by slicing and intersecting.  For every component,
the entries' coordinates are sorted, and each place in that order carries a
64-bit mask of the entries before it.  A first distance gives a radius; the
entries within it in one component are the difference of two masks, and those
within it in all components their intersection.  Only these are compared in
full, so the result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.work import saved

#: Parts of a vector, and entries per part: one bit of a mask each.
PARTS, ENTRIES = 16, 64


def prefix_masks(coordinates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entry numbers in the order of their coordinate, these sorted, and the mask of entries before each place."""
    order = np.argsort(coordinates, kind="stable")
    masks = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64))
    return order, coordinates[order], np.concatenate([np.zeros(1, np.uint64), masks])


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of every point's nearest entry, ties to the lower number."""
    def apart(rows, numbers) -> np.ndarray:
        return ((points[rows] - entries[numbers]) ** 2).sum(axis=1)

    every = slice(None)
    near = apart(every, np.zeros(len(points), np.int64))
    sides = [prefix_masks(column) for column in entries.T]
    for value, (order, sorted_, _) in zip(points.T, sides):
        place = np.minimum(np.searchsorted(sorted_, value), len(order) - 1)
        near = np.minimum(near, apart(every, order[place]))
    radius = np.sqrt(near.astype(np.float64)).astype(np.int64) + 1
    left = np.full(len(points), np.uint64(0xFFFFFFFFFFFFFFFF))
    for value, (_, sorted_, masks) in zip(points.T, sides):
        low, high = np.searchsorted(sorted_, value - radius, "left"), np.searchsorted(sorted_, value + radius, "right")
        left &= masks[high] & ~masks[low]
    number, least = np.zeros(len(points), np.int64), near + 1
    for k in range(len(entries)):
        rows = np.flatnonzero(left >> np.uint64(k) & np.uint64(1))
        distance = apart(rows, k)
        better = rows[distance < least[rows]]
        number[better], least[better] = k, distance[distance < least[rows]]
    return number, least


def _points(column: pa.Array) -> list[np.ndarray]:
    whole = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)
    return np.array_split(whole, PARTS, axis=1)


def _sums(books: list[np.ndarray]):
    """Per entry, how many parts are nearest to it and the sum of each of their components; one result a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(books), len(books[0])), np.int64)
        sums = [np.zeros(book.shape, np.int64) for book in books]
        for batch in batches:
            for k, points in enumerate(_points(batch["parts"])):
                number, _ = nearest_entries(points, books[k])
                counts[k] += np.bincount(number, minlength=len(books[k]))
                np.add.at(sums[k], number, points)
        part, entry = np.nonzero(counts)
        values = pa.array([sums[k][e].tolist() for k, e in zip(part, entry)], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), values], names=["part", "entry", "n", "sums"])

    return run


def _codes(books: list[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_entries(points, book) for points, book in zip(_points(batch["parts"]), books)]
            numbers = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
            codes, errors = pa.array([row.tobytes() for row in numbers], pa.binary()), sum(e for _, e in found)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], codes, pa.array(errors, pa.int64())], names=["vec_id", "label", "code", "error"])

    return run


def train_codebooks(rows: DataFrame, rounds: int = 2) -> list[np.ndarray]:
    """Codebooks for integer vectors (vec_id, parts), one per part.

    They start as the parts of the rows with the smallest ids; each round
    moves every entry to the mean, rounded down, of the parts nearest to it.
    Sums are formed in the tasks, so the driver gets one row per entry.
    """
    first = [r[0] for r in rows.orderBy(F.asc_nulls_last("vec_id"), "parts").limit(ENTRIES).select("parts").collect()]
    if not first:
        return []
    books = np.array_split(np.array(first, np.int64), PARTS, axis=1)
    for _ in range(rounds):
        sums = rows.select("parts").mapInArrow(_sums(books), "part int, entry int, n long, sums array<long>")
        flat = sums.select("part", "entry", "n", F.posexplode_outer("sums").alias("at", "value"))
        for r in flat.groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("value").alias("value")).where("at is not null").collect():
            books[r.part][r.entry, r.at] = r.value // r.n
    return books


def vector_codes(vectors: DataFrame, scale: float = 256.0, rounds: int = 2, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Codes every vector by the nearest entries of 16 codebooks trained on the table.

    Components count as floor(scale * x).  Returns vec_id, label, code (binary:
    one entry number per part), error (squared distance between the vector and
    what its code stands for), label_error (summed over the rows of the label;
    null labels together) and codebooks_sha256 (of all entries' integers).
    Rows whose vector is null, empty or holds a null or non-finite component
    are left out, as are vectors of another length than the one with the
    smallest id.  Squared distances must fit a long.
    """
    x = F.col("vector")
    fit = (F.size(x) > 0) & ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")).where(fit)
    rows = saved(rows.select("vec_id", "label", F.transform(x, lambda c: F.floor(c * scale)).alias("parts")), "integer-vectors")
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "parts").select(F.size("parts")).first()
    rows = rows.where(F.size("parts") == (first[0] if first else 0))
    books = train_codebooks(rows, rounds)
    digest = hashlib.sha256(",".join(str(v) for book in books for v in book.ravel().tolist()).encode()).hexdigest()
    kind = rows.schema["label"].dataType.simpleString()
    coded = saved(rows.mapInArrow(_codes(books), f"vec_id long, label {kind}, code binary, error long"), "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of label")).agg(F.sum("error").alias("label_error"))
    both = coded.join(errors, F.col("label").eqNullSafe(F.col("of label")))
    return both.select("vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
