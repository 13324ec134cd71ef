"""Groups near-duplicate vectors through spherical-cap filters.

A filter is a direction; it holds the vectors whose inner product with it is
high.  Directions are sums of two random code words, one for each half of the
components, so the filters that a vector exceeds are listed from its products
with few code words, without trying every direction.  Vectors that share a
filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from gridtally.llm.components import connected_components
from gridtally.llm.work import saved, sorted_groups

#: A vector is in every filter that gives at least this share of its highest product.
SHARE = 0.85
#: Code words per half for small tables, vectors of a filter's block, and halves.
WORDS, BLOCK, HALVES = 64, 1024, 2


@lru_cache(8)
def code_words(width: int, words: int) -> list[np.ndarray]:
    """Random unit vectors for each part of ``width`` components; the same ones everywhere."""
    random, out = np.random.default_rng([width, words]), []
    for part in np.array_split(np.arange(width), min(HALVES, width)):
        drawn = random.standard_normal((min(words, 4 << min(len(part), 40)), len(part)))
        out.append(drawn / np.linalg.norm(drawn, axis=1, keepdims=True))
    return out


def exceeded_filters(vectors: np.ndarray, codes: list[np.ndarray], share: float = SHARE) -> tuple[np.ndarray, np.ndarray]:
    """Lists (row, filter) for all filters whose product with the row is at least ``share`` of its highest.

    The parts are decoded one after the other; a partial sum is dropped when
    even the best code words of the remaining parts can't lift it high enough.
    """
    products = [part @ words.T for part, words in zip(np.array_split(vectors, len(codes), axis=1), codes)]
    best = [p.max(axis=1) for p in products]
    least = share * sum(best)
    rows, names, sums = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors))
    for k, own in enumerate(products):
        reach = sums[:, None] + own[rows] + sum(best[k + 1 :], np.zeros(len(vectors)))[rows, None]
        at, word = np.nonzero(reach >= least[rows, None] - 1e-12)
        sums, names, rows = (sums[:, None] + own[rows])[at, word], names[at] * own.shape[1] + word, rows[at]
    return rows, names


def _unit(column: pa.Array, kind: str) -> np.ndarray:
    vectors = np.stack([np.frombuffer(v.as_buffer(), kind) for v in column]).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _listed(words: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.array([len(v.as_buffer()) for v in batch["vector"]]) // np.dtype(kind).itemsize
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                own = batch.take(pa.array(at))
                rows, names = exceeded_filters(_unit(own["vector"], kind), code_words(int(width), words))
                order = np.lexsort((names, rows))
                ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(at)))])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(names[order]))
                yield pa.RecordBatch.from_arrays([*own.columns, lists], names=[*own.schema.names, "filters"])

    return run


def _linked(least: float, kind: str):
    """Counts the links inside a filter's block pair, each pair in the first filter that it shares."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["label", "width", "filter", "first", "second"]):
            if group.num_rows < 2:
                continue
            vectors = _unit(group["vector"].combine_chunks(), kind)
            links = vectors @ vectors.T >= least
            block = group["block"].to_numpy()
            if group["first"][0].as_py() != group["second"][0].as_py():
                links &= block[:, None] != block[None]
            np.fill_diagonal(links, False)
            if not links.any():
                continue
            lists, own = group["filters"].combine_chunks(), group["filter"][0].as_py()
            row, name = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
            row, name = row[name < own], np.unique(name[name < own], return_inverse=True)[1]
            earlier = np.zeros((len(lists), name.max(initial=0) + 1), np.float32)
            earlier[row, name] = 1
            counts = (links & (earlier @ earlier.T == 0)) @ group["copies"].to_numpy().astype(np.float64)
            low = np.arange(len(lists))
            while True:  # the lowest row that each one reaches
                new = np.minimum(low, np.where(links, low[None], len(low)).min(axis=1))
                new = new[new]
                if (new == low).all():
                    break
                low = new
            keep, node = np.flatnonzero(links.any(axis=1)), group["node"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(node[keep]), pa.array(node[low[keep]]), pa.array(counts[keep].astype(np.int64))], names=["node", "near", "links"])

    return run


def near_vectors(vectors: DataFrame, least: float = 0.93, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Links vectors of one label whose cosine is at least ``least``, and groups them.

    Returns one row per input row: vec_id, n_links (other rows linked with it
    directly), component_id (smallest vec_id that links lead to, itself
    included) and kept (whether it is that one).  A row whose label or vector
    is null, or whose vector is empty, zero or holds a null or non-finite
    component, links with nothing; vectors of different lengths don't either.
    Repeated rows are linked with each other.  Ids may be null or repeated.

    No linked pair is wrong; about one in 300 pairs right at a cosine of 0.93 and
    hardly any at 0.96 share no filter and are missed.  Equal vectors count as
    one with a number of copies.  The number of filters grows with the table,
    so the strangers in a filter stay few, and a crowded filter is compared in
    pairs of blocks, so no task holds more than two of those.
    """
    kind = "f4" if vectors.schema[vector].dataType == ArrayType(FloatType(), vectors.schema[vector].dataType.containsNull) else "f8"
    x = F.col("vector")
    fit = F.col("label").isNotNull() & F.exists(x, lambda c: c != 0) & ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"), F.col(vector).cast(f"array<{'float' if kind == 'f4' else 'double'}>").alias("vector"))
    rows = saved(rows.withColumn("vector", F.when(F.coalesce(fit, F.lit(False)), x)), "vector-rows")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = pa.array([np.asarray(v.values, kind).tobytes() for v in batch["vector"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["label"], data, batch["copies"], batch["low"], batch["node"]], names=["label", "vector", "copies", "low", "node"])

    known = rows.where("vector is not null")
    distinct = saved(known.groupBy("label", "vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("low")).withColumn("node", F.monotonically_increasing_id()), "vectors")
    words = max(WORDS, isqrt(distinct.count() // 16))
    binary = distinct.mapInArrow(packed, "label string, vector binary, copies long, low long, node long").drop("low")
    entries = saved(binary.mapInArrow(_listed(words, kind), "label string, vector binary, copies long, node long, filters array<long>"), "vector-filters")
    entries = entries.withColumn("width", F.octet_length("vector")).withColumn("filter", F.explode("filters"))
    place = ["label", "width", "filter"]
    sizes = entries.groupBy(*place).count().where("count > 1").select(*place, F.ceil(F.col("count") / BLOCK).alias("blocks"))
    met = entries.join(sizes, place).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}).drop("blocks", "other")
    keys = [*place, "first", "second"]
    links = saved(met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_linked(least, kind), "node long, near long, links long"), "vector-links")

    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("near").alias("b")))
    named = distinct.join(counts, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    named = named.join(lowest, "component").select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    found = rows.join(named, ["label", "vector"], "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
