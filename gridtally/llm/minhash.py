"""MinHash fingerprints of texts, and near duplicates found through them."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.llm.components import connected_components
from gridtally.llm.hashing import BASE, mix, shingle_sets
from gridtally.llm.ngram_join import similar_pairs
from gridtally.llm.work import saved, text_key

#: Hash permutations, and bytes kept of each one's minimum.
PERMUTATIONS, KEPT = 128, 2
_seeds = mix(np.arange(1, 2 * PERMUTATIONS + 1, dtype=np.uint64) * BASE).astype(np.uint32)
FACTORS, SHIFTS = (_seeds[:PERMUTATIONS] | np.uint32(1))[:, None], _seeds[PERMUTATIONS:][:, None]


def signature(shingles: np.ndarray) -> bytes:
    """Two bytes of the least value that each universal hash gives a set of shingle hashes."""
    low = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    values = shingles.astype(np.uint32)
    for k in range(0, len(values), 2048):
        np.minimum(low, (values[None, k : k + 2048] * FACTORS + SHIFTS).min(axis=1), out=low)
    return mix(low.astype(np.uint64)).astype(np.uint16).tobytes()


def fingerprints(texts: pa.Array, size: int = 5) -> list[bytes]:
    """The fingerprint of every text of a column."""
    return [signature(own) for own in shingle_sets(texts, size)]


def shares(one: list[bytes], other: list[bytes]) -> np.ndarray:
    """The similarity, from 0 to 1, that each pair of fingerprints tells."""
    if not one:
        return np.zeros(0)
    x, y = (np.frombuffer(b"".join(map(bytes, s)), np.uint16).reshape(len(s), -1) for s in (one, other))
    return (x == y).mean(axis=1)


def fingerprint(text: Column, size: int = 5) -> Column:
    """The fingerprint of a text's set of ``size``-word shingles, in binary.

    Equal texts have equal fingerprints; null counts as empty.
    """

    @F.pandas_udf("binary")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(pa.array(texts, pa.string(), from_pandas=True), size), dtype=object)

    return run(text)


def likeness(one: Column, other: Column) -> Column:
    """The similarity of two texts, from 0 to 1, as their fingerprints tell it."""

    @F.pandas_udf("double")
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(shares(list(a), list(b)), dtype=float)

    return run(one, other)


def _across(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs of texts that share a band but are in different groups."""
    entries = entries.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    sizes = entries.groupBy("band", "value", "component").count()
    main = sizes.groupBy("band", "value").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    mixed = entries.join(main.drop("groups"), ["band", "value"])
    # members of the largest group meet only those outside it
    x = mixed.where("component <> main").select("band", "value", F.col("set_id").alias("a"), F.col("component").alias("component_a"))
    y = mixed.select("band", "value", "main", F.col("set_id").alias("b"), F.col("component").alias("component_b"))
    return x.join(y, ["band", "value"]).where("component_a <> component_b and (component_b = main or a < b)").select("a", "b").distinct()


def minhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75, rows: int = 4) -> DataFrame:
    """Groups near duplicates: texts joined on bands of their fingerprints, then compared in full.

    Bands are ``rows`` hash values long; two texts of similarity 0.75 share
    one of the 32 bands but for one time in 100,000.  Texts that share a band
    are first compared with its first one and with their neighbours, then all
    pairs that are in different groups so far are.
    Returns doc_id and component_id, the smallest doc_id of its group.  Texts
    without words are alone in theirs; a null doc_id stays null.
    """
    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), text_key(F.col(text)).alias("set_id"))
    texts = saved(own.groupBy("set_id").agg(F.first("text").alias("text"), F.min("doc_id").alias("low")).where(F.col("text").rlike(r"[^ \t-\r]")), "minhash-texts")
    width = rows * KEPT
    bands = F.transform(F.sequence(F.lit(0), F.lit(PERMUTATIONS // rows - 1)), lambda k: F.struct(k.alias("band"), F.substring(F.col("print"), k * width + 1, F.lit(width)).alias("value")))
    entries = texts.select("set_id", fingerprint(F.col("text"), size).alias("print")).select("set_id", F.explode(bands).alias("key"))
    entries = saved(entries.select("set_id", "key.*"), "minhash-bands")
    first = entries.groupBy("band", "value").agg(F.min("set_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    slices = entries.join(first, ["band", "value"])
    after = F.lag("set_id").over(Window.partitionBy("band", "value", F.pmod(F.xxhash64("set_id"), F.ceil(F.col("n") / 100_000))).orderBy("set_id"))
    pairs = slices.select(F.col("set_id").alias("a"), F.array("b", after).alias("b")).select("a", F.explode("b").alias("b")).where("a <> b").distinct()
    links = saved(similar_pairs(pairs, texts, size, percent), "minhash-links")
    rest = saved(_across(slices.select("band", "value", "set_id"), saved(connected_components(links), "minhash-groups")), "minhash-pairs")
    links = saved(links.union(similar_pairs(rest, texts, size, percent)), "minhash-all-links")
    groups = connected_components(links).withColumnRenamed("node", "set_id")
    named = texts.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    found = own.select("doc_id", "set_id").join(named.join(lowest, "component").select("set_id", "component_id"), "set_id", "left")
    return found.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
