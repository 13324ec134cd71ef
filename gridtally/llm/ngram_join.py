"""Groups texts whose sets of word n-grams overlap strongly.

The join is a sparse product of the document by n-gram matrix with itself,
computed in blocks of n-grams.  Only products that can matter are formed:

* A text of ``n`` n-grams links only with texts it shares ``t * n`` n-grams
  with, so its ``n - t * n + 1`` rarest ones must hold a shared one.  Only
  these enter the product.  "Rare" is judged by a fixed-size table of counts
  over the whole corpus; any order is exact, a good one keeps blocks small.
* N-grams of one text only leave right after their block was formed.
* Overlap counts are accumulated per pair, and a pair is dropped as soon as
  its sizes and positions rule out the similarity asked for.

Pairs are not listed within groups of copies.  Each text is first compared
with the most typical member of its blocks; after that, only pairs of texts
that are in different groups so far are formed and compared, all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.llm.components import connected_components
from gridtally.llm.hashing import BASE, mix, shingle_sets
from gridtally.llm.work import saved, text_key

#: Counters of the corpus-wide n-gram frequency table.
COUNTERS = 1 << 20
SEGMENTS = 64
#: N-grams per block of the product, on average.
BLOCK_ROWS = 1_000_000


def needed(n, percent: int):
    """The least overlap with any partner of a set of ``n`` n-grams."""
    return -(-n * percent // 100)


def _set_id(own: np.ndarray) -> int:
    """Key of a set: equal for equal sets."""
    total = mix(own).sum(keepdims=True) + np.array([len(own)], np.uint64) * BASE
    return int(mix(total)[0].view(np.int64))


def _describe(size: int):
    """Sets of every text, and the task's n-gram counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            ids, sizes = [], []
            for own in shingle_sets(batch["text"], size):
                np.add.at(counts, (own >> np.uint64(44)).astype(np.int64), 1)
                ids.append(_set_id(own))
                sizes.append(len(own))
            n = len(ids)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                names=["doc_id", "text_key", "n", "set_id", "segment", "counts"],
            )
        parts = np.minimum(counts, 65535).astype(np.uint16).reshape(SEGMENTS, -1)
        kept = [k for k in range(SEGMENTS) if parts[k].any()]
        none = pa.nulls(len(kept), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, none, pa.array(kept, pa.int32()), pa.array([parts[k].tobytes() for k in kept], pa.binary())],
            names=["doc_id", "text_key", "n", "set_id", "segment", "counts"],
        )

    return run


def _add_counts(table: pa.Table) -> pa.Table:
    total = np.zeros(COUNTERS // SEGMENTS, np.uint32)
    for part in table["counts"]:
        total += np.frombuffer(part.as_buffer(), np.uint16)
    return pa.table({"segment": table["segment"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _entries(size: int, percent: int, blocks: int, frequency, buffered: int = 2_000_000):
    """The rarest n-grams of every distinct set, packed by block."""

    def flush(sets, sizes, grams, counts):
        if not sets:
            return None
        gram = np.concatenate(grams)
        owner = np.repeat(np.arange(len(sets), dtype=np.uint32), counts)
        place = np.concatenate([np.arange(c, dtype=np.uint32) for c in counts])
        block = (gram % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        bounds = np.searchsorted(block[order], np.arange(blocks + 1))
        sets, sizes = np.array(sets, np.int64), np.array(sizes, np.int64)
        rows = []
        for k in np.flatnonzero(np.diff(bounds)):
            own = order[bounds[k] : bounds[k + 1]]
            used, local = np.unique(owner[own], return_inverse=True)
            rows.append((int(k), gram[own].tobytes(), local.astype(np.uint32).tobytes(), place[own].tobytes(), sets[used].tobytes(), sizes[used].tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] + [pa.binary()] * 5)], names=["block", "gram", "owner", "place", "sets", "sizes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare, seen = frequency.value, set()
        sets, sizes, grams, counts = [], [], [], []
        for batch in batches:
            for own in shingle_sets(batch["text"], size):
                key = _set_id(own)
                if not len(own) or key in seen:
                    continue
                seen.add(key)
                take = len(own) - needed(len(own), percent) + 1
                order = np.argsort(rare[(own >> np.uint64(44)).astype(np.int64)], kind="stable")[:take]
                sets.append(key)
                sizes.append(len(own))
                grams.append(own[order])
                counts.append(take)
            if sum(counts) > buffered:
                yield flush(sets, sizes, grams, counts)
                sets, sizes, grams, counts = [], [], [], []
        if out := flush(sets, sizes, grams, counts):
            yield out

    return run


def _shared(table: pa.Table) -> pa.Table:
    """The entries of one block whose n-gram belongs to two sets at least."""
    gram, sets, sizes, place = [], [], [], []
    for row in table.select(["gram", "owner", "place", "sets", "sizes"]).to_batches(1):
        g, o, p, s, n = (np.frombuffer(row[c][0].as_buffer(), t) for c, t in (("gram", np.uint64), ("owner", np.uint32), ("place", np.uint32), ("sets", np.int64), ("sizes", np.int64)))
        gram.append(g), sets.append(s[o]), sizes.append(n[o]), place.append(p)
    gram, sets, sizes, place = map(np.concatenate, (gram, sets, sizes, place))
    order = np.lexsort((sets, gram))
    gram, sets = gram[order], sets[order]
    first = np.ones(len(gram), bool)
    first[1:] = (gram[1:] != gram[:-1]) | (sets[1:] != sets[:-1])
    gram, sets, order = gram[first], sets[first], order[first]
    again = gram[1:] == gram[:-1]
    keep = np.concatenate([again, [False]]) | np.concatenate([[False], again])
    return pa.table({"gram": gram[keep].view(np.int64), "set_id": sets[keep], "n": sizes[order[keep]], "place": place[order[keep]].astype(np.int64)})


def _linked(size: int, percent: int):
    """The pairs whose texts reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch["text_a"], size), shingle_sets(batch["text_b"], size)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _grouped(docs: DataFrame, doc_id: str, text: str, size: int, percent: int) -> DataFrame:
    """Every row's doc_id, text_key, n (size of its set), set_id and component (a set_id)."""
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), text_key(F.col(text)).alias("text_key"))
    first = saved(docs.mapInArrow(_describe(size), "doc_id long, text_key long, n long, set_id long, segment int, counts binary"), "ngram-sets")
    rows = first.where("segment is null").drop("segment", "counts")
    frequency = np.zeros((SEGMENTS, COUNTERS // SEGMENTS), np.uint32)
    counted = first.where("segment is not null").select("segment", "counts")
    for part in counted.groupBy("segment").applyInArrow(_add_counts, "segment int, counts binary").toLocalIterator():
        frequency[part.segment] = np.frombuffer(part.counts, np.uint32)

    total = rows.agg(F.sum("n")).first()[0] or 0
    blocks = 1 + total * (100 - percent) // 100 // BLOCK_ROWS
    packed = docs.select("text").mapInArrow(
        _entries(size, percent, blocks, spark.sparkContext.broadcast(frequency.ravel())),
        "block long, gram binary, owner binary, place binary, sets binary, sizes binary",
    )
    entries = saved(packed.groupBy("block").applyInArrow(_shared, "gram long, set_id long, n long, place long"), "ngram-entries")

    # what a set can share from each entry on: all but those of its rarest n-grams that no other set has
    own = Window.partitionBy("set_id")
    kept = F.ceil(F.col("n") * percent / 100) - 1 + F.count("*").over(own)
    rank = F.row_number().over(own.orderBy("place", "gram"))
    entries = saved(entries.select("gram", "set_id", "n", kept.alias("most"), (kept - rank + 1).alias("ahead")), "ngram-bounds")

    # first each set against the most typical one of similar size in its blocks
    band = F.floor(F.log("n") / np.log(100 / percent))
    typical = entries.groupBy("gram", band.alias("band")).agg(F.min(F.struct(F.expr("n - most"), "set_id")).alias("low"))
    stars = (
        entries.withColumn("band", band).join(typical, ["gram", "band"]).where("set_id <> low.set_id")
        .groupBy("set_id", F.col("low.set_id").alias("other")).count()
        .groupBy("set_id").agg(F.max_by("other", F.struct("count", "other")).alias("b")).withColumnRenamed("set_id", "a")
    )
    texts = _texts(docs, rows, entries)
    links = saved(similar_pairs(stars, texts, size, percent), "ngram-links")
    groups = saved(connected_components(links), "ngram-groups")

    # then all pairs across the groups found so far
    rest = saved(_across(entries, groups, percent), "ngram-pairs")
    links = saved(links.union(similar_pairs(rest, texts, size, percent)), "ngram-all-links")
    groups = connected_components(links)
    named = rows.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    return saved(named, "ngram-named")


def ngram_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """Links texts whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: doc_id, n_shingles (size of its set of
    ``size``-word shingles) and component_id (the smallest doc_id reachable
    by links, its own included).  A text with fewer words has one shingle; a
    null or empty one has none and links with nothing.  Repeated rows are
    copies and link.  A null doc_id stays null and is never another row's
    component_id.  Other columns are ignored.
    """
    named = _grouped(docs, doc_id, text, size, percent)
    lowest = named.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("lowest"))
    out = named.where("n > 0").join(lowest, "component").select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.col("lowest")).alias("component_id"))
    return out.union(named.where("n = 0").select("doc_id", "n", "doc_id"))


def one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """Keeps one row of each group of linked texts, the one with the smallest doc_id.

    A row without a doc_id stays only if its whole group has none.  Texts
    without words link with nothing and all stay.  All columns are kept.
    """
    named = _grouped(docs, doc_id, text, size, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("first")
    chosen = named.where("n > 0").groupBy("component").agg(first).select(F.col("first.doc_id").alias("chosen doc"), F.col("first.text_key").alias("chosen text"))
    key = text_key(F.col(text)).alias("chosen text")
    words = F.coalesce(F.col(text), F.lit("")).rlike(r"[^ \t-\r]")
    rows = docs.where(words).select("*", F.col(doc_id).cast("long").alias("own doc"), key.alias("own text"))
    met = rows.join(chosen, F.col("own doc").eqNullSafe(F.col("chosen doc")) & (F.col("own text") == F.col("chosen text")), "left_semi")
    return met.dropDuplicates(["own doc", "own text"]).select(docs.columns).union(docs.where(~words))


def _texts(docs: DataFrame, rows: DataFrame, entries: DataFrame) -> DataFrame:
    """One text for each set that has entries."""
    chosen = rows.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_key")).alias("row")).join(entries.select("set_id").distinct(), "set_id")
    chosen = chosen.select("set_id", F.col("row.doc_id").alias("id"), F.col("row.text_key").alias("key"))
    found = docs.join(chosen, docs.doc_id.eqNullSafe(chosen.id) & (docs.text_key == chosen.key))
    return saved(found.select("set_id", "text"), "ngram-texts")


def similar_pairs(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set_ids whose texts reach the similarity, compared in full."""
    one = texts.dropDuplicates(["set_id"])
    full = pairs.join(one.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
    full = full.join(one.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
    return full.mapInArrow(_linked(size, percent), "b long, a long").select("a", "b")


def _across(entries: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs that may link, of sets in different groups."""
    entries = entries.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    sizes = entries.groupBy("gram", "component").count()
    main = sizes.groupBy("gram").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    mixed = entries.join(main.drop("groups"), "gram")
    fields = ("set_id", "n", "ahead", "component")
    x = mixed.where("component <> main").select("gram", *[F.col(c).alias(c + "_x") for c in fields])
    y = mixed.select("gram", "main", *[F.col(c).alias(c + "_y") for c in fields])
    # the first n-gram that two linked sets share leaves room for all of the overlap they need
    met = x.join(y, "gram").where(
        f"component_x <> component_y and (component_y = main or set_id_x < set_id_y) and least(ahead_x, ahead_y) * {100 + percent} >= (n_x + n_y) * {percent}"
    )
    return met.select(F.col("set_id_x").alias("a"), F.col("set_id_y").alias("b")).distinct()
