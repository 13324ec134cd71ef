"""Removes passages that occur more than once in a corpus.

Every byte string of a given length belongs to the shard named by the least
hash of the short strings in it, so equal strings meet in one shard wherever
they stand.  Neighbouring strings mostly share a shard and travel as one
region.  Regions that are equal as a whole settle themselves by their hash;
only shards with different regions are sorted, each with a suffix array, whose
common prefixes show the strings that occur elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.hashing import BASE, mix, powers, text_slices
from gridtally.llm.suffix_array import common_prefixes, suffix_array
from gridtally.llm.work import saved, small_batches, text_key, with_fields

#: Bytes of the short strings whose hashes name shards; at most a third of the length asked for.
GRAM = 128
VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
#: Starts per region at most, bytes sorted at once (more only for a single shard), and bytes per task.
LONGEST, SORTED_BYTES, TASK_BYTES = 4096, 1_000_000, 6_000_000


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    padded = np.full(-(-len(values) // width) * width, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    so_far = np.minimum.accumulate(blocks, axis=1).ravel()
    n = len(values) - width + 1
    return np.minimum(ahead[:n], so_far[width - 1 : width - 1 + n])


def _regions(length: int):
    """Every text's regions: shard, hash of the region, first start, number of starts, and whether it may repeat itself."""
    gram = max(1, min(GRAM, length // 3))
    schema = ["text_key", "shard", "region", "start", "starts", "again"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["text_key"].to_numpy()
            for row, data, offsets in text_slices(batch["text"]):
                if not (np.diff(offsets) >= length).any():
                    continue
                up, down = powers(len(data) + 1)
                total = np.zeros(len(data) + 1, np.uint64)
                np.cumsum(VALUES[data] * up[:-1], out=total[1:])
                grams = (total[gram:] - total[:-gram]) * down[: len(total) - gram]
                grams ^= grams >> np.uint64(32)
                grams *= BASE
                found = []
                for k in np.flatnonzero(np.diff(offsets) >= length):
                    a, b = offsets[k], offsets[k + 1]
                    least = _sliding_min(grams[a : b - gram + 1], length - gram + 1)
                    first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
                    runs = np.diff(np.append(first, len(least)))
                    if runs.max() > LONGEST:
                        first = np.concatenate([np.arange(s, s + n, LONGEST) for s, n in zip(first, runs)])
                        runs = np.diff(np.append(first, len(least)))
                    at = first + a
                    whole = mix((total[at + runs + length - 1] - total[at]) * down[at] + runs.astype(np.uint64))
                    named = np.sort(grams[a : b - gram + 1][np.isin(grams[a : b - gram + 1], least[first])])
                    again = np.isin(least[first], named[1:][named[1:] == named[:-1]])
                    found.append((np.full(len(first), keys[row + k]), least[first].view(np.int64), whole.view(np.int64), first, runs, again))
                columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, names=schema)

    return run


def _strings(length: int, crowded: int):
    """The bytes of asked regions; in crowded shards the hash of every string instead."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                key, data = batch["text_key"][row].as_py(), np.frombuffer(batch["text"].slice(row, 1).cast(pa.binary())[0].as_buffer(), np.uint8)
                shard, start, starts, size, part = [], [], [], [], []
                for ask in batch["asked"][row].as_py():
                    a, n = ask["start"], ask["starts"]
                    own = data[a : a + n + length - 1]
                    if ask["regions"] <= crowded:
                        shard.append([ask["shard"]]), start.append([a]), starts.append([n]), part.append(own.tobytes())
                        continue
                    up, down = powers(len(own) + 1)
                    total = np.concatenate([[np.uint64(0)], np.cumsum(VALUES[own] * up[:-1], dtype=np.uint64)])
                    shard.append(mix((total[length:] - total[:-length]) * down[:n]).view(np.int64))
                    start.append(np.arange(a, a + n)), starts.append(np.ones(n, np.int64)), part.extend([None] * n)
                shard, start, starts = (pa.array(np.concatenate(c).astype(np.int64)) for c in (shard, start, starts))
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(shard), pa.int64()), shard, start, starts, pa.array(part, pa.binary())], names=["text_key", "shard", "start", "starts", "bytes"])

    return run


def _repeated(length: int):
    """Runs of starts whose strings occur elsewhere in their shard, found by suffix arrays."""
    def search(rows: list[tuple]) -> pa.RecordBatch:
        rows = list({(key, start): (key, start, data) for key, start, data in rows}.values())
        sizes = np.array([len(r[2]) for r in rows])
        at = np.cumsum(sizes) - sizes
        text = np.frombuffer(b"".join(r[2] for r in rows), np.uint8)
        order = suffix_array(text)
        shared = common_prefixes(text, order)
        # strings of full length inside their region, in sorted order
        region = np.repeat(np.arange(len(rows)), sizes)
        fits = np.arange(len(text)) + length <= (at + sizes)[region]
        repeated = np.zeros(len(text), bool)
        # a string may be separated from its equal by longer matches that cross a region's end
        groups = np.cumsum(shared[order] < length)
        own = order[fits[order]]
        group = groups[fits[order]]
        twice = np.zeros(len(own), bool)
        twice[1:] = group[1:] == group[:-1]
        twice[:-1] |= twice[1:]
        repeated[own[twice]] = True
        edge = np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]]))
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        keys, starts = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64)
        own = region[first]
        return pa.RecordBatch.from_arrays([pa.array(keys[own]), pa.array(starts[own] + first - at[own]), pa.array(last - first)], names=["text_key", "start", "starts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, last = [], 0, None
        for batch in batches:
            for shard, key, start, data in zip(*(batch[c].to_pylist() for c in ("shard", "text_key", "start", "bytes"))):
                if held >= SORTED_BYTES and shard != last:
                    yield search(rows)
                    rows, held = [], 0
                rows.append((key, start, data))
                held, last = held + len(data), shard
        if rows:
            yield search(rows)

    return run


def repeated_spans(docs: DataFrame, length: int = 400, text: str = "text", crowded: int = 5000) -> DataFrame:
    """Where texts hold strings of ``length`` bytes that also start elsewhere in the corpus.

    Returns one row per text that has any: text_key and spans, a list of
    (start, starts): each of so many strings from there on is repeated.
    Copies of a text repeat each other as a whole.
    """
    own = docs.select(F.col(text).alias("text"), text_key(F.col(text)).alias("text_key")).where(F.octet_length("text") >= length)
    # from here on each different text counts once, however many copies it has
    texts = saved(own.groupBy("text_key").agg(F.first("text").alias("text"), F.count("*").alias("copies")), "repeat-texts")
    copied = texts.where("copies > 1").select("text_key", F.lit(0).cast("long").alias("start"), (F.octet_length("text").cast("long") - length + 1).alias("starts"))

    regions = saved(texts.select("text_key", "text").mapInArrow(_regions(length), "text_key long, shard long, region long, start long, starts long, again long"), "repeat-regions")
    place = F.struct("text_key", "start")
    shared = regions.groupBy("shard").agg(F.min(place).alias("low"), F.max(place).alias("high"), F.max("again").alias("again")).where("low <> high or again > 0").select("shard")
    met = saved(regions.join(shared, "shard"), "repeat-shards")
    kinds = met.groupBy("shard", "region").agg(F.min(F.struct("text_key", "start", "starts")).alias("low"), F.max(F.struct("text_key", "start", "starts")).alias("high"), F.max("again").alias("again"))
    kinds = saved(kinds, "repeat-kinds")
    equal = met.join(kinds.where("low <> high").select("shard", "region"), ["shard", "region"]).select("text_key", "start", "starts")

    # one region of each kind, where a shard has several or one may repeat itself
    mixed = kinds.groupBy("shard").agg(F.count("*").alias("regions"), F.max("again").alias("itself")).where("regions > 1 or itself > 0").drop("itself")
    asked = kinds.join(mixed, "shard").groupBy("low.text_key").agg(F.collect_list(F.struct("shard", "low.start", "low.starts", "regions")).alias("asked"))
    strings = saved(texts.join(asked, "text_key").select("text_key", "text", "asked").mapInArrow(_strings(length, crowded), "text_key long, shard long, start long, starts long, bytes binary"), "repeat-strings")
    size = strings.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    parts = 1 + size // TASK_BYTES
    sorted_ = strings.where("bytes is not null").repartition(parts, "shard").sortWithinPartitions("shard").mapInArrow(_repeated(length), "text_key long, start long, starts long")
    alone = strings.where("bytes is null")
    twice = alone.groupBy("shard").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low <> high").select("shard")
    hashed = alone.join(twice, "shard").select("text_key", "start", "starts")
    found = copied.union(equal).union(sorted_).union(hashed)
    return found.groupBy("text_key").agg(F.collect_set(F.struct("start", "starts")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 400, text: str = "text", crowded: int = 5000) -> DataFrame:
    """Cuts every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Strings never cross texts, overlapping ones count, and all are judged on
    the texts as given, so every occurrence goes.  Adds kept (binary: the
    bytes that remain), remaining (the same as text, without characters that
    a cut went through), n_bytes (of the text), n_removed, and removed (a list
    of maximal runs: start and length in bytes); columns called so are
    replaced.  A null text counts as empty.
    """
    new = ["kept", "remaining", "n_bytes", "n_removed", "removed"]
    rest = [c for c in docs.columns if c not in new]
    spans = repeated_spans(docs.select(text), length, text, crowded).toDF("key of text", "repeated spans")
    full = docs.select(rest).join(spans, text_key(F.col(text)) == F.col("key of text"), "left").drop("key of text")
    place = rest.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            kept, sizes, gone, removed = [], [], [], []
            for value, found in zip(batch.column(place), batch.column(len(rest))):
                data = (value.as_py() or "").encode()
                parts, runs, at = [], [], 0
                for start, end in sorted((s["start"], s["start"] + s["starts"] + length - 1) for s in found.as_py() or []):
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], end)
                    else:
                        runs.append([start, end])
                for start, end in runs:
                    parts.append(data[at:start])
                    at = end
                kept.append(b"".join([*parts, data[at:]]))
                sizes.append(len(data)), gone.append(len(data) - len(kept[-1]))
                removed.append([{"start": a, "length": b - a} for a, b in runs])
            columns = [batch.column(k) for k in range(len(rest))]
            texts = [data.decode("utf-8", "ignore") for data in kept]
            columns += [pa.array(kept, pa.binary()), pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))]
            yield pa.RecordBatch.from_arrays(columns, names=[*rest, *new])

    return full.mapInArrow(run, with_fields(docs.select(rest).schema, "kept binary, remaining string, n_bytes long, n_removed long, removed array<struct<start: long, length: long>>"))
