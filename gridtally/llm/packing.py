"""Cuts documents into pieces and packs pieces into sequences under several limits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.byte_tokens import ByteTokenizer
from gridtally.llm.work import saved, with_fields


def cut_documents(docs: DataFrame, vocabulary: str, size: int = 1024, end_id: int | None = 2, text: str = "text") -> DataFrame:
    """Encodes texts and cuts those of more than ``size`` ids into pieces.

    Every document ends with ``end_id``, if given.  All pieces of a cut
    document have ``size`` ids but the first, which may be shorter.  Adds
    piece (from 0), start (ids before it), length and ids (binary, unsigned
    32-bit little-endian) to the row's other columns, without its text.  A
    null text counts as empty; without ``end_id`` an empty text has one piece
    of length 0.
    """
    content = docs.sparkSession.sparkContext.broadcast(vocabulary)
    new = ["piece", "start", "length", "ids"]
    kept = docs.select(*[c for c in docs.columns if c not in new and c != text], F.col(text).alias("text to encode"))
    others = kept.columns[:-1]
    end = [] if end_id is None else [end_id]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteTokenizer(content.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                rows, piece, start, length, ids = [], [], [], [], []
                for row, value in enumerate(batch["text to encode"]):
                    own = np.append(coder.encode(value.as_py() or ""), np.array(end, coder.dtype)).astype("<u4")
                    cuts = [0, *range((len(own) - 1) % size + 1, len(own) + 1, size)] if len(own) else [0, 0]
                    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        rows.append(row), piece.append(k), start.append(a), length.append(b - a), ids.append(own[a:b].tobytes())
                columns = [batch[c].take(pa.array(rows, pa.int64())) for c in others]
                columns += [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[*others, *new])

    schema = with_fields(kept.select(*others).schema, "piece int, start long, length long, ids binary")
    return kept.mapInArrow(run, schema)


def best_bins(lengths: np.ndarray, limits: np.ndarray, weights: np.ndarray, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece, placed from longest to shortest.

    A piece takes (length, 1, length squared) of a bin's room for tokens,
    documents and attention cost.  Among the bins where all three fit, it
    goes where the weighted norm of what is left is smallest ("norm") or
    where the weighted product of its needs and the bin's room is largest
    ("dot"); else into a new bin.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room, name, used = np.zeros((1024, 3)), np.zeros(1024, np.int64), np.zeros(1024, np.int64)
    n = made = 0  # open bins, bins made
    order = np.argsort(-lengths, kind="stable")
    shortest = lengths[order[-1]] if len(order) else 0
    for item in order:
        size = float(lengths[item])
        need = np.array([size, 1.0, size * size]) / limits
        if (need > 1).any():
            raise ValueError(f"a piece of {int(size)} tokens exceeds the limits of an empty sequence")
        left = room[:n] - need
        fits = (left >= -1e-12).all(axis=1)
        if fits.any():
            worth = -(left * left) @ weights if rule == "norm" else room[:n] @ (need * weights)
            k = int(np.argmax(np.where(fits, worth, -np.inf)))
        else:
            if n == len(name):
                room, name, used = np.concatenate([room, room * 0]), np.concatenate([name, name]), np.concatenate([used, used])
            k, n = n, n + 1
            room[k], name[k], used[k] = 1.0, made, 0
            made += 1
        bins[item], offsets[item] = name[k], used[k]
        room[k] -= need
        used[k] += int(size)
        if room[k, 0] * limits[0] < shortest - 1e-6 or room[k, 1] * limits[1] < 0.5:  # full
            n -= 1
            room[k], name[k], used[k] = room[n], name[n], used[n]
    return bins, offsets


def pack_pieces(
    pieces: DataFrame,
    tokens: int = 1024,
    documents: int | None = None,
    attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6),
    rule: str = "norm",
    per_shard: int = 8_000,
) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length``.

    A sequence holds at most ``tokens`` tokens, ``documents`` pieces and a sum
    of squared lengths of ``attention``; the last two default to what the
    first allows.  Pieces are dealt at random into shards of about
    ``per_shard``, packed apart, so each leaves at most a few sequences part
    full and none grows with the table.  Sequence ids are unique, offsets
    follow each other without gaps.  An empty table gives no rows.
    """
    limits = np.array([tokens, documents or tokens, attention or tokens * tokens], float)
    weights = np.array(weights)
    items = saved(pieces.drop("sequence_id", "offset"), "pieces", "zstd")
    shards = 1 + items.count() // per_shard
    schema = with_fields(items.schema, "sequence_id long, offset long")

    def run(table: pa.Table) -> pa.Table:
        bins, offsets = best_bins(table["length"].to_numpy(), limits, weights, rule)
        first = table["shard of pieces"][0].as_py() << 40
        return table.drop_columns(["shard of pieces"]).append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(offsets))

    shard = F.pmod(F.xxhash64(*items.columns), F.lit(shards))
    return items.withColumn("shard of pieces", shard).groupBy("shard of pieces").applyInArrow(run, schema)
