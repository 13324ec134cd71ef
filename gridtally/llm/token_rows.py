"""Documents as packed rows of token ids, in binary."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.byte_tokens import ByteTokenizer


class RoomTree:
    """Finds the open row with the least sufficient room, by a segment tree over rooms."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns (room, row) of the tightest row with ``need`` tokens free."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:  # right children have nothing to their right below the parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.count[node]
        room = node - self.leaves
        self._add(room, -1)
        return room, self.rows[room].pop()


def pack_rows(lengths: list[int], size: int) -> list[list[int]]:
    """Best fit decreasing: the pieces of every row, longest first."""
    tree, rows = RoomTree(size), []
    for item in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        found = tree.take(lengths[item])
        if found is None:
            found = size, len(rows)
            rows.append([])
        room, row = found
        rows[row].append(item)
        tree.put(room - lengths[item], row)
    return rows


def token_rows(docs: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 2, pad_id: int = 0, doc_id: str = "doc_id", text: str = "text", buffered: int = 4_000_000) -> DataFrame:
    """Packs whole documents, encoded and ended by ``end_id``, into rows of ``size`` ids.

    Documents longer than a row are cut into pieces without loss.  Each task
    packs about ``buffered`` ids at a time, so nothing is shuffled and memory
    stays bounded.  Returns one row per row of the id matrix:

    * input_ids: ``size`` ids, padded with ``pad_id`` at the end
    * position_ids: positions, starting anew at 0 with every piece and in the padding
    * cu_seqlens: where pieces start, and where the last one ends
    * doc_ids, starts: each piece's document and the ids of it before the piece

    Ids and positions are little-endian unsigned integers of ``id_bytes``
    bytes.  A null text counts as empty and holds ``end_id`` alone; a null
    doc_id stays null.
    """
    content = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = "input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, starts array<long>, id_bytes int"

    def flush(pieces: list, dtype) -> Iterator[pa.RecordBatch]:
        rows = pack_rows([len(p[2]) for p in pieces], size)
        for k in range(0, len(rows), 500):
            ids, places, ends, owners, starts = [], [], [], [], []
            for row in rows[k : k + 500]:
                own = [pieces[i] for i in row]
                lengths = [len(p[2]) for p in own]
                rest = size - sum(lengths)
                ids.append(np.concatenate([p[2] for p in own] + [np.full(rest, pad_id, dtype)]).tobytes())
                places.append(np.concatenate([np.arange(n, dtype=dtype) for n in [*lengths, rest]]).tobytes())
                ends.append(np.cumsum([0, *lengths]).tolist())
                owners.append([p[0] for p in own])
                starts.append([p[1] for p in own])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.binary()), pa.array(places, pa.binary()), pa.array(ends, pa.list_(pa.int32())), pa.array(owners, pa.list_(pa.int64())), pa.array(starts, pa.list_(pa.int64())), pa.array([np.dtype(dtype).itemsize] * len(ids), pa.int32())],
                names=["input_ids", "position_ids", "cu_seqlens", "doc_ids", "starts", "id_bytes"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, pieces, held = ByteTokenizer(content.value), [], 0
        for batch in batches:
            for owner, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(coder.encode(value.as_py() or ""), coder.dtype(end_id))
                pieces += [(owner, at, ids[at : at + size]) for at in range(0, len(ids), size)]
                held += len(ids)
                if held >= buffered:
                    yield from flush(pieces, coder.dtype)
                    pieces, held = [], 0
        yield from flush(pieces, coder.dtype)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)
