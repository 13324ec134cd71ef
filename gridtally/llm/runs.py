"""Finds stretches of words that repeat themselves periodically.

All runs of a text come from three sources.  Runs of small periods show when
the words are compared with those a few places on.  For longer periods, one
dyadic scale after the other, positions are picked by the least hash of the
words that follow, so equal surroundings pick alike: a run of period p holds a
picked position and the same one p words on.  Two picked positions with equal
contexts therefore propose their distance as a period.  Inside regions that a
much smaller period already explains, positions would propose too much and are
left out; what that could hide is proposed by the ends of these regions.  Each
proposal is then extended word by word, by names that equal blocks share, so
no result rests on a hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.hashing import BASE, mix, text_slices, word_hashes, word_spans

#: Hash values of single bytes; upper and lower case differ.
BYTES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
#: Periods below four times the first scale are compared directly.
FIRST_SCALE = 4


def block_names(words: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... words, a number for the block from each position on; equal blocks have equal numbers.

    Blocks that occur once have negative numbers.  Only blocks whose halves
    both occur again are looked at.
    """
    levels, n, width = [], len(words), 1
    keys, alive = words, np.arange(n)
    while True:
        names = -1 - np.arange(n)
        if len(alive):
            order = np.argsort(keys, kind="stable")
            sorted_ = keys[order]
            first = np.concatenate([[True], sorted_[1:] != sorted_[:-1]])
            name = np.cumsum(first) - 1
            again = np.bincount(name)[name] > 1
            names[alive[order[again]]] = name[again]
        levels.append(names)
        alive = np.flatnonzero(names[: max(0, n - width)] >= 0)
        alive = alive[names[alive + width] >= 0]
        if not len(alive):
            return levels
        keys = names[alive] * np.int64(n) + names[alive + width]
        width *= 2


def _same_ahead(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from ``a`` and from ``b`` on are equal."""
    n, length = len(levels[0]), np.zeros(len(a), np.int64)
    for k in [len(levels) - 1, *range(len(levels) - 1, -1, -1)]:
        x, y = np.minimum(a + length, n - 1), np.minimum(b + length, n - 1)
        length += (levels[k][x] == levels[k][y]) * (np.maximum(a, b) + length < n) << k
    return length


def _same_behind(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words before ``a`` and before ``b`` are equal."""
    length = np.zeros(len(a), np.int64)
    for k in [len(levels) - 1, *range(len(levels) - 1, -1, -1)]:
        x, y = a - length - (1 << k), b - length - (1 << k)
        length += ((levels[k][np.maximum(x, 0)] == levels[k][np.maximum(y, 0)]) & (np.minimum(x, y) >= 0)) << k
    return length


def _small_periods(words: np.ndarray, least: int) -> np.ndarray:
    """Runs (start, length, period) of periods below four times the first scale."""
    found = [np.zeros((0, 3), np.int64)]
    for p in range(1, min(4 * FIRST_SCALE, len(words))):
        same = np.concatenate([[False], words[p:] == words[:-p], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, length = edges[::2], edges[1::2] - edges[::2] + p
        keep = length >= max(least, 2 * p)
        found.append(np.stack([start[keep], length[keep], np.full(keep.sum(), p)], axis=1))
    return _distinct(np.concatenate(found))


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _picked(names: np.ndarray, scale: int) -> np.ndarray:
    """Positions that have the least hash of some ``scale + 1`` neighbours; ties are all picked."""
    hashes = mix((names + len(names) + 1).astype(np.uint64) * BASE)
    if len(hashes) <= scale:
        return np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(hashes, scale + 1).min(axis=1)
    padded = np.concatenate([np.zeros(scale, np.uint64), least, np.zeros(scale, np.uint64)])
    return np.flatnonzero(np.lib.stride_tricks.sliding_window_view(padded, scale + 1).max(axis=1) == hashes)


def _proposals(levels: list[np.ndarray], level: int, known: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (position, period) for periods of 4 to 8 times the scale ``2 ** level``."""
    scale, n = 1 << level, len(levels[0])
    low, high, contexts = 4 * scale, 8 * scale, levels[level + 1]
    regions = known[(known[:, 2] <= scale // 4) & (known[:, 1] >= 2 * scale)]
    start, end, period = regions[:, 0], regions[:, 0] + regions[:, 1], regions[:, 2]
    covered = np.zeros(n + 1, np.int64)
    np.add.at(covered, start, 1)
    np.add.at(covered, end - 2 * scale + 1, -1)
    at = _picked(levels[level], scale)
    at = at[(contexts[at] >= 0) & (np.cumsum(covered)[at] == 0)]
    at = at[np.argsort(contexts[at], kind="stable")]
    names, lag = contexts[at], 1
    while lag < len(at):
        apart = np.where(names[lag:] == names[:-lag], at[lag:] - at[:-lag], high)
        if not (apart < high).any():
            break
        keep = (apart >= low) & (apart < high)
        yield at[:-lag][keep], apart[keep]
        lag += 1
    for step in (1, 2):  # regions of one small period, one after the other
        a, b = np.arange(len(regions))[:-step], np.arange(len(regions))[step:]
        alike = period[a] == period[b]
        a, b = a[alike], b[alike]
        yield end[a] - 1, end[b] - end[a]
        yield start[a], start[b] - start[a]
        for x, y in zip(a, b):
            if start[y] <= end[x]:  # every period for which a run has its middle where they meet
                p = np.arange(low, min(high, regions[x, 1] + 2 * period[x], regions[y, 1] + 2 * period[y]) + 1)
                first = start[y] - p + period[y]
                p, first = p[first >= 0], first[first >= 0]
                yield first, p


def find_runs(words: np.ndarray, least: int = 12) -> np.ndarray:
    """All runs (start, length, period) in a sequence of numbers, ordered by start and period.

    A run is a stretch of at least ``least`` numbers and two periods that
    can't be made longer; the period is its smallest one.
    """
    runs = _small_periods(words, least)
    levels = block_names(words)
    level = FIRST_SCALE.bit_length() - 1
    while level + 1 < len(levels):
        found = [runs]
        for at, period in _proposals(levels, level, runs):
            fits = (period >= 4 << level) & (period < 8 << level) & (at + period < len(words))
            at, period = at[fits], period[fits]
            behind, ahead = _same_behind(levels, at, at + period), _same_ahead(levels, at, at + period)
            keep = (behind + ahead >= period) & (behind + ahead + period >= least)
            found.append(np.stack([at - behind, behind + ahead + period, period], axis=1)[keep])
        runs = _distinct(np.concatenate(found))
        level += 1
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch["text"]):
                first, last = word_spans(data, offsets)
                hashes, bounds = word_hashes(data, offsets, BYTES)
                texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                # a word's number tells its text as well, so no run reaches into the next text
                order = np.lexsort((hashes, texts))
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (texts[order][1:] != texts[order][:-1])
                words = np.empty(len(hashes), np.int64)
                words[order] = np.cumsum(new)
                runs = find_runs(words, least)
                own = texts[runs[:, 0]]
                # words behind the first period of some run go, each with the space before it
                gone = np.zeros(len(words) + 1, np.int64)
                np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
                np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
                kept = np.flatnonzero(np.cumsum(gone)[:-1] == 0)
                left, edge = data.copy(), np.zeros(len(data) + 1, np.int64)
                spaced = kept[np.diff(texts[kept], prepend=-1) == 0]
                left[first[spaced] - 1] = 32
                begins = first[kept] - np.isin(kept, spaced, assume_unique=True)
                np.add.at(edge, begins, 1)
                np.add.at(edge, last[kept] + 1, -1)
                stays = np.cumsum(edge)[:-1] > 0
                ends = np.concatenate([[0], np.cumsum(stays)])[offsets]
                count = len(offsets) - 1
                rows = pa.StructArray.from_arrays([pa.array(c) for c in (runs[:, 0] - bounds[own], runs[:, 1], runs[:, 2])], names=["start", "length", "period"])
                starts = np.concatenate([[0], np.cumsum(np.bincount(own, minlength=count))])
                text = pa.Array.from_buffers(pa.large_string(), count, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(left[stays].tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, count), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), rows), text.cast(pa.string())], names=["doc_id", "runs", "collapsed"]
                )

    return run


def periodic_runs(docs: DataFrame, least: int = 12, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every periodic run of words in each text, and the text with each run cut to its first period.

    Words are separated by spaces and the control characters tab to carriage
    return.  Returns one row per input row: doc_id, runs (a list of start, length
    and period in words, by start, then period; words count from 0) and
    collapsed (the words that stay, joined by one space).  Null and empty texts
    have no runs and an empty rest.  Texts are searched one slice of about a
    megabyte at a time; a longer text is a slice of its own.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_search(least), f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
