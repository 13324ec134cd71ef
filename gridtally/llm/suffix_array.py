"""Suffix arrays by induced sorting, in numpy."""

from __future__ import annotations

import numpy as np


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, int]:
    order = np.argsort(keys)
    own = keys[order]
    names = np.zeros(len(keys), np.int64)
    names[order] = np.concatenate([[0], np.cumsum(own[1:] != own[:-1])]) if len(keys) else []
    return names, int(names.max(initial=-1)) + 1


def _sort_reduced(names: np.ndarray, kinds: int) -> np.ndarray:
    """Order of all suffixes of a string of names: as many neighbours as fit one number are merged and renamed, recursively."""
    n, reach = len(names), 1
    while kinds < n:
        bits = kinds.bit_length()
        merged = names + 1
        for k in range(1, max(2, 63 // bits)):
            merged <<= bits
            merged[: max(0, n - k * reach)] += names[k * reach :] + 1
        names, kinds = _ranked(merged)
        reach *= max(2, 63 // bits)
    order = np.empty(n, np.int64)
    order[names] = np.arange(n)
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte string in their order.

    Suffixes are classified as smaller (S) or larger (L) than the next one.
    The leftmost S suffixes of each run are sorted by the substrings between
    them, recursively; their order induces that of the L suffixes in one scan
    over the buckets, and that in turn the order of the S suffixes.  A bucket
    is induced at once for each run length of its letter, not entry by entry.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    t = text.astype(np.int16) + 1
    # S where the next different letter is larger; the end counts as smallest
    change = np.flatnonzero(t[1:] != t[:-1])
    run_end = np.append(change, n - 1)
    rises = np.append(t[change + 1] > t[change], False)
    small = np.repeat(rises, np.diff(run_end, prepend=-1))
    first = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    starts = np.concatenate([[0], np.cumsum(np.bincount(t, minlength=258))])

    if len(first):
        # name the substrings from each leftmost S to the next one, six letters at a time
        ends = np.append(first[1:], n - 1)
        names, kinds = np.zeros(len(first), np.int64), 1
        padded = np.concatenate([t, np.zeros(8, np.int64)])
        left, at = np.arange(len(first)), 0
        while len(left):
            word = np.zeros(len(left), np.int64)
            for k in range(at, at + 6):
                place = first[left] + k
                word = word * 512 + np.where(place <= ends[left], padded[np.minimum(place, n)] * 2 + small[np.minimum(place, n - 1)], 0)
            keys = np.zeros(len(first), np.int64)
            keys[left] = _ranked(word)[0] + 1
            names, kinds = _ranked(names * (len(left) + 2) + keys)
            at += 6
            left = left[ends[left] - first[left] >= at]
        first = first[_sort_reduced(names, kinds)]

    order = np.full(n, -1, np.int64)

    def induce(letters, larger: bool, seeds: np.ndarray) -> None:
        """Places the suffixes in front of sorted ones, at the heads (L) or tails (S) of their buckets."""
        head = starts[:-1].copy() if larger else starts[1:].copy()
        seed_at = np.searchsorted(t[seeds], np.arange(259)) if larger else None

        def put(found: np.ndarray) -> None:
            found = found[found >= 0]
            found = found[small[found] != larger]
            by = np.argsort(t[found], kind="stable")
            found, own = found[by], t[found[by]]
            place = np.arange(len(found)) - np.searchsorted(own, own)
            order[head[own] + place if larger else head[own] - 1 - place] = found
            head[:] += np.bincount(own, minlength=258) * (1 if larger else -1)

        if larger:
            put(np.array([n - 1]))
        for c in letters:
            done = starts[c] if larger else starts[c + 1]
            while done != head[c]:  # each pass adds those in front of the last pass
                now = head[c]
                put(order[done:now] - 1 if larger else order[now:done][::-1] - 1)
                done = now
            if larger:
                put(seeds[seed_at[c] : seed_at[c + 1]] - 1)
            else:
                own = order[starts[c] : starts[c + 1]]
                put(own[: np.count_nonzero((own >= 0) & ~small[own])][::-1] - 1)

    present = np.unique(t)
    induce(present, True, first)
    induce(present[::-1], False, first)
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For every position, the longest prefix its suffix shares with the one sorted before it.

    In text order, a value is at least the last one less one, and exactly
    that where both suffixes follow the same letter.  Only the other ones are
    compared, eight bytes at a time.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    i = np.arange(n)
    same = np.zeros(n, bool)
    both = (i > 0) & (before > 0)
    same[both] = text[i[both] - 1] == text[before[both] - 1]
    own = np.flatnonzero(~same)
    length = np.zeros(n, np.int64)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded[: n + 1].view(np.uint8), (n + 1, 8), (1, 1))
    left = own[before[own] >= 0]
    while len(left):
        a, b = left + length[left], before[left] + length[left]
        room = n - np.maximum(a, b)
        unlike = words[np.minimum(a, n)] != words[np.minimum(b, n)]
        step = np.minimum(np.where(unlike.any(axis=1), unlike.argmax(axis=1), 8), room)
        length[left] += step
        left = left[step == 8]
    last = np.maximum.accumulate(np.where(same, -1, i))
    return np.where(same, length[last] - (i - last), length)
