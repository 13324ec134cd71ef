"""Periodic runs against a search of every period."""

import re

import numpy as np

from gridtally.llm.runs import find_runs, periodic_runs
from hypothesis import given, settings
from hypothesis import strategies as st


def every_run(words, least=12):
    """Compares the words at every distance; a stretch counts with its smallest period."""
    found = {}
    for p in range(1, len(words)):
        start = None
        for i in range(len(words) - p + 1):
            same = i + p < len(words) and words[i] == words[i + p]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start + p >= max(least, 2 * p):
                    found.setdefault((start, i - start + p), p)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def check(words):
    got = [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()]
    assert sorted(got) == every_run(words)


def fibonacci(n):
    a, b = [1], [1, 2]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def test_known_sequences():
    check([])
    check([1])
    check([1] * 300)
    check(fibonacci(700))
    check([bin(i).count("1") % 2 for i in range(1024)])  # has squares, but no third repetition
    for k, end in ((40, [1]), (33, [2]), (17, [1, 1]), (64, [])):
        block = [1, 2] * k + end
        check(block + block)
        check([9] + block + block + block[:7] + [8])
        check([1, 2, 1] * k + [1, 2, 1, 1] * k)
        check(([1] * k + [2]) * 4 + [1] * (2 * k))


@settings(max_examples=300, deadline=None)
@given(st.data())
def test_random_pieces(data):
    """Sequences glued from repeated pieces of few letters: the hardest case."""
    words = []
    for _ in range(data.draw(st.integers(1, 6))):
        piece = data.draw(st.lists(st.integers(1, 3), min_size=1, max_size=30))
        if data.draw(st.booleans()) and words:
            size = data.draw(st.integers(1, len(words)))
            piece = words[-size:]
        words += (piece * data.draw(st.integers(1, 30)))[: data.draw(st.integers(1, 200))]
    check(words[:600])


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = every_run(words)
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def test_texts(spark):
    random = np.random.default_rng(4)
    texts = [None, "", "  \n\t", "a", " A a " * 20, "x y " * 9 + "\r\nx Ü z " * 8, "one two three"]
    for _ in range(60):
        piece = " ".join(random.choice(["so", "So", "und", " ", "\U0001f600", "x" * 50], random.integers(1, 25)))
        texts.append("\t".join([str(random.integers(99)), *[piece] * random.integers(1, 6), piece[: len(piece) // 2]]))
    texts += [texts[8]] * 3 + [" ".join(["long", "text"] * 120 + [str(i) for i in range(300)])]
    rows = [(i if i % 9 else None, t, "x") for i, t in enumerate(texts)]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    found = [(r.doc_id, [(x.start, x.length, x.period) for x in r.runs], r.collapsed) for r in got]
    want = [(i, *plain(t)) for i, t, _ in rows]
    assert sorted(map(repr, found)) == sorted(map(repr, want))
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
