"""Near-vector groups and vector codes against plain computations."""

import hashlib
import math

import numpy as np
import pytest

from gridtally.llm.vector_codes import nearest_entries, vector_codes
from gridtally.llm.vector_groups import SHARE, code_words, exceeded_filters, near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def rows_with_copies(seed=5, n=400, width=24):
    """Random vectors; a third are near copies of one, others come in pairs or twice."""
    random, rows = np.random.default_rng(seed), []
    hot = random.standard_normal(width)
    for i in range(n):
        if i % 3 == 0:
            v = hot + random.standard_normal(width) * 0.1 * (i % 4)
        elif i % 7 == 0:
            v = np.array(rows[-1][1]) * 3
        else:
            v = random.standard_normal(width)
        rows.append((i, np.float32(v).tolist(), i % 2 if i % 3 else 1, "x"))
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * width, [nan] + [1.0] * (width - 1), [inf] * width, [None] * width, [1.0, 2.0], [1.0, 2.0]]
    rows += [(n + k, v, 1, None) for k, v in enumerate(odd)]
    return rows + [(900, rows[0][1], None, "x"), (901, rows[0][1], None, "x"), rows[0], (None, rows[0][1], 1, "x")]


def linked(rows, least):
    def good(r):
        return r[2] is not None and r[1] and all(c is not None and math.isfinite(c) for c in r[1]) and any(r[1])

    units = [np.array(r[1], float) / np.linalg.norm(np.array(r[1], float)) if good(r) else None for r in rows]
    near = [[j for j in range(len(rows)) if j != i and units[i] is not None and units[j] is not None and len(units[i]) == len(units[j]) and rows[i][2] == rows[j][2] and units[i] @ units[j] >= least] for i in range(len(rows))]
    out = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            for j in near[todo.pop()]:
                if j not in seen:
                    seen.add(j), todo.append(j)
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        out.append((rows[i][0], len(near[i]), min(ids) if rows[i][0] is not None else None))
    return out


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("gridtally.llm.vector_groups.BLOCK", 16)  # crowded filters are cut into many blocks
    rows = rows_with_copies()
    got = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    want, order = linked(rows, 0.93), lambda r: tuple((x is None, x or 0) for x in r)
    found = sorted([(r.vec_id, r.n_links, r.component_id) for r in got], key=order)
    want = sorted(want, key=order)
    assert [(a, c) for a, _, c in found] == [(a, c) for a, _, c in want]
    assert all(a[1] <= b[1] for a, b in zip(found, want))
    assert sum(a[1] for a in found) >= 0.995 * sum(b[1] for b in want)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got if r.vec_id is not None)


def test_near_vectors_of_an_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert vector_codes(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("words", [64, 256])
def test_few_linked_pairs_share_no_filter(words):
    random, n, width = np.random.default_rng(3), 4000, 64
    x, z = random.standard_normal((2, n, width))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    z -= (z * x).sum(axis=1, keepdims=True) * x
    z /= np.linalg.norm(z, axis=1, keepdims=True)
    codes = code_words(width, words)
    for cosine, recall in ((0.93, 0.993), (0.96, 0.999)):
        sides = [set(zip(*map(list, exceeded_filters(v, codes)))) for v in (x, cosine * x + math.sqrt(1 - cosine**2) * z)]
        assert len({row for row, _ in sides[0] & sides[1]}) >= recall * n


def test_listed_filters_are_those_that_exceed(spark):
    vectors = np.random.default_rng(1).standard_normal((50, 10))
    codes = code_words(10, 16)
    scores = np.stack([(vectors[:, :5] @ a) + (vectors[:, 5:] @ b) for a in codes[0] for b in codes[1]], axis=1)
    want = set(zip(*map(list, np.nonzero(scores >= SHARE * scores.max(axis=1, keepdims=True)))))
    assert set(zip(*map(list, exceeded_filters(vectors, codes)))) == want


def test_nearest_entries_equal_a_full_search():
    random = np.random.default_rng(2)
    for size in (1, 3, 64):
        for spread in (2, 300):  # few values make many ties
            points, entries = random.integers(-spread, spread, (500, 4)), random.integers(-spread, spread, (size, 4))
            apart = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
            number, least = nearest_entries(points, entries)
            assert (number == apart.argmin(axis=1)).all() and (least == apart.min(axis=1)).all()


def plain_codes(rows, parts=16):
    kept = sorted([r for r in rows if r[1] and len(r[1]) == 24 and all(c is not None and math.isfinite(c) for c in r[1])], key=lambda r: (r[0] is None, r[0] or 0))
    whole = np.floor(np.array([r[1] for r in kept], float) * 256).astype(int)
    split = np.array_split(whole, parts, axis=1)
    books = [p[:64].copy() for p in split]
    def assign():
        apart = [((p[:, None] - b[None]) ** 2).sum(axis=2) for p, b in zip(split, books)]
        return [a.argmin(axis=1) for a in apart], sum(a.min(axis=1) for a in apart)
    for _ in range(2):
        for k, own in enumerate(assign()[0]):
            for e in set(own.tolist()):
                books[k][e] = [int(s) // int((own == e).sum()) for s in split[k][own == e].sum(axis=0)]
    numbers, errors = assign()
    total = {}
    for r, e in zip(kept, errors):
        total[r[2]] = total.get(r[2], 0) + int(e)
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel().tolist()).encode()).hexdigest()
    return [(r[0], bytes(int(n[i]) for n in numbers).hex(), int(errors[i]), total[r[2]], digest) for i, r in enumerate(kept)]


def test_vector_codes_equal_a_plain_computation(spark):
    rows = rows_with_copies()
    got = [(r.vec_id, bytes(r.code).hex(), r.error, r.label_error, r.codebooks_sha256) for r in vector_codes(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, plain_codes(rows)))
