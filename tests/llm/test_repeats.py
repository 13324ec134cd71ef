import random
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import cut_repeats
from gridtally.llm.repeats import remove_repeats, repeated_spans
from gridtally.llm.suffix_array import common_prefixes, suffix_array
from tests.llm.texts import SCHEMA, odd_docs, odd_rows, ordered


def test_suffix_arrays_equal_plain_sorting():
    pick = random.Random(3)
    for _ in range(600):
        text = bytes(pick.choices(pick.choice([b"ab", b"a", b"abc", b"\0\xffcdefgh"]), k=pick.randint(0, 60)))
        text = pick.choice([text, (text[:7] * 9)[:60]])
        order = suffix_array(np.frombuffer(text, np.uint8))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(np.frombuffer(text, np.uint8), order)
        for a, b in zip(order, order[1:]):
            n = shared[b]
            assert text[a : a + n] == text[b : b + n] and text[a + n : a + n + 1] != text[b + n : b + n + 1]


@pytest.mark.parametrize("crowded", [5000, 1])
def test_removal_equals_brute_force(spark, crowded):
    rows = [(r[0], (r[1] or "").encode()) for r in odd_rows()]
    seen = Counter(b[i : i + 400] for _, b in rows for i in range(len(b) - 399))
    want = []
    for doc, data in rows:
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 399):
            if seen[data[i : i + 400]] > 1:
                gone[i : i + 400] = True
        want.append((doc, len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone])))
    cut = remove_repeats(odd_docs(spark), crowded=crowded).collect()
    assert ordered((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in cut) == ordered(want)
    assert all(sum(s.length for s in r.removed) == r.n_removed and r.shard in ("mine", None) for r in cut)


def test_remaining_text_needs_no_second_python_step(spark):
    # made-up texts; the repeated string starts and ends within a character of two bytes
    texts = ["ä" + "é" * 300 + "b", "ö" + "é" * 300 + "c", "short", None]
    cut = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = {r.doc_id: r for r in cut.collect()}
    assert all(r.remaining == bytes(r.kept).decode("utf-8", "ignore") for r in rows.values())
    assert rows[0].n_removed >= 600 and rows[2].remaining == "short" and rows[3].remaining == ""
    plan = cut.select("remaining")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 2 and "EvalPython" not in plan


def test_pipeline_cuts_passages_of_fifty_words(spark):
    # made-up texts; the shared passage has 55 words and fewer than 400 bytes
    pick = random.Random(8)
    say = lambda n: " ".join("".join(pick.choices("abdeghilmnorst", k=5)) for _ in range(n))
    passage = say(55)
    own = [(say(40) + end, end + say(30)) for end in "xyz"]
    rows = [(k, f"{a} {passage} {b}", 0) for k, (a, b) in enumerate(own)] + [(3, say(90), 0)]
    cut = {r.doc_id: r for r in cut_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "").collect()}
    assert len(passage) < 400 and cut[3].text == rows[3][1]
    for k, (a, b) in enumerate(own):
        assert cut[k].text == a + b and cut[k].n_chars == len(a + b)


@pytest.mark.parametrize("length", [250, 40])
def test_shorter_strings_equal_brute_force(spark, length):
    pick = random.Random(9)
    shared = ["".join(pick.choices("abcdefgh ", k=n)) for n in (30, 45, 260, 400)]
    texts = ["".join(pick.choice([*shared, "".join(pick.choices("ijklmnop ", k=50))]) for _ in range(4)) for _ in range(12)]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    covered = lambda t: {j for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1 for j in range(i, i + length)}
    want = {k: "".join(c for j, c in enumerate(t) if j not in covered(t)) for k, t in enumerate(texts)}
    cut = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length).collect()
    assert {r.doc_id: r.remaining for r in cut} == want


def test_spans_do_not_grow_with_copies(spark):
    pick = random.Random(5)
    say = lambda n: " ".join("".join(pick.choices("abdeghilmnorst", k=6)) for _ in range(n))
    passage = say(100)
    copied, other = f"{say(80)} {passage} {say(80)}", f"{say(90)} {passage}"
    few, many = (
        sorted(len(r.spans) for r in repeated_spans(spark.createDataFrame([(k, copied) for k in range(n)] + [(-1, other)], "doc_id long, text string")).collect())
        for n in (2, 40)
    )
    assert len(few) == 2 and few == many


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
