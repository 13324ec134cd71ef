"""Texts made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, start string"


def odd_rows():
    """Copies, near copies, a shared passage, and rows that are null, empty, repeated or very long."""
    pick = random.Random(4)
    words = ["".join(pick.choices("abdeghilmnorstuö", k=pick.randint(2, 9))) for _ in range(400)]
    say = lambda n: " ".join(pick.choices(words, k=n))
    base, passage = say(120), say(90)
    near = base.split()
    near[60] = "changed"
    texts = [base, " ".join(near), base, base.upper(), say(130), say(40) + " " + passage + " " + say(30), passage + "\n" + say(50)]
    texts += ["", None, " \n\t", "one two", "One  two", "five words are in here", say(20_000), "ab" * 700, "x y " * 300, "é" * 450 + say(5)]
    rows = [(k, t, "en", "s", 0, "mine", "own") for k, t in enumerate(texts)]
    return rows + [rows[4], (None, texts[5], None, None, None, None, None), (3, "another text under id three", None, None, None, None, None)]


def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=str)
