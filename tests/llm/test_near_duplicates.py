import random

from pyspark.sql import functions as F

from gridtally.llm.components import connected_components
from gridtally.llm.minhash import minhash_groups
from gridtally.llm.ngram_join import ngram_groups, one_per_group
from tests.llm.texts import SCHEMA, odd_docs, odd_rows, ordered


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(rows):
    sets, group = [shingles(r[1]) for r in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    low = {}
    for r, g in zip(rows, group):
        if r[0] is not None:
            low[g] = min(low.get(g, r[0]), r[0])
    return ordered((r[0], len(s), None if r[0] is None else low[g]) for r, s, g in zip(rows, sets, group))


def test_groups_equal_brute_force(spark):
    assert ordered(ngram_groups(odd_docs(spark)).collect()) == brute_groups(odd_rows())


def test_one_row_of_each_group_stays(spark):
    docs = odd_docs(spark)
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 0 in ids and not {1, 2, 3} - {3} & set(ids) and ids.count(4) == 1 and {7, 8, 9} <= set(ids)


def test_empty_table(spark):
    assert ngram_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fingerprint_groups_find_the_same(spark):
    want = {r[0]: r[2] for r in brute_groups(odd_rows()) if r[0] not in (None, 3)}
    got = {r.doc_id: r.component_id for r in minhash_groups(odd_docs(spark)).collect() if r.doc_id in want}
    assert got == want


def test_fingerprint_groups_among_texts_with_a_common_part(spark):
    # two texts of a pair reach 0.78, all others 0.70
    pick = random.Random(9)
    say = lambda n: " ".join("".join(pick.choices("abdeghilmnorst", k=7)) for _ in range(n))
    common, rows = say(164), []
    for k in range(0, 400, 2):
        pair = say(10)
        rows += [(k, f"{common} {pair} {say(24)}"), (k + 1, f"{common} {pair} {say(24)}")]
    got = minhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(k, k - k % 2) for k in range(400)}


def test_components_of_a_chain(spark):
    edges = spark.range(30).select((F.col("id") * 7 % 31).alias("a"), ((F.col("id") + 1) * 7 % 31).alias("b"))
    assert {tuple(r) for r in connected_components(edges).collect()} == {(k, 0) for k in range(31)}
