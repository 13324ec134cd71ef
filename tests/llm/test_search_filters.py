import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gridtally.llm.hashing import _powers
from gridtally.llm.minhash import fingerprint, likeness
from gridtally.llm.quality import BUCKETS, QualityModel, quality_score, train_quality
from gridtally.llm.secrets import FEATURES, redact_secrets, train_forest
from gridtally.llm.url_filter import judge_urls, page_text
from gridtally.llm.vector_search import top_products
from tests.llm.texts import SCHEMA, odd_docs, odd_rows, ordered


def test_search_equals_brute_force(spark):
    pick = random.Random(2)
    rows = [(k % 90, [pick.gauss(0, 1) for _ in range(12)]) for k in range(120)]
    rows += [rows[5], (200, None), (201, [1.0, None] * 6), (210, [math.nan] * 12), (220, [1.0] * 12), (230, []), (None, [0.5] * 12)]
    good = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for n, (i, v) in enumerate(good):
        if i is not None and i % 10 == 0:
            found = sorted((-sum(a * b for a, b in zip(v, w)), -1 if j is None else j) for m, (j, w) in enumerate(good) if m != n)
            want += [(i, k + 1, None if j < 0 else j, -s) for k, (s, j) in enumerate(found[:10])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert ordered(top_products(vectors, F.col("vec_id") % 10 == 0).collect()) == ordered(want)


def test_equal_texts_have_equal_fingerprints(spark):
    marked = odd_docs(spark).select("doc_id", fingerprint(F.col("text")).alias("mark"))
    rows = {r.doc_id: bytes(r.mark) for r in marked.collect()}
    assert rows[0] == rows[2] != rows[1]
    pair = spark.createDataFrame([(rows[0], rows[1], rows[4])], "a binary, b binary, c binary")
    near, far = pair.select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("c"))).first()
    assert near > 0.8 and far < 0.1


def test_quality_on_held_out_texts(spark):
    pick = random.Random(6)
    word = lambda: "".join(pick.choices("aeinorst", k=pick.randint(2, 8)))
    good = lambda: " ".join(word() for _ in range(60)).capitalize() + "."
    junk = lambda: " ".join(word().upper() + "!!" for _ in range(60))
    rows = [(k, junk() if k % 4 == 0 else good()) for k in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(200)] + [(1, None)], "doc_id long, quality int")
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality_score(train_quality(docs, labels), F.col("text"))).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[k] >= 0.3) == (k % 4 > 0) for k in range(200, 400)) >= 195
    assert not train_quality(docs, labels.where("quality = 5")).weights.any()


def test_secrets_are_hidden(spark):
    # credentials made up for the test
    pick = random.Random(8)
    key = lambda: "AKIA" + "".join(pick.choices("ABCDEFGHJK23456789", k=16))
    rows = [(k, f"some words {key()} and 10.20.{k}.40 or mail{k}@host7.example.com") for k in range(40)] + [(50, None), (51, ""), (1, "no secret")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.text) for r in redact_secrets(docs).collect()}
    assert (3, "some words [secret] and 10.20.3.40 or mail3@host7.example.com") in got
    assert {(50, None), (51, ""), (1, "no secret")} <= got and len(got) == 43


def test_texts_without_secrets_stay(spark):
    rows = [(k, f"write to mail{k}@host7.example.com or 10.20.{k}.40, call 0049-170-55501{k}") for k in range(10, 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert ordered(redact_secrets(docs).collect()) == ordered(rows)


def test_chosen_passwords_are_found(spark):
    """Credentials, made up for the test, of kinds that no known format tells."""
    pick = random.Random(8)
    words = "river stone garden window letter summer market bridge silver forest".split()
    some = lambda alphabet, n: "".join(pick.choices(alphabet, k=n))
    kinds = [
        lambda: "-".join(pick.sample(words, 2)) + some("0123456789", 2),
        lambda: some("bcdfghjk", 3) + some("aeiou", 1) + some("!$%&", 2) + some("0123456789", 4) + some("XYZ", 2),
        lambda: some("qwertyuiopasdfgh", 18),
        lambda: some("ABCDEFGHJKLMNPQRSTUVWXYZ23456789", 25),
    ]
    bad = ["hunter22", "Tr0ub4&dor!3xyz", "qwertyuiopasdfghjklz"] + [kinds[k % 4]() for k in range(200)]
    good = [f"{pick.choice(['password', 'secret', 'token'])}: {pick.choice(words)}" for _ in range(100)]
    good += [f"see /usr/{pick.choice(words)}/{pick.choice(words)}{k} or write to {pick.choice(words)}{k}@mail.example.org" for k in range(100)]
    lead = lambda: " ".join(pick.choices(words, k=8))
    rows = [(k, f'{lead()} {pick.choice(["password", "api_key", "client-secret"])} = "{v}" {lead()}') for k, v in enumerate(bad)]
    rows += [(1000 + k, f"{lead()} {v} {lead()}") for k, v in enumerate(good)]
    hidden = {r.doc_id for r in redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where("text like '%[secret]%'").collect()}
    found = sum(k < 1000 for k in hidden)
    assert {0, 1, 2} <= hidden and found >= 0.95 * len(bad) and found >= 0.97 * len(hidden)


def test_forest_learns_from_rare_secrets(spark):
    found = spark.range(3000).select(
        F.when(F.col("id") % 1000 == 0, 1.0).otherwise(0.0).alias("label"), F.col("id").cast("string").alias("value"), F.lit(1).alias("text_key"), F.lit(0).alias("start"),
        *[(F.col("id") % 1000 == 0).cast("double").alias(f) for f in FEATURES],
    )
    model = train_forest(found, at_most=50)
    assert model is not None
    assert {r.label for r in model.transform(found).where("prediction = 1").select("label").collect()} == {1.0}


def test_url_rules_and_templates(spark):
    urls = ["http://A.Example.net/en/1?x", "https://b.example.net/de/2#y", "x://example.com/de/", "http://example.com/de", "nothing", None, "http://c.org/fr/a?b", "http://host", "http://notexample.com/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]).collect()}
    assert got == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("b.example.net", "/de/2", "net/", "block"),
        2: ("example.com", "/de/", "example.com/de/", "block"), 3: ("example.com", "/de", None, "allow"), 4: ("", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("c.org", "/fr/a", "org/fr/", "allow"), 7: ("host", "", None, "allow"), 8: ("notexample.com", "/de/", None, "allow"),
    }


def test_few_blocked_pages_leave_their_host_alone(spark):
    urls = [f"http://{host}.example.com/{part}/{k}" for host, n in (("a", 3), ("b", 7)) for part, m in (("de", n), ("it", 400)) for k in range(m)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = judge_urls(pages, ["example.com/de/"], []).groupBy("rule", "verdict").count().collect()
    assert {tuple(r) for r in got} == {("example.com/de/", "block", 10), (None, "allow", 800)}


def plain_templates(pages, levels=4, least_share=0.02, least_count=5, doubt=0.05, prior=0.75, weight=4.0):
    """The template and purity of each (host, path, label), one host and branch at a time."""
    chance, out = math.sqrt(math.log(2 / doubt) / 2), {}

    def grow(host, template, members, level):  # members: (row, remaining parts)
        ended = [m for m in members if level == levels or len(m[1]) <= level]
        if ended:
            out.update({k: (host, template) for k, _ in ended})
        going, branches = [m for m in members if m not in ended], {}
        for k, parts in going:
            branches.setdefault(parts[level], []).append((k, parts))
        known = lambda some: [pages[k][2] for k, _ in some if pages[k][2] is not None]
        merged = []
        for part, own in branches.items():
            mine, others = known(own), known([m for m in going if m[1][level] != part])
            stays = False
            if mine and len(own) >= max(least_count, len(going) * least_share):
                rest = sum(others) / len(others) if others else prior
                room = chance * (1 / math.sqrt(len(mine)) + (1 / math.sqrt(len(others)) if others else 0))
                stays = abs(sum(mine) / len(mine) - rest) > room
            if stays:
                grow(host, f"{template}/{part}", own, level + 1)
            else:
                merged += own
        if merged:
            grow(host, template + "/*", merged, level + 1)

    for host in {p[0] for p in pages}:
        split = lambda path: path.removeprefix("/").split("/", levels - 1)
        grow(host, "", [(k, split(p[1])) for k, p in enumerate(pages) if p[0] == host], 0)
    labels = {}
    for k, key in out.items():
        labels.setdefault(key, []).extend([pages[k][2]] if pages[k][2] is not None else [])
    return {k: (key[1], (sum(labels[key]) + weight * prior) / (len(labels[key]) + weight)) for k, key in out.items()}


def test_templates_learn_from_pages(spark):
    """Some branches hold mostly bad pages; a third of the labels is held out and checks the verdicts."""
    pick, pages, truth = random.Random(3), [], []
    for k in range(1500):
        host, topic = pick.choice(["a.org", "b.org", "c.org"]), pick.choice(["news", "offers", "forum", str(k)])
        path = f"/{topic}/{pick.choice(['x', 'y'])}/{k}/p/q" if k % 7 else f"/{topic}"
        bad = 0.95 if topic == "offers" or (host, topic) == ("b.org", "forum") else 0.05
        truth.append(int(pick.random() > bad))
        pages.append((host, path, truth[-1] if k % 3 else None))
    rows = [(k, f"http://{host}{path}?q", label, "x") for k, (host, path, label) in enumerate(pages)]
    df = spark.createDataFrame(rows, "page_id long, url string, label int, template string")
    got = {r.page_id: r for r in judge_urls(df, [], [], label="label").collect()}
    want = plain_templates(pages)
    assert {k: (r.template, round(r.purity, 9)) for k, r in got.items()} == {k: (t, round(p, 9)) for k, (t, p) in want.items()}
    held_out = range(0, 1500, 3)
    right = sum((got[k].verdict == "allow") == truth[k] for k in held_out)
    assert right >= 0.9 * len(held_out) > sum(truth[k] for k in held_out) + 50
    copies = judge_urls(df.union(df), [], [], label="label")
    assert copies.count() == 3000 and judge_urls(df.limit(0), ["a/"], []).count() == 0


def test_text_of_pages(spark):
    pages = ["<nav>menu</nav><ARTICLE id=1><h1>A</h1><script>x = '</p>';</script>b<!-- c -->\n</article>end", "<p>no article</p>", "", None, "plain < text"]
    got = [r[0] for r in spark.createDataFrame([(p,) for p in pages], "html string").select(page_text(F.col("html"))).collect()]
    assert [g and g.split() for g in got] == [["A", "b"], ["no", "article"], "", None, ["plain", "<", "text"]]


def test_scoring_many_texts_needs_little_memory():
    texts = pa.array(["plain words of a text, " * 100] * 4000)
    model = QualityModel(np.zeros(BUCKETS + 1), 1.0, 0.0)
    _powers.cache_clear()
    tracemalloc.start()
    model.scores(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000
