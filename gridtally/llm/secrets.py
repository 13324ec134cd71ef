"""Finds credentials in texts; a random forest removes false positives."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.work import saved, text_key

#: A run of at least 12 letters, digits and + / _ . @ - that holds a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.@-])(?=[A-Za-z+/_.@-]*[0-9])[A-Za-z0-9+/_.@-]{11,}[A-Za-z0-9+/_-]={0,2}")
#: Words near a value that speak of credentials.
SPEAKING = re.compile(r"(?i)passw|pwd|secret|token|api.?key|access.?key|auth|credential|bearer|private")
#: A value assigned to such a word, in quotes or up to white space, whatever it looks like.
ASSIGNED = re.compile(
    r"(?i)(?:passw|pwd|secret|token|api.?key|access.?key|auth|credential|bearer|private)[\w-]{0,20}[\"']?\s{0,3}(?::=|=>|[:=])\s{0,3}"
    r"(?:\"([^\"\n]{4,200})\"|'([^'\n]{4,200})'|([^\s\"']{3,200}[^\s\"'.,;:!?)\]}]))"
)
FEATURES = ("size", "turns", "digits", "capitals", "hexadecimal", "variety", "covered", "path", "address", "speaking", "assigned", "quoted")


def describe(value: str, before: str, after: str, words: frozenset[str]) -> list[float]:
    """The features of a candidate, given the text around it and a dictionary of common words."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "o" for c in value]
    n = len(value)
    low, covered, k = value.lower(), 0, 0
    while k < n:
        size = next((s for s in range(min(12, n - k), 2, -1) if low[k : k + s] in words), 0)
        covered += size
        k += size or 1
    return [
        float(n), sum(a != b for a, b in zip(kinds, kinds[1:])) / n, kinds.count("d") / n, kinds.count("u") / n,
        sum(c in "0123456789abcdef" for c in low) / n, len(set(value)) / n, covered / n,
        float("/" in value or before.endswith(("/", "\\"))), float("@" in value or value.count(".") > 1),
        float(bool(SPEAKING.search(before))), float(bool(re.search(r"[=:]\s*[\"']?$", before))), float(after[:1] in ("'", '"') and after != ""),
    ]


def places(text: str) -> list[tuple[int, int]]:
    """Where the candidates of a text start and end: long strings with digits, and all values assigned to a speaking word."""
    assigned = [m.span(m.lastindex) for m in ASSIGNED.finditer(text)]
    found, k = [], 0
    for m in CANDIDATE.finditer(text):
        while k < len(assigned) and assigned[k][1] <= m.start():
            k += 1
        # a part of an assigned value is not a candidate of its own
        if k == len(assigned) or m.end() <= assigned[k][0]:
            found.append(m.span())
    return sorted(found + assigned)


def common_words(docs: DataFrame, most: int = 5000, text: str = "text") -> frozenset[str]:
    """The ``most`` words of 3 to 12 letters that the largest number of texts hold, counted over all texts."""
    own = F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))
    words = docs.select(F.explode(own).alias("word")).where("length(word) between 3 and 12").groupBy("word").count()
    return frozenset(r.word for r in words.where("count > 1").orderBy(F.desc("count"), "word").limit(most).collect())


def made_up_findings(spark: SparkSession, words: frozenset[str], count: int = 4000) -> DataFrame:
    """Labelled candidates in generated statements: credentials of many kinds, and harmless values that look or sit alike.

    They teach the forest what no known format tells, such as chosen passwords.
    """
    pick, known = random.Random(11), sorted(words) or ["word"]
    letters, marks = string.ascii_letters + string.digits, "!#$%&*+-?@^_~"
    some = lambda alphabet, low, high: "".join(pick.choices(alphabet, k=pick.randint(low, high)))
    name = lambda: pick.choice(["password", "passwd", "db_password", "secret", "client_secret", "token", "auth_token", "api_key", "access_key"])
    secrets = [
        lambda: pick.choice(known).capitalize() + some(string.digits, 2, 4),
        lambda: pick.choice(known) + some(string.digits, 1, 4) + some(marks, 1, 2),
        lambda: pick.choice("_.+").join(pick.choices(known, k=pick.randint(2, 4))) + some(string.digits, 1, 4),
        lambda: some(letters + marks, 8, 20),
        lambda: some(string.ascii_lowercase, 12, 24),
        lambda: some(letters, 16, 64),
        lambda: some("0123456789abcdef", 16, 64),
    ]
    harmless = [
        lambda: (name(), pick.choice(known)),
        lambda: (name(), " ".join(pick.choices(known, k=pick.randint(2, 5)))),
        lambda: (name(), pick.choice(["null", "None", "true", "false", "required", "optional", "string", "****", "<password>", "${PASSWORD}", "changeme_here"])),
        lambda: ("path", "/" + "/".join(pick.choices(known, k=4)) + some(string.digits, 1, 3)),
        lambda: ("url", "www." + pick.choice(known) + ".example.com/" + some(string.digits, 2, 8)),
        lambda: ("file", "_".join(pick.choices(known, k=3)) + some(string.digits, 1, 8)),
        lambda: ("number", some(string.digits, 12, 20)),
    ]
    rows = []
    for k in range(count):
        key, value = (name(), pick.choice(secrets)()) if k % 2 else pick.choice(harmless)()
        mark, sign = pick.choice(["", '"', "'"]) if " " not in value else '"', pick.choice([" = ", "=", ": "])
        rows.append((k, f"{' '.join(pick.choices(known, k=4))} {key}{sign}{mark}{value}{mark} {pick.choice(known)}"))
    statements = spark.createDataFrame(rows, "doc_id long, text string")
    return candidates(statements, words).withColumn("label", (F.col("doc_id") % 2).cast("double"))


def candidates(docs: DataFrame, words: frozenset[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every candidate of every text: doc_id, text_key, start and length in characters, value and features."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, value in enumerate(batch["text"]):
                whole = value.as_py() or ""
                for start, end in places(whole):
                    found = describe(whole[start:end], whole[max(0, start - 30) : start], whole[end : end + 1], words)
                    rows.append((row, start, end - start, whole[start:end], *found))
            columns = list(zip(*rows)) or [[]] * (4 + len(FEATURES))
            at = pa.array(columns[0], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(at), batch["text_key"].take(at), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.string()), *[pa.array(c, pa.float64()) for c in columns[4:]]],
                names=["doc_id", "text_key", "start", "length", "value", *FEATURES],
            )

    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_key(F.col(text)).alias("text_key"), F.col(text).alias("text"))
    return own.mapInArrow(run, "doc_id long, text_key long, start long, length long, value string, " + ", ".join(f"{f} double" for f in FEATURES))


def credential_format() -> Column:
    """Whether the format of a candidate alone shows that it is a credential."""
    value = F.col("value")
    secret = value.rlike(r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abprs]-[0-9A-Za-z-]{20,}|sk-[0-9A-Za-z]{32,})$")
    return secret | (value.rlike(r"^[0-9a-fA-F]{16,}$") & value.rlike("[a-fA-F]") & (F.col("speaking") > 0) & (F.col("assigned") > 0))


def label_by_format(found: DataFrame) -> DataFrame:
    """Labels the candidates whose format alone settles the matter: 1 a credential, 0 harmless."""
    value = F.col("value")
    harmless = value.rlike(r"^[0-9._/+-]+$") | value.rlike(r"^[^@]+@[^@]+\.[A-Za-z]+$") | value.rlike(r"^(www\.|//|[a-z-]+(\.[a-z0-9-]+)+/)")
    return found.withColumn("label", F.when(credential_format(), 1.0).when(harmless, 0.0)).where("label is not null")


def train_forest(labelled: DataFrame, at_most: int = 20_000, trees: int = 30, depth: int = 6) -> PipelineModel | None:
    """Fits the forest on labelled candidates: of each class all, or ``at_most`` picked by the hash of their value.

    Picked rows weigh as much as their whole class, so scores remain
    probabilities.  None when all candidates are of one class.
    """
    sizes = {r.label: r["count"] for r in labelled.where("label in (0, 1)").groupBy(F.col("label").cast("int").alias("label")).count().collect()}
    if len(sizes) < 2:
        return None
    order = F.xxhash64("value", "text_key", "start")
    harmless, secret = (
        labelled.where(F.col("label") == k).orderBy(order).limit(at_most).select(F.col("label").cast("double").alias("label"), F.lit(max(1.0, sizes[k] / at_most)).alias("weight"), *FEATURES)
        for k in (0, 1)
    )
    rows = saved(harmless.union(secret), "labelled")
    shape = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(labelCol="label", weightCol="weight", numTrees=trees, maxDepth=depth, seed=7)
    return PipelineModel([shape, forest.fit(shape.transform(rows))])


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every candidate of every text, with the probability that it is a credential.

    ``labelled`` holds reviewed findings with a ``label`` and the feature
    columns; by default, the forest learns from generated statements, and from
    the candidates that known formats of credentials and of harmless values
    settle.  Returns doc_id, text_key, start
    and length (in characters), score, and secret (a score of 0.5 or more).
    Repeated rows have findings each; null and empty texts have none.  When
    all labels are of one class, known formats of credentials score 1 and all
    else 0.
    """
    words = common_words(docs, text=text)
    found = saved(candidates(docs, words, doc_id, text), "candidates")
    if labelled is None:
        labelled = label_by_format(found).unionByName(made_up_findings(docs.sparkSession, words))
    model = train_forest(labelled)
    scored = found.withColumn("score", credential_format().cast("double")) if model is None else model.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "text_key", "start", "length", "score", (F.col("score") >= 0.5).alias("secret"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Replaces every credential in the texts by ``mark``; all rows and columns stay."""
    spans = scan_secrets(docs, doc_id=doc_id, text=text).where("secret")
    spans = spans.distinct().groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("spans"))
    spans = spans.toDF("secret doc", "secret text", "secret spans")
    hits = docs.join(spans, F.col(doc_id).cast("long").eqNullSafe(F.col("secret doc")) & (text_key(F.col(text)) == F.col("secret text")), "left")
    # the text between the spans, and a mark after each but the last part
    old, none = F.col(text), F.struct(F.lit(1).cast("long").alias("at"), F.lit("").alias("text"))
    cut = F.aggregate(
        "secret spans", none,
        lambda done, s: F.struct((s["start"] + s["length"] + 1).alias("at"), F.concat(done["text"], F.substring(old, done["at"], s["start"] + 1 - done["at"]), F.lit(mark)).alias("text")),
        lambda done: F.concat(done["text"], F.substring(old, done["at"], F.length(old))),
    )
    return hits.withColumn(text, F.when(F.col("secret spans").isNotNull(), cut).otherwise(old)).select(*docs.columns)
