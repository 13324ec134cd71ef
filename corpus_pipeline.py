"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the labels,
and returns a DataFrame that is written as Parquet and read again as the next
one's ``docs``.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.ngram_join import one_per_group
from gridtally.llm.packing import cut_documents, pack_pieces
from gridtally.llm.quality import good_documents, train_quality
from gridtally.llm.queries import vocabulary
from gridtally.llm.repeats import remove_repeats
from gridtally.llm.secrets import redact_secrets
from gridtally.llm.work import saved
from gridtally.sources.tables import table_path

#: Bytes of the shortest repeated passage that is cut: hardly any 50 words take less.
PASSAGE = 250


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Brings n_chars in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = train_quality(docs, spark.read.parquet(table_path(folder, "labels")))
    return good_documents(docs, model, 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return one_per_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of about 50 words and more that stand elsewhere too; documents that consist of them go."""
    cut = remove_repeats(docs, PASSAGE).where("n_removed = 0 or n_removed < n_bytes")
    text = F.when(F.col("n_removed") > 0, F.col("remaining")).otherwise(F.col("text"))
    return _recounted(cut.withColumn("text", text), docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials in the texts by a mark."""
    return _recounted(redact_secrets(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes the documents and packs them into sequences of 1024 tokens."""
    pieces = cut_documents(docs.select("doc_id", "text"), vocabulary("byte_bpe_50k.json"))
    return pack_pieces(pieces, per_shard=5000)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeats),
    ("secret scans", hide_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"), "zstd")
    return docs
