"""The operators of this package applied to a folder of tables.

Each function takes ``(spark, folder)`` and returns a DataFrame over the whole
table it reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.bpe import encode_texts
from gridtally.llm.ngram_join import ngram_groups
from gridtally.llm.packing import cut_documents, pack_pieces
from gridtally.llm.quality import quality_score, train_quality
from gridtally.llm.repeats import remove_repeats
from gridtally.llm.secrets import scan_secrets
from gridtally.llm.token_rows import token_rows
from gridtally.llm.url_filter import clear_label, judge_urls, page_text
from gridtally.llm.vector_codes import vector_codes
from gridtally.llm.vector_groups import near_vectors
from gridtally.llm.vector_search import top_products
from gridtally.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document under links of similarity 0.75 on five-word shingles."""
    return ngram_groups(_table(spark, folder, "documents"))


def vocabulary(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary("word_bpe_49k.json"), decoded="decoded")
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return token_rows(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's pieces in sequences of 1024 tokens."""
    pieces = cut_documents(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary("byte_bpe_50k.json"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return top_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep every crawled URL, by the longest rule or by its path template.

    The templates learn from the quality of the pages' own texts, as a model
    trained on the labelled documents scores them.
    """
    model = train_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    score = quality_score(model, page_text(F.col("html")))
    pages = _table(spark, folder, "pages").select("page_id", "url", clear_label(score).alias("label"))
    return judge_urls(pages, block=["net/", "example.com/de/"], allow=["example.net/en/", "org/fr/"], label="label")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every string in the documents that might be a credential, with its probability."""
    return scan_secrets(_table(spark, folder, "documents")).drop("text_key")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a fifth of the labels is held out by the id's checksum."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train_quality(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated strings of 400 bytes, as a digest and as text."""
    cut = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), F.col("remaining").alias("text"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label whose cosine is 0.93 or more."""
    return near_vectors(_table(spark, folder, "embeddings"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A code of 16 bytes for every vector, and what it loses."""
    coded = vector_codes(_table(spark, folder, "embeddings"))
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", "codebooks_sha256")
