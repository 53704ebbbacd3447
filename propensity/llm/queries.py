"""The jobs of this subpackage over a folder of tables, with their usual settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm import (
    mixing,
    neighbours,
    pieces,
    quality,
    repeats,
    secrets,
    simhash,
    token_files,
    toxicity,
    urls,
    vectors,
)
from propensity.sources.tables import read_table
from propensity.storage import new_run_dir


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the ids of the labelled examples that decided it."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~toxicity.held_out())
    index = toxicity.fit_index(documents, labels)
    return toxicity.score_toxicity(documents.select("doc_id", "text"), index).select(
        "doc_id",
        toxicity.held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.CUT).cast("int").alias("predicted"),
        F.col("toxic_evidence").alias("evidence"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return found.select("doc_id", fingerprint, "component_id")


def scan_documents_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document by position; strings found by ownership come beside those of the fixed patterns."""
    found = secrets.scan_secrets(read_table(spark, data_dir, "documents"))
    fixed = F.filter("secrets", lambda s: s["kind"] != "opaque")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secrets.PATTERNS],
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["example"])).cast("long").alias("n_examples"),
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slot of every document in a mix of all sources by tempered weights."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(documents)


def tokenizer_file(name: str) -> bytes:
    """A file of the folder that the environment variable TOKENIZER_DIR names, read on the driver."""
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text again."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_texts(read_table(spark, data_dir, "documents"), model)
    restored = F.xxhash64("text") == F.col("version")
    return pieces.decode_texts(encoded, model).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", restored.alias("restored")
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 or more words that an earlier document holds, as a checksum."""
    kept = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def write_and_read_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and reads back where each one lies, with a checksum of its ids."""
    path = f"{new_run_dir(spark, 'token_files')}/tokens"
    model = tokenizer_file("word_bpe_49k.json").decode()
    token_files.write_tokens(read_table(spark, data_dir, "documents"), model, 1, path)
    return token_files.read_tokens(spark, path, token_files.crc32, "ids_crc32 long")


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embedding vectors with a cosine of 0.9 or more; one vector of each group is kept."""
    found = vectors.near_vectors(read_table(spark, data_dir, "embeddings"), 0.9)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, found by hash prefixes and scored exactly."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


#: Listed hosts and paths, each with its verdict.
LISTED_URLS = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of every page's address by the longest listed one that it falls under."""
    listed = spark.createDataFrame(LISTED_URLS, "host string, path string, verdict string")
    return urls.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), listed)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and ratios of every document's text, and whether it passes all quality rules."""
    return quality.judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))
