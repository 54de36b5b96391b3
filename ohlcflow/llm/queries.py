"""Corpus jobs over a data folder holding ``documents``, ``embeddings``, ``pages``, ``labels`` and ``benchmark``.

Each function takes the session and the folder, applies one operator with
production parameters to the whole table and returns one row per input row or
piece, with digests in place of large texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.llm.contamination import contained_items
from ohlcflow.llm.language_model import text_scores
from ohlcflow.llm.near_duplicates import near_duplicates
from ohlcflow.llm.near_vectors import near_vectors
from ohlcflow.llm.packing import pack
from ohlcflow.llm.repeated_bytes import without_repeats
from ohlcflow.llm.repeated_lines import drop_repeated_lines
from ohlcflow.llm.sharding import interleave
from ohlcflow.llm.toxicity import fit_toxicity, with_toxicity
from ohlcflow.llm.urls import judge_urls

#: Host, path and verdict of the listed addresses.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The vocabulary used for packing, in the folder that TOKENIZER_DIR names on driver and workers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 4096 tokens; one row per piece with its ids' CRC-32."""
    pieces = pack(table(spark, data_dir, "documents"), tokenizer_file(), capacity=4096, end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def run_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the later copies of line passages of 50 words or more."""
    return drop_repeated_lines(table(spark, data_dir, "documents"), min_words=50)


def run_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards that differ by one document at most and share one source mixture."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    return interleave(rows, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path and verdict under the listed addresses."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labels is held out of the fit by a checksum of the id."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out")
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, table(spark, data_dir, "labels").where(~held_out))
    return with_toxicity(documents, model).select(
        "doc_id",
        held_out,
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates: at least 0.8 of all two-word shingles shared."""
    return near_duplicates(table(spark, data_dir, "documents"), similarity=0.8, words=2)


def run_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the bytes of any 400-byte string that stands elsewhere too."""
    return without_repeats(table(spark, data_dir, "documents"), length=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and benchmark item of which it holds 0.8 or more of the five-word shingles."""
    found = contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), containment=0.8)
    return found.select(F.col("doc.id").alias("doc_id"), "item_id", "containment")


def run_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's links to others of its label at a cosine of 0.93 or more."""
    return near_vectors(table(spark, data_dir, "embeddings"), similarity=0.93)


def run_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a language model; a seventh of them is held out of training by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = text_scores(table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
