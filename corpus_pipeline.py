"""From raw documents to training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the data folder. All but the last return documents with the same columns.
``run`` writes every stage's result to the shared folder and reads it again, so
a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.llm.contamination import without_benchmark
from ohlcflow.llm.near_duplicates import near_duplicates
from ohlcflow.llm.packing import pack
from ohlcflow.llm.queries import table, tokenizer_file
from ohlcflow.llm.repeated_lines import drop_repeated_lines
from ohlcflow.llm.staging import Staging
from ohlcflow.llm.toxicity import fit_toxicity, with_toxicity
from ohlcflow.session import small_batches


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below one half."""
    small_batches(spark)
    model = fit_toxicity(docs, table(spark, data_dir, "labels"))
    score = "toxicity" + "_" * max(map(len, docs.columns))  # longer than any other name
    return with_toxicity(docs, model, score_column=score).where(F.col(score) < 0.5).drop(score)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the later copies of line passages of 50 words or more."""
    return drop_repeated_lines(docs, min_words=50)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group that shares 0.8 of its five-word shingles.

    Rows are told apart by id and text, as ids may be missing or repeat. Of rows
    equal in both, one stays if their text does.
    """
    small_batches(spark)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    named = docs.withColumn("_row", row)
    copies = Staging(spark, "copies").keep(
        near_duplicates(named.select("_row", "text"), similarity=0.8, words=5, id_column="_row")
        .where("n_shingles > 0")
        .groupBy("_row")
        .agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
        .where("not kept or n > 1")
    )
    left = named.join(copies, "_row", "left_anti").select(*docs.columns)
    repeated = copies.where("kept")
    if repeated.isEmpty():
        return left
    return left.unionByName(named.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    small_batches(spark)
    return without_benchmark(docs, table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens, with their token ids."""
    small_batches(spark)
    return pack(docs, tokenizer_file(), capacity=4096, end_id=2, max_words=200_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    staging, docs = Staging(spark, "corpus-pipeline"), table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = staging.keep(stage(spark, docs, data_dir))
    return docs
