"""Delete passages of whole lines that stand earlier in the corpus already.

The lines of all documents are sequences over line ids. A suffix array over
them is built by prefix doubling: the rank of a suffix by its first 2h lines
comes from the ranks by h lines at its start and h lines on. Suffixes that
share their first lines form an interval of that array, so two look-ups in the
ranks name the interval of any run of lines; all but the earliest of its
members are later copies. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ohlcflow.llm.staging import Staging


def _ranked(keys: DataFrame, columns: list[str]) -> DataFrame:
    """Number the keys that occur more than once by their order; equal keys share a number.

    Only distinct keys are sorted, over all tasks, so a very frequent line is a single row here.
    """
    repeated = keys.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*columns)
    return repeated.orderBy(*columns).withColumn("rank", F.monotonically_increasing_id())


def _lines(text: Column) -> Column:
    """The lines that hold a word, with their number in the text."""
    numbered = F.transform(F.split(text, "\n"), lambda line, n: F.struct(n.alias("line_no"), line.alias("line")))
    return F.filter(numbered, lambda item: item.line.rlike(r"\S"))


def _runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of at least ``min_words`` words that start or end at each line.

    Any longer run is made up of these. ``lines`` holds repeated lines only, and runs do not cross a gap.
    """
    by_doc = Window.partitionBy("doc").orderBy("seq")
    stretch = Window.partitionBy("doc", "stretch")
    in_order = stretch.orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        lines.withColumn("stretch", F.col("seq") - F.row_number().over(by_doc))
        .withColumn("upto", F.sum("words").over(in_order))
        .withColumn("total", F.sum("words").over(stretch))
        .withColumn("first", F.min("seq").over(stretch))
        .withColumn("last", F.max("seq").over(stretch))
        .where(F.col("total") >= min_words)
        .withColumn("before", F.col("upto") - F.col("words"))
    )
    after = stretch.orderBy("before").rangeBetween(min_words, Window.unboundedFollowing)
    ahead = stretch.orderBy("upto").rangeBetween(Window.unboundedPreceding, -min_words)
    ends = F.when(
        F.col("total") - F.col("before") >= min_words, F.coalesce(F.min("seq").over(after) - 1, F.col("last"))
    )
    starts = F.when(F.col("upto") >= min_words, F.coalesce(F.max("seq").over(ahead) + 1, F.col("first")))
    return placed.withColumn("end", ends).withColumn("start", starts)


def _doubled(ranks: DataFrame, half: int, staging: Staging) -> DataFrame:
    """Ranks by 2 * ``half`` lines from ranks by ``half`` lines, of suffixes whose rank is still shared."""
    later = Window.partitionBy("doc").orderBy("seq").rangeBetween(half, half)
    pairs = ranks.withColumnRenamed("rank", "a").withColumn("b", F.first("a").over(later)).where("b is not null")
    return staging.keep(pairs.join(_ranked(pairs, ["a", "b"]), ["a", "b"]).select("doc", "seq", "rank"))


def repeated_runs(
    documents: DataFrame, min_words: int = 50, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The later copies of repeated runs of lines: ``doc``, ``first_line`` and ``last_line``, counted from 0.

    A run counts if it has at least ``min_words`` words and stands, line for
    line, earlier in the corpus, by document id and then line. Lines without a
    word are passed over. ``doc`` is the id with a hash of the text. Runs do not
    overlap or touch.
    """
    staging = Staging(documents.sparkSession, "repeated-lines")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = documents.select(document_key(id_column, text_column).alias("doc"), F.posexplode(_lines(text)).alias("seq", "item"))
    lines = staging.keep(
        rows.select(
            "doc",
            "seq",
            F.col("item.line_no").alias("line_no"),
            F.regexp_count("item.line", F.lit(r"\S+")).cast("long").alias("words"),
            F.xxhash64("item.line").alias("a"),
            F.xxhash64(F.lit("second"), "item.line").alias("b"),
        )
    )
    # A document that is listed twice with the same id and text is one document.
    shared = lines.join(_ranked(lines, ["a", "b"]), ["a", "b"]).dropDuplicates(["doc", "seq"])
    placed = staging.keep(_runs(shared.select("doc", "seq", "line_no", "words", "rank"), min_words))
    runs = (
        placed.select("doc", F.col("seq").alias("start"), "end")
        .unionByName(placed.select("doc", "start", F.col("seq").alias("end")))
        .where("start is not null and end is not null")
        .distinct()
        .withColumn("size", F.col("end") - F.col("start") + 1)
    )
    runs = staging.keep(runs)
    longest = runs.agg(F.max("size")).first()[0] or 0
    ranks, size, named = placed.select("doc", "seq", "rank"), 1, None
    while size <= longest:
        starts = ranks.select("doc", F.col("seq").alias("start"), F.col("rank").alias("head"))
        tails = ranks.select("doc", F.col("seq").alias("tail_seq"), F.col("rank").alias("tail"))
        now = (
            runs.where(F.col("size").between(size, 2 * size - 1))
            .withColumn("tail_seq", F.col("end") - size + 1)
            .join(starts, ["doc", "start"])
            .join(tails, ["doc", "tail_seq"])
            .select("doc", "start", "end", "size", "head", "tail")
        )
        named = now if named is None else named.unionByName(now)
        size *= 2
        if size <= longest:
            ranks = _doubled(ranks, size // 2, staging)
    if named is None:
        named = runs.select("doc", "start", "end", "size", F.lit(0).alias("head"), F.lit(0).alias("tail"))
    named = staging.keep(named)
    interval = ["size", "head", "tail"]
    earliest = named.groupBy(*interval).agg(F.min(F.struct("doc", "start")).alias("earliest"), F.count(F.lit(1)).alias("n"))
    # Staged, so that the join reads both sides afresh and can split an interval with very many members.
    copies = named.join(staging.keep(earliest.where("n > 1").drop("n")), interval).where(F.struct("doc", "start") > F.col("earliest"))
    covered = copies.select("doc", F.explode(F.sequence("start", "end")).alias("seq")).distinct()
    by_doc = Window.partitionBy("doc").orderBy("seq")
    return (
        placed.select("doc", "seq", "line_no")
        .join(covered, ["doc", "seq"])
        .withColumn("stretch", F.col("seq") - F.row_number().over(by_doc))
        .groupBy("doc", "stretch")
        .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
        .drop("stretch")
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Names a document where ids may be missing or repeated; sorts by id."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))


def drop_repeated_lines(
    documents: DataFrame, min_words: int = 50, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Take the later copies of repeated passages out of every text; columns stay as they are.

    See :func:`repeated_runs` for what counts. Lines without a word inside a
    deleted passage go with it. A document left without a word is dropped; one
    that had none before stays, as do null texts. Rows that repeat both id and
    text are one document: each is returned, with the same result. A null id
    sorts before all others.
    """
    cuts = (
        repeated_runs(documents, min_words, id_column, text_column)
        .groupBy("doc")
        .agg(F.collect_list(F.struct("first_line", "last_line")).alias("_cuts"))
        .withColumnRenamed("doc", "_doc")
    )
    numbered = F.transform(F.split(text_column, "\n"), lambda line, n: F.struct(n.alias("n"), line.alias("line")))
    left = F.filter(
        numbered, lambda item: ~F.exists("_cuts", lambda cut: item.n.between(cut.first_line, cut.last_line))
    )
    kept = F.array_join(F.transform(left, lambda item: item.line), "\n")
    joined = documents.withColumn("_doc", document_key(id_column, text_column)).join(cuts, "_doc", "left")
    cleaned = joined.withColumn(text_column, F.when(F.col("_cuts").isNull(), F.col(text_column)).otherwise(kept))
    return cleaned.where(F.col("_cuts").isNull() | F.col(text_column).rlike(r"\S")).select(*documents.columns)
