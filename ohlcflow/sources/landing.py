"""Landing CSV files: three layouts parsed line by line into bars.

Files arrive as raw lines ``(file_path, line_no, line)``. The layout follows
from the path:

* ``landing/store/Symbol=<s>/...``: ``Date,Open,High,Low,Close,Volume``, the
  symbol only in the folder name;
* ``landing/flat/...`` and ``landing/raw/...``:
  ``Symbol,Date,Open,High,Low,Close,Volume``, with or without a header.

Fields split at commas, lose surrounding white space and one pair of double
quotes. Blank lines, ``#`` comments and header lines are skipped; every other
line is a bar or a reject with one reason. Parsing is row-local: no shuffle.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ohlcflow.functions.text import (
    is_missing_text,
    strip_space,
    to_double,
    to_iso_date,
    to_whole_number,
    unquote,
)
from ohlcflow.plans.common import stage
from ohlcflow.session import many_files_a_task

STORE_PREFIX = "landing/store/"
STORE_SYMBOL_PATTERN = r"^landing/store/Symbol=([^/]*)/"

# First fields of a header line.
HEADER_STARTS = ("Symbol", "Date")

# Line reasons in the order they are checked.
LINE_REASONS = ("field_count", "missing_value", "bad_date", "bad_number")


def read_landing_files(spark: SparkSession, root: str, work: str) -> DataFrame:
    """The lines of all files below a folder: ``(file_path, line_no, line)``.

    Paths are relative to ``root``; lines end at line feeds alone and count from
    1. A large file is read by many tasks: each numbers the lines of its own
    blocks, and the line counts of a file's earlier blocks are added afterwards.
    Files without any line do not appear.
    """
    scheme = re.match(r"[A-Za-z][A-Za-z0-9+.-]+:(//[^/]*)?", root)
    folder = (root[scheme.end():] if scheme else root).rstrip("/")
    # File paths come percent-encoded; a plus sign stands for itself there.
    path = F.url_decode(F.replace(F.col("source"), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]+:(//[^/]*)?", "")
    text = spark.read.option("recursiveFileLookup", True).text(root, lineSep="\n").select(
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    with many_files_a_task(spark):
        lines = stage(text, f"{work}/lines")
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("source", "block").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    # Saved, so that their size is known: the lines are shuffled only if there are too many blocks to broadcast.
    blocks = stage(
        blocks.select(
            "source", "block",
            F.substring(path, len(folder) + 2, 2**31 - 1).alias("file_path"),
            (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        ),
        f"{work}/blocks",
    )
    return lines.join(blocks, ["source", "block"]).select(
        "file_path", (F.col("row") + F.col("shift") + 1).cast("int").alias("line_no"), "line"
    )


def line_fields(line: Column) -> Column:
    """The fields of a line: split at commas, without surrounding white space and one pair of quotes."""
    return F.transform(F.transform(F.split(line, ",", -1), strip_space), unquote)


def is_blank(line: Column) -> Column:
    """Whether a line holds nothing or a comment."""
    text = strip_space(line)
    return (text == "") | text.startswith("#")


def is_header(fields: Column) -> Column:
    return fields[0].isin(*HEADER_STARTS)


def parse_landing_lines(lines: DataFrame) -> DataFrame:
    """Classifies every line: ``skip``, a typed bar, or a ``reason``.

    Built in stages (fields, field texts, typed values, classification) so that each
    field is split, trimmed and parsed once per line, and the classification's
    checks read typed columns only. A bar has at most seven fields; they are cleaned
    one by one, which is several times faster than a function over the whole array.
    """
    split = lines.select(
        "file_path", "line_no",
        F.col("file_path").startswith(STORE_PREFIX).alias("in_store"),
        is_blank(F.col("line")).alias("blank"),
        F.split("line", ",", -1).alias("f"),
    )
    fields = split.select(
        "file_path", "line_no", "in_store", "blank", F.size("f").alias("width"),
        *[strip_space(F.get("f", F.lit(i))).alias(f"s{i}") for i in range(7)],
    ).select("file_path", "line_no", "in_store", "blank", "width", *[unquote(F.col(f"s{i}")).alias(f"f{i}") for i in range(7)])
    in_store = F.col("in_store")
    # A store file's lines lack the symbol, so their last field is the sixth.
    missing = reduce(or_, [is_missing_text(F.col(f"f{i}")) for i in range(6)]) | (~in_store & is_missing_text(F.col("f6")))
    texts = fields.select(
        "file_path", "line_no", "blank",
        F.col("f0").isin(*HEADER_STARTS).alias("header"),
        (F.col("width") != F.when(in_store, F.lit(6)).otherwise(F.lit(7))).alias("wrong_width"),
        F.when(in_store, F.regexp_extract(F.col("file_path"), STORE_SYMBOL_PATTERN, 1)).otherwise(F.col("f0")).alias("symbol"),
        F.when(F.col("width").isNotNull(), missing).alias("has_missing"),
        *[F.when(in_store, F.col(f"f{i}")).otherwise(F.col(f"f{i + 1}")).alias(f"t{i}") for i in range(6)],
    )
    # Typed values are built inside a one-element generator: a filter on them
    # (valid bars, rejects) then stays above it instead of being pushed down
    # to split and parse every line a second time.
    typed = texts.select(
        "file_path", "line_no",
        F.inline(F.array(F.struct(
            "blank", "header", "wrong_width", "symbol",
            (F.col("has_missing") | is_missing_text(F.col("symbol"))).alias("has_missing"),
            to_iso_date(F.col("t0")).alias("trade_date"),
            to_double(F.col("t1")).alias("open"),
            to_double(F.col("t2")).alias("high"),
            to_double(F.col("t3")).alias("low"),
            to_double(F.col("t4")).alias("close"),
            to_whole_number(F.col("t5")).alias("volume"),
        ))),
    )
    numbers_ok = F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull() \
        & F.col("close").isNotNull() & F.col("volume").isNotNull()
    reason = (
        F.when(F.col("wrong_width"), F.lit("field_count"))
        .when(F.col("has_missing"), F.lit("missing_value"))
        .when(F.col("trade_date").isNull(), F.lit("bad_date"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    return typed.select(
        "file_path", "line_no",
        (F.col("blank") | F.col("header")).alias("skip"),
        reason.alias("reason"),
        "symbol", "trade_date", "open", "high", "low", "close", "volume",
    )


def landing_bars(parsed: DataFrame) -> DataFrame:
    """Valid lines as bars: ``file_path, line_no, symbol, trade_date, open .. volume``."""
    return parsed.where(~F.col("skip") & F.col("reason").isNull()).drop("skip", "reason")


def landing_rejects(parsed: DataFrame) -> DataFrame:
    """Lines that are neither skipped nor bars: ``file_path, line_no, reason``."""
    return parsed.where(~F.col("skip") & F.col("reason").isNotNull()).select(
        "file_path", "line_no", "reason"
    )


def first_landed(bars: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One bar per ``(symbol, trade_date)``: the line with the smallest file path, then line number.

    ``keep`` names further columns of that line to return.
    """
    values = ["open", "high", "low", "close", "volume", *keep]
    line = F.struct("file_path", "line_no", *[name for name in values if name != "file_path"])
    return bars.groupBy("symbol", "trade_date").agg(F.min(line).alias("v")).select(
        "symbol", "trade_date", *[f"v.{name}" for name in values]
    )
