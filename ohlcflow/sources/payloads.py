"""Quote-service payloads: parsing, validation, quarantine and merging.

A payload is the text a quote request returned. A good one is a single
JSON object whose ``"Meta Data"`` names the symbol (``"2. Symbol"``) and
whose ``"Time Series (Daily)"`` maps ``yyyy-MM-dd`` dates to the fields
``"1. open"`` .. ``"5. volume"``, numbers quoted or bare.

Parsing runs in the JVM with Spark's JSON variant functions, one payload per
row, with no shuffle; a payload's series explodes into one row per bar.
Every payload or bar that cannot load gets one reason, so a bad response
never stops other symbols from loading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ohlcflow.functions.text import strip_space, to_double, to_iso_date, to_whole_number

# Keys of the quote service's daily time-series document.
META_KEY = "Meta Data"
SYMBOL_KEY = "2. Symbol"
SERIES_KEY = "Time Series (Daily)"
FIELD_KEYS = ("1. open", "2. high", "3. low", "4. close", "5. volume")

# Lets JSON objects repeat a key; without it such an object does not parse.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

# Payload-level reasons in the order they are checked, then the bar-level one.
PAYLOAD_REASONS = ("fetch_failed", "malformed_json", "no_series", "no_symbol", "symbol_mismatch")
BAD_VALUE = "bad_value"


def _wrapped(text: Column) -> Column:
    """The text parsed as the content of a JSON array.

    A stray closing bracket could end the array early and hide what follows,
    so the text must also parse as the value of an object's field.
    """
    inner = strip_space(text)
    alone = F.try_parse_json(F.concat(F.lit('{"d":'), inner, F.lit("}"))).isNotNull()
    return F.when(alone, F.try_parse_json(F.concat(F.lit("["), inner, F.lit("]"))))


def single_document(text: Column) -> Column:
    """The JSON value a text holds when it holds exactly one, else NULL.

    Wrapping the text in brackets and asking for a one-element array rejects
    JSON lines, trailing junk and empty text, which a plain parse would
    silently cut at the first value.
    """
    items = F.try_variant_get(_wrapped(text), "$", "array<variant>")
    return F.when(F.size(items) == 1, items[0])


def unwrap_document(body: Column) -> Column:
    """The payload document, decoding once more a document saved as a JSON string."""
    first = single_document(body)
    is_text = F.schema_of_variant(first) == F.lit("STRING")
    return F.when(is_text, single_document(F.try_variant_get(first, "$", "string"))).otherwise(first)


def _documents(df: DataFrame, text: Column, keep: list[str], out: str) -> DataFrame:
    """Adds ``out``: the single JSON value ``text`` holds, else NULL (see :func:`single_document`).

    Two projections, so each text is parsed once per row however often the
    result is used. Of a key that an object repeats, the last value counts; the
    session's setting for this stays switched on.
    """
    df.sparkSession.conf.set(REPEATED_KEYS, "true")
    staged = df.select(*keep, F.try_variant_get(_wrapped(text), "$", "array<variant>").alias("_items"))
    return staged.select(*keep, F.when(F.size("_items") == 1, F.col("_items")[0]).alias(out))


def _path(*keys: str) -> str:
    return "$" + "".join(f"['{k}']" for k in keys)


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Classifies payloads and explodes good ones into candidate bars.

    Input columns: ``fetch_id``, ``requested_symbol``, ``body`` and, when
    present, ``run_date`` and ``fetched_at``. Output: one row per series entry
    of a good payload, or one row per bad payload, with ``reason`` (payload
    level, NULL when good), ``symbol`` (the response's, verbatim),
    ``date_key`` (raw), the typed bar columns and ``bar_ok``.
    """
    carry = [c for c in ("run_date", "fetched_at") if c in payloads.columns]
    keep = ["fetch_id", "requested_symbol", *carry]
    with_body = payloads.select(*keep, "body", F.col("body").isNull().alias("no_body"))
    first = _documents(with_body, F.col("body"), keep + ["no_body"], "first")
    typed = first.select(*keep, "no_body", "first",
                         (F.schema_of_variant("first") == F.lit("STRING")).alias("is_text"))
    inner = _documents(typed, F.when(F.col("is_text"), F.try_variant_get("first", "$", "string")),
                       keep + ["no_body", "first", "is_text"], "inner")
    staged = inner.select(*keep, "no_body",
                          F.when(F.col("is_text"), F.col("inner")).otherwise(F.col("first")).alias("doc"))
    series = F.try_variant_get(F.col("doc"), _path(SERIES_KEY), "map<string,variant>")
    symbol_value = F.try_variant_get(F.col("doc"), _path(META_KEY, SYMBOL_KEY), "variant")
    symbol = F.when(
        F.schema_of_variant(symbol_value) == F.lit("STRING"),
        F.try_variant_get(symbol_value, "$", "string"),
    )
    reason = (
        F.when(F.col("no_body"), F.lit("fetch_failed"))
        .when(F.col("doc").isNull(), F.lit("malformed_json"))
        .when(F.coalesce(F.size(series), F.lit(0)) <= 0, F.lit("no_series"))
        .when(symbol.isNull() | ((symbol == "") & F.col("requested_symbol").isNull()), F.lit("no_symbol"))
        .when(F.lower(symbol) != F.lower(F.col("requested_symbol")), F.lit("symbol_mismatch"))
    )
    classified = staged.select(
        "fetch_id", "requested_symbol", *carry, reason.alias("reason"),
        symbol.alias("symbol"), series.alias("series"),
    )
    entries = classified.select(
        "fetch_id", "requested_symbol", *carry, "reason", "symbol",
        F.explode_outer(F.when(F.col("reason").isNull(), F.col("series"))).alias("date_key", "entry"),
    )
    texts = entries.select(
        "fetch_id", "requested_symbol", *carry, "reason", "symbol", "date_key",
        *[F.try_variant_get(F.col("entry"), _path(k), "string").alias(f"t{i}") for i, k in enumerate(FIELD_KEYS)],
    )
    # The typed values are built inside a one-element generator, so filters on
    # them stay above it instead of being pushed down to re-run the parsing.
    typed = F.struct(
        to_iso_date(F.col("date_key")).alias("trade_date"),
        to_double(F.col("t0")).alias("open"),
        to_double(F.col("t1")).alias("high"),
        to_double(F.col("t2")).alias("low"),
        to_double(F.col("t3")).alias("close"),
        to_whole_number(F.col("t4")).alias("volume"),
    )
    bars = texts.select(
        "fetch_id", "requested_symbol", *carry, "reason", "symbol", "date_key", F.inline(F.array(typed)),
    )
    # Only entries of good payloads carry values, so validity needs no look at
    # ``reason``; a filter on it would be pushed below the generator and
    # parse every body a second time.
    ok = F.lit(True)
    for c in ("trade_date", "open", "high", "low", "close", "volume"):
        ok = ok & F.col(c).isNotNull()
    return bars.withColumn("bar_ok", ok)


def payload_bars(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid bars of parsed payloads: ``fetch_id, symbol, trade_date, open .. volume``."""
    return parsed.where(F.col("bar_ok")).select(
        "fetch_id", *keep, "symbol", "trade_date", "open", "high", "low", "close", "volume"
    )


def payload_rejects(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The quarantine list: ``fetch_id, requested_symbol, date_key, reason``.

    A bad payload gives one row with a NULL ``date_key``; a bad entry of a
    good payload gives one ``bad_value`` row with its raw date key.
    """
    return parsed.where(~F.col("bar_ok")).select(
        "fetch_id", *keep, "requested_symbol",
        F.when(F.col("reason").isNull(), F.col("date_key")).alias("date_key"),
        F.coalesce(F.col("reason"), F.lit(BAD_VALUE)).alias("reason"),
    )


def latest_versions(bars: DataFrame) -> DataFrame:
    """One bar per ``(symbol, trade_date)``: the newest fetched, ties to the larger fetch id.

    ``bars`` needs ``fetched_at`` and ``fetch_id``. Uses ``max_by``, which
    combines map-side, so a key fetched many times shuffles one row per task.
    """
    order = F.struct("fetched_at", "fetch_id")
    values = F.struct("open", "high", "low", "close", "volume")
    return bars.groupBy("symbol", "trade_date").agg(F.max_by(values, order).alias("v")).select(
        "symbol", "trade_date", "v.*"
    )


def first_versions(bars: DataFrame, order: str = "fetch_id") -> DataFrame:
    """One bar per ``(symbol, trade_date)``: the one from the smallest fetch id, or other ``order`` column."""
    values = F.struct("open", "high", "low", "close", "volume")
    return bars.groupBy("symbol", "trade_date").agg(F.min_by(values, F.col(order)).alias("v")).select(
        "symbol", "trade_date", "v.*"
    )


def merge_json_lines(payloads: DataFrame) -> DataFrame:
    """Shallow merge of bodies saved as JSON lines: ``(fetch_id, key, value)``.

    Each line that alone is a JSON object contributes its top-level keys; a
    key found on several lines takes the value of the last one; other lines
    are skipped. ``value`` is the winning value as JSON text.
    """
    lines = payloads.where(F.col("body").isNotNull()).select(
        "fetch_id", F.posexplode(F.split(F.col("body"), "\n")).alias("pos", "line")
    )
    parsed = _documents(lines, F.col("line"), ["fetch_id", "pos"], "value")
    objects = parsed.select(
        "fetch_id", "pos", F.try_variant_get("value", "$", "map<string,variant>").alias("obj")
    )
    keyed = objects.select("fetch_id", "pos", F.explode("obj").alias("key", "value"))
    return keyed.groupBy("fetch_id", "key").agg(F.max_by(F.to_json("value"), F.col("pos")).alias("value"))


def _payload_files(files: DataFrame) -> DataFrame:
    """Texts of whole files as payloads: ``(fetch_id, requested_symbol, body)``.

    The fetch id is the number a file is named by. Other names get an id from
    their path, in practice above all numbers. What was requested is unknown.
    """
    path = F.col("_metadata.file_path")
    number = F.regexp_extract(path, r"/(\d+)(\.[^/]*)?$", 1).try_cast("bigint")
    return files.select(
        F.coalesce(number, F.shiftrightunsigned(F.xxhash64(path), 1)).alias("fetch_id"),
        F.lit(None).cast("string").alias("requested_symbol"), F.col("value").alias("body"),
    )


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Saved quote documents of a folder, one payload per file."""
    return _payload_files(spark.read.text(path, wholetext=True))


def payload_file_stream(spark: SparkSession, path: str) -> DataFrame:
    """Saved quote documents as they arrive in a folder, one payload per file."""
    return _payload_files(spark.readStream.text(path, wholetext=True))


def merge_saved_lines(payloads: DataFrame) -> DataFrame:
    """Payloads whose body is JSON lines get the merged object as their body; others stay.

    Only the two keys of a quote document are merged (see :func:`merge_json_lines`).
    """
    marked = _documents(payloads, F.col("body"), payloads.columns, "document")
    in_lines = marked.where(F.col("document").isNull()).drop("document")

    def merged(key: str) -> Column:
        value = F.max(F.when(F.col("key") == key, F.col("value")))
        return F.concat(F.lit(f'"{key}":'), F.coalesce(value, F.lit("null")))

    objects = merge_json_lines(in_lines).where(F.col("key").isin(META_KEY, SERIES_KEY)).groupBy("fetch_id").agg(
        F.concat(F.lit("{"), merged(META_KEY), F.lit(","), merged(SERIES_KEY), F.lit("}")).alias("merged")
    )
    return payloads.join(objects, "fetch_id", "left").withColumn("body", F.coalesce("merged", "body")).drop("merged")


def unwrap_payloads(payloads: DataFrame) -> DataFrame:
    """Replaces ``body`` by the JSON object it holds, decoding bodies saved as a JSON string.

    Bodies that are not one JSON document become NULL.
    """
    payloads.sparkSession.conf.set(REPEATED_KEYS, "true")
    return payloads.withColumn("body", F.to_json(unwrap_document(F.col("body"))))
