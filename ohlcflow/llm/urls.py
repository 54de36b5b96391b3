"""Allow or block pages by lists of hosts and paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcflow.llm.bloom import BlockedBloomFilter, key_hashes

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` holds ``host``, ``path`` and ``verdict`` (allow or block). A rule
    fits its host and all subdomains where the page's path starts with the
    rule's. The longest rule (host and path together, then the longer host)
    wins; of equal rules with both verdicts, block. ``rule`` is host and path
    of the winner. Without one it is null and the verdict is ``default``.

    The host is what follows the first ``://`` up to a slash, question mark,
    hash or the end, in lower case; the path goes on to a question mark, hash or
    the end. Both are empty where the url is null or has no ``://``. Repeated
    pages are judged one by one; columns of the same names are replaced; rules
    with a null host, path or verdict are ignored.

    A blocked Bloom filter of all rules, of bounded size, tells which of a
    url's possible rules may exist; only these reach the exact join.
    """
    listed = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.concat(F.translate("host", _UPPER, _LOWER), "path").alias("_key"),
        F.length("host").alias("_host_length"),
        F.length("path").alias("_path_length"),
        F.size(F.split("host", r"\.")).alias("_labels"),
        "verdict",
    )
    # The same text may be split into host and path in one way only: the path starts at its first slash.
    first, second = key_hashes(F.col("_key"))
    possible = BlockedBloomFilter.of(listed.select(first.alias("a"), second.alias("b")).distinct(), "a", "b")
    # At most as many values as the longest listed path has characters.
    lengths = [row[0] for row in listed.select("_path_length").distinct().sort("_path_length").collect()]
    # Hosts are cut to as many labels as listed hosts have, so a url's length doesn't multiply its possible rules.
    depths = [row[0] for row in listed.select("_labels").distinct().sort("_labels").collect()]
    shared = pages.sparkSession.sparkContext.broadcast(possible.words)

    @F.arrow_udf("array<boolean>")
    def may_be_listed(first, second):
        import numpy as np
        import pyarrow as pa

        values = [part.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for part in (first, second)]
        counts = first.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(BlockedBloomFilter(shared.value).may_hold(*values)))

    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    known = [name for name in pages.columns if name not in ("host", "path", "rule", "verdict")]
    urls = pages.select(
        *known,
        F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(url, pattern, 2).alias("path"),
    )
    labels = F.size(F.split("host", r"\."))
    hosts = F.array_compact(F.array(*[F.when(labels >= n, F.substring_index("host", ".", -n)) for n in depths]).cast("array<string>"))
    starts = F.transform(
        F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring("path", F.lit(1), n),
    )
    keys = F.flatten(F.transform(hosts, lambda host: F.transform(starts, lambda start: F.concat(host, start))))
    distinct = urls.select("host", "path").distinct().withColumn("_keys", keys)
    tested = distinct.withColumn(
        "_may",
        may_be_listed(
            F.transform("_keys", lambda key: key_hashes(key)[0]), F.transform("_keys", lambda key: key_hashes(key)[1])
        ),
    )
    hits = tested.select("host", "path", F.explode(F.arrays_zip("_keys", "_may")).alias("_hit")).where("_hit._may")
    order = F.struct(F.length("_key"), F.col("_host_length"), F.col("verdict") == "block")
    best = (
        hits.select("host", "path", F.col("_hit._keys").alias("_key"))
        .join(listed, "_key")
        .groupBy("host", "path")
        .agg(F.max_by(F.struct(F.col("_key").alias("rule"), "verdict"), order).alias("_best"))
    )
    return urls.join(best, ["host", "path"], "left").select(
        *known,
        "host",
        "path",
        F.col("_best.rule").alias("rule"),
        F.coalesce(F.col("_best.verdict"), F.lit(default)).alias("verdict"),
    )
