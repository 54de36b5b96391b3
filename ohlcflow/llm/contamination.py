"""Find benchmark items inside documents.

An item is far shorter than most documents, so it shares little with a whole
one. Items are therefore grouped by size, and every document is also seen as
overlapping windows of each group's size. An item and the window that holds it
share enough for their MinHash values to meet; whether the document holds the
item is then decided on the exact shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcflow.llm.bloom import BlockedBloomFilter
from ohlcflow.llm.staging import Staging

HASHES = 64


def size_class(count: int) -> int:
    """Items of class c have more than 2^(c-1) shingles and at most 2^c."""
    return max(0, count - 1).bit_length()


def _marked(least, level: int):
    """One key for each MinHash value, different for each hash function and size class."""
    import numpy as np

    from ohlcflow.llm.shingles import mixed

    marks = np.arange(HASHES, dtype=np.uint64)[:, None] * np.uint64(64) + np.uint64(level + 1)
    return mixed(least ^ mixed(marks))


def _least(values, begins):
    """The smallest value under each hash function from each begin to the next."""
    import numpy as np

    from ohlcflow.llm.shingles import multipliers

    return np.stack([np.minimum.reduceat(values * factor, begins) for factor in multipliers(HASHES, seed=5)])


def window_keys(shingles, levels: list[int]):
    """The keys of all windows of one text: for each size class, of every two blocks of 2^class shingles in a row."""
    import numpy as np

    keys, blocks, size = [], None, 0
    for level in levels:
        if blocks is None:
            blocks = _least(shingles, np.arange(0, len(shingles), 1 << level))
        else:
            blocks = np.minimum.reduceat(blocks, np.arange(0, blocks.shape[1], 1 << level - size), axis=1)
        size = level
        windows = np.minimum(blocks[:, :-1], blocks[:, 1:]) if blocks.shape[1] > 1 else blocks
        keys.append(_marked(windows, level).ravel())
    return np.unique(np.concatenate(keys))


def _items(benchmark: DataFrame, words: int) -> DataFrame:
    """Each item's shingles, size class and keys."""

    def listed(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        from ohlcflow.llm.shingles import shingle_sets

        for batch in batches:
            sets = shingle_sets(batch.column(1).to_pylist(), words)
            levels = [size_class(len(one)) for one in sets]
            keys = [
                _marked(_least(one, np.array([0])), level).ravel().view(np.int64) if len(one) else []
                for one, level in zip(sets, levels, strict=True)
            ]
            arrays = [
                batch.column(0),
                pa.array([one.view(np.int64) for one in sets], pa.list_(pa.int64())),
                pa.array(levels, pa.int64()),
                pa.array(keys, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=["item", "shingles", "level", "keys"])

    kind = benchmark.schema["item"].dataType.simpleString()
    return benchmark.mapInArrow(listed, f"item {kind}, shingles array<long>, level long, keys array<long>")


def contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    containment: float = 0.8,
    words: int = 5,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """The benchmark items that documents hold: ``doc``, the item's id and ``containment``.

    A document holds an item if it has at least this share of the item's
    distinct ``words``-word shingles, and at least one window of it resembles
    the item. An item at 0.8 in one passage is missed with a chance below one in
    100,000. An item with fewer words is found only in texts of just its words.
    Null and empty texts on either side match nothing. ``doc`` is the document's
    id with a hash of its text; rows that repeat both are one document.
    """
    staging = Staging(documents.sparkSession, "contamination")
    items = staging.keep(_items(benchmark.select(F.col(item_column).alias("item"), F.col(text_column).cast("string")), words))
    items = items.where(F.size("shingles") > 0)
    levels = sorted(row.level for row in items.select("level").distinct().collect())  # at most one for each power of two
    shared = []
    for column in ("keys", "shingles"):
        each = items.select(F.explode(column).alias("key")).distinct()
        known = BlockedBloomFilter.of_hashes(each, "key").words
        shared.append(documents.sparkSession.sparkContext.broadcast(known))

    def search(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        from ohlcflow.llm.shingles import shingles, word_hashes

        keys_filter, shingle_filter = (BlockedBloomFilter(one.value) for one in shared)
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                some = batch.slice(first, 200)
                values, begins = shingles(*word_hashes(some.column(1).to_pylist()), words)
                rows, hits, held = [], [], []
                listed = shingle_filter.known(values)
                for k in range(some.num_rows if levels else 0):
                    a, b = begins[k], begins[k + 1]
                    # Without a listed shingle, no window's least value can be an item's.
                    if not listed[a:b].any():
                        continue
                    keys = window_keys(values[a:b], levels)
                    keys = keys[keys_filter.known(keys)]
                    if len(keys):
                        rows.append(k)
                        hits.append(keys.view(np.int64))
                        held.append(np.unique(values[a:b][listed[a:b]]).view(np.int64))
                arrays = [some.column(0).take(pa.array(rows, pa.int64()))] + [pa.array(part, pa.list_(pa.int64())) for part in (hits, held)]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc", "keys", "held"])

    doc = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    kind = documents.select(doc.alias("doc")).schema["doc"].dataType.simpleString()
    texts = documents.select(doc.alias("doc"), F.col(text_column).cast("string"))
    found = staging.keep(texts.mapInArrow(search, f"doc {kind}, keys array<long>, held array<long>").dropDuplicates(["doc"]))
    pairs = (
        found.select("doc", F.explode("keys").alias("key"))
        .join(items.select("item", F.explode("keys").alias("key")), "key")
        .select("doc", "item")
        .distinct()
    )
    share = F.size(F.array_intersect("shingles", "held")) / F.size("shingles")
    return (
        pairs.join(found.select("doc", "held"), "doc")
        .join(items.select("item", "shingles"), "item")
        .select("doc", F.col("item").alias(item_column), share.alias("containment"))
        .where(F.col("containment") >= containment)
    )


def without_benchmark(
    documents: DataFrame, benchmark: DataFrame, containment: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents that hold no benchmark item (see :func:`contained_items`), with their columns."""
    found = contained_items(documents, benchmark, containment, id_column=id_column, text_column=text_column)
    held = Staging(documents.sparkSession, "contaminated").keep(found.select(F.col("doc").alias("_doc")).distinct())
    doc = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    return documents.withColumn("_doc", doc).join(held, "_doc", "left_anti").select(*documents.columns)
