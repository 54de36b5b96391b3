"""Remove every byte that lies in a long string found elsewhere in the corpus too.

Strings are the corpus' suffixes cut to a fixed length. Sorting them all would
ship many times the corpus, so a cover sample decides first: from any string of
that length the same position is sampled wherever it stands, so two equal
strings always meet at a sampled position. Only where the bytes at a sampled
position repeat do strings go on to be told apart, first in ranges, then one by
one. Each step groups hashes of equal length, dealt over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcflow.llm.bloom import may_be_in
from ohlcflow.llm.staging import Staging

RANGE = 32
_PLACE_BITS = 28


class Strings:
    """One text's strings of ``length`` bytes, each with the sampled position it holds."""

    def __init__(self, text: bytes, length: int):
        import numpy as np

        from ohlcflow.llm.shingles import _powers

        self.size, self.length, self.sample = len(text), length, max(1, length // 3)
        self.count = max(0, len(text) - length + 1)
        if not self.count:
            return
        forth, self.back = _powers(max(1 << 20, 1 << (len(text) + 1).bit_length()))
        values = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(values * forth[: len(text)], out=self.sums[1:])
        self._choose()

    def hashes(self, starts, ends):
        from ohlcflow.llm.shingles import mixed

        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def _choose(self) -> None:
        """In each string the position with the least hash of the bytes after it, the first of equal ones."""
        import numpy as np

        places, window = self.size - self.sample + 1, self.length - self.sample + 1
        raw = (self.sums[self.sample :] - self.sums[: places]) * self.back[:places]
        low = np.uint64((1 << _PLACE_BITS) - 1)
        keys = raw & ~low | np.arange(places, dtype=np.uint64)
        rows = np.full(-(-places // window) * window, np.iinfo(np.uint64).max, np.uint64)
        rows[:places] = keys
        rows = rows.reshape(-1, window)
        upto = np.minimum.accumulate(rows, axis=1).ravel()
        onward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(onward[: self.count], upto[window - 1 : window - 1 + self.count]) & low
        firsts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        self.anchors = least[firsts].astype(np.int64)
        self.first, self.last = firsts, np.append(firsts[1:], self.count) - 1

    def anchor_keys(self):
        return self.hashes(self.anchors, self.anchors + self.sample)

    def ranges(self):
        """Ranges of strings with one anchor, cut at fixed distances from it.

        Gives for each its first and last string, a hash of what all possible
        strings of the range share, and a hash of all their bytes (0 where the
        text ends before).
        """
        import numpy as np

        low, high = (self.anchors - self.last) // RANGE, (self.anchors - self.first) // RANGE
        which = np.repeat(np.arange(len(low)), high - low + 1)
        number = np.arange(len(which)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1) + low[which]
        end = self.anchors[which] - number * RANGE
        start = end - RANGE + 1
        mark = number.astype(np.uint64) * np.uint64(2)
        shared = self.hashes(end, start + self.length) + mark
        whole = np.zeros(len(end), np.uint64)
        inside = (start >= 0) & (end + self.length <= self.size)
        whole[inside] = self.hashes(start[inside], end[inside] + self.length) + mark[inside] + np.uint64(1)
        return np.maximum(start, self.first[which]), np.minimum(end, self.last[which]), shared, whole

    def keys(self, starts):
        return self.hashes(starts, starts + self.length)


def _each(starts, ends):
    """All numbers from each start to its end."""
    import numpy as np

    counts = ends - starts + 1
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _by_row(column) -> Iterator:
    """The keys and totals of each row, as two arrays."""
    import numpy as np

    ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    pairs = column.flatten()
    keys, totals = (pairs.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
    for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
        yield keys[start:end], totals[start:end]


def _totals(keys, known: tuple):
    """How often the corpus has each key, by the list of those that it has more than once; else 0."""
    import numpy as np

    listed, totals = known[0].astype(np.int64).view(np.uint64), known[1]
    if not len(listed):
        return np.zeros(len(keys), np.int64)
    order = np.argsort(listed)
    place = order[np.minimum(np.searchsorted(listed, keys, sorter=order), len(order) - 1)]
    return np.where(listed[place] == keys, totals[place], 0)


def _anchor_keys(strings: Strings, known: tuple):
    return strings.anchor_keys()


def _range_keys(strings: Strings, known: tuple):
    import numpy as np

    likely = _totals(strings.anchor_keys(), known) > 0
    strings.anchors, strings.first, strings.last = (part[likely] for part in (strings.anchors, strings.first, strings.last))
    _, _, shared, whole = strings.ranges()
    return np.concatenate((shared, whole[whole != 0]))


def _string_keys(strings: Strings, known: tuple):
    import numpy as np

    starts, ends, shared, whole = strings.ranges()
    # Where all that share a range's middle share its whole, no string of it is in question.
    open_ranges = _totals(shared, known) > np.maximum(_totals(whole, known), 1)
    return strings.keys(_each(starts[open_ranges], ends[open_ranges]))


def _keys(texts: DataFrame, length: int, find: Callable) -> DataFrame:
    """``doc``, ``key`` and ``n``, how often the text has the key."""

    def listed(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            docs, found, counts = [], [], []
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), _by_row(batch.column(2)), strict=True)
            for doc, text, known in rows:
                strings = Strings(text, length)
                if strings.count:
                    keys, n = np.unique(find(strings, known), return_counts=True)
                    docs.append(np.full(len(keys), doc))
                    found.append(keys.view(np.int64))
                    counts.append(n)
            if docs:
                columns = [pa.array(np.concatenate(part).astype(np.int64)) for part in (docs, found, counts)]
                for first in range(0, len(columns[0]), 100_000):
                    yield pa.RecordBatch.from_arrays([part.slice(first, 100_000) for part in columns], names=["doc", "key", "n"])

    return texts.select("doc", "bytes", "known").mapInArrow(listed, "doc long, key long, n long")


def _repeated(keys: DataFrame, staging: Staging) -> DataFrame:
    """For each text those of its keys that the corpus holds more than once."""
    keys = staging.keep(keys)
    repeated = staging.keep(keys.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1"))
    own = keys.select("doc", "key").join(repeated, "key")
    known = staging.keep(own.groupBy("doc").agg(F.collect_set(F.struct("key", "n")).alias("known")))
    staging.drop(keys, repeated)
    return known


def without_repeats(
    documents: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every text without the bytes covered by a string of ``length`` bytes that also starts anywhere else.

    Returns one row per document: its id, ``n_bytes`` of its UTF-8 text,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the remaining bytes.
    All copies go, the first too; strings are judged on the input and never
    cross documents. Null counts as empty. Repeated rows are documents of their
    own, so a long one goes entirely. Other columns are ignored.

    Strings are compared by 64-bit hashes. A task needs about 100 bytes of
    memory for each byte of its longest text, which may have 256 MB at most.
    """
    staging = Staging(documents.sparkSession, "repeated-bytes")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    texts = documents.select(
        F.col(id_column).alias("id"), F.xxhash64(F.col(id_column), text).alias("doc"), F.encode(text, "UTF-8").alias("bytes")
    )
    every = texts.where(F.length("bytes") >= length).withColumn("known", F.lit(None).cast("array<struct<key:long,n:long>>"))
    anchors = _repeated(_keys(every, length, _anchor_keys), staging)
    likely = staging.keep(texts.where(may_be_in(anchors, "doc")).join(anchors, "doc"))
    staging.drop(anchors)
    ranges = _repeated(_keys(likely, length, _range_keys), staging)
    closer = staging.keep(likely.drop("known").join(ranges, "doc"))
    staging.drop(likely)
    strings = _repeated(_keys(closer, length, _string_keys), staging).withColumnRenamed("known", "single")
    last = closer.join(strings, "doc", "left")
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"

    def cut(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            rows = []
            for text, known, single in zip(
                batch.column(1).to_pylist(), _by_row(batch.column(2)), _by_row(batch.column(3)), strict=True
            ):
                found = Strings(text, length)
                starts, ends, shared, whole = found.ranges()
                sure = _totals(whole, known) > 0
                unsure = (_totals(shared, known) > 0) & ~sure
                one_by_one = _each(starts[unsure], ends[unsure])
                one_by_one = one_by_one[_totals(found.keys(one_by_one), single) > 0]
                change = np.zeros(len(text) + 1, np.int64)
                np.add.at(change, np.concatenate((starts[sure], one_by_one)), 1)
                np.add.at(change, np.concatenate((ends[sure], one_by_one)) + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
            columns = zip(*rows, strict=True)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [batch.column(0), *[pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]]
            yield pa.RecordBatch.from_arrays(arrays, names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    shortened = last.select("id", "bytes", "known", "single").where("known is not null").mapInArrow(cut, schema)
    # The filter may let a text through that holds nothing repeated, so both parts ask the same table.
    touched = may_be_in(ranges, "doc")
    passed = texts.where(touched).join(ranges.select("doc"), "doc", "left_anti")
    whole = texts.where(~touched).select("id", "bytes").unionByName(passed.select("id", "bytes")).select(
        "id", F.length("bytes").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.col("bytes").alias("kept"),
    )
    return shortened.unionByName(whole).withColumnRenamed("id", id_column)
