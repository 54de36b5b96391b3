"""A blocked Bloom filter of fixed size over the keys of a DataFrame.

The filter is as large as its keys need, but never larger than ``max_bytes``,
so that it can be sent to every worker whatever the table behind it. Beyond
that size it only lets more keys through; callers follow it with an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8
BITS_PER_KEY = 16


def key_hashes(*key: Column) -> tuple[Column, Column]:
    """The two 64-bit hashes under which a key is stored and looked up."""
    return F.xxhash64(*key), F.xxhash64(F.lit("second"), *key)


class BlockedBloomFilter:
    """Blocks of eight 64-bit words; a key sets one bit in each word of one block."""

    def __init__(self, words):
        self.words = words

    @classmethod
    def of(cls, keys: DataFrame, first: str, second: str, max_bytes: int = 1 << 23) -> BlockedBloomFilter:
        """Build the filter from a column of each of the two hashes; blocks are merged before they leave Spark."""
        import numpy as np

        wanted = keys.count() * BITS_PER_KEY // (64 * WORDS) + 1
        blocks = min(1 << (wanted - 1).bit_length(), max(1, max_bytes // (8 * WORDS)))
        bits = [
            F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({second}, {6 * k}) & 63 as int))")).alias(f"w{k}")
            for k in range(WORDS)
        ]
        words = np.zeros((blocks, WORDS), np.int64)
        for row in keys.groupBy(F.pmod(F.col(first), F.lit(blocks)).alias("block")).agg(*bits).toLocalIterator():
            words[row.block] = row[1:]
        return cls(words)

    def may_hold(self, first, second):
        """Which of the keys, given by their two hashes as int64 arrays, may be in the table."""
        import numpy as np

        block = self.words[first % len(self.words)]
        second = second.view(np.uint64)
        found = np.ones(len(first), bool)
        for k in range(WORDS):
            found &= block[:, k].view(np.uint64) >> (second >> np.uint64(6 * k) & np.uint64(63)) & np.uint64(1) == 1
        return found

    def known(self, keys):
        """As :meth:`may_hold`, for keys that are 64-bit hashes already."""
        import numpy as np

        from ohlcflow.llm.shingles import mixed

        keys = keys.view(np.uint64)
        return self.may_hold(keys.view(np.int64), mixed(keys).view(np.int64))

    @classmethod
    def of_hashes(cls, keys: DataFrame, column: str) -> BlockedBloomFilter:
        """A filter for :meth:`known` over a column of 64-bit hashes."""

        @F.arrow_udf("long")
        def second(values):
            import numpy as np
            import pyarrow as pa

            from ohlcflow.llm.shingles import mixed

            return pa.array(mixed(values.to_numpy(zero_copy_only=False).view(np.uint64)).view(np.int64))

        return cls.of(keys.select(F.col(column).alias("a"), second(F.col(column)).alias("b")), "a", "b")


def may_be_in(keys: DataFrame, column: str) -> Column:
    """Whether a row's ``column``, a 64-bit hash, may be among that column of ``keys``; never false for one that is."""
    first, second = key_hashes(F.col(column))
    spark = keys.sparkSession
    found = BlockedBloomFilter.of(keys.select(first.alias("a"), second.alias("b")), "a", "b")
    shared = spark.sparkContext.broadcast(found.words)

    @F.arrow_udf("boolean")
    def tested(first, second):
        import pyarrow as pa

        values = [part.to_numpy(zero_copy_only=False) for part in (first, second)]
        return pa.array(BlockedBloomFilter(shared.value).may_hold(*values))

    return tested(first, second)
