"""Set operations on bar frames."""

from functools import reduce

from pyspark.sql import DataFrame


def union_bars(*frames: DataFrame) -> DataFrame:
    """N-way UNION ALL by column name; duplicates are kept.

    By name, because a partitioned read puts the partition column last.
    """
    return reduce(lambda a, b: a.unionByName(b), frames)
