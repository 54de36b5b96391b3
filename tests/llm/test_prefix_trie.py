import hashlib
import random

import pytest

from ohlcflow.llm.prefix_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def by_listing_all_openings(rows):
    """Every opening of every conversation, in a dictionary."""
    members, ends = {}, {}
    for i, turns in rows:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(i)
        ends.setdefault(turns, []).append(i)
    found = []
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[:-1] == x for y in below)]
        found.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(x) == len(node) + 1 for x in below), len(leaves),
            sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x),
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        ))
    return sorted(found, key=repr)


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_same_nodes_as_by_listing_all_openings(spark, partitions):
    # Invented chat turns.
    draw = random.Random(partitions)
    turns = [("user", "hello"), ("user", "héllo"), ("assistant", "yes"), (None, "yes"), ("user", None), ("", "")]
    rows = [(i, [draw.choice(turns[: 2 + depth % 5]) for depth in range(draw.randrange(7))]) for i in range(-20, 150)]
    rows += [(i, [turns[0]] * 4) for i in range(5000, 14_000, 90)]  # copies
    rows += [(200, None), (201, []), (202, [turns[0]] * 60), (203, [turns[0]] * 59 + [turns[1]])]
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turns array<struct<role:string,text:string>>, depth string")
    kept = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        found = sorted((tuple(row) for row in prefix_trie(table).select(COLUMNS).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", kept)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == by_listing_all_openings(rows)


def test_no_conversations(spark):
    none = spark.createDataFrame([(None, [("user", "x")])], "conv_id long, turns array<struct<role:string,text:string>>")
    assert prefix_trie(none).count() == 0
