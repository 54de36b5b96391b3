"""The prefix trie of many conversations: which openings they share, and what sharing them saves.

All distinct conversations are sorted, so that those with a common opening
stand together. The number of turns that two neighbours share is an edge
between them; taking the edges by falling depth and uniting their two sides
makes one node for each opening at which conversations part. Every partition
of the sorted conversations builds its own forest this way. Only nodes that
reach a partition's first or last conversation can go on in the next
partition; these few are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcflow.llm.staging import Staging

#: Bytes that name one opening: a hash of all its turns.
KEY = 16

_NODES = (
    "key binary, parent binary, open boolean, depth long, bytes long, first_id long, parent_id long, "
    "n_convs long, n_children long, n_leaves long, saved long, ends string"
)


def prefix_trie(conversations: DataFrame, id_column: str = "conv_id", turns_column: str = "turns") -> DataFrame:
    """One row for each distinct opening of the conversations, the empty one included.

    ``conversations`` has one row a conversation: a whole number as id and an
    array of turns ``(role, text)`` in order. Returns for each opening, a node:
    ``conv_id``, the smallest id that starts with it; ``depth``, its turns;
    ``parent_conv_id``, that of the opening one turn shorter (null for the empty
    one); ``n_convs``, the conversations that start with it; ``n_children``, the
    openings one turn longer; ``n_leaves``, the complete conversations below it
    that no other one continues, or 1 for such a conversation itself;
    ``saved_tokens``, the UTF-8 bytes of turns that need not be stored or
    computed again in it and below, as all its conversations share them; and
    ``ends_sha256``, the hash of the ids of conversations that end here,
    ascending and joined by commas.

    A missing role or text counts as empty and missing turns as none. Rows
    without an id are left out. Rows that repeat an id count as conversations of
    their own. Without any conversation there is no node. Other columns are
    ignored. A task holds the texts of a batch of conversations, or a few bytes for
    each turn of its partition, never all texts of an opening.
    """
    staging = Staging(conversations.sparkSession, "prefix-trie")
    distinct = staging.keep(_distinct_conversations(conversations, id_column, turns_column))
    ordered = distinct.repartitionByRange("path").sortWithinPartitions("path")
    nodes = staging.keep(ordered.mapInArrow(_partition_forest, _NODES))
    return _joined_forests(nodes, staging)


def _distinct_conversations(conversations: DataFrame, id_column: str, turns_column: str) -> DataFrame:
    """Each distinct sequence of turns with its copies, however many they are.

    The ids of copies are gathered in ranges of 4096, so that no group grows with
    their number, and hashed range by range.
    """
    pieces = (
        conversations.where(F.col(id_column).isNotNull())
        .select(F.col(id_column).cast("long").alias("id"), F.col(turns_column).alias("turns"))
        .mapInArrow(_paths, "id long, path binary, sizes array<long>")
        .groupBy("path", F.shiftright("id", 12).alias("range"))
        .agg(F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("id")).alias("ids"))
        .select("path", "range", "sizes", "n", F.col("ids")[0].alias("first_id"), F.array_join("ids", ",").alias("ids"))
    )
    ordered = pieces.repartition("path").sortWithinPartitions("path", "range")
    return ordered.mapInArrow(_hashed_ends, "path binary, sizes array<long>, n long, first_id long, ends string")


def _paths(batches: Iterator) -> Iterator:
    """The keys of a conversation's openings, one after another, and the bytes of its texts.

    A key is the hash of the key before and one turn, so equal openings have equal
    keys, and paths sort those with a common opening next to each other.
    """
    import hashlib

    import pyarrow as pa

    for batch in batches:
        paths, sizes = [], []
        for turns in batch.column(1).to_pylist():
            path, size, key = [], [], b""
            for turn in turns or []:
                role, text = (((turn or {}).get(name) or "").encode() for name in ("role", "text"))
                key = hashlib.blake2b(key + b"%d:" % len(role) + role + text, digest_size=KEY).digest()
                path.append(key)
                size.append(len(text))
            paths.append(b"".join(path))
            sizes.append(size)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(paths, pa.binary()), pa.array(sizes, pa.list_(pa.int64()))], names=["id", "path", "sizes"]
        )


def _hashed_ends(batches: Iterator) -> Iterator:
    """One row for each path, from its pieces in order."""
    import hashlib

    import pyarrow as pa

    names = ["path", "sizes", "n", "first_id", "ends"]
    last, ends = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if last and row["path"] == last["path"]:
                ends.update(b"," + row["ids"].encode())
                last["n"] += row["n"]
                continue
            if last:
                done.append({**last, "ends": ends.hexdigest()})
            last, ends = row, hashlib.sha256(row["ids"].encode())
        if done:
            yield pa.RecordBatch.from_pylist([{name: row[name] for name in names} for row in done], schema=_ends_schema(pa))
    if last:
        row = {**last, "ends": ends.hexdigest()}
        yield pa.RecordBatch.from_pylist([{name: row[name] for name in names}], schema=_ends_schema(pa))


def _ends_schema(pa):
    return pa.schema(
        [("path", pa.binary()), ("sizes", pa.list_(pa.int64())), ("n", pa.int64()), ("first_id", pa.int64()), ("ends", pa.string())]
    )


def _shared_turns(one: bytes, other: bytes) -> int:
    """How many turns two paths share at their start; equal keys mean equal openings, so halving finds it."""
    low, high = 0, min(len(one), len(other)) // KEY
    while low < high:
        middle = (low + high + 1) // 2
        if one[(middle - 1) * KEY : middle * KEY] == other[(middle - 1) * KEY : middle * KEY]:
            low = middle
        else:
            high = middle - 1
    return low


class _Node:
    """An opening at which conversations end or part, and what is known of those below it.

    ``n``, ``first``, ``children``, ``leaves`` and ``saved`` leave out children
    that may go on in another partition.
    """

    __slots__ = ("depth", "row", "left", "right", "n", "first", "children", "leaves", "saved", "ends", "below")

    def __init__(self, depth, row, left, right, n=0, first=None, ends=None):
        self.depth, self.row, self.left, self.right = depth, row, left, right
        self.n, self.first, self.ends = n, first, ends
        self.children = self.leaves = self.saved = 0
        self.below = []

    def absorb(self, other: _Node) -> None:
        """Unite two halves of one opening."""
        self.left, self.right = min(self.left, other.left), max(self.right, other.right)
        self.n += other.n
        self.first = min((x for x in (self.first, other.first) if x is not None), default=None)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends
        self.below += other.below


def _partition_forest(batches: Iterator) -> Iterator:
    """The nodes of one partition of sorted, distinct conversations."""
    import itertools

    import numpy as np
    import pyarrow as pa

    paths, sizes, tops, shared = [], [], [], []
    for batch in batches:
        for path, size, n, first, ends in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
            if paths:
                shared.append(_shared_turns(paths[-1], path))
            at = len(paths)
            tops.append(_Node(len(size), at, at, at, n, first, ends))
            paths.append(path)
            sizes.append(np.concatenate(([0], np.cumsum(size, dtype=np.int64))))  # bytes of the first k turns
    if not paths:
        return
    last, group, rows = len(paths) - 1, list(range(len(paths))), []

    def found(at: int) -> int:
        while group[at] != at:
            group[at] = at = group[group[at]]
        return at

    def raised(node: _Node, depth: int) -> _Node:
        """The node's opening at a smaller depth; those between have it as their only child."""
        if node.depth == depth:
            return node
        upper = _Node(depth, node.row, node.left, node.right)
        upper.below.append(node)
        if node.left > 0 and node.right < last:
            node.leaves = node.leaves or 1
            total = sizes[node.row]
            node.saved += (node.n - 1) * int(total[node.depth] - total[node.depth - 1])
            upper.n, upper.first, upper.children, upper.leaves = node.n, node.first, 1, node.leaves
            upper.saved = node.saved + (node.n - 1) * int(total[node.depth - 1] - total[depth])
        return upper

    for edge in sorted(range(last), key=shared.__getitem__, reverse=True):
        left, right = found(edge), found(edge + 1)
        node = raised(tops[left], shared[edge])
        node.absorb(raised(tops[right], shared[edge]))
        group[right], tops[left], tops[right] = left, node, None
    root = raised(tops[found(0)], 0)

    def emit(node: _Node, above: _Node | None) -> None:
        path, total = paths[node.row], sizes[node.row]
        is_open = node.left == 0 or node.right == last
        for depth in range(node.depth, above.depth if above else -1, -1):
            top = depth == node.depth
            size = int(total[depth] - total[depth - 1]) if depth else 0
            parent = path[(depth - 2) * KEY : (depth - 1) * KEY] if depth > 1 else b"" if depth else None
            known = not is_open and (depth - 1 > above.depth or (above.left > 0 and above.right < last))
            key = path[(depth - 1) * KEY : depth * KEY] if depth else b""
            if is_open:
                own = (node.n, node.children, node.leaves, node.saved) if top else (0, 0, 0, 0)
                rows.append((key, parent, True, depth, size, node.first if top else None, None, *own, node.ends if top else None))
            else:
                saved = node.saved + (node.n - 1) * int(total[node.depth - 1] - total[depth - 1])
                parent_id = (node.first if depth - 1 > above.depth else above.first) if known else None
                children = node.children if top else 1
                rows.append(
                    (None, None if known else parent, False, depth, size, node.first, parent_id, node.n, children, node.leaves, saved,
                     node.ends if top else None)
                )

    names = [part.split()[0] for part in _NODES.split(", ")]
    kinds = {"binary": pa.binary(), "boolean": pa.bool_(), "long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[part.split()[1]]) for name, part in zip(names, _NODES.split(", "), strict=True)])
    waiting = [(root, None)]
    while waiting:
        node, above = waiting.pop()
        emit(node, above)
        waiting += [(child, node) for child in node.below]
        if len(rows) >= 10_000 or not waiting:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(itertools.zip_longest(*rows), schema.types, strict=True)], schema=schema
            )
            rows.clear()


def _joined_forests(nodes: DataFrame, staging: Staging) -> DataFrame:
    """All nodes with their final numbers.

    Those left open lie on two paths a partition. They are added up by key, and
    one task then adds the deeper ones to their parents.
    """
    parts = nodes.where("open").groupBy("key").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("bytes").alias("bytes"),
        F.min("first_id").alias("first_id"), *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved")],
        F.max("ends").alias("ends"),
    )
    merged = staging.keep(parts.groupBy().applyInArrow(_added_up, parts.schema))
    above = merged.select(F.col("key").alias("parent"), F.col("first_id").alias("above_id"))
    closed = nodes.where("not open")
    named = closed.where("parent is null").withColumn("above_id", F.col("parent_id")).unionByName(
        closed.where("parent is not null").join(above, "parent"), allowMissingColumns=True
    )
    columns = [
        F.col("first_id").alias("conv_id"), "depth", F.col("above_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    ]
    return named.select(*columns).unionByName(merged.join(above, "parent", "left").select(*columns))


def _added_up(table):
    """Adds each open node to its parent, deepest first."""
    import pyarrow as pa

    nodes = {row["key"]: row for row in table.to_pylist()}
    for row in sorted(nodes.values(), key=lambda row: -row["depth"]):
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved"] += (row["n_convs"] - 1) * row["bytes"]
        if row["depth"]:
            above = nodes[row["parent"]]
            above["first_id"] = min(x for x in (above["first_id"], row["first_id"]) if x is not None)
            above["n_children"] += 1
            for name in ("n_convs", "n_leaves", "saved"):
                above[name] += row[name]
    return pa.Table.from_pylist(list(nodes.values()), schema=table.schema)
