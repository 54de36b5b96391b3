"""Link embeddings that point in nearly the same direction.

A forest of random-projection trees deals the vectors into small leaves. Each
tree splits at random directions again and again, and vectors near a split go
both ways. How near follows from the number of splits, so that two near vectors
share a leaf of some tree with the same certainty at every size. Only vectors in
one leaf are compared, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcflow.llm.graph import components
from ohlcflow.llm.staging import Staging


#: The highest chance that two vectors at the limit of similarity share no leaf.
MISSED = 0.001


def split_margin(size: int, trees: int, depth: int, similarity: float) -> float:
    """How near to a split a vector goes both ways, for a chance of at most MISSED to part two near vectors in all trees.

    A split can part two vectors only if they differ by more than two margins
    along its direction, wherever it lies. The chance of that is the share of
    all directions within some angle of their difference.
    """
    import numpy as np

    parted = 1 - (1 - MISSED ** (1 / trees)) ** (1 / max(depth, 1))
    angles = np.linspace(0, np.pi / 2, 100_001)
    share = np.cumsum(np.sin(angles) ** max(size - 2, 0))
    return 0.5 * max(0.0, 2 - 2 * similarity) ** 0.5 * float(np.cos(np.interp(parted, share / share[-1], angles)))


class Forest:
    """Trees with one random direction for each level and the median of a sample as the split of each node.

    A node stays whole, with NaN as its split, where so many vectors would go
    both ways that its halves took as many comparisons as the node.
    """

    def __init__(self, sample, trees: int, depth: int, similarity: float, seed: int = 0):
        import numpy as np

        size = sample.shape[1]
        self.directions = np.random.default_rng(seed).normal(size=(trees, max(depth, 1), size))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.margin = split_margin(size, trees, depth, similarity)
        self.depth, self.splits = depth, np.zeros((trees, 1 << depth))
        self.splits[:, 0] = np.nan  # what is in a node that stays whole
        for tree in range(trees):
            node = np.ones(len(sample), np.int64)
            for level in range(depth):
                along = sample @ self.directions[tree, level]
                for one in range(1 << level, 2 << level):
                    here = along[node == one]
                    if len(here):
                        middle = np.median(here)
                        both = (np.abs(here - middle) <= self.margin).mean()
                        self.splits[tree, one] = middle if (1 + both) ** 2 < 2 else np.nan
                split = self.splits[tree, node]
                node = np.where(np.isnan(split), 0, 2 * node + (along > split))

    def leaves(self, vectors, depths):
        """Rows and leaves: every leaf of every tree that a vector falls into, at its own depth."""
        import numpy as np

        rows, leaves = [], []
        for tree in range(len(self.splits)):
            row, node = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
            for level in range(self.depth):
                split = self.splits[tree, np.minimum(node, (1 << self.depth) - 1)]
                going = (depths[row] > level) & ~np.isnan(split)
                beyond = (vectors @ self.directions[tree, level])[row] - split
                right, left = going & (beyond > -self.margin), going & (beyond <= self.margin)
                row = np.concatenate((row[~going], row[left], row[right]))
                node = np.concatenate((node[~going], 2 * node[left], 2 * node[right] + 1))
            rows.append(row)
            leaves.append(node + (tree << self.depth + 1))
        return np.concatenate(rows), np.concatenate(leaves)


def _linked(similarity: float):
    """Compares the vectors of one leaf, or of two blocks of a large one."""

    def compare(table):
        import numpy as np
        import pyarrow as pa

        names, copies, block = (table.column(name).to_numpy() for name in ("node", "copies", "block"))
        vectors = np.frombuffer(b"".join(table.column("unit").to_pylist()), np.float64).reshape(len(names), -1)
        near = vectors @ vectors.T >= similarity
        np.fill_diagonal(near, False)
        if table.column("i")[0].as_py() != table.column("j")[0].as_py():
            near &= block[:, None] != block[None, :]
        # Of the leaves that two vectors share, the first counts their link.
        leaf = table.column("leaf")[0].as_py()
        every = table.column("leaves").combine_chunks()
        codes, row = every.flatten().to_numpy(), np.repeat(np.arange(len(names)), every.value_lengths().to_numpy())
        before, place = np.unique(codes[codes < leaf], return_inverse=True)
        held = np.zeros((len(names), len(before)), np.float32)
        held[row[codes < leaf], place] = 1
        links = (near & (held @ held.T == 0)) @ copies
        root, last = names.copy(), None
        while last is None or (root != last).any():
            last = root
            root = np.minimum(last, np.where(near, last[None, :], np.iinfo(np.int64).max).min(1))
        return pa.table({"node": names, "links": links.astype(np.int64), "root": root})

    return compare


def near_vectors(
    embeddings: DataFrame,
    similarity: float = 0.93,
    trees: int = 6,
    leaf_size: int = 400,
    max_sample: int = 20_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is at least ``similarity``.

    Returns one row per vector: its id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (whether that is its own id). Vectors without a
    label, of length zero, or with a missing or non-finite component link with
    nothing, nor do those of different dimensions. Rows that repeat an id count
    as vectors of their own; of rows without an id, those linked to one with an
    id are not kept. Other columns are ignored.

    Equal vectors are compared as one. A link is missed with a chance of at most
    MISSED, whatever the number of vectors. The trees' splits are fitted to at most
    ``max_sample`` vectors and all vectors are dealt by them; a leaf with more
    than ``leaf_size`` vectors is compared in blocks.
    """
    staging = Staging(embeddings.sparkSession, "near-vectors")
    vector = F.col(vector_column).cast("array<double>")
    sane = F.col(label_column).isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sane = sane & F.exists(vector, lambda x: x != 0)
    rows = staging.keep(
        embeddings.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.when(sane, vector).alias("vector"))
        .withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector")))
    )
    classes = staging.keep(
        rows.where("node is not null")
        .groupBy("node")
        .agg(F.first("label").alias("label"), F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
        .withColumn("size", F.size("vector"))
    )
    linked = None
    for size in [row.size for row in classes.select("size").distinct().collect()]:  # one in practice
        found = _leaf_links(classes.where(F.col("size") == size), similarity, trees, leaf_size, max_sample, staging)
        linked = found if linked is None else linked.unionByName(found)
    if linked is None:
        linked = embeddings.sparkSession.createDataFrame([], "node long, links long, root long")
    roots = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")), staging)
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    placed = classes.join(roots, "node", "left").join(counts, "node").select(
        "node", "first_id", F.coalesce("root", "node").alias("root"), (F.col("links") + F.col("copies") - 1).alias("n_links")
    )
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = staging.keep(placed.join(smallest, "root").select("node", "component_id", "n_links"))
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return rows.select("id", "node").join(named, "node", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )


def _leaf_links(
    classes: DataFrame, similarity: float, trees: int, leaf_size: int, max_sample: int, staging: Staging
) -> DataFrame:
    """For each vector and leaf its links counted there and the smallest vector it connects to."""
    import numpy as np

    sample = np.array([row.vector for row in classes.orderBy("node").limit(max_sample).select("vector").collect()])
    sample /= np.abs(sample).max(1, keepdims=True)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    labels = classes.groupBy("label").agg(F.ceil(F.log2(F.count(F.lit(1)) / leaf_size)).alias("wanted"))
    most = max(0, labels.agg(F.max("wanted")).first()[0])
    depth = int(min(most, max(0, np.log2(len(sample) / 16))))  # a split needs some of the sample
    forest = classes.sparkSession.sparkContext.broadcast(Forest(sample, trees, depth, similarity))

    def deal(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            count = batch.num_rows
            if not count:
                continue
            vectors = batch.column(3).flatten().to_numpy().reshape(count, -1)
            vectors = vectors / np.abs(vectors).max(1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            row, leaf = forest.value.leaves(vectors, batch.column(4).to_numpy())
            order = np.argsort(row, kind="stable")
            leaves = np.split(leaf[order], np.cumsum(np.bincount(row, minlength=count))[:-1])
            units = pa.array([one.tobytes() for one in vectors], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), units, pa.array(leaves, pa.list_(pa.int64()))],
                names=["node", "label", "copies", "unit", "leaves"],
            )

    kind = classes.schema["label"].dataType.simpleString()
    depths = F.greatest(F.least("wanted", F.lit(depth)), F.lit(0)).cast("long").alias("depth")
    dealt = staging.keep(
        classes.join(labels, "label")
        .select("node", "label", "copies", "vector", depths)
        .mapInArrow(deal, f"node long, label {kind}, copies long, unit binary, leaves array<long>")
        .withColumn("leaf", F.explode("leaves"))
    )
    blocks = dealt.groupBy("label", "leaf").agg(F.ceil(F.count(F.lit(1)) / (2 * leaf_size)).alias("blocks"))
    spread = (
        dealt.join(blocks, ["label", "leaf"])
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("i", F.least("block", "other"))
        .withColumn("j", F.greatest("block", "other"))
        .drop("blocks", "other")
    )
    return staging.keep(
        spread.groupBy("label", "leaf", "i", "j").applyInArrow(_linked(similarity), "node long, links long, root long")
    )
