"""Group documents that share most of their word shingles.

Each document's shingle set gets a SetSketch: registers that hold the smallest
of exponentially distributed hashes on a logarithmic scale. Equal registers are
likely where sets overlap, so documents that agree on a band of them are
candidates; all registers together give a likelihood estimate of the overlap,
and what passes is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ohlcflow.llm.graph import components
from ohlcflow.llm.staging import Staging

BANDS, ROWS = 25, 5
REGISTERS = BANDS * ROWS
BASE, RATE, TOP = 1.001, 20.0, (1 << 16) - 1


def registers(sets: list) -> list[bytes]:
    """The sketch of each non-empty set of hashes: REGISTERS 16-bit numbers."""
    import numpy as np

    from ohlcflow.llm.shingles import multipliers

    if not sets:
        return []
    values = np.concatenate(sets)
    begins = np.concatenate(([0], np.cumsum([len(one) for one in sets[:-1]]))).astype(np.int64)
    least = np.empty((REGISTERS, len(sets)))
    for k, factor in enumerate(multipliers(REGISTERS)):
        least[k] = np.minimum.reduceat(values * factor, begins)
    smallest = -np.log1p(-(least + 1) / 2.0**64 * (1 - 1e-12)) / RATE
    levels = np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP).astype("<u2")
    return [row.tobytes() for row in np.ascontiguousarray(levels.T)]


def estimated_similarity(size_a, size_b, sketch_a, sketch_b):
    """The likeliest Jaccard similarity given both sets' sizes and how their registers compare.

    Arrays of sizes, and matrices with one sketch per row.
    """
    import numpy as np

    above = (sketch_a > sketch_b).sum(1)[:, None]
    below = (sketch_a < sketch_b).sum(1)[:, None]
    same = REGISTERS - above - below
    share_a = (size_a / (size_a + size_b))[:, None]
    share_b = 1 - share_a
    grid = np.linspace(0, 1, 201)[None, :]
    tried = grid * np.minimum(share_a / share_b, share_b / share_a)

    def chance(x):
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    higher, lower = chance(share_a - share_b * tried), chance(share_b - share_a * tried)
    tiny = 1e-9
    likelihood = (
        above * np.log(np.maximum(higher, tiny))
        + below * np.log(np.maximum(lower, tiny))
        + same * np.log(np.maximum(1 - higher - lower, tiny))
    )
    return tried[np.arange(len(tried)), likelihood.argmax(1)]


def _sketched(documents: DataFrame, words: int) -> DataFrame:
    """Per document its set's size, the 64-bit name of the set, and its sketch."""

    def sketch(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        from ohlcflow.llm.shingles import mixed, shingle_sets

        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                some = batch.slice(first, 200)
                sets = shingle_sets(some.column(1).to_pylist(), words)
                names = [int(mixed(one + np.uint64(len(one))).sum(dtype=np.uint64).view(np.int64)) for one in sets]
                sketches = iter(registers([one for one in sets if len(one)]))
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(0),
                        some.column(2),
                        pa.array([len(one) for one in sets], pa.int64()),
                        pa.array([name if len(one) else None for name, one in zip(names, sets, strict=True)], pa.int64()),
                        pa.array([next(sketches) if len(one) else None for one in sets], pa.binary()),
                    ],
                    names=["id", "text_hash", "n_shingles", "set", "sketch"],
                )

    kind = documents.schema["id"].dataType.simpleString()
    hashed = documents.withColumn("text_hash", F.xxhash64("text"))
    return hashed.mapInArrow(sketch, f"id {kind}, text_hash long, n_shingles long, set long, sketch binary")


def _full_sets(texts: DataFrame, words: int) -> DataFrame:
    """The hashes of each text's shingles, under the name of the set."""

    def listed(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        from ohlcflow.llm.shingles import shingle_sets

        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                some = batch.slice(first, 500)
                sets = [one.view(np.int64) for one in shingle_sets(some.column(1).to_pylist(), words)]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["set", "members"])

    return texts.mapInArrow(listed, "set long, members array<long>")


def _confirmed(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, similarity: float, staging: Staging) -> DataFrame:
    """Those of the pairs ``a``, ``b`` of set names whose full sets are similar enough."""
    # Five standard deviations of the estimate: what it turns away is not similar.
    least = similarity - 5 * (similarity * (1 - similarity) / REGISTERS) ** 0.5

    @F.arrow_udf("double")
    def estimate(size_a, size_b, sketch_a, sketch_b):
        import numpy as np
        import pyarrow as pa

        matrix = [
            np.frombuffer(b"".join(part.to_pylist()), "<u2").reshape(-1, REGISTERS) for part in (sketch_a, sketch_b)
        ]
        sizes = [part.to_numpy(zero_copy_only=False).astype(float) for part in (size_a, size_b)]
        steps = range(0, len(sizes[0]), 1000)
        return pa.array(
            np.concatenate(
                [estimated_similarity(*[part[k : k + 1000] for part in (*sizes, *matrix)]) for k in steps] or [[]]
            ),
            pa.float64(),
        )

    def side(name: str, table: DataFrame) -> DataFrame:
        return table.select(*[F.col(c).alias(name if c == "set" else f"{c}_{name}") for c in table.columns])

    likely = staging.keep(
        pairs.join(side("a", sketches), "a")
        .join(side("b", sketches), "b")
        .where(estimate("n_shingles_a", "n_shingles_b", "sketch_a", "sketch_b") >= least)
        .select("a", "b")
    )
    both = F.size(F.array_intersect("members_a", "members_b"))
    every = F.size("members_a") + F.size("members_b") - both
    # In whole hundredths, so that a pair exactly at the limit counts.
    return staging.keep(
        likely.join(side("a", sets), "a")
        .join(side("b", sets), "b")
        .where(100 * both >= round(100 * similarity) * every)
        .select("a", "b")
    )


def _compared(
    groups: DataFrame, sets: DataFrame, similarity: float, block_shingles: int = 500_000, block_sets: int = 1000
) -> DataFrame:
    """Connects sets of one group ``lead`` that have different roots, by their full sets.

    Sets with the root ``main`` are connected already, so only the others are
    compared with all. Both kinds are dealt into blocks of about
    ``block_shingles`` hashes and at most about ``block_sets`` sets, and a task
    compares two blocks by one matrix product. At most one row for each set
    leaves the task: the first set that it is connected to there.
    """
    apart = F.col("root") != F.col("main")

    def blocks(which):
        shingles = F.sum(F.when(which, F.col("n_shingles")).otherwise(0))
        return F.greatest(F.ceil(shingles / block_shingles), F.ceil(F.count_if(which) / block_sets))

    sizes = groups.groupBy("lead").agg(blocks(apart).alias("apart"), blocks(~apart).alias("together"))
    draw = F.xxhash64("set")
    dealt = groups.join(sizes, "lead").select(
        "lead",
        "set",
        "root",
        F.when(apart, F.pmod(draw, "apart")).otherwise(F.col("apart") + F.pmod(draw, "together")).alias("block"),
        F.explode(
            F.sequence(F.lit(0).cast("long"), F.col("apart") + F.when(apart, F.col("together")).otherwise(0) - 1)
        ).alias("other"),
    )
    both = dealt.select(
        "lead", "set", "root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    ).join(sets, "set")

    def compare(table):
        import numpy as np
        import pyarrow as pa

        names = table.column("set").to_numpy()
        values = table.column("members").combine_chunks()
        counts = values.value_lengths().to_numpy()
        _, place, seen = np.unique(values.flatten().to_numpy(), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(names)), counts)
        common = seen[place] > 1
        number = np.cumsum(seen > 1) - 1
        row, column = row[common], number[place[common]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        shared = np.zeros((len(names), len(names)), np.float32)
        for low in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
            a, b = np.searchsorted(column, (low, low + 4096))
            held = np.zeros((len(names), 4096), np.float32)
            held[row[a:b], column[a:b] - low] = 1
            shared += held @ held.T
        # shared / (all - shared) >= limit / 100, in numbers that hold every count exactly.
        limit = round(100 * similarity)
        near = (100.0 + limit) * shared.astype(np.float64) >= limit * (counts[:, None] + counts[None, :])
        first, last = np.arange(len(names), dtype=np.int32), None
        while last is None or (first != last).any():
            last = first
            first = np.minimum(last, np.where(near, last[None, :], np.int32(len(names))).min(1))
            first = first[first]
        root = table.column("root").to_numpy()
        new = root != root[first]
        return pa.table({"a": names[new], "b": names[first[new]]})

    return both.groupBy("lead", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(
    documents: DataFrame,
    similarity: float = 0.8,
    words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have at least this Jaccard similarity.

    Returns one row per document: its id, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (whether that is its own id). Documents without words link with
    nothing. Rows that repeat an id are returned each; rows without an id link
    like others, but are kept only where no linked row has one. Other columns
    are ignored.

    Documents with equal sets count as one from the start. Candidates share one
    of 25 bands of 5 registers; a pair at 0.8 is missed with a chance below
    0.0001. A band's members are compared with the one that shares most bands
    with others. Where that leaves them in several components, the members of
    the bands with the same lead that are not connected to it are compared with
    all of them, in blocks.
    """
    staging = Staging(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = staging.keep(_sketched(texts, words))
    classes = staging.keep(rows.where("set is not null").groupBy("set").agg(F.min("id").alias("first_id"), F.min("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))
    sketches = classes.select("set", "n_shingles", "sketch")
    bands = F.array(
        *[F.xxhash64(F.lit(k), F.substring("sketch", 1 + 2 * ROWS * k, 2 * ROWS)) for k in range(BANDS)]
    )
    spread = classes.select("set", F.explode(bands).alias("band"))
    shared = staging.keep(spread.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    members = staging.keep(spread.join(shared, "band"))
    # The text that others were copied from shares bands with all of them, so it has most company.
    company = members.groupBy("set").agg(F.sum("n").alias("company"))
    members = staging.keep(members.select("band", "set").join(company, "set"))
    leads = staging.keep(members.groupBy("band").agg(F.max(F.struct("company", "set")).alias("lead")))
    led = staging.keep(members.join(leads, "band").select("set", F.col("lead.set").alias("lead")).distinct())
    involved = members.select("set").distinct()
    chosen = rows.join(involved, "set", "left_semi").groupBy("set").agg(F.min(F.struct("id", "text_hash")).alias("text_key"))
    keyed = texts.select(F.struct("id", F.xxhash64("text").alias("text_hash")).alias("text_key"), "text")
    sets = staging.keep(_full_sets(keyed.join(chosen, "text_key").select("set", "text"), words).dropDuplicates(["set"]))

    pairs = led.where("set <> lead").select(F.least("set", "lead").alias("a"), F.greatest("set", "lead").alias("b"))
    links = _confirmed(pairs.distinct(), sketches, sets, similarity, staging)
    roots = components(links, staging).withColumnRenamed("node", "set")
    placed = staging.keep(
        led.join(roots, "set", "left")
        .withColumn("root", F.coalesce("root", "set"))
        .join(classes.select("set", "n_shingles"), "set")
    )
    main = F.max(F.when(F.col("set") == F.col("lead"), F.col("root")))
    divided = (
        placed.groupBy("lead")
        .agg(F.min("root").alias("low"), F.max("root").alias("high"), main.alias("main"))
        .where("low <> high")
    )
    open_groups = staging.keep(placed.join(divided.select("lead", "main"), "lead"))
    links = links.unionByName(staging.keep(_compared(open_groups, sets, similarity)))
    roots = components(links, staging).withColumnRenamed("node", "set")

    placed = classes.join(roots, "set", "left").select("set", "first_id", F.coalesce("root", "set").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = staging.keep(placed.join(smallest, "root").select("set", "component_id"))
    component = F.when(F.col("set").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return rows.select("id", "n_shingles", "set").join(named, "set", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"),
    )
