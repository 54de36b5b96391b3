"""Mine hard negatives: rows of another label that score nearly as high as an anchor's true matches.

Scores are integer inner products of quantised vectors. Every row stores its
length and its angles to a few reference directions. By the triangle inequality
these angles bound the angle between two rows, and with it their score, without
looking at their components. Only where these bounds overlap the window of
scores that is asked for are the components multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ohlcflow.llm.staging import Staging

#: Widens every bound on an angle by more than the rounding errors of the angles.
SLACK = 1e-6
#: Anchors whose windows are tested together.
_TILE = 64

_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(
    embeddings: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    lowest_percent: int = 80,
    scale: int = 256,
    references: int = 16,
    block_size: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its best matches, the hardest rows of other labels.

    ``anchors`` holds the ids to ask for. A component ``x`` counts as
    ``floor(scale * x)`` and a score is the inner product of two rows. An
    anchor's positives are the ``positives`` best other rows of its label. For
    each of them come the ``negatives`` best rows of other labels that score from
    ``lowest_percent`` percent of the positive's score up to that score. Ties go
    to the smaller id. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score. An anchor without a
    positive, or a positive without a negative, gives no row.

    Ids are whole numbers. Rows without an id, label or vector take no part, nor
    do those with a missing or non-finite component or too long for 64-bit
    scores. Of rows that repeat an id, the one with the smallest label, then
    vector, counts. Vectors of different dimensions are not compared. Other
    columns are ignored.

    Anchors and rows meet in blocks of at most about ``block_size`` rows, so no
    task grows with a label or a group of copies. The reference directions are
    ``references`` of the rows; all others are compared by them, none is left out.
    """
    spark, staging = embeddings.sparkSession, Staging(embeddings.sparkSession, "hard-negatives")
    vector = F.col(vector_column).cast("array<double>")
    sane = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = staging.keep(
        embeddings.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & vector.isNotNull() & sane)
        .select(F.col(id_column).cast("long").alias("id"), F.struct(F.col(label_column).alias("label"), vector.alias("vector")).alias("row"))
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", F.xxhash64("row.label").alias("label"), "row.vector", F.size("row.vector").alias("size"))
    )
    asked = anchors.select(F.col(id_column).cast("long").alias("id")).distinct()
    found = spark.createDataFrame([], _RESULT)
    for size in [row.size for row in rows.select("size").distinct().collect()]:  # one in practice
        meeting = _Meeting(rows.where(F.col("size") == size), asked, scale, references, block_size, staging)
        best = Window.partitionBy("id").orderBy(F.desc("score"), "other")
        matches = (
            meeting.search(_matches(positives), "id long, other long, score long")
            .withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= positives)
        )
        wanted = staging.keep(matches.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("other", "score"))).alias("matches")))
        hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
        one = (
            meeting.search(_negatives(negatives, lowest_percent), _RESULT.replace("rank int, ", ""), wanted)
            .withColumn("rank", F.row_number().over(hardest))
            .where(F.col("rank") <= negatives)
        )
        found = found.unionByName(one)
    return found


class _Meeting:
    """All anchors and all rows of one dimension, in blocks that meet pairwise."""

    def __init__(self, rows: DataFrame, asked: DataFrame, scale: int, references: int, block_size: int, staging: Staging):
        import numpy as np

        sample = rows.orderBy(F.xxhash64("id")).limit(references).select("vector").collect()
        directions = np.floor(np.array([row.vector for row in sample], float).reshape(len(sample), -1) * scale)
        lengths = np.linalg.norm(directions, axis=1, keepdims=True)
        directions /= np.where((lengths > 0) & np.isfinite(lengths), lengths, 1)
        placed = staging.keep(
            rows.mapInArrow(_placed(directions, scale), "id long, label long, vector array<long>, length double, angles array<double>, near int")
        )
        # Rows near one reference share blocks, so that bounds rule out many of them together.
        first, start = {}, 0
        for near, count in placed.groupBy("near").count().orderBy("near").collect():
            first[near] = (start, -(-count // block_size))
            start += first[near][1]
        self.blocks = start
        spots = rows.sparkSession.createDataFrame([(k, *v) for k, v in first.items()], "near int, start int, parts int")
        anchors = staging.keep(placed.join(asked, "id", "left_semi"))
        self.groups = -(-anchors.count() // max(1, block_size // 4))
        self.anchors = anchors.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(max(1, self.groups))).cast("int"))
        self.rows = staging.keep(
            placed.join(spots, "near").withColumn("block", (F.col("start") + F.pmod(F.xxhash64("id"), "parts")).cast("int")).drop("start", "parts")
        )

    def search(self, compare, result: str, wanted: DataFrame | None = None) -> DataFrame:
        """What ``compare`` finds for each group of anchors in each block of rows."""
        anchors = self.anchors if wanted is None else self.anchors.join(wanted, "id")
        sent = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(0, self.blocks - 1)))))
        met = self.rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(max(0, self.groups - 1)))))
        return sent.groupBy("group", "block").cogroup(met.groupBy("group", "block")).applyInArrow(compare, result)


def _placed(directions, scale: int):
    """Quantises vectors and measures their lengths and angles to the reference directions."""

    def place(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            with np.errstate(over="ignore", invalid="ignore"):
                vectors = np.floor(_matrix(batch.column(2), batch.num_rows) * scale)
                lengths = np.sqrt((vectors * vectors).sum(1))
            held = lengths < 2.0**31  # no score of two such rows exceeds 2^62
            vectors, lengths = vectors[held], lengths[held]
            cosines = vectors @ directions.T / np.where(lengths > 0, lengths, 1)[:, None]
            angles = np.arccos(np.clip(cosines, -1, 1))
            ids, labels = (batch.column(i).filter(pa.array(held)) for i in (0, 1))
            near = pa.array(angles.argmin(1).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [ids, labels, _lists(vectors.astype(np.int64)), pa.array(lengths), _lists(angles), near],
                names=["id", "label", "vector", "length", "angles", "near"],
            )

    return place


def _matrix(lists, count: int):
    """Lists of one length as a matrix."""
    values = lists.flatten().to_numpy()
    return values.reshape(count, len(values) // max(1, count))


def _lists(matrix):
    """A matrix as one list a row."""
    import numpy as np
    import pyarrow as pa

    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(matrix.ravel()))


class _Side:
    """Rows of one block as arrays, by ascending id or as ``order`` says."""

    def __init__(self, table, *order: str):
        import numpy as np

        table = table.sort_by([(name, "ascending") for name in (*order, "id")])
        self.table, self.count = table, table.num_rows
        self.ids, self.labels, self.lengths = (table.column(name).to_numpy() for name in ("id", "label", "length"))
        self.vectors, self.angles = (_matrix(table.column(name).combine_chunks(), self.count) for name in ("vector", "angles"))
        # Sums of whole numbers below 2^53 are exact as doubles, which multiply faster.
        self.exact = np.float64 if self.count == 0 or self.lengths.max() < 2.0**26 else np.int64
        self.vectors = self.vectors.astype(self.exact)


def _bounds(asking: _Side, here: slice, rows: _Side):
    """The lowest and highest score that each of some anchors can have with each row.

    The angle to a row is bounded for all these anchors at once, from the range of their
    angles to each reference. Bounds for each pair would take longer than its score.
    """
    import numpy as np

    first, last = asking.angles[here].min(0), asking.angles[here].max(0)
    least = np.maximum(rows.angles - last, first - rows.angles).max(1, initial=0)
    most = np.minimum(rows.angles + last, 2 * np.pi - first - rows.angles).min(1, initial=np.pi)
    scale = asking.lengths[here][:, None] * rows.lengths
    low = np.floor(scale * (np.cos(np.minimum(most + SLACK, np.pi)) - 1e-12))
    return low, np.ceil(scale * (np.cos(np.maximum(least - SLACK, 0)) + 1e-12))


def _scores(asking: _Side, here: slice, rows: _Side, overlap):
    """The scores of rows that some anchor's window may hold, and which of its pairs do not matter."""
    import numpy as np

    columns = np.flatnonzero(overlap.any(0))
    kind = np.int64 if np.int64 in (asking.exact, rows.exact) else np.float64
    found = asking.vectors[here].astype(kind, copy=False) @ rows.vectors[columns].astype(kind, copy=False).T
    return columns, found.astype(np.int64), overlap[:, columns]


def _kth(values, allowed, k: int):
    """The k-th highest allowed value of each line, or the lowest number where there are fewer."""
    import numpy as np

    lowest = np.iinfo(np.int64).min if values.dtype == np.int64 else -np.inf
    if values.shape[1] < k:
        return np.full(len(values), lowest)
    return np.partition(np.where(allowed, values, lowest), -k, axis=1)[:, -k]


def _best(scores, allowed, k: int):
    """Line, column and score of the k best allowed entries of each line, ties to the first column."""
    import numpy as np

    if 16 * np.count_nonzero(allowed) > allowed.size:  # fewer are sorted faster than the k-th is sought
        allowed = allowed & (scores >= _kth(scores, allowed, k)[:, None])
    line, column = np.nonzero(allowed)
    score = scores[line, column]
    order = np.lexsort((column, -score, line))
    line, column, score = line[order], column[order], score[order]
    place = np.arange(len(line)) - np.searchsorted(line, line)
    return line[place < k], column[place < k], score[place < k]


def _by_label(asked, block) -> Iterator[tuple[_Side, _Side]]:
    """The anchors and the rows of each label that both have."""
    asked, block = (table.sort_by("label") for table in (asked, block))
    labels, held = (table.column("label").to_numpy() for table in (asked, block))
    for label in sorted({*labels.tolist()} & {*held.tolist()}):
        sides = []
        for table, values in ((asked, labels), (block, held)):
            start, end = values.searchsorted(label), values.searchsorted(label, "right")
            sides.append(table.slice(start, end - start))
        yield _Side(sides[0], "near"), _Side(sides[1])


def _matches(k: int):
    """Each anchor's best rows of its own label within one block."""

    def compare(asked, block):
        import numpy as np
        import pyarrow as pa

        found = []
        for asking, rows in _by_label(asked, block):
            for start in range(0, asking.count, _TILE):
                here = slice(start, start + _TILE)
                able = asking.ids[here][:, None] != rows.ids
                low, high = _bounds(asking, here, rows)
                columns, scores, able = _scores(asking, here, rows, able & (high >= _kth(low, able, k)[:, None]))
                line, column, score = _best(scores, able, k)
                found.append((asking.ids[here][line], rows.ids[columns[column]], score))
        parts = [np.concatenate([part[i] for part in found] or [np.zeros(0, np.int64)]) for i in range(3)]
        return pa.table(dict(zip(("id", "other", "score"), parts, strict=True)))

    return compare


def _negatives(k: int, lowest_percent: int):
    """Each anchor's and positive's best rows of other labels in the positive's window, within one block."""

    def compare(asked, block):
        import numpy as np
        import pyarrow as pa

        asking, rows, found = _Side(asked, "near"), _Side(block), []
        matches = asking.table.column("matches").to_pylist()
        for start in range(0, asking.count if rows.count else 0, _TILE):
            here = slice(start, start + _TILE)
            # Positives below zero have no window, as its lower end is above its upper end.
            windows = [[(one["other"], -(-lowest_percent * one["score"] // 100), one["score"]) for one in ones] for ones in matches[here]]
            lowest = np.array([min(bottom for _, bottom, _ in ones) for ones in windows], np.int64)
            highest = np.array([max(top for _, _, top in ones) for ones in windows], np.int64)
            low, high = _bounds(asking, here, rows)
            other = asking.labels[here][:, None] != rows.labels
            columns, scores, other = _scores(asking, here, rows, other & (low <= highest[:, None]) & (high >= lowest[:, None]))
            for place in range(max(map(len, windows))):
                some = np.flatnonzero([len(ones) > place for ones in windows])
                ids, bottoms, tops = np.array([windows[i][place] for i in some], np.int64).T
                held = scores[some]
                line, column, score = _best(held, other[some] & (held <= tops[:, None]) & (held >= bottoms[:, None]), k)
                found.append((asking.ids[here][some[line]], ids[line], rows.ids[columns[column]], tops[line], score))
        parts = [np.concatenate([part[i] for part in found] or [np.zeros(0, np.int64)]) for i in range(5)]
        return pa.table(dict(zip(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"), parts, strict=True)))

    return compare
