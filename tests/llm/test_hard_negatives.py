import math

import numpy as np
import pyarrow as pa
import pytest

from ohlcflow.llm import hard_negatives as module
from ohlcflow.llm.hard_negatives import hard_negatives


def by_comparing_all(rows, anchors):
    """Every score of every pair, for rows of one dimension."""
    good = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a in anchors & good.keys():
        score = {i: sum(x * y for x, y in zip(good[a][1], v, strict=True)) for i, (_, v) in good.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if good[i][0] == good[a][0]][:5]:
            window = [i for i in order if good[i][0] != good[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(window[:5], 1)}
    return found


@pytest.mark.parametrize("block_size", [32, 8192])
def test_same_rows_as_by_comparing_all(spark, block_size):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8)) / 3
    rows = [(i, [float(x) for x in centres[i % 6] + draw.normal(size=8) * (0.02 if i % 2 else 0.3)], i % 4) for i in range(300)]
    rows += [(i, rows[0][1], i % 2) for i in range(300, 340)]  # copies under two labels
    rows += [(400, [0.0] * 8, 0), (401, None, 1), (402, [math.nan] * 8, 1), (403, [None] * 8, 1), (404, [1.0] * 8, None), (None, [1.0] * 8, 1)]
    rows += [(405, [-x for x in rows[0][1]], 9), (406, [-x for x in rows[1][1]], 9)]
    anchors = {i for i in range(0, 410, 10)} | {405}
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, label int, rank int")
    asked = spark.createDataFrame([(i,) for i in anchors], "vec_id long")
    found = [tuple(row) for row in hard_negatives(table, asked, block_size=block_size).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_comparing_all(rows, anchors)


def test_odd_tables(spark):
    kind = "vec_id long, embedding array<float>, label int"
    none = spark.createDataFrame([], kind)
    assert hard_negatives(none, none).count() == 0
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.5], 0), (3, [1.0, 0.25], 1), (4, [1.0], 1), (5, [], 1), (6, [1e30, 1.0], 1)]
    table = spark.createDataFrame(rows, kind)
    assert [tuple(r) for r in hard_negatives(table, table.where("vec_id = 1")).select("positive_id", "negative_id", "negative_score").collect()] == [(2, 3, 65536)]


def test_each_pair_is_scored_at_most_once(monkeypatch):
    vectors = np.random.default_rng(3).normal(size=(200, 8))
    directions = vectors[:4] / np.linalg.norm(vectors[:4], axis=1, keepdims=True)
    batch = pa.record_batch([pa.array(range(200)), pa.array([i % 5 for i in range(200)]), module._lists(vectors)], ["id", "label", "vector"])
    block = pa.Table.from_batches(module._placed(directions, 256)([batch]))
    asked, scored, score = block.slice(0, 20), [], module._scores

    def counted(asking, here, rows, overlap):
        columns, *rest = score(asking, here, rows, overlap)
        scored.append(len(asking.ids[here]) * len(columns))
        return columns, *rest

    monkeypatch.setattr(module, "_scores", counted)
    found = module._matches(5)(asked, block).to_pylist()
    assert sum(scored) <= 20 * 40  # rows of the anchor's own label only
    matches = [[{"other": f["other"], "score": f["score"]} for f in found if f["id"] == i] for i in asked["id"].to_pylist()]
    scored.clear()
    assert module._negatives(5, 80)(asked.append_column("matches", pa.array(matches)), block).num_rows
    assert sum(scored) <= 20 * 200  # not again for each positive
