import numpy as np

from ohlcflow.llm.near_vectors import Forest, near_vectors


def test_same_links_as_by_comparing_all(spark):
    draw = np.random.default_rng(2)
    rows = []
    for label in (0, 0, 0, 1, None):
        for _ in range(60):
            centre = draw.normal(size=32)
            rows.append(([float(x) for x in centre], label))
            for _ in range(draw.integers(0, 6)):
                rows.append(([float(x) for x in centre + draw.normal(size=32) * 0.27], label))
    rows += [([float(x) for x in rows[0][0]], 0)] * 50  # copies
    rows += [(None, 0), ([0.0] * 32, 0), ([float("nan")] + [1.0] * 31, 0), ([None] + [1.0] * 31, 0), ([1.0, 2.0], 0), ([], 1)]
    rows = [(i, vector, label, 5) for i, (vector, label) in enumerate(rows)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links int").repartition(4)
    good = [i for i, v, label, _ in rows if label is not None and v and len(v) == 32 and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: np.array(rows[i][1]) / np.linalg.norm(rows[i][1]) for i in good}
    linked = {i: set() for i in range(len(rows))}
    for i in good:
        for j in good:
            if i != j and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.93:
                linked[i].add(j)
    found = {row.vec_id: row for row in near_vectors(table, leaf_size=40).collect()}
    assert len(found) == len(rows)
    wanted, got = sum(map(len, linked.values())), sum(row.n_links for row in found.values())
    assert 0.99 * wanted <= got <= wanted
    assert all(row.n_links <= len(linked[i]) for i, row in found.items())
    component = {i: i for i in linked}
    for _ in range(20):
        component = {i: min([component[i], *(component[j] for j in linked[i])]) for i in linked}
    assert sum(found[i].component_id != component[i] for i in linked) <= 0.01 * len(rows)
    assert all(row.kept == (row.vec_id == row.component_id) for row in found.values())


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_vectors(none).count() == 0


def test_deep_trees_part_few_near_vectors():
    draw = np.random.default_rng(4)
    centre = draw.normal(size=64)
    vectors = np.concatenate((draw.normal(size=(8000, 64)), centre + 0.26 * draw.normal(size=(4000, 64))))
    near = np.repeat(draw.normal(size=(4000, 64)), 2, axis=0)  # pairs, apart from all others
    vectors = np.concatenate((vectors, near + 0.26 * draw.normal(size=near.shape)))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    row, leaf = Forest(vectors, 6, 9, 0.93).leaves(vectors, np.full(len(vectors), 9))
    leaves = [set(one.tolist()) for one in np.split(leaf[np.argsort(row, kind="stable")], np.cumsum(np.bincount(row))[:-1])]
    pairs = [(i, i + 1) for i in range(12_000, 20_000, 2)] + [(8000 + i, 8000 + j) for i in range(300) for j in range(i)]
    linked = [(i, j) for i, j in pairs if vectors[i] @ vectors[j] >= 0.93]
    assert len(linked) > 10_000
    assert sum(leaves[i].isdisjoint(leaves[j]) for i, j in linked) <= 0.001 * len(linked)
    assert len(row) < 100 * len(vectors)
