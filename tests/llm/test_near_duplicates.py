import random
import re

import numpy as np
import pytest

from ohlcflow.llm.near_duplicates import REGISTERS, _compared, estimated_similarity, near_duplicates, registers
from ohlcflow.llm.shingles import mixed, shingle_sets


def word_set(text, size):
    words = re.findall(rb"[^\x20\x09-\x0d]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    count = len(words)
    return {tuple(words[i : i + size]) for i in range(max(count - size + 1, 1))} if count else set()


def test_hashed_sets_are_as_large_as_the_sets():
    texts = [None, "", " \t\n", "One", "one two", "ONE  two three", "a b a b a b", "é É \x1f x", "word " * 300_000 + "end"]
    texts += ["x" * 3_000_000 + " y z"]
    for size in (1, 2, 5):
        assert [len(one) for one in shingle_sets(texts, size)] == [len(word_set(text, size)) for text in texts]
    assert shingle_sets(["One two"], 2)[0] == shingle_sets(["b c", "one TWO "], 2)[1]


@pytest.mark.parametrize("shared", [0, 300, 800])
def test_estimate_is_near_the_similarity(shared):
    pool = mixed(np.arange(1, 3000, dtype=np.uint64))
    one, two = pool[:1000], pool[1000 - shared : 2200 - shared]
    sketch = [np.frombuffer(one_sketch, "<u2")[None] for one_sketch in registers([one, two])]
    found = estimated_similarity(np.array([1000.0]), np.array([1200.0]), *sketch)[0]
    truth = shared / (2200 - shared)
    assert abs(found - truth) <= 5 * (max(truth, 0.02) * (1 - truth) / REGISTERS) ** 0.5


def grouped(rows, size):
    """Smallest reachable id by comparing all pairs of documents."""
    sets = [word_set(text, size) for _, text in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[top(i)] = top(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), doc), doc)
    return {doc: (len(sets[i]), least[top(i)]) for i, (doc, _) in enumerate(rows)}


@pytest.mark.parametrize("seed", [1, 2])
def test_same_groups_as_by_comparing_all_pairs(spark, seed):
    pick = random.Random(seed)
    rows = []
    for _ in range(25):  # families that drift away from their first text, step by step
        words = [str(pick.randint(0, 400)) for _ in range(pick.randint(1, 120))]
        for _ in range(pick.randint(1, 14)):
            rows.append(" ".join(words))
            for _ in range(pick.choice([0, 1, 1, len(words) // 25])):
                words[pick.randrange(len(words))] = str(pick.randint(0, 400))
    rows += [None, "", "  ", "exact copy of it"] + ["exact copy OF it"] * 30
    pick.shuffle(rows)
    rows = list(enumerate(rows))
    table = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, kept int").repartition(4)
    found = near_duplicates(table, words=2).collect()
    expected = grouped(rows, 2)
    assert len(found) == len(rows)
    for row in found:
        assert (row.n_shingles, row.component_id) == expected[row.doc_id]
        assert row.kept == (row.doc_id == row.component_id)


def test_missing_and_repeated_ids_and_no_rows(spark):
    rows = [(None, "a b c"), (None, "a b c"), (4, "x y z"), (4, "x y z"), (3, "X y z"), (None, "x y z"), (7, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(row.doc_id), str(row.component_id), row.kept) for row in near_duplicates(table).collect())
    assert found == [
        ("3", "3", True), ("4", "3", False), ("4", "3", False), ("7", "7", True),
        ("None", "3", False), ("None", "None", True), ("None", "None", True),
    ]
    assert near_duplicates(table.limit(0)).count() == 0


def test_comparing_in_small_blocks_connects_each_family(spark):
    """Four families of sets in one group; only the lead's own family is connected beforehand."""
    rows = [(n, [n % 4 * 1000 + k for k in range(50)] + [10_000 + n]) for n in range(40)]
    sets = spark.createDataFrame(rows, "set long, members array<long>")
    placed = [(0, n, 0 if n % 4 == 0 else n, 0, 51) for n in range(40)]
    groups = spark.createDataFrame(placed, "lead long, set long, root long, main long, n_shingles long")
    links = [(row.a, row.b) for row in _compared(groups, sets, 0.8, block_sets=4).collect()]
    assert all(a % 4 == b % 4 != 0 for a, b in links)
    for family in (1, 2, 3):
        reached, grown = {family}, True
        while grown:
            more = {n for link in links if reached & set(link) for n in link}
            grown, reached = not more <= reached, reached | more
        assert reached == set(range(family, 40, 4))
