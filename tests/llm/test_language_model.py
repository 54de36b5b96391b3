import itertools
import math
import random
from collections import Counter

import numpy as np

from ohlcflow.llm.language_model import _Model, text_scores


def tokens(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lowered).split(" ") if w] + [None]


def made_up_texts(count, seed=3):
    """Invented prose in which each word allows few next ones."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        word, text = draw.randrange(200), []
        for _ in range(draw.randrange(5, 60)):
            word = (word * 7 + draw.choice((1, 1, 1, 2, 3))) % 200
            text.append(f"Word{word}" if draw.random() < 0.98 else f"x{draw.random()}")
        rows.append((i, " ".join(text)))
    return rows


def test_counts_and_base_scores(spark):
    rows = made_up_texts(150) + [(150, None), (151, ""), (152, " \t\n"), (153, "É é"), (153, "É é"), (None, "Word1 word1")]
    table = spark.createDataFrame([(*row, 0.0) for row in rows], "doc_id long, text string, score double").repartition(3)
    found = text_scores(table, table.doc_id % 5 != 2, block_bytes=2000).collect()
    train = Counter(w for i, text in rows if i is not None and i % 5 != 2 for w in tokens(text))
    total, distinct = sum(train.values()), len(train)
    wanted = []
    for i, text in rows:
        words = tokens(text)
        base = sum(math.log10((train[w] + 1) / (total + distinct + 1)) for w in words)
        wanted.append((str(i), i is not None and i % 5 != 2, len(words), sum(w in train for w in words), total, round(base, 6)))
    got = [(str(r.doc_id), r.trained, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found]
    assert sorted(got) == sorted(wanted)
    assert all(r.score < 0 for r in found)


def test_all_texts_share_all_probability(spark):
    """Texts of up to eight words, each of them one of two known words or the unknown one, hold nearly all of it."""
    rows = [(i, text) for i, text in enumerate(["a", "b", "a b", "", "b", "a", "b a a", "", "a"] * 3)]
    every = [" ".join(words) for size in range(9) for words in itertools.product("ab?", repeat=size)]
    table = spark.createDataFrame(rows + [(1000 + i, text) for i, text in enumerate(every)], "doc_id long, text string")
    total = sum(10**r.score for r in text_scores(table, table.doc_id < 1000).collect() if not r.trained)
    assert 0.98 < total < 1 + 1e-9


def test_held_out_texts_are_likelier_than_by_word_frequency(spark):
    table = spark.createDataFrame(made_up_texts(600), "doc_id long, text string")
    held_out = [r for r in text_scores(table, table.doc_id % 7 != 2).collect() if not r.trained]
    assert sum(r.score for r in held_out) / sum(r.base_score for r in held_out) < 0.6


def test_table_counts():
    model = _Model(1, 0.8, 1.0, 1)
    keys = np.arange(1, 20_001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    draw = np.random.default_rng(1)
    for customers, mass in ((2, 0.3), (5, 2.0), (12, 0.05), (300, 4.0)):
        found = model.tables(np.full(len(keys), customers), np.full(len(keys), mass), keys, 1)
        one_by_one = np.ones(20_000)
        for seated in range(1, customers):
            one_by_one += draw.random(20_000) < mass / (mass + seated - 0.8 * one_by_one)
        assert found.min() >= 1 and found.max() <= customers
        assert abs(found.mean() / one_by_one.mean() - 1) < 0.02
    assert model.tables(np.array([0, 1]), np.ones(2), keys[:2], 1).tolist() == [0, 1]


def test_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert text_scores(none, none.doc_id > 0).count() == 0
