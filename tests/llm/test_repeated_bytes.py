import random
from collections import Counter

import pytest

from ohlcflow.llm.repeated_bytes import without_repeats


def shortened(texts, length):
    """What is left of each text, by counting every string of that length."""
    raw = [(text or "").encode() for text in texts]
    seen = Counter(one[i : i + length] for one in raw for i in range(len(one) - length + 1))
    for one in raw:
        gone = [False] * len(one)
        for i in range(len(one) - length + 1):
            if seen[one[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(gone[i] and (i == 0 or not gone[i - 1]) for i in range(len(one)))
        yield len(one), sum(gone), spans, bytes(c for c, out in zip(one, gone, strict=True) if not out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_same_bytes_go_as_by_counting_all_strings(spark, seed):
    pick = random.Random(seed)
    letters = "abcdefghij é"

    def some(low, high):
        return "".join(pick.choice(letters) for _ in range(pick.randint(low, high)))

    passages = [some(60, 900) for _ in range(8)]
    texts = [some(0, 300) + "".join(pick.choice(passages)[pick.randint(0, 90) :] + some(0, 80) for _ in range(pick.randint(0, 3))) for _ in range(60)]
    texts += [None, "", "x" * 700, "ab " * 300, passages[0], passages[0], some(99, 99), "y" * 100]
    table = spark.createDataFrame([(i, text, "old") for i, text in enumerate(texts)], "doc_id long, text string, kept string")
    found = {row.doc_id: tuple(row)[1:] for row in without_repeats(table.repartition(4), length=100).collect()}
    for i, wanted in enumerate(shortened(texts, 100)):
        assert (*found[i][:3], bytes(found[i][3])) == wanted, i


def test_repeated_rows_and_none(spark):
    table = spark.createDataFrame([(1, "z" + "long " * 3), (1, "z" + "long " * 3), (None, "q")], "doc_id long, text string")
    assert sorted(row.n_removed for row in without_repeats(table, length=16).collect()) == [0, 16, 16]
    assert without_repeats(table.limit(0)).count() == 0


def test_only_tables_that_the_result_reads_stay_on_disk(spark):
    from pathlib import Path

    from ohlcflow.session import shared_dir

    runs = Path(shared_dir(spark).removeprefix("file://"), "ohlcflow")
    before = set(runs.glob("repeated-bytes-*"))
    table = spark.createDataFrame([(1, "one " * 90), (2, "two " + "one " * 50)], "doc_id long, text string")
    shorter = without_repeats(table, length=100)
    (folder,) = set(runs.glob("repeated-bytes-*")) - before
    read = {Path(file.removeprefix("file:")).parent for file in shorter.inputFiles()}
    assert set(folder.iterdir()) == {path for path in read if path.parent == folder}
    assert sorted(row.n_removed for row in shorter.collect()) == [201, 360]
