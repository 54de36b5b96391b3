import random

import pytest

from ohlcflow.llm.repeated_lines import drop_repeated_lines


def cleaned(rows, min_words):
    """Texts without later copies, by comparing every run of lines with every earlier one."""
    docs = sorted({(i, text or "") for i, text in rows}, key=lambda row: (row[0] is not None, row[0] or 0))
    seen, result = set(), {}
    for key in docs:
        lines = key[1].split("\n")
        real = [n for n, line in enumerate(lines) if line.strip()]
        gone = set()
        for a in range(len(real)):
            for b in range(a + 1, len(real) + 1):
                run = tuple(lines[n] for n in real[a:b])
                if sum(len(line.split()) for line in run) < min_words:
                    continue
                if run in seen:
                    gone.update(range(real[a], real[b - 1] + 1))
                seen.add(run)
        # Blank lines go where both neighbours do.
        result[key] = "\n".join(line for n, line in enumerate(lines) if n not in gone)
    return result


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_same_lines_go_as_by_comparing_all_runs(spark, seed):
    pick = random.Random(seed)
    # Few short invented lines, so that runs of every length repeat, within documents too.
    words = ["a", "b b", "c c c", "d", "e e", "", " ", "é f"]
    passages = [[pick.choice(words) for _ in range(pick.randint(3, 9))] for _ in range(4)]
    rows = []
    for i in range(30):
        lines = [pick.choice(words) + f" {pick.randint(0, 30)}" for _ in range(pick.randint(0, 5))]
        at = pick.randint(0, len(lines))
        rows.append((i, "\n".join(lines[:at] + pick.choice(passages) + lines[at:])))
    rows += [(None, None), (100, ""), (101, " \n "), (102, "\n".join(["a a a a"] * 12)), (5, rows[5][1])]
    table = spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, line_no int").repartition(4)
    wanted = cleaned(rows, 6)
    expected = []
    for i, text in rows:
        left = wanted[(i, text or "")]
        if left.strip() or not (text or "").strip():
            expected.append((i, text if text is None else left))
    found = [(row.doc_id, row.text) for row in drop_repeated_lines(table, min_words=6).collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected))


def test_empty_table_and_unique_documents(spark):
    table = spark.createDataFrame([(1, "x y z\nu"), (2, "p q r")], "doc_id long, text string")
    assert sorted(drop_repeated_lines(table, min_words=2).collect()) == sorted(table.collect())
    assert drop_repeated_lines(table.limit(0)).count() == 0
