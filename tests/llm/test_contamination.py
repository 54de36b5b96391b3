import random

from ohlcflow.llm.contamination import contained_items, without_benchmark


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_same_items_as_by_comparing_all(spark):
    pick = random.Random(4)

    def some(count):
        return [f"w{pick.randint(0, 3000)}" for _ in range(count)]

    items = [" ".join(some(pick.choice([5, 6, 9, 20, 33, 60, 200]))) for _ in range(40)] + [None, "", "two words", items_twice := "a b c d e f g"]
    items.append(items_twice)
    texts = [None, "", "TWO words", "two words more", items_twice]
    for i in range(160):
        words = some(pick.choice([0, 3, 50, 400, 3000]))
        inside = (pick.choice(items[:40]) or "").upper().split()
        if i % 3 == 0:  # changed here and there, so that some stay below the limit
            inside = [word if pick.random() > 0.02 else "changed" for word in inside]
        if i % 4:
            at = pick.randint(0, len(words))
            words[at:at] = inside
        texts.append(" ".join(words))
    documents = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, keys int")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    expected = {
        (i, j)
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
        if shingles(item) and len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item))
    }
    found = contained_items(documents.repartition(3), benchmark).collect()
    assert {(row.doc.id, row.item_id) for row in found} == expected and len(found) == len(expected)
    left = without_benchmark(documents, benchmark)
    assert left.columns == documents.columns
    assert {row.doc_id for row in left.collect()} == set(range(len(texts))) - {i for i, _ in expected}


def test_nothing_listed_or_nothing_to_search(spark):
    documents = spark.createDataFrame([(1, "a b c d e f"), (None, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert contained_items(documents, benchmark.limit(0)).count() == 0
    assert contained_items(documents.limit(0), benchmark).count() == 0
    assert without_benchmark(documents, benchmark).count() == 1
