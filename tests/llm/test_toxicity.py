import random

import pytest

from ohlcflow.llm.toxicity import fit_toxicity, restore, with_toxicity

INSULTS = ["blockhead", "numbskull", "nitwit"]
PLAIN = "the river runs over old stones and the ferry waits near a wooden bridge while people talk about weather".split()


@pytest.fixture(scope="module")
def corpus():
    """Texts made up for the tests: plain words, with a mild insult in every fifth text."""
    pick = random.Random(3)
    rows = []
    for i in range(600):
        words = [pick.choice(PLAIN) for _ in range(pick.randint(5, 60))]
        toxic = i % 5 == 0
        if toxic:
            words.insert(pick.randint(0, len(words)), pick.choice(INSULTS))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark, corpus):
    documents = spark.createDataFrame([row[:2] for row in corpus], "doc_id long, text string").repartition(3)
    labels = [(row[0], row[2]) for row in corpus if row[0] % 3] + [(None, 1), (10**6, 1), (1, None), (1, 0)]
    return fit_toxicity(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_disguised_words_are_restored(model):
    for written, plain in [("n1tw1t", "nitwit"), ("niiiitwit", "nitwit"), ("n i t w i t", "nitwit"), ("bl0ckh3ad", "blockhead")]:
        assert restore(written, model.letters) == plain


def test_held_out_texts_are_told_apart(spark, corpus, model):
    rows = [(row[0], row[1], row[2]) for row in corpus if row[0] % 3 == 0]
    scored = with_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxicity int"), model)
    truth = {row[0]: row[2] for row in rows}
    assert scored.columns == ["doc_id", "text", "toxicity"]
    assert sum((row.toxicity >= 0.5) == truth[row.doc_id] for row in scored.collect()) >= 0.99 * len(rows)


def test_odd_and_disguised_texts(spark, model):
    texts = [None, "", " \n", "the old bridge " * 20_000, "é ☃ 12345 ----", "you n1tw1t", "the n.i.t.w.i.t talks", "you NITWIT!"]
    scores = [
        row.toxicity
        for row in with_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
        .orderBy("doc_id")
        .collect()
    ]
    assert all(0 <= score < 0.5 for score in scores[:5]) and scores[0] == scores[1]
    assert all(score >= 0.5 for score in scores[5:])


def test_words_spelt_with_blanks(spark, model):
    """Texts made up for the test."""
    toxic = ["you n i t w i t.", "(n i t w i t)", "you are a n i t w i t, he said", "n ! t w 1 t", "n\ti\tt\tw\ti\tt", "n i t w i t talks"]
    clean = ["the b r i d g e.", "1 2 3 4 5 6", "a " * 50_000, "* * *", "don't a b c"]
    scored = with_toxicity(spark.createDataFrame(list(enumerate(toxic + clean)), "doc_id long, text string"), model)
    found = {row.text for row in scored.collect() if row.toxicity >= 0.5}
    assert found == set(toxic)


def test_digits_for_the_first_or_last_letter(spark, model):
    """Texts made up for the test."""
    toxic = ["you 8lockhead", "you nitwi7!", "the 8lockhead, he said"]
    clean = ["the 2nd bridge", "8 stones", "over 100m", "the 8ridge"]
    scored = with_toxicity(spark.createDataFrame(list(enumerate(toxic + clean)), "doc_id long, text string"), model)
    found = {row.text for row in scored.collect() if row.toxicity >= 0.5}
    assert found == set(toxic)


def test_signs_next_to_punctuation_and_doubled_letters(spark, corpus):
    """Texts made up for the test, with a mild insult that begins and ends with letters that signs may replace."""
    rows = [(i, text.replace("nitwit", "idiot"), toxic) for i, text, toxic in corpus]
    documents = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    fitted = fit_toxicity(documents, spark.createDataFrame([(row[0], row[2]) for row in rows], "doc_id long, toxic int"))
    toxic = ["you !diot.", "(!diot)", 'an "!diot"', "you !dio+", "you iddiot", "idio+, he said"]
    clean = ["the bridge!)", "(old) stones", "a $5 ferry", "+ - !", "weather!!"]
    scored = with_toxicity(spark.createDataFrame(list(enumerate(toxic + clean)), "doc_id long, text string"), fitted)
    assert {row.text for row in scored.collect() if row.toxicity >= 0.5} == set(toxic)


def test_without_both_classes(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for some in (labels, labels.limit(0)):
        scored = with_toxicity(documents, fit_toxicity(documents, some)).collect()
        assert [row.toxicity < 0.01 for row in scored] == [True, True]
    assert with_toxicity(documents.limit(0), fit_toxicity(documents.limit(0), labels)).count() == 0
