import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ohlcflow.llm.packing import WordEncoder, cut, pack

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Texts made up for the tests: odd white space, special tokens as text, marks, accents and repeats.
TEXTS = [
    None,
    "",
    " \n\t ",
    "The quick BROWN fox, it's 42.",
    "a\x01b \x01 c d e\x1cf",
    "<|endoftext|> and <|ENDOFTEXT|> Word",
    "École déjà́ e ́ ΣΑΣ straße İ",
    "word " * 9000,
    "one two three four five six " * 700,
    *["same text here"] * 40,
    "x" * 5000,
]


def test_ids_equal_those_of_whole_texts():
    whole = Tokenizer.from_file(VOCABULARY)
    for text, ids in zip(TEXTS, WordEncoder(VOCABULARY).encode(TEXTS), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_signs_after_a_known_word_do_not_make_it_a_new_one():
    encoder, asked = WordEncoder(VOCABULARY), []
    list(encoder.encode(["Harvest time"]))

    class Recorded:
        def __getattr__(self, name, whole=encoder.tokenizer):
            def call(texts, **options):
                asked.append(str(texts))
                return getattr(whole, name)(texts, **options)

            return call

    encoder.tokenizer = Recorded()
    text = "harvest, harvest. time... time?!"
    (ids,) = encoder.encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids
    assert asked and not any("harvest" in texts or "time" in texts for texts in asked)


@pytest.mark.parametrize("length", [1, 2, 63, 1000, 2047, 2049, 3000, 4095, 4096, 4097, 12_289])
def test_cut_covers_the_length_in_few_pieces(length):
    pieces = cut(length, 4096, 0.01)
    assert sum(pieces) == length and min(pieces) > 0
    assert len(pieces) <= length // 4096 + 5


def test_pack_places_every_token_once(spark):
    rows = [(None if i == 3 else i, text, "clash") for i, text in enumerate(TEXTS * 4)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    whole = Tokenizer.from_file(VOCABULARY)
    pieces = pack(documents, VOCABULARY, capacity=4096).collect()
    by_doc, by_sequence = {}, {}
    for piece in pieces:
        assert len(piece.ids) == 4 * piece.length
        by_doc.setdefault(piece.doc_id, []).append(piece)
        by_sequence.setdefault(piece.sequence_id, []).append(piece)
    for doc_id, text, _ in rows:
        own = sorted(by_doc[doc_id], key=lambda piece: piece.start)
        ids = np.frombuffer(b"".join(piece.ids for piece in own), "<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert [piece.start for piece in own] == np.cumsum([0, *[piece.length for piece in own[:-1]]]).tolist()
        assert {piece.doc_tokens for piece in own} == {len(ids)}
    padding = tokens = 0
    for own in by_sequence.values():
        own.sort(key=lambda piece: piece.offset)
        assert [piece.offset for piece in own] == np.cumsum([0, *[piece.length for piece in own[:-1]]]).tolist()
        used = sum(piece.length for piece in own)
        assert used <= 4096
        tokens += used
        padding += 0 if used & (used - 1) == 0 else 4096 - used
    assert padding <= 0.02 * tokens


def test_no_documents_give_no_pieces(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
