"""Pack tokenised documents into training sequences of one fixed length.

Harmonic packing: a piece of between C/(k+1) and C/k tokens belongs to class
k, and a sequence of C tokens takes exactly k pieces of that class. No class
looks at another and no worker at another's sequences, so the whole job is one
pass over the documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID_BYTES = 4
_MARK = "\x01"
_AT_ONCE = 1 << 20
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


class WordEncoder(dict):
    """Token ids of texts, as little-endian 32-bit integers.

    For vocabularies that drop white space and join nothing across it: a text's
    ids are then those of its words in order, so each distinct word is
    tokenised once and looked up afterwards. Where the vocabulary also parts
    letters from the signs after them, a word with such signs has the ids of the
    bare word and of the signs. About ``max_words`` words are remembered, in two
    generations: when the newer one is full, the older one is forgotten but for
    the words that were met again since.
    """

    def __init__(self, tokenizer_file: str, max_words: int = 1_000_000):
        import numpy as np
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.max_words, self.older = max_words, {}
        self.mark = self._encoded(_MARK)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        #: Whether a token ends a unit of the vocabulary; all False if its tokens do not tell.
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        if suffix:
            self.ends[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
        self.signs = "".join(sign for sign in ".,;:!?" if self.ends[self._encoded(f"a{sign}")].tolist() == [True, True]).encode()

    def __missing__(self, word: bytes) -> bytes:
        found = self.older.get(word)
        self[word] = found = self._encoded(word.decode()).tobytes() if found is None else found
        return found

    def _encoded(self, text: str):
        import numpy as np

        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _tokenise(self, words: list[bytes], at_once: int = 500) -> None:
        """Remember the ids of words, found for many in one call."""
        letters, others = [], []
        for word in words:
            (letters if word.decode().isalpha() else others).append(word)
        for k in range(0, len(letters), at_once):
            some = letters[k : k + at_once]
            ids = self._encoded(b" ".join(some).decode())
            last = self.ends[ids].nonzero()[0]
            # As many units as words: each word is one. Else marks must tell the words apart.
            if len(last) == len(some):
                self._keep(some, ids, last + 1, 0)
            else:
                others += some
        others = [word for word in others if _MARK.encode() not in word] if len(self.mark) == 1 else []
        for k in range(0, len(others), at_once):
            some = others[k : k + at_once]
            ids = self._encoded(f" {_MARK} ".join(word.decode() for word in some))
            self._keep(some, ids, [*(ids == self.mark[0]).nonzero()[0], len(ids)], 1)

    def _keep(self, words: list[bytes], ids, ends, between: int) -> None:
        start, raw = 0, ids.tobytes()
        for word, end in zip(words, map(int, ends), strict=True):
            self[word] = raw[start * ID_BYTES : end * ID_BYTES]
            start = end + between

    def learn(self, words: set[bytes]) -> None:
        """Tokenise the words not met before."""
        if len(self) > self.max_words // 2:
            self.older = dict(self)
            self.clear()
        new = [word for word in words if word not in self and word not in self.older]
        stems = [word.rstrip(self.signs) for word in new] if self.signs else new
        signed = [(word, stem) for word, stem in zip(new, stems, strict=True) if len(stem) < len(word) and stem[-1:].isalpha()]
        self._tokenise(list(set(new).difference(word for word, _ in signed)))
        self._tokenise(list({stem for _, stem in signed if stem not in self and stem not in self.older}))
        for word, stem in signed:
            self[word] = self[stem] + self[word[len(stem) :]]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text in order; None counts as empty."""
        plain = [(text or "").encode() for text in texts]
        # Words differ less often in lower case; a text that may hold a special token keeps its case.
        plain = [text if b"<|" in text else text.translate(_LOWER) for text in plain]
        first = size = 0
        for k, text in enumerate(plain, 1):
            size += len(text)
            if size >= _AT_ONCE or k == len(plain):
                split = [text.split() for text in plain[first:k]]
                self.learn(set().union(*split))
                for words in split:
                    yield b"".join(map(self.__getitem__, words))
                first, size = k, 0


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str, max_words: int) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(tokenizer_file, max_words)


def cut(length: int, capacity: int, max_padding: float) -> list[int]:
    """Lengths of the pieces of a document: full sequences first, then as few as keep padding low.

    A rest stays whole if a sequence of such pieces leaves at most
    ``max_padding`` of its room empty. Else a piece of the next class's exact
    size is cut off, and the same holds for what remains.
    """
    pieces, rest = [capacity] * (length // capacity), length % capacity
    while rest:
        per_sequence = capacity // rest
        if capacity - per_sequence * rest <= max_padding * capacity:
            pieces.append(rest)
            break
        pieces.append(capacity // (per_sequence + 1))
        rest -= pieces[-1]
    return pieces


class _Sequences:
    """The open sequences of one worker, at most one for each class."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def add(self, doc: object, start: int, doc_tokens: int, ids: bytes) -> None:
        per_sequence = self.capacity // (len(ids) // ID_BYTES)
        pieces = self.open.setdefault(per_sequence, [])
        pieces.append((doc, start, doc_tokens, ids))
        if len(pieces) == per_sequence:
            self._close(self.open.pop(per_sequence))

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, doc_tokens, ids in pieces:
            length = len(ids) // ID_BYTES
            self.done.append((doc, start, length, doc_tokens, self.next_id, offset, ids))
            offset += length
        self.next_id += 1

    def finish(self) -> None:
        """Lay what no class could fill end to end; the last tokens go to sequences of 2^n tokens."""
        left = [piece for per_sequence in sorted(self.open) for piece in self.open[per_sequence]]
        self.open = {}
        tokens = sum(len(piece[3]) for piece in left) // ID_BYTES
        room, now = 0, []
        for doc, start, doc_tokens, ids in left:
            while ids:
                if not room:
                    if now:
                        self._close(now)
                    room, now = (self.capacity if tokens >= self.capacity else 1 << tokens.bit_length() - 1), []
                taken = ids[: room * ID_BYTES]
                now.append((doc, start, doc_tokens, taken))
                length = len(taken) // ID_BYTES
                ids, start, room, tokens = ids[len(taken) :], start + length, room - length, tokens - length
        if now:
            self._close(now)


def pack(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 2,
    max_padding: float = 0.01,
    max_words: int = 1_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut every document's tokens into pieces and place each in a sequence of at most ``capacity`` tokens.

    Returns one row per piece: the document's id, ``start`` (its tokens before
    the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (tokens
    before the piece in its sequence) and ``ids``, the piece's tokens as
    little-endian 32-bit integers. ``end_id`` closes each document. A null or
    empty text is that one token. Rows that repeat an id, or have none, are
    documents of their own. Other columns are ignored; no documents give no
    rows. Sequences whose length is neither ``capacity`` nor a power of two
    need padding, of ``max_padding`` at most beyond rounding.

    ``tokenizer_file`` must be readable on every worker and drop white space
    (see :class:`WordEncoder`). A worker remembers the tokens of about ``max_words``
    words, at some 150 bytes each; fewer take more time. It holds one open sequence per class, of
    which there are about 2 * sqrt(capacity), whatever the input's size.
    """
    id_type = documents.schema[id_column].dataType
    schema = T.StructType(
        [T.StructField(id_column, id_type)]
        + [T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")]
        + [T.StructField("ids", T.BinaryType())]
    )

    def packed(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder = word_encoder(tokenizer_file, max_words)
        end = end_id.to_bytes(ID_BYTES, "little")
        sequences = _Sequences(capacity, TaskContext.get().partitionId() << 32)
        arrow_type = None

        def rows() -> Iterator:
            done, sequences.done = sequences.done, []
            for k in range(0, len(done), 1000):
                columns = list(zip(*done[k : k + 1000], strict=True))
                types = [arrow_type, *[pa.int64()] * 5, pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)], names=schema.names
                )

        for batch in batches:
            arrow_type = batch.column(0).type
            for first in range(0, batch.num_rows, 1000):
                some = batch.slice(first, 1000)
                docs = some.column(0).to_pylist()
                for doc, ids in zip(docs, encoder.encode(some.column(1).to_pylist()), strict=True):
                    ids += end
                    start, total = 0, len(ids) // ID_BYTES
                    for length in cut(total, capacity, max_padding):
                        sequences.add(doc, start, total, ids[start * ID_BYTES : (start + length) * ID_BYTES])
                        start += length
                yield from rows()
        sequences.finish()
        yield from rows()

    return documents.select(F.col(id_column), F.col(text_column).cast("string")).mapInArrow(packed, schema)
