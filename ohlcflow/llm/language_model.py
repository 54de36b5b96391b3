"""Score texts with a hierarchical Pitman-Yor language model of word pairs.

Every word is a restaurant whose customers are the words that follow it. In
each restaurant the customers who are one word share tables, and each table
sends one customer to the parent that all restaurants share. How many tables a
word takes is sampled by Gibbs sweeps: all seats of a pair are drawn anew, given
the tables that the sweep before left in its restaurant and in the parent. A
text's probability is averaged over the sweeps.

Documents are kept in blocks of some million words. A block counts its own pairs
and words first and asks for each of them once, so a common word or passage is
no more work than a rare one, and no restaurant has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ohlcflow.llm.staging import Staging
from ohlcflow.session import small_batches

#: Spark's limit on the parts of a bucketed table.
MOST_PARTS = 100_000
#: Stand for the beginning and the end of a text.
_START, _END = 0x5851F42D4C957F2D, 0x14057B7EF767814F

_ASKED = "pairs boolean, sweep long, bucket long, block long, keys binary, a binary, b binary"
_ANSWER = "block long, pairs boolean, sweep long, bucket long, a binary, b binary, c binary, total_a long, total_b long, known long"


def text_scores(
    documents: DataFrame,
    training: Column,
    sweeps: int = 2,
    discount: float = 0.8,
    strength: float = 1.0,
    block_bytes: int = 1 << 24,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The probability of every whole text under a model learnt from the rows where ``training`` holds.

    Words are what ASCII white space separates, with A to Z in lower case; the end
    of a text counts as one more word. Returns the id, ``trained``, ``n_tokens``,
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (log10
    of the text's probability if words were independent, each with its count in
    training plus one) and ``score`` (log10 of its probability under the model).
    Its perplexity is ``10 ** (-score / n_tokens)``. Words never seen share the
    chance of one word.

    A missing text counts as empty and a missing ``training`` as false. Rows that
    repeat an id are scored each, and rows without one keep none. Other columns
    are ignored. Words and pairs are told apart by 64-bit hashes. A task holds one
    block: documents of ``block_bytes`` together, or more if a single text has more.
    """
    spark, staging = documents.sparkSession, Staging(documents.sparkSession, "text-scores")
    small_batches(spark)
    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(training, F.lit(False)).alias("trains"), F.col(text_column).alias("text"))
    # Blocks stay where they are written; only what they ask and are answered moves.
    name = f"text_blocks_{uuid4().hex}"
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(MOST_PARTS, max(size // block_bytes + 1, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    rows.mapInArrow(
        _in_blocks(block_bytes), f"block long, ids array<{kind}>, trains binary, lengths binary, words binary, codes binary"
    ).write.option("path", f"{staging.folder}/blocks").bucketBy(parts, "block").sortBy("block").saveAsTable(name)
    try:
        blocks = spark.table(name)
        model = _Model(sweeps, discount, strength, buckets=max(1, blocks.count()))
        answers = None
        for sweep in range(-1, sweeps + 1):
            asked = _with_answers(blocks, answers, model.asking(sweep), _ASKED)
            one = staging.keep(asked.groupBy("pairs", "bucket").applyInArrow(model.answering(sweep), _ANSWER))
            model.learn(one.where("not pairs").agg(F.sum("total_a"), F.sum("total_b"), F.sum("known")).first())
            answers = one if answers is None else answers.unionByName(one)
        result = f"id {kind}, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
        return staging.keep(_with_answers(blocks, answers, model.scoring(), result).withColumnRenamed("id", id_column))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _with_answers(blocks: DataFrame, answers: DataFrame | None, work, result: str) -> DataFrame:
    """``work`` on each block and all answers to it."""
    if answers is None:
        answers = blocks.sparkSession.createDataFrame([], _ANSWER)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(work, result)


def _squeezed(values) -> bytes:
    """A numpy array, compressed byte by byte of its numbers, as most have few digits."""
    import numpy as np
    import zstandard

    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def _expanded(data: bytes, kind):
    import numpy as np
    import zstandard

    size = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _in_blocks(size: int):
    """Documents as numbered words, a block in each row."""

    def block(number: int, ids, trains, texts):
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        from ohlcflow.llm.shingles import word_hashes

        hashes, begins = word_hashes(texts)
        tokens = np.insert(hashes, begins[1:], np.uint64(_END))
        words, codes = np.unique(np.append(tokens, np.uint64(_START)), return_inverse=True)
        numbers = (np.concatenate(trains), np.diff(begins) + 1, np.diff(words, prepend=np.uint64(0)), codes[:-1].astype(np.int32))
        ids = pa.concat_arrays(ids)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([(TaskContext.get().partitionId() << 32) + number]),
                pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                *[pa.array([_squeezed(one)], pa.binary()) for one in numbers],
            ],
            names=["block", "ids", "trains", "lengths", "words", "codes"],
        )

    def blocks(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow.compute as pc

        ids, trains, texts, held, number = [], [], [], 0, 0
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy())
            start = 0
            while start < batch.num_rows:
                before = ends[start - 1] if start else 0
                stop = min(batch.num_rows, int(np.searchsorted(ends, before + size - held)) + 1)
                part = batch.slice(start, stop - start)
                ids.append(part.column(0))
                trains.append(part.column(1).to_numpy(zero_copy_only=False))
                texts += part.column(2).to_pylist()
                held += int(ends[stop - 1] - before)
                start = stop
                if held >= size:
                    yield block(number, ids, trains, texts)
                    ids, trains, texts, held, number = [], [], [], 0, number + 1
        if texts:
            yield block(number, ids, trains, texts)

    return blocks


class _Block:
    """One block's words and pairs, with the answers to it so far."""

    def __init__(self, table, answers):
        import numpy as np

        from ohlcflow.llm.shingles import mixed

        row = {name: table.column(name)[0].as_py() for name in ("block", "trains", "lengths", "words", "codes")}
        self.block, self.ids = row["block"], table.column("ids").combine_chunks().flatten()
        self.lengths, self.trains = _expanded(row["lengths"], np.int64), _expanded(row["trains"], bool)
        self.words = np.cumsum(_expanded(row["words"], np.uint64), dtype=np.uint64)
        self.codes = _expanded(row["codes"], np.int32).astype(np.int64)
        before = np.roll(self.codes, 1)
        before[np.cumsum(self.lengths) - self.lengths] = np.searchsorted(self.words, np.uint64(_START))
        keys = mixed(self.words[before] * np.uint64(3) + mixed(self.words)[self.codes])
        order = np.argsort(keys)
        ranked = keys[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        self.pair_of = np.empty(len(keys), np.int64)
        self.pair_of[order] = np.cumsum(new) - 1
        self.keys, self.first, self.second = ranked[new], before[order[new]], self.codes[order[new]]
        self.answers = sorted(answers.to_pylist(), key=lambda one: one["bucket"])

    def answer(self, sweep: int, column: str, pairs: bool = False):
        """The answers to all words or pairs, in their order."""
        import numpy as np

        found = [_expanded(one[column], np.int64) for one in self.answers if one["sweep"] == sweep and one["pairs"] == pairs]
        return np.concatenate(found)


class _Model:
    """The sampler's settings and totals, as every task gets them."""

    def __init__(self, sweeps: int, discount: float, strength: float, buckets: int):
        self.sweeps, self.discount, self.strength, self.buckets = sweeps, discount, strength, buckets
        self.totals = []

    def learn(self, totals) -> None:
        self.totals.append([one or 0 for one in totals])

    def tables(self, customers, mass, keys, sweep: int):
        """How many tables the customers of each key take, drawn by its hash and the sweep.

        Customers are seated one after another. A new table opens with the chance
        ``mass`` against one less the discount for each seat taken. From the 17th on,
        they come in groups of a sixteenth of those seated, over which that chance
        hardly changes, and open the expected number of tables, rounded at random.
        """
        import numpy as np

        from ohlcflow.llm.shingles import mixed

        taken = np.minimum(customers, 1)
        left = np.flatnonzero((customers > 1) & (mass > 0))
        number, weight, key, all_of, seated = taken[left].astype(float), mass[left], keys[left], customers[left], 1
        while len(left):
            group = max(1, seated // 16)
            coming = np.minimum(group, all_of - seated)
            chance = weight / (weight + seated - self.discount * number)
            luck = mixed(key + np.uint64(seated * 1_000_003 + sweep)) / 2.0**64
            number += np.minimum(np.floor(coming * chance + luck), coming)
            seated += group
            done = all_of <= seated
            if done.any():
                taken[left[done]] = number[done]
                left, number, weight, key, all_of = (x[~done] for x in (left, number, weight, key, all_of))
        return taken

    def parent(self, block: _Block, sweep: int):
        """The parent's probability of each word after a sweep."""
        customers, tables = (block.answer(sweep, name) for name in "bc")
        all_customers, all_tables, distinct = self.totals[sweep + 1][1], self.totals[sweep + 1][2], self.totals[0][2]
        new = (self.strength + self.discount * all_tables) / (distinct + 1)
        return (customers - self.discount * tables + new) / (self.strength + all_customers)

    def seats(self, block: _Block, sweep: int, some=slice(None)):
        """The tables of all or some pairs in a sweep; the first gives each pair one."""
        import numpy as np

        count = block.answer(-1, "a", pairs=True)[some]
        if sweep == 0:
            return np.minimum(count, 1)
        mass = self.strength + self.discount * block.answer(sweep - 1, "a")[block.first[some]]
        return self.tables(count, mass * self.parent(block, sweep - 1)[block.second[some]], block.keys[some], sweep)

    def asking(self, sweep: int):
        """What a block asks: first for the counts of its words and pairs, then for the tables of a sweep."""

        def ask(key, table, answers):
            import numpy as np
            import pyarrow as pa

            block = _Block(table, answers)
            if sweep < 0:
                trained = np.repeat(block.trains, block.lengths)
                words = np.bincount(block.codes[trained], minlength=len(block.words))
                pairs = np.bincount(block.pair_of[trained], minlength=len(block.keys))
                asked = [(False, block.words, words, words), (True, block.keys, pairs, np.zeros_like(pairs))]
            else:
                # Of the blocks that hold a pair, one counts its tables.
                own = np.flatnonzero(block.answer(-1, "b", pairs=True))
                tables = self.seats(block, sweep, own)
                within, at_parent = (np.bincount(x[own], tables, len(block.words)).astype(np.int64) for x in (block.first, block.second))
                asked = [(False, block.words, within, at_parent)]
            rows = []
            for pairs, keys, a, b in asked:
                bucket = ((keys >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)).astype(np.int64)
                edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=self.buckets))
                for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                    own = (np.diff(keys[low:high], prepend=np.uint64(0)), a[low:high], b[low:high])
                    rows.append((pairs, sweep, int(bucket[low]), block.block, *map(_squeezed, own)))
            return pa.table([pa.array(x) for x in zip(*rows, strict=True)], names=["pairs", "sweep", "bucket", "block", "keys", "a", "b"])

        return ask

    def answering(self, sweep: int):
        """Adds up what all blocks say of the keys in one bucket."""

        def answer(table):
            import numpy as np
            import pyarrow as pa

            rows = table.to_pylist()
            keys = [np.cumsum(_expanded(row["keys"], np.uint64), dtype=np.uint64) for row in rows]
            ends = np.cumsum([len(one) for one in keys])[:-1]
            keys, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
            a, b = (np.bincount(place, np.concatenate([_expanded(row[name], np.int64) for row in rows])).astype(np.int64) for name in "ab")
            if sweep < 0:
                owned = np.zeros(len(place), np.int64)
                owned[first] = 1
                known, parts = int((a > 0).sum()), (a[place], owned, np.zeros_like(place))
            else:
                distinct = self.totals[0][2]
                mass = np.full(len(b), (self.strength + self.discount * distinct) / (distinct + 1))
                tables = self.tables(b, mass, keys, sweep)
                known, parts = int(tables.sum()), (a[place], b[place], tables[place])
            parts = [[_squeezed(one) for one in np.split(part, ends)] for part in parts]
            totals = [[value] + [0] * (len(rows) - 1) for value in (int(a.sum()), int(b.sum()), known)]
            same = [[row[name] for row in rows] for name in ("block", "pairs", "sweep", "bucket")]
            names = ["block", "pairs", "sweep", "bucket", "a", "b", "c", "total_a", "total_b", "known"]
            return pa.table(dict(zip(names, same + parts + totals, strict=True)))

        return answer

    def scoring(self):
        """The scores of a block's documents, averaged over all sweeps but the first seating."""

        def score(key, table, answers):
            import numpy as np
            import pyarrow as pa

            block = _Block(table, answers)
            of_word, of_pair = block.answer(-1, "a"), block.answer(-1, "a", pairs=True)
            # As many customers sit at the beginning as training texts have an end.
            customers = of_word.copy()
            customers[np.searchsorted(block.words, np.uint64(_START))] = of_word[np.searchsorted(block.words, np.uint64(_END))]
            customers = customers[block.first] + self.strength
            chance = np.zeros(len(of_pair))
            for sweep in range(1, self.sweeps + 1):
                new = self.strength + self.discount * block.answer(sweep, "a")[block.first]
                seated = of_pair - self.discount * self.seats(block, sweep)
                chance += (seated + new * self.parent(block, sweep)[block.second]) / customers / self.sweeps
            words, _, distinct = self.totals[0]
            starts = np.cumsum(block.lengths) - block.lengths
            base = np.log10((of_word + 1) / (words + distinct + 1))
            sums = [np.add.reduceat(one, starts) for one in ((of_word > 0).astype(np.int64)[block.codes], base[block.codes], np.log10(chance)[block.pair_of])]
            columns = [block.ids, block.trains, block.lengths, sums[0], np.full(len(starts), words), sums[1], sums[2]]
            names = ["id", "trained", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
            return pa.table([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], names=names)

        return score
