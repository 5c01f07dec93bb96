"""Language-model scores by logistic context mixing over bits.

A text is a row of lower-case words, each followed by a space or the end mark, and its bytes
are predicted bit by bit. Contexts are the last few bytes, of several lengths, and the word so
far; each has a table of hashed contexts that says how often the next bit was 0 or 1 there. The predictions are mixed as log odds with
weights that a gate chooses, the number of contexts seen before; the weights are learned online,
bit after bit, from predictions that leave out the very occurrence they predict. A last map
adapts the mixed odds to what really followed such odds.

The tables are counted over all training texts: n-grams first, by a shuffle, then the bits of
each distinct one. They have a fixed size, so every task can hold them. A word count model with
add-one smoothing gives a baseline.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import written
from strata.llm.shards import map_shards

#: Bytes before the one to predict that an n-gram holds.
REACH = 5
#: Context lengths in bytes; the last context is the word so far.
LENGTHS = (1, 2, 3, 4, 5)
CONTEXTS = len(LENGTHS) + 1
#: Each context has 2**20 hashed slots, of 4 bytes; all tables take 25 MB.
SLOT_BITS = 20
BLOCK_BITS = 16
#: What each count starts from.
PRIOR = 0.1
#: How far the weights follow an error, and the n-grams after which they do.
RATE, STEP = 0.4, 1_000
#: Mixed log odds at which the last map holds what they were worth.
ODDS = np.linspace(-12, 12, 49)
BLOCK_CHARS = 2_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_CACHE_BITS = 21
_LOG = np.log(np.arange(1 << 16) + PRIOR).astype(np.float32)


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").lower().split()


def grams_of(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the five before it, as one integer; and each text's bytes."""
    streams = [b" ".join(words) + b"\n" for words in texts]
    sizes = np.array([*map(len, streams)])
    data = np.frombuffer(b"".join(b"\n" * REACH + s for s in streams), np.uint8).astype(np.uint64)
    grams = np.zeros(len(data) - REACH, np.uint64)
    for i in range(REACH + 1):
        grams = grams << np.uint64(8) | data[i:len(data) - REACH + i]
    starts = np.cumsum(sizes + REACH) - sizes - REACH
    inside = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return grams[inside], sizes


def _contexts(grams: np.ndarray) -> list[np.ndarray]:
    """A hash of each context of the last byte."""
    before = grams >> np.uint64(8)
    word, open_ = np.zeros(len(grams), np.uint64), np.full(len(grams), True)
    for i in range(REACH):
        byte = before >> np.uint64(8 * i) & np.uint64(255)
        open_ &= byte > 32
        word |= np.where(open_, byte << np.uint64(8 * i), np.uint64(0))
    lasts = [before & np.uint64((1 << 8 * n) - 1) for n in LENGTHS]
    hashes = [c * _MIX + np.uint64(k) for k, c in enumerate([*lasts, word])]
    return [h ^ h >> np.uint64(29) for h in hashes]


def _bits(grams: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """For each bit of the last byte: its value and its slot in each context's table."""
    byte, contexts = grams & np.uint64(255), _contexts(grams)
    for i in range(7, -1, -1):
        node = (byte | np.uint64(256)) >> np.uint64(i + 1)  # the bits known so far, after a leading one
        slots = [(c + node) * _MIX >> np.uint64(64 - SLOT_BITS) for c in contexts]
        yield (byte >> np.uint64(i) & np.uint64(1)).astype(bool), [s.view(np.int64) for s in slots]


@dataclass
class Model:
    """``table`` holds, per context and slot, how often 0 (low half) and 1 followed. It is sent to
    the workers once, for all that they do with the model."""

    table: Broadcast
    weights: np.ndarray
    refined: np.ndarray

    def inputs(self, slots: list[np.ndarray], left_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds by context, and the gate, from counts without one occurrence of a bit."""
        found = np.array([counts.take(at) for counts, at in zip(self.table.value, slots)])
        zeros, ones = found & 0xFFFF, found >> 16
        zeros, ones = zeros - (~left_out & (zeros > 0)), ones - (left_out & (ones > 0))
        return _LOG[ones] - _LOG[zeros], np.count_nonzero(zeros + ones, axis=0)

    @cached_property
    def odds(self) -> np.ndarray:
        """The log odds of every slot; exactly 0 only where nothing was seen."""
        zeros, ones = self.table.value & 0xFFFF, self.table.value >> 16
        return _LOG[ones] - _LOG[zeros] + np.float32(1e-9) * (zeros + ones > 0)

    def mixed(self, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return sum(weights.take(gate) * x for weights, x in zip(self.weights.T.astype(np.float32), odds))

    def place(self, mixed: np.ndarray) -> np.ndarray:
        return np.clip(np.rint((mixed - ODDS[0]) / (ODDS[1] - ODDS[0])), 0, len(ODDS) - 1).astype(int)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """log10 of each last byte's probability after the others."""
        total = np.zeros(len(grams))
        for bit, slots in _bits(grams):
            odds = np.array([known.take(at) for known, at in zip(self.odds, slots)])
            gate = np.count_nonzero(odds, axis=0)
            mixed = self.mixed(odds, gate)
            final = (mixed + self.refined[gate, self.place(mixed)]) / 2
            total -= np.logaddexp(0, np.where(bit, -final, final))
        return total / np.log(10)


def _counted_grams(texts: DataFrame) -> DataFrame:
    """gram and n, over all texts; each task sends a gram of a block of texts once."""
    def rows(shard: int, ids: list, texts: list[str]) -> Iterator[tuple]:
        grams, n = np.unique(grams_of([words_of(t) for t in texts])[0], return_counts=True)
        for at in range(0, len(grams), 50_000):
            yield grams[at:at + 50_000].astype(np.int64), n[at:at + 50_000]

    found = map_shards(texts, rows, "gram array<bigint>, n array<bigint>", 4 * BLOCK_CHARS)
    return found.select(F.inline(F.arrays_zip("gram", "n"))).groupBy("gram").agg(F.sum("n").alias("n"))


def _blocks(stream: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grams and their counts, so many at once."""
    held, n = [], 0
    for batch in stream:
        for at in range(0, len(batch), rows):
            held.append(batch.slice(at, rows))
            n += len(held[-1])
            if n >= rows:
                yield _columns(held)
                held, n = [], 0
    if n:
        yield _columns(held)


def _columns(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(batches)
    return table["gram"].to_numpy().astype(np.uint64), table["n"].to_numpy()


def _count_bits(grams: DataFrame) -> np.ndarray:
    """The model's table. Tasks send the slots they have found, by blocks of slots; large counts,
    of which the table keeps the proportion, are rounded to 24 bits on the way."""
    def found(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gram, n in _blocks(stream, 1_000_000):
            bits, slots = zip(*_bits(gram))
            bits, n = np.concatenate(bits), np.tile(n, 8)
            for context, slot in enumerate(map(np.concatenate, zip(*slots))):
                zeros, ones = (np.bincount(slot[b], n[b], 1 << SLOT_BITS).astype(np.float32) for b in (~bits, bits))
                used = np.flatnonzero(zeros + ones)
                for part in np.split(used, np.flatnonzero(np.diff(used >> BLOCK_BITS)) + 1):
                    if len(part):
                        yield pa.RecordBatch.from_pydict({
                            "block": pa.array([context << SLOT_BITS - BLOCK_BITS | int(part[0]) >> BLOCK_BITS], pa.int32()),
                            "slots": pa.array([(part & (1 << BLOCK_BITS) - 1) - (1 << BLOCK_BITS - 1)], pa.list_(pa.int16())),
                            "zeros": pa.array([zeros[part]], pa.list_(pa.float32())),
                            "ones": pa.array([ones[part]], pa.list_(pa.float32()))})

    def packed(key: tuple, group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BLOCK_BITS))
        for batch in group:
            slots = batch["slots"].flatten().to_numpy().astype(np.int64) + (1 << BLOCK_BITS - 1)
            for row, name in zip(counts, ("zeros", "ones")):
                np.add.at(row, slots, batch[name].flatten().to_numpy())
        # Larger counts keep their proportion in 16 bits, and whatever was seen stays seen.
        counts = np.where(counts > 0, np.maximum(1, counts // (counts.max(0) // 65_536 + 1)), 0).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"block": pa.array([key[0].as_py()], pa.int32()),
                                          "counts": pa.array([(counts[0] | counts[1] << 16).astype("<u4").tobytes()])})

    sent = grams.mapInArrow(found, "block int, slots array<smallint>, zeros array<float>, ones array<float>")
    table = np.zeros((CONTEXTS << SLOT_BITS - BLOCK_BITS, 1 << BLOCK_BITS), np.uint32)
    for block, counts in sent.groupBy("block").applyInArrow(packed, "block int, counts binary").collect():
        table[block] = np.frombuffer(counts, "<u4")
    return table.reshape(CONTEXTS, -1)


def train(texts: DataFrame) -> Model:
    """Fit a model on a doc_id and a text column. Without any text, all bits are even odds."""
    spark, grams = texts.sparkSession, written(_counted_grams(texts), "grams")
    gates = CONTEXTS + 1
    table = spark.sparkContext.broadcast(_count_bits(grams))
    model = Model(table, np.full((gates, CONTEXTS), 0.3), np.tile(ODDS, (gates, 1)))

    def learn(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = Model(model.table, model.weights.copy(), model.refined), np.zeros(gates)
        for grams, n in _blocks(stream, STEP):
            for bit, slots in _bits(grams):
                odds, gate = own.inputs(slots, bit)
                error = n * (bit - 1 / (1 + np.exp(-own.mixed(odds, gate))))
                total = np.bincount(gate, n, gates)
                power = np.bincount(gate, n * (odds ** 2).sum(0), gates) + total + 1e-9
                step = np.array([np.bincount(gate, error * x, gates) for x in odds]).T / power[:, None]
                own.weights += RATE * step
                seen += total
        yield pa.RecordBatch.from_pydict({"gate": pa.array(range(gates), pa.int32()), "seen": pa.array(seen),
                                          "weights": pa.array([*own.weights], pa.list_(pa.float64()))})

    # Each task learns on its own share; what counts is how much it has seen of a gate.
    for gate, *weights in grams.mapInArrow(learn, "gate int, seen double, weights array<double>").filter(
            "seen > 0").groupBy("gate").agg(*[F.sum(F.col("weights")[i] * F.col("seen")) / F.sum("seen") for i in range(CONTEXTS)]).collect():
        model.weights[gate] = weights

    def outcomes(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, gates * len(ODDS)))
        for grams, n in _blocks(stream, 50_000):
            for bit, slots in _bits(grams):
                odds, gate = model.inputs(slots, bit)
                at = gate * len(ODDS) + model.place(model.mixed(odds, gate))
                for value in (0, 1):
                    counts[value] += np.bincount(at, n * (bit == value), counts.shape[1])
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(counts.shape[1]), pa.int32()),
                                          "zeros": pa.array(counts[0]), "ones": pa.array(counts[1])})

    for at, zeros, ones in grams.mapInArrow(outcomes, "at int, zeros double, ones double").groupBy("at").agg(
            F.sum("zeros"), F.sum("ones")).collect():
        gate, place = divmod(at, len(ODDS))
        start = 1 / (1 + np.exp(-ODDS[place]))  # a few imagined outcomes, as the odds have it
        model.refined[gate, place] = np.log((ones + 4 * start) / (zeros + 4 * (1 - start)))
    return model


class Scorer:
    """Scores texts; keeps the scores of recent grams, as texts repeat them."""

    def __init__(self, model: Model):
        self.model = model
        self.grams, self.scores = np.zeros(1 << _CACHE_BITS, np.uint64), np.zeros(1 << _CACHE_BITS)

    def __call__(self, texts: list[list[bytes]]) -> np.ndarray:
        grams, sizes = grams_of(texts)
        at = (grams * _MIX >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        scores, new = self.scores[at], np.flatnonzero(self.grams[at] != grams)
        found, where = np.unique(grams[new], return_inverse=True)
        known = self.model.log10(found)
        scores[new] = known[where]
        at = (found * _MIX >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        at, first = np.unique(at, return_index=True)
        self.grams[at], self.scores[at] = found[first], known[first]
        return np.add.reduceat(scores, np.cumsum(sizes) - sizes)


def _counted_words(texts: DataFrame, model: Model) -> DataFrame:
    """Two kinds of rows for each shard. One per document: its id, mark, model score, and its words
    by number with their counts. And one per distinct word: its number and uses in training. The
    end mark is the empty word."""
    scorers: list[Scorer] = []

    def rows(shard: int, ids: list, texts: list[str]) -> Iterator[tuple]:
        if not scorers:
            scorers.append(Scorer(model))
        numbers, trained = {}, Counter()
        blocks = np.cumsum([len(t) for t in texts]) // BLOCK_CHARS
        for _, block in groupby(range(len(texts)), blocks.__getitem__):
            block = [*block]
            split = [words_of(texts[i]) for i in block]
            for i, words, score in zip(block, split, scorers[0](split).tolist()):
                doc_id, held_out = ids[i].values()
                found = Counter(words)
                found[b""] = 1
                if not held_out:
                    trained.update(found)
                of = np.array([numbers.setdefault(w, len(numbers)) for w in found], np.int32)
                yield shard, None, None, None, doc_id, held_out, score, of, np.fromiter(found.values(), np.int32, len(found))
        for word, number in numbers.items():
            yield shard, number, word, trained[word], None, None, None, None, None

    kind = texts.schema["doc_id"].dataType.simpleString()
    keyed = texts.select(F.struct("doc_id", "held_out").alias("id"), "text")
    return written(map_shards(keyed, rows, f"shard bigint, number int, word binary, trained bigint, doc_id {kind}, "
                                           "held_out boolean, score double, words array<int>, counts array<int>"), "counted-words")


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document by a model of those that aren't ``held_out`` (null counts as not).

    Words are parted by ASCII white space and lower-cased from A to Z; one end mark follows the
    last and counts as a token. Returns doc_id, held_out, n_tokens, n_known (those that occur in
    training), train_tokens, base_score (log10 by add-one word counts) and score (log10 by the
    context-mixing model). A null text is an empty one and has the end mark alone. Repeated rows
    are scored, and learned, each; null ids stay; an empty table gives no rows.
    """
    marked = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"),
                         F.coalesce(held_out, F.lit(False)).alias("held_out"))
    rows = _counted_words(marked, train(marked.filter("NOT held_out").select("doc_id", "text")))
    same_word = Window.partitionBy("word")  # one row for each shard
    totals = written(rows.filter("word IS NOT NULL").select(
        F.col("shard").alias("of_shard"), "number", F.sum("trained").over(same_word).alias("total"),
        (F.row_number().over(same_word.orderBy("shard")) == 1).alias("first")), "word-totals")
    n_all, n_words = totals.filter("first").agg(F.coalesce(F.sum("total"), F.lit(0)), F.count_if(F.col("total") > 0)).first()

    def finish(docs: pa.Table, totals: pa.Table) -> pa.Table:
        total_of = np.zeros(len(totals), np.int64)
        total_of[totals["number"].to_numpy()] = totals["total"].to_numpy()
        words, counts = (docs[c].combine_chunks() for c in ("words", "counts"))
        doc = np.repeat(np.arange(len(docs)), words.value_lengths().to_numpy())
        total, counts = total_of[words.flatten().to_numpy()], counts.flatten().to_numpy()
        logs = np.log10((total + 1) / (n_all + n_words + 1))
        n, known, base = (np.bincount(doc, counts * x, len(docs)) for x in (1, total > 0, logs))
        return pa.table({"doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": n.astype(np.int64),
                         "n_known": known.astype(np.int64), "train_tokens": np.full(len(docs), n_all),
                         "base_score": base, "score": docs["score"]})

    kind = marked.schema["doc_id"].dataType.simpleString()
    docs_only = rows.filter("word IS NULL").select("shard", "doc_id", "held_out", "score", "words", "counts")
    return docs_only.groupBy("shard").cogroup(totals.select("of_shard", "number", "total").groupBy("of_shard")).applyInArrow(
        finish, f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                "base_score double, score double")
