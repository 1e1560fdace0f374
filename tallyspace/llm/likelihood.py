"""Text likelihoods under a hidden Markov language model.

Words are counted over all training documents. A frequent word is a symbol of its own; the others
share symbols by their last letters, and have a probability within their symbol from their counts.
Baum-Welch counts, summed across partitions, train the latent states over the symbols. A text's
score is its exact probability: the forward recursion over its symbols times the probabilities of
its words within them. Words outside the bounded table that tasks hold meet their counts in a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.llm.latent_chain import Chain, expected_counts, log_likelihoods
from tallyspace.llm.storage import materialize
from tallyspace.session import ship_package
from tallyspace.sources.tables import read_table

OWN_SYMBOLS = 1 << 15
TABLE_WORDS = 1 << 18
ENDINGS = 4096
STATES = 8
ROUNDS = 5
STRETCH = 512
_GROUP_TOKENS = 1 << 20
_SLICES = 16
_LONGEST_WORD = 64
_SEED = 7


def ending(word: bytes) -> int:
    """The shared symbol of a word, from its last three bytes."""
    return zlib.crc32(word[-3:]) % ENDINGS


def held_out(column: str = "doc_id") -> Column:
    """One in seven documents never teaches: crc32 of its id as text leaves remainder 2.

    Neither does a document without an id.
    """
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 7 == 2, F.lit(True))


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, ending, n)`` over all texts; ASCII letters count as lower case, white space splits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, held = Counter(), 0
            for i, text in enumerate(batch.column("text").cast(pa.binary())):
                words = (text.as_py() or b"").lower().split()
                counts.update(words)
                held += len(words)
                if counts and (held >= 4 * _GROUP_TOKENS or i == len(batch) - 1):
                    endings = pa.array(list(map(ending, counts)), pa.int32())
                    columns = [pa.array(list(counts), pa.binary()), endings, pa.array(list(counts.values()), pa.int64())]
                    yield pa.record_batch(columns, ["word", "ending", "n"])
                    counts, held = Counter(), 0

    found = docs.select("text").mapInArrow(run, "word binary, ending int, n long")
    return found.groupBy("word", "ending").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """What a task needs to turn words into symbols, bounded in size at any corpus size."""

    places: dict[bytes, int]  # words with a count in the table, those with a symbol of their own first
    counts: np.ndarray
    shares: np.ndarray  # their endings
    own: int  # symbols of single words; then the end, then the endings
    tokens: int
    words: int
    endings: np.ndarray  # tokens and distinct words that share each ending
    least: int  # rarer words are not in the table

    @property
    def symbol_counts(self) -> np.ndarray:
        return np.concatenate([self.counts[: self.own], [self.tokens - self.counts[: self.own].sum() - self.endings[:, 0].sum()], self.endings[:, 0]])


def build_vocabulary(counts: DataFrame, documents: int, own: int = OWN_SYMBOLS, table: int = TABLE_WORDS) -> Vocabulary:
    """Choose the table's words by count: a limit that at most ``table`` words reach."""
    level = F.floor(F.log2("n") * 16)  # counts in steps of 4 percent
    fits = F.octet_length("word") <= _LONGEST_WORD
    levels = counts.groupBy(level.alias("level")).agg(
        F.count("*").alias("words"), F.sum("n").alias("tokens"), F.min("n").alias("least")
    ).orderBy(F.desc("level")).collect()

    def limit(most: int) -> int:
        reached, least = 0, 1 << 62
        for row in levels:
            reached += row.words
            if reached > most:
                break
            least = row.least
        return least

    own_least, least = limit(own), limit(table)
    listed = counts.where((F.col("n") >= least) & fits).select("word", "n").toArrow()
    n = listed.column("n").to_numpy()
    order = np.lexsort((np.arange(len(n)), -n))
    words = listed.column("word").to_pylist()
    words = [words[i] for i in order.tolist()]
    shared = counts.where((F.col("n") < own_least) | ~fits).groupBy("ending")
    endings = np.zeros((ENDINGS, 2))
    for row in shared.agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).collect():
        endings[row.ending] = row.tokens, row.words
    return Vocabulary(
        {w: k for k, w in enumerate(words)}, n[order].astype(float), np.array([ending(w) for w in words], np.int64),
        int(np.count_nonzero(n >= own_least)),
        sum(r.tokens for r in levels) + documents, sum(r.words for r in levels) + (documents > 0), endings, least,
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as symbols, with what the table tells of its probabilities.

    ``base`` and ``within`` lack ``log10(n + 1)`` for the words in ``rare``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        get, every, own = v.places.get, np.log10(v.tokens + v.words + 1), v.own
        gain = np.log10(v.counts + 1)
        room = np.log10(v.endings.sum(axis=1) + 1)
        ends = v.symbol_counts[own]
        end_gain, has_end = np.log10(ends + 1), int(ends > 0)
        for batch in batches:
            rows = []
            for text in batch.column("text").cast(pa.binary()):
                words = (text.as_py() or b"").lower().split()
                place = np.fromiter(map(get, words, repeat(-1)), np.int64, len(words))
                symbols = np.append(place, own)
                listed = place[place >= 0]
                base = gain[listed].sum() + end_gain - every * (len(words) + 1)
                outside = np.flatnonzero(place < 0)
                rare = [words[i] for i in outside.tolist()]
                symbols[outside] = own + 1 + np.fromiter(map(ending, rare), np.int64, len(rare))
                shared_symbol = np.flatnonzero(place >= own)
                symbols[shared_symbol] = own + 1 + v.shares[place[shared_symbol]]
                within = gain[listed[listed >= own]].sum() - room[symbols[symbols > own] - own - 1].sum()
                n_known = len(listed) + has_end
                rows.append((len(words) + 1, n_known, base, within, symbols.astype(np.uint16).tobytes(), rare))
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.binary())]
            columns = [pa.array(list(c), k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", *_ENCODED])

    schema = "doc_id long, n_tokens long, n_known long, base double, within double, symbols binary, rare array<binary>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


_ENCODED = ["n_tokens", "n_known", "base", "within", "symbols", "rare"]


def _groups(batches: Iterator[pa.RecordBatch], stretch: int | None) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Symbol sequences, a bounded number of tokens at a time; ``stretch`` cuts long ones."""
    ids, sequences, held = [], [], 0
    for batch in batches:
        for row, raw in zip(batch.column("row").to_pylist(), batch.column("symbols")):
            symbols = np.frombuffer(raw.as_py(), np.uint16)
            ids.append(row)
            sequences += [symbols[i : i + stretch] for i in range(0, len(symbols), stretch)] if stretch else [symbols]
            held += len(symbols)
            if held >= _GROUP_TOKENS:
                yield ids, sequences
                ids, sequences, held = [], [], 0
    if ids:
        yield ids, sequences


def train(encoded: DataFrame, symbol_counts: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> Chain:
    """Baum-Welch over ``encoded``; every round reads all sequences, long ones in stretches.

    A share of each state's emissions always follows the symbols' counts, so none is impossible.
    """
    usual = (symbol_counts + 0.5) / (symbol_counts + 0.5).sum()
    noise = np.random.default_rng(_SEED).normal(size=(len(usual), states))
    emit = usual[:, None] * np.exp(noise)
    chain = Chain(
        np.full(states, 1 / states), np.full((states, states), 0.2 / states) + 0.8 * np.eye(states), emit / emit.sum(axis=0)
    )
    for _ in range(rounds):
        counts = _summed_counts(encoded, chain)
        prior = 0.01 * counts.emit.sum(axis=0) + 1
        emit = counts.emit + prior * usual[:, None]
        start, move = counts.start + 1, counts.move + 1
        chain = Chain(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return chain


def _single(chain: Chain) -> Chain:
    return Chain(*(x.astype(np.float32) for x in (chain.start, chain.move, chain.emit)))


def _summed_counts(encoded: DataFrame, chain: Chain) -> Chain:
    """Expected counts over all partitions; slices of the counts are summed by different tasks."""
    shared = encoded.sparkSession.sparkContext.broadcast(_single(chain))
    states, size = len(chain.start), chain.start.size + chain.move.size + chain.emit.size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for _, sequences in _groups(batches, STRETCH):
            found = expected_counts(shared.value, sequences)
            total += np.concatenate([found.start, found.move.ravel(), found.emit.ravel()])
        slices = [x.astype(np.float32).tobytes() for x in np.array_split(total, _SLICES)]
        yield pa.record_batch([pa.array(range(_SLICES), pa.int32()), pa.array(slices, pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, raw in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                totals[k] = totals.get(k, 0) + np.frombuffer(raw.as_py(), np.float32).astype(float)
        rows = [pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())]
        yield pa.record_batch(rows, ["slice", "counts"])

    schema = "slice int, counts binary"
    parts = encoded.select("row", "symbols").mapInArrow(count, schema)
    rows = parts.repartition(_SLICES, "slice").mapInArrow(add, schema).collect()
    shared.unpersist()
    if not rows:
        return Chain(np.zeros(states), np.zeros((states, states)), np.zeros(chain.emit.shape))
    flat = np.concatenate([np.frombuffer(r.counts) for r in sorted(rows, key=lambda r: r.slice)])
    return Chain(flat[:states], flat[states : states + states**2].reshape(states, -1), flat[states + states**2 :].reshape(-1, states))


def sequence_scores(encoded: DataFrame, chain: Chain) -> DataFrame:
    """``(row, chain)``: log10 probability of each whole symbol sequence."""
    shared = encoded.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sequences in _groups(batches, None):
            scores = log_likelihoods(shared.value, sequences) / np.log(10)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(scores)], ["row", "chain"])

    return encoded.select("row", "symbols").mapInArrow(run, "row long, chain double")


def score_texts(docs: DataFrame, learns: Column, states: int = STATES, rounds: int = ROUNDS,
                own: int = OWN_SYMBOLS, table: int = TABLE_WORDS) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    The model learns from the rows where ``learns`` holds. A text's tokens are its words and one
    end; null is an empty text. ``base_score`` is the log10 probability under single-word counts,
    each raised by one, ``score`` that under the hidden Markov model. ``docs`` needs ``doc_id`` and
    ``text``; rows that repeat an id or have none are scored like any other.
    """
    ship_package(docs.sparkSession)
    teaching = docs.where(learns)
    counts = materialize(count_words(teaching), "word-counts")
    vocabulary = build_vocabulary(counts, teaching.count(), own, table)
    encoded = encode(docs, vocabulary).withColumn("learns", learns).withColumn("row", F.monotonically_increasing_id())
    encoded = materialize(encoded, "encoded-texts")
    chain = train(encoded.where("learns"), vocabulary.symbol_counts, states, rounds)

    outside = counts.where((F.col("n") < vocabulary.least) | (F.octet_length("word") > _LONGEST_WORD))
    rare = encoded.select("row", F.explode("rare").alias("word")).join(outside, "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("gain"), F.count("*").alias("more"))
    gain, more = F.coalesce("gain", F.lit(0.0)), F.coalesce("more", F.lit(0))
    return encoded.drop("symbols", "rare").join(sequence_scores(encoded, chain), "row").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + gain).alias("base_score"), (F.col("chain") + F.col("within") + gain).alias("score"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every document under a model of those that aren't held out."""
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out())
    return scored.withColumn("held_out", held_out()).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
