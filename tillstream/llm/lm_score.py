"""Masked pseudo-likelihood scores from a bidirectional window network.

The network sees several tokens before and after a masked one and predicts its class; a document's
score is the sum of the log-probabilities of all its words, each given its two sides.  The corpus's
most frequent words are classes of their own, all others are classed by their endings.  Within its
class a word is as likely as it is frequent in the whole corpus, so every word counts.  The network
reads every document once; the word counts stay a table, which grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.hashing import WORD_END, word_hashes
from tillstream.plans.workspace import new_run_folder

FREQUENT, ENDINGS = 191, 64
EDGE = FREQUENT + ENDINGS  # stands before the first and after the last token
SIDE = 4  # tokens seen on each side
OFFSETS = [*range(-SIDE, 0), *range(1, SIDE + 1)]
VOCABULARY = EDGE + 1
WIDTH = 48
ROUNDS, GATHERING_TASKS = 4, 8
MINI_BATCH, LEAST_BATCH, LEAST_STEPS, RATE = 2048, 32, 32, 0.01
CHUNK_BYTES = 1 << 23


def token_ids(text: bytes, frequent: np.ndarray) -> np.ndarray:
    """Vocabulary ids of a text's words; ``frequent`` has the sorted hashes of the frequent words."""
    words = word_hashes(text)
    ids = FREQUENT + (word_hashes(text, WORD_END) % np.uint64(ENDINGS)).astype(np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
        ids = np.where(frequent[at] == words, at, ids)
    return ids


def framed(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Several texts' ids in one row with edges around each, and the places of the tokens in it."""
    edge = np.full(SIDE, EDGE)
    row = np.concatenate([edge, *(x for ids in parts for x in (ids, edge))])
    return row, np.flatnonzero(row != EDGE)


@dataclass
class Words:
    """What is known of single words: hashes of the frequent ones, tokens per ending of the others, and their counts."""
    frequent: np.ndarray
    totals: np.ndarray
    counts: DataFrame


class WindowNetwork:
    """Embeds the neighbours by their distance, joins them in one hidden layer and predicts the token between."""

    def __init__(self, weights: list[np.ndarray] | None = None):
        if weights is None:
            random = np.random.default_rng(7)
            shapes = [(len(OFFSETS), VOCABULARY, WIDTH), (WIDTH,), (WIDTH, EDGE), (EDGE,)]
            weights = [random.normal(0, 0.1, shape).astype(np.float32) * np.float32(len(shape) > 1) for shape in shapes]
        self.weights = weights
        self.moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        self.steps = 0

    def _forward(self, row: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hidden layer and the probability of every token at some places."""
        near, bias, out, out_bias = self.weights
        hidden = near[0][row[places + OFFSETS[0]]] + bias
        for table, offset in zip(near[1:], OFFSETS[1:]):
            hidden += table[row[places + offset]]
        np.tanh(hidden, out=hidden)
        p = hidden @ out
        p += out_bias
        p -= p.max(axis=1, keepdims=True)
        np.exp(p, out=p)
        p /= p.sum(axis=1, keepdims=True)
        return hidden, p

    def train(self, row: np.ndarray, places: np.ndarray, seed: int) -> None:
        """One pass of Adam over the tokens of a framed row in random order; few tokens make small steps."""
        order = np.random.default_rng(seed).permutation(places)
        size = min(max(len(order) // LEAST_STEPS, LEAST_BATCH), MINI_BATCH)
        for start in range(0, len(order), size):
            pick = order[start : start + size]
            hidden, error = self._forward(row, pick)
            error[np.arange(len(pick)), row[pick]] -= 1
            error /= np.float32(len(pick))
            back = (error @ self.weights[2].T) * (1 - hidden**2)
            near = np.zeros_like(self.weights[0])
            for slope, offset in zip(near, OFFSETS):
                ids = row[pick + offset]
                by_id = np.argsort(ids, kind="stable")
                ids = ids[by_id]
                first = np.flatnonzero(np.diff(ids, prepend=-1))
                slope[ids[first]] = np.add.reduceat(back[by_id], first, axis=0)
            self.steps += 1
            for w, (mean, spread), slope in zip(self.weights, self.moments, [near, back.sum(0), hidden.T @ error, error.sum(0)]):
                mean += np.float32(0.1) * (slope - mean)
                spread += np.float32(0.01) * (slope**2 - spread)
                w -= np.float32(RATE / (1 - 0.9**self.steps)) * mean / (np.sqrt(spread / np.float32(1 - 0.99**self.steps)) + np.float32(1e-8))

    def log_likelihoods(self, row: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Log-probability of the token at each place."""
        found = [np.zeros(0)]
        for start in range(0, len(places), MINI_BATCH):
            pick = places[start : start + MINI_BATCH]
            p = self._forward(row, pick)[1][np.arange(len(pick)), row[pick]]
            found.append(np.log(np.maximum(p, np.finfo(np.float32).tiny), dtype=np.float64))
        return np.concatenate(found)

    def pack(self) -> bytes:
        return b"".join(w.astype(np.float32).tobytes() for w in self.weights)

    @classmethod
    def unpack(cls, data: bytes) -> WindowNetwork:
        network, at = cls(), 0
        values = np.frombuffer(data, np.float32)
        for i, w in enumerate(network.weights):
            network.weights[i] = values[at : at + w.size].reshape(w.shape).copy()
            at += w.size
        return network


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[bytes]:
    for text in batch.column(column):
        yield text.as_buffer().to_pybytes() if text.is_valid else b""


def _chunks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[list[bytes]]:
    """The texts of all batches, some megabytes at a time."""
    texts, size = [], 0
    for batch in batches:
        for text in _texts(batch, column):
            texts.append(text)
            size += len(text)
            if size >= CHUNK_BYTES:
                yield texts
                texts, size = [], 0
    if texts:
        yield texts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in _chunks(batches, 0):
        words, first, n = np.unique(np.concatenate([word_hashes(text) for text in texts]), return_index=True, return_counts=True)
        endings = np.concatenate([word_hashes(text, WORD_END) for text in texts])[first] % np.uint64(ENDINGS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(endings.astype(np.int64)), pa.array(n.astype(np.int64))], names=["word", "ending", "n"])


def _fit(start: bytes, frequent: np.ndarray, turn: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copy, seen = WindowNetwork.unpack(start), 0
        for texts in _chunks(batches, 0):
            row, places = framed([token_ids(text, frequent) for text in texts])
            copy.train(row, places, turn)
            seen += len(places)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([copy.pack()], pa.binary()), pa.array([seen], pa.int64())], names=["weights", "n"])

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One weighted sum of all copies that a task gets, in double precision."""
    total, seen = 0.0, 0
    for batch in batches:
        for weights, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total = total + np.frombuffer(weights, np.float32).astype(np.float64) * n
            seen += n
    if seen:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([seen], pa.int64())], names=["weights", "n"])


def train_network(spark: SparkSession, docs: DataFrame, *, text_col: str = "text") -> tuple[Words, WindowNetwork]:
    """Count the words of every document, and fit the network to all of them.

    Each round trains one copy per task on its part of the round's documents, and averages the copies by
    the tokens they saw.  Every document is in one round.
    """
    folder = new_run_folder(spark, "language-model")
    texts = docs.select(F.col(text_col).alias("text"))
    texts.mapInArrow(_count_words, "word long, ending long, n long").groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    top = [row["word"] for row in words.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]
    others, totals = words.where(~F.col("word").isin(top)), np.zeros(ENDINGS)
    for row in others.groupBy("ending").agg(F.sum("n").alias("n")).collect():
        totals[row["ending"]] = row["n"]
    frequent = np.sort(np.array(top, np.int64).view(np.uint64))

    network = WindowNetwork()
    for turn in range(ROUNDS):
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        copies = part.mapInArrow(_fit(network.pack(), frequent, turn), "weights binary, n long")
        sums = copies.repartition(GATHERING_TASKS).mapInArrow(_add_up, "weights binary, n long").collect()
        if sums:
            merged = sum(np.frombuffer(row["weights"]) for row in sums) / sum(row["n"] for row in sums)
            network = WindowNetwork.unpack(merged.astype(np.float32).tobytes())
    return Words(frequent, totals, others.select("word", "n")), network


def _score(packed: bytes, frequent: np.ndarray, totals: np.ndarray):
    """Everything but the counts of the words outside the frequent ones, which are listed for a join."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork.unpack(packed)
        share = np.concatenate([np.zeros(FREQUENT), -np.log(totals + 1)])  # one more for words never seen
        for whole in batches:
            at = 0
            for texts in _chunks(iter([whole]), 1):
                batch, at = whole.slice(at, len(texts)), at + len(texts)
                parts = [token_ids(text, frequent) for text in texts]
                row, places = framed(parts)
                sizes = np.array([len(ids) for ids in parts])
                found = network.log_likelihoods(row, places) + share[row[places]]
                sums = np.bincount(np.repeat(np.arange(len(parts)), sizes), found, len(parts))
                rare = [np.unique(word_hashes(text)[ids >= FREQUENT], return_counts=True) for text, ids in zip(texts, parts)]
                ends = np.cumsum([0, *(len(words) for words, _ in rare)]).astype(np.int32)
                words, times = (np.concatenate(x) for x in zip(*rare))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.float64()),
                     pa.ListArray.from_arrays(ends, pa.array(words.view(np.int64))), pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))],
                    names=["doc_id", "n_tokens", "sum", "words", "times"])

    return run


def score_documents(docs: DataFrame, words: Words, network: WindowNetwork, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document: doc_id, n_tokens, log_likelihood (sum over its tokens) and mean_log_likelihood.

    A null, empty or blank text has no tokens, the sum 0 and a null mean.  Rows are scored one by one, so
    repeated rows score alike and null ids change nothing; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "likelihood")
    docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _score(network.pack(), words.frequent, words.totals), "doc_id long, n_tokens long, sum double, words array<long>, times array<int>"
    ).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")

    listed = scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("of")).select("row", F.col("of.words").alias("word"), F.col("of.times").alias("times"))
    counted = listed.join(words.counts.where("n > 1").select("word", F.log("n").alias("log_n")), "word")
    added = counted.groupBy("row").agg(F.sum(F.col("times") * F.col("log_n")).alias("counts"))
    return scored.select("row", "doc_id", "n_tokens", "sum").join(added, "row", "left").select(
        "doc_id", "n_tokens", (F.col("sum") + F.coalesce("counts", F.lit(0.0))).alias("log_likelihood")
    ).withColumn("mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))
