"""Toxicity scores from subword embeddings, learned from labelled documents.

A word is the mean of the vectors of its character n-grams, so an unseen misspelling
or inflection shares most of its vector with words seen in training.  Word vectors are
averaged over passages of ``PASSAGE`` new words and go into a linear softmax; vectors and
softmax are trained together in numpy.  One insult in a long text would vanish in an
average over the whole text, so a document scores as its most toxic passage does, and
training turns to those passages once averages over whole documents have given it a
first idea.

The model is fitted on at most ``PER_CLASS`` labelled documents of each class, whatever
their length: only their different words leave the tasks that read them.  Scoring reads
every whole text.  Only the text enters a score.  A NULL text is empty; a text without words gets the score of an empty
passage.  Without labels of both classes every score is 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.arrow import mapped

PER_CLASS = 1500
PASSAGE = 2
LENGTHS = (3, 4, 5, 6)
BUCKET_BITS = 17
DIMENSIONS = 8
#: N-grams and words met in fewer training texts count nothing; others count n / (n + DOUBT) after n texts.
RARE = 3
DOUBT = 20
#: Rounds of choosing passages, steps of each, and clean passages added per clean text and round.
ROUNDS = 8
STEPS = 15
HARDEST = 3
#: Words remembered by a task before it starts afresh.
REMEMBERED = 500_000

WORD = re.compile(r"\w+")
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def distinct_words(text: str) -> list[str]:
    """The words of a text in lower case, each once, in order of appearance; a repeated word says nothing new."""
    return list(dict.fromkeys(WORD.findall(text.lower())))


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Character n-grams of ``words``, with word boundaries: (word index, bucket) of each."""
    codes = np.frombuffer("".join(f"<{word}>" for word in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), lengths)
    owners, buckets = [], []
    rolling = codes.astype(np.uint64)
    for length in range(2, max(LENGTHS) + 1):
        rolling = rolling[:-1] * FACTOR + codes[length - 1:]
        if length in LENGTHS:
            inside = owner[:len(rolling)] == owner[length - 1:]
            hashed = rolling[inside] * np.uint64(2 * length + 1)
            owners.append(owner[:len(rolling)][inside])
            buckets.append((((hashed ^ (hashed >> np.uint64(31))) * FACTOR) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets)


@dataclass
class ToxicityModel:
    """What scoring needs of the trained model: the softmax's reading of each n-gram, and its bias."""

    weights: np.ndarray
    bias: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Each word's share of a passage's log-odds."""
        owner, bucket = subwords(words)
        total = np.bincount(owner, self.weights[bucket], len(words))
        return total / np.maximum(1, np.bincount(owner, minlength=len(words)))

    def score(self, texts: list[str | None], known: dict[str, float]) -> np.ndarray:
        """Probability that each text is toxic; ``known`` remembers word scores between calls."""
        scores = np.empty(len(texts))
        for at, text in enumerate(texts):
            words = distinct_words(text or "")
            new = [word for word in set(words) if word not in known]
            if new:
                if len(known) > REMEMBERED:
                    known.clear()
                    new = list(set(words))
                known.update(zip(new, self.word_scores(new).tolist()))
            odds = self.bias
            if words:
                values = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
                odds += np.add.reduceat(values, np.arange(0, len(words), PASSAGE)).max() / PASSAGE
            scores[at] = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        return scores


class Trainer:
    """N-gram embeddings and the softmax over them, updated together by Adam."""

    def __init__(self, met: np.ndarray, seed: int = 7):
        self.allowed = met >= RARE
        self.trust = self.allowed * met / (met + DOUBT)
        rng = np.random.default_rng(seed)
        self.embeddings = rng.uniform(-0.1, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
        self.softmax = rng.uniform(-0.1, 0.1, (DIMENSIONS + 1, 2))
        self.moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (self.embeddings, self.softmax)]
        self.steps = 0

    def update(self, values: np.ndarray, rows: np.ndarray | slice, gradient: np.ndarray,
               moments: list[np.ndarray], rate: float) -> None:
        """One Adam step on the given rows of ``values``."""
        first = moments[0][rows] = 0.9 * moments[0][rows] + 0.1 * gradient
        second = moments[1][rows] = 0.99 * moments[1][rows] + 0.01 * gradient * gradient
        values[rows] -= rate * (first / (1 - 0.9 ** self.steps)) / (np.sqrt(second / (1 - 0.99 ** self.steps)) + 1e-8)

    def fit(self, vocabulary: np.ndarray, words: np.ndarray, bags: np.ndarray, labels: np.ndarray,
            sizes: np.ndarray | int, steps: int, rate: float = 0.03) -> None:
        """Train on bags of words: word ``vocabulary[words[i]]`` lies in bag ``bags[i]``; bags have labels and sizes."""
        used, words = np.unique(words, return_inverse=True)
        owner, bucket = subwords([str(word) for word in vocabulary[used]])
        per_word = np.bincount(owner, minlength=len(used))
        owner, bucket = owner[self.allowed[bucket]], bucket[self.allowed[bucket]]
        rows, bucket = np.unique(bucket, return_inverse=True)
        sizes = np.maximum(1, np.broadcast_to(sizes, len(labels)))
        share = 0.5 / np.bincount(labels, minlength=2)[labels]
        columns = lambda keys, values, at, size: np.stack([np.bincount(keys, c[at], size) for c in values.T], 1)
        for _ in range(steps):
            self.steps += 1
            vectors = columns(owner, self.embeddings[rows], bucket, len(used)) / per_word[:, None]
            means = columns(bags, vectors, words, len(labels)) / sizes[:, None]
            inputs = np.hstack([means, np.ones((len(labels), 1))])
            logits = inputs @ self.softmax
            errors = np.exp(logits - logits.max(1, keepdims=True))
            errors /= errors.sum(1, keepdims=True)
            errors[np.arange(len(labels)), labels] -= 1
            errors *= share[:, None]
            spread = (errors @ self.softmax[:-1].T) / sizes[:, None]
            by_word = columns(words, spread, bags, len(used)) / per_word[:, None]
            self.update(self.softmax, slice(None), inputs.T @ errors, self.moments[1], rate)
            self.update(self.embeddings, rows, columns(bucket, by_word, owner, len(rows)), self.moments[0], rate)

    def model(self) -> ToxicityModel:
        """The trained model; the rarer an n-gram was in training, the less it counts."""
        toward = self.softmax[:, 1] - self.softmax[:, 0]
        return ToxicityModel((self.trust * (self.embeddings @ toward[:-1])).astype(np.float32), float(toward[-1]))


def trained(texts: list[str], labels: np.ndarray, rounds: int = ROUNDS) -> ToxicityModel:
    """Fit a model to labelled texts: first to whole texts, then to each text's most toxic passages."""
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), -np.inf)
    documents = [distinct_words(text) for text in texts]
    words, vocabulary = pd.factorize(np.array([word for words in documents for word in words], object))
    sizes = np.array([len(document) for document in documents])
    owner = np.repeat(np.arange(len(documents)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    longest = sizes.max() + 1
    passages, passage = np.unique(owner * longest + place // PASSAGE, return_inverse=True)
    passage_owner = passages // longest

    spread = np.bincount(words)
    word, bucket = subwords([str(word) for word in vocabulary])
    trainer = Trainer(np.bincount(bucket, spread[word], 1 << BUCKET_BITS))
    common = spread[words] >= RARE
    trainer.fit(vocabulary, words[common], owner[common], labels, np.bincount(owner[common], minlength=len(labels)), 40)
    chosen = np.zeros(len(passages), bool)
    for _ in range(rounds):
        values = trainer.model().word_scores([str(word) for word in vocabulary])
        order = np.lexsort((-np.bincount(passage, values[words]), passage_owner))
        rank = np.arange(len(order)) - np.searchsorted(passage_owner[order], passage_owner[order])
        toxic = labels[passage_owner] == 1
        chosen[toxic] = False  # clean passages once mistaken for toxic ones stay in training
        chosen[order[rank < np.where(toxic[order], 1, HARDEST)]] = True
        bag = np.cumsum(chosen) - 1
        inside = chosen[passage]
        trainer.fit(vocabulary, words[inside], bag[passage[inside]], labels[passage_owner[chosen]], PASSAGE, STEPS)
    return trainer.model()


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """(text, label) of at most ``per_class`` documents of each class, picked by a hash of their ids.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1).  Texts are reduced to their different words;
    those without any teach nothing and are left out.
    """
    picked = [labels.filter(F.col("label") == label).select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for label in (0, 1)]

    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[" ".join(distinct_words(text or "")) for text in batch["text"]])

    return (docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
            .select("text", "label").mapInPandas(reduced, "text string, label int").filter("text <> ''"))


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """A model fitted to a bounded sample of the labelled documents."""
    rows = sorted(tuple(row) for row in labelled_sample(docs, labels, per_class).collect())
    return trained([text for text, _ in rows], np.array([label for _, label in rows], np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` without its text, with the probability that the text is toxic in ``score_col``."""
    others = [name for name in docs.columns if name not in (text_col, score_col)]
    rows = docs.select(F.col(text_col).alias(score_col), *(F.col(f"`{name}`") for name in others))
    shape = ", ".join([f"`{score_col}` double", *(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in others)])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            scores = pa.array(shared.value.score(batch.column(0).to_pylist(), known), pa.float64())
            yield pa.RecordBatch.from_arrays([scores, *batch.columns[1:]], batch.schema.names)

    return rows.mapInArrow(scored, shape)


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            yield batch.filter(pa.array(shared.value.score(batch.column(at).to_pylist(), known) < limit))

    return mapped(docs, clean)
