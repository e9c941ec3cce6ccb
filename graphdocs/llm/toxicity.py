"""Toxicity: averaged subword embeddings under a linear softmax.

A word is the mean of vectors of its character n-grams, a text is the mean of
its words, and a linear softmax turns that into the chance of being toxic.
Vectors and softmax are trained together, so a misspelt or inflected insult
that no label has shown is still recognised by the n-grams it shares.

Training uses a bounded sample of labelled texts on the driver.  Scoring runs
over all texts: the softmax is linear, so each n-gram has one weight, and a
word's weight is worked out once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
NGRAM_LENGTHS = (4, 5)
BUCKETS = 1 << 18
REMEMBERED_WORDS = 1_000_000
ROWS_AT_ONCE = 500


@dataclass(frozen=True)
class Training:
    """How the classifier is trained.

    ``toxic_texts`` and ``other_texts`` bound the labelled texts sent to the
    driver.  N-grams get a vector if their share of toxic texts is ``deviations`` standard
    deviations from the share that chance would give.
    """

    toxic_texts: int = 1500
    other_texts: int = 3000
    dimensions: int = 8
    steps: int = 100
    rate: float = 0.1
    sharpness: float = 50.0
    deviations: float = 8.0


@dataclass(frozen=True)
class Classifier:
    """The weight of each n-gram bucket, the offset, and the toxic share of labels (the score of a text without words)."""

    weights: np.ndarray
    offset: float
    share: float

    def word_weights(self, words: list[str]) -> np.ndarray:
        buckets, starts = subwords(words)
        return np.add.reduceat(self.weights[buckets], starts) / np.diff(np.append(starts, len(buckets)))


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's n-grams, all in one array, and where each word's begin.

    Words carry an end mark on both sides.  A word too short for any n-gram
    has one bucket for itself.
    """
    parts = [subwords_of_few(words[at:at + 50_000]) for at in range(0, len(words), 50_000)]
    sizes = np.cumsum([0, *(len(buckets) for buckets, _ in parts)])
    starts = [begins + size for (_, begins), size in zip(parts, sizes[:-1], strict=True)]
    return np.concatenate([buckets for buckets, _ in parts]), np.concatenate(starts)


def subwords_of_few(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    marked = [f"<{word}>" for word in words]
    sizes = np.array([len(word) for word in marked])
    letters = np.frombuffer("".join(marked).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), sizes)
    left = np.cumsum(sizes)[owner] - np.arange(len(letters))  # letters from here to the end of the word
    found, owners = [], []
    for n in NGRAM_LENGTHS:
        at = np.flatnonzero((left >= n) | ((left == sizes[owner]) & (left < n)) if n == min(NGRAM_LENGTHS) else left >= n)
        code = np.full(len(at), n, dtype=np.uint64)
        for k in range(n):
            inside = left[at] > k
            code = code * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, letters[np.minimum(at + k, len(letters) - 1)], 0)
            code ^= code >> np.uint64(29)
        found.append((code % np.uint64(BUCKETS)).astype(np.int32))
        owners.append(owner[at])
    owned = np.concatenate(owners)
    order = np.argsort(owned, kind="stable")
    return np.concatenate(found)[order], np.searchsorted(owned[order], np.arange(len(words)))


def train(texts: Iterable[list[str]], toxic: np.ndarray, share: float, how: Training) -> Classifier:
    """Fit n-gram vectors and softmax together by full-batch Adam; ``texts`` are lists of words, none empty.

    This runs beside Spark's driver, so texts are read one by one and sums are taken one dimension at a time.
    """
    ids: dict[str, int] = {}
    columns, amounts = [], []
    for words in texts:
        seen, counts = np.unique(np.array([ids.setdefault(word, len(ids)) for word in words], dtype=np.int32), return_counts=True)
        columns.append(seen)
        amounts.append(counts / len(words))
    row = np.repeat(np.arange(len(columns), dtype=np.int32), [len(seen) for seen in columns])
    column, amount = np.concatenate(columns), np.concatenate(amounts)
    del columns, amounts
    buckets, starts = subwords(list(ids))
    sizes = np.diff(np.append(starts, len(buckets)))
    word_of = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)

    # Vectors go to the n-grams that are clearly more common under one label; chance would tilt the rest.
    drawn = toxic.mean()
    held = np.bincount(column, minlength=len(ids)), np.bincount(column, toxic[row], len(ids))
    everywhere, in_toxic = (np.bincount(buckets, x.astype(float)[word_of], BUCKETS) for x in held)
    telling = np.abs(in_toxic - drawn * everywhere) > how.deviations * np.sqrt(drawn * (1 - drawn) * everywhere)
    kept = telling[buckets] & (everywhere > 0)[buckets]
    if not kept.any():
        return constant(share)
    used, buckets = np.unique(buckets[kept], return_inverse=True)
    words, word_of = np.unique(word_of[kept], return_inverse=True)
    place = np.full(len(ids), -1)
    place[words] = np.arange(len(words))
    part = place[column] >= 0
    row, column, amount = row[part], place[column[part]], how.sharpness * amount[part] / sizes[column[part]]

    def spread(values: np.ndarray, of: np.ndarray, to: np.ndarray, size: int, times: np.ndarray | float = 1.0) -> np.ndarray:
        return np.stack([np.bincount(to, x[of] * times, size) for x in values.T], axis=1)

    rng = np.random.default_rng(7)
    state = [rng.normal(0, 0.1, (len(used), how.dimensions)), rng.normal(0, 0.1, (how.dimensions, 2)), np.zeros(2)]
    first, second = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
    target = np.eye(2)[toxic.astype(int)]
    for step in range(1, how.steps + 1):
        vectors, softmax, offset = state
        word = spread(vectors, buckets, word_of, len(words))
        text = spread(word, column, row, len(toxic), amount)
        logits = text @ softmax + offset
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - target) / len(toxic)
        to_word = spread(error @ softmax.T, row, column, len(words), amount)
        slopes = spread(to_word, word_of, buckets, len(used)), text.T @ error, error.sum(axis=0)
        for x, m, v, slope in zip(state, first, second, slopes, strict=True):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            x -= how.rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    vectors, softmax, offset = state
    weights = np.zeros(BUCKETS)
    weights[used] = how.sharpness * vectors @ (softmax[:, 1] - softmax[:, 0])
    prior = log(share / (1 - share)) - log(drawn / (1 - drawn))
    return Classifier(weights, float(offset[1] - offset[0]) + prior, share)


def constant(share: float) -> Classifier:
    """Gives every text the same score, the share of toxic labels."""
    return Classifier(np.zeros(BUCKETS), log((share + 1e-6) / (1 - share + 1e-6)), share)


def fit(documents: DataFrame, labels: DataFrame, how: Training = Training()) -> Classifier:
    """Train on labelled texts, of each label those whose ids come first by hash.

    Null labels, null texts and texts without words teach nothing.  With one
    label only, every text gets the share of toxic labels as its score.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counted = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = counted.get(1, 0) / max(sum(counted.values()), 1)
    drawn = None
    for label, most in ((0, how.other_texts), (1, how.toxic_texts)):
        rows = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        drawn = rows if drawn is None else drawn.unionByName(rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").collect()
    # Copies of one text would make its own words look telling.
    sample = {text: r["toxic"] for r in sorted(rows, key=lambda r: r["doc_id"]) if WORD.search(text := r["text"] or "")}
    if len(set(sample.values())) < 2:
        return constant(share)
    return train(map(words_of, sample), np.array([*sample.values()]), share, how)


def scored(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every text.

    A text without words, a null one too, has the share of toxic labels.
    Repeated rows give repeated rows; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(classifier)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        known: dict[str, float] = {}
        for batch in (rows[at:at + ROWS_AT_ONCE] for rows in batches for at in range(0, len(rows), ROWS_AT_ONCE)):
            texts = [words_of(text) for text in batch["text"]]
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            new = list({word for words in texts for word in words} - known.keys())
            if new:
                known.update(zip(new, model.word_weights(new).tolist(), strict=True))
            logits = [model.offset + sum(map(known.__getitem__, words)) / len(words) if words else None for words in texts]
            scores = [model.share if x is None else 1 / (1 + exp(-max(min(x, 700.0), -700.0))) for x in logits]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores})

    return documents.select("doc_id", "text").mapInPandas(score, "doc_id BIGINT, score DOUBLE")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, a fifth of all by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def predictions(documents: DataFrame, labels: DataFrame, how: Training = Training()) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; training leaves the held-out ones aside."""
    classifier = fit(documents, labels.where(~held_out(F.col("doc_id"))), how)
    return scored(documents, classifier).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
