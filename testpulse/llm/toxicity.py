"""Score documents for toxicity by their sentences, learning from document labels only.

This is multiple-instance learning: each sentence has a score, and a document is toxic if at least
one of its sentences is (noisy-or). Training therefore finds out by itself which sentences offend.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"[^\W_]+|[.!?\n]")
FEATURES = 1 << 18
_REMEMBERED_WORDS = 100_000
# Sentence scores up to this are those of ordinary sentences.
HARMLESS = 0.02


class _Features(dict):
    """The feature of each word seen so far; a sentence's end is -1."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        self[word] = feature = -1 if word in ".!?\n" else zlib.crc32(word.encode("utf-8", "replace")) % FEATURES
        return feature


_FEATURES = _Features()


def sentence_words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The feature of each word of a text, and the number of its sentence."""
    found = np.array([_FEATURES[word] for word in _TOKEN.findall((text or "").lower())], np.int32)
    ends = found < 0
    return found[~ends], np.cumsum(ends, dtype=np.int32)[~ends]


@dataclass
class Model:
    """Weight of each word, and the score of a sentence without known words."""

    weights: np.ndarray
    bias: float

    def sentence_scores(self, words: np.ndarray, sentences: np.ndarray) -> np.ndarray:
        """Probability that each sentence is toxic."""
        count = int(sentences[-1]) + 1 if len(sentences) else 1
        z = self.bias + np.bincount(sentences, self.weights[words], count)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def document_score(by_sentence: np.ndarray) -> float:
    """Noisy-or of a document's sentences: the worst counts in full, others by what exceeds :data:`HARMLESS`.

    Every sentence of a clean text has some small probability. Added up over a long text, those alone would
    make it toxic.
    """
    worst = by_sentence.argmax()
    excess = np.maximum(by_sentence - HARMLESS, 0) / (1 - HARMLESS)
    excess[worst] = by_sentence[worst]
    return float(-np.expm1(np.log1p(-excess).sum()))


def fit(words: list[np.ndarray], sentences: list[np.ndarray], toxic: np.ndarray, steps: int = 300,
        rate: float = 0.1, sparsity: float = 2e-4, least_documents: int = 3) -> Model:
    """Fit sentence scores to document labels by Adam steps with a pull of unneeded weights to zero.

    Words in fewer than ``least_documents`` documents are left out. Without documents every score
    is near zero.
    """
    model = Model(np.zeros(FEATURES), -6.0)
    if not len(toxic):
        return model
    seen = np.zeros(FEATURES, np.int64)
    for x in words:
        seen[np.unique(x)] += 1
    sizes = np.array([int(s[-1]) + 1 if len(s) else 1 for s in sentences])
    first = np.cumsum(sizes) - sizes
    word = np.concatenate(words)
    sentence = np.concatenate([s + f for s, f in zip(sentences, first)]).astype(np.int64)
    known = seen[word] >= least_documents
    used, word = np.unique(word[known], return_inverse=True)
    sentence, document = sentence[known], np.repeat(np.arange(len(toxic)), sizes)
    w, n = np.zeros(len(used) + 1), len(toxic)
    w[-1] = model.bias
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = np.clip(w[-1] + np.bincount(sentence, w[word], int(sizes.sum())), -30, 30)
        total = np.maximum(np.bincount(document, np.logaddexp(0, z), n), 1e-9)  # -log P(clean)
        slope = np.where(toxic == 1, -1 / np.expm1(np.minimum(total, 50)), 1.0)
        by_sentence = slope[document] / (1 + np.exp(-z)) / n
        gradient = np.append(np.bincount(word, by_sentence[sentence], len(used)), by_sentence.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        scale = rate / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        w -= scale * mean / (1 - 0.9**step)
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - scale[:-1] * sparsity, 0)
    model.weights[used], model.bias = w[:-1], float(w[-1])
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sentence_words(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([w.tobytes() for w, _ in found], pa.binary()),
             pa.array([s.tobytes() for _, s in found], pa.binary())], ["toxic", "words", "sentences"])


def train(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> Model:
    """A model fitted on at most ``sample`` labelled documents, picked by a hash of their ids.

    Null ids and labels are left out.
    """
    picked = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    rows = docs.select("doc_id", "text").join(picked, "doc_id").select("toxic", "text").mapInArrow(
        _features, "toxic int, words binary, sentences binary").toArrow().to_pydict()
    return fit([np.frombuffer(x, np.int32) for x in rows["words"]], [np.frombuffer(x, np.int32) for x in rows["sentences"]],
               np.array(rows["toxic"], np.int64))


def scores(model: Model) -> Callable[[Column], Column]:
    """A function from a text column to a struct of ``score`` (0 to 1) and ``worst_sentence``.

    ``worst_sentence`` counts the sentence ends (``.``, ``!``, ``?``, new line) before the sentence
    that offends most. Null and empty texts score like one sentence of unknown words, and clean texts of any
    length like their worst sentence.
    """

    @F.arrow_udf("score double, worst_sentence int")
    def run(texts: pa.Array) -> pa.Array:
        found, worst = np.zeros(len(texts)), np.zeros(len(texts), np.int32)
        for row, text in enumerate(texts):  # one at a time: a batch of long texts would fill the worker
            by_sentence = model.sentence_scores(*sentence_words(text.as_py()))
            found[row], worst[row] = document_score(by_sentence), by_sentence.argmax()
        return pa.StructArray.from_arrays([pa.array(found), pa.array(worst)], ["score", "worst_sentence"])

    return run


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_held_out(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Scores of all documents from labels outside the held-out quarter, and the decision taken."""
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", scores(model)(F.col("text")).alias("found")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.score",
        (F.col("found.score") >= threshold).cast("int").alias("predicted"), "found.worst_sentence")
