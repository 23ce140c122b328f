"""A text classifier on averaged embeddings of hashed subwords.

A text's subwords are its runs of two to four characters that begin with a letter, with
everything that is no letter as one boundary sign.  They are hashed to a fixed number of
embeddings, whose average goes into a linear softmax.  Both are trained by stochastic gradient
descent on a bounded sample of labelled texts.  Part of the sample is kept back to calibrate the
probabilities and the score below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.text import CODE_POINTS, code_points, mix, slices

SIZES = (2, 3, 4)
FEATURE_BITS = 12
DIMENSIONS = 16
#: With more labels than this, a text's features are counted before they are weighed.
FEW_LABELS = 8
#: Texts whose features are counted at a time.
TOGETHER = 64
#: Characters that are hashed at a time; more don't fit in a processor's cache, which takes twice as long.
CACHED = 1 << 17
#: About as many labelled texts as a model is fitted on at most, whatever the size of the corpus.
EXAMPLES = 4000
#: Share of right predictions on the kept-back texts that may fall below the rejection score.
REJECTED = 0.001


@cache
def _letters() -> np.ndarray:
    """A random number for each letter, equal for both cases; 0 for all other characters."""
    codes = np.zeros(CODE_POINTS, np.uint64)
    points = [i for i in range(CODE_POINTS) if chr(i).isalpha()]
    codes[points] = mix(np.array([ord(chr(i).lower()[0]) for i in points], np.uint64)) | np.uint64(1)
    return codes


def subwords(texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Features of the subwords of each size, each text's first letter, and its number of letters."""
    texts = [t or "" for t in texts]
    codes = _letters()[code_points("\n".join(texts) + "\n")]
    at = np.flatnonzero(codes)
    codes = np.append(codes, np.zeros(max(SIZES), np.uint64))
    features, run = [], codes[at]
    for i in range(1, max(SIZES)):
        run = (run ^ codes[at + i]) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(i)
        if i + 1 in SIZES:
            features.append((run >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    first = np.searchsorted(at, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    return features, first[:-1], np.diff(first)


def _averages(texts: list[str | None]) -> np.ndarray:
    """Each text's share of every feature."""
    out = np.zeros((len(texts), 1 << FEATURE_BITS), np.float32)
    for part in slices(texts):
        features, first, letters = subwords(texts[part])
        text = np.repeat(np.arange(len(letters)), letters)
        for found in features:
            out[part] += np.bincount(text << FEATURE_BITS | found, minlength=len(letters) << FEATURE_BITS).reshape(len(letters), -1)
    return out / np.maximum(out.sum(axis=1, keepdims=True), 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class SubwordClassifier:
    """``weights`` are the embeddings times the softmax layer, so a text's logits are an average of rows."""

    labels: list[str]
    weights: np.ndarray
    bias: np.ndarray
    #: Predictions with a lower probability are rejected.
    least_score: float

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """A row for each text; one without letters gets the probabilities of no evidence."""
        out = np.zeros((len(texts), len(self.labels)))
        counted = len(self.labels) > FEW_LABELS
        for part in slices(texts, CACHED) if counted else slices(texts):
            features, first, letters = subwords(texts[part])
            some = np.flatnonzero(letters)
            if counted:
                out[part] = self._weighed_counts(features, first, letters)
                some = some[:0]
            for found in features if len(some) else []:
                for label, column in enumerate(self.weights.T):
                    out[part][some, label] += np.add.reduceat(column[found], first[some], dtype=np.float64)
            out[part] /= np.maximum(letters, 1)[:, None] * len(SIZES)
        return _softmax(out + self.bias)

    def _weighed_counts(self, features: list[np.ndarray], first: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The sum of the weights of each text's features, for every label."""
        out, weights = np.zeros((len(letters), len(self.labels))), self.weights.astype(np.float64)
        for start in range(0, len(letters), TOGETHER):
            own = letters[start : start + TOGETHER]
            text = np.repeat(np.arange(len(own)) << FEATURE_BITS, own)
            rows = slice(first[start], first[start] + len(text))
            counts = sum(np.bincount(text + found[rows], minlength=len(own) << FEATURE_BITS) for found in features)
            out[start : start + TOGETHER] = counts.reshape(len(own), -1).astype(np.float64) @ weights
        return out


def fit(labelled: DataFrame, label: str, examples: int = EXAMPLES, seed: int = 7) -> SubwordClassifier:
    """Learn ``label`` from ``text``; rows with a null label or text teach nothing.

    About ``examples`` texts are sampled in all, as evenly from the labels as their numbers allow.
    The sample depends on texts alone, so it is the same however the rows are partitioned.  Without
    any labelled row, the model knows the label ``und`` only.
    """
    labelled = labelled.select(F.col(label).cast("string").alias("label"), "text").filter("label is not null and text is not null")
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if not counts:
        return SubwordClassifier(["und"], np.zeros((1 << FEATURE_BITS, 1), np.float32), np.zeros(1), 0.0)
    labels = sorted(counts)
    share = F.create_map(*(F.lit(x) for name in labels for x in (name, min(1.0, examples / len(labels) / counts[name]))))
    sample = labelled.filter(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 20)) < share[F.col("label")] * (1 << 20))

    def averaged(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            rows = [row.tobytes() for row in _averages(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_pydict({"label": batch.column("label"), "average": pa.array(rows, pa.binary())})

    rows = sample.mapInArrow(averaged, "label string, average binary").toArrow().sort_by([("label", "ascending"), ("average", "ascending")])
    inputs = np.frombuffer(b"".join(rows["average"].to_pylist()), np.float32).reshape(-1, 1 << FEATURE_BITS)
    return _train(labels, inputs, np.searchsorted(labels, rows["label"].to_pylist()), seed)


def _train(labels: list[str], inputs: np.ndarray, wanted: np.ndarray, seed: int, epochs: int = 30, batch: int = 32) -> SubwordClassifier:
    random = np.random.default_rng(seed)
    order = random.permutation(len(inputs))
    kept_back, learned = np.split(order, [len(order) // 5])
    if not len(kept_back):
        kept_back = learned
    vectors = random.normal(0, 0.1, (inputs.shape[1], DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, len(labels)), np.float32), np.zeros(len(labels), np.float32)
    # The average of thousands of subwords is short: scale it so that steps have an effect.
    scale = np.float32(20)
    for epoch in range(epochs):
        rate = np.float32(0.5 * (1 - epoch / epochs))
        for some in np.array_split(random.permutation(learned), max(1, len(learned) // batch)):
            x = inputs[some] * scale
            hidden = x @ vectors
            error = _softmax(hidden @ layer + bias)
            error[np.arange(len(some)), wanted[some]] -= 1
            error /= len(some)
            back = error @ layer.T
            layer -= rate * (hidden.T @ error)
            bias -= rate * error.sum(axis=0)
            vectors -= rate * (x.T @ back)
    weights = vectors @ layer * scale
    logits, truth = inputs[kept_back] @ weights + bias, wanted[kept_back]
    # Temperature: of these, the one under which the kept-back labels are the most likely.
    loss = lambda t: -np.log(np.maximum(_softmax(logits / t)[np.arange(len(truth)), truth], 1e-12)).mean()
    temperature = min(np.geomspace(0.25, 8, 41), key=loss)
    scores = _softmax(logits / temperature)
    right = scores.argmax(axis=1) == truth
    least = min(0.5, float(np.quantile(scores.max(axis=1)[right], REJECTED))) if right.any() else 0.0
    return SubwordClassifier(labels, (weights / temperature).astype(np.float32), bias / temperature, least)
