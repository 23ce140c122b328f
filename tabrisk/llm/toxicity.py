"""Toxicity scores by a factorization machine over hashed words.

Besides a weight, every word has a vector, and the inner product of two words' vectors adds to
the score of a text that holds both.  So an insult can count for more next to the mention of a
group.  A text's features are its distinct words; how often they occur doesn't matter.  Only words
that are tied to the label by themselves have a weight, but all words of enough texts have a vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.languages import held_out
from tabrisk.llm.text import slices, weighted_terms, word_hashes
from tabrisk.sources.tables import read_table

FEATURE_BITS = 18
DIMENSIONS = 4
#: About as many texts of each label as a model is fitted on at most.
EXAMPLES = 6000
#: Strength of the pull of weights and vectors towards 0.
PENALTY = 1e-5
#: A word gets a vector if it occurs in as many texts of the sample.
ENOUGH = 10
#: Each step shortens the vectors of words that aren't tied to the label by themselves, so that chance pairs fade.
SHRINK = 1e-4
TOXIC = 0.7


def _features(texts: list[str | None]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Distinct hashed words of some texts at a time, with the number of each word's text."""
    for part in slices(texts):
        hashes, first = word_hashes(texts[part], letters_only=True)
        hashes &= ~np.uint64((1 << 64 - FEATURE_BITS) - 1)
        text, terms, _ = weighted_terms(hashes, first)
        yield part, text, (terms >> np.uint64(44 - FEATURE_BITS)).astype(np.int64)


def _sums(values: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Sums of rows by text, whose numbers are in order."""
    out = np.zeros((texts, *values.shape[1:]), np.float64)
    if len(text):
        begins = np.flatnonzero(np.diff(text, prepend=-1))
        out[text[begins]] = np.add.reduceat(values, begins, axis=0, dtype=np.float64)
    return out


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """A probability for each text; one without known words gets that of the bias."""
        out = np.zeros(len(texts))
        for part, text, features in _features(texts):
            known = (self.weights[features] != 0) | self.vectors[features].any(axis=1)
            out[part] = self.logits(text[known], features[known], part.stop - part.start)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30))) if len(texts) else out

    def logits(self, text: np.ndarray, features: np.ndarray, texts: int) -> np.ndarray:
        vectors = self.vectors[features]
        pairs = (_sums(vectors, text, texts) ** 2 - _sums(vectors**2, text, texts)).sum(axis=1) / 2
        return self.bias + _sums(self.weights[features], text, texts) + pairs


def _telling_words(examples: list[np.ndarray], toxic: np.ndarray, importance: np.ndarray, rate: float) -> np.ndarray:
    """Which words are tied to the label: chance alone would give about one of all words such a share of toxic texts."""
    size = 1 << FEATURE_BITS
    words = np.concatenate([np.zeros(0, np.int64), *examples])
    texts = np.bincount(words, minlength=size)
    weight, wanted = (np.repeat(x, [len(e) for e in examples]) for x in (importance, toxic))
    share = np.bincount(words, weight * wanted, size) / np.maximum(np.bincount(words, weight, size), 1e-9)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.nan_to_num(share * np.log(share / rate)) + np.nan_to_num((1 - share) * np.log((1 - share) / (1 - rate)))
    return texts * gain > np.log(max(2, np.count_nonzero(texts > 1)))


def _train(examples: list[np.ndarray], toxic: np.ndarray, importance: np.ndarray, epochs: int = 40, batch: int = 64, seed: int = 11) -> FactorizationMachine:
    """Fit by AdaGrad steps on the weighted logistic loss, with a penalty on weights and vectors."""
    random = np.random.default_rng(seed)
    size = 1 << FEATURE_BITS
    rate = float(np.clip((toxic * importance).sum() / max(importance.sum(), 1e-9), 1e-3, 1 - 1e-3))
    telling = _telling_words(examples, toxic, importance, rate)
    paired = telling | (np.bincount(np.concatenate([np.zeros(0, np.int64), *examples]), minlength=size) >= ENOUGH)
    examples = [x[paired[x]] for x in examples]
    bias, weights = np.log(rate / (1 - rate)), np.zeros(size, np.float32)
    vectors = random.normal(0, 0.01, (size, DIMENSIONS)).astype(np.float32) * paired[:, None]
    weight_steps, vector_steps = np.full(size, 1e-2, np.float32), np.full((size, DIMENSIONS), 1e-2, np.float32)
    for _ in range(epochs):
        for some in np.array_split(random.permutation(len(examples)), max(1, len(examples) // batch)):
            features = np.concatenate([examples[i] for i in some]) if len(some) else np.zeros(0, np.int64)
            if not len(features):
                continue
            text = np.repeat(np.arange(len(some)), [len(examples[i]) for i in some])
            logits = FactorizationMachine(bias, weights, vectors).logits(text, features, len(some))
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - toxic[some]) * importance[some] / len(some)
            own, into = np.unique(features, return_inverse=True)
            others = _sums(vectors[features], text, len(some))[text] - vectors[features]
            slope = (np.bincount(into, error[text], len(own)) + PENALTY * weights[own]) * telling[own]
            pair_slopes = np.stack([np.bincount(into, error[text] * o, len(own)) for o in others.T], axis=1) + PENALTY * vectors[own]
            weight_steps[own] += slope**2
            vector_steps[own] += pair_slopes**2
            weights[own] -= 0.3 * slope / np.sqrt(weight_steps[own])
            vectors[own] -= 0.1 * pair_slopes / np.sqrt(vector_steps[own])
            lengths = np.sqrt((vectors[own] ** 2).sum(axis=1))
            less = 0.1 * SHRINK * ~telling[own] / np.sqrt(vector_steps[own].mean(axis=1))
            vectors[own] *= np.maximum(0, 1 - less / np.maximum(lengths, 1e-12))[:, None]
            bias -= 0.1 * error.sum()
    return FactorizationMachine(float(bias), weights, vectors)


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, seed: int = 11) -> FactorizationMachine:
    """Learn ``toxic`` (0 or 1) of ``labels`` from the ``text`` of the document with the same ``doc_id``.

    Rows where one of them is null teach nothing.  About ``examples`` labels of each kind are
    sampled, by a hash of the id, and count for as many as they stand for.  The sample is small
    enough to go to the documents, so no text is shuffled.  Without labelled documents, every
    text scores the same low value.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1) and doc_id is not null")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = {label: min(1.0, examples / n) for label, n in counts.items()}
    wanted = F.when(F.col("toxic") == 1, share.get(1, 1.0)).otherwise(share.get(0, 1.0))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) < wanted * (1 << 20)).limit(4 * examples)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter("text is not null").select("toxic", "text")

    def hashed(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            rows = []
            for part, text, features in _features(batch.column("text").to_pylist()):
                rows += [x.astype(np.int32).tobytes() for x in np.split(features, np.searchsorted(text, np.arange(1, part.stop - part.start)))]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "features": pa.array(rows, pa.binary())})

    rows = sample.mapInArrow(hashed, "toxic int, features binary").toArrow().sort_by([("toxic", "ascending"), ("features", "ascending")])
    toxic = rows["toxic"].to_numpy()
    importance = np.array([1 / share[t] for t in toxic.tolist()])
    return _train([np.frombuffer(x, np.int32).astype(np.int64) for x in rows["features"].to_pylist()], toxic, importance / max(importance.mean() if len(toxic) else 1, 1e-9))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add ``score``, the probability that a whole text is toxic; null and empty texts have no words.

    A column named ``score`` is replaced; repeated rows score alike.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            yield batch.append_column("score", pa.array(shared.value.scores(batch.column("text").to_pylist()), pa.float64()))

    return docs.mapInArrow(batches, docs.withColumn("score", F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(~held_out()).select("doc_id", "toxic")
    scored = score_toxicity(docs, fit(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
