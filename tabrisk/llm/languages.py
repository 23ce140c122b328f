"""Language identification with calibrated rejection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.subwords import SubwordClassifier, fit
from tabrisk.llm.text import small_batches
from tabrisk.sources.tables import read_table

UNKNOWN = "und"


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: one in three, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_languages(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted``, from the whole text alone.

    A null text, or one without letters, is ``und`` with score 0.  It is rejected, as is a text
    whose most likely language scores below the model's calibrated level.  Columns named like the
    new ones are replaced; repeated rows are judged alike.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in small_batches(source):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            probabilities = model.probabilities(texts)
            known = np.array([t.isalpha() or any(map(str.isalpha, t)) for t in texts], bool)
            scores = np.where(known, probabilities.max(axis=1), 0.0)
            found = [model.labels[i] if k else UNKNOWN for i, k in zip(probabilities.argmax(axis=1), known)]
            batch = batch.append_column("lang_pred", pa.array(found, pa.string())).append_column("score", pa.array(scores, pa.float64()))
            yield batch.append_column("accepted", pa.array(known & (scores >= model.least_score)))

    new = {"lang_pred": F.lit(None).cast("string"), "score": F.lit(0.0), "accepted": F.lit(False)}
    return docs.mapInArrow(batches, docs.withColumns(new).schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled two thirds."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs.select("doc_id", "text"), fit(docs.filter(~held_out()), "lang"))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
