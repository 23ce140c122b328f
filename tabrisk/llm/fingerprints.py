"""Document fingerprints by consistent weighted sampling.

Words, hashed to a fixed number of features and weighted by their counts, compete for every
sample.  A feature's draw depends on its weight through two gamma variables and a uniform one, in
such a way that two documents share a sample with a probability equal to their generalised Jaccard
similarity, the sum of the smaller weights over the sum of the larger ones.  The lowest draw
stands for the feature and weight interval that made it, so a fingerprint keeps its hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabrisk.llm.text import mix, slices, uniform, weighted_terms, word_hashes
from tabrisk.sources.tables import read_table

SAMPLES = 64
FEATURE_BITS = 16
#: Documents that a task holds as Python strings at a time.
ROWS = 256
#: Documents in one range of ids, which a task puts in order.
RANGE = 2048


@cache
def _variables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every feature and sample: log of a gamma variable, another gamma variable and a uniform one."""
    cells = np.arange(SAMPLES << FEATURE_BITS, dtype=np.uint64).reshape(-1, SAMPLES)
    draw = lambda i: uniform(mix(cells ^ np.uint64(i << 40)))
    scale, rate = (-np.log(draw(i) * draw(i + 1)) for i in (1, 3))
    return np.log(scale).astype(np.float32), rate.astype(np.float32), draw(5).astype(np.float32)


def fingerprints(texts: list[str | None]) -> np.ndarray:
    """16 bits for each text and sample; all are 0 for a text without words."""
    out = np.zeros((len(texts), SAMPLES), np.uint16)
    scale, rate, shift = _variables()
    single = scale + rate * (shift - 1)  # the draws of features that occur once
    for part in slices(texts, 1 << 19):
        hashes, first = word_hashes(texts[part])
        hashes &= ~np.uint64((1 << 64 - FEATURE_BITS) - 1)
        text, terms, counts = weighted_terms(hashes, first)
        if not len(text):
            continue
        features = (terms >> np.uint64(44 - FEATURE_BITS)).astype(np.int64)
        draws = single[features]
        more = np.flatnonzero(counts > 1)
        r, b = rate[features[more]], shift[features[more]]
        interval = np.floor(np.log(counts[more]).astype(np.float32)[:, None] / r + b)
        draws[more] = scale[features[more]] - r * (interval - b + 1)
        begins = np.flatnonzero(np.diff(text, prepend=-1))
        lowest = np.minimum.reduceat(draws, begins, axis=0)
        out[part][text[begins]] = mix(lowest.view(np.uint32).astype(np.uint64)) >> np.uint64(48)
    return out


def _hex(prints: np.ndarray) -> pa.Array:
    return pa.array([row.astype(">u2").tobytes().hex() for row in prints], pa.string())


def add_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column as a string of hexadecimal digits, four for each sample.

    Equal texts have equal fingerprints, and null, empty and blank ones that of no words.  A column
    of the new name is replaced.
    """
    docs = docs.drop(name)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for start in range(0, batch.num_rows, ROWS):
                some = batch.slice(start, ROWS)
                yield some.append_column(name, _hex(fingerprints(some.column(text).to_pylist())))

    return docs.mapInArrow(batches, docs.withColumn(name, F.lit(None).cast("string")).schema)


def likeness(left: str, right: str):
    """Column: the share of samples in which two fingerprints agree, an estimate of their texts' similarity."""
    same = "cast(substr({0}, 4 * i + 1, 4) = substr({1}, 4 * i + 1, 4) as int)".format(left, right)
    return F.expr(f"aggregate(sequence(0, {SAMPLES - 1}), 0, (n, i) -> n + {same}) / {SAMPLES}D")


def with_next_document(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the values of the next document by descending doc_id; the first one follows the last.

    Texts are shuffled once, in ranges of ids with about as many documents each.  A range also gets
    the first document of the range after it.  Rows of equal id follow each other by their text's
    hash; null ids come last.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_key")
    ids = docs.select(key)
    ranges = max(1, ids.count() // RANGE)
    splits = np.unique(np.array(ids.approxQuantile("_key", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else [], np.float64).astype(np.int64))

    def greatest(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            values = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_pydict({"part": np.searchsorted(splits, values, "right"), "head": values})

    heads = ids.mapInArrow(greatest, "part long, head long").groupBy("part").agg(F.max("head").alias("head")).orderBy("part").collect()
    # The first document of each range goes to the range of larger ids too, and that of the last range to the first.
    copied_to = {row["head"]: (after["part"]) for row, after in zip(heads, heads[1:] + heads[:1])}

    def dealt(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            keys = batch.column("_key").to_numpy()
            copies = np.flatnonzero(np.isin(keys, list(copied_to)))
            targets = np.array([copied_to[k] for k in keys[copies].tolist()], np.int64)
            for rows, parts, copy in ((batch, np.searchsorted(splits, keys, "right"), False), (batch.take(pa.array(copies)), targets, True)):
                yield rows.append_column("_part", pa.array(parts)).append_column("_copy", pa.array([copy] * len(parts), pa.bool_()))

    keyed = docs.withColumn("_key", key)
    spread = keyed.mapInArrow(dealt, keyed.withColumns({"_part": F.lit(0).cast("long"), "_copy": F.lit(False)}).schema)
    order = Window.partitionBy("_part").orderBy("_copy", F.desc("_key"), F.xxhash64("text"))
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return spread.withColumns(following).filter("not _copy").drop("_key", "_part", "_copy")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version whose second half comes from the next document."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next_document(add_fingerprint(docs), ["text", "fingerprint"])
    edited = F.expr("concat(left(text, n_chars - n_chars div 2), left(next_text, n_chars div 2))").alias("edited")
    pairs = pairs.withColumn("n_chars", F.length("text").cast("long")).select("doc_id", "n_chars", edited, "fingerprint", "next_fingerprint")
    pairs = add_fingerprint(pairs, "edited", "edited_fingerprint")
    return pairs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
