"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A document is a set of five-word shingles.  Every shingle sends a Poisson process of arrivals to
random registers, at the same rate however often it occurs, and each register keeps the shingle that
came first.  Two documents agree in a register with a probability equal to the share of their
distinct shingles that they have in common.  Documents that agree
in all registers of a band are candidates; a link needs at least 80% of their distinct shingles
in common, counted exactly.  Linked documents form classes, as connected components.

Copies and hot bands.  Equal texts share one node.  In each band bucket every text is compared
with the bucket's smallest node only; then buckets whose texts are still in several classes
compare the rest in blocks of bounded size.  No bucket is capped, so any two texts that share a
band end in one class or have been compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.components import connected_components, written
from tabrisk.llm.text import mix, shingle_hashes, small_batches, uniform, weighted_terms
from tabrisk.sources.tables import read_table

SIMILARITY = 0.8
BANDS, ROWS = 24, 5
#: Slots of the table that tells which texts a join may need.
SLOTS = 1 << 22
#: Texts of one bucket that a task compares with as many others at a time.
BLOCK = 1024
#: A pair's registers agree this often at least if its similarity is 0.8, but for one pair in millions.
AGREEMENT = 0.62


def signatures(text: np.ndarray, terms: np.ndarray, weights: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """The first term to reach each register, for every text; 0 for texts without terms."""
    best = np.full(texts * registers, np.inf)
    first = np.zeros(texts * registers, np.uint64)
    clock, step = np.zeros(len(terms)), 0
    while len(terms):
        step += 1
        random = mix(terms ^ mix(np.full(1, step, np.uint64)))
        clock = clock - np.log(uniform(random)) / weights
        slot = text * registers + ((random & np.uint64(0xFFFFFF)) * np.uint64(registers) >> np.uint64(24)).astype(np.int64)
        np.minimum.at(best, slot, clock)
        won = clock == best[slot]
        first[slot[won]] = terms[won]
        # Arrivals of a term only get later: it stops once the text's registers all hold earlier
        # ones.  The last few terms of short texts go on for long and are looked at less often.
        if step < 8 or step % 16 == 0:
            live = clock < best.reshape(texts, registers).max(axis=1)[text]
            text, terms, weights, clock = text[live], terms[live], weights[live], clock[live]
    return first.reshape(texts, registers)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        n = batch.num_rows
        text, terms, _ = weighted_terms(*shingle_hashes(batch.column("text").to_pylist()))
        found = signatures(text, terms, np.ones(len(terms)), n, BANDS * ROWS)
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
        for row in range(ROWS):
            bands = mix(bands ^ found[:, row::ROWS])
        full = np.bincount(text, minlength=n) > 0
        lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(full * BANDS)).astype(np.int32), bands[full].view(np.int64).ravel())
        registers = pa.array([x.tobytes() for x in found.astype(np.uint8)])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("node"), lists, registers], names=["doc_id", "node", "bands", "registers"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose texts share enough distinct shingles."""
    for batch in small_batches(batches, ("text_a", "text_b")):
        n = batch.num_rows
        text, terms, _ = weighted_terms(*shingle_hashes(batch.column("text_a").to_pylist() + batch.column("text_b").to_pylist()))
        size = np.bincount(text, minlength=2 * n)
        # A term that both texts hold comes twice once the two sides carry one number.
        both = np.sort((text % n).astype(np.uint64) << np.uint64(44) | terms)
        shared = np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(44)).astype(np.int64), minlength=n)
        keep = pa.array(shared >= SIMILARITY * np.maximum(size[:n] + size[n:] - shared, 1))
        yield pa.RecordBatch.from_arrays([batch.column(c).filter(keep) for c in ("a", "b")], names=["a", "b"])


def _term_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each text, in order, as 64-bit integers."""
    for batch in small_batches(batches):
        text, terms, _ = weighted_terms(*shingle_hashes(batch.column("text").to_pylist()))
        sets = [x.tobytes() for x in np.split(terms, np.searchsorted(text, np.arange(1, batch.num_rows)))]
        yield pa.RecordBatch.from_pydict({"node": batch.column("node"), "terms": pa.array(sets, pa.binary())})


def _block_links(key: tuple, block: pa.Table) -> pa.Table:
    """Links between two blocks of a bucket that join texts of different classes.

    A text is compared exactly with those that agree with it in enough registers and aren't in its
    class yet.  Links within a class add nothing, so there are fewer links than texts.
    """
    low, high = key[1].as_py(), key[2].as_py()
    at, node, component = (block.column(c).to_numpy() for c in ("block", "node", "component"))
    component = component.copy()
    registers = np.frombuffer(b"".join(block.column("registers").to_pylist()), np.uint8).reshape(len(at), -1)
    terms = [np.frombuffer(x, np.uint64) for x in block.column("terms").to_pylist()]
    sizes = np.array([len(x) for x in terms])
    left, right, links = np.flatnonzero(at == low), np.flatnonzero(at == high), []
    for i in left:
        others = right[component[right] != component[i]]
        others = others[(registers[others] == registers[i]).mean(axis=1) >= AGREEMENT]
        if not len(others):
            continue
        found = np.concatenate([terms[j] for j in others])
        same = terms[i][np.minimum(np.searchsorted(terms[i], found), sizes[i] - 1)] == found
        shared = np.add.reduceat(same, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        for j in others[shared >= SIMILARITY * (sizes[i] + sizes[others] - shared)]:
            if component[j] != component[i]:
                links.append((node[i], node[j]))
                component[component == component[j]] = component[i]
    return pa.table({c: pa.array([link[k] for link in links], pa.int64()) for k, c in enumerate("ab")})


def _texts_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """One text for each of the nodes.

    A table of slots, as large for any input, tells most other texts apart before the join
    shuffles the rest.
    """
    slots = nodes.select(F.pmod("node", F.lit(SLOTS)).alias("slot")).distinct().toArrow()["slot"].to_numpy()
    taken = np.zeros(SLOTS, bool)
    taken[slots] = True
    shared = texts.sparkSession.sparkContext.broadcast(taken)

    @F.pandas_udf("boolean")
    def may_be_wanted(node: pd.Series) -> pd.Series:
        return pd.Series(shared.value[node.to_numpy() % SLOTS])

    # Copies of a text are merged before the shuffle, so a text with many copies is no burden on one task.
    return texts.filter(may_be_wanted("node")).groupBy("node").agg(F.min("text").alias("text")).join(nodes, "node", "left_semi")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Candidate pairs ``(a, b)`` that hold on their texts."""
    # As a written table, so that the join can split the pairs of a hot text over several tasks.
    texts = written(_texts_of(texts, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()), "candidate-texts")
    side = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_similar, "a long, b long")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``node`` (a 64-bit hash of its text), ``class_id`` and ``kept``.

    ``class_id`` is the smallest doc_id of the class, and ``kept`` marks the document that has it.
    A document without near copies is a class of its own.  Null and empty texts are equal; blank texts are near copies of equal texts
    only.  Repeated rows share a class.  A null doc_id never names a class unless all its ids are
    null.  Other columns are ignored.  Two of a billion different texts get equal hashes, and so
    one class by mistake, with a probability under 3%.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).withColumn("node", F.xxhash64("text"))
    sketches = written(texts.mapInArrow(_sketches, "doc_id long, node long, bands array<long>, registers binary"), "sketches")
    texts = texts.select("node", "text")

    banded = sketches.select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("top")).filter("a != top").drop("top")
    members = written(banded.join(buckets, "band").distinct(), "band-members")
    pairs = written(members.select("a", F.col("node").alias("b")).filter("a != b").distinct(), "pairs")
    links = written(_verified(pairs, texts), "links")
    components = connected_components(links)

    # Texts of one bucket that the comparison with its smallest node left in several classes.
    labelled = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_buckets = (
        labelled.groupBy("band")
        .agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        .filter("n > 2 and low != high")
        .select("band", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    rest = labelled.join(open_buckets, "band").withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
    other = F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")
    rest = written(rest.select("band", "node", "component", "block", other), "open-buckets")
    if not rest.isEmpty():
        chosen = _texts_of(texts, rest.select("node").distinct())
        registers = sketches.groupBy("node").agg(F.min("registers").alias("registers"))
        more = (
            rest.join(chosen.mapInArrow(_term_sets, "node long, terms binary").join(registers, "node"), "node")
            .groupBy("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .applyInArrow(_block_links, "a long, b long")
        )
        components = connected_components(links.union(more))

    classes = sketches.select("doc_id", "node").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = F.min(F.struct(F.isnull("doc_id"), F.col("doc_id").alias("id"), F.col("node").alias("text"))).alias("first")
    kept = F.expr("doc_id <=> first.id and node = first.text").alias("kept")
    firsts = written(classes.groupBy("component").agg(first), "class-firsts")
    return classes.join(firsts, "component").select("doc_id", "node", F.col("first.id").alias("class_id"), kept)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without near copies of others: the one with the smallest doc_id of each class stays.

    Rows equal in doc_id and text count as one document.  All columns are kept.
    """
    kept = near_duplicate_classes(docs).filter("kept").select(F.col("doc_id").alias("_id"), F.col("node").alias("_node")).distinct()
    keyed = docs.withColumn("_text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    match = F.col("_text_hash").eqNullSafe(F.col("_node")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return keyed.join(kept, match, "left_semi").dropDuplicates(["_text_hash", "doc_id"]).drop("_text_hash")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents")).select("doc_id", "class_id")
