"""Token counts that follow edits without encoding whole texts again.

A document keeps a segment tree over its pre-token pieces.  A leaf holds a run of pieces, as its number of
characters and of tokens, and each inner node holds its children's sums.  An edit encodes the
leaves that it touches, with three characters of context before it, up to the next leaf whose
first piece still starts where it did.  From there on, the pieces are the old ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.byte_pairs import Pieces, on_texts, pieces, read_vocabulary
from tabrisk.llm.private_data import find_private_data
from tabrisk.sources.tables import read_table

#: Pieces in a new leaf.
LEAF = 32
#: Characters after a position that can decide whether a piece starts there.
CONTEXT = 3


def _leaves(known: Pieces, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters and tokens of each text's leaves, and each text's first leaf."""
    rows, spans, first = known.rows(texts)
    number = np.diff(first)
    leaves = np.append(0, np.cumsum(-(-number // LEAF)))
    text = np.repeat(np.arange(len(texts)), np.diff(leaves))
    starts = first[text] + (np.arange(leaves[-1]) - leaves[text]) * LEAF
    if not len(starts):
        return np.zeros((0, 2), np.int64), leaves
    sizes = np.stack([spans[:, 1] - spans[:, 0], known.counts(rows)], axis=1)
    return np.add.reduceat(sizes, starts), leaves


def _tree(leaves: np.ndarray) -> np.ndarray:
    """Sums of characters and tokens: node i has the children 2i and 2i + 1, and node 1 is the root."""
    width = 1 << max(0, len(leaves) - 1).bit_length()
    tree = np.zeros((2 * width, 2), np.int64)
    tree[width : width + len(leaves)] = leaves
    while width > 1:
        tree[width // 2 : width] = tree[width : 2 * width].reshape(-1, 2, 2).sum(axis=1)
        width //= 2
    return tree


def _find(tree: np.ndarray, position: int) -> tuple[int, int]:
    """The leaf that holds a character, and the leaf's first character."""
    node, start = 1, 0
    while node < len(tree) // 2:
        node *= 2
        if position >= start + tree[node, 0] and tree[node + 1, 0]:
            start += int(tree[node, 0])
            node += 1
    return node - len(tree) // 2, start


def edited(known: Pieces, text: str, tree: np.ndarray, start: int, end: int, new: str) -> tuple[str, np.ndarray, int]:
    """The text and its tree after characters ``start`` to ``end`` became ``new``, and how many characters were encoded."""
    width, grown = len(tree) // 2, len(new) - (end - start)
    leaf, begin = _find(tree, max(0, start - CONTEXT))
    last, at = _find(tree, max(end - 1, start - CONTEXT, 0))
    after = at + int(tree[width + last, 0])
    text = text[:start] + new + text[end:]
    encoded = 0
    while True:
        stop = after + grown
        window = text[begin : stop + CONTEXT]
        encoded += len(window)
        rows, spans, _ = known.rows([window])
        inside = int(np.searchsorted(spans[:, 0], stop - begin))
        if stop >= len(text) or (inside < len(spans) and spans[inside, 0] == stop - begin):
            break
        last += 1
        after += int(tree[width + last, 0])
    sizes = np.stack([spans[:inside, 1] - spans[:inside, 0], known.counts(rows[:inside])], axis=1)
    fresh = np.add.reduceat(sizes, np.arange(0, inside, LEAF)) if inside else np.zeros((0, 2), np.int64)
    if len(fresh) > last + 1 - leaf:  # more leaves than there is room for
        leaves = np.concatenate([tree[width : width + leaf], fresh, tree[width + last + 1 :]])
        return text, _tree(leaves[leaves[:, 0] > 0]), encoded
    tree = tree.copy()
    tree[width + leaf : width + last + 1] = 0
    tree[width + leaf : width + leaf + len(fresh)] = fresh
    low, high = (width + leaf) // 2, (width + last) // 2
    while low:
        tree[low : high + 1] = tree[2 * low : 2 * high + 2].reshape(-1, 2, 2).sum(axis=1)
        low, high = low // 2, high // 2
    return text, tree, encoded


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``tree`` to the documents.

    ``tree`` holds the characters and tokens of each node in turn.  Null and empty texts have no
    tokens.  Columns named like the new ones are replaced; repeated rows are counted each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    docs = docs.drop("n_tokens", "tree")

    def work(texts: list[str]) -> dict:
        leaves, first = _leaves(pieces(shared.value), texts)
        trees = [_tree(leaves[a:b]) for a, b in zip(first, first[1:])]
        return {"n_tokens": pa.array([int(t[1, 1]) for t in trees], pa.int64()), "tree": pa.array([t.ravel().astype(np.int32) for t in trees], pa.list_(pa.int32()))}

    schema = docs.withColumns({"n_tokens": F.lit(0).cast("long"), "tree": F.lit(None).cast("array<int>")}).schema
    return docs.mapInArrow(on_texts(docs.columns, work), schema)


def recount_tokens(counted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Apply the column ``edits`` to documents from ``count_tokens`` and bring their counts up to date.

    ``edits`` is an array of ``start``, ``end`` and ``replacement``: spans of the text as it is,
    in code points, which do not overlap.  A null array or replacement is an empty one.  ``text``, ``n_tokens`` and ``tree``
    follow the edits, and ``n_encoded`` is how many characters were encoded for them.
    """
    shared = counted.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    kept = [c for c in counted.columns if c not in ("text", "n_tokens", "tree", "edits", "n_encoded")]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces(shared.value)
        for batch in source:
            rows = []
            for text, tree, edits in zip(*(batch.column(c) for c in ("text", "tree", "edits"))):
                text, encoded = text.as_py(), 0
                tree = tree.values.to_numpy().reshape(-1, 2)
                for edit in sorted(edits.as_py() or [], key=lambda e: (e["start"], e["end"]), reverse=True):
                    text, tree, more = edited(known, text or "", tree, edit["start"], edit["end"], edit["replacement"] or "")
                    encoded += more
                rows.append((text, int(tree[1, 1]), tree.ravel().astype(np.int32), encoded))
            texts, tokens, trees, encoded = zip(*rows) if rows else ([],) * 4
            new = {"text": pa.array(texts, pa.string()), "n_tokens": pa.array(tokens, pa.int64()), "tree": pa.array(trees, pa.list_(pa.int32())), "n_encoded": pa.array(encoded, pa.int64())}
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in kept} | new)

    schema = counted.select(*kept, "text", "n_tokens", "tree", F.lit(0).cast("long").alias("n_encoded")).schema
    return counted.mapInArrow(batches, schema)


def token_counts_after_redaction(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document before and after its personal data is masked, encoding only around the masks."""
    docs = find_private_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    # A span that begins inside an earlier one is masked with it.
    apart = F.filter("spans", lambda s, i: (i == 0) | (s["start"] >= F.array_max(F.transform(F.slice("spans", 1, i), lambda x: x["end"]))))
    masks = F.transform(apart, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.concat(F.lit("["), s["kind"], F.lit("]")).alias("replacement")))
    before = count_tokens(docs.select("doc_id", "text", masks.alias("edits"))).withColumns({"n_tokens_before": F.col("n_tokens"), "n_edits": F.size("edits")})
    return recount_tokens(before).select("doc_id", "n_edits", "n_tokens_before", "n_tokens", "n_encoded")
