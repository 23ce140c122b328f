"""Byte-level BPE encoding and decoding of whole texts, with vectorised pre-tokenisation.

Texts are split into the pieces of the usual pattern for byte-level vocabularies:
contractions, runs of letters, numbers or other characters with the space before them, and
white space.  Characters become classes that already know the characters after them.  A small automaton says
where pieces start.  Its transitions are functions from state to state, and since composing
functions is associative, a batch is cut into rows that are scanned side by side: once to compose each row's
function, which gives every row its first state, and once to read off the starts.

Each distinct piece is merged once per worker and then looked up.  The new pieces of a batch are merged
together: every round joins the best pair of each.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.text import CODE_POINTS, WHITE_SPACE, code_points, small_batches
from tabrisk.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Distinct pieces that a worker remembers before it starts afresh.
REMEMBERED = 1 << 18
#: Longest piece, in bytes, that is merged together with others; rounds cost as much as its length.
SHORT = 48
#: So many new pieces are merged one by one, as rounds over a few don't pay.
FEW = 32

# Classes of characters.  GAP is white space before more of it or the end; PREFIX is a space and
# LAST another white-space character before anything else.  ONE and TWO are apostrophes before a
# contraction of one letter (s, t, m, d) or two (re, ve, ll).
BREAK, LETTER, NUMBER, OTHER, GAP, PREFIX, LAST, ONE, TWO = range(9)
CLASSES = 9
# States: the class of the piece so far; BREAK if the next character starts a piece; ONE and TWO for as many letters to come.
STATES = 9


@cache
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(CODE_POINTS)), np.uint8, CODE_POINTS)
    table[WHITE_SPACE] = GAP
    return table


def _transition(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character, and whether the character starts a piece."""
    if kind == LETTER and state in (ONE, TWO):
        return (BREAK if state == ONE else ONE), False
    if kind in (LETTER, NUMBER, OTHER):
        return kind, state not in (kind, PREFIX)
    if kind in (ONE, TWO):
        return (OTHER, False) if state in (OTHER, PREFIX) else (kind, True)
    if kind == GAP:
        return GAP, state != GAP
    return (PREFIX if kind == PREFIX else BREAK), True


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Next states and piece starts by state and class; every function that classes compose to, and their products."""
    step = np.array([[_transition(s, k) for k in range(CLASSES)] for s in range(STATES)])
    after = step[:, :, 0]
    functions, products = [tuple(range(STATES))], []
    number = {functions[0]: 0}
    for function in functions:  # grows while it is read
        for kind in range(CLASSES):
            then = tuple(int(after[s, kind]) for s in function)
            if then not in number:
                number[then] = len(functions)
                functions.append(then)
            products.append(number[then])
    return after.astype(np.uint8).ravel(), step[:, :, 1].astype(bool).ravel(), np.array(functions), np.array(products)


def piece_starts(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts joined by line ends, where their pieces start and end, as rows, and each text's first piece."""
    joined = "\n".join(texts) + "\n"
    points = code_points(joined)
    breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds = _classes()[points]
    blank = kinds == GAP
    before_text = blank[:-1] & ~blank[1:]
    before_text[breaks[:-1]] = False
    at = np.flatnonzero(before_text)
    kinds[at] = np.where(points[at] == 32, PREFIX, LAST)
    at = np.flatnonzero(points == ord("'"))
    one, two = (np.append(points, [0, 0])[at + i] for i in (1, 2))
    is_pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    kinds[at] = np.where(np.isin(one, [ord(x) for x in "stmd"]), ONE, np.where(is_pair, TWO, OTHER))
    kinds[breaks] = BREAK

    after, starts, functions, products = _automaton()
    width = max(1, int(len(kinds) ** 0.5) // 2)
    columns = np.append(kinds, np.zeros(-len(kinds) % width, np.uint8)).reshape(-1, width).T.astype(np.int64)
    composed = np.zeros(columns.shape[1], np.int64)
    for column in columns:
        composed = products[composed * CLASSES + column]
    state, first = BREAK, []
    for function in composed.tolist():
        first.append(state)
        state = functions[function, state]
    state, begins = np.array(first), np.empty(columns.shape, bool)
    for i, column in enumerate(columns):
        at = state * CLASSES + column
        begins[i], state = starts[at], after[at].astype(np.int64)
    edges = np.flatnonzero(begins.T.ravel()[: len(kinds)])
    inside = kinds[edges] != BREAK
    spans = np.stack([edges, np.append(edges[1:], len(kinds))], axis=1)[inside]
    return joined, spans, np.searchsorted(spans[:, 0], np.append(0, breaks + 1))


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece: adjacent parts join in the order of their rank, the leftmost first."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    ends, before, heap = list(range(1, n + 1)), list(range(-1, n - 1)), []

    def offer(left: int) -> None:
        if (right := ends[left]) < n and (rank := ranks.get(piece[left : ends[right]])) is not None:
            heappush(heap, (rank, left, ends[right]))

    for i in range(n - 1):
        offer(i)
    while heap:
        _, left, end = heappop(heap)
        right = ends[left]
        if not 0 < right < n or ends[right] != end:
            continue
        ends[left], ends[right] = end, 0
        if end < n:
            before[end] = left
        offer(left)
        if before[left] >= 0:
            offer(before[left])
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : ends[at]]])
        at = ends[at]
    return ids


class Pairs:
    """What every pair of tokens joins to."""

    NONE = np.iinfo(np.int32).max

    def __init__(self, ranks: dict[bytes, int]):
        self.width = max(ranks.values()) + 1
        joined = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None:
                    joined[left * self.width + right] = rank
        self.keys = np.sort(np.fromiter(joined, np.int64, len(joined)))
        self.ranks = np.fromiter(map(joined.get, self.keys.tolist()), np.int64, len(joined))
        self.single = np.array([ranks[bytes([i])] for i in range(256)])
        self.first = self.find(np.repeat(self.single, 256), np.tile(self.single, 256))  # of every two bytes

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], self.NONE)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and their numbers: in each round the leftmost pair of the lowest rank joins in every piece."""
        letters = np.frombuffer(b"".join(pieces), np.uint8)
        sizes, piece = np.array([len(p) for p in pieces]), np.arange(len(pieces))
        ids, best = self.single[letters], np.append(self.first[letters[:-1] * np.int64(256) + letters[1:]], 0)
        best[np.cumsum(sizes) - 1] = self.NONE
        done = []
        while len(piece):
            first = np.cumsum(sizes) - sizes
            lowest = np.minimum.reduceat((best << 32) + np.arange(len(best)), first)
            rank, at = lowest >> 32, lowest & 0xFFFFFFFF
            joins = rank < self.NONE
            stays = np.repeat(joins, sizes)
            done.append((np.repeat(piece[~joins], sizes[~joins]), ids[~stays]))
            at, inside = at[joins], (at - first)[joins]
            ids[at], stays[at + 1] = rank[joins], False
            ids, best, piece, sizes = ids[stays], best[stays], piece[joins], sizes[joins] - 1
            # The joined token has new neighbours on both sides.
            at = np.cumsum(sizes) - sizes + inside
            best[at] = self.NONE
            left = np.append(at[inside > 0] - 1, at[inside < sizes - 1])
            best[left] = self.find(ids[left], ids[left + 1])
        piece, ids = map(np.concatenate, zip(*done))
        return ids[np.argsort(piece, kind="stable")], np.bincount(piece, minlength=len(pieces))


class Pieces(dict):
    """Maps each piece seen so far to its row among the remembered encodings."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines()) if a}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens])
        self.pairs = Pairs(self.ranks)
        self.ids, self.ends, self.new = array("I"), array("q", [0]), []

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        self[piece] = row = len(self)
        return row

    def _merge_new(self) -> None:
        """Encode the pieces that were met for the first time, in the order of their rows."""
        pieces = [p.encode("utf-8", "surrogatepass") for p in self.new]
        self.new.clear()
        together = [i for i, p in enumerate(pieces) if len(p) <= SHORT and p not in self.ranks] if len(pieces) > FEW else []
        ids, sizes = self.pairs.merge([pieces[i] for i in together]) if together else ([], [])
        alone = np.delete(np.arange(len(pieces)), together).tolist()
        others = [merged(pieces[i], self.ranks) for i in alone]
        owner = np.repeat(np.array(together + alone), [*sizes, *map(len, others)])
        ids = np.append(ids, [i for o in others for i in o])[np.argsort(owner, kind="stable")]
        self.ids.frombytes(ids.astype(np.uint32).tobytes())
        self.ends.frombytes((self.ends[-1] + np.cumsum(np.bincount(owner, minlength=len(pieces)))).astype(np.int64).tobytes())

    def rows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each piece's row and span, and each text's first piece."""
        if len(self) > REMEMBERED:
            self.clear()
            self.ids, self.ends = array("I"), array("q", [0])
        joined, spans, first = piece_starts(texts)
        found = (joined[a:b] for a, b in zip(spans[:, 0].tolist(), spans[:, 1].tolist()))
        rows = np.fromiter(map(self.__getitem__, found), np.int64, len(spans))
        if self.new:
            self._merge_new()
        return rows, spans, first

    def counts(self, rows: np.ndarray) -> np.ndarray:
        return np.diff(np.array(self.ends))[rows]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and each text's first id."""
        rows, _, first = self.rows(texts)
        counts = self.counts(rows)
        ends = np.append(0, np.cumsum(counts))
        at = np.repeat(np.array(self.ends)[rows] - ends[:-1], counts) + np.arange(ends[-1])
        return np.array(self.ids, np.uint32)[at], ends[first]


@cache
def pieces(vocabulary: bytes) -> Pieces:
    """One worker's remembered pieces for a vocabulary."""
    return Pieces(vocabulary)


def read_vocabulary(path: str | None = None) -> bytes:
    """A vocabulary file's lines of base64 tokens and ranks; by default the 50k one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def on_texts(columns: list[str], work: Callable[[list[str]], dict]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A mapInArrow function: ``columns`` as they are, and the arrays that ``work`` makes of some whole texts."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(source):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in columns} | work(texts))

    return batches


def _cells(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """A binary cell for each text from its 32-bit values."""
    return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer((first * 4).astype(np.int64)), pa.py_buffer(values.astype("<u4"))]).cast(pa.binary())


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``n_tokens``, ``ids`` and ``offsets`` to the documents, in place of ``text``.

    ``ids`` and ``offsets`` are little-endian unsigned 32-bit integers: the tokens, and the byte of
    the text's UTF-8 at which each one starts.  A null text is an empty one and has no tokens.
    Special tokens are ordinary text.  Columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    docs = docs.drop("n_tokens", "ids", "offsets")
    kept = [c for c in docs.columns if c != "text"]

    def work(texts: list[str]) -> dict:
        known = pieces(shared.value)
        ids, first = known.encode(texts)
        lengths = known.lengths[ids]
        starts = np.cumsum(lengths) - lengths
        starts -= np.repeat(np.append(starts, 0)[first[:-1]], np.diff(first))
        return {"n_tokens": pa.array(np.diff(first)), "ids": _cells(ids, first), "offsets": _cells(starts, first)}

    schema = docs.select(*kept, F.lit(0).cast("long").alias("n_tokens"), F.lit(b"").alias("ids"), F.lit(b"").alias("offsets")).schema
    return docs.mapInArrow(on_texts(kept, work), schema)


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Replace ``ids`` and ``offsets`` by ``decoded``, the bytes of each text; null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    encoded = encoded.drop("decoded")
    kept = [c for c in encoded.columns if c not in ("ids", "offsets")]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces(shared.value)
        letters = np.frombuffer(b"".join(known.tokens), np.uint8)
        begins = np.cumsum(known.lengths) - known.lengths
        for batch in source:
            out = []
            for ids, offsets in zip(batch.column("ids"), batch.column("offsets")):
                ids, offsets = (np.frombuffer(x.as_py() or b"", "<u4").astype(np.int64) for x in (ids, offsets))
                lengths = known.lengths[ids]
                out.append(letters[np.repeat(begins[ids] - offsets, lengths) + np.arange(lengths.sum())].tobytes())
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in kept} | {"decoded": pa.array(out, pa.binary())})

    return encoded.mapInArrow(batches, encoded.select(*kept, F.lit(b"").alias("decoded")).schema)


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and hashes of its ids and of the text decoded from them."""
    encoded = encode(read_table(spark, folder, "documents").select("doc_id", "text"))
    ids = encoded.withColumn("ids_sha256", F.sha2("ids", 256))
    return decode(ids).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
