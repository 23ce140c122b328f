"""Whole texts as numpy arrays: hashed words, shingles and weighted term sets.

Python tasks hand a list of texts to these helpers and get flat arrays back, with the
rows of text i at ``first[i]:first[i + 1]``.  No text is cut; null counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Code points with the Unicode White_Space property.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CODE_POINTS = 0x110000
#: Characters that share a table of powers when words are hashed; as many blocks hold any text.
BLOCK = 1 << 16
#: Bits of a hash that identify a term inside a batch; the bits above hold the text's number.
TERM_BITS = 44
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD1342543DE82EF95)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    values = values + _STEP
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def uniform(values: np.ndarray) -> np.ndarray:
    """Hashes as numbers above 0 and below 1."""
    return ((values >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def slices(texts: list, most: int = 1 << 20) -> Iterator[slice]:
    """Runs of whole texts with up to ``most`` characters in all, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size > most and i > start:
            yield slice(start, i)
            start, size = i, len(text or "")
    if start < len(texts):
        yield slice(start, len(texts))


def small_batches(batches: Iterable[pa.RecordBatch], columns: Iterable[str] = ("text",), most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts take up to ``most`` bytes in all, or one row with longer ones.

    A task that turns one slice at a time into Python strings needs little memory, whatever the size of its batches.
    """
    for batch in batches:
        sizes = [pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False) for c in columns]
        ends, start = np.cumsum(np.sum(sizes, axis=0, dtype=np.int64)), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


@cache
def _letter_codes(letters_only: bool) -> np.ndarray:
    """A random number for each character, equal for both cases; 0 for those between words."""
    lower = np.arange(CODE_POINTS, dtype=np.uint64)
    for i in range(0x1EA00):
        if len(small := chr(i).lower()) == 1:
            lower[i] = ord(small)
    codes = mix(lower) | np.uint64(1)
    codes[WHITE_SPACE] = 0
    if letters_only:
        codes[[i for i in range(0x3400) if not chr(i).isalnum()]] = 0
    return codes


@cache
def _powers() -> list[tuple[np.ndarray, np.ndarray]]:
    """For an odd base and for its inverse modulo 2^64: the powers below a block's length, and those of the blocks' starts."""
    tables = []
    for base in (int(_BASE), pow(int(_BASE), -1, 1 << 64)):
        steps = (base, pow(base, BLOCK, 1 << 64))
        tables.append(tuple(np.cumprod(np.append(np.uint64(1), np.full(BLOCK - 1, x, np.uint64))) for x in steps))
    return tables


def word_hashes(texts: list, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, case folded, in order.

    Words end at white space, or at anything but letters and digits with ``letters_only``.
    A word's hash is a difference of prefix sums, so its cost does not depend on its length.
    """
    texts = [t or "" for t in texts]
    values = _letter_codes(letters_only)[code_points("\n".join(texts) + "\n")]
    edges = np.flatnonzero(np.diff(values != 0, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    (powers, blocks), (inverses, inverse_blocks) = _powers()
    sums = np.zeros(len(values) + 1, np.uint64)
    for at in range(0, len(values), BLOCK):
        part = values[at : at + BLOCK]
        np.multiply(part, powers[: len(part)] * blocks[at // BLOCK], out=sums[at + 1 : at + 1 + len(part)])
    np.cumsum(sums, out=sums)
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts % BLOCK] * inverse_blocks[starts // BLOCK])
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, begins)


def shingle_hashes(texts: list, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` words; a shorter text is one run, a blank one has none."""
    words, first = word_hashes(texts)
    n = np.diff(first)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    out = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(texts)), count)
    start = first[text] + np.arange(out[-1]) - out[text]
    width = n[text]
    words = np.concatenate([words, np.zeros(size, np.uint64)])
    hashes = np.zeros(len(start), np.uint64)
    for j in range(size):
        hashes = mix(hashes ^ np.where(j < width, words[start + j], np.uint64(j)))
    return hashes, out


def weighted_terms(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each text with their counts: text number, term, count, in text order."""
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keys = np.sort((text << np.uint64(TERM_BITS)) | (hashes >> np.uint64(64 - TERM_BITS)))
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(at, len(keys)))
    keys = keys[at]
    return (keys >> np.uint64(TERM_BITS)).astype(np.int64), keys & np.uint64((1 << TERM_BITS) - 1), counts
