"""Personal data in whole texts: e-mail and IP addresses, card and phone numbers, also in disguise.

Plain identifiers are found in the text as it is.  Small transducers then rewrite look-alike
letters and digits, spelled digits and disguised ``@`` and ``.`` signs, and remember for each
character where it came from.  What the same detectors find in the rewritten text maps back to
spans of the source.  Offsets count code points, and ends are exclusive.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.text import small_batches
from tabrisk.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"

# The detectors take time in proportion to the text, however long its runs of letters or digits are.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for found in _IP.finditer(text):
        parts = [part.lstrip("0") for part in found[0].split(".")]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            yield found.span()


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 14 and 14 <= len(digits := _digits(found[0])) <= 19 and _luhn(digits):
            yield found.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for found in _PHONE.finditer(text):
        if 10 <= len(_digits(found[0])) <= 15:
            yield found.span()


_DETECTORS = dict(zip(KINDS, (_emails, _ips, _cards, _phones)))

#: Letters of other scripts that look like these ASCII letters, in the same order.
_LOOK_ALIKE = str.maketrans("АВЕКМНОРСТХУаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαορνι", "ABEKMHOPCTXYaeopcyxijsdqwABEZHIKMNOPTYXaopvi")
#: Characters without width, which can hide inside a word.
_INVISIBLE = "­​‌‍⁠﻿"
_ODD_CHARACTER = re.compile("[" + "".join(map(chr, _LOOK_ALIKE)) + _INVISIBLE + "٠-٩۰-۹०-९！-～\U0001d400-\U0001d7ff]")
_DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
_DIGIT = "(?:" + "|".join(_DIGIT_WORDS) + "|[0-9])"
#: At least three digits in a row of which the first or second is spelled, and a word for the plus sign before them.
_SPELLED = re.compile(rf"\b(?:plus[ -]+)?(?:[0-9][ -]+)?(?:{'|'.join(_DIGIT_WORDS)})(?:[ -]+{_DIGIT}){{2,}}\b", re.I)
_SPELLED_PART = re.compile(r"[a-z]+|[0-9]", re.I)
_AT = re.compile(r"\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*|(?<=[a-z0-9])\s+at\s+(?=[a-z0-9-]+(?:\s+dot\s+[a-z0-9-]+)+)", re.I)
_DOT = re.compile(r"\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|(?<=[a-z0-9])\s+dot\s+(?=[a-z0-9])", re.I)
_SIGN_HINT = re.compile(r"[\[({<]\s*(?:at|dot|@|\.)\s*[\])}>]|\sdot\s", re.I)


def _plain_character(found: re.Match) -> str:
    char = found[0]
    if char in _INVISIBLE:
        return ""
    plain = char.translate(_LOOK_ALIKE)
    return plain if plain != char else str(unicodedata.digit(char, unicodedata.normalize("NFKC", char)))


def _plain_digits(found: re.Match) -> str:
    parts = [part.lower() for part in _SPELLED_PART.findall(found[0])]
    return "".join("+" if p == "plus" else str(_DIGIT_WORDS.index(p)) if p in _DIGIT_WORDS else p for p in parts)


class Rewritten:
    """A text with the source span of each of its characters."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, list(range(len(text))), list(range(1, len(text) + 1))

    def rewrite(self, pattern: re.Pattern, replacement) -> None:
        """Replace each match; the new characters stand for all of the match's source."""
        pieces, starts, ends, at = [], [], [], 0
        for found in pattern.finditer(self.text):
            new = replacement(found)
            pieces += self.text[at : found.start()], new
            starts += self.starts[at : found.start()] + [self.starts[found.start()]] * len(new)
            ends += self.ends[at : found.start()] + [self.ends[found.end() - 1]] * len(new)
            at = found.end()
        if at:
            self.text = "".join(pieces) + self.text[at:]
            self.starts, self.ends = starts + self.starts[at:], ends + self.ends[at:]


def private_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end and whether in disguise, by start and then kind; plain finds are never changed."""
    text = text or ""
    found = {kind: list(detect(text)) for kind, detect in _DETECTORS.items()}
    spans = [(kind, *span, False) for kind, plain in found.items() for span in plain]
    odd = not text.isascii() and _ODD_CHARACTER.search(text)
    if odd or _SIGN_HINT.search(text) or _SPELLED.search(text):
        plainer = Rewritten(text)
        plainer.rewrite(_ODD_CHARACTER, _plain_character)
        plainer.rewrite(_SPELLED, _plain_digits)
        plainer.rewrite(_AT, lambda _: "@")
        plainer.rewrite(_DOT, lambda _: ".")
        for kind, detect in _DETECTORS.items():
            # Skip what a plain find already covers; one that covers a part of it only doesn't count.
            plain = iter([*found[kind], (len(text), len(text))])
            start, end = next(plain)
            for a, b in detect(plainer.text):
                a, b = plainer.starts[a], plainer.ends[b - 1]
                while end < b:
                    start, end = next(plain)
                if a < start:
                    spans.append((kind, a, b, True))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_private_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``, the personal data in each whole ``text``; null and empty texts have none.

    A column named ``spans`` is replaced; all others and repeated rows stay as they are.
    """
    docs = docs.drop("spans")

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])
        for batch in small_batches(source):
            spans = [[dict(zip(("kind", "start", "end", "disguised"), s)) for s in private_spans(t.as_py())] for t in batch.column("text")]
            yield batch.append_column("spans", pa.array(spans, pa.list_(kind)))

    return docs.mapInArrow(batches, docs.withColumn("spans", F.lit(None).cast(SPANS)).schema)


def redact(docs: DataFrame) -> DataFrame:
    """The documents with each span of personal data replaced by its kind, as in ``[email]``.

    Where spans overlap, the first one's kind stands for all of them.  Null texts stay null, and a
    column ``n_chars`` follows the new length.
    """

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(source):
            texts = []
            for text in batch.column("text").to_pylist():
                pieces, at = [], 0
                for kind, start, end, _ in private_spans(text):
                    if start >= at:
                        pieces += text[at:start], f"[{kind}]"
                    at = max(at, end)
                texts.append("".join(pieces) + text[at:] if at else text)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    out = docs.mapInArrow(batches, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of plain identifiers in every document, their spans' hash, and all spans with the disguised ones."""
    found = find_private_data(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    plain = F.filter("spans", lambda s: ~s["disguised"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    hashed = F.sha2(told(plain), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, KINDS), hashed, told(F.col("spans")).alias("spans"))
