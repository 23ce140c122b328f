"""Headed CSV input with the common missing-value tokens and type inference.

Spark's CSV reader takes a single null token, and a stray 'NA' would make its
schema inference call a numeric column text.  So every column is read as a
string, the missing tokens become nulls, and each column's type is inferred
in one pass: bigint if every present value is an integer, else double if every
present value is written as a number, else string.  Codes such as '1D' are
strings, although a cast would take them for numbers.
Leading and trailing spaces are kept; 'T' and 'F' stay strings.

Quoted fields may hold line ends, so where a line starts a record depends on all lines before it.
Large files are still read in parallel.  One pass works out for every block of a file
what its lines lead to, whether it begins inside quotes or not.  Put together in order, these tell where each
block really begins, and a second pass cuts all blocks into records side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabrisk.operators.aggregate import collect_aggregates

# Cell values read as missing, as common data tools do by default.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


OPTIONS = {
    "header": True,
    "inferSchema": False,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "\u0000never\u0000",
    "emptyValue": "",
}
_REST_OF_QUOTED = re.compile(r'(?:[^"]++|"")*+"')


def ends_in_quotes(line: str, begins_in_quotes: bool) -> bool:
    """Whether the line end after ``line`` lies in a quoted field.  Quotes only count at the start of a field or inside a quoted one."""
    if '"' not in line:
        return begins_in_quotes
    at, quoted = 0, begins_in_quotes
    while True:
        if not quoted and line.startswith('"', at):
            at, quoted = at + 1, True
        if quoted:
            end = _REST_OF_QUOTED.match(line, at)
            if not end:
                return True
            at, quoted = end.end(), False
        at = line.find(",", at) + 1
        if not at:
            return False


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], str]]:
    """Each line with its file and the start of its block."""
    for batch in batches:
        yield from zip(zip(batch.column("file").to_pylist(), batch.column("block").to_pylist()), batch.column("value").to_pylist())


def _outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether a block ends in quotes if it begins outside or inside them."""
    found = {}
    for block, line in _blocks(batches):
        outside, inside = found.get(block, (False, True))
        found[block] = ends_in_quotes(line, outside), ends_in_quotes(line, inside)
    for (file, start), (outside, inside) in found.items():
        yield pa.RecordBatch.from_pydict({"file": [file], "block": [start], "outside": [outside], "inside": [inside]})


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of headed CSV files as text, in a column ``record``, without headers and empty lines."""
    lines = spark.read.text(path, lineSep="\n").select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    outcomes = lines.mapInArrow(_outcomes, "file string, block long, outside boolean, inside boolean").collect()
    begins, ends = {}, {}
    for r in sorted(outcomes, key=lambda r: (r["file"], r["block"])):
        begins[r["file"], r["block"]] = ends.get(r["file"], False)
        ends[r["file"]] = r["inside"] if ends.get(r["file"], False) else r["outside"]
    shared = spark.sparkContext.broadcast(begins)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, part, quoted, first, out = None, [], 1, False, False, []

        def end(part: int) -> None:
            nonlocal first
            if parts and (part != 1 or parts != [""]):
                out.append((*now, part, first, "\n".join(parts)))
                first = False
            parts.clear()

        for block, line in _blocks(batches):
            if block != now:
                end(2 if part else 0)
                now, quoted, first = block, shared.value[block], block[1] == 0
                part = 0 if quoted else 1
            quoted = ends_in_quotes(line, quoted)
            parts.append(line if quoted else line.removesuffix("\r"))
            if not quoted:
                end(part)
                part = 1
            if len(out) >= 4096:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*out)))))
                out.clear()
        end(2 if part else 0)
        if out:
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*out)))))

    # A record that a block cuts comes in parts: its start (2) and what later blocks hold of it (0).
    names = ("file", "block", "part", "header", "record")
    found = lines.mapInArrow(records, "file string, block long, part long, header boolean, record string")
    starts = F.sum((F.col("part") == 2).cast("int")).over(Window.partitionBy("file").orderBy("block", "part"))
    cut = found.filter("part != 1").withColumn("number", starts).groupBy("file", "number")
    joined = cut.agg(F.bool_or("header").alias("header"), F.array_sort(F.collect_list(F.struct("block", "record"))).alias("parts"))
    whole = joined.select("header", F.array_join("parts.record", "\n").alias("record"))
    return found.filter("part = 1").select("header", "record").union(whole).filter("NOT header").select("record")


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every column as a string, nothing trimmed, quoted fields honoured."""
    schema = spark.read.options(**OPTIONS).csv(path).schema  # reads only the header
    if not schema:
        return spark.createDataFrame([], schema)
    options = {k: str(v) for k, v in OPTIONS.items() if k != "header"}
    parsed = F.from_csv("record", ", ".join(f"`{name.removesuffix(chr(13)).replace('`', '``')}` string" for name in schema.names), options)
    return csv_records(spark, path).select(parsed.alias("row")).select("row.*")


def null_tokens(df: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Turn missing-value tokens (and unset cells) into nulls."""
    return df.select(
        *[F.when(F.col(c).isin(list(tokens)), F.lit(None)).otherwise(F.col(c)).alias(c) for c in df.columns]
    )


def _is_integer(c):
    return F.col(c).rlike(r"^\s*[+-]?\d+\s*$") & F.col(c).try_cast("bigint").isNotNull()


def _is_number(c):
    return F.col(c).rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def infer_types(df: DataFrame) -> dict[str, str]:
    """'bigint', 'double' or 'string' per column; 'string' if it has no values."""
    kinds = ("bigint", "double", "string")
    # The widest kind among a column's values; one aggregate per column lets a wide table do with a single pass.
    widest = [
        (f"k{i}", F.max(F.when(F.col(c).isNotNull(), F.when(_is_integer(c), 0).when(_is_number(c), 1).otherwise(2))), 1)
        for i, c in enumerate(df.columns)
    ]
    row = collect_aggregates(df, widest)
    return {c: "string" if row[f"k{i}"] is None else kinds[row[f"k{i}"]] for i, c in enumerate(df.columns)}


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a headed CSV with missing tokens as nulls and inferred (or given) column types."""
    raw = null_tokens(read_raw_csv(spark, path))
    if schema is not None:
        return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    types = infer_types(raw)
    return raw.select(*[F.col(c).cast(t).alias(c) if t != "string" else F.col(c) for c, t in types.items()])
