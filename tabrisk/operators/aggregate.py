"""Wide aggregations kept inside whole-stage code generation.

Spark generates code for an aggregation only while its plan stays below
``spark.sql.codegen.maxFields`` fields (100 by default), counting every
aggregation buffer slot; above that it falls back to a several times slower
interpreted path.  Profiling a table with dozens of columns needs a hundred or
more aggregates, so :func:`collect_aggregates` splits them into chunks that
each stay under the limit.  On a Parquet input each chunk reads only its own
columns, so the chunks together read the data once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

#: Buffer slots allowed per chunk; leaves room under the default limit of 100.
CHUNK_SLOTS = 80


def collect_aggregates(
    df: DataFrame, aggregates: Sequence[tuple[str, Column, int]], slots: int = CHUNK_SLOTS
) -> dict[str, object]:
    """Evaluate (name, aggregate, buffer slots) triples over ``df``; returns name -> value.

    ``buffer slots`` is the aggregate's buffer width: 1 for count and sum,
    2 for avg, 3 for stddev.
    """
    chunks: list[list[tuple[str, Column]]] = [[]]
    used = 0
    for name, expr, width in aggregates:
        if chunks[-1] and used + width > slots:
            chunks.append([])
            used = 0
        chunks[-1].append((name, expr))
        used += width
    out: dict[str, object] = {}
    for chunk in chunks:
        if not chunk:
            continue
        row = df.agg(*[expr.alias(name) for name, expr in chunk]).collect()[0]
        out.update({name: row[name] for name, _ in chunk})
    return out
