"""Global row order, the time split and stratified folds, without a single-task window.

A plain ``row_number()`` over an unpartitioned window moves every row into one
task.  :func:`with_position` instead

1. range-partitions the rows on the sort key (Spark samples the boundaries;
   a hash of the whole row breaks ties, so even a group of identical keys
   spreads over several partitions, and a rerun task deals its rows alike),
2. sorts within each partition and numbers rows there, reading the partition
   number and the in-partition index from ``monotonically_increasing_id`` in
   the same stage, so no second shuffle is needed,
3. writes that frame to the shared checkpoint folder, which freezes the
   partition numbers and cuts the lineage,
4. collects one count per partition (bounded by the partition count, not by
   the data), turns them into running offsets on the driver and broadcasts
   that small table back.

The answer does not depend on where the boundaries fall; they only affect
balance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, MapType, StructField, StructType

from tabrisk.session import scratch_path
from tabrisk.sources.tables import KEY, LABEL, TIME

_BUCKET = "_pos_bucket"
_LOCAL = "_pos_local"
_TIE = "_pos_tie"
_OFFSET = "_pos_offset"

#: Largest offset table that is broadcast; larger ones are shuffled instead.
MAX_BROADCAST_OFFSETS = 200_000


def _as_columns(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _small(offsets: DataFrame, rows: int) -> DataFrame:
    """Offsets to join with: broadcast unless there are too many partitions for that."""
    return F.broadcast(offsets) if rows <= MAX_BROADCAST_OFFSETS else offsets


def with_position(
    df: DataFrame,
    order_by: Sequence[str | Column],
    position: str = "position",
    buckets: int | None = None,
    seed: int = 17,
) -> DataFrame:
    """Add a 1-based, gap-free ``position`` in ascending ``order_by`` order.

    Rows equal in every sort column take consecutive positions in an
    unspecified order.  ``buckets`` is the number of range partitions
    (default: ``spark.sql.shuffle.partitions``).
    """
    return positioned_with_count(df, order_by, position, buckets, seed)[0]


def positioned_with_count(
    df: DataFrame,
    order_by: Sequence[str | Column],
    position: str = "position",
    buckets: int | None = None,
    seed: int = 17,
) -> tuple[DataFrame, int]:
    """:func:`with_position` and the row count, which the per-partition counts give for free."""
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _as_columns(order_by) + [F.col(_TIE)]
    numbered = (
        df.withColumn(_TIE, F.xxhash64(F.lit(seed), *[f.name for f in df.schema if not isinstance(f.dataType, MapType)]))
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_BUCKET, F.spark_partition_id().cast("long"))
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_BUCKET), 33))
        .drop(_TIE)
    )
    frozen = freeze(numbered, "position")

    counts = frozen.groupBy(_BUCKET).count().collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r[_BUCKET]):
        offsets.append((row[_BUCKET], running))
        running += row["count"]
    schema = StructType([StructField(_BUCKET, LongType(), False), StructField(_OFFSET, LongType(), False)])
    offset_df = spark.createDataFrame(offsets, schema)
    out = (
        frozen.join(_small(offset_df, len(offsets)), _BUCKET)
        .withColumn(position, (F.col(_OFFSET) + F.col(_LOCAL) + F.lit(1)).cast("long"))
        .drop(_BUCKET, _LOCAL, _OFFSET)
    )
    return out, running


def time_order(joined: DataFrame, time: str = TIME, key: str = KEY, position: str = "position") -> DataFrame:
    """Position of each row ordered by time, then key."""
    return with_position(joined, [time, key], position=position)


def split_cut(n: int, train_share: float = 0.8) -> int:
    """Number of leading rows that form the training part: floor(share * n)."""
    return int(n * train_share)


def chronological_split(
    positioned: DataFrame,
    n: int,
    train_share: float = 0.8,
    position: str = "position",
    split: str = "split",
) -> DataFrame:
    """Label the first floor(share * n) positions 'train' and the rest 'validation'."""
    cut = split_cut(n, train_share)
    return positioned.withColumn(
        split, F.when(F.col(position) <= F.lit(cut), F.lit("train")).otherwise(F.lit("validation"))
    )


def fold_sizes(m: int, earlier: int, k: int) -> list[int]:
    """Rows of one class per fold for unshuffled stratified k-fold.

    A class with ``m`` rows, after ``earlier`` rows of classes seen before it,
    gives fold i  m div k + (1 if (i - earlier) mod k < m mod k else 0) rows.
    """
    return [m // k + (1 if (i - earlier) % k < m % k else 0) for i in range(k)]


def stratified_folds(
    positioned: DataFrame,
    k: int,
    label: str = LABEL,
    position: str = "position",
    fold: str = "fold",
) -> DataFrame:
    """Assign unshuffled, class-balanced folds 0..k-1 to time-ordered rows.

    Classes are taken in order of first appearance; each class is cut into k
    contiguous runs in time order, its first rows going to fold 0.  Labels and positions
    alone are ranked within the classes, by :func:`with_position`; the few positions at which a fold ends
    then tell every row's fold, so the rows themselves stay where they are.  Positions must be distinct.
    """
    spark = positioned.sparkSession
    stats = positioned.groupBy(label).agg(F.min(position).alias("first"), F.count(F.lit(1)).alias("m")).collect()
    stats = sorted(stats, key=lambda r: r["first"])
    class_rows, bounds, earlier = [], {}, 0
    for order, r in enumerate(stats):
        sizes = fold_sizes(r["m"], earlier, k)
        class_rows.append((r[label], order))
        # The last rank of each fold but the last one, over all classes; a fold without rows ends where it starts.
        bounds[r[label]] = [earlier + sum(sizes[: i + 1]) for i in range(k - 1)], earlier
        earlier += r["m"]
    label_type = positioned.schema[label].dataType
    schema = StructType(
        [
            StructField(label, label_type, True),
            StructField("_class_order", LongType(), False),
        ]
    )
    classes = spark.createDataFrame(class_rows, schema)
    ranked = with_position(
        positioned.select(label, position).join(F.broadcast(classes), label), ["_class_order", position], position="_class_pos"
    )
    wanted = {rank for ranks, start in bounds.values() for rank in ranks if rank > start}
    ends = {r["_class_pos"]: r[position] for r in ranked.filter(F.col("_class_pos").isin(wanted)).collect()} if wanted else {}
    folds = F.lit(None)
    for value, (ranks, start) in bounds.items():
        passed = [(F.col(position) > ends[rank]).cast("int") if rank > start else F.lit(1) for rank in ranks]
        folds = F.when(F.col(label) == F.lit(value), sum(passed, F.lit(0))).otherwise(folds)
    return positioned.withColumn(fold, folds.cast("int"))


def freeze(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage: later jobs read the written rows instead of
    recomputing them, so values such as partition numbers stay fixed even if
    executors are lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def running_totals(
    df: DataFrame,
    order_by: Sequence[str | Column],
    sums: Sequence[str],
    position: str = "position",
    prefix: str = "cum_",
    buckets: int | None = None,
) -> DataFrame:
    """Inclusive running sums of ``sums`` and a 1-based ``position`` in ``order_by`` order.

    The sort keys must be distinct (for example one row per distinct score).
    Rows are range-partitioned on the keys, per-partition totals (one row per
    partition) become broadcast offsets, and a window within each partition
    adds the local running sums.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _as_columns(order_by)
    ranged = df.repartitionByRange(n, *order).withColumn(_BUCKET, F.spark_partition_id().cast("long"))
    frozen = freeze(ranged, "running")
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(F.col(c)).alias(f"_s{i}") for i, c in enumerate(sums)]
    totals = sorted(frozen.groupBy(_BUCKET).agg(*aggs).collect(), key=lambda r: r[_BUCKET])
    zeros = [Decimal(0) if isinstance(df.schema[c].dataType, DecimalType) else 0 for c in sums]
    rows, acc = [], [0, *zeros]
    for r in totals:
        rows.append(tuple([r[_BUCKET]] + acc))
        acc = [acc[0] + r["_n"]] + [acc[i + 1] + (r[f"_s{i}"] or 0) for i in range(len(sums))]
    fields = [StructField(_BUCKET, LongType(), False), StructField("_o_n", LongType(), False)]
    sum_types = {f.name: f.dataType for f in df.schema.fields}
    for i, c in enumerate(sums):
        fields.append(StructField(f"_o{i}", sum_types[c] if c in sum_types else LongType(), True))
    offsets = spark.createDataFrame(rows, StructType(fields))
    w = Window.partitionBy(_BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = frozen.join(_small(offsets, len(rows)), _BUCKET).withColumn(
        position, (F.col("_o_n") + F.row_number().over(w)).cast("long")
    )
    for i, c in enumerate(sums):
        out = out.withColumn(prefix + c, F.col(f"_o{i}") + F.sum(F.col(c)).over(w))
    return out.drop(_BUCKET, "_o_n", *[f"_o{i}" for i in range(len(sums))])


def exact_quantiles(df: DataFrame, group: str, value: str, probabilities: Sequence[float]) -> dict[object, list[float]]:
    """Quantiles of the non-null values of each group, interpolated linearly between neighbours.

    Rows are counted per distinct value and the counts summed in order over all partitions, so no
    task holds a group's values; only the values next to a quantile reach the driver.  The groups
    must be few.  A group without values is left out.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("c"))
    summed = running_totals(counts, [group, value], ["c"])
    before = F.col("cum_c") - F.col("c")
    places = {}
    for r in summed.groupBy(group).agg(F.min(before).alias("start"), F.sum("c").alias("n")).collect():
        places[r[group]] = [(r["start"] + math.floor(h), r["start"] + math.ceil(h), h % 1) for h in ((r["n"] - 1) * p for p in probabilities)]
    wanted = {at for found in places.values() for low, high, _ in found for at in (low, high)}
    if not wanted:
        return {}
    near = summed.filter(reduce(or_, [(before <= at) & (F.col("cum_c") > at) for at in wanted])).select(value, before.alias("first"), "cum_c").collect()
    value_at = {at: r[value] for at in wanted for r in near if r["first"] <= at < r["cum_c"]}
    return {g: [value_at[low] + (value_at[high] - value_at[low]) * part for low, high, part in found] for g, found in places.items()}
