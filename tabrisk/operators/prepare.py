"""Feature preparation learned from data: sparse-column removal, imputation, one-hot encoding.

:class:`FeaturePreparer` is a ``pyspark.ml`` Estimator.  Fitting runs three
aggregation jobs over the input, whatever its width:

1. the share of null or NaN cells of every candidate column (one row),
2. the mean of every kept numeric column (one row),
3. value counts of every kept text column, as one grouped count over
   (column, value) pairs.

The levels stay a table, however many there are: each has a place in the
feature vector, which comes from a distributed order of all levels.  Only a few numbers
per column reach the driver.  The fitted :class:`FeaturePreparerModel` is a
Transformer that saves and loads with its table of levels.  Its transform fills
gaps, looks up each text's place in that table and gives a vector, sparse if that is much smaller.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from tabrisk.functions.columns import is_missing, is_numeric_type
from tabrisk.operators.aggregate import collect_aggregates
from tabrisk.operators.ordering import with_position
from tabrisk.session import scratch_path

#: Most levels of a column whose table is broadcast; a larger one is shuffled.
BROADCAST_LEVELS = 200_000
#: A column with up to so many levels needs no table: its levels stand in the expressions.
LITERAL_LEVELS = 100


class _PrepParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "candidate feature columns", TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "feature vector column", TypeConverters.toString)
    maxMissing = Param(
        Params._dummy(), "maxMissing", "drop columns whose missing share exceeds this", TypeConverters.toFloat
    )

    def __init__(self):
        super().__init__()
        self._setDefault(outputCol="features", maxMissing=0.25)


def missing_shares(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Share of null or NaN cells per column (missing counts over the row count)."""
    return column_summaries(df, columns, [])[0]


def own_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Those of the columns that ``df`` has."""
    return [c for c in columns if c in df.columns]


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, int]]:
    """Mean of the non-null, non-NaN values (as double) and the missing count, per column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    if not columns:
        return {}
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        present = F.when(~is_missing(F.col(c), types[c]), x)
        aggs += [(f"_a{i}", F.avg(present), 2), (f"_n{i}", F.sum(is_missing(F.col(c), types[c]).cast("long")), 1)]
    row = collect_aggregates(df, aggs)
    return {c: (row[f"_a{i}"], int(row[f"_n{i}"] or 0)) for i, c in enumerate(columns)}


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, c): rows per non-null value of each text column, one grouped count."""
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("p")
    ).select("p.column", "p.value")
    return pairs.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))


def null_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    if not columns:
        return {}
    row = collect_aggregates(df, [(f"_n{i}", F.count(F.when(F.col(c).isNull(), 1)), 1) for i, c in enumerate(columns)])
    return {c: int(row[f"_n{i}"]) for i, c in enumerate(columns)}


class FeaturePreparer(Estimator, _PrepParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns kept columns, fill values and one-hot levels from a DataFrame."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCol="features", maxMissing=0.25):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "FeaturePreparerModel":
        return self.fit_parts([df])

    def fit_parts(self, parts: Sequence[DataFrame]) -> "FeaturePreparerModel":
        """Learn from a table that comes in parts, each with all rows but only some of the columns."""
        cols = self.getOrDefault(self.inputCols)
        types = {f.name: f.dataType for df in parts for f in df.schema.fields}
        # Pass 1: missing shares of every column and means of every numeric one.
        shares, means = {}, {}
        for df in parts:
            own = own_columns(df, cols)
            found = column_summaries(df, own, [c for c in own if is_numeric_type(types[c])])
            shares, means = shares | found[0], means | found[1]
        limit = self.getOrDefault(self.maxMissing)
        kept = [c for c in cols if shares[c] <= limit]
        numeric = [c for c in kept if is_numeric_type(types[c])]
        text = [c for c in kept if not is_numeric_type(types[c])]
        fills_num = [means[c] if means[c] is not None else 0.0 for c in numeric]
        levels, sizes, fills_text = _levels(parts, text, len(numeric))
        return FeaturePreparerModel(
            inputCols=cols,
            outputCol=self.getOrDefault(self.outputCol),
            keptCols=kept,
            numericCols=numeric,
            numericFills=fills_num,
            textCols=text,
            textFills=[fills_text.get(c) for c in text],
            levelCounts=[sizes.get(c, 0) for c in text],
            levelsPath=levels,
            missingShares=[shares[c] for c in cols],
        )


def _levels(parts: Sequence[DataFrame], text: Sequence[str], first: int) -> tuple[str, dict[str, int], dict[str, str]]:
    """Write the levels of the text columns with their places from ``first`` on; their number and the commonest one per column.

    A column's levels are in code point order, and the first of them has no place.
    """
    number = F.array_position(F.array(*map(F.lit, text)).cast("array<string>"), F.col("column"))
    spark = parts[0].sparkSession
    found = [value_counts(df, own) for df in parts if (own := own_columns(df, text))]
    counts = reduce(DataFrame.union, found) if found else spark.createDataFrame([], "column string, value string, c long")
    placed = with_position(counts.withColumn("_column", number), ["_column", "value"], "_place")
    # The most frequent value; equal counts take the smallest.
    best = F.min(F.struct(-F.col("c"), F.col("value").alias("value")))["value"]
    columns = placed.groupBy("column").agg(F.count(F.lit(1)).alias("k"), F.min("_place").alias("start"), best.alias("fill")).collect()
    path = scratch_path(spark, "levels")
    # The levels of all columns are numbered in one go; each column up to a level's own has one without a place.
    shifts = [(r["column"], r["start"] - 1, first - 2 - i) for i, r in enumerate(sorted(columns, key=lambda r: r["start"]))]
    ranked = placed.join(F.broadcast(spark.createDataFrame(shifts, "column string, _before long, _shift long")), "column")
    rank = F.col("_place") - F.col("_before")
    ranked.select(
        "column", F.col("value").alias("level"), rank.cast("int").alias("level_rank"), F.when(rank > 1, F.col("_place") + F.col("_shift")).cast("int").alias("place")
    ).write.parquet(path)
    return path, {r["column"]: r["k"] for r in columns}, {r["column"]: r["fill"] for r in columns}


def column_summaries(
    df: DataFrame, columns: Sequence[str], numeric: Sequence[str]
) -> tuple[dict[str, float], dict[str, float | None]]:
    """Missing share of every column and mean of every numeric column.

    Missing cells are counted with one-slot sums and divided by the row
    count, and the aggregates run in code-generation-sized chunks.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [("_rows", F.count(F.lit(1)), 1)]
    aggs += [(f"_m{i}", F.sum(is_missing(F.col(c), types[c]).cast("long")), 1) for i, c in enumerate(columns)]
    aggs += [
        (f"_a{i}", F.avg(F.when(~is_missing(F.col(c), types[c]), F.col(c).cast("double"))), 2)
        for i, c in enumerate(numeric)
    ]
    row = collect_aggregates(df, aggs)
    rows = row["_rows"]
    shares = {c: (row[f"_m{i}"] / rows if rows else 1.0) for i, c in enumerate(columns)}
    means = {c: row[f"_a{i}"] for i, c in enumerate(numeric)}
    return shares, means


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.levels(self.sparkSession).write.parquet(path + "/levels")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> FeaturePreparerModel:
        return super().load(path)._set(levelsPath=path + "/levels")


class FeaturePreparerModel(Model, _PrepParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies learned fill values and levels; unseen levels encode as all zeros."""

    keptCols = Param(Params._dummy(), "keptCols", "columns that survive", TypeConverters.toListString)
    numericCols = Param(Params._dummy(), "numericCols", "kept numeric columns", TypeConverters.toListString)
    numericFills = Param(Params._dummy(), "numericFills", "mean fill per numeric column", TypeConverters.toListFloat)
    textCols = Param(Params._dummy(), "textCols", "kept text columns", TypeConverters.toListString)
    textFills = Param(Params._dummy(), "textFills", "mode fill per text column", TypeConverters.identity)
    levelCounts = Param(Params._dummy(), "levelCounts", "number of levels per text column", TypeConverters.toListInt)
    levelsPath = Param(Params._dummy(), "levelsPath", "table of levels and their places", TypeConverters.toString)
    missingShares = Param(Params._dummy(), "missingShares", "missing share per input column", TypeConverters.identity)

    @keyword_only
    def __init__(
        self,
        *,
        inputCols=None,
        outputCol="features",
        maxMissing=0.25,
        keptCols=None,
        numericCols=None,
        numericFills=None,
        textCols=None,
        textFills=None,
        levelCounts=None,
        levelsPath=None,
        missingShares=None,
    ):
        super().__init__()
        self._set(**self._input_kwargs)

    def write(self) -> _Writer:
        return _Writer(self)

    @classmethod
    def read(cls) -> _Reader:
        return _Reader(cls)

    @property
    def num_features(self) -> int:
        return len(self.getOrDefault(self.numericCols)) + sum(max(0, k - 1) for k in self.getOrDefault(self.levelCounts))

    def levels(self, spark: SparkSession) -> DataFrame:
        """``column``, ``level``, ``level_rank`` from 1 in code point order, and ``place`` in the feature vector, null for the first."""
        return spark.read.schema("column string, level string, level_rank int, place int").parquet(self.getOrDefault(self.levelsPath))

    def layout(self, spark: SparkSession) -> DataFrame:
        """Each feature's ``position`` in the vector, its name (``feature``), ``source_column`` and ``level`` (null for numbers)."""
        numbers = [(i, c, c, None) for i, c in enumerate(self.getOrDefault(self.numericCols))]
        named = F.concat("column", F.lit("_"), "level")
        indicators = self.levels(spark).filter("place IS NOT NULL").select("place", named, "column", "level")
        return spark.createDataFrame(numbers, "position int, feature string, source_column string, level string").union(indicators)

    def _numbers(self, df: DataFrame) -> list[Column]:
        """The numeric features without gaps."""
        types = {f.name: f.dataType for f in df.schema.fields}
        exprs = []
        for c, fill in zip(self.getOrDefault(self.numericCols), self.getOrDefault(self.numericFills)):
            x = F.col(c).cast("double")
            if isinstance(types.get(c), (FloatType, DoubleType)):
                x = F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(x)
            exprs.append(F.coalesce(x, F.lit(float(fill))))
        return exprs

    def _transform(self, df: DataFrame) -> DataFrame:
        output, numbers, levels = self.getOrDefault(self.outputCol), self._numbers(df), self.levels(df.sparkSession)
        kept = [F.col(f"`{c}`") for c in df.columns if c != output]
        texts = list(zip(*map(self.getOrDefault, (self.textCols, self.textFills, self.levelCounts))))
        short = [c for c, _, k in texts if 1 < k <= LITERAL_LEVELS]
        literal = {(r["column"], r["place"]): r["level"] for r in levels.filter(F.col("column").isin(short) & F.col("place").isNotNull()).collect()} if short else {}
        places, size = [], len(numbers)
        for i, (c, fill, k) in enumerate(texts):
            own, size, value = range(size, size + max(0, k - 1)), size + max(0, k - 1), F.coalesce(F.col(c).cast("string"), F.lit(fill))
            if c in short:
                # A column of its own, so that a row's text is looked up once and not for every place.
                df = df.withColumn(f"_place{i}", F.array_position(F.array(*[F.lit(literal[c, place]) for place in own]), value) + (own[0] - 1))
                places.append([(place, F.col(f"_place{i}") == place) for place in own])
            elif own:
                looked_up = levels.filter((F.col("column") == c) & F.col("place").isNotNull()).select(F.col("level").alias(f"_level{i}"), F.col("place").alias(f"_place{i}"))
                looked_up = F.broadcast(looked_up) if k <= BROADCAST_LEVELS else looked_up
                df = df.join(looked_up, value == F.col(f"_level{i}"), "left")
                places.append(F.col(f"_place{i}"))
        return df.select(*kept, _vector(numbers, places, size).alias(output))


def _vector(numbers: list[Column], places: list[Column | list[tuple[int, Column]]], size: int) -> Column:
    """A vector that starts with the numbers and has a one at the place of each text, unless that is null.

    A column of few levels comes as all of its places, each with the condition for it.  If all do, the vector is dense unless that takes
    more than twice the room, as a sparse one takes several times as long to build.
    """
    if 8 * size <= 2 * 12 * (len(numbers) + len(places)) and all(isinstance(p, list) for p in places):
        return array_to_vector(F.array(*numbers, *[F.when(met, 1.0).otherwise(0.0) for own in places for _, met in own]).cast("array<double>"))
    places = [F.coalesce(*[F.when(met, place) for place, met in own]) if isinstance(own, list) else own for own in places]
    found = F.filter(F.array(*places).cast("array<int>"), lambda place: place.isNotNull())
    vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        F.concat(F.array(*map(F.lit, range(len(numbers)))).cast("array<int>"), found).alias("indices"),
        F.concat(F.array(*numbers).cast("array<double>"), F.transform(found, lambda _: F.lit(1.0))).alias("values"),
    )
    # Spark has no function for sparse vectors, but reads them from JSON, in which doubles keep their exact value.
    return F.from_json(F.to_json(F.struct(vector.alias("v"))), StructType([StructField("v", VectorUDT())]))["v"]
