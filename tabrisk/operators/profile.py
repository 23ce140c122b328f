"""Profiling aggregates: counts, rates, missing shares, histograms and densities.

Each is one or two aggregation jobs whose partial aggregates combine map-side,
so a hot group costs no more than its share of the scan.  Only per-group
statistics (a handful of rows) ever reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tabrisk.operators.ordering import exact_quantiles
from tabrisk.functions.columns import is_missing

POPULATION = "population"


def label_rates(df: DataFrame, by: Sequence[str], label: str) -> DataFrame:
    """Rows, positives and positive share per group (null group values kept as a group)."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(label).cast("long")).alias("frauds"),
        F.avg(F.col(label).cast("double")).alias("fraud_rate"),
    )


def missing_fractions(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), chunk: int = 80
) -> DataFrame:
    """Long table (by..., column, null_fraction): share of null or NaN cells per column.

    One aggregation per ``chunk`` columns computes every column's share (a
    table of up to ``chunk`` candidate columns needs a single pass), then an
    explode turns each wide row (per group) into one row per column.
    """
    if len(columns) > chunk:
        parts = [missing_fractions(df, columns[i : i + chunk], by, chunk) for i in range(0, len(columns), chunk)]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    types = {f.name: f.dataType for f in df.schema.fields}
    # One-slot sums keep the aggregation inside code generation for up to
    # about 90 columns; the share is the missing count over the group's rows.
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.sum(is_missing(F.col(c), types[c]).cast("long")).alias(f"_m{i}") for i, c in enumerate(columns)
    ]
    wide = df.groupBy(*by).agg(*aggs)
    stacked = wide.select(
        *by,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), (F.col(f"_m{i}") / F.col("_rows")).alias("null_fraction"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("_c"),
    )
    return stacked.select(*by, "_c.column", "_c.null_fraction")


def with_populations(df: DataFrame, label: str) -> DataFrame:
    """Tag every row 'all' and, if its label is 1, also 'fraud' (fraud rows appear twice).

    Both populations are then summarised by one grouped pass instead of two scans.
    """
    tags = F.when(F.col(label) == 1, F.array(F.lit("all"), F.lit("fraud"))).otherwise(F.array(F.lit("all")))
    return df.withColumn(POPULATION, F.explode(tags))


def bin_edge(lo: float, hi: float, k: int, i):
    """Edge i of k equal-width bins on [lo, hi]: lo + i * (hi - lo) / k (``i`` may be a Column)."""
    if isinstance(i, int):
        return lo + i * (hi - lo) / k
    return F.lit(lo) + i.cast("double") * F.lit(hi - lo) / F.lit(float(k))


def bin_index(x, lo: float, hi: float, k: int):
    """Equal-width bin of ``x`` among k bins on [lo, hi]; half-open except the last.

    The quotient is corrected against the bin's own edges so that a value equal
    to an edge lands in the bin that starts there despite rounding.
    """
    raw = F.floor((x - F.lit(lo)) * F.lit(float(k)) / F.lit(hi - lo)).cast("long")
    raw = F.least(F.greatest(raw, F.lit(0)), F.lit(k - 1))
    fixed = (
        F.when(x < bin_edge(lo, hi, k, raw), raw - 1)
        .when((x >= bin_edge(lo, hi, k, raw + 1)) & (raw < F.lit(k - 1)), raw + 1)
        .otherwise(raw)
    )
    return F.least(F.greatest(fixed, F.lit(0)), F.lit(k - 1)).cast("int")


def histogram_bins(spark, specs: dict[str, tuple[float, float, int]]) -> DataFrame:
    """Every bin of every population: (population, bin, lower, upper), for zero-filling."""
    rows = []
    for pop, (lo, hi, k) in specs.items():
        for i in range(k):
            rows.append((pop, i, bin_edge(lo, hi, k, i), bin_edge(lo, hi, k, i + 1)))
    schema = StructType(
        [
            StructField(POPULATION, StringType(), False),
            StructField("bin", IntegerType(), False),
            StructField("lower", DoubleType(), False),
            StructField("upper", DoubleType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def equal_width_histogram(
    values: DataFrame, value: str, specs: dict[str, tuple[float, float, int]]
) -> DataFrame:
    """Counts per (population, bin), empty bins included.

    ``specs`` maps each population to (lo, hi, k).  The bin table has at most
    sum(k) rows, bounded by the callers' bin limits, so it is broadcast.
    """
    spark = values.sparkSession
    bin_expr = None
    for pop, (lo, hi, k) in specs.items():
        b = bin_index(F.col(value), lo, hi, k)
        cond = F.col(POPULATION) == F.lit(pop)
        bin_expr = F.when(cond, b) if bin_expr is None else bin_expr.when(cond, b)
    counts = (
        values.filter(F.col(POPULATION).isin(list(specs)))
        .withColumn("bin", bin_expr)
        .groupBy(POPULATION, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bins = histogram_bins(spark, specs)
    return (
        bins.join(F.broadcast(counts), [POPULATION, "bin"], "left")
        .select(POPULATION, "bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    )


def widened_range(lo: float, hi: float) -> tuple[float, float]:
    """A degenerate range [v, v] becomes [v - 0.5, v + 0.5]."""
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def freedman_diaconis_bins(n: int, lo: float, hi: float, q1: float, q3: float, max_bins: int = 50) -> int:
    """Bin count by the Freedman-Diaconis rule, capped at ``max_bins``.

    h = 2 IQR n^(-1/3); k = ceil((max - min) / h), or floor(sqrt n) when h = 0;
    at least one bin.
    """
    h = 2.0 * (q3 - q1) * n ** (-1.0 / 3.0)
    if h > 0:
        k = math.ceil((hi - lo) / h)
    else:
        k = math.floor(math.sqrt(n))
    return max(1, min(max_bins, k))


def density_histogram(values: DataFrame, value: str, exact: bool = True, max_bins: int = 50) -> DataFrame:
    """Density histogram per population with a Freedman-Diaconis bin count.

    ``values`` holds (population, value).  Quartiles are exact percentiles with
    linear interpolation, or ``percentile_approx`` when ``exact`` is false (for
    inputs where sorting the distinct values takes too long).  density = count /
    (population n * bin width).
    """
    x = F.col(value)
    quarters = [0.25, 0.75]
    approximate = [] if exact else [F.percentile_approx(x, quarters, 10000).cast("array<double>").alias("q")]
    stats = (
        values.groupBy(POPULATION)
        .agg(F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi"), *approximate)
        .collect()
    )
    quartiles = exact_quantiles(values, POPULATION, value, quarters) if exact else {r[POPULATION]: r["q"] for r in stats}
    specs, sizes = {}, {}
    for r in stats:
        if not r["n"]:
            continue
        lo, hi = widened_range(r["lo"], r["hi"])
        k = freedman_diaconis_bins(r["n"], r["lo"], r["hi"], *quartiles[r[POPULATION]], max_bins)
        specs[r[POPULATION]] = (lo, hi, k)
        sizes[r[POPULATION]] = r["n"]
    if not specs:
        return histogram_bins(values.sparkSession, {}).withColumn("n", F.lit(0).cast("long")).withColumn(
            "density", F.lit(0.0)
        )
    hist = equal_width_histogram(values, value, specs)
    size_expr = None
    for pop, n in sizes.items():
        cond = F.col(POPULATION) == F.lit(pop)
        size_expr = F.when(cond, F.lit(n)) if size_expr is None else size_expr.when(cond, F.lit(n))
    return hist.withColumn(
        "density", F.col("n").cast("double") / (size_expr.cast("double") * (F.col("upper") - F.col("lower")))
    )


def gaussian_kde(values: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per population on an evenly spaced grid.

    Bandwidth b = sample sd * n^(-1/5) (Scott's rule); the grid runs from
    min - 3b to max + 3b.  Values are first grouped by exact value, so the work
    is (distinct values) x (grid points), and the kernel sums combine
    map-side per grid point.  Populations with fewer than two values or b = 0
    have no rows.
    """
    x = F.col(value)
    stats = (
        values.groupBy(POPULATION)
        .agg(F.count(x).alias("n"), F.stddev_samp(x).alias("sd"), F.min(x).alias("lo"), F.max(x).alias("hi"))
        .collect()
    )
    specs = {}
    for r in stats:
        if r["n"] is None or r["n"] < 2 or not r["sd"]:
            continue
        b = r["sd"] * r["n"] ** (-0.2)
        if b <= 0:
            continue
        start, stop = r["lo"] - 3 * b, r["hi"] + 3 * b
        specs[r[POPULATION]] = (r["n"], b, start, (stop - start) / (points - 1))
    schema = "population string, point int, x double, density double"
    if not specs:
        return values.sparkSession.createDataFrame([], schema)

    def pick(i: int):
        e = None
        for pop, spec in specs.items():
            cond = F.col(POPULATION) == F.lit(pop)
            e = F.when(cond, F.lit(spec[i])) if e is None else e.when(cond, F.lit(spec[i]))
        return e

    distinct = (
        values.filter(F.col(POPULATION).isin(list(specs)) & x.isNotNull())
        .groupBy(POPULATION, x.alias("v"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    n, b, start, step = pick(0), pick(1), pick(2), pick(3)
    grid = distinct.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    gx = start + F.col("point").cast("double") * step
    kernel = F.exp(-F.pow((gx - F.col("v")) / b, 2) / 2) / (b * F.lit(math.sqrt(2 * math.pi)))
    summed = grid.groupBy(POPULATION, "point").agg(F.sum(F.col("w") * kernel).alias("_s"))
    return summed.select(
        POPULATION,
        F.col("point").cast("int").alias("point"),
        (start + F.col("point").cast("double") * step).alias("x"),
        (F.col("_s") / n.cast("double")).alias("density"),
    )
