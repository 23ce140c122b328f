"""The shared model-input preparation and the queries that expose its fitted state.

:func:`prepare` is the whole preparation: join each period to its identity
records, stack the periods, fit :class:`FeaturePreparer` on the stacked rows
(train and test together, as the analysis this reproduces did; pass
``fit_on='train'`` to learn from labelled rows only), encode every row as a
feature vector, number the labelled rows in time order and split them 80/20
into 'train' and 'validation'; unlabelled rows are 'test'.  The result is
written as a Parquet table partitioned by split, so later steps read only
the split they need, and the fitted preparation is saved beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.operators.joins import PERIOD_FLAG
from tabrisk.operators.ordering import chronological_split, positioned_with_count
from tabrisk.operators.prepare import (
    BROADCAST_LEVELS,
    FeaturePreparer,
    FeaturePreparerModel,
    column_means,
    missing_shares,
    null_counts,
    own_columns,
)
from tabrisk.plans.common import candidate_columns, stacked, stacked_sides, tables
from tabrisk.plans.inputs import CANDIDATES, STACKED_CTE, TEXT_COLUMNS, _missing_sql
from tabrisk.session import output_path, scratch_path
from tabrisk.sources.tables import KEY, LABEL, TIME, FraudTables

PREPARED_COLUMNS = (KEY, "split", LABEL, TIME, "position", "features")


@dataclass
class Prepared:
    """A prepared table on storage and the preparation that produced it."""

    path: str
    model: FeaturePreparerModel
    labelled_rows: int

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def split(self, spark: SparkSession, name: str) -> DataFrame:
        """Rows of one split; the filter prunes the other partitions at the scan."""
        return self.table(spark).filter(F.col("split") == F.lit(name))

    @property
    def num_features(self) -> int:
        return self.model.num_features


def fit_preparation(t: FraudTables | DataFrame, fit_on: str = "all") -> FeaturePreparerModel:
    """Fit the preparation on the stacked rows ('all') or on the labelled rows only ('train').

    Given the tables, the transactions' columns and those of their identity records are read apart, since
    no statistic needs both.
    """
    return _fit_parts([t] if isinstance(t, DataFrame) else stacked_sides(t), fit_on)


def _fit_parts(parts: list[DataFrame], fit_on: str = "all") -> FeaturePreparerModel:
    columns = list(dict.fromkeys(c for part in parts for c in candidate_columns(part)))
    return FeaturePreparer(inputCols=columns).fit_parts(parts if fit_on == "all" else [part.filter(F.col(PERIOD_FLAG)) for part in parts])


def prepare(
    spark: SparkSession,
    t: FraudTables,
    out: str | None = None,
    fit_on: str = "all",
    train_share: float = 0.8,
) -> Prepared:
    """Run the whole preparation and write the prepared table (see the module docstring)."""
    out = out or scratch_path(spark, "prepared")
    sides = stacked_sides(t)
    model = _fit_parts(sides, fit_on)
    # Sparse columns are known by now and stay behind.  If no identity column is left, the transactions need not meet their records.
    kept = model.getOrDefault(model.keptCols)
    rows = (sides[0] if set(kept) <= set(sides[0].columns) else stacked(t)).select(*dict.fromkeys([KEY, LABEL, TIME, PERIOD_FLAG, *kept]))
    # Only labelled rows have an order, so the others aren't moved.
    labelled, n = positioned_with_count(rows.filter(F.col(PERIOD_FLAG)), [TIME, KEY])
    labelled = chronological_split(labelled, n, train_share)
    unlabelled = rows.filter(~F.col(PERIOD_FLAG)).withColumns({"position": F.lit(None).cast("long"), "split": F.lit("test")})
    rows = model.transform(labelled.unionByName(unlabelled)).select(*PREPARED_COLUMNS)
    rows.write.mode("overwrite").partitionBy("split").parquet(out + "/rows")
    model.write().overwrite().save(out + "/preparation")
    return Prepared(out + "/rows", model, n)


# ---------------------------------------------------------------- queries

def drop_sparse_columns(spark: SparkSession, folder: str, limit: float = 0.25) -> DataFrame:
    """Missing share of every candidate column and whether it survives (share <= 0.25)."""
    shares = {}
    for part in stacked_sides(tables(spark, folder)):
        shares |= missing_shares(part, candidate_columns(part))  # one pass while under the code-generation width
    return spark.createDataFrame(
        [(c, v, v <= limit) for c, v in shares.items()], "column string, null_fraction double, kept boolean"
    )


DROP_SPARSE_COLUMNS_SQL = f"WITH {STACKED_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", avg({_missing_sql(c)}) AS null_fraction, avg({_missing_sql(c)}) <= 0.25 AS kept "
    f"FROM stacked"
    for c in CANDIDATES
)


def impute_mean_values(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fill value and filled-cell count of every kept numeric column."""
    parts = stacked_sides(tables(spark, folder))
    model = _fit_parts(parts)
    rows = [(c, m, k) for part in parts for c, (m, k) in column_means(part, own_columns(part, model.getOrDefault(model.numericCols))).items()]
    return spark.createDataFrame(rows, "column string, fill_value double, n_filled bigint")


IMPUTE_MEAN_VALUES_SQL = f"WITH {STACKED_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", avg(CASE WHEN NOT isnan(\"{c}\") THEN CAST(\"{c}\" AS DOUBLE) END) AS fill_value, "
    f"CAST(sum({_missing_sql(c)}) AS BIGINT) AS n_filled FROM stacked HAVING avg({_missing_sql(c)}) <= 0.25"
    for c in CANDIDATES
    if c not in TEXT_COLUMNS
)


def impute_mode_values(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent value (ties: smallest) and null count of every kept text column."""
    parts = stacked_sides(tables(spark, folder))
    model = _fit_parts(parts)
    cols = model.getOrDefault(model.textCols)
    nulls = {c: n for part in parts for c, n in null_counts(part, own_columns(part, cols)).items()}
    rows = [(c, fill, nulls[c]) for c, fill in zip(cols, model.getOrDefault(model.textFills))]
    return spark.createDataFrame(rows, "column string, fill_value string, n_filled bigint")


IMPUTE_MODE_VALUES_SQL = f"WITH {STACKED_CTE}\n" + "\nUNION ALL\n".join(
    f"(SELECT '{c}' AS \"column\", "
    f"(SELECT \"{c}\" FROM stacked WHERE \"{c}\" IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS fill_value, "
    f"CAST(count(*) - count(\"{c}\") AS BIGINT) AS n_filled FROM stacked HAVING avg({_missing_sql(c)}) <= 0.25)"
    for c in CANDIDATES
    if c in TEXT_COLUMNS
)


def one_hot_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Every level of every kept text column, its code-point rank and its indicator name."""
    levels = fit_preparation(tables(spark, folder)).levels(spark)
    named = F.when(F.col("level_rank") > 1, F.concat("column", F.lit("_"), "level"))
    return levels.select("column", "level", "level_rank", named.alias("indicator"))


ONE_HOT_LEVELS_SQL = f"WITH {STACKED_CTE},\nkept AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\" FROM stacked HAVING avg({_missing_sql(c)}) <= 0.25" for c in CANDIDATES if c in TEXT_COLUMNS
) + "\n),\nlv AS (\n" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS \"column\", \"{c}\" AS level FROM stacked WHERE \"{c}\" IS NOT NULL"
    for c in CANDIDATES
    if c in TEXT_COLUMNS
) + """
)
SELECT lv."column", lv.level, CAST(row_number() OVER (PARTITION BY lv."column" ORDER BY lv.level) AS INTEGER) AS level_rank,
       CASE WHEN row_number() OVER (PARTITION BY lv."column" ORDER BY lv.level) = 1 THEN NULL
            ELSE lv."column" || '_' || lv.level END AS indicator
FROM lv JOIN kept ON lv."column" = kept."column\""""


def feature_vector_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, source column and level of every model input feature."""
    return fit_preparation(tables(spark, folder)).layout(spark)


def prepare_model_inputs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The prepared rows in long form: one row per joined row and feature.

    The stored table keeps one vector per row; the long form is derived by
    ``posexplode`` and a join with the feature names (one row per feature).
    """
    prepared = prepare(spark, tables(spark, folder), out or output_path(spark, "prepared_model_inputs", source=folder))
    names = prepared.model.layout(spark).select(F.col("position").alias("pos"), "feature")
    long = prepared.table(spark).select(
        KEY, "split", LABEL, F.posexplode(vector_to_array("features")).alias("pos", "value")
    )
    names = F.broadcast(names) if prepared.num_features <= BROADCAST_LEVELS else names
    return long.join(names, "pos").select(KEY, "split", LABEL, "feature", "value")


_COLS_CTE = "cols AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS col, {i} AS ord, '{'text' if c in TEXT_COLUMNS else 'numeric'}' AS kind, "
    f"avg({_missing_sql(c)}) AS share FROM stacked"
    for i, c in enumerate(CANDIDATES)
) + "\n)"
_LEVELS_CTE = "lv AS (\n" + "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS col, \"{c}\" AS level FROM stacked WHERE \"{c}\" IS NOT NULL"
    for c in CANDIDATES
    if c in TEXT_COLUMNS
) + "\n)"
FEATURE_VECTOR_LAYOUT_SQL = f"""WITH {STACKED_CTE},
{_COLS_CTE},
{_LEVELS_CTE},
ind AS (SELECT lv.col, cols.ord, lv.level, row_number() OVER (PARTITION BY lv.col ORDER BY lv.level) AS r
        FROM lv JOIN cols ON lv.col = cols.col WHERE cols.share <= 0.25 AND cols.kind = 'text'),
feat AS (SELECT 0 AS grp, ord, 0 AS r, col AS feature, col AS source_column, CAST(NULL AS VARCHAR) AS level
         FROM cols WHERE kind = 'numeric' AND share <= 0.25
         UNION ALL
         SELECT 1, ord, r, col || '_' || level, col, level FROM ind WHERE r > 1)
SELECT CAST(row_number() OVER (ORDER BY grp, ord, r) - 1 AS INTEGER) AS position, feature, source_column, level
FROM feat"""
