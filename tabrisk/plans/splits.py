"""Time order of the labelled rows, the chronological split and stratified folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.operators.ordering import chronological_split as split_rows
from tabrisk.operators.ordering import stratified_folds as fold_rows
from tabrisk.operators.ordering import split_cut, time_order as order_rows
from tabrisk.plans.common import joined_train, tables
from tabrisk.sources.tables import KEY, LABEL, TIME

ORDERED_CTE = """ordered AS (
  SELECT t.TransactionID, t.TransactionDT, t.isFraud,
         row_number() OVER (ORDER BY t.TransactionDT, t.TransactionID) AS position, count(*) OVER () AS total
  FROM train_transaction t LEFT JOIN train_identity i ON t.TransactionID = i.TransactionID
)"""


def _ordered(spark: SparkSession, folder: str) -> DataFrame:
    j = joined_train(tables(spark, folder), [KEY, LABEL, TIME]).select(KEY, TIME, LABEL)
    return order_rows(j)


def time_order(spark: SparkSession, folder: str) -> DataFrame:
    """Joined labelled rows with their 1-based position by (time, key)."""
    return _ordered(spark, folder).select(KEY, TIME, LABEL, "position")


TIME_ORDER_SQL = f"WITH {ORDERED_CTE} SELECT TransactionID, TransactionDT, isFraud, CAST(position AS BIGINT) AS position FROM ordered"


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest floor(0.8 n) joined labelled rows are 'train', the rest 'validation'."""
    ordered = _ordered(spark, folder)
    n = ordered.count()
    return split_rows(ordered, n).select(KEY, TIME, LABEL, "position", "split")


CHRONOLOGICAL_SPLIT_SQL = f"""WITH {ORDERED_CTE}
SELECT TransactionID, TransactionDT, isFraud, CAST(position AS BIGINT) AS position,
       CASE WHEN position <= floor(0.8 * total) THEN 'train' ELSE 'validation' END AS split
FROM ordered"""


def stratified_folds(spark: SparkSession, folder: str, ks=(3, 5)) -> DataFrame:
    """Unshuffled stratified fold of every 'train' row, for each k in ``ks``."""
    ordered = _ordered(spark, folder)
    n = ordered.count()
    train = ordered.filter(F.col("position") <= F.lit(split_cut(n)))
    parts = [
        fold_rows(train, k).select(F.lit(k).cast("int").alias("k"), "position", KEY, LABEL, "fold") for k in ks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _folds_sql(k: int) -> str:
    return f"""SELECT {k} AS k, x.position, x.TransactionID, x.isFraud, e.i AS fold
FROM (SELECT tr.*, row_number() OVER (PARTITION BY isFraud ORDER BY position) AS r FROM tr) x
JOIN (SELECT isFraud, i, sum(size) OVER (PARTITION BY isFraud ORDER BY i) - size AS lo,
             sum(size) OVER (PARTITION BY isFraud ORDER BY i) AS hi
      FROM (SELECT c.isFraud, f.i, c.m // {k} + CASE WHEN (((f.i - c.earlier) % {k}) + {k}) % {k} < c.m % {k} THEN 1 ELSE 0 END AS size
            FROM classes c, range({k}) f(i))) e
  ON x.isFraud = e.isFraud AND x.r > e.lo AND x.r <= e.hi"""


STRATIFIED_FOLDS_SQL = f"""WITH {ORDERED_CTE},
tr AS (SELECT * FROM ordered WHERE position <= floor(0.8 * total)),
cls AS (SELECT isFraud, min(position) AS first, count(*) AS m FROM tr GROUP BY isFraud),
classes AS (SELECT isFraud, m, coalesce(sum(m) OVER (ORDER BY first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
            FROM cls),
f AS ({_folds_sql(3)}
UNION ALL
{_folds_sql(5)})
SELECT CAST(k AS INTEGER) AS k, CAST(position AS BIGINT) AS position, TransactionID, isFraud, CAST(fold AS INTEGER) AS fold FROM f"""
