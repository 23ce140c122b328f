"""Joining transactions to identity records, and stacking the two periods.

Both steps keep every row: a transaction with k identity records gives k rows
(one with null identity columns when k = 0), and the periods are stacked with
UNION ALL semantics.  Nothing is broadcast by force: the identity table grows
with the transactions, so the planner and adaptive execution choose the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabrisk.functions.columns import is_numeric_type
from tabrisk.sources.tables import KEY

PERIOD_FLAG = "is_train"
#: Most keys that are broadcast.
BROADCAST_KEYS = 1_000_000


def left_join_identity(
    transactions: DataFrame,
    identity: DataFrame,
    key: str = KEY,
    transaction_columns: Sequence[str] | None = None,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left outer equi-join of transactions to identity records on ``key``.

    ``transaction_columns`` limits the transaction side (the key is always
    kept first).  Columns present on both sides, other than the key, are
    renamed with ``suffixes``.  Rows whose key is null match nothing.
    """
    if transaction_columns is not None:
        cols = [key] + [c for c in transaction_columns if c != key]
        transactions = transactions.select(*cols)
    left, right = _named_apart(transactions, identity, key, suffixes)
    return left.join(right, on=key, how="left")


def joined_sides(transactions: DataFrame, identity: DataFrame, key: str = KEY, suffixes: tuple[str, str] = ("_x", "_y")) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`left_join_identity` twice: with the transactions' columns, and with the key and identity columns.

    Enough for statistics of single columns, and far cheaper: the wide transaction rows stay where they are, unless
    very many keys have several identity records.
    """
    left, right = _named_apart(transactions, identity, key, suffixes)
    several = right.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    several = several.select(key, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_n")).drop("_n")
    several = F.broadcast(several) if several.count() <= BROADCAST_KEYS else several
    return left.join(several, on=key, how="left"), left.select(key).join(right, on=key, how="left")


def _named_apart(transactions: DataFrame, identity: DataFrame, key: str, suffixes: tuple[str, str]) -> tuple[DataFrame, DataFrame]:
    clash = (set(transactions.columns) & set(identity.columns)) - {key}
    left = transactions.select(
        *[F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in transactions.columns]
    )
    right = identity.select(
        *[F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in identity.columns]
    )
    return left, right


def stack_train_test(train: DataFrame, test: DataFrame, flag: str = PERIOD_FLAG) -> DataFrame:
    """UNION ALL by column name, marking train rows with ``flag`` = true.

    A column missing in one period is null there.  A column that is numeric in
    one period and text in the other is cast to string on both sides, since the
    stacked column must have one type.
    """
    test_types = {f.name: f.dataType for f in test.schema.fields}
    train_types = {f.name: f.dataType for f in train.schema.fields}
    mixed = {
        name
        for name, t in train_types.items()
        if name in test_types
        and t != test_types[name]
        and (is_numeric_type(t) != is_numeric_type(test_types[name]) or isinstance(t, StringType))
    }

    def cast_mixed(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c).cast("string").alias(c) if c in mixed else F.col(c) for c in df.columns])

    return (
        cast_mixed(train)
        .withColumn(flag, F.lit(True))
        .unionByName(cast_mixed(test).withColumn(flag, F.lit(False)), allowMissingColumns=True)
    )


def unstack_train_test(stacked: DataFrame, flag: str = PERIOD_FLAG) -> tuple[DataFrame, DataFrame]:
    """The train rows and the test rows of a stacked frame, in that order."""
    return stacked.filter(F.col(flag)), stacked.filter(~F.col(flag))
