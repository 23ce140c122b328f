"""Shared building blocks of the named queries: the joined and stacked inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabrisk.operators.joins import joined_sides, left_join_identity, stack_train_test
from tabrisk.sources.tables import AMOUNT, CARD, KEY, LABEL, PRODUCT, TIME, FraudTables, load_tables

#: Transaction columns carried into the joined views that list identity attributes.
JOIN_VIEW_COLUMNS = (KEY, LABEL, TIME, AMOUNT, PRODUCT, CARD)


def tables(spark: SparkSession, folder: str) -> FraudTables:
    return load_tables(spark, folder)


def joined_train(t: FraudTables, columns=None) -> DataFrame:
    """Labelled transactions left-joined to their identity records."""
    return left_join_identity(t.train_transaction, t.train_identity, transaction_columns=columns)


def joined_test(t: FraudTables, columns=None) -> DataFrame:
    """Unlabelled transactions left-joined to their identity records."""
    if columns is not None:
        columns = [c for c in columns if c in t.test_transaction.columns]
    return left_join_identity(t.test_transaction, t.test_identity, transaction_columns=columns)


def stacked(t: FraudTables, columns=None) -> DataFrame:
    """Joined train and test rows stacked by name, with an ``is_train`` flag."""
    return stack_train_test(joined_train(t, columns), joined_test(t, columns))


def stacked_sides(t: FraudTables) -> list[DataFrame]:
    """All rows of :func:`stacked` twice, with the transactions' columns and with the identity columns, for statistics of single columns."""
    train = joined_sides(t.train_transaction, t.train_identity)
    test = joined_sides(t.test_transaction, t.test_identity)
    return [stack_train_test(*periods) for periods in zip(train, test)]


def candidate_columns(df: DataFrame, exclude=(KEY, LABEL, "is_train")) -> list[str]:
    """Feature candidates: every column except the key, the label and the period flag."""
    return [c for c in df.columns if c not in exclude]
