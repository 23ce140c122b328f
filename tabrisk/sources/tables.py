"""The four input tables of a fraud-scoring run.

A run reads a labelled period (``train_transaction``, ``train_identity``) and a
later, unlabelled period to score (``test_transaction``, ``test_identity``).
Every table is a lazy Parquet scan, so filters and column selections made by
later steps reach the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

KEY = "TransactionID"
LABEL = "isFraud"
TIME = "TransactionDT"
AMOUNT = "TransactionAmt"
PRODUCT = "ProductCD"
CARD = "card1"

TABLE_NAMES = ("train_transaction", "test_transaction", "train_identity", "test_identity")


@dataclass(frozen=True)
class FraudTables:
    train_transaction: DataFrame
    test_transaction: DataFrame
    train_identity: DataFrame
    test_identity: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def load_tables(spark: SparkSession, folder: str) -> FraudTables:
    """Lazy scans of the four tables stored as ``<name>.parquet`` in ``folder``."""
    return FraudTables(*(read_table(spark, folder, name) for name in TABLE_NAMES))
