"""Delivery-quality queries: quarantine with reasons, and the deduplicated labelled table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabrisk.operators import quality
from tabrisk.plans.common import tables
from tabrisk.session import output_path


def validate_transactions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine rows of both transaction tables that break a rule, one row per broken rule.

    Also written: the clean rows of each table (one copy per key, all rules
    met) and the quarantine table itself.
    """
    out = out or output_path(spark, "validate_transactions", source=folder)
    t = tables(spark, folder)
    parts = []
    for name, df, labelled in (
        ("train_transaction", t.train_transaction, True),
        ("test_transaction", t.test_transaction, False),
    ):
        quality.clean_rows(df, labelled).write.mode("overwrite").parquet(f"{out}/clean/{name}")
        parts += [quality.rule_violations(df, name, labelled), quality.repeat_rows(df, name)]
    quarantine = parts[0]
    for p in parts[1:]:
        quarantine = quarantine.unionByName(p)
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


VALIDATE_TRANSACTIONS_SQL = """WITH r AS (
  SELECT 'train_transaction' AS "table", TransactionID, isFraud, TransactionAmt, TransactionDT, true AS labelled FROM train_transaction
  UNION ALL
  SELECT 'test_transaction', TransactionID, NULL, TransactionAmt, TransactionDT, false FROM test_transaction
)
SELECT "table", TransactionID, 'null_id' AS reason FROM r WHERE TransactionID IS NULL
UNION ALL SELECT "table", TransactionID, 'bad_label' FROM r WHERE labelled AND (isFraud IS NULL OR isFraud NOT IN (0, 1))
UNION ALL SELECT "table", TransactionID, 'bad_amount' FROM r
  WHERE TransactionAmt IS NULL OR isnan(TransactionAmt) OR TransactionAmt < 0
UNION ALL SELECT "table", TransactionID, 'bad_time' FROM r WHERE TransactionDT IS NULL
UNION ALL SELECT "table", TransactionID, 'repeat' FROM (
  SELECT "table", TransactionID, row_number() OVER (PARTITION BY "table", TransactionID) AS k
  FROM r WHERE TransactionID IS NOT NULL) WHERE k > 1"""


def dedupe_transactions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per distinct TransactionID of the labelled table, columns unchanged; written as a table."""
    out = out or output_path(spark, "dedupe_transactions", source=folder)
    quality.dedupe(tables(spark, folder).train_transaction).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


DEDUPE_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM train_transaction"
