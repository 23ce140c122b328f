"""Submission queries on the stand-in score: write, head, and merge a later batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabrisk.functions.columns import stand_in_score
from tabrisk.plans.common import tables
from tabrisk.session import output_path
from tabrisk.sources import sinks
from tabrisk.sources.tables import AMOUNT, KEY, LABEL, PRODUCT

TEST_SCORE_SQL = "least(floor(TransactionAmt) + CASE WHEN ProductCD = 'K' THEN 40 ELSE 0 END, 240) / 240.0"


def stand_in_submission(spark: SparkSession, folder: str) -> DataFrame:
    test = tables(spark, folder).test_transaction
    return sinks.submission(test.select(KEY, stand_in_score(AMOUNT, PRODUCT).alias("score")))


def write_submission(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the stand-in submission as a headed CSV folder and return what was written."""
    path = out or output_path(spark, "submission")
    sinks.write_submission(stand_in_submission(spark, folder), path)
    return sinks.read_submission(spark, path)


WRITE_SUBMISSION_SQL = f"SELECT DISTINCT TransactionID, {TEST_SCORE_SQL} AS isFraud FROM test_transaction"


def submission_head(spark: SparkSession, folder: str, rows: int = 5) -> DataFrame:
    """The first ``rows`` submission rows by TransactionID, numbered from 1."""
    head = stand_in_submission(spark, folder).orderBy(KEY).limit(rows).collect()
    return spark.createDataFrame(
        [(i + 1, r[KEY], r[LABEL]) for i, r in enumerate(head)], "position int, TransactionID bigint, isFraud double"
    )


SUBMISSION_HEAD_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY TransactionID) AS INTEGER) AS position, TransactionID, isFraud
FROM (SELECT DISTINCT TransactionID, {TEST_SCORE_SQL} AS isFraud FROM test_transaction)
ORDER BY TransactionID LIMIT 5"""
