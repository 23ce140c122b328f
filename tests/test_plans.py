"""Plan shape: built-in expressions only, filters and column pruning reach the scan."""

import re

import pytest

from tabrisk.plans import evaluation, exploration, inputs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [exploration.fraud_rate_by_hour, exploration.log_amount_range, exploration.card_activity_summary,
     inputs.null_fraction, evaluation.log_loss, exploration.fraud_rows],
)
def test_no_python_in_the_plan(spark, small_folder, query):
    plan = _plan(query(spark, small_folder))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_fraud_filter_and_columns_reach_the_scan(spark, small_folder):
    df = exploration.fraud_rows(spark, small_folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(isFraud), EqualTo(isFraud,1)" in plan
    tx_scan = [line for line in plan.splitlines() if "train_transaction.parquet" in line][0]
    assert "V12" not in tx_scan and "card4" not in tx_scan


def test_hourly_rate_reads_three_columns(spark, small_folder):
    plan = _plan(exploration.fraud_rate_by_hour(spark, small_folder))
    tx_scan = [line for line in plan.splitlines() if "train_transaction.parquet" in line][0]
    assert "ReadSchema: struct<TransactionID:bigint,isFraud:int,TransactionDT:bigint>" in tx_scan


@pytest.mark.parametrize("query_name", ["card_velocity", "time_order", "roc_curve", "stratified_folds"])
def test_no_single_partition_window(spark, small_folder, query_name):
    from tabrisk.plans import evaluation as ev, features, splits

    query = {"card_velocity": features.card_velocity, "time_order": splits.time_order,
             "roc_curve": ev.roc_curve, "stratified_folds": splits.stratified_folds}[query_name]
    df = query(spark, small_folder)
    df.collect()
    plan = _plan(df)
    assert "SinglePartition" not in plan


def test_rolling_totals_split_a_card_by_time(spark, small_folder):
    """Windows run inside ranges of (card, time), never over all rows of a card."""
    from tabrisk.operators.ordering import _BUCKET
    from tabrisk.plans import features

    plan = _plan(features.card_velocity(spark, small_folder))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all(re.search(rf"\], \[{_BUCKET}#\d+L?\], \[_key#\d+L? ASC NULLS FIRST, _time#\d+L? ASC", line) for line in windows)
