"""Queries whose result has no exact SQL form, checked against brute force on the small tables."""

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabrisk.plans import evaluation, exploration, preparation, report


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pandas()


def _joined_train(folder):
    tx = _table(folder, "train_transaction")
    ident = _table(folder, "train_identity")
    return tx.merge(ident, on="TransactionID", how="left")


def test_approx_quantiles_are_within_their_rank_bound(spark, small_folder):
    tx = _table(small_folder, "train_transaction")
    got = exploration.approx_amount_quantiles(spark, small_folder).collect()
    assert len(got) == 10
    for r in got:
        vals = tx["TransactionAmt"] if r["population"] == "all" else tx.loc[tx["isFraud"] == 1, "TransactionAmt"]
        vals = vals.dropna().to_numpy()
        assert r["n"] == len(vals)
        below = np.mean(vals < r["value"])
        at_or_below = np.mean(vals <= r["value"])
        assert below <= r["q"] + 0.01 and at_or_below >= r["q"] - 0.01


def test_approx_distinct_cards_within_five_percent(spark, medium_folder):
    both = np.concatenate([_table(medium_folder, t)[["ProductCD", "card1"]].to_numpy()
                           for t in ("train_transaction", "test_transaction")])
    exact = {}
    rows = {}
    for p, c in both:
        exact.setdefault(p, set()).add(c)
        rows[p] = rows.get(p, 0) + 1
    for r in exploration.approx_distinct_cards(spark, medium_folder).collect():
        assert r["n"] == rows[r["ProductCD"]]
        assert abs(r["cards"] - len(exact[r["ProductCD"]])) <= 0.05 * len(exact[r["ProductCD"]])


def test_binned_auc_of_the_stand_in_score(spark, medium_folder):
    exact = evaluation.roc_auc(spark, medium_folder).first()
    approx = evaluation.approx_roc_auc(spark, medium_folder).first()
    assert abs(approx["auc"] - exact["auc"]) <= 0.005
    assert (approx["positives"], approx["negatives"]) == (exact["positives"], exact["negatives"])


@pytest.mark.parametrize("query", [exploration.log_amount_density, exploration.approx_log_amount_density])
def test_density_histograms_integrate_to_one(spark, small_folder, query):
    j = _joined_train(small_folder)
    logs = np.log(j.loc[j["TransactionAmt"] > 0, "TransactionAmt"])
    fraud_logs = np.log(j.loc[(j["TransactionAmt"] > 0) & (j["isFraud"] == 1), "TransactionAmt"])
    rows = query(spark, small_folder).collect()
    for pop, values in (("all", logs), ("fraud", fraud_logs)):
        bins = sorted((r for r in rows if r["population"] == pop), key=lambda r: r["bin"])
        assert sum(r["n"] for r in bins) == len(values)
        assert sum(r["density"] * (r["upper"] - r["lower"]) for r in bins) == pytest.approx(1.0)
        assert bins[0]["lower"] == pytest.approx(values.min()) and bins[-1]["upper"] == pytest.approx(values.max())


def test_exact_density_histogram_matches_brute_force(spark, small_folder):
    j = _joined_train(small_folder)
    values = np.log(j.loc[j["TransactionAmt"] > 0, "TransactionAmt"]).to_numpy()
    q1, q3 = np.percentile(values, [25, 75])
    h = 2 * (q3 - q1) * len(values) ** (-1 / 3)
    k = max(1, min(50, math.ceil((values.max() - values.min()) / h)))
    counts, _ = np.histogram(values, bins=k, range=(values.min(), values.max()))
    rows = [r for r in exploration.log_amount_density(spark, small_folder).collect() if r["population"] == "all"]
    assert [r["n"] for r in sorted(rows, key=lambda r: r["bin"])] == counts.tolist()


def test_report_writes_every_section(spark, small_folder, scratch):
    index = report.fraud_eda_report(spark, small_folder, out=f"{scratch}/report").collect()
    assert [r["section"] for r in sorted(index, key=lambda r: r["section_order"])] == [n for n, _ in report.SECTIONS]
    for r in index:
        assert spark.read.parquet(r["path"]).count() == r["rows"] > 0


def test_prepared_rows_in_long_form(spark, small_folder, scratch):
    long = preparation.prepare_model_inputs(spark, small_folder, out=f"{scratch}/prepared")
    layout = preparation.feature_vector_layout(spark, small_folder).count()
    tx = _joined_train(small_folder)
    test = _table(small_folder, "test_transaction").merge(_table(small_folder, "test_identity"), on="TransactionID", how="left")
    per_split = {r["split"]: r["count"] for r in long.groupBy("split").count().collect()}
    n = len(tx)
    assert per_split["train"] == int(0.8 * n) * layout
    assert per_split["validation"] == (n - int(0.8 * n)) * layout
    assert per_split["test"] == len(test) * layout
    assert long.filter("value IS NULL").count() == 0
    assert long.filter("split = 'test' AND isFraud IS NOT NULL").count() == 0
