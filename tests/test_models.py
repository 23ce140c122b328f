"""Model queries: probabilities in range, one score per key, learnable signal, resumable search."""

import pytest
from pyspark.sql import functions as F
from tabrisk.plans import modeling


def test_grids_enumerate_every_combination(spark, small_folder):
    forest = modeling.forest_search_grid(spark, small_folder).orderBy("grid_index").collect()
    boosted = modeling.boosted_search_grid(spark, small_folder).orderBy("grid_index").collect()
    assert len(forest) == 2112 and len(boosted) == 480
    first, last = forest[0], forest[-1]
    assert (first["bootstrap"], first["criterion"], first["max_depth"], first["n_estimators"]) == (True, "entropy", 1, 10) or (
        first["bootstrap"], first["criterion"]) == (True, "gini")
    assert [r["n_estimators"] for r in forest[:11]] == [10, 19, 28, 37, 46, 55, 64, 73, 82, 91, 100]
    assert last["bootstrap"] is False and last["n_estimators"] == 100
    f = first["num_features"]
    assert all(r["features_per_split"] == (max(1, f.bit_length() - 1) if r["max_features"] == "log2" else max(1, int(f ** 0.5)))
               for r in forest)
    assert [r["min_child_weight"] for r in boosted[:4]] == [1, 3, 5, 7]
    assert boosted[0]["features_per_tree"] == max(1, int(0.3 * f))


def test_forest_scores_validation_rows(spark, small_folder):
    scored = modeling.random_forest_model(spark, small_folder)
    rows = scored.collect()
    assert rows and all(r["score"] is not None and 0.0 <= r["score"] <= 1.0 for r in rows)
    again = modeling.random_forest_model(spark, small_folder).collect()
    assert sorted((r["TransactionID"], r["score"]) for r in rows) == sorted((r["TransactionID"], r["score"]) for r in again)


def test_predict_proba_scores_every_joined_test_row(spark, small_folder):
    from tabrisk.plans.common import joined_test, tables

    scored = modeling.predict_proba(spark, small_folder)
    assert scored.count() == joined_test(tables(spark, small_folder)).count()
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0


@pytest.mark.parametrize("model", ["forest", "boosted"])
def test_search_keeps_finished_fits(spark, small_folder, scratch, monkeypatch, model):
    p = modeling.prepared_inputs(spark, small_folder)
    store = f"{scratch}/scores"
    drawn, scores = modeling.random_search(spark, p, model, store, n_iter=2, k=3)
    assert len(scores) == 6 and len(set(drawn)) == 2
    assert all(0.0 <= a <= 1.0 for a in scores.values())
    _, more = modeling.random_search(spark, p, model, store, n_iter=3, k=3)
    assert len(more) == 9 and scores.items() <= more.items()
    monkeypatch.setattr(modeling, "held_out_hits", lambda *_: pytest.fail("refitted a finished fit"))
    assert modeling.random_search(spark, p, model, store, n_iter=2, k=3) == (drawn, scores)


def test_boosted_trees_score_every_validation_row(spark, small_folder):
    p = modeling.prepared_inputs(spark, small_folder)
    expected = p.split(spark, "validation").count()
    rows = modeling.boosted_trees_model(spark, small_folder).collect()
    assert len(rows) == expected
    assert all(r["score"] is not None and 0.0 <= r["score"] <= 1.0 for r in rows)


def test_search_job_refits_the_best_and_writes_its_reports(spark, small_folder, scratch):
    out = f"{scratch}/forest_job"
    sub = modeling.random_forest_job(spark, small_folder, out=out, n_iter=2)
    ids = spark.read.parquet(f"{small_folder}/test_transaction.parquet").select("TransactionID").distinct().count()
    assert sub.count() == ids == sub.select("TransactionID").distinct().count()
    assert sub.filter((F.col("isFraud") < 0) | (F.col("isFraud") > 1) | F.col("isFraud").isNull()).count() == 0
    best = spark.read.parquet(out + "/best_params").first()
    scores = spark.read.parquet(out + "/fold_scores/fit-*")
    assert scores.count() == 6
    means = {r["candidate"]: r["m"] for r in scores.groupBy("candidate").agg(F.avg("accuracy").alias("m")).collect()}
    assert best["candidate"] == sorted(means, key=lambda c: (-means[c], c))[0]
    metrics = spark.read.parquet(out + "/validation_metrics").first()
    assert 0.0 <= metrics["auc"] <= 1.0 and metrics["log_loss"] >= 0.0
    assert spark.read.parquet(out + "/roc_curve").count() >= 2
