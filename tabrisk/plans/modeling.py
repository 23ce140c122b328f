"""Model queries and jobs: fixed-parameter fits, cross-validation, random search, scoring.

Every function starts from the prepared table of
:func:`tabrisk.plans.preparation.prepare`, so all models see the same
feature vectors and the same time split.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.columns import predicted_class
from tabrisk.operators import metrics
from tabrisk.operators import models as M
from tabrisk.operators.models import ScoreStore
from tabrisk.operators.trees import Binned, Fit, LOGISTIC, TreeEnsemble, TreeSettings, bin_features, fit_ensemble, held_out_hits
from tabrisk.sources import sinks
from tabrisk.operators.logistic import LogisticFit, fit_logistic as solve_logistic, fit_logistic_many, held_out_accuracy
from tabrisk.operators.ordering import stratified_folds
from tabrisk.plans.preparation import Prepared, fit_preparation, prepare
from tabrisk.plans.common import tables
from tabrisk.session import file_status, output_path
from tabrisk.sources.tables import KEY, LABEL

# Fixed parameters of the single-model queries.
FOREST_MODEL_PARAMS = {
    "n_estimators": 10,
    "max_depth": 6,
    "max_features": "sqrt",
    "min_samples_leaf": 4,
    "min_samples_split": 10,
    "bootstrap": True,
    "criterion": "gini",
}
#: Fits of a search that run in one job; their scores are kept once it is done.
FITS_TOGETHER = 100
BOOSTED_MODEL_PARAMS = {"max_depth": 6, "min_child_weight": 1, "gamma": 0.0, "colsample_bytree": 0.5}


def prepared_inputs(spark: SparkSession, folder: str, out: str | None = None) -> Prepared:
    return prepare(spark, tables(spark, folder), out)


def fixed_layout(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows in a layout that depends only on their time position, not on how they were produced.

    Seeded learners (bootstrap samples, feature subsets) draw per partition
    and row, so the same rows in a different order give a different model.
    Hash-partitioning on the unique position and sorting within partitions
    makes reruns with the same seed repeat their fits.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, "position").sortWithinPartitions("position")


def training_rows(spark: SparkSession, p: Prepared, partitions: int | None = None) -> DataFrame:
    return fixed_layout(M.with_label(p.split(spark, "train")), partitions)


# ---------------------------------------------------------------- grids

def _grid_frame(spark, grid, extra, schema) -> DataFrame:
    rows = [tuple([i] + [pt[name] for name in sorted(grid)] + extra(pt)) for i, pt in enumerate(M.grid_points(grid))]
    return spark.createDataFrame(rows, schema)


def forest_search_grid(spark: SparkSession, folder: str) -> DataFrame:
    """All 2,112 forest candidates with the features per split each implies."""
    f = fit_preparation(tables(spark, folder)).num_features
    return _grid_frame(
        spark,
        M.FOREST_GRID,
        lambda pt: [f, M.features_per_split(pt["max_features"], f)],
        "grid_index int, bootstrap boolean, criterion string, max_depth int, max_features string, "
        "min_samples_leaf int, min_samples_split int, n_estimators int, num_features int, features_per_split int",
    )


def boosted_search_grid(spark: SparkSession, folder: str) -> DataFrame:
    """All 480 boosted-tree candidates with the features per tree each implies."""
    f = fit_preparation(tables(spark, folder)).num_features
    return _grid_frame(
        spark,
        M.BOOSTED_GRID,
        lambda pt: [f, M.features_per_tree(pt["colsample_bytree"], f)],
        "grid_index int, colsample_bytree double, gamma double, max_depth int, min_child_weight int, "
        "num_features int, features_per_tree int",
    )


# ---------------------------------------------------------------- logistic regression

def fit_logistic(train: DataFrame, C: float) -> LogisticFit:
    """L2 logistic regression with penalty strength C, solved to a gradient below 1e-8."""
    return solve_logistic(train.select("features", M.LABEL_DOUBLE), C, label=M.LABEL_DOUBLE)


def logistic_regression_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the C = 1 L2 logistic regression on the 'train' rows, plus the intercept."""
    p = prepared_inputs(spark, folder)
    fit = fit_logistic(M.with_label(p.split(spark, "train")), 1.0)
    names = p.model.layout(spark).select("position", "feature")
    found = spark.createDataFrame(list(enumerate(map(float, fit.coefficients))), "position int, coefficient double")
    intercept = spark.createDataFrame([("intercept", float(fit.intercept))], "feature string, coefficient double")
    return names.join(found, "position").select("feature", "coefficient").union(intercept)


def cross_validate_logistic(spark: SparkSession, p: Prepared, k: int = 5):
    """Held-out accuracy of every (C, fold) pair and the chosen C index (best mean, ties to smaller C).

    All 10 x k fits are solved together, one pass over the fold rows per
    Newton iteration, and their held-out accuracies come from one more pass.
    """
    folds = M.with_label(stratified_folds(p.split(spark, "train"), k))
    specs = [(C, f) for C in M.LOGISTIC_CS for f in range(k)]
    fits = fit_logistic_many(folds, specs, label=M.LABEL_DOUBLE, fold="fold")
    accs = held_out_accuracy(folds, fits, [f for _, f in specs], label=M.LABEL_DOUBLE, fold="fold")
    results = [(j, C, f, accs[j * k + f]) for j, C in enumerate(M.LOGISTIC_CS) for f in range(k)]
    means: dict[int, list[float]] = {}
    for j, _C, _f, a in results:
        means.setdefault(j, []).append(a)
    chosen = sorted(means, key=lambda j: (-sum(means[j]) / len(means[j]), M.LOGISTIC_CS[j]))[0]
    return results, chosen


def logistic_regression_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold accuracy of the L2 logistic regression for each of ten C values, and the chosen C."""
    p = prepared_inputs(spark, folder)
    results, chosen = cross_validate_logistic(spark, p)
    return spark.createDataFrame(
        [(j, C, f, acc, j == chosen) for j, C, f, acc in results],
        "c_index int, C double, fold int, accuracy double, chosen boolean",
    )


# ---------------------------------------------------------------- trees

def binned_rows(spark: SparkSession, p: Prepared, k: int | None = None) -> Binned:
    """The 'train' rows for growing trees, with ``k`` unshuffled stratified folds if a search needs them."""
    rows = p.split(spark, "train")
    rows = rows if k is None else stratified_folds(rows, k)
    return bin_features(rows, p.num_features, LABEL, "position", None if k is None else "fold")


def tree_settings(model: str, params: dict, num_features: int, seed: int = 42) -> TreeSettings:
    return (M.forest_settings if model == "forest" else M.boosted_settings)(params, num_features, seed)


def _fixed_model(spark: SparkSession, folder: str, model: str, params: dict) -> tuple[Prepared, TreeEnsemble]:
    p = prepared_inputs(spark, folder)
    return p, fit_ensemble(spark, binned_rows(spark, p), tree_settings(model, params, p.num_features))


def random_forest_model(spark: SparkSession, folder: str) -> DataFrame:
    """A 10-tree forest fitted on 'train' rows, scoring the 'validation' rows."""
    p, model = _fixed_model(spark, folder, "forest", FOREST_MODEL_PARAMS)
    return model.transform(p.split(spark, "validation").select(KEY, LABEL, "features"))


def boosted_trees_model(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees (100 rounds, rate 0.3, depth 6) fitted on 'train' rows, scoring 'validation' rows."""
    p, model = _fixed_model(spark, folder, "boosted", BOOSTED_MODEL_PARAMS)
    return model.transform(p.split(spark, "validation").select(KEY, LABEL, "features"))


def predict_proba(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of fraud for every joined 'test' row from the fixed-parameter forest."""
    p, model = _fixed_model(spark, folder, "forest", FOREST_MODEL_PARAMS)
    return model.transform(p.split(spark, "test").select(KEY, "features"))


# ---------------------------------------------------------------- end-to-end jobs

def validation_report(spark: SparkSession, scored: DataFrame, out: str) -> DataFrame:
    """Write the validation metrics, confusion cells and ROC curve of ``scored`` under ``out``.

    ``scored`` holds validation rows with ``isFraud`` and ``score``.  Returns
    the one-row metrics table (auc, accuracy, log_loss, n).
    """
    rows = scored.withColumn("predicted", predicted_class("score")).cache()
    try:
        auc = metrics.roc_auc(rows, LABEL, "score").collect()[0]["auc"]
        acc = metrics.accuracy(rows, LABEL, "predicted").collect()[0]
        loss = metrics.log_loss(rows, LABEL, "score").collect()[0]["log_loss"]
        summary = spark.createDataFrame(
            [(auc, acc["accuracy"], loss, acc["n"])], "auc double, accuracy double, log_loss double, n bigint"
        )
        summary.write.mode("overwrite").parquet(out + "/validation_metrics")
        metrics.confusion_matrix(rows, LABEL, "predicted").write.mode("overwrite").parquet(out + "/confusion_matrix")
        metrics.roc_curve(rows, LABEL, "score").write.mode("overwrite").parquet(out + "/roc_curve")
    finally:
        rows.unpersist()
    return spark.read.parquet(out + "/validation_metrics")


def _finish(spark: SparkSession, p: Prepared, scorer, out: str) -> DataFrame:
    """Validation report, then the submission from the test rows; returns the submission."""
    validation_report(spark, scorer.transform(p.split(spark, "validation")), out)
    test_scores = scorer.transform(p.split(spark, "test"))
    sinks.write_submission(sinks.submission(test_scores), out + "/submission")
    return sinks.read_submission(spark, out + "/submission")


def logistic_job_path(spark: SparkSession, folder: str, out: str | None = None) -> str:
    return out or output_path(spark, "logistic_regression_job", source=folder)


def logistic_regression_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Prepare, choose C by 5-fold CV, refit on 'train', report validation metrics, write the submission.

    Written under ``out``: the prepared table and its preparation, the CV
    scores, the fitted model, the validation metrics, confusion cells and ROC
    curve, and the submission CSV.
    """
    out = logistic_job_path(spark, folder, out)
    p = prepare(spark, tables(spark, folder), out + "/prepared")
    results, chosen = cross_validate_logistic(spark, p)
    spark.createDataFrame(
        [(j, C, f, acc, j == chosen) for j, C, f, acc in results],
        "c_index int, C double, fold int, accuracy double, chosen boolean",
    ).write.mode("overwrite").parquet(out + "/cv_scores")
    fit = fit_logistic(M.with_label(p.split(spark, "train")), M.LOGISTIC_CS[chosen])
    scorer = fit.scorer()
    scorer.write().overwrite().save(out + "/model")
    return _finish(spark, p, scorer, out)


def random_search(
    spark: SparkSession, p: Prepared, model: str, store_path: str, n_iter: int = 100, seed: int = 42, k: int = 3
) -> tuple[list[int], dict]:
    """Fold accuracies of ``n_iter`` drawn candidates; finished fits are kept at ``store_path``.

    Forests that differ only in depth or number of trees are nested: the largest is fitted, and
    scores for all.  Returns the drawn grid indices (in draw order) and the score dictionary
    keyed by (model, candidate, fold).
    """
    grid = M.grid_points(M.FOREST_GRID if model == "forest" else M.BOOSTED_GRID)
    drawn = M.draw_candidates(len(grid), n_iter, seed)
    store = ScoreStore(spark, store_path, seed)
    done = store.load(model)
    groups: dict[tuple, list[tuple[M.FitTask, TreeSettings]]] = {}
    for ci, gi in enumerate(drawn):
        settings = tree_settings(model, grid[gi], p.num_features, seed)
        shared = settings if settings.measure == LOGISTIC else replace(settings, trees=0, max_depth=0)
        for f in range(k):
            if (gi, f) not in done:
                groups.setdefault((shared, f), []).append((M.FitTask(model, ci, gi, f), settings))
    binned = binned_rows(spark, p, k) if groups else None
    waiting = list(groups.values())
    for start in range(0, len(waiting), FITS_TOGETHER):
        together = waiting[start : start + FITS_TOGETHER]
        fits = []
        for members in together:
            sizes = [(s.trees, s.max_depth) for _, s in members]
            largest = replace(members[0][1], trees=max(t for t, _ in sizes), max_depth=max(d for _, d in sizes))
            fits.append((Fit(largest, members[0][0].fold), sizes))
        found = []
        for members, (rows, hits) in zip(together, held_out_hits(spark, binned, fits)):
            found += [(task, n / rows) for (task, _), n in zip(members, hits)]
        store.record(found)
        done |= {(task.grid_index, task.fold): accuracy for task, accuracy in found}
    return drawn, {(model, ci, f): done[gi, f] for ci, gi in enumerate(drawn) for f in range(k)}


def _search_job(spark: SparkSession, folder: str, model: str, out: str | None, n_iter: int) -> DataFrame:
    out = out or search_job_path(spark, folder, model)
    p = prepare(spark, tables(spark, folder), out + "/prepared")
    drawn, scores = random_search(spark, p, model, out + "/fold_scores", n_iter=n_iter)
    best = M.best_candidate(scores, model)
    params = M.grid_points(M.FOREST_GRID if model == "forest" else M.BOOSTED_GRID)[drawn[best]]
    spark.createDataFrame(
        [(model, best, drawn[best], str(sorted(params.items())))], "model string, candidate int, grid_index int, params string"
    ).write.mode("overwrite").parquet(out + "/best_params")
    fitted = fit_ensemble(spark, binned_rows(spark, p), tree_settings(model, params, p.num_features))
    fitted.save(spark, out + "/model")
    return _finish(spark, p, fitted, out)


def search_job_path(spark: SparkSession, folder: str, model: str) -> str:
    return output_path(spark, f"{model}_search_job", source=folder)


def random_forest_job(spark: SparkSession, folder: str, out: str | None = None, n_iter: int = 100) -> DataFrame:
    """Random search over the forest grid (3-fold accuracy), refit the best, report, write the submission."""
    return _search_job(spark, folder, "forest", out, n_iter)


def boosted_trees_job(spark: SparkSession, folder: str, out: str | None = None, n_iter: int = 100) -> DataFrame:
    """Random search over the boosting grid (3-fold accuracy), refit the best, report, write the submission."""
    return _search_job(spark, folder, "boosted", out, n_iter)


def random_search_cv(spark: SparkSession, folder: str, out: str | None = None, n_iter: int = 100) -> DataFrame:
    """Fold accuracies of 100 drawn candidates for the forest and for boosted trees (600 fits)."""
    out = out or output_path(spark, "random_search_cv", source=folder)
    p = prepare(spark, tables(spark, folder), out + "/prepared")
    for model in ("forest", "boosted"):
        random_search(spark, p, model, out + "/fold_scores", n_iter=n_iter)
    return ScoreStore(spark, out + "/fold_scores").frame().drop("seed")


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Validation AUC, accuracy and log loss of the three tuned models side by side.

    A job that has already finished on the same input isn't run again.
    """
    parts = []
    for name, job, path in (
        ("logistic", logistic_regression_job, logistic_job_path(spark, folder)),
        ("forest", random_forest_job, search_job_path(spark, folder, "forest")),
        ("boosted", boosted_trees_job, search_job_path(spark, folder, "boosted")),
    ):
        # The submission is written last.
        if file_status(spark, path + "/submission/_SUCCESS") is None:
            job(spark, folder)
        parts.append(spark.read.parquet(path + "/validation_metrics").select(F.lit(name).alias("model"), "*"))
    return reduce(DataFrame.unionByName, parts).select("model", "auc", "accuracy", "log_loss", "n")
