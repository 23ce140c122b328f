"""Evaluation queries on a fixed stand-in score, and the threshold-candidate search.

The stand-in score (see :func:`tabrisk.functions.columns.stand_in_score`)
needs no model, so these queries check the metric code itself: the predicted
class, exact AUC, binned AUC, accuracy, log loss, confusion cells, the ROC
curve and the metrics of the time-split validation rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.columns import predicted_class, stand_in_score
from tabrisk.operators import metrics
from tabrisk.operators.ordering import split_cut, time_order
from tabrisk.plans.common import joined_train, tables
from tabrisk.sources.tables import AMOUNT, KEY, LABEL, PRODUCT, TIME

SCORE_SQL_EXPR = "least(floor(TransactionAmt) + CASE WHEN ProductCD = 'K' THEN 40 ELSE 0 END, 240) / 240.0"
SCORED_CTE = f"scored AS (SELECT TransactionID, isFraud, {SCORE_SQL_EXPR} AS s FROM train_transaction)"


def scored_train(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled transaction row with the stand-in score ``score``."""
    tx = tables(spark, folder).train_transaction
    return tx.select(KEY, LABEL, stand_in_score(AMOUNT, PRODUCT).alias("score"))


def predict_label(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class of the stand-in score: 1 above 0.5, else 0."""
    return scored_train(spark, folder).withColumn("predicted", predicted_class("score"))


PREDICT_LABEL_SQL = f"""WITH {SCORED_CTE}
SELECT TransactionID, isFraud, s AS score, CAST(CASE WHEN s > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted
FROM scored"""


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of the stand-in score, ties counting half."""
    return metrics.roc_auc(scored_train(spark, folder), LABEL, "score")


ROC_AUC_SQL = f"""WITH {SCORED_CTE},
c AS (SELECT s, sum(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN isFraud = 0 THEN 1 ELSE 0 END) AS neg
      FROM scored GROUP BY s),
r AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM c)
SELECT sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) AS auc,
       CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives
FROM r"""


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC of the stand-in score over quantile bins, for very large inputs."""
    return metrics.approx_roc_auc(scored_train(spark, folder), LABEL, "score")


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the stand-in score's predicted class."""
    df = predict_label(spark, folder)
    return metrics.accuracy(df, LABEL, "predicted")


ACCURACY_SQL = f"""WITH {SCORED_CTE}
SELECT avg(CASE WHEN (CASE WHEN s > 0.5 THEN 1 ELSE 0 END) = isFraud THEN 1.0 ELSE 0.0 END) AS accuracy,
       CAST(count(*) AS BIGINT) AS n
FROM scored"""


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Clipped mean cross-entropy of the stand-in score."""
    return metrics.log_loss(scored_train(spark, folder), LABEL, "score")


LOG_LOSS_SQL = f"""WITH {SCORED_CTE},
p AS (SELECT isFraud, least(greatest(s, 1e-15), 1 - 1e-15) AS p FROM scored)
SELECT avg(-(isFraud * ln(p) + (1 - isFraud) * ln(1 - p))) AS log_loss, CAST(count(*) AS BIGINT) AS n FROM p"""


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The four (label, predicted) cells of the stand-in score."""
    return metrics.confusion_matrix(predict_label(spark, folder), LABEL, "predicted")


CONFUSION_MATRIX_SQL = f"""WITH {SCORED_CTE},
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS c(isFraud, predicted)),
p AS (SELECT isFraud, CASE WHEN s > 0.5 THEN 1 ELSE 0 END AS predicted FROM scored)
SELECT CAST(cells.isFraud AS INTEGER) AS isFraud, CAST(cells.predicted AS INTEGER) AS predicted,
       CAST(count(p.isFraud) AS BIGINT) AS n
FROM cells LEFT JOIN p ON cells.isFraud = p.isFraud AND cells.predicted = p.predicted
GROUP BY cells.isFraud, cells.predicted"""


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Thinned ROC curve of the stand-in score, starting at (0, 0)."""
    return metrics.roc_curve(scored_train(spark, folder), LABEL, "score")


ROC_CURVE_SQL = f"""WITH {SCORED_CTE},
c AS (SELECT s, sum(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN isFraud = 0 THEN 1 ELSE 0 END) AS neg
      FROM scored GROUP BY s),
t AS (SELECT sum(pos) AS P, sum(neg) AS N, count(*) AS m FROM c),
d AS (SELECT s, pos, neg, row_number() OVER (ORDER BY s DESC) AS j,
             sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp,
             lead(pos) OVER (ORDER BY s DESC) AS pos_next, lead(neg) OVER (ORDER BY s DESC) AS neg_next
      FROM c),
k AS (SELECT d.* FROM d, t WHERE j = 1 OR j = t.m OR pos_next <> pos OR neg_next <> neg)
SELECT 0 AS point, 0.0 AS fpr, 0.0 AS tpr, CAST(NULL AS DOUBLE) AS threshold
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY j) AS INTEGER), fp / t.N, tp / t.P, s FROM k, t"""


def validation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Joined labelled rows after the 80% time cut, with the stand-in score."""
    j = joined_train(tables(spark, folder), [KEY, LABEL, TIME, AMOUNT, PRODUCT]).select(
        KEY, LABEL, TIME, stand_in_score(AMOUNT, PRODUCT).alias("score")
    )
    ordered = time_order(j)
    n = ordered.count()
    return ordered.filter(F.col("position") > F.lit(split_cut(n)))


def validation_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """AUC, accuracy, log loss and confusion cells of the stand-in score on validation rows."""
    rows = validation_rows(spark, folder).withColumn("predicted", predicted_class("score")).cache()
    try:
        auc = metrics.roc_auc(rows, LABEL, "score").collect()[0]["auc"]
        agg = rows.agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.when(F.col("predicted") == F.col(LABEL), 1.0).otherwise(0.0)).alias("accuracy"),
            F.avg(metrics.clipped_log_loss_term(LABEL, "score")).alias("log_loss"),
            *[
                F.count(F.when((F.col(LABEL) == a) & (F.col("predicted") == b), 1)).alias(name)
                for name, a, b in (("tn", 0, 0), ("fp", 0, 1), ("fn", 1, 0), ("tp", 1, 1))
            ],
        ).collect()[0]
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(agg["n"], auc, agg["accuracy"], agg["log_loss"], agg["tn"], agg["fp"], agg["fn"], agg["tp"])],
        "n bigint, auc double, accuracy double, log_loss double, tn bigint, fp bigint, fn bigint, tp bigint",
    )


VALIDATION_METRICS_REPORT_SQL = f"""WITH j AS (
  SELECT t.TransactionID, t.isFraud, t.TransactionDT, {SCORE_SQL_EXPR.replace('TransactionAmt', 't.TransactionAmt').replace('ProductCD', 't.ProductCD')} AS s
  FROM train_transaction t LEFT JOIN train_identity i ON t.TransactionID = i.TransactionID),
o AS (SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) AS pos, count(*) OVER () AS total FROM j),
v AS (SELECT isFraud, s, CASE WHEN s > 0.5 THEN 1 ELSE 0 END AS pred FROM o WHERE pos > floor(0.8 * total)),
c AS (SELECT s, sum(CASE WHEN isFraud = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN isFraud = 0 THEN 1 ELSE 0 END) AS neg
      FROM v GROUP BY s),
r AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c),
a AS (SELECT sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) AS auc FROM r)
SELECT CAST(count(*) AS BIGINT) AS n, (SELECT auc FROM a) AS auc,
       avg(CASE WHEN pred = isFraud THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(-(isFraud * ln(least(greatest(s, 1e-15), 1 - 1e-15)) + (1 - isFraud) * ln(1 - least(greatest(s, 1e-15), 1 - 1e-15)))) AS log_loss,
       CAST(count(*) FILTER (WHERE isFraud = 0 AND pred = 0) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE isFraud = 0 AND pred = 1) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE isFraud = 1 AND pred = 0) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE isFraud = 1 AND pred = 1) AS BIGINT) AS tp
FROM v"""


# Threshold candidates of the fixed score table, in candidate order.
THRESHOLD_CANDIDATES = (0.25, 0.5, 0.75)


def threshold_fold_scores(scored: DataFrame, folds: int = 3) -> DataFrame:
    """Accuracy of each threshold candidate on each fold (fold = key mod ``folds``).

    The few candidates are expanded per row with ``explode`` over a literal
    array, so the rows are scanned once and no join is needed.
    """
    thresholds = F.array(
        *[F.struct(F.lit(i).alias("candidate"), F.lit(t).alias("threshold")) for i, t in enumerate(THRESHOLD_CANDIDATES)]
    )
    expanded = scored.select(
        LABEL, "score", F.pmod(F.col(KEY), F.lit(folds)).cast("int").alias("fold"), F.explode(thresholds).alias("c")
    ).select(LABEL, "score", "fold", "c.candidate", "c.threshold")
    hit = F.when(F.when(F.col("score") > F.col("threshold"), 1).otherwise(0) == F.col(LABEL), 1.0).otherwise(0.0)
    return expanded.groupBy("candidate", "threshold", "fold").agg(F.avg(hit).alias("accuracy"))


def pick_best(fold_scores: DataFrame, candidate: str = "candidate", score: str = "accuracy") -> DataFrame:
    """Mean fold score per candidate and an ``is_best`` flag: highest mean, ties to the lower candidate."""
    spark = fold_scores.sparkSession
    means = fold_scores.groupBy(candidate, "threshold").agg(F.avg(score).alias("mean_accuracy")).collect()
    best = sorted(means, key=lambda r: (-r["mean_accuracy"], r[candidate]))[0][candidate] if means else None
    rows = [(r[candidate], r["threshold"], r["mean_accuracy"], r[candidate] == best) for r in means]
    return spark.createDataFrame(rows, "candidate int, threshold double, mean_accuracy double, is_best boolean")


def best_params(spark: SparkSession, folder: str) -> DataFrame:
    """Pick the best of three threshold candidates by mean 3-fold accuracy of the stand-in score."""
    return pick_best(threshold_fold_scores(scored_train(spark, folder)))


BEST_PARAMS_SQL = f"""WITH {SCORED_CTE},
c AS (SELECT * FROM (VALUES (0, 0.25), (1, 0.5), (2, 0.75)) AS c(candidate, threshold)),
f AS (SELECT c.candidate, c.threshold, scored.TransactionID % 3 AS fold,
             avg(CASE WHEN (CASE WHEN s > c.threshold THEN 1 ELSE 0 END) = isFraud THEN 1.0 ELSE 0.0 END) AS acc
      FROM scored, c GROUP BY 1, 2, 3),
m AS (SELECT candidate, threshold, avg(acc) AS mean_accuracy FROM f GROUP BY 1, 2)
SELECT CAST(candidate AS INTEGER) AS candidate, CAST(threshold AS DOUBLE) AS threshold, mean_accuracy,
       row_number() OVER (ORDER BY mean_accuracy DESC, candidate) = 1 AS is_best
FROM m"""
