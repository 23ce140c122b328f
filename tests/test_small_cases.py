"""Hand-computed cases for the edge semantics of each operator."""

import math

import pytest
from pyspark.sql import functions as F

from tabrisk.functions.columns import hour_of_day, log_amount, predicted_class
from tabrisk.operators import profile
from tabrisk.operators.joins import left_join_identity, stack_train_test
from tabrisk.operators.ordering import chronological_split, stratified_folds, with_position
from tabrisk.operators import prepare
from tabrisk.operators.prepare import FeaturePreparer
from tabrisk.plans.evaluation import pick_best
from tabrisk.sources.csv import read_csv


def test_hour_of_day_wraps_negative_offsets(spark):
    df = spark.createDataFrame([(v,) for v in (0, 3599, 3600, 86399, 86400, -1)], "t long")
    assert [r[0] for r in df.select(hour_of_day("t")).collect()] == [0, 0, 1, 23, 0, 23]


def test_log_amount_is_null_without_a_log(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-1.0,), (float("nan"),), (None,)], "a double")
    assert [r[0] for r in df.select(log_amount("a")).collect()] == [0.0, None, None, None, None]


def test_histogram_last_bin_holds_the_maximum(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (4.0,)], "x double").withColumn(profile.POPULATION, F.lit("all"))
    hist = profile.equal_width_histogram(df, "x", {"all": (0.0, 4.0, 4)}).orderBy("bin").collect()
    assert [r["n"] for r in hist] == [1, 1, 0, 1]
    assert [(r["lower"], r["upper"]) for r in hist] == [(0.0, 1.0), (1.0, 2.0), (2.0, 3.0), (3.0, 4.0)]


@pytest.mark.parametrize("n,train", [(1, 0), (7, 5), (10, 8)])
def test_chronological_split_with_equal_times(spark, n, train):
    df = spark.createDataFrame([(k, 100) for k in range(n)], "TransactionID long, TransactionDT long")
    split = chronological_split(with_position(df, ["TransactionDT", "TransactionID"]), n).collect()
    got = sorted((r["TransactionID"], r["split"]) for r in split)
    assert got == [(k, "train" if k < train else "validation") for k in range(n)]


def test_sparse_columns_count_nan_as_missing(spark):
    rows = [(1.0, 1.0), (None, None), (2.0, float("nan")), (3.0, 4.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    model = FeaturePreparer(inputCols=["a", "b"]).fit(df)
    assert model.getOrDefault(model.keptCols) == ["a"]


def test_mean_fill_of_integers_is_not_truncated(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "a long")
    model = FeaturePreparer(inputCols=["a"], maxMissing=0.5).fit(df)
    values = [r[0].toArray().tolist() for r in model.transform(df).select("features").collect()]
    assert values == [[1.0], [2.0], [1.5]]


def test_mode_fill_ties_take_the_smallest(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "b", "a", None, None, None]], "c string")
    model = FeaturePreparer(inputCols=["c"], maxMissing=0.5).fit(df)
    assert model.getOrDefault(model.textFills) == ["a"]


def test_one_hot_drops_the_smallest_level_and_constant_columns(spark):
    df = spark.createDataFrame([("b", "k"), ("a", "k"), ("c", "k")], "x string, y string")
    model = FeaturePreparer(inputCols=["x", "y"]).fit(df)
    assert [r["feature"] for r in model.layout(spark).orderBy("position").collect()] == ["x_b", "x_c"]
    values = {tuple(r[0].toArray().tolist()) for r in model.transform(df).select("features").collect()}
    assert values == {(1.0, 0.0), (0.0, 0.0), (0.0, 1.0)}


def test_one_hot_levels_differing_in_case_or_with_dots(spark):
    df = spark.createDataFrame([(v,) for v in ["A", "T", "t", "p.q"]], "x string")
    model = FeaturePreparer(inputCols=["x"]).fit(df)
    names = [r["feature"] for r in model.layout(spark).orderBy("position").collect()]
    assert names == ["x_T", "x_p.q", "x_t"]
    vectors = [r[0].toArray().tolist() for r in model.transform(df).orderBy("x").select("features").collect()]
    assert vectors == [[0.0, 0.0, 0.0], [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]


def test_unseen_level_encodes_as_zeros(spark):
    fit = spark.createDataFrame([("a",), ("b",)], "x string")
    model = FeaturePreparer(inputCols=["x"]).fit(fit)
    other = spark.createDataFrame([("z",)], "x string")
    assert model.transform(other).first()["features"].toArray().tolist() == [0.0]


def test_a_column_of_any_number_of_levels_is_encoded(spark, scratch, monkeypatch):
    """More levels than are broadcast, half of the rows with one of them, and gaps."""
    n = 120_000
    level = F.when(F.col("id") % 2 == 0, "b").when(F.col("id") > n, None).otherwise(F.format_string("l%06d", F.col("id")))
    df = spark.range(2 * n + 2).select("id", (F.col("id") / 7).alias("x"), level.alias("t"), F.lit("k").alias("only"), F.when(F.col("id") % 3 > 0, "u").otherwise("v").alias("w"))
    model = FeaturePreparer(inputCols=["x", "t", "only", "w"], maxMissing=0.5).fit(df)
    assert model.num_features == 1 + n // 2 + 1
    model.save(f"{scratch}/preparation")
    monkeypatch.setattr(prepare, "BROADCAST_LEVELS", 1000)
    encoded = prepare.FeaturePreparerModel.load(f"{scratch}/preparation").transform(df)
    vectors = {r["id"]: r["features"] for r in encoded.filter(F.col("id").isin(2, 3, 9, n - 1, n + 1)).collect()}
    assert {i: (v.size, dict(zip(v.indices.tolist(), v.values.tolist()))) for i, v in vectors.items()} == {
        2: (n // 2 + 2, {0: 2 / 7}),
        3: (n // 2 + 2, {0: 3 / 7, 2: 1.0, n // 2 + 1: 1.0}),
        9: (n // 2 + 2, {0: 9 / 7, 5: 1.0, n // 2 + 1: 1.0}),
        n - 1: (n // 2 + 2, {0: (n - 1) / 7, n // 2: 1.0}),
        n + 1: (n // 2 + 2, {0: (n + 1) / 7}),
    }
    assert encoded.count() == 2 * n + 2


def test_stratified_folds_small_case(spark):
    labels = [0, 0, 0, 0, 1, 1, 1, 1]
    df = spark.createDataFrame([(i + 1, y) for i, y in enumerate(labels)], "position long, isFraud int")
    got = [r["fold"] for r in stratified_folds(df, 3).orderBy("position").collect()]
    assert got == [0, 0, 1, 2, 0, 1, 1, 2]


def test_folds_leave_rows_where_they_are(spark, scratch):
    spark.range(1, 101).selectExpr("id AS position", "int(id % 7 = 0) AS isFraud", "array(id) AS wide").write.parquet(scratch + "/rows")
    folds = stratified_folds(spark.read.parquet(scratch + "/rows"), 5)
    assert "Exchange" not in folds._jdf.queryExecution().executedPlan().toString()
    sizes = {(r["isFraud"], r["fold"]): r["count"] for r in folds.groupBy("isFraud", "fold").count().collect()}
    assert sizes == {(0, i): 18 if i == 0 else 17 for i in range(5)} | {(1, i): 2 if i == 0 else 3 for i in range(5)}


def test_best_candidate_ties_go_to_the_lower(spark):
    scores = spark.createDataFrame(
        [(0, 0.25, 0, 0.5), (0, 0.25, 1, 0.75), (1, 0.5, 0, 0.75), (1, 0.5, 1, 0.5)],
        "candidate int, threshold double, fold int, accuracy double",
    )
    best = [r["candidate"] for r in pick_best(scores).collect() if r["is_best"]]
    assert best == [0]


@pytest.fixture
def six_scores(spark):
    rows = list(zip([0, 0, 1, 0, 1, 1], [0.1, 0.5, 0.5, 0.7, 0.7, 0.9]))
    return spark.createDataFrame(rows, "isFraud int, score double").withColumn("predicted", predicted_class("score"))


def test_predicted_class_threshold(six_scores):
    assert [r["predicted"] for r in six_scores.collect()] == [0, 0, 0, 1, 1, 1]


def test_left_join_multiplies_repeated_keys(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b")], "TransactionID long, v string")
    right = spark.createDataFrame([(2, "x"), (2, "y"), (3, "z")], "TransactionID long, w string")
    got = sorted(tuple(r) for r in left_join_identity(left, right).collect())
    assert got == [(1, "a", None), (2, "b", "x"), (2, "b", "y")]


def test_left_join_suffixes_clashing_columns(spark):
    left = spark.createDataFrame([(1, "a")], "TransactionID long, v string")
    right = spark.createDataFrame([(1, "b")], "TransactionID long, v string")
    assert left_join_identity(left, right).columns == ["TransactionID", "v_x", "v_y"]


def test_stack_pads_missing_columns(spark):
    train = spark.createDataFrame([(1, "a")], "TransactionID long, a string")
    test = spark.createDataFrame([(2, "b")], "TransactionID long, b string")
    got = sorted(tuple(r) for r in stack_train_test(train, test).select("TransactionID", "a", "b", "is_train").collect())
    assert got == [(1, "a", None, True), (2, None, "b", False)]


def test_stack_casts_mixed_types_to_text(spark):
    train = spark.createDataFrame([(1, 5)], "TransactionID long, a long")
    test = spark.createDataFrame([(2, "x")], "TransactionID long, a string")
    s = stack_train_test(train, test)
    assert dict(s.dtypes)["a"] == "string"
    assert sorted(r["a"] for r in s.collect()) == ["5", "x"]


def test_csv_missing_tokens_and_flags(spark, scratch):
    path = f"{scratch}/small.csv"
    with open(path, "w") as fh:
        fh.write("x,flag,name\nNA,T,\" a, b\"\n3.5,F,c\n,,d\n")
    df = read_csv(spark, path)
    assert dict(df.dtypes) == {"x": "double", "flag": "string", "name": "string"}
    assert [tuple(r) for r in df.collect()] == [(None, "T", " a, b"), (3.5, "F", "c"), (None, None, "d")]


def test_csv_integer_column_reads_as_bigint(spark, scratch):
    path = f"{scratch}/ints.csv"
    with open(path, "w") as fh:
        fh.write("k,v\n1,1.0\nnan,2\n-3,1e3\n")
    df = read_csv(spark, path)
    assert dict(df.dtypes) == {"k": "bigint", "v": "double"}
    assert [tuple(r) for r in df.collect()] == [(1, 1.0), (None, 2.0), (-3, 1000.0)]
