"""Inputs that once gave wrong, empty or unfinished results."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.linalg import DenseVector

from tabrisk.operators import joins, ordering
from tabrisk.operators.ordering import exact_quantiles
from tabrisk.operators.prepare import FeaturePreparer
from tabrisk.plans import common, preparation
from tabrisk.session import scratch_path
from tabrisk.sources.csv import read_csv
from tabrisk.sources.tables import FraudTables


def test_codes_and_quoted_line_ends_survive_csv(spark, scratch):
    path = f"{scratch}/codes.csv"
    with open(path, "w") as file:
        file.write('code,note,value\n1D,"two\nlines",1e3\n2F,plain,.5\n10d,"a ""b""",NA\n')
    df = read_csv(spark, path)
    assert dict(df.dtypes) == {"code": "string", "note": "string", "value": "double"}
    assert df.collect() == [("1D", "two\nlines", 1000.0), ("2F", "plain", 0.5), ("10d", 'a "b"', None)]


@pytest.mark.parametrize("sizes", [(1, 2), (5, 40), (301, 16)])
def test_quantiles_equal_numpys(spark, sizes):
    draw = np.random.default_rng(sizes[0])
    groups = {g: draw.integers(0, 20, n) / 4 for g, n in zip("ab", sizes)}
    df = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values] + [("c", None), ("a", None)], "g string, v double")
    got = exact_quantiles(df.repartition(5), "g", "v", [0.0, 0.25, 0.5, 0.9, 1.0])
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        assert got[g] == pytest.approx(np.quantile(values, [0.0, 0.25, 0.5, 0.9, 1.0]))


@pytest.mark.parametrize("broadcast", [1_000_000, 0])
def test_column_statistics_need_no_joined_table(spark, monkeypatch, broadcast):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", broadcast)
    monkeypatch.setattr(ordering, "scratch_path", lambda spark, name: pytest.fail("the joined rows are written") if name == "stacked" else scratch_path(spark, name))
    train = spark.createDataFrame([(1, 0, 5, 1.0, "a"), (1, 0, 5, 1.0, "a"), (2, 1, 6, None, "b"), (None, 0, 7, 4.0, None)], "TransactionID long, isFraud int, TransactionDT long, x double, s string")
    identity = spark.createDataFrame([(1, 1.0, "p"), (1, None, "q"), (1, 3.0, "q"), (2, 8.0, "p"), (None, 9.0, "r"), (None, 9.0, "r"), (7, 9.0, "r")], "TransactionID long, x double, t string")
    t = FraudTables(train, train.drop("isFraud"), identity, identity)
    whole = common.stacked(t)
    for part in common.stacked_sides(t):
        assert sorted(map(str, part.collect())) == sorted(map(str, whole.select(part.columns).collect()))
    apart, joined = preparation.fit_preparation(t), preparation.fit_preparation(whole)
    for name in ("keptCols", "numericCols", "numericFills", "textCols", "textFills", "levelCounts", "missingShares"):
        assert apart.getOrDefault(name) == joined.getOrDefault(name)
    assert apart.layout(spark).orderBy("position").collect() == joined.layout(spark).orderBy("position").collect()


def test_a_row_of_few_levels_is_a_dense_vector(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, "b"), (3.0, "c"), (4.0, "d"), (5.0, "e"), (None, None), (3.0, "a")], "x double, t string")
    model = FeaturePreparer(inputCols=["x", "t"]).fit(df)
    found = [r["features"] for r in model.transform(df.union(spark.createDataFrame([(1.0, "new")], df.schema))).select("features").collect()]
    assert all(isinstance(v, DenseVector) for v in found)
    assert [v.toArray().tolist() for v in found] == [
        [1, 0, 0, 0, 0], [2, 1, 0, 0, 0], [3, 0, 1, 0, 0], [4, 0, 0, 1, 0], [5, 0, 0, 0, 1], [3, 0, 0, 0, 0], [3, 0, 0, 0, 0], [1, 0, 0, 0, 0]
    ]


@pytest.mark.parametrize("records", [2, 5])
def test_only_kept_columns_of_labelled_rows_are_sorted(spark, monkeypatch, records):
    """With a record for most payments the identity column stays, otherwise it only tells how often a payment counts."""
    train = spark.createDataFrame([(i, i % 2, 100 - i, float(i), None) for i in range(5)], "TransactionID long, isFraud int, TransactionDT long, amount double, empty double")
    test = spark.createDataFrame([(i, i, float(i), None) for i in range(10, 15)], "TransactionID long, TransactionDT long, amount double, empty double")
    few = [0, 0, *range(1, records)]
    identity = [spark.createDataFrame([(first + i, 7.0) for i in few], "TransactionID long, id_01 double") for first in (0, 10)]
    number, moved = preparation.positioned_with_count, []

    def watched(rows, order):
        moved.append((set(rows.columns), rows.count()))
        return number(rows, order)

    monkeypatch.setattr(preparation, "positioned_with_count", watched)
    p = preparation.prepare(spark, FraudTables(train, test, *identity))
    kept = ["TransactionDT", "amount"] + ["id_01"] * (records == 5)
    assert p.model.getOrDefault("keptCols") == kept
    assert moved == [({"TransactionID", "isFraud", "is_train", *kept}, 6)]
    rows = p.table(spark).collect()
    labelled = sorted((r["position"], r["TransactionID"], r["split"]) for r in rows if r["split"] != "test")
    assert labelled == [(1, 4, "train"), (2, 3, "train"), (3, 2, "train"), (4, 1, "train"), (5, 0, "validation"), (6, 0, "validation")]
    assert sorted(r["TransactionID"] for r in rows if r["split"] == "test") == [10, 10, 11, 12, 13, 14]
    assert all(r["features"].toArray().tolist()[1:] == [r["TransactionID"]] + [7.0] * (records == 5) for r in rows)
