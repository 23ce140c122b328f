"""Properties checked against brute force on small made-up inputs with ties and repeats."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabrisk.operators import profile
from tabrisk.operators.ordering import fold_sizes, running_totals, stratified_folds, with_position


def _random_rows(n, seed, distinct_times=30):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = rnd.randrange(distinct_times)
        k = rnd.randrange(n // 3 + 1)
        rows.append((k, t, rnd.random()))
    # Exact repeats: some rows delivered twice.
    rows += rows[: n // 10]
    return rows


@pytest.mark.parametrize("buckets", [1, 3, 16])
@pytest.mark.parametrize("partitions", [1, 5])
def test_position_is_a_gap_free_order_under_any_partitioning(spark, buckets, partitions):
    rows = _random_rows(300, seed=buckets * 7 + partitions)
    df = spark.createDataFrame(rows, "k long, t long, v double").repartition(partitions)
    got = with_position(df, ["t", "k"], buckets=buckets).collect()
    assert sorted(r["position"] for r in got) == list(range(1, len(rows) + 1))
    by_pos = sorted(got, key=lambda r: r["position"])
    keys = [(r["t"], r["k"]) for r in by_pos]
    assert keys == sorted(keys)


def test_position_spreads_one_hot_key_over_buckets(spark):
    rows = [(1, 5, float(i)) for i in range(200)] + [(i, i, 0.0) for i in range(50)]
    df = spark.createDataFrame(rows, "k long, t long, v double")
    got = with_position(df, ["t", "k"], buckets=8)
    assert sorted(r["position"] for r in got.collect()) == list(range(1, 251))


def test_running_totals_match_cumulative_sums(spark):
    rnd = random.Random(3)
    rows = [(float(i), rnd.randrange(5)) for i in rnd.sample(range(1000), 200)]
    df = spark.createDataFrame(rows, "s double, c long")
    got = sorted(running_totals(df, [F.col("s").desc()], ["c"], buckets=7).collect(), key=lambda r: r["position"])
    expected = np.cumsum([c for _, c in sorted(rows, key=lambda r: -r[0])])
    assert [r["cum_c"] for r in got] == expected.tolist()
    assert [r["s"] for r in got] == sorted((s for s, _ in rows), reverse=True)


def _brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    total = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return total / (len(pos) * len(neg))


def _brute_folds(labels, k):
    order = []
    for y in labels:
        if y not in order:
            order.append(y)
    folds = [None] * len(labels)
    earlier = 0
    for y in order:
        idx = [i for i, v in enumerate(labels) if v == y]
        sizes = fold_sizes(len(idx), earlier, k)
        pos = 0
        for f, size in enumerate(sizes):
            for i in idx[pos : pos + size]:
                folds[i] = f
            pos += size
        earlier += len(idx)
    return folds


@pytest.mark.parametrize("k", [3, 5])
def test_stratified_folds_match_brute_force(spark, k):
    rnd = random.Random(k)
    labels = [int(rnd.random() < 0.2) for _ in range(157)]
    df = spark.createDataFrame([(i + 1, y) for i, y in enumerate(labels)], "position long, isFraud int").repartition(3)
    got = [r["fold"] for r in stratified_folds(df, k).orderBy("position").collect()]
    assert got == _brute_folds(labels, k)


def test_density_histogram_follows_the_freedman_diaconis_rule(spark):
    rnd = random.Random(2)
    values = [rnd.gauss(3, 1) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x double").withColumn(profile.POPULATION, F.lit("all"))
    hist = sorted(profile.density_histogram(df, "x").collect(), key=lambda r: r["bin"])
    q1, q3 = np.percentile(values, [25, 75])
    h = 2 * (q3 - q1) * len(values) ** (-1 / 3)
    k = min(50, math.ceil((max(values) - min(values)) / h))
    assert len(hist) == k
    counts, _ = np.histogram(values, bins=k, range=(min(values), max(values)))
    assert [r["n"] for r in hist] == counts.tolist()
    assert sum(r["density"] * (r["upper"] - r["lower"]) for r in hist) == pytest.approx(1.0)


def test_kde_matches_direct_sum(spark):
    values = [0.0, 0.0, 1.0, 2.5, 4.0]
    df = spark.createDataFrame([(v,) for v in values], "x double").withColumn(profile.POPULATION, F.lit("all"))
    got = sorted(profile.gaussian_kde(df, "x", points=20).collect(), key=lambda r: r["point"])
    b = np.std(values, ddof=1) * len(values) ** (-0.2)
    grid = np.linspace(min(values) - 3 * b, max(values) + 3 * b, 20)
    want = [np.mean(np.exp(-(((g - np.array(values)) / b) ** 2) / 2) / (b * math.sqrt(2 * math.pi))) for g in grid]
    assert [r["density"] for r in got] == pytest.approx(want, rel=1e-9)
    assert [r["x"] for r in got] == pytest.approx(grid.tolist(), rel=1e-12)


def test_rolling_totals_match_brute_force_for_a_hot_key(spark):
    from tabrisk.operators.windows import rolling_totals

    rnd = random.Random(9)
    # A hot key with most rows over many days, negative offsets and repeated rows.
    rows = [(i, 1 if rnd.random() < 0.6 else rnd.randrange(2, 6), rnd.randrange(-3 * 86400, 20 * 86400), float(rnd.randrange(1, 100)))
            for i in range(400)]
    rows += rows[:20]
    df = spark.createDataFrame(rows, "id long, k long, t long, a double")
    spans = (("day", 86400), ("week", 7 * 86400))
    got = {(r["id"], r["t"]): (r["n_day"], r["amount_day"], r["n_week"], r["amount_week"])
           for r in rolling_totals(df, "k", "t", "a", spans).collect()}
    assert len(rolling_totals(df, "k", "t", "a", spans).collect()) == len(rows)
    for i, k, t, _a in rows:
        same = [(t2, a2) for _i2, k2, t2, a2 in rows if k2 == k]
        want = []
        for _, s in spans:
            inside = [a2 for t2, a2 in same if t - s <= t2 < t]
            want += [len(inside), float(sum(inside))]
        assert got[(i, t)] == tuple(want)
