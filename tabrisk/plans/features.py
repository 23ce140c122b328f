"""Features from a payment's past: how busy its card was, and how often its like turned out to be fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.columns import is_missing
from tabrisk.operators.ordering import freeze, running_totals
from tabrisk.operators.windows import rolling_totals
from tabrisk.plans.common import tables
from tabrisk.sources.tables import AMOUNT, CARD, KEY, LABEL, TIME

VELOCITY_SPANS = (("24h", 86400), ("7d", 7 * 86400))


def card_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Per labelled transaction row: the card's rows and amount in the previous 24 hours and 7 days.

    Windows are [t - span, t) over rows of the same card1 as delivered
    (repeats count; rows at the same second do not).  Columns: TransactionID,
    card1, TransactionDT, isFraud, n_24h, amount_24h, n_7d, amount_7d.
    """
    tx = tables(spark, folder).train_transaction.select(KEY, CARD, TIME, LABEL, AMOUNT)
    return rolling_totals(tx, CARD, TIME, AMOUNT, VELOCITY_SPANS).select(
        KEY, CARD, TIME, LABEL, "n_24h", "amount_24h", "n_7d", "amount_7d"
    )


CARD_VELOCITY_SQL = """SELECT TransactionID, card1, TransactionDT, isFraud,
       count(*) OVER (PARTITION BY card1 ORDER BY TransactionDT RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING) AS n_24h,
       coalesce(sum(TransactionAmt) OVER (PARTITION BY card1 ORDER BY TransactionDT
                RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING), 0.0) AS amount_24h,
       count(*) OVER (PARTITION BY card1 ORDER BY TransactionDT RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING) AS n_7d,
       coalesce(sum(TransactionAmt) OVER (PARTITION BY card1 ORDER BY TransactionDT
                RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING), 0.0) AS amount_7d
FROM train_transaction"""


#: What a payment shares with earlier ones: feature name and column.
HISTORIES = (("card", CARD), ("region", "addr1"), ("domain", "P_emaildomain"))
#: After every payment.
_END = (1 << 63) - 1


def past_fraud_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rates of each payment's card, billing region and e-mail domain among strictly earlier labelled payments.

    One row per period and TransactionID; copies of a payment count once.  A missing value matches
    missing ones.  A rate is null without a history.  The labelled payments of every value and second are
    counted first.  A running sum over all of them, in order of value and time, then gives every history, and
    each value takes its counts out again at its end.  So the hot card's payments are split over tasks by time.
    """
    t = tables(spark, folder)
    columns = [KEY, TIME, *[c for _, c in HISTORIES]]
    train = t.train_transaction.select(*columns, F.lit("train").alias("period"), F.lit(1).alias("n"), F.col(LABEL).alias("frauds"))
    test = t.test_transaction.select(*columns, F.lit("test").alias("period"), F.lit(0).alias("n"), F.lit(0).alias("frauds"))
    payments = train.unionByName(test).dropDuplicates(["period", KEY])
    present = lambda c: F.when(~is_missing(c, payments.schema[c].dataType), F.concat(F.lit("="), F.col(c).cast("string")))
    shared = F.array(*[F.struct(F.lit(name).alias("kind"), F.coalesce(present(c), F.lit("")).alias("value")) for name, c in HISTORIES])
    rows = freeze(payments.select("period", KEY, TIME, "n", "frauds", F.explode(shared).alias("s")).select("*", "s.*").drop("s"), "histories")

    sums = [F.sum(c).cast("long").alias(c) for c in ("n", "frauds")]
    moments = rows.groupBy("kind", "value", TIME).agg(*sums)
    ends = rows.groupBy("kind", "value").agg(*sums).select("kind", "value", F.lit(_END).alias(TIME), (-F.col("n")).alias("n"), (-F.col("frauds")).alias("frauds"))
    totals = running_totals(moments.unionByName(ends), ["kind", "value", TIME], ["n", "frauds"])
    before = totals.select("kind", "value", TIME, (F.col("cum_n") - F.col("n")).alias("past"), (F.col("cum_frauds") - F.col("frauds")).alias("past_frauds"))

    found = rows.join(before, ["kind", "value", TIME])
    of = lambda name, c: F.max(F.when(F.col("kind") == name, F.col(c)))
    features = []
    for name, _ in HISTORIES:
        features += [of(name, "past").cast("long").alias(f"{name}_n"), F.try_divide(of(name, "past_frauds"), of(name, "past")).alias(f"{name}_rate")]
    return found.groupBy("period", KEY).agg(*features)


_HISTORY_SQL = ",\n       ".join(
    f"{what}(isFraud) OVER (PARTITION BY {column} ORDER BY TransactionDT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS {name}_{suffix}"
    for name, column in HISTORIES
    for what, suffix in (("count", "n"), ("avg", "rate"))
)
PAST_FRAUD_RATES_SQL = f"""WITH payments AS (
  SELECT DISTINCT 'train' AS period, TransactionID, TransactionDT, card1, CASE WHEN NOT isnan(addr1) THEN addr1 END AS addr1, P_emaildomain, isFraud FROM train_transaction
  UNION ALL
  SELECT DISTINCT 'test', TransactionID, TransactionDT, card1, CASE WHEN NOT isnan(addr1) THEN addr1 END, P_emaildomain, NULL FROM test_transaction
)
SELECT period, TransactionID,
       {_HISTORY_SQL}
FROM payments"""
