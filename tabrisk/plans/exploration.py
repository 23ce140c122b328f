"""Exploratory queries over the labelled period: rates, counts and distributions.

These are the tables behind the usual fraud-analysis charts (class balance,
amount distributions, product / device / card / e-mail counts, the hourly
fraud rate).  Each function takes (spark, folder) and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over the four
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.columns import day_of_offset
from tabrisk.functions.columns import hour_of_day as hour_col
from tabrisk.functions.columns import log_amount as log_col
from tabrisk.operators.ordering import exact_quantiles
from tabrisk.operators import profile
from tabrisk.operators.joins import left_join_identity
from tabrisk.plans.common import JOIN_VIEW_COLUMNS, joined_train, tables
from tabrisk.sources.tables import AMOUNT, CARD, KEY, LABEL, PRODUCT, TIME

# SQL fragments shared by the statements below.
JOINED_TRAIN_CTE = """joined AS (
  SELECT t.*, i.* EXCLUDE (TransactionID)
  FROM train_transaction t LEFT JOIN train_identity i ON t.TransactionID = i.TransactionID
)"""
HOUR_SQL_EXPR = "CAST(((floor(TransactionDT / 3600) % 24) + 24) % 24 AS INTEGER)"
LOG_SQL_EXPR = "CASE WHEN TransactionAmt > 0 AND NOT isnan(TransactionAmt) THEN ln(TransactionAmt) END"


def _joined(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    return joined_train(tables(spark, folder), columns)


# ---------------------------------------------------------------- hour of day

def hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Hour of day (0-23) of every labelled transaction row, negative offsets included."""
    tx = tables(spark, folder).train_transaction
    return tx.select(KEY, TIME, hour_col(TIME).alias("hour"))


HOUR_OF_DAY_SQL = f"SELECT TransactionID, TransactionDT, {HOUR_SQL_EXPR} AS hour FROM train_transaction"


def fraud_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Share of fraud and row count per hour of day over joined labelled rows."""
    j = _joined(spark, folder, [KEY, LABEL, TIME])
    return (
        j.groupBy(hour_col(TIME).alias("hour"))
        .agg(F.avg(F.col(LABEL).cast("double")).alias("fraud_rate"), F.count(F.lit(1)).alias("n"))
    )


FRAUD_RATE_BY_HOUR_SQL = f"""WITH {JOINED_TRAIN_CTE}
SELECT {HOUR_SQL_EXPR} AS hour, avg(CAST(isFraud AS DOUBLE)) AS fraud_rate, CAST(count(*) AS BIGINT) AS n
FROM joined GROUP BY 1"""


def hour_histogram(spark: SparkSession, folder: str, bins: int = 24) -> DataFrame:
    """Joined labelled rows counted in equal-width bins of the hour, empty bins included."""
    j = _joined(spark, folder, [KEY, TIME]).select(hour_col(TIME).cast("double").alias("h"))
    r = j.agg(F.min("h").alias("lo"), F.max("h").alias("hi")).collect()[0]
    if r["lo"] is None:
        return profile.histogram_bins(spark, {}).drop(profile.POPULATION).withColumn("n", F.lit(0).cast("long"))
    lo, hi = profile.widened_range(r["lo"], r["hi"])
    hist = profile.equal_width_histogram(
        j.withColumn(profile.POPULATION, F.lit("all")), "h", {"all": (lo, hi, bins)}
    )
    return hist.drop(profile.POPULATION)


HOUR_HISTOGRAM_SQL = f"""WITH {JOINED_TRAIN_CTE},
h AS (SELECT CAST({HOUR_SQL_EXPR} AS DOUBLE) AS h FROM joined),
r AS (SELECT CASE WHEN min(h) = max(h) THEN min(h) - 0.5 ELSE min(h) END AS lo,
             CASE WHEN min(h) = max(h) THEN max(h) + 0.5 ELSE max(h) END AS hi FROM h),
e AS (SELECT b.range AS bin, lo + b.range * (hi - lo) / 24.0 AS lower,
             lo + (b.range + 1) * (hi - lo) / 24.0 AS upper, hi
      FROM range(24) b, r)
SELECT CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper, CAST(count(h.h) AS BIGINT) AS n
FROM e LEFT JOIN h ON h.h >= e.lower AND (h.h < e.upper OR (e.bin = 23 AND h.h <= e.hi))
GROUP BY e.bin, e.lower, e.upper"""


# ---------------------------------------------------------------- amounts

def log_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Natural log of every labelled amount; null where the amount has no log."""
    tx = tables(spark, folder).train_transaction
    return tx.select(KEY, AMOUNT, LABEL, log_col(AMOUNT).alias("log_amount"))


LOG_AMOUNT_SQL = f"SELECT TransactionID, TransactionAmt, isFraud, {LOG_SQL_EXPR} AS log_amount FROM train_transaction"


def _log_populations(spark: SparkSession, folder: str) -> DataFrame:
    j = _joined(spark, folder, [KEY, LABEL, AMOUNT])
    return profile.with_populations(j, LABEL).select(profile.POPULATION, log_col(AMOUNT).alias("x"))


def log_amount_range(spark: SparkSession, folder: str) -> DataFrame:
    """Least and greatest log amount for all joined labelled rows and for fraud rows."""
    pops = spark.createDataFrame([("all",), ("fraud",)], "population string")
    vals = _log_populations(spark, folder)
    agg = vals.groupBy(profile.POPULATION).agg(
        F.min("x").alias("min_log"), F.max("x").alias("max_log"), F.count("x").alias("n")
    )
    return pops.join(agg, profile.POPULATION, "left").select(
        profile.POPULATION, "min_log", "max_log", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


LOG_AMOUNT_RANGE_SQL = f"""WITH {JOINED_TRAIN_CTE},
v AS (SELECT 'all' AS population, {LOG_SQL_EXPR} AS x FROM joined
      UNION ALL SELECT 'fraud', {LOG_SQL_EXPR} FROM joined WHERE isFraud = 1),
p AS (SELECT * FROM (VALUES ('all'), ('fraud')) AS p(population))
SELECT p.population, min(v.x) AS min_log, max(v.x) AS max_log, CAST(count(v.x) AS BIGINT) AS n
FROM p LEFT JOIN v ON p.population = v.population GROUP BY p.population"""


def log_amount_density(spark: SparkSession, folder: str) -> DataFrame:
    """Density histogram of log amount with a Freedman-Diaconis bin count, exact quartiles."""
    vals = _log_populations(spark, folder).filter(F.col("x").isNotNull())
    return profile.density_histogram(vals, "x", exact=True)


def approx_log_amount_density(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`log_amount_density`, with quartiles from ``percentile_approx``.

    For very large inputs: the approximate percentile keeps a bounded sketch
    per population instead of every distinct value.
    """
    vals = _log_populations(spark, folder).filter(F.col("x").isNotNull())
    return profile.density_histogram(vals, "x", exact=False)


def log_amount_kde(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of log amount on a 200-point grid, per population."""
    vals = _log_populations(spark, folder).filter(F.col("x").isNotNull())
    return profile.gaussian_kde(vals, "x", points=200)


LOG_AMOUNT_KDE_SQL = f"""WITH {JOINED_TRAIN_CTE},
v AS (SELECT 'all' AS population, {LOG_SQL_EXPR} AS x FROM joined
      UNION ALL SELECT 'fraud', {LOG_SQL_EXPR} FROM joined WHERE isFraud = 1),
s AS (SELECT population, count(x) AS n, stddev_samp(x) * pow(count(x), -0.2) AS b, min(x) AS lo, max(x) AS hi
      FROM v WHERE x IS NOT NULL GROUP BY population HAVING count(x) >= 2),
g AS (SELECT s.population, p.range AS point,
             (lo - 3 * b) + p.range * (((hi + 3 * b) - (lo - 3 * b)) / 199) AS gx, b, n
      FROM s, range(200) p WHERE b > 0)
SELECT g.population, CAST(g.point AS INTEGER) AS point, g.gx AS x,
       sum(exp(-pow((g.gx - v.x) / g.b, 2) / 2) / (g.b * sqrt(2 * pi()))) / max(g.n) AS density
FROM g JOIN v ON g.population = v.population AND v.x IS NOT NULL
GROUP BY g.population, g.point, g.gx"""


def amount_profile_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Count, zero amounts, min, max, mean, sample sd and median of the amount per label."""
    tx = tables(spark, folder).train_transaction
    a = F.when(~F.isnan(AMOUNT), F.col(AMOUNT))
    medians = exact_quantiles(tx.select(LABEL, a.alias("a")), LABEL, "a", [0.5])
    median = F.coalesce(F.lit(None).cast("double"), *[F.when(F.col(LABEL).eqNullSafe(label), m) for label, (m,) in medians.items()])
    profile = tx.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(a == 0, 1).otherwise(0)).cast("long").alias("zero_amounts"),
        F.min(a).alias("min_amount"),
        F.max(a).alias("max_amount"),
        F.avg(a).alias("mean_amount"),
        F.stddev_samp(a).alias("stddev_amount"),
    )
    return profile.withColumn("median_amount", median)


AMOUNT_PROFILE_BY_LABEL_SQL = """WITH a AS (SELECT isFraud, CASE WHEN NOT isnan(TransactionAmt) THEN TransactionAmt END AS a
              FROM train_transaction)
SELECT isFraud, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE a = 0) AS BIGINT) AS zero_amounts,
       min(a) AS min_amount, max(a) AS max_amount, avg(a) AS mean_amount, stddev_samp(a) AS stddev_amount,
       quantile_cont(a, 0.5) AS median_amount
FROM a GROUP BY isFraud"""


# ---------------------------------------------------------------- class and category counts

def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per label in the joined labelled data, with share and frequency rank."""
    j = _joined(spark, folder, [KEY, LABEL])
    # One row per label value: a handful of rows, ranked on the driver.
    counts = j.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()
    rows = sorted(counts, key=lambda r: (-r["n"], r[LABEL]))
    total = sum(r["n"] for r in rows)
    return spark.createDataFrame(
        [(r[LABEL], r["n"], r["n"] / total, i + 1) for i, r in enumerate(rows)],
        f"{LABEL} int, n bigint, share double, rank int",
    )


CLASS_BALANCE_SQL = f"""WITH {JOINED_TRAIN_CTE},
c AS (SELECT isFraud, count(*) AS n FROM joined GROUP BY isFraud)
SELECT isFraud, CAST(n AS BIGINT) AS n, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, isFraud) AS INTEGER) AS rank
FROM c"""


def device_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per non-null device type in the labelled identity table, exact text."""
    ident = tables(spark, folder).train_identity
    return ident.filter(F.col("DeviceType").isNotNull()).groupBy("DeviceType").agg(F.count(F.lit(1)).alias("n"))


DEVICE_TYPE_COUNTS_SQL = """SELECT DeviceType, CAST(count(*) AS BIGINT) AS n FROM train_identity
WHERE DeviceType IS NOT NULL GROUP BY DeviceType"""


def product_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Joined labelled rows per (product code, label)."""
    j = _joined(spark, folder, [KEY, LABEL, PRODUCT])
    return j.filter(F.col(PRODUCT).isNotNull()).groupBy(PRODUCT, LABEL).agg(F.count(F.lit(1)).alias("n"))


PRODUCT_LABEL_COUNTS_SQL = f"""WITH {JOINED_TRAIN_CTE}
SELECT ProductCD, isFraud, CAST(count(*) AS BIGINT) AS n FROM joined
WHERE ProductCD IS NOT NULL GROUP BY ProductCD, isFraud"""


def card_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled transaction rows per (card network, label), network as stored."""
    tx = tables(spark, folder).train_transaction
    return tx.filter(F.col("card4").isNotNull()).groupBy("card4", LABEL).agg(F.count(F.lit(1)).alias("n"))


CARD_LABEL_COUNTS_SQL = """SELECT card4, isFraud, CAST(count(*) AS BIGINT) AS n FROM train_transaction
WHERE card4 IS NOT NULL GROUP BY card4, isFraud"""


def top_email_domain_label_counts(spark: SparkSession, folder: str, top: int = 6) -> DataFrame:
    """Label counts for the ``top`` most frequent purchaser e-mail domains.

    Domain counts are one aggregation; the top list (at most ``top`` rows) is
    broadcast back, so the label counts need no shuffle of the raw rows beyond
    the grouped one.
    """
    tx = tables(spark, folder).train_transaction.select("P_emaildomain", LABEL)
    present = tx.filter(F.col("P_emaildomain").isNotNull())
    per_label = present.groupBy("P_emaildomain", LABEL).agg(F.count(F.lit(1)).alias("n"))
    ranked = (
        per_label.groupBy("P_emaildomain")
        .agg(F.sum("n").alias("total"))
        .orderBy(F.desc("total"), F.asc("P_emaildomain"))
        .limit(top)
        .collect()
    )
    keep = spark.createDataFrame(
        [(r["P_emaildomain"], i + 1) for i, r in enumerate(ranked)], "P_emaildomain string, rank int"
    )
    return per_label.join(F.broadcast(keep), "P_emaildomain").select("P_emaildomain", "rank", LABEL, "n")


TOP_EMAIL_DOMAIN_LABEL_COUNTS_SQL = """WITH d AS (SELECT P_emaildomain, count(*) AS total FROM train_transaction
           WHERE P_emaildomain IS NOT NULL GROUP BY P_emaildomain),
r AS (SELECT P_emaildomain, row_number() OVER (ORDER BY total DESC, P_emaildomain) AS rank FROM d)
SELECT t.P_emaildomain, CAST(r.rank AS INTEGER) AS rank, t.isFraud, CAST(count(*) AS BIGINT) AS n
FROM train_transaction t JOIN r ON t.P_emaildomain = r.P_emaildomain
WHERE r.rank <= 6 GROUP BY t.P_emaildomain, r.rank, t.isFraud"""


def fraud_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every joined labelled row whose label is fraud, with its identity columns."""
    tx = tables(spark, folder)
    fraud_tx = tx.train_transaction.filter(F.col(LABEL) == 1)
    return left_join_identity(fraud_tx, tx.train_identity, transaction_columns=list(JOIN_VIEW_COLUMNS))


FRAUD_ROWS_SQL = """SELECT t.TransactionID, t.isFraud, t.TransactionDT, t.TransactionAmt, t.ProductCD, t.card1,
       i.* EXCLUDE (TransactionID)
FROM train_transaction t LEFT JOIN train_identity i ON t.TransactionID = i.TransactionID
WHERE t.isFraud = 1"""


# ---------------------------------------------------------------- rates per group

def fraud_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows, frauds, fraud rate and amount; late rows count on the day they happened."""
    tx = tables(spark, folder).train_transaction
    return tx.groupBy(day_of_offset(TIME).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(LABEL).cast("long")).alias("frauds"),
        (F.sum(F.col(LABEL).cast("double")) / F.count(F.lit(1))).alias("fraud_rate"),
        F.sum(AMOUNT).alias("amount_total"),
    )


FRAUD_RATE_BY_DAY_SQL = """SELECT CAST(floor(TransactionDT / 86400) AS BIGINT) AS day, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(isFraud) AS BIGINT) AS frauds, sum(isFraud) / count(*) AS fraud_rate,
       sum(TransactionAmt) AS amount_total
FROM train_transaction GROUP BY 1"""


def fraud_rate_by_email_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate per purchaser e-mail domain (exact text), missing domains as one group."""
    tx = tables(spark, folder).train_transaction
    return profile.label_rates(tx, ["P_emaildomain"], LABEL).select(
        "P_emaildomain", "n", "frauds", (F.col("frauds") / F.col("n")).alias("fraud_rate")
    )


FRAUD_RATE_BY_EMAIL_DOMAIN_SQL = """SELECT P_emaildomain, CAST(count(*) AS BIGINT) AS n, CAST(sum(isFraud) AS BIGINT) AS frauds,
       sum(isFraud) / count(*) AS fraud_rate
FROM train_transaction GROUP BY P_emaildomain"""


def fraud_rate_by_product_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate per (product code, hour of day)."""
    tx = tables(spark, folder).train_transaction
    return tx.groupBy(PRODUCT, hour_col(TIME).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(LABEL).cast("double")).alias("fraud_rate")
    )


FRAUD_RATE_BY_PRODUCT_HOUR_SQL = f"""SELECT ProductCD, {HOUR_SQL_EXPR} AS hour, CAST(count(*) AS BIGINT) AS n,
       avg(CAST(isFraud AS DOUBLE)) AS fraud_rate
FROM train_transaction GROUP BY 1, 2"""


def device_fraud_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate per device type of joined labelled rows; no device type is its own group."""
    j = _joined(spark, folder, [KEY, LABEL])
    return j.groupBy("DeviceType").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(LABEL).cast("double")).alias("fraud_rate")
    )


DEVICE_FRAUD_RATE_SQL = f"""WITH {JOINED_TRAIN_CTE}
SELECT DeviceType, CAST(count(*) AS BIGINT) AS n, avg(CAST(isFraud AS DOUBLE)) AS fraud_rate
FROM joined GROUP BY DeviceType"""


def identity_coverage_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Share of labelled transaction rows that have at least one identity record, per label.

    The identity keys are made distinct first, so repeated identity rows do not
    count twice and the join cannot fan out.
    """
    t = tables(spark, folder)
    ids = t.train_identity.select(KEY).distinct().withColumn("_has", F.lit(1))
    tx = t.train_transaction.select(KEY, LABEL).join(ids, KEY, "left")
    return tx.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("_has").alias("with_identity"),
        (F.count("_has") / F.count(F.lit(1))).alias("share"),
    )


IDENTITY_COVERAGE_BY_LABEL_SQL = """WITH ids AS (SELECT DISTINCT TransactionID FROM train_identity)
SELECT t.isFraud, CAST(count(*) AS BIGINT) AS n, CAST(count(ids.TransactionID) AS BIGINT) AS with_identity,
       count(ids.TransactionID) / count(*) AS share
FROM train_transaction t LEFT JOIN ids ON t.TransactionID = ids.TransactionID GROUP BY t.isFraud"""


def card_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, frauds, first and last time, and amount per card over the labelled period.

    Partial aggregation happens before the shuffle, so the hot card sends one
    partial row per map task, not its rows.
    """
    tx = tables(spark, folder).train_transaction
    return tx.groupBy(CARD).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(LABEL).cast("long")).alias("frauds"),
        F.min(TIME).alias("first_dt"),
        F.max(TIME).alias("last_dt"),
        F.sum(AMOUNT).alias("amount_total"),
    )


CARD_ACTIVITY_SUMMARY_SQL = """SELECT card1, CAST(count(*) AS BIGINT) AS n, CAST(sum(isFraud) AS BIGINT) AS frauds,
       min(TransactionDT) AS first_dt, max(TransactionDT) AS last_dt, sum(TransactionAmt) AS amount_total
FROM train_transaction GROUP BY card1"""


def top_fraud_cards(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` cards with the most fraud rows (ties: more rows, then smaller card)."""
    tx = tables(spark, folder).train_transaction
    per_card = tx.groupBy(CARD).agg(
        F.sum(F.col(LABEL).cast("long")).alias("frauds"), F.count(F.lit(1)).alias("n")
    )
    best = (
        per_card.filter(F.col("frauds") > 0)
        .orderBy(F.desc("frauds"), F.desc("n"), F.asc(CARD))
        .limit(top)
        .collect()
    )
    rows = [(i + 1, r[CARD], r["frauds"], r["n"], r["frauds"] / r["n"]) for i, r in enumerate(best)]
    return spark.createDataFrame(rows, "rank int, card1 bigint, frauds bigint, n bigint, fraud_rate double")


TOP_FRAUD_CARDS_SQL = """WITH c AS (SELECT card1, sum(isFraud) AS frauds, count(*) AS n FROM train_transaction GROUP BY card1),
r AS (SELECT row_number() OVER (ORDER BY frauds DESC, n DESC, card1) AS rank, * FROM c WHERE frauds > 0)
SELECT CAST(rank AS INTEGER) AS rank, card1, CAST(frauds AS BIGINT) AS frauds, CAST(n AS BIGINT) AS n,
       frauds / n AS fraud_rate
FROM r WHERE rank <= 20"""


# ---------------------------------------------------------------- approximate summaries

def approx_amount_quantiles(
    spark: SparkSession, folder: str, quantiles=(0.01, 0.25, 0.5, 0.75, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate amount quantiles for all and for fraud rows, with exact counts.

    ``percentile_approx`` keeps a bounded sketch per population (relative rank
    error about 1 / accuracy), so it runs at any input size.
    """
    tx = tables(spark, folder).train_transaction
    vals = profile.with_populations(tx.select(LABEL, AMOUNT), LABEL).filter(
        F.col(AMOUNT).isNotNull() & ~F.isnan(AMOUNT)
    )
    qs = list(quantiles)
    agg = vals.groupBy(profile.POPULATION).agg(
        F.percentile_approx(AMOUNT, F.array(*[F.lit(q) for q in qs]), accuracy).alias("v"),
        F.count(F.lit(1)).alias("n"),
    )
    qarr = F.array(*[F.lit(q) for q in qs])
    return agg.select(
        profile.POPULATION, F.explode(F.arrays_zip(qarr.alias("q"), F.col("v").alias("value"))).alias("z"), "n"
    ).select(profile.POPULATION, F.col("z.q").alias("q"), F.col("z.value").cast("double").alias("value"), "n")


def approx_distinct_cards(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Rows (exact) and distinct cards (HyperLogLog++, relative sd ``rsd``) per product, both periods."""
    t = tables(spark, folder)
    both = t.train_transaction.select(PRODUCT, CARD).unionByName(t.test_transaction.select(PRODUCT, CARD))
    return both.groupBy(PRODUCT).agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct(CARD, rsd).alias("cards")
    )


def email_domain_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate per purchaser e-mail domain after folding case and surrounding spaces.

    Delivered domains differ by case or a stray space ('MailHub.example',
    ' mailhub.example'); grouping them shows how much the variants split the
    signal.  One row per folded non-null domain: domain, variants (distinct
    raw spellings), n, frauds, fraud_rate.
    """
    tx = tables(spark, folder).train_transaction.filter(F.col("P_emaildomain").isNotNull())
    folded = tx.select(
        F.lower(F.trim(F.col("P_emaildomain"))).alias("domain"), F.col("P_emaildomain").alias("raw"), LABEL
    )
    # Counting per (domain, raw spelling) first keeps every group small before the second grouping.
    per_raw = folded.groupBy("domain", "raw").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(LABEL).cast("long")).alias("frauds")
    )
    return per_raw.groupBy("domain").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").alias("n"),
        F.sum("frauds").alias("frauds"),
        (F.sum("frauds") / F.sum("n")).alias("fraud_rate"),
    )


EMAIL_DOMAIN_VARIANTS_SQL = """SELECT lower(trim(P_emaildomain)) AS domain, CAST(count(DISTINCT P_emaildomain) AS BIGINT) AS variants,
       CAST(count(*) AS BIGINT) AS n, CAST(sum(isFraud) AS BIGINT) AS frauds, sum(isFraud) / count(*) AS fraud_rate
FROM train_transaction WHERE P_emaildomain IS NOT NULL GROUP BY 1"""
