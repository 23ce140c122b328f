"""Queries about the input tables themselves: joins, stacking, sizes and columns.

They answer what the preparation step will see: how the identity join fans
out, how many rows each period has, which columns are numeric, how much of
each column is missing and how many levels each text column has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.columns import is_missing, is_numeric_type
from tabrisk.operators import profile
from tabrisk.operators.joins import PERIOD_FLAG, unstack_train_test as unstack
from tabrisk.operators.ordering import freeze, running_totals
from tabrisk.plans.common import JOIN_VIEW_COLUMNS, candidate_columns, joined_test, joined_train, stacked, stacked_sides, tables
from tabrisk.sources.tables import KEY, LABEL

IDENTITY_SELECT = "i.* EXCLUDE (TransactionID)"


def left_join_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled transactions with their identity attributes (left outer join on the key)."""
    return joined_train(tables(spark, folder), list(JOIN_VIEW_COLUMNS))


LEFT_JOIN_IDENTITY_SQL = f"""SELECT t.TransactionID, t.isFraud, t.TransactionDT, t.TransactionAmt, t.ProductCD, t.card1,
       {IDENTITY_SELECT}
FROM train_transaction t LEFT JOIN train_identity i ON t.TransactionID = i.TransactionID"""


def stack_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Joined train and test rows stacked by column name, with ``is_train``."""
    return stacked(tables(spark, folder), list(JOIN_VIEW_COLUMNS))


STACK_TRAIN_TEST_SQL = f"""SELECT t.TransactionID, t.isFraud, t.TransactionDT, t.TransactionAmt, t.ProductCD, t.card1,
       {IDENTITY_SELECT}, true AS is_train
FROM train_transaction t LEFT JOIN train_identity i ON t.TransactionID = i.TransactionID
UNION ALL
SELECT t.TransactionID, CAST(NULL AS INTEGER), t.TransactionDT, t.TransactionAmt, t.ProductCD, t.card1,
       {IDENTITY_SELECT}, false
FROM test_transaction t LEFT JOIN test_identity i ON t.TransactionID = i.TransactionID"""


def _fan_out(spark: SparkSession, transactions: DataFrame, identity: DataFrame, period: str) -> DataFrame:
    id_counts = identity.groupBy(KEY).agg(F.count(F.lit(1)).alias("m"))
    tx_keys = transactions.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"))
    both = tx_keys.join(id_counts, KEY, "full")
    # One grouped pass: keys with transactions count their rows under their match
    # count; keys with identity rows only count those rows under -1.
    orphan = F.col("rows").isNull()
    hist = both.groupBy(
        F.when(orphan, F.lit(-1)).otherwise(F.coalesce(F.col("m"), F.lit(0))).cast("int").alias("matches")
    ).agg(F.sum(F.when(orphan, F.col("m")).otherwise(F.col("rows"))).cast("long").alias("n"))
    # The orphan row is always present, with n = 0 when there are none.
    always = spark.createDataFrame([(-1,)], "matches int")
    hist = always.join(hist, "matches", "full").select("matches", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    return hist.select(F.lit(period).alias("period"), "matches", "n")


def identity_match_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction rows per number of identity matches, per period; -1 counts orphan identity rows.

    Both sides are reduced to one row per key before the (full outer) join, so
    repeated keys never multiply rows.
    """
    t = tables(spark, folder)
    return _fan_out(spark, t.train_transaction, t.train_identity, "train").unionByName(
        _fan_out(spark, t.test_transaction, t.test_identity, "test")
    )


def _fan_out_sql(tx: str, ident: str, period: str) -> str:
    return f"""SELECT '{period}' AS period, CAST(coalesce(c.m, 0) AS INTEGER) AS matches, CAST(count(*) AS BIGINT) AS n
FROM {tx} t LEFT JOIN (SELECT TransactionID, count(*) AS m FROM {ident} GROUP BY 1) c
  ON t.TransactionID = c.TransactionID GROUP BY 2
UNION ALL
SELECT '{period}', -1, CAST(count(*) AS BIGINT) FROM {ident} i
WHERE NOT EXISTS (SELECT 1 FROM {tx} t WHERE t.TransactionID = i.TransactionID)"""


IDENTITY_MATCH_HISTOGRAM_SQL = (
    _fan_out_sql("train_transaction", "train_identity", "train")
    + "\nUNION ALL\n"
    + _fan_out_sql("test_transaction", "test_identity", "test")
)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each input table and of the joined train and test data (six rows).

    The joined counts need no join of the rows: per key, transaction rows times
    max(1, identity rows), summed.
    """
    t = tables(spark, folder)
    parts = []
    for name, df in t.by_name().items():
        parts.append(df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table"), "n"))
    for name, tx, ident in (
        ("joined_train", t.train_transaction, t.train_identity),
        ("joined_test", t.test_transaction, t.test_identity),
    ):
        rows = tx.groupBy(KEY).agg(F.count(F.lit(1)).alias("r"))
        ids = ident.groupBy(KEY).agg(F.count(F.lit(1)).alias("m"))
        n = rows.join(ids, KEY, "left").agg(
            F.coalesce(F.sum(F.col("r") * F.greatest(F.coalesce(F.col("m"), F.lit(0)), F.lit(1))), F.lit(0)).alias("n")
        )
        parts.append(n.select(F.lit(name).alias("table"), F.col("n").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = """SELECT 'train_transaction' AS "table", CAST(count(*) AS BIGINT) AS n FROM train_transaction
UNION ALL SELECT 'test_transaction', count(*) FROM test_transaction
UNION ALL SELECT 'train_identity', count(*) FROM train_identity
UNION ALL SELECT 'test_identity', count(*) FROM test_identity
UNION ALL SELECT 'joined_train', count(*) FROM train_transaction t LEFT JOIN train_identity i ON t.TransactionID = i.TransactionID
UNION ALL SELECT 'joined_test', count(*) FROM test_transaction t LEFT JOIN test_identity i ON t.TransactionID = i.TransactionID"""


def unstack_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Recover each period from the stacked data: rows, distinct keys, labelled rows."""
    s = stacked(tables(spark, folder), [KEY, LABEL])
    train, test = unstack(s)

    def summary(df: DataFrame, period: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("n"),
            F.countDistinct(KEY).alias("ids"),
            F.count(LABEL).alias("labelled"),
        ).select(F.lit(period).alias("period"), "n", "ids", "labelled")

    return summary(train, "train").unionByName(summary(test, "test"))


UNSTACK_TRAIN_TEST_SQL = """SELECT 'train' AS period, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT t.TransactionID) AS BIGINT) AS ids,
       CAST(count(t.isFraud) AS BIGINT) AS labelled
FROM train_transaction t LEFT JOIN train_identity i ON t.TransactionID = i.TransactionID
UNION ALL
SELECT 'test', count(*), count(DISTINCT t.TransactionID), 0
FROM test_transaction t LEFT JOIN test_identity i ON t.TransactionID = i.TransactionID"""


# ---------------------------------------------------------------- columns

def _stacked_all(spark: SparkSession, folder: str) -> DataFrame:
    return stacked(tables(spark, folder))


def column_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric or categorical kind and position of every candidate column of the stacked data."""
    t = tables(spark, folder)
    train = joined_train(t)
    test = joined_test(t)
    s = stacked(t)
    train_types = {f.name: f.dataType for f in train.schema.fields}
    test_types = {f.name: f.dataType for f in test.schema.fields}
    rows = []
    for pos, c in enumerate(candidate_columns(s), start=1):
        kinds = [is_numeric_type(types[c]) for types in (train_types, test_types) if c in types]
        rows.append((c, "numeric" if all(kinds) else "categorical", pos))
    return spark.createDataFrame(rows, "column string, kind string, position int")


def null_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Share of null or NaN cells in each candidate column over stacked train and test rows."""
    transactions, identity = (profile.missing_fractions(part, candidate_columns(part)) for part in stacked_sides(tables(spark, folder)))
    return transactions.unionByName(identity)


def missing_rate_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Share of null or NaN cells per joined column, separately for each label value."""
    j = joined_train(tables(spark, folder))
    return profile.missing_fractions(j, candidate_columns(j), by=[LABEL]).select(
        "column", LABEL, "null_fraction"
    )


def category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct levels, null cells and longest value of every text candidate column.

    Exact distinct counts are computed as one grouped count over (column,
    value) pairs, so no single task holds a column's levels.
    """
    s = _stacked_all(spark, folder)
    text = [f.name for f in s.schema.fields if f.name in candidate_columns(s) and not is_numeric_type(f.dataType)]
    if not text:
        return spark.createDataFrame([], "column string, levels bigint, nulls bigint, longest int")
    pairs = s.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in text])
        ).alias("p")
    ).select("p.column", "p.value")
    per_value = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))
    return per_value.groupBy("column").agg(
        F.count("value").alias("levels"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("c"))), F.lit(0)).cast("long").alias("nulls"),
        F.max(F.length("value")).cast("int").alias("longest"),
    )


def train_test_category_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each level (null included) of the shared text columns in each period."""
    t = tables(spark, folder)
    test_cols = {f.name: f.dataType for f in t.test_transaction.schema.fields}
    text = [
        f.name
        for f in t.train_transaction.schema.fields
        if f.name in test_cols and not is_numeric_type(f.dataType) and not is_numeric_type(test_cols[f.name])
    ]

    def long(df: DataFrame, is_train: bool) -> DataFrame:
        return df.select(
            F.lit(is_train).alias("is_train"),
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in text])
            ).alias("p"),
        ).select("is_train", "p.column", "p.level")

    both = long(t.train_transaction, True).unionByName(long(t.test_transaction, False))
    counts = both.groupBy("column", "level").agg(
        F.count(F.when(F.col("is_train"), 1)).alias("train_n"), F.count(F.when(~F.col("is_train"), 1)).alias("test_n")
    )
    # Row totals per period are two numbers; they enter the plan as literals.
    train_rows = t.train_transaction.count()
    test_rows = t.test_transaction.count()

    def share(n: str, total: int):
        return (F.col(n) / F.lit(float(total))) if total else F.lit(0.0)

    return counts.select("column", "level", share("train_n", train_rows).alias("train_share"),
                         share("test_n", test_rows).alias("test_share"))


def numeric_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each numeric column's distribution moved between the periods: the greatest gap of its two distribution functions.

    Also the share of missing values per period.  The distance is null where a period has no value.  Rows are
    counted per column and value; one running sum over these counts, in order of column and value, gives all distribution functions.
    """
    both = stacked(tables(spark, folder))
    types = {f.name: f.dataType for f in both.schema}
    columns = [c for c in candidate_columns(both) if is_numeric_type(types[c])]
    values = [F.struct(F.lit(c).alias("column"), F.when(~is_missing(c, types[c]), F.col(c).cast("double")).alias("value")) for c in columns]
    cells = both.select(F.col(PERIOD_FLAG).alias("train"), F.explode(F.array(*values)).alias("cell")).select("train", "cell.*")
    per_period = [F.count(F.when(F.col("train") == own, 1)).alias(name) for own, name in ((True, "train"), (False, "test"))]
    counts = freeze(cells.groupBy("column", "value").agg(*per_period), "value-counts")

    present = F.col("value").isNotNull()
    sums = [F.sum(F.when(keep, F.col(c))).alias(f"{c}_{what}") for c in ("train", "test") for what, keep in (("rows", F.lit(True)), ("present", present))]
    periods = counts.groupBy("column").agg(*sums)
    totals = running_totals(counts.filter(present), ["column", "value"], ["train", "test"])
    # The columns before this one are part of the running sums.
    starts = totals.groupBy("column").agg(*[F.min(F.col(f"cum_{c}") - F.col(c)).alias(f"{c}_start") for c in ("train", "test")])
    about = F.broadcast(periods.join(starts, "column", "left"))  # a row for each column
    share = lambda c: F.try_divide(F.col(f"cum_{c}") - F.col(f"{c}_start"), F.col(f"{c}_present"))
    gaps = totals.join(about, "column").groupBy("column").agg(F.max(F.abs(share("train") - share("test"))).alias("distance"))
    missing = [(1 - F.try_divide(F.coalesce(f"{c}_present", F.lit(0)), f"{c}_rows")).alias(f"{c}_null_fraction") for c in ("train", "test")]
    return periods.select("column", *missing).join(F.broadcast(gaps), "column", "left")


# ---------------------------------------------------------------- SQL statements of the column queries
# Columns of the delivered tables, in table order, used to spell out the SQL.
TRANSACTION_COLUMNS = (
    "TransactionID isFraud TransactionDT TransactionAmt ProductCD card1 card2 card3 card4 card5 card6 "
    "addr1 addr2 dist1 dist2 P_emaildomain R_emaildomain C1 C2 C3 C4 C5 C6 D1 D2 D3 D4 "
    "M1 M2 M3 M4 M5 M6 V1 V2 V3 V4 V5 V6 V7 V8 V9 V10 V11 V12"
).split()
IDENTITY_COLUMNS = (
    "TransactionID id_01 id_02 id_05 id_06 id_11 id_12 id_15 id_19 id_20 id_30 id_31 id_33 "
    "id_35 id_36 id_37 id_38 DeviceType DeviceInfo"
).split()
TEXT_COLUMNS = set(
    "ProductCD card4 card6 P_emaildomain R_emaildomain M1 M2 M3 M4 M5 M6 "
    "id_12 id_15 id_30 id_31 id_33 id_35 id_36 id_37 id_38 DeviceType DeviceInfo".split()
)
CANDIDATES = [c for c in TRANSACTION_COLUMNS if c not in ("TransactionID", "isFraud")] + IDENTITY_COLUMNS[1:]

STACKED_CTE = """stacked AS (
  SELECT t.*, i.* EXCLUDE (TransactionID) FROM train_transaction t
    LEFT JOIN train_identity i ON t.TransactionID = i.TransactionID
  UNION ALL BY NAME
  SELECT t.*, i.* EXCLUDE (TransactionID) FROM test_transaction t
    LEFT JOIN test_identity i ON t.TransactionID = i.TransactionID
)"""
JOINED_CTE = """joined AS (
  SELECT t.*, i.* EXCLUDE (TransactionID) FROM train_transaction t
    LEFT JOIN train_identity i ON t.TransactionID = i.TransactionID
)"""


def _missing_sql(c: str) -> str:
    if c in TEXT_COLUMNS:
        return f'CASE WHEN "{c}" IS NULL THEN 1.0 ELSE 0.0 END'
    return f'CASE WHEN "{c}" IS NULL OR isnan("{c}") THEN 1.0 ELSE 0.0 END'


NULL_FRACTION_SQL = f"WITH {STACKED_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", avg({_missing_sql(c)}) AS null_fraction FROM stacked" for c in CANDIDATES
)

MISSING_RATE_BY_LABEL_SQL = f"WITH {JOINED_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", isFraud, avg({_missing_sql(c)}) AS null_fraction FROM joined GROUP BY isFraud"
    for c in CANDIDATES
)

COLUMN_KINDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{'categorical' if c in TEXT_COLUMNS else 'numeric'}' AS kind, "
    f"CAST({i} AS INTEGER) AS position"
    for i, c in enumerate(CANDIDATES, start=1)
)

CATEGORY_CARDINALITY_SQL = f"WITH {STACKED_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST(count(DISTINCT \"{c}\") AS BIGINT) AS levels, "
    f"CAST(count(*) - count(\"{c}\") AS BIGINT) AS nulls, CAST(max(length(\"{c}\")) AS INTEGER) AS longest "
    f"FROM stacked"
    for c in CANDIDATES
    if c in TEXT_COLUMNS
)

_DRIFT_COLUMNS = [c for c in TRANSACTION_COLUMNS if c in TEXT_COLUMNS]
TRAIN_TEST_CATEGORY_DRIFT_SQL = (
    "WITH l AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT true AS tr, '{c}' AS \"column\", \"{c}\" AS level FROM train_transaction "
        f"UNION ALL SELECT false, '{c}', \"{c}\" FROM test_transaction"
        for c in _DRIFT_COLUMNS
    )
    + """)
SELECT "column", level,
       count(*) FILTER (WHERE tr) / (SELECT count(*) FROM train_transaction) AS train_share,
       count(*) FILTER (WHERE NOT tr) / (SELECT count(*) FROM test_transaction) AS test_share
FROM l GROUP BY "column", level"""
)

NUMERIC_FEATURE_DRIFT_SQL = f"WITH {STACKED_CTE}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", avg({_missing_sql(c)}) FILTER (isFraud IS NOT NULL) AS train_null_fraction,
       avg({_missing_sql(c)}) FILTER (isFraud IS NULL) AS test_null_fraction,
       (SELECT max(abs(train_below / nullif(max_train, 0) - test_below / nullif(max_test, 0))) FROM (
          SELECT train_below, test_below, max(train_below) OVER () AS max_train, max(test_below) OVER () AS max_test FROM (
            SELECT sum(count(isFraud)) OVER (ORDER BY "{c}") AS train_below, sum(count(*) - count(isFraud)) OVER (ORDER BY "{c}") AS test_below
            FROM stacked WHERE "{c}" IS NOT NULL AND NOT isnan("{c}") GROUP BY "{c}"))) AS distance
FROM stacked"""
    for c in CANDIDATES
    if c not in TEXT_COLUMNS
)
