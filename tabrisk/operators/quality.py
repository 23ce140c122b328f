"""Delivery checks: quarantining rows that break basic rules, and removing repeated deliveries.

Both stay distributed when one key has very many copies: copies are counted
per (key, input partition) before any shuffle, so a hot key moves one count
per partition, and the repeat rows are then regenerated chunk by chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.sources.tables import AMOUNT, KEY, LABEL, TIME


def rule_violations(df: DataFrame, table: str, labelled: bool) -> DataFrame:
    """(table, TransactionID, reason) for every per-row rule a row breaks.

    null_id: no key; bad_label: a labelled row whose label is not 0 or 1;
    bad_amount: amount null, NaN or negative (0 is valid); bad_time: no time.
    """
    reasons = [
        F.when(F.col(KEY).isNull(), F.lit("null_id")),
        F.when(F.col(AMOUNT).isNull() | F.isnan(AMOUNT) | (F.col(AMOUNT) < 0), F.lit("bad_amount")),
        F.when(F.col(TIME).isNull(), F.lit("bad_time")),
    ]
    if labelled:
        reasons.insert(1, F.when(F.col(LABEL).isNull() | ~F.col(LABEL).isin(0, 1), F.lit("bad_label")))
    return (
        df.select(F.col(KEY), F.explode(F.filter(F.array(*reasons), lambda r: r.isNotNull())).alias("reason"))
        .select(F.lit(table).alias("table"), KEY, "reason")
    )


def repeat_rows(df: DataFrame, table: str) -> DataFrame:
    """(table, TransactionID, 'repeat') once for every copy of a key after its first.

    Copies are interchangeable, so which one counts as first does not matter:
    the chunk of the lowest input partition holding the key gives up one row.
    """
    chunks = (
        df.filter(F.col(KEY).isNotNull())
        .select(KEY, F.spark_partition_id().alias("_part"))
        .groupBy(KEY, "_part")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    first = chunks.groupBy(KEY).agg(F.min("_part").alias("_first"))
    extra = chunks.join(first, KEY).select(
        KEY, (F.col("_c") - F.when(F.col("_part") == F.col("_first"), 1).otherwise(0)).alias("_extra")
    )
    return (
        extra.filter(F.col("_extra") > 0)
        .select(KEY, F.explode(F.sequence(F.lit(1), F.col("_extra"))).alias("_i"))
        .select(F.lit(table).alias("table"), KEY, F.lit("repeat").alias("reason"))
    )


def dedupe(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key.  Rows with equal keys are copies, so any copy may stay.

    ``dropDuplicates`` runs as an aggregation with a map-side partial step, so
    a key with many copies is collapsed before the shuffle.
    """
    return df.dropDuplicates([key])


def clean_rows(df: DataFrame, labelled: bool) -> DataFrame:
    """Rows that break no rule: one copy per key, with a key, a valid label, amount and time."""
    ok = F.col(KEY).isNotNull() & F.col(TIME).isNotNull() & F.col(AMOUNT).isNotNull() & ~F.isnan(AMOUNT) & (
        F.col(AMOUNT) >= 0
    )
    if labelled:
        ok = ok & F.col(LABEL).isin(0, 1)
    return dedupe(df.filter(ok))
