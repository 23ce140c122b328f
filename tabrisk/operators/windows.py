"""Per-key rolling totals over a time offset, in time linear in the rows.

A range window adds up each row's whole span again, and sends every row of a
key to one task.  Here a row enters the total at its own time and leaves it
when its span has passed, so a running sum of these events gives every total.
All rows of a key leave again before the next key's first one enters.  The
running sum can therefore go over all keys at once, in range partitions that
split a hot key like any other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.operators.ordering import freeze, running_totals


def rolling_totals(df: DataFrame, key: str, time: str, amount: str, spans: Sequence[tuple[str, int]]) -> DataFrame:
    """Add ``n_<name>`` and ``amount_<name>`` for rows of the same key in [t - span, t).

    ``spans`` lists (name, seconds).  Rows at exactly the same time as the
    current row (including its own repeats) are not counted.  Amounts are
    summed exactly, to a millionth.  A row without a time has no totals.
    """
    money = F.coalesce(F.sum(F.col(amount).cast("decimal(28,6)")), F.lit(0)).cast("decimal(38,6)")
    moments = df.filter(F.col(time).isNotNull()).groupBy(F.col(key).alias("_key"), F.col(time).alias("_time"))
    moments = moments.agg(F.count(F.lit(1)).alias("_n"), money.alias("_amount"))

    def event(at, share) -> F.Column:
        """A change of the totals: ``share(name)`` times the moment's rows, for each span."""
        changes = [(F.col(f"_{what}") * share(name)).cast(kind).alias(f"{what}_{name}") for name, _ in spans for what, kind in (("n", "long"), ("amount", "decimal(38,6)"))]
        return F.struct(at.alias("_time"), *changes)

    enter = event(F.col("_time"), lambda name: F.lit(1))
    leave = [event(F.col("_time") + seconds, lambda name, own=own: F.lit(-1 if name == own else 0)) for own, seconds in spans]
    names = [f"{what}_{name}" for name, _ in spans for what in ("n", "amount")]
    events = moments.select("_key", F.posexplode(F.array(enter, *leave)).alias("_kind", "_event")).select("_key", "_kind", "_event.*")
    sums = [F.sum(c).cast("long" if c.startswith("n_") else "decimal(38,6)").alias(c) for c in names]
    changes = freeze(events.groupBy("_key", "_time").agg(F.min("_kind").alias("_kind"), *sums), "rolling")
    totals = running_totals(changes, ["_key", "_time"], names).filter("_kind = 0")
    before = [(F.col(f"cum_{c}") - F.col(c)).cast("long" if c.startswith("n_") else "double").alias(c) for c in names]
    found = totals.select("_key", "_time", *before)
    joined = df.join(found, df[key].eqNullSafe(found["_key"]) & (df[time] == found["_time"]), "left")
    return joined.drop("_key", "_time")
