"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, IntegralType

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(offset: Column | str) -> Column:
    """Hour of the day, 0 to 23, from an offset in seconds.

    ``pmod`` keeps negative offsets in range (-1 second is hour 23), where the
    plain ``%`` operator would return a negative remainder.
    """
    return F.pmod(F.floor(_col(offset) / SECONDS_PER_HOUR), F.lit(24)).cast("int")


def day_of_offset(offset: Column | str) -> Column:
    """Day number floor(offset / 86400) of an offset in seconds."""
    return F.floor(_col(offset) / SECONDS_PER_DAY).cast("bigint")


def log_amount(amount: Column | str) -> Column:
    """Natural log of an amount; null for 0, negative, null or NaN amounts."""
    a = _col(amount)
    return F.when(a.isNotNull() & ~F.isnan(a) & (a > 0), F.log(a))


def stand_in_score(amount: Column | str, product: Column | str) -> Column:
    """A fixed fraud score that needs no model, used to exercise metrics and sinks.

    least(floor(amount) + 40 for product 'K', 240) / 240: larger amounts and the
    'K' product score higher.  It has many ties and reaches exactly 0.5 and 1.
    """
    boost = F.when(_col(product) == F.lit("K"), F.lit(40)).otherwise(F.lit(0))
    return (F.least(F.floor(_col(amount)) + boost, F.lit(240)).cast("double") / F.lit(240.0))


def predicted_class(score: Column | str, threshold: float = 0.5) -> Column:
    """Class 1 when the probability is strictly above the threshold (0.5 gives 0)."""
    s = _col(score)
    return F.when(s > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def is_numeric_type(data_type: DataType) -> bool:
    """Integer, floating-point and decimal columns are numeric; all else is categorical."""
    return isinstance(data_type, (IntegralType, FloatType, DoubleType, DecimalType))


def is_missing(c: Column | str, data_type: DataType | None = None) -> Column:
    """Null, or NaN for floating-point columns: both count as a missing value."""
    col = _col(c)
    if isinstance(data_type, (FloatType, DoubleType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()
