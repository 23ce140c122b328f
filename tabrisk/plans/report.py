"""The exploratory report as one job: every summary table written under one folder.

Sections follow the usual first look at fraud data: class balance, the log
amount distribution (range, density histogram, kernel density) for all and
for fraud rows, product / device / card network / e-mail domain counts by
label, and the fraud rate and row count by hour of day.  The job returns an
index with one row per section: its name, row count and location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabrisk.plans import exploration as ex
from tabrisk.session import output_path

SECTIONS = (
    ("class_balance", ex.class_balance),
    ("log_amount_range", ex.log_amount_range),
    ("log_amount_density", ex.log_amount_density),
    ("log_amount_kde", ex.log_amount_kde),
    ("product_label_counts", ex.product_label_counts),
    ("device_type_counts", ex.device_type_counts),
    ("card_label_counts", ex.card_label_counts),
    ("top_email_domain_label_counts", ex.top_email_domain_label_counts),
    ("fraud_rate_by_hour", ex.fraud_rate_by_hour),
    ("hour_histogram", ex.hour_histogram),
)


def fraud_eda_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every section table under ``out`` and return (section, rows, path)."""
    out = out or output_path(spark, "fraud_eda_report", source=folder)
    index = []
    for order, (name, query) in enumerate(SECTIONS, start=1):
        path = f"{out}/{name}"
        query(spark, folder).write.mode("overwrite").parquet(path)
        index.append((order, name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "section_order int, section string, rows bigint, path string")
