"""Stored tables and reporting views as SQL temp views, for ad-hoc and parameterized SQL.

After ``register_views(spark, store_root)``:

    spark.sql("SELECT * FROM vw_indicator_summary_national WHERE report_month = :m",
              args={"m": "2025-12"})

The views are DataFrame plans over the stored tables, not materialized
copies, so they always reflect the last load.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyline.operators import marts
from tallyline.sources.store import Store

STORED_TABLES = [
    "raw_submissions", "clean_submissions", "dq_exceptions", "gold_indicator_mart",
    "dim_indicator_registry", "monthly_brief",
]


def register_views(spark: SparkSession, store_root: str) -> list[str]:
    """Register every stored table and the four reporting views; return their names."""
    store = Store(spark, store_root)
    names = []
    frames = {name: store.read(name) for name in STORED_TABLES}
    for name, df in frames.items():
        if df is not None:
            df.createOrReplaceTempView(name)
            names.append(name)
    gold, registry = frames["gold_indicator_mart"], frames["dim_indicator_registry"]
    views = {}
    if gold is not None and registry is not None:
        summary = marts.national_summary(gold, registry)
        views["vw_indicator_summary_national"] = summary
        views["vw_indicator_trend_national"] = marts.national_trend(summary)
    if frames["dq_exceptions"] is not None:
        views["vw_dq_exceptions_monthly"] = marts.dq_monthly(frames["dq_exceptions"])
    if frames["raw_submissions"] is not None:
        views["vw_late_reporting_flags"] = marts.late_flags(frames["raw_submissions"])
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names
