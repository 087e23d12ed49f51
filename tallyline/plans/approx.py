"""Approximate rollups for fast dashboards and very large files.

All use mergeable sketches that aggregate partially on every executor:
``percentile_approx`` (rank error at most n / accuracy) and
``approx_count_distinct`` (HyperLogLog++).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import marts, quality
from tallyline.operators.quantiles import approx_quantiles
from tallyline.plans.layers import Layers
from tallyline.sources.tables import read_inputs

# Rank error bound of the quantile sketch: n / 10,000, well inside 1% of n.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (about 2.5 sigma < 5%).
DISTINCT_RSD = 0.01


def approx_outlier_fences(spark: SparkSession, tables: str) -> DataFrame:
    """Each loaded file's approximate quartiles and upper fence; ``n`` exact."""
    std = Layers(read_inputs(spark, tables)).standardized
    files = std.select("file_id", "load_month", "source_file").distinct()
    q = approx_quantiles(std, ["file_id"], "value", {"p25": 0.25, "p75": 0.75}, QUANTILE_ACCURACY)
    return files.join(q, "file_id", "left").select(
        "load_month",
        "source_file",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "p25",
        "p75",
        (F.col("p75") + F.lit(quality.FENCE_MULTIPLIER) * (F.col("p75") - F.col("p25"))).alias("upper"),
        (F.coalesce(F.col("n"), F.lit(0)) > F.lit(quality.FENCE_MIN_VALUES)).alias("applies"),
    )


def approx_teams_reporting(spark: SparkSession, tables: str) -> DataFrame:
    """Intake statistics with approximate distinct teams and files; raw rows exact."""
    inp = read_inputs(spark, tables)
    raw = Layers(inp).raw_rows
    stats = raw.groupBy("report_month").agg(
        F.approx_count_distinct("team", DISTINCT_RSD).alias("teams_reporting"),
        F.approx_count_distinct("source_file", DISTINCT_RSD).alias("files_received"),
        F.count(F.lit(1)).alias("raw_rows"),
    )
    return marts.requested_months(inp.requests).join(stats, "report_month", "left").select(
        "report_month",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("teams_reporting", "files_received", "raw_rows")],
    )


def approx_value_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of accepted values per month and indicator."""
    clean = Layers(read_inputs(spark, tables)).clean_rows
    return approx_quantiles(
        clean, ["report_month", "indicator_code"], "value", {"p50": 0.5, "p90": 0.9},
        QUANTILE_ACCURACY,
    )
