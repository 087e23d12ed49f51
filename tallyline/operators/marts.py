"""Gold mart, national views and the monthly rollups built on them.

All are grouped aggregates (partial aggregation before the shuffle) over the
clean, raw or exception layers; the registry joins in as a broadcast while it
is under the planner's size threshold. Progress is one month's actual over the
whole target, rounded half-up to four decimals, NULL when the target is NULL
or zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.text import ratio_half_up

GOLD_KEYS = ["report_month", "indicator_code", "region", "gender", "age_band"]
GOLD_COLUMNS = GOLD_KEYS + ["actual_value", "baseline", "target", "progress_to_target"]

# Ranked lines in the monthly brief.
TOP_INDICATORS = 6
TOP_LATE_TEAMS = 3


def gold_mart(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Clean values summed by month, indicator and disaggregation, with targets.

    Aggregates first and joins the registry after, so the join sees one row
    per gold cell instead of one per record.
    """
    return with_targets(clean.groupBy(*GOLD_KEYS).agg(F.sum("value").alias("actual_value")), registry)


def with_targets(sums: DataFrame, registry: DataFrame) -> DataFrame:
    """Gold rows from the sums of cells: baseline, target and progress of their indicator."""
    reg = registry.select("indicator_code", "baseline", "target")
    return sums.join(reg, "indicator_code", "left").select(
        *GOLD_KEYS,
        "actual_value",
        "baseline",
        "target",
        ratio_half_up(F.col("actual_value"), F.col("target")).alias("progress_to_target"),
    )


def national_summary(gold: DataFrame, registry: DataFrame) -> DataFrame:
    """Gold summed to national totals per month and registered indicator."""
    names = registry.select("indicator_code", "indicator_name")
    sums = (
        gold.join(names, "indicator_code", "inner")
        .groupBy("report_month", "indicator_code", "indicator_name")
        .agg(
            F.sum("actual_value").alias("actual_value"),
            F.max("baseline").alias("baseline"),
            F.max("target").alias("target"),
        )
    )
    return sums.select(
        "report_month",
        "indicator_code",
        "indicator_name",
        "actual_value",
        "baseline",
        "target",
        ratio_half_up(F.col("actual_value"), F.col("target")).alias("progress_to_target"),
    )


def national_trend(summary: DataFrame) -> DataFrame:
    """The national summary without baseline, for trend dashboards."""
    return summary.drop("baseline")


def requested_months(requests: DataFrame) -> DataFrame:
    """Distinct load months named by requests, as ``report_month``."""
    return requests.select(F.col("load_month").alias("report_month")).distinct()


def intake_stats(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Teams, files and raw rows per requested month taken as report month."""
    stats = raw.groupBy("report_month").agg(
        F.count_distinct("team").alias("teams_reporting"),
        F.count_distinct("source_file").alias("files_received"),
        F.count(F.lit(1)).alias("raw_rows"),
    )
    months = requested_months(requests)
    return months.join(stats, "report_month", "left").select(
        "report_month",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("teams_reporting", "files_received", "raw_rows")
        ],
    )


def clean_row_counts(clean: DataFrame, requests: DataFrame) -> DataFrame:
    """Accepted rows per requested month taken as report month."""
    counts = clean.groupBy("report_month").agg(F.count(F.lit(1)).alias("clean_rows"))
    months = requested_months(requests)
    return months.join(counts, "report_month", "left").select(
        "report_month", F.coalesce(F.col("clean_rows"), F.lit(0)).cast("bigint").alias("clean_rows")
    )


def late_predicate(submitted_on) -> F.Column:
    """A submission date that is missing or shorter than ten characters."""
    return F.coalesce(F.length(submitted_on) < F.lit(10), F.lit(True))


def late_flags(raw: DataFrame) -> DataFrame:
    """Raw rows with missing or short dates per (report month, team)."""
    return (
        raw.where(late_predicate(F.col("submitted_on")))
        .groupBy("report_month", "team")
        .agg(F.count(F.lit(1)).alias("flagged_rows"))
    )


def late_teams_by_month(flags: DataFrame) -> DataFrame:
    return flags.where(F.col("report_month").isNotNull()).select(
        "report_month", "team", F.col("flagged_rows").alias("rows_submitted")
    )


def dq_monthly(exc: DataFrame) -> DataFrame:
    """Issues per (report month, severity)."""
    return exc.groupBy("report_month", "severity").agg(F.count(F.lit(1)).alias("n"))


def severity_counts(monthly: DataFrame) -> DataFrame:
    """Per month, severities in alphabetical order with their position."""
    w = Window.partitionBy("report_month").orderBy("severity")
    return (
        monthly.where(F.col("report_month").isNotNull())
        .withColumn("pos", F.row_number().over(w).cast("bigint"))
        .select("report_month", "severity", "n", "pos")
    )


def top_indicators(summary: DataFrame, k: int = TOP_INDICATORS) -> DataFrame:
    """Per month, the first ``k`` indicators by progress (NULL last, ties by code)."""
    w = Window.partitionBy("report_month").orderBy(
        F.col("progress_to_target").desc_nulls_last(), F.col("indicator_code").asc()
    )
    return (
        summary.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .select(
            "report_month",
            F.col("rank").cast("bigint").alias("rank"),
            "indicator_code",
            "indicator_name",
            "actual_value",
            "target",
            "progress_to_target",
        )
    )


def top_late_teams(late_teams: DataFrame, k: int = TOP_LATE_TEAMS) -> DataFrame:
    """Per month, the first ``k`` teams by flagged rows (ties by team, NULL last)."""
    w = Window.partitionBy("report_month").orderBy(
        F.col("rows_submitted").desc(), F.col("team").asc_nulls_last()
    )
    return (
        late_teams.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .select("report_month", F.col("rank").cast("bigint").alias("rank"), "team", "rows_submitted")
    )


def registry_coverage(clean: DataFrame, registry: DataFrame, requests: DataFrame) -> DataFrame:
    """Every (requested month, registry code) with its accepted rows and teams.

    The grid is the product of two bounded dimensions, the requested months and
    the registry; the planner broadcasts them under its size threshold.
    """
    months = requested_months(requests)
    codes = registry.select("indicator_code").distinct()
    grid = codes.crossJoin(months)
    counts = clean.groupBy("report_month", "indicator_code").agg(
        F.count(F.lit(1)).alias("clean_rows"), F.count_distinct("team").alias("teams")
    )
    return grid.join(counts, ["report_month", "indicator_code"], "left").select(
        "report_month",
        "indicator_code",
        F.coalesce(F.col("clean_rows"), F.lit(0)).cast("bigint").alias("clean_rows"),
        F.coalesce(F.col("teams"), F.lit(0)).cast("bigint").alias("teams"),
        (F.coalesce(F.col("clean_rows"), F.lit(0)) > F.lit(0)).alias("reported"),
    )


def restate_gold(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Gold recomputed from already accepted rows against a changed registry.

    Rows are not revalidated: a code no longer registered keeps its gold cells
    with NULL baseline, target and progress and is marked ``retired``; the
    national views (inner join to the registry) then leave it out.
    """
    codes = registry.select("indicator_code").distinct().withColumn("_registered", F.lit(True))
    return (
        gold_mart(clean, registry)
        .join(codes, "indicator_code", "left")
        .select(*GOLD_COLUMNS, F.col("_registered").isNull().alias("retired"))
    )
