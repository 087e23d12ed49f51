"""Data-quality jobs: rule flags, the exception log, the clean layer and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import marts, quality
from tallyline.functions.text import ratio_half_up
from tallyline.plans.layers import Layers
from tallyline.sources.tables import read_inputs


def _rule(spark: SparkSession, tables: str, *names: str) -> DataFrame:
    inp = read_inputs(spark, tables)
    return quality.rule_issues(Layers(inp).standardized, inp.registry, list(names))


def dq_required(spark: SparkSession, tables: str) -> DataFrame:
    """Rows missing report month, team, indicator code (blank counts) or value."""
    return _rule(spark, tables, "required_report_month", "required_team",
                 "required_indicator_code", "required_value")


def dq_unknown_indicator(spark: SparkSession, tables: str) -> DataFrame:
    """Rows whose indicator code is NULL or not exactly a registry code."""
    return _rule(spark, tables, "unknown_indicator")


def dq_non_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Rows whose value is missing or not a plain decimal number."""
    return _rule(spark, tables, "non_numeric")


def dq_negative(spark: SparkSession, tables: str) -> DataFrame:
    """Rows with a value below zero."""
    return _rule(spark, tables, "negative")


def dq_missing_region(spark: SparkSession, tables: str) -> DataFrame:
    """Rows without a region (NULL or blank after trimming)."""
    return _rule(spark, tables, "missing_region")


def dq_invalid_region(spark: SparkSession, tables: str) -> DataFrame:
    """Rows whose region is present but not North, South, East or West."""
    return _rule(spark, tables, "invalid_region")


def dq_date_format(spark: SparkSession, tables: str) -> DataFrame:
    """Rows whose submission date is missing or not shaped YYYY-MM-DD."""
    return _rule(spark, tables, "date_format")


def dq_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Second and later rows of a file repeating the same six key columns."""
    return _rule(spark, tables, "duplicate")


def dq_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Values above their file's upper quartile fence (files with > 10 values)."""
    return _rule(spark, tables, "outlier")


def outlier_fences(spark: SparkSession, tables: str) -> DataFrame:
    """Each loaded file's exact quartiles and upper outlier fence."""
    return quality.outlier_fences(Layers(read_inputs(spark, tables)).standardized).drop("file_id")


def dq_exceptions(spark: SparkSession, tables: str) -> DataFrame:
    """The row-level exception log over all loaded files."""
    return Layers(read_inputs(spark, tables)).exceptions


def exception_ids(spark: SparkSession, tables: str) -> DataFrame:
    """The exception log with a stable id per issue."""
    return Layers(read_inputs(spark, tables)).exception_ids


def clean_submissions(spark: SparkSession, tables: str) -> DataFrame:
    """Clean layer: raw rows without any error (warnings do not reject)."""
    return Layers(read_inputs(spark, tables)).clean


def dq_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Issues per report month and severity."""
    return Layers(read_inputs(spark, tables)).dq_monthly


def severity_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Issues per severity for each report month, with the brief's order."""
    return marts.severity_counts(Layers(read_inputs(spark, tables)).dq_monthly)


def late_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Raw rows with missing or short submission dates per report month and team."""
    return Layers(read_inputs(spark, tables)).late_flags


def late_teams_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Per report month, teams with late-flagged rows."""
    return marts.late_teams_by_month(Layers(read_inputs(spark, tables)).late_flags)


def top_late_teams(spark: SparkSession, tables: str) -> DataFrame:
    """Top three teams by late-flagged rows in each month."""
    lay = Layers(read_inputs(spark, tables))
    return marts.top_late_teams(marts.late_teams_by_month(lay.late_flags))


def exception_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Issues by load month, team, field and issue text, with rows and files."""
    exc = Layers(read_inputs(spark, tables)).exceptions
    return exc.groupBy("load_month", "team", "field", "issue").agg(
        F.count(F.lit(1)).alias("issues"),
        F.count(F.lit(1)).alias("rows"),  # a row raises an issue once
        F.count_distinct("source_file").alias("files"),
    )


def team_quality_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Per (load month, team): rows sent, accepted, rejected, warned, late."""
    ann = Layers(read_inputs(spark, tables)).annotated
    late = marts.late_predicate(F.col("submitted_on"))
    return (
        ann.groupBy("load_month", "team")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(~F.col("has_error")).alias("clean_rows"),
            F.count_if(F.col("has_error")).alias("error_rows"),
            F.count_if(F.col("has_warning")).alias("warning_rows"),
            F.count_if(late).alias("late_rows"),
        )
        .select(
            "load_month", "team",
            *[F.col(c).cast("bigint").alias(c) for c in
              ("raw_rows", "clean_rows", "error_rows", "warning_rows", "late_rows")],
            ratio_half_up(F.col("clean_rows").cast("double"), F.col("raw_rows").cast("double"))
            .alias("accept_rate"),
        )
    )


def cross_file_key_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Clean-row keys that occur in two or more loaded files (summed by gold, not flagged)."""
    clean = Layers(read_inputs(spark, tables)).clean_rows
    keys = quality.DUPLICATE_KEYS
    return (
        clean.groupBy(*keys)
        .agg(
            F.count_distinct("load_month", "source_file").alias("files"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("value").alias("total_value"),
        )
        .where(F.col("files") >= F.lit(2))
        .select(*keys, F.col("files").cast("bigint"), F.col("rows").cast("bigint"), "total_value")
    )
