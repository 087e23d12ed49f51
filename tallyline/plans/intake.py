"""Intake jobs: which files a load reads, how their headers map, and the raw layer.

Every function takes a Spark session and the folder of input tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.operators import headers, requests
from tallyline.operators.conform import STANDARDIZED_COLUMNS
from tallyline.operators.headers import STANDARD_COLUMNS
from tallyline.plans.layers import Layers
from tallyline.sources.tables import read_inputs


def file_status(spark: SparkSession, tables: str) -> DataFrame:
    """Every received file: loaded, or why not (no request, late, superseded,
    unreadable workbook sheet, conflicting header)."""
    lay = Layers(read_inputs(spark, tables))
    return lay.file_status.select(
        "file_id", "load_month", "source_file", "status", "effective_run_id"
    )


def header_conformance(spark: SparkSession, tables: str) -> DataFrame:
    """Per file: standard columns missing, header cells ignored, aliases used, conflicts."""
    return headers.header_conformance(read_inputs(spark, tables).files)


def conform_records(spark: SparkSession, tables: str) -> DataFrame:
    """Records of loaded files placed onto the eight standard columns (text)."""
    lay = Layers(read_inputs(spark, tables))
    return lay.conformed.select(
        "load_month", "source_file", "file_id", "row_ref", *STANDARD_COLUMNS
    )


def standardize_values(spark: SparkSession, tables: str) -> DataFrame:
    """Conformed rows with region recode, date separators, numeric values, load time."""
    lay = Layers(read_inputs(spark, tables))
    return lay.raw_rows.select(*STANDARDIZED_COLUMNS)


def raw_submissions(spark: SparkSession, tables: str) -> DataFrame:
    """Raw layer: every standardized row with a stable id, rejected rows included."""
    return Layers(read_inputs(spark, tables)).raw


def misfiled_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Rows whose own report month differs from the folder month they were loaded with."""
    raw = Layers(read_inputs(spark, tables)).raw_rows
    return (
        raw.where(
            F.col("report_month").isNotNull() & (F.col("report_month") != F.col("load_month"))
        )
        .groupBy("load_month", "report_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("source_file").alias("files"),
        )
    )


def duplicate_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Files that are byte-for-byte re-uploads of the version they replaced.

    Versions of a file name are ordered by arrival (then file id); each file is
    paired with its immediate predecessor. Headers are compared as arrays; the
    records of a pair are compared by one grouped aggregate keyed on
    (pair, record_no), so no file's records are gathered in one place.
    """
    inp = read_inputs(spark, tables)
    order = Window.partitionBy("load_month", "source_file").orderBy("received_at", "file_id")
    versions = inp.files.select(
        "file_id",
        "load_month",
        "source_file",
        "header",
        F.lag("file_id").over(order).alias("previous_file_id"),
        F.lag("header").over(order).alias("previous_header"),
    ).where(F.col("previous_file_id").isNotNull())
    pairs = versions.where(F.col("header") == F.col("previous_header")).select(
        "file_id", "previous_file_id", "load_month", "source_file"
    )
    link = pairs.select("file_id", "previous_file_id")
    current = inp.records.join(link.select("file_id"), "file_id").select(
        F.col("file_id").alias("pair"), "record_no", "cells", F.lit(0).alias("side")
    )
    previous = inp.records.join(
        link.select(F.col("previous_file_id").alias("file_id"), F.col("file_id").alias("pair")),
        "file_id",
    ).select("pair", "record_no", "cells", F.lit(1).alias("side"))
    per_record = (
        current.unionByName(previous)
        .groupBy("pair", "record_no")
        .agg(
            F.sum(F.when(F.col("side") == 0, 1).otherwise(0)).alias("a"),
            F.sum(F.when(F.col("side") == 1, 1).otherwise(0)).alias("b"),
            F.min("cells").alias("lo"),
            F.max("cells").alias("hi"),
        )
    )
    differing = per_record.where(
        (F.col("a") != 1) | (F.col("b") != 1) | (F.col("lo") != F.col("hi"))
    ).select(F.col("pair").alias("file_id")).distinct()
    return pairs.join(differing, "file_id", "left_anti").select(
        "file_id", "previous_file_id", "load_month", "source_file"
    )


def empty_month_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Load requests that find no submission file of their month by their time."""
    inp = read_inputs(spark, tables)
    return requests.empty_month_requests(inp.files, inp.requests)


def team_month_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per (team, month): files loaded and left out, rows loaded, last arrival."""
    inp = read_inputs(spark, tables)
    lay = Layers(inp)
    per_file_rows = inp.records.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_records"))
    status = lay.file_status.select("file_id", "load_month", "source_file", "status", "received_at")
    loaded = F.col("status") == F.lit(requests.STATUS_LOADED)
    return (
        status.join(per_file_rows, "file_id", "left")
        .withColumn("team", F.substring_index("source_file", "_submission_", 1))
        .groupBy("team", "load_month")
        .agg(
            F.count_if(loaded).cast("bigint").alias("loaded_files"),
            F.count_if(~loaded).cast("bigint").alias("other_files"),
            F.coalesce(F.sum(F.when(loaded, F.col("n_records"))), F.lit(0))
            .cast("bigint")
            .alias("rows"),
            F.max("received_at").alias("last_received_at"),
        )
    )
