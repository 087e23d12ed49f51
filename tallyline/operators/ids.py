"""Stable numeric ids for stored rows and logged issues.

A row's id holds the number of its load month and its place among the month's
records: ``offset(file) + row_ref``, where ``offset(file)`` is the number of
record positions taken by the month's files ordered before it. It depends on
the files received for the month alone: reloading the month, with or without
others, replaying requests or restarting a load gives every row the same id.

The running sum over files avoids a single-task window: a month's files are
spread over a fixed number of hash blocks; each block ranks its own files, and
only the block totals (a few hundred rows a month) are summed in order.

An issue's id is ``row_id * 16 + rule_no``: a row fires each rule at most once
and there are fewer than 16 rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ID_BLOCKS = 512
ISSUE_SLOTS = 16
# Room for the records of one month, for month numbers up to December 9999, and for others.
MONTH_RECORDS = 1 << 42
MONTHS = 10_000 * 12
OTHER_NAMES = (1 << 17) - MONTHS


def month_number(month: str) -> F.Column:
    """Months since year 0; folders that are not named YYYY-MM share the numbers beyond."""
    is_month = F.col(month).rlike("^[0-9]{4}-(0[1-9]|1[0-2])$")
    number = F.substring(month, 1, 4).try_cast("int") * 12 + F.substring(month, 6, 2).try_cast("int") - 1
    return F.when(is_month, number).otherwise(
        F.lit(MONTHS) + F.pmod(F.xxhash64(month), F.lit(OTHER_NAMES))
    ).cast("bigint")


def file_offsets(files: DataFrame, records: DataFrame, blocks: int = ID_BLOCKS) -> DataFrame:
    """(file_id, id_offset): first id of each received file's rows."""
    spans = records.groupBy("file_id").agg((F.max("record_no") + F.lit(1)).alias("span"))
    f = (
        files.select("file_id", month_number("load_month").alias("_month"))
        .join(spans, "file_id", "left")
        .withColumn("span", F.coalesce(F.col("span"), F.lit(0)).cast("bigint"))
        .withColumn("_block", F.pmod(F.xxhash64("file_id"), F.lit(blocks)))
    )
    before = Window.partitionBy("_month", "_block").orderBy("file_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = f.withColumn("_local", F.coalesce(F.sum("span").over(before), F.lit(0)))
    totals = f.groupBy("_month", "_block").agg(F.sum("span").alias("_total"))
    block_order = Window.partitionBy("_month").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = totals.select(
        "_month", "_block", F.coalesce(F.sum("_total").over(block_order), F.lit(0)).alias("_base")
    )
    return local.join(block_offsets, ["_month", "_block"]).select(
        "file_id",
        (F.col("_month") * F.lit(MONTH_RECORDS) + F.col("_base") + F.col("_local")).alias("id_offset"),
    )


def with_row_ids(rows: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add ``id`` to rows that carry ``file_id`` and ``row_ref``."""
    return rows.join(offsets, "file_id", "left").withColumn(
        "id", (F.col("id_offset") + F.col("row_ref")).cast("bigint")
    ).drop("id_offset")


def with_issue_ids(issues: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add ``id`` to logged issues that carry ``file_id``, ``row_ref`` and ``rule_no``."""
    return issues.join(offsets, "file_id", "left").withColumn(
        "id",
        ((F.col("id_offset") + F.col("row_ref")) * F.lit(ISSUE_SLOTS) + F.col("rule_no")).cast(
            "bigint"
        ),
    ).drop("id_offset")
