"""Load requests and the status of every received file.

A month folder is loaded as of its effective request: the latest request for
that month (ties go to the smallest run id). The load sees only files received
at or before the request time, keeps the latest version of each file name,
and quarantines unreadable workbooks and headers that map two cells onto one
standard column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.headers import HEADER_ALIASES, with_header_map

STATUS_NO_REQUEST = "no_request"
STATUS_LATE = "late"
STATUS_SUPERSEDED = "superseded"
STATUS_UNREADABLE = "unreadable"
STATUS_CONFLICT = "header_conflict"
STATUS_LOADED = "loaded"

# The workbook sheet that holds a submission.
SUBMISSION_SHEET = "submission"


def effective_requests(requests: DataFrame) -> DataFrame:
    """One row per load month: its latest request (ties: smallest run id).

    Columns: load_month, run_id, requested_at. A grouped aggregate, so a month
    with many requests never lands in one task as a whole.
    """
    latest = F.max(F.struct(F.col("requested_at"), (-F.col("run_id")).alias("neg_run")))
    return (
        requests.groupBy("load_month")
        .agg(latest.alias("m"))
        .select(
            "load_month",
            (-F.col("m.neg_run")).alias("run_id"),
            F.col("m.requested_at").alias("requested_at"),
        )
    )


def first_requests(requests: DataFrame) -> DataFrame:
    """One row per load month: its earliest request (ties: smallest run id)."""
    first = F.min(F.struct(F.col("requested_at"), F.col("run_id")))
    return (
        requests.groupBy("load_month")
        .agg(first.alias("m"))
        .select(
            "load_month",
            F.col("m.run_id").alias("run_id"),
            F.col("m.requested_at").alias("requested_at"),
        )
    )


def file_status_for(
    files: DataFrame, chosen: DataFrame, aliases: dict[str, str] = HEADER_ALIASES
) -> DataFrame:
    """Status of every file against the chosen requests of its month.

    ``chosen`` has load_month, run_id and requested_at. With one request per
    month this is the effective load; with several, every file of a month is
    judged once per request (used to replay requests in order).

    Returns the files with: header map columns, ``effective_run_id``,
    ``requested_at`` and ``status``.
    """
    mapped = with_header_map(files, aliases)
    judged = mapped.join(
        chosen.select(
            "load_month",
            F.col("run_id").alias("effective_run_id"),
            "requested_at",
        ),
        "load_month",
        "left",
    )
    version = F.struct(F.col("received_at"), F.col("file_id"))
    in_time = F.col("requested_at").isNotNull() & (F.col("received_at") <= F.col("requested_at"))
    group = ["effective_run_id", "load_month", "source_file"]
    winners = (
        judged.where(in_time)
        .groupBy(*group)
        .agg(F.max(version).alias("winner"))
    )
    judged = judged.join(winners, group, "left")
    status = (
        F.when(F.col("requested_at").isNull(), F.lit(STATUS_NO_REQUEST))
        .when(F.col("received_at") > F.col("requested_at"), F.lit(STATUS_LATE))
        .when(version != F.col("winner"), F.lit(STATUS_SUPERSEDED))
        .when(
            (F.col("file_format") == F.lit("xlsx"))
            & ~F.coalesce(F.col("sheet_name") == F.lit(SUBMISSION_SHEET), F.lit(False)),
            F.lit(STATUS_UNREADABLE),
        )
        .when(F.col("conflict"), F.lit(STATUS_CONFLICT))
        .otherwise(F.lit(STATUS_LOADED))
    )
    return judged.withColumn("status", status).drop("winner")


def file_status(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Every received file with its status against its month's effective request."""
    return file_status_for(files, effective_requests(requests))


def loaded_files(status: DataFrame) -> DataFrame:
    """Files the load reads, with header positions and the load time."""
    return status.where(F.col("status") == F.lit(STATUS_LOADED))


def empty_month_requests(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests that find no file of their month received by the request time.

    Only the earliest arrival per month matters, so files are reduced to one
    row per month by a partial aggregate before meeting the requests.
    """
    first_arrival = files.groupBy("load_month").agg(F.min("received_at").alias("first_received"))
    return (
        requests.join(first_arrival, "load_month", "left")
        .where(
            F.col("first_received").isNull() | (F.col("first_received") > F.col("requested_at"))
        )
        .select("run_id", "load_month", "requested_at")
    )
