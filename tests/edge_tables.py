"""A small hand-made set of input tables with one file of awkward rows.

Everything here is made up for the tests: one CSV submission in folder
2025-12 whose header uses aliases and an extra column, a registry of five
indicators with zero and missing targets, and one load request.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

HEADER = ["month", "team", "indicator", "region", "gender", "age_group", "reported_value",
          "submission_date", "notes"]

# (cells..., note) in file order; the note column is dropped by conforming.
ROWS = [
    ["2025-12", "T1", "IND_1", "North", "Female", "15-19", "10", "2025-12-01", "plain"],
    ["2025-12", "T1", "IND_1", "Nrth", "Female", "15-19", "11", "2025/12/02", "duplicate after recoding"],
    ["2025-12", "T1", "IND_1", "", "Male", "20-24", "12", "2025-12-03", "no region"],
    ["2025-12", "T1", "IND_1", "", "Male", "20-24", "13", "2025-12-03", "null keys compare equal"],
    ["2025-12", "T1", "IND_2", "north", "Female", "25-29", "14", "2025-13-45", "case matters"],
    ["2025-12", "T1", "IND_2", "South", "Male", "25-29", "15", "01-12-2025", "bad date, not late"],
    ["2025-12", "T1", "IND_3", "East", "Female", "30-35", "16", "2025-12-5", "short date; zero target"],
    ["2025-12", "T1", "IND_4", "West", "Male", "30-35", "17", "", "no date; null target"],
    ["2025-12", "T1", "IND_5", "West", "Female", "15-19", "57", "2025-12-09", "outlier; rounding tie"],
    ["2025-12", "T1", "IND_9", "North", "Male", "15-19", "18", "2025-12-10", "unknown code"],
    ["2025-12", "T1", "IND_2", "East", "Male", "15-19", "abc", "2025-12-11", "two errors"],
    ["2025-12", "T1", "IND_2", "West", "Male", "15-19", "-3", "2025-12-12", "negative"],
    ["2025-12", "T1", "IND_2", "West", "Male", "15-19", "19", "2025-12-13", "duplicate of a rejected row"],
]

REGISTRY = [
    ("IND_1", "Indicator one", 1200.0),
    ("IND_2", "Indicator two", 600.0),
    ("IND_3", "Indicator three with zero target", 0.0),
    ("IND_4", "Indicator four with no target at all, and a name longer than fifty-two", None),
    ("IND_5", "Indicator five", 800.0),
]

REQUEST_TIME = dt.datetime(2026, 1, 6, 2, 0, 0, tzinfo=dt.timezone.utc)


def write_edge_tables(spark: SparkSession, folder: str) -> str:
    """Write the four input tables to ``folder`` and return it."""
    received = dt.datetime(2026, 1, 3, 9, 0, 0, tzinfo=dt.timezone.utc)
    spark.createDataFrame(
        [(1, "2025-12", "T1_submission_2025-12.csv", "csv", None, HEADER, received)],
        "file_id bigint, load_month string, source_file string, file_format string, "
        "sheet_name string, header array<string>, received_at timestamp",
    ).write.parquet(f"{folder}/submission_files.parquet")
    spark.createDataFrame(
        [(1, i, row) for i, row in enumerate(ROWS)],
        "file_id bigint, record_no bigint, cells array<string>",
    ).write.parquet(f"{folder}/submission_records.parquet")
    spark.createDataFrame(
        [(c, n, None, "count", "region", "test", 0.0, t, "monthly", "Unit") for c, n, t in REGISTRY],
        "indicator_code string, indicator_name string, definition string, unit string, "
        "disagg_required string, data_source string, baseline double, target double, "
        "frequency string, owner string",
    ).write.parquet(f"{folder}/indicator_registry.parquet")
    spark.createDataFrame(
        [(10, "2025-12", REQUEST_TIME, "schedule")],
        "run_id bigint, load_month string, requested_at timestamp, trigger string",
    ).write.parquet(f"{folder}/load_requests.parquet")
    return folder


def write_version_tables(spark: SparkSession, folder: str) -> str:
    """Input tables with file versions, late and unreadable files and several requests.

    All made up for the tests. Month 2025-12 has: version 1 of T1's file
    (received before the first request), version 2 (between the requests), an
    identical re-upload of version 2 (also before the second request), a
    workbook on another sheet, a header naming the month twice, and a file
    received after the last request. Month 2025-10 has a file but no request;
    month 2026-01 is requested without files.
    """
    def ts(day, hour=9):
        return dt.datetime(2026, 1, day, hour, 0, 0, tzinfo=dt.timezone.utc)

    name = "T1_submission_2025-12.csv"
    files = [
        (1, "2025-12", name, "csv", None, HEADER, ts(3)),
        (2, "2025-12", name, "csv", None, HEADER, ts(8)),
        (3, "2025-12", name, "csv", None, HEADER, ts(9)),
        (4, "2025-12", "T2_submission_2025-12.xlsx", "xlsx", "Sheet1", HEADER, ts(4)),
        (5, "2025-12", "T3_submission_2025-12.csv", "csv", None, HEADER + ["report_month"], ts(4)),
        (6, "2025-12", "T4_submission_2025-12.csv", "csv", None, HEADER, ts(25)),
        (7, "2025-10", "T5_submission_2025-10.csv", "csv", None, HEADER, ts(2)),
    ]
    spark.createDataFrame(
        files,
        "file_id bigint, load_month string, source_file string, file_format string, "
        "sheet_name string, header array<string>, received_at timestamp",
    ).write.parquet(f"{folder}/submission_files.parquet")
    second = [r[:6] + ["20", r[7], "v2"] for r in ROWS[:6]]
    records = (
        [(1, i, r) for i, r in enumerate(ROWS)]
        + [(2, i, r) for i, r in enumerate(second)]
        + [(3, i, r) for i, r in enumerate(second)]
        + [(f, i, r) for f in (4, 5, 6, 7) for i, r in enumerate(ROWS[:3])]
    )
    spark.createDataFrame(records, "file_id bigint, record_no bigint, cells array<string>").write.parquet(
        f"{folder}/submission_records.parquet")
    spark.createDataFrame(
        [(c, n, None, "count", "region", "test", 0.0, t, "monthly", "Unit") for c, n, t in REGISTRY],
        "indicator_code string, indicator_name string, definition string, unit string, "
        "disagg_required string, data_source string, baseline double, target double, "
        "frequency string, owner string",
    ).write.parquet(f"{folder}/indicator_registry.parquet")
    spark.createDataFrame(
        [(10, "2025-12", ts(6), "schedule"), (11, "2025-12", ts(20), "manual"),
         (12, "2026-01", ts(21), "schedule")],
        "run_id bigint, load_month string, requested_at timestamp, trigger string",
    ).write.parquet(f"{folder}/load_requests.parquet")
    return folder
