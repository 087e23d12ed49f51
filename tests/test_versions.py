"""File versions, quarantined files and several requests per month."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import frames
from edge_tables import write_version_tables
from tallyline.plans import intake, loads, reporting
from tallyline.sources.store import Store


@pytest.fixture(scope="module")
def versions(spark, tmp_path_factory):
    return write_version_tables(spark, str(tmp_path_factory.mktemp("versions")))


def test_file_status(spark, versions):
    got = {r.file_id: (r.status, r.effective_run_id) for r in intake.file_status(spark, versions).collect()}
    assert got == {
        1: ("superseded", 11), 2: ("superseded", 11), 3: ("loaded", 11),
        4: ("unreadable", 11), 5: ("header_conflict", 11), 6: ("late", 11),
        7: ("no_request", None),
    }


def test_duplicate_uploads_and_empty_requests(spark, versions):
    dup = [(r.file_id, r.previous_file_id) for r in intake.duplicate_uploads(spark, versions).collect()]
    assert dup == [(3, 2)]
    empty = [r.run_id for r in intake.empty_month_requests(spark, versions).collect()]
    assert empty == [12]


def test_monthly_load_summary(spark, versions, scratch):
    rows = {r.load_month: r for r in loads.monthly_load(spark, versions, os.path.join(scratch, "s")).collect()}
    assert set(rows) == {"2025-12", "2026-01"}
    assert (rows["2025-12"].files_read, rows["2025-12"].raw_rows, rows["2025-12"].status) == (1, 6, "loaded")
    assert (rows["2026-01"].files_read, rows["2026-01"].raw_rows, rows["2026-01"].status) == (0, 0, "no_files")
    assert rows["2025-12"].loaded_at == "2026-01-20T09:00:00"


def test_replay_ends_like_monthly_load(spark, versions, scratch):
    whole = os.path.join(scratch, "whole")
    loads.monthly_load(spark, versions, whole).collect()
    replay_root = os.path.join(scratch, "replay")
    replay = {r.run_id: r for r in loads.replay_load_requests(spark, versions, replay_root).collect()}
    assert (replay[10].files_read, replay[10].raw_rows, replay[10].status) == (1, 13, "loaded")
    assert (replay[11].files_read, replay[11].raw_rows, replay[11].status) == (1, 6, "loaded")
    assert replay[12].status == "no_files"
    for name in ("raw_submissions", "clean_submissions", "dq_exceptions", "gold_indicator_mart"):
        a = Store(spark, whole).read(name)
        b = Store(spark, replay_root).read(name)
        cols = sorted(a.columns)
        assert frames.spark_rows(a, cols) == frames.spark_rows(b, cols), name


def test_gold_month_merge_equals_gold(spark, versions, scratch):
    merged = loads.gold_month_merge(spark, versions, os.path.join(scratch, "m"))
    gold = reporting.gold_mart(spark, versions)
    cols = gold.columns
    assert frames.spark_rows(merged, cols) == frames.spark_rows(gold, cols)
    assert gold.where(F.col("report_month") == "2025-12").count() > 0


def test_brief_for_a_month_without_rows(spark, versions):
    lines = {(r.report_month, r.section, r.line_no): r.text
             for r in reporting.monthly_brief(spark, versions).collect()}
    assert lines[("2026-01", "intake", 1)] == "Teams reporting: 0 | Files received: 0"
    assert lines[("2026-01", "intake", 2)] == "Rows loaded — Raw: 0 | Clean: 0"
    assert lines[("2026-01", "quality", 1)] == "No exceptions recorded for this month."
    assert lines[("2026-01", "results", 1)] == "Top indicators by progress-to-target:"
    assert lines[("2026-01", "results", 2)] == "No summary rows available."
    assert not any(k[0] == "2026-01" and k[1] == "quality" and k[2] > 1 for k in lines)
