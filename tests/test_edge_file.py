"""Hand-derived results for one file of awkward rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edge_tables import write_edge_tables
from tallyline.plans import loads, reporting, validation


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_edge_tables(spark, str(tmp_path_factory.mktemp("edge")))


def flagged(df):
    return sorted(r.row_ref for r in df.collect())


def test_rules_flag_the_expected_rows(spark, edge):
    assert flagged(validation.dq_required(spark, edge)) == [10]
    assert flagged(validation.dq_unknown_indicator(spark, edge)) == [9]
    assert flagged(validation.dq_non_numeric(spark, edge)) == [10]
    assert flagged(validation.dq_negative(spark, edge)) == [11]
    assert flagged(validation.dq_missing_region(spark, edge)) == [2, 3]
    assert flagged(validation.dq_invalid_region(spark, edge)) == [4]
    assert flagged(validation.dq_date_format(spark, edge)) == [5, 6, 7]
    assert flagged(validation.dq_duplicates(spark, edge)) == [1, 3, 12]
    assert flagged(validation.dq_outliers(spark, edge)) == [8]


def test_messages_and_fence(spark, edge):
    fences = validation.outlier_fences(spark, edge).first()
    assert (fences.n, fences.p25, fences.p75, fences.upper, fences.applies) == (12, 11.75, 17.25, 33.75, True)
    outlier = validation.dq_outliers(spark, edge).first()
    assert outlier.issue == "Potential outlier value: 57.0 (upper bound ~ 33.75)"
    invalid = validation.dq_invalid_region(spark, edge).first()
    assert invalid.issue == "Invalid region value: north"


def test_layer_counts(spark, edge):
    exc = validation.dq_exceptions(spark, edge)
    sev = {r.severity: r["count"] for r in exc.groupBy("severity").count().collect()}
    assert sev == {"error": 4, "warning": 10}
    assert validation.clean_submissions(spark, edge).count() == 10
    assert reporting.gold_mart(spark, edge).count() == 8
    late = validation.late_flags(spark, edge).collect()
    assert [(r.report_month, r.team, r.flagged_rows) for r in late] == [("2025-12", "T1", 2)]


def test_national_summary_and_rounding(spark, edge):
    rows = {r.indicator_code: (r.actual_value, r.progress_to_target)
            for r in reporting.national_summary(spark, edge).collect()}
    assert rows == {
        "IND_1": (46.0, 0.0383),
        "IND_2": (48.0, 0.08),
        "IND_3": (16.0, None),
        "IND_4": (17.0, None),
        "IND_5": (57.0, 0.0713),
    }


def test_brief_lines(spark, edge):
    lines = {(r.section, r.line_no): r.text for r in reporting.monthly_brief(spark, edge).collect()}
    assert lines[("intake", 1)] == "Teams reporting: 1 | Files received: 1"
    assert lines[("intake", 2)] == "Rows loaded — Raw: 13 | Clean: 10"
    assert lines[("quality", 1)] == "Error: 4"
    assert lines[("quality", 2)] == "Warning: 10"
    assert lines[("quality", 3)].startswith("Note: Some submissions")
    assert lines[("quality", 4)] == "- T1: 2 rows flagged"
    assert lines[("results", 1)] == "Top indicators by progress-to-target:"
    assert lines[("results", 2)].startswith("IND_2 — Indicator two | Actual: 48.0 | Target: 600.0 | Progress: 8.0%")
    ind4 = [t for t in lines.values() if t.startswith("IND_4")][0]
    assert "Target: nan | Progress: N/A" in ind4
    assert "IND_4 — " + "Indicator four with no target at all, and a name longer than fifty-two"[:52] + " |" in ind4


def test_exception_report_order(spark, edge):
    rows = loads.exceptions_report(spark, edge).orderBy("ord").collect()
    assert [r.ord for r in rows] == list(range(1, 15))
    keys = [(r.field, r.row_ref) for r in rows]
    assert keys[:4] == [("value", "10"), ("indicator_code", "9"), ("value", "10"), ("value", "11")]
    assert keys[-1] == ("value", "8")


def test_row_ids_are_unique(spark, edge):
    raw = validation.clean_submissions(spark, edge)
    assert raw.select("id").distinct().count() == raw.count()
    ids = validation.exception_ids(spark, edge)
    assert ids.select("id").distinct().count() == ids.count() == 14
    assert ids.where(F.col("id").isNull()).count() == 0
