"""Each query equals its DuckDB reference SQL, as a multiset of rows."""

from __future__ import annotations

import pytest

import frames
from tallyline.plans import approx, reporting, validation
from tallyline.plans.expected_sql import expected_sql


@pytest.fixture(scope="module")
def sf001():
    return frames.data_dir("sf0.01")


def test_clean_rows_match_reference(spark, sf001):
    df = validation.clean_submissions(spark, sf001)
    cols = [c for c in df.columns if c != "id"]
    got = frames.spark_rows(df, cols)
    want = frames.duck_rows(frames.duck(sf001), expected_sql("clean_submissions_rows"), cols)
    assert got == want, frames.diff(got, want)


def test_approximate_intake_is_close(spark, sf001):
    exact = {r.report_month: r for r in reporting.intake_stats(spark, sf001).collect()}
    for r in approx.approx_teams_reporting(spark, sf001).collect():
        e = exact[r.report_month]
        assert r.raw_rows == e.raw_rows
        for c in ("teams_reporting", "files_received"):
            assert abs(r[c] - e[c]) <= 0.05 * e[c]
