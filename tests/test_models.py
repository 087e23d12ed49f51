"""Forecast against a brute-force least-squares fit; the risk model's scoring and split."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

import frames
from edge_tables import write_edge_tables
from tallyline.plans import models, reporting
from tallyline.plans.layers import Layers
from tallyline.sources.tables import read_inputs


def test_forecast_matches_least_squares(spark):
    tables = frames.data_dir("sf0.001")
    summary = reporting.national_summary(spark, tables).collect()
    got = {(r.indicator_code, r.horizon): r for r in models.progress_forecast(spark, tables).collect()}
    history = {}
    for r in summary:
        if len(r.report_month) == 7 and r.report_month[4] == "-" and r.report_month[:4].isdigit():
            month = int(r.report_month[5:])
            if 1 <= month <= 12:
                t = int(r.report_month[:4]) * 12 + month - 1
                history.setdefault(r.indicator_code, []).append((t, r.actual_value, r.target))
    checked = 0
    for code, points in history.items():
        if len(points) < models.MIN_HISTORY:
            assert (code, 1) not in got
            continue
        t = np.array([p[0] for p in points], dtype=float)
        y = np.array([p[1] for p in points], dtype=float)
        if np.ptp(t) == 0:
            continue
        slope, intercept = np.polyfit(t, y, 1)
        for h in range(1, models.FORECAST_HORIZON + 1):
            want = max(0.0, intercept + slope * (t.max() + h))
            assert abs(got[(code, h)].forecast_actual - want) <= 1e-6 * max(1.0, abs(want))
            checked += 1
    assert checked > 0


def test_risk_scores_every_loaded_file_once(spark):
    tables = frames.data_dir("sf0.01")
    rows = models.file_rejection_risk(spark, tables).collect()
    ids = [r.file_id for r in rows]
    assert len(ids) == len(set(ids)) > 0
    assert all(0.0 <= r.risk <= 1.0 for r in rows)
    months = sorted({r.load_month for r in rows})
    held = {r.load_month for r in rows if r.split == "holdout"}
    assert held == set(months[-models.HOLDOUT_MONTHS:])
    holdout = [r for r in rows if r.split == "holdout"]
    accuracy = sum(r.predicted_error == r.had_error for r in holdout) / len(holdout)
    base = sum(r.had_error for r in holdout) / len(holdout)
    right = [r.risk for r in holdout if r.had_error]
    wrong = [r.risk for r in holdout if not r.had_error]
    auc = sum((a > b) + (a == b) / 2 for a in right for b in wrong) / (len(right) * len(wrong))
    print("accuracy", accuracy, "base", base, "auc", auc)
    assert accuracy > base


def test_a_team_that_sent_only_empty_files_has_no_errors_so_far(spark, scratch):
    inp = read_inputs(spark, write_edge_tables(spark, scratch))
    earlier = {"load_month": F.lit("2025-11"), "source_file": F.lit("T1_submission_2025-11.csv")}
    empty = inp.files.withColumns({"file_id": F.lit(2).cast("long"), **earlier})
    request = inp.requests.withColumns({"run_id": F.lit(9).cast("long"), "load_month": F.lit("2025-11")})
    lay = Layers(replace(inp, files=inp.files.union(empty), requests=inp.requests.union(request)))
    rows = {r.load_month: r for r in models.file_features(lay).collect()}
    assert (rows["2025-11"].n_rows, rows["2025-12"].n_rows) == (0, 13)
    assert (rows["2025-12"].team_error_rate, rows["2025-12"].team_history) == (0.0, 1.0)
