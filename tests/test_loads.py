"""Load jobs: reloads change nothing, a stopped load finishes by rerunning it, and a
broken registry stops the load before anything is written."""

from __future__ import annotations

import csv
import os
from dataclasses import replace

import pytest

import frames
from edge_tables import write_edge_tables
from tallyline.plans import loads, validation
from tallyline.sources.store import Store
from tallyline.sources.tables import read_inputs


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_edge_tables(spark, str(tmp_path_factory.mktemp("edge-loads")))


def stored(spark, root, name):
    df = Store(spark, root).read(name)
    return frames.spark_rows(df, sorted(df.columns))


def test_monthly_load_is_repeatable_and_matches_queries(spark, edge, scratch):
    root = os.path.join(scratch, "store")
    first = frames.spark_rows(loads.monthly_load(spark, edge, root), loads.SUMMARY_COLUMNS)
    raw1 = stored(spark, root, "raw_submissions")
    exc1 = stored(spark, root, "dq_exceptions")
    second = frames.spark_rows(loads.monthly_load(spark, edge, root), loads.SUMMARY_COLUMNS)
    assert first == second == [("2025-12", 1, 13, 10, 14, "loaded", "2026-01-06T02:00:00")]
    assert stored(spark, root, "raw_submissions") == raw1
    assert stored(spark, root, "dq_exceptions") == exc1
    clean = validation.clean_submissions(spark, edge)
    want = frames.spark_rows(clean, sorted(clean.columns))
    assert stored(spark, root, "clean_submissions") == want
    reports = os.path.join(root, "reports")
    assert [name for name in os.listdir(reports) if name[0] not in "._"] == ["exceptions_2025-12.csv"]
    with open(os.path.join(reports, "exceptions_2025-12.csv"), newline="", encoding="utf-8") as fh:
        written = list(csv.reader(fh))
    assert written[0] == ["report_month", "team", "indicator_code", "field", "issue", "severity",
                          "source_file", "row_ref", "created_at"]
    expected = loads.exceptions_report(spark, edge).orderBy("ord").collect()
    assert [r[:9] for r in written[1:]] == [
        [("" if r[c] is None else r[c]) for c in written[0]] for r in expected
    ]


def test_interrupted_load_finishes_on_rerun(spark, edge, scratch):
    whole = os.path.join(scratch, "whole")
    loads.monthly_load(spark, edge, whole).collect()
    resumed = os.path.join(scratch, "resumed")
    loads.resume_interrupted_load(spark, edge, resumed, stop_after_writes=2).collect()
    for name in ("raw_submissions", "clean_submissions", "dq_exceptions", "gold_indicator_mart"):
        assert stored(spark, resumed, name) == stored(spark, whole, name), name


def test_bad_registry_fails_before_writing(spark, edge, scratch):
    # A made-up registry that repeats a code.
    bad = os.path.join(scratch, "bad")
    for t in ("submission_files", "submission_records", "load_requests"):
        spark.read.parquet(f"{edge}/{t}.parquet").write.parquet(f"{bad}/{t}.parquet")
    reg = spark.read.parquet(f"{edge}/indicator_registry.parquet")
    reg.unionByName(reg.limit(1)).write.parquet(f"{bad}/indicator_registry.parquet")
    root = os.path.join(scratch, "never")
    with pytest.raises(loads.RegistryKeyError):
        loads.full_refresh(spark, bad, root)
    assert not os.path.exists(root)


def test_views_answer_parameterized_sql(spark, edge, scratch):
    from tallyline.plans.views import register_views

    root = os.path.join(scratch, "views")
    loads.monthly_load(spark, edge, root).collect()
    names = register_views(spark, root)
    assert "vw_indicator_summary_national" in names
    got = spark.sql(
        "SELECT indicator_code, progress_to_target FROM vw_indicator_summary_national "
        "WHERE report_month = :m AND indicator_code = :c", args={"m": "2025-12", "c": "IND_5"},
    ).collect()
    assert [(r.indicator_code, r.progress_to_target) for r in got] == [("IND_5", 0.0713)]


def test_loading_one_month_leaves_the_others(spark, scratch):
    tables = frames.data_dir("sf0.001")
    inp = read_inputs(spark, tables)
    store = Store(spark, os.path.join(scratch, "store"))
    loads.run_monthly_load(spark, inp, store)
    names = ("raw_submissions", "clean_submissions", "dq_exceptions", "gold_indicator_mart", "monthly_brief")
    before = {n: stored(spark, store.root, n) for n in names}
    # Without its files' records the reloaded month becomes empty.
    files = inp.files.where("load_month = '2025-12'").select("file_id")
    emptied = replace(inp, records=inp.records.join(files, "file_id", "left_anti"))
    summary = loads.load_one_month(spark, emptied, store, "2025-12").collect()
    assert [(r.load_month, r.raw_rows) for r in summary] == [("2025-12", 0)]
    for n in ("raw_submissions", "clean_submissions", "dq_exceptions"):
        column = sorted(store.read(n).columns).index("load_month")
        assert stored(spark, store.root, n) == [r for r in before[n] if r[column] != "2025-12"]
    column = sorted(store.read("monthly_brief").columns).index("report_month")
    now = stored(spark, store.root, "monthly_brief")
    assert [r for r in now if r[column] != "2025-12"] == [r for r in before["monthly_brief"] if r[column] != "2025-12"]
    with pytest.raises(FileNotFoundError):
        loads.load_one_month(spark, inp, store, "1999-01")
    assert stored(spark, store.root, "monthly_brief") == now


def test_an_empty_registry_stops_the_load(spark, edge):
    with pytest.raises(loads.RegistryKeyError):
        loads.check_registry(read_inputs(spark, edge).registry.limit(0))
