"""Physical plan checks: broadcasts, partial top-k, no Python in the row pipeline."""

from __future__ import annotations

import frames
from tallyline.operators.conform import stamp_rows
from tallyline.plans import reporting, validation


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_pipeline_stays_in_the_jvm(spark):
    tables = frames.data_dir("sf0.001")
    for df in (validation.dq_exceptions(spark, tables), reporting.gold_mart(spark, tables)):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_registry_join_is_broadcast(spark):
    plan = plan_text(reporting.gold_mart(spark, frames.data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "indicator_registry" in plan


def test_validation_never_shuffles_records_to_join_them_by_file(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if every table were large
    try:
        plan = plan_text(validation.dq_exceptions(spark, frames.data_dir("sf0.001")))
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin [file_id" in plan
    assert "SortMergeJoin [file_id" not in plan


def test_top_k_limits_before_the_shuffle(spark):
    tables = frames.data_dir("sf0.001")
    for df in (validation.top_late_teams(spark, tables), reporting.top_indicators(spark, tables)):
        df.collect()
        plan = plan_text(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(validation.dq_negative(spark, frames.data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "submission_records" in line and "ReadSchema" in line]
    assert scans and all("ReadSchema: struct<file_id:bigint,record_no:bigint,cells:array<string>>" in s
                          for s in scans)


def test_clean_rows_need_no_quartiles_or_duplicates(spark):
    from tallyline.plans.layers import Layers
    from tallyline.sources.tables import read_inputs

    plan = plan_text(Layers(read_inputs(spark, frames.data_dir("sf0.001"))).gold)
    assert "_repeated" not in plan and "p75" not in plan


def test_clean_rows_parse_each_number_once(spark):
    from tallyline.plans.layers import Layers
    from tallyline.sources.tables import read_inputs

    clean = Layers(read_inputs(spark, frames.data_dir("sf0.001"))).clean_rows
    assert clean._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def test_change_drivers_sum_the_clean_rows_once(spark):
    from tallyline.plans.figures import change_drivers

    clean = spark.createDataFrame(
        [("2025-11", "IND_1", "a.csv", "A", 1.0), ("2025-12", "IND_1", "a.csv", "A", 3.0)],
        "report_month string, indicator_code string, source_file string, team string, value double",
    )
    drivers = change_drivers(clean)
    leaves = drivers._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert {leaves.apply(i).nodeName() for i in range(leaves.size())} == {"InMemoryRelation"}
    assert [(r.report_month, r.change) for r in drivers.collect()] == [("2025-12", 2.0)]


def test_reconciliation_reports_a_damaged_layer(spark):
    from tallyline.plans.layers import Layers
    from tallyline.plans.reporting import reconcile_frames
    from tallyline.sources.tables import read_inputs

    inp = read_inputs(spark, frames.data_dir("sf0.001"))
    lay = Layers(inp)
    months = inp.requests.select("load_month").distinct()
    damaged = lay.clean_rows.where("load_month <> '2025-12'")
    rows = reconcile_frames(lay.raw_rows, damaged, lay.exceptions, lay.gold, months).collect()
    assert {r.load_month for r in rows if not r.ok} == {"2025-12", None}


def test_reconciliation_reads_clean_rows_once(spark):
    from tallyline.plans.reporting import reconcile_frames

    rows = spark.createDataFrame(
        [("2025-12", "a.csv", 0, 2.0), ("2025-12", "a.csv", 1, 3.0)],
        "load_month string, source_file string, row_ref bigint, value double",
    )
    issues = rows.limit(0).selectExpr("*", "'error' AS severity")
    gold = spark.createDataFrame([(5.0,)], "actual_value double")
    months = spark.createDataFrame([("2025-12",)], "load_month string")
    result = reconcile_frames(rows, rows, issues, gold, months)
    leaves = result._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert [leaves.apply(i).nodeName() for i in range(leaves.size())].count("InMemoryRelation") == 2
    assert {(r.load_month, r.clean_rows, r.clean_value, r.ok) for r in result.collect()} == {
        ("2025-12", 2, 5.0, True), (None, None, 5.0, True),
    }


def test_load_times_are_written_out_once_per_file(spark):
    rows = spark.range(3).withColumnRenamed("id", "file_id")
    loads = rows.selectExpr("file_id", "1L AS effective_run_id", "timestamp_seconds(file_id) AS requested_at")
    plan = stamp_rows(rows, loads)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("date_format")
