"""Reporting jobs: gold mart, national views, intake statistics, the brief and checks."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import brief, marts
from tallyline.plans.layers import Layers
from tallyline.sources.tables import read_inputs

REGISTRY_COLUMNS = [
    "indicator_code", "indicator_name", "definition", "unit", "disagg_required",
    "data_source", "baseline", "target", "frequency", "owner",
]


def gold_mart(spark: SparkSession, tables: str) -> DataFrame:
    """Clean values summed by month, indicator and disaggregation, with progress."""
    return Layers(read_inputs(spark, tables)).gold


def national_summary(spark: SparkSession, tables: str) -> DataFrame:
    """National totals per month and registered indicator, with name and progress."""
    return Layers(read_inputs(spark, tables)).national_summary


def national_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly national actual, target and progress per indicator."""
    return marts.national_trend(Layers(read_inputs(spark, tables)).national_summary)


def intake_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Teams reporting, files received and raw rows per requested month."""
    inp = read_inputs(spark, tables)
    return marts.intake_stats(Layers(inp).raw_rows, inp.requests)


def clean_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted rows per requested month."""
    inp = read_inputs(spark, tables)
    return marts.clean_row_counts(Layers(inp).clean_rows, inp.requests)


def top_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """Top six indicators by progress to target in each month."""
    return marts.top_indicators(Layers(read_inputs(spark, tables)).national_summary)


def registry_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Registered indicators with and without accepted data in each requested month."""
    inp = read_inputs(spark, tables)
    return marts.registry_coverage(Layers(inp).clean_rows, inp.registry, inp.requests)


def brief_from_layers(lay: Layers) -> DataFrame:
    """The monthly brief lines for every requested month of a load.

    One pass over the validated rows counts them by team and file and by
    indicator; all lines follow from these counts.
    """
    late = marts.late_predicate(F.col("submitted_on"))
    clean = ~F.col("has_error")

    def issues(severity: str) -> Column:
        return F.sum(F.size(F.filter("issues", lambda i: i["severity"] == severity)))

    by_file, by_indicator = ["report_month", "team", "source_file"], ["report_month", "indicator_code"]
    counts = lay.annotated_rows.groupingSets([by_file, by_indicator], *by_file, "indicator_code").agg(
        F.grouping("team").alias("of_indicator"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(late).alias("flagged_rows"),
        issues("error").alias("error"),
        issues("warning").alias("warning"),
        F.sum(F.when(clean, F.col("value"))).alias("actual_value"),
    ).persist()
    files = counts.where("of_indicator = 0")
    gold = marts.with_targets(
        counts.where("of_indicator = 1 and clean_rows > 0")
        .select("report_month", "indicator_code", "actual_value",
                *[F.lit(None).cast("string").alias(c) for c in ("region", "gender", "age_band")]),
        lay.inputs.registry,
    )
    per_month = files.groupBy("report_month").agg(
        F.count_distinct("team").alias("teams_reporting"),
        F.count_distinct("source_file").alias("files_received"),
        *[F.sum(c).alias(c) for c in ("raw_rows", "clean_rows", "error", "warning")],
    )
    return brief.monthly_brief(
        months=marts.requested_months(lay.inputs.requests),
        intake=per_month.drop("clean_rows", "error", "warning"),
        clean_counts=per_month.select("report_month", "clean_rows"),
        issues=per_month.unpivot("report_month", ["error", "warning"], "severity", "n").where("n > 0"),
        late_teams=files.groupBy("report_month", "team").agg(F.sum("flagged_rows").alias("rows_submitted"))
        .where("rows_submitted > 0"),
        summary=marts.national_summary(gold, lay.inputs.registry),
    )


def monthly_brief(spark: SparkSession, tables: str) -> DataFrame:
    """The one-page monthly brief as numbered text lines, per requested month."""
    return brief_from_layers(Layers(read_inputs(spark, tables)))


def reconcile_frames(
    raw: DataFrame, clean: DataFrame, exceptions: DataFrame, gold: DataFrame, months: DataFrame
) -> DataFrame:
    """Per-month row counts of the layers, each counted on its own, and the total of gold.

    Rejected rows are those with an error in the exception log. Totals may
    differ by what adding doubles in another order changes. Clean rows are read
    once: their counts and sums per month are persisted, and give the total.
    """
    accepted = clean.groupBy("load_month").agg(
        F.count(F.lit(1)).alias("clean_rows"), F.sum("value").alias("clean_value")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    rejected = exceptions.where(F.col("severity") == "error").select(
        "load_month", "source_file", "row_ref"
    ).distinct()
    counts = months
    for layer, name in ((raw, "raw_rows"), (rejected, "rejected_rows")):
        per_month = layer.groupBy("load_month").agg(F.count(F.lit(1)).alias(name))
        counts = counts.join(per_month, "load_month", "left")
    month_rows = counts.join(accepted, "load_month", "left").select(
        "load_month",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("raw_rows", "clean_rows", "rejected_rows")],
        "clean_value",
        F.lit(None).cast("double").alias("gold_value"),
    ).withColumn("ok", F.col("raw_rows") == F.col("clean_rows") + F.col("rejected_rows"))
    totals = accepted.agg(F.sum("clean_value").alias("clean_value")).crossJoin(
        gold.agg(F.sum("actual_value").alias("gold_value"))
    )
    difference = F.abs(F.col("clean_value") - F.col("gold_value"))
    gold_row = totals.select(
        F.lit(None).cast("string").alias("load_month"),
        *[F.lit(None).cast("bigint").alias(c) for c in ("raw_rows", "clean_rows", "rejected_rows")],
        "clean_value",
        "gold_value",
        F.coalesce(difference <= F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(F.col("clean_value"))),
                   F.col("clean_value").isNull() & F.col("gold_value").isNull()).alias("ok"),
    )
    return month_rows.unionByName(gold_row)


def reconcile_layers(spark: SparkSession, tables: str) -> DataFrame:
    """Per month: raw = clean + rejected; overall: gold total = clean total."""
    inp = read_inputs(spark, tables)
    lay = Layers(inp)
    months = inp.requests.select("load_month").distinct()
    return reconcile_frames(lay.raw_rows, lay.clean_rows, lay.exceptions, lay.gold, months)


def _not_null(df: DataFrame, table: str, cols: list[str]) -> list[DataFrame]:
    out = []
    for c in cols:
        out.append(
            df.agg(F.count_if(F.col(c).isNull()).cast("bigint").alias("rows")).select(
                F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"),
                F.lit(c).alias("columns"), "rows",
            )
        )
    return out


def _key(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    repeated = df.groupBy(F.struct(*cols).alias("k")).count().where(F.col("count") > 1)
    return repeated.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(table).alias("table_name"), F.lit("key").alias("rule"),
        F.lit(", ".join(cols)).alias("columns"), "rows",
    )


def contract_frames(raw: DataFrame, clean: DataFrame, exc: DataFrame, registry: DataFrame,
                    gold: DataFrame) -> DataFrame:
    """Violations of the stored tables' not-null columns and keys (only non-zero rows)."""
    lineage = ["load_month", "source_file", "row_ref", "loaded_at"]
    parts = (
        _not_null(raw, "raw_submissions", lineage)
        + _not_null(clean, "clean_submissions", lineage)
        + _not_null(exc, "dq_exceptions", ["created_at"])
        + _not_null(registry, "dim_indicator_registry", ["indicator_code", "indicator_name"])
        + [_key(registry, "dim_indicator_registry", ["indicator_code"])]
        + _not_null(gold, "gold_indicator_mart", ["report_month", "indicator_code", "actual_value"])
        + [_key(gold, "gold_indicator_mart", marts.GOLD_KEYS)]
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("rows") > F.lit(0))


def contract_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Report not-null and key violations of the stored tables."""
    inp = read_inputs(spark, tables)
    lay = Layers(inp)
    return contract_frames(lay.raw_rows, lay.clean_rows, lay.exceptions, inp.registry, lay.gold)


def registry_restatement_for(spark: SparkSession, tables: str, changed_registry: DataFrame) -> DataFrame:
    """Gold restated under ``changed_registry`` from the clean rows accepted under the
    original registry (not revalidated), with a ``retired`` flag per code."""
    clean = Layers(read_inputs(spark, tables)).clean_rows
    return marts.restate_gold(clean, changed_registry)
