"""Forward-looking views: target forecasts and the risk that a file carries errors.

Both are fitted on Spark: the forecast from per-indicator regression
aggregates (``regr_slope``/``regr_intercept``), the risk model with Spark ML
logistic regression over per-file features.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.operators import requests
from tallyline.plans.layers import Layers
from tallyline.sources.tables import read_inputs

# Months ahead to forecast, and the fewest months of history a fit needs.
FORECAST_HORIZON = 3
MIN_HISTORY = 3
MONTH_SHAPE = r"^[0-9]{4}-(0[1-9]|1[0-2])$"

# Share of the latest months held out to measure the risk model.
HOLDOUT_MONTHS = 3


def _month_index(month) -> F.Column:
    return F.substring(month, 1, 4).cast("int") * F.lit(12) + F.substring(month, 6, 2).cast("int") - F.lit(1)


def _index_month(index) -> F.Column:
    year = F.floor(index / F.lit(12)).cast("int")
    month = (index - year * F.lit(12) + F.lit(1)).cast("int")
    return F.format_string("%04d-%02d", year, month)


def progress_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Linear-trend forecast of each indicator's national monthly actual.

    Fits actual = a + b * month over the indicator's national history (well
    formed report months only) and projects the next ``FORECAST_HORIZON``
    months after its last one. ``forecast_progress`` is the projected actual
    over the target; ``meets_target`` tells whether it reaches 1.

    Columns: indicator_code, indicator_name, report_month, horizon,
    history_months, forecast_actual, target, forecast_progress, meets_target.
    """
    summary = Layers(read_inputs(spark, tables)).national_summary
    hist = summary.where(F.col("report_month").rlike(MONTH_SHAPE)).withColumn(
        "t", _month_index(F.col("report_month")).cast("double")
    )
    fits = (
        hist.groupBy("indicator_code", "indicator_name")
        .agg(
            F.count(F.lit(1)).alias("history_months"),
            F.regr_slope("actual_value", "t").alias("slope"),
            F.regr_intercept("actual_value", "t").alias("intercept"),
            F.avg("actual_value").alias("mean_actual"),
            F.max("t").alias("last_t"),
            F.max("target").alias("target"),
        )
        .where(F.col("history_months") >= F.lit(MIN_HISTORY))
    )
    horizons = F.explode(F.sequence(F.lit(1), F.lit(FORECAST_HORIZON)))
    ahead = fits.select("*", horizons.alias("horizon"))
    t_next = F.col("last_t") + F.col("horizon")
    forecast = F.greatest(
        F.lit(0.0),
        F.coalesce(F.col("intercept") + F.col("slope") * t_next, F.col("mean_actual")),
    )
    progress = F.when(
        F.col("target").isNotNull() & (F.col("target") != 0), F.round(forecast / F.col("target"), 4)
    )
    return ahead.select(
        "indicator_code",
        "indicator_name",
        _index_month(t_next.cast("int")).alias("report_month"),
        F.col("horizon").cast("bigint").alias("horizon"),
        F.col("history_months").cast("bigint").alias("history_months"),
        forecast.alias("forecast_actual"),
        "target",
        progress.alias("forecast_progress"),
        F.coalesce(progress >= F.lit(1.0), F.lit(False)).alias("meets_target"),
    )


FEATURES = ["team_error_rate", "team_history", "is_workbook", "aliased", "missing_cols",
            "ignored_cols", "padded_header", "log_records", "is_resubmission"]


def file_features(lay: Layers) -> DataFrame:
    """Per loaded file: header and size features, the team's error rate in earlier
    months, and the label (whether validation found any error)."""
    per_file_errors = lay.annotated_rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("has_error")).alias("error_rows")
    )
    files = lay.file_status.where(F.col("status") == F.lit(requests.STATUS_LOADED))
    team = F.substring_index("source_file", "_submission_", 1)
    base = (
        files.join(per_file_errors, "file_id", "left")
        .select(
            "file_id", "load_month", "source_file", team.alias("team"),
            (F.col("file_format") == F.lit("xlsx")).cast("double").alias("is_workbook"),
            F.col("aliased").cast("double").alias("aliased"),
            F.size("missing").cast("double").alias("missing_cols"),
            F.size("ignored").cast("double").alias("ignored_cols"),
            F.exists(F.arrays_zip("header", "stripped"),
                     lambda z: z["header"] != z["stripped"]).cast("double").alias("padded_header"),
            F.log1p(F.coalesce(F.col("n_rows"), F.lit(0))).alias("log_records"),
            F.coalesce(F.col("error_rows"), F.lit(0)).alias("error_rows"),
            F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows"),
        )
    )
    # Only versions received before a file tell that it is sent again.
    arrival = Window.partitionBy("load_month", "source_file").orderBy("received_at", "file_id")
    versions = lay.inputs.files.select("file_id", F.row_number().over(arrival).alias("version"))
    team_month = base.groupBy("team", "load_month").agg(
        F.sum("error_rows").alias("m_err"), F.sum("n_rows").alias("m_rows")
    )
    earlier = Window.partitionBy("team").orderBy("load_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    history = team_month.select(
        "team", "load_month",
        # A team may have sent only empty files so far.
        F.coalesce(F.try_divide(F.sum("m_err").over(earlier), F.sum("m_rows").over(earlier)), F.lit(0.0))
        .alias("team_error_rate"),
        F.count(F.lit(1)).over(earlier).cast("double").alias("team_history"),
    )
    return (
        base.join(history, ["team", "load_month"], "left")
        .join(versions, "file_id", "left")
        .withColumn("is_resubmission", (F.col("version") > F.lit(1)).cast("double"))
        .withColumn("label", (F.col("error_rows") > F.lit(0)).cast("double"))
        .fillna(0.0, subset=FEATURES)
    )


def file_rejection_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Score every loaded file's risk of carrying errors.

    A logistic regression is trained on files of all but the latest
    ``HOLDOUT_MONTHS`` load months and scores every file; ``split`` tells
    training from held-out files so accuracy can be measured on the latter.

    Columns: file_id, load_month, source_file, team, risk, predicted_error,
    had_error, split.
    """
    feats = file_features(Layers(read_inputs(spark, tables))).persist(StorageLevel.MEMORY_AND_DISK)
    months = feats.select("load_month").distinct()
    recent = months.orderBy(F.col("load_month").desc()).limit(HOLDOUT_MONTHS)
    feats = feats.join(recent.withColumn("held_out", F.lit(True)), "load_month", "left").withColumn(
        "split", F.when(F.col("held_out"), F.lit("holdout")).otherwise(F.lit("train"))
    )
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(feats.where(F.col("split") == "train"))
    fitted = model.stages[-1]
    score = F.lit(float(fitted.intercept))
    for name, weight in zip(FEATURES, fitted.coefficients.toArray().tolist()):
        score = score + F.col(name) * F.lit(weight)
    risk = F.lit(1.0) / (F.lit(1.0) + F.exp(-score))
    return feats.select(
        "file_id", "load_month", "source_file", "team",
        risk.alias("risk"),
        (risk >= F.lit(0.5)).alias("predicted_error"),
        (F.col("label") > 0).alias("had_error"),
        "split",
    )
