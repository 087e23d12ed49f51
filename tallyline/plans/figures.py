"""Jobs that explain the published figures: quarterly tables, how much of a figure
rests on doubtful rows, who moved it since the month before, whose report is
missing, and how figures differ from a store that files rows by report month.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.text import blank, ratio_half_up
from tallyline.operators import quality, requests
from tallyline.plans.history import CALENDAR_MONTH, same_number
from tallyline.plans.layers import Layers
from tallyline.sources.tables import Inputs, read_inputs

DIMENSIONS = ["region", "gender", "age_band"]


def sender() -> Column:
    """Who sent a file, by its name; rows may name another team."""
    return F.substring_index("source_file", "_submission_", 1)


def quarterly_tables(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Totals per quarter and indicator, with breakdowns by every choice of dimensions.

    Rows are summed to the finest breakdown first; the others are made from
    those sums. A quarter's months are kept as bits, so they can be merged too.
    """
    month = F.substring("report_month", 6, 2).cast("int") - 1
    keys = ["quarter", "indicator_code"]
    finest = (
        clean.where(F.col("report_month").rlike(CALENDAR_MONTH))
        .groupBy(
            F.concat(F.substring("report_month", 1, 4), F.lit("-Q"), F.floor(month / 3) + 1).alias("quarter"),
            "indicator_code",
            *[F.when(~blank(F.col(d)), F.col(d)).alias(d) for d in DIMENSIONS],
        )
        .agg(F.sum("value").alias("value"), F.bit_or(F.expr(
            "shiftleft(1, (cast(substring(report_month, 6, 2) as int) - 1) % 3)")).alias("months"))
    )
    choices = [[d for i, d in enumerate(DIMENSIONS) if n >> i & 1] for n in range(2 ** len(DIMENSIONS))]
    named = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS])
    totals = finest.groupingSets([[*keys, *c] for c in choices], *keys, *DIMENSIONS).agg(
        named.alias("breakdown"),
        F.sum("value").alias("actual_value"),
        F.bit_count(F.bit_or("months")).cast("bigint").alias("months"),
    )
    return totals.join(registry.select("indicator_code", "indicator_name", "target"), "indicator_code").select(
        *keys, F.when(F.col("breakdown") == "", "total").otherwise(F.col("breakdown")).alias("breakdown"),
        *DIMENSIONS, "indicator_name", "actual_value", "months", "target",
        ratio_half_up(F.col("actual_value"), F.col("target")).alias("progress_to_target"),
    )


def quarterly_report(spark: SparkSession, tables: str) -> DataFrame:
    """National totals per quarter, alone and broken down by region, gender and age band."""
    inp = read_inputs(spark, tables)
    return quarterly_tables(Layers(inp).clean_rows, inp.registry)


def reliability(annotated: DataFrame, registry: DataFrame) -> DataFrame:
    """National figures with the parts that rest on duplicates, outliers and overlaps.

    Rows are summed per record key first. Whether a key comes from several files
    is known there, so overlaps need no join back to the rows.
    """
    def flagged(field: str, issue: str) -> Column:
        return F.exists("issues", lambda i: (i["field"] == field) & i["issue"].startswith(issue))

    duplicate, outlier = flagged("record", quality.DUPLICATE), flagged("value", quality.OUTLIER)

    def part(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("value")).otherwise(0.0)).alias(name)

    per_key = annotated.where(~F.col("has_error")).groupBy(*quality.DUPLICATE_KEYS).agg(
        F.sum("value").alias("value"), part(duplicate, "duplicate"), part(outlier, "outlier"),
        part(~duplicate & ~outlier, "unmarked"), (F.min("file_id") < F.max("file_id")).alias("overlaps"),
    )
    figures = per_key.groupBy("report_month", "indicator_code").agg(
        F.sum("value").alias("actual_value"),
        F.sum("duplicate").alias("duplicate_value"),
        F.sum("outlier").alias("outlier_value"),
        part(F.col("overlaps"), "overlap_value"),
        F.sum(F.when(~F.col("overlaps"), F.col("unmarked")).otherwise(0.0)).alias("undoubted_value"),
    )
    target = F.col("target")
    return figures.join(registry.select("indicator_code", "target"), "indicator_code").select(
        "report_month", "indicator_code", "actual_value", "duplicate_value", "outlier_value",
        "overlap_value", "undoubted_value", "target",
        ratio_half_up(F.col("actual_value"), target).alias("progress_to_target"),
        ratio_half_up(F.col("undoubted_value"), target).alias("undoubted_progress"),
    )


def figure_reliability(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each national figure rests on rows that validation or overlaps cast doubt on."""
    inp = read_inputs(spark, tables)
    return reliability(Layers(inp).annotated_rows, inp.registry)


def change_drivers(clean: DataFrame) -> DataFrame:
    """Each sender's part in the change of a national figure since the month before.

    The senders' sums are read many times and therefore persisted.
    """
    sums = (
        clean.where(F.col("report_month").rlike(CALENDAR_MONTH))
        .groupBy("report_month", "indicator_code", sender().alias("sender"))
        .agg(F.sum("value").alias("value"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    next_month = F.date_format(F.add_months(F.concat("report_month", F.lit("-01")).try_cast("date"), 1), "yyyy-MM")
    both = sums.withColumn("previous_value", F.lit(None).cast("double")).unionByName(sums.select(
        next_month.alias("report_month"), "indicator_code", "sender",
        F.lit(None).cast("double").alias("value"), F.col("value").alias("previous_value"),
    ))
    compared = both.groupBy("report_month").agg(
        F.count("value").alias("now"), F.count("previous_value").alias("before")
    ).where("now > 0 and before > 0").select("report_month")
    of_sender = Window.partitionBy("report_month", "sender")
    now, before = F.coalesce("value", F.lit(0.0)), F.coalesce("previous_value", F.lit(0.0))
    drivers = (
        both.join(compared, "report_month", "left_semi").groupBy("report_month", "indicator_code", "sender")
        .agg(F.max("value").alias("value"), F.max("previous_value").alias("previous_value"))
        .withColumn("change", F.when(same_number(now, before), 0.0).otherwise(now - before))
        .withColumn("reported", F.count("value").over(of_sender) > 0)
        .withColumn("reported_before", F.count("previous_value").over(of_sender) > 0)
    )
    national = drivers.groupBy("report_month", "indicator_code").agg(F.sum("change").alias("national_change"))
    return drivers.join(national, ["report_month", "indicator_code"]).select(
        "report_month", "indicator_code", "sender", "value", "previous_value", "change",
        "reported", "reported_before", "national_change",
    )


def monthly_change_drivers(spark: SparkSession, tables: str) -> DataFrame:
    """Which senders moved each national figure since the month before, and by how much."""
    return change_drivers(Layers(read_inputs(spark, tables)).clean_rows)


def missing(inp: Inputs) -> DataFrame:
    """Requested months that a sender has not reported since it last did."""
    status = requests.file_status(inp.files, inp.requests).withColumn("sender", sender())
    sizes = inp.records.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    reported = (
        requests.loaded_files(status).join(sizes, "file_id", "left").groupBy("sender", "load_month")
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))
    )
    last_sent = status.groupBy("sender", "load_month").agg(
        F.max_by("status", F.struct("received_at", "file_id")).alias("status")
    )
    # The requested months are few; their place among each other counts the missed ones.
    months = inp.requests.select("load_month").distinct().withColumn(
        "place", F.row_number().over(Window.orderBy("load_month"))
    )
    earlier = Window.partitionBy("sender").orderBy("load_month").rowsBetween(Window.unboundedPreceding, -1)
    report = F.when(F.col("rows").isNotNull(), F.struct("load_month", "place", "rows"))
    return (
        reported.select("sender").distinct().crossJoin(months)
        .join(reported, ["sender", "load_month"], "left")
        .withColumn("last", F.last(report, ignorenulls=True).over(earlier))
        .where("rows is null and last is not null")
        .join(last_sent, ["sender", "load_month"], "left")
        .select(
            "sender", "load_month", F.col("last.load_month").alias("last_month"),
            (F.col("place") - F.col("last.place")).cast("bigint").alias("months_missed"),
            F.col("last.rows").alias("last_rows"), "status",
        )
    )


def missing_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Senders whose report for a requested month is missing, why, and since when."""
    return missing(read_inputs(spark, tables))


def store_by_report_month_differences(inp: Inputs) -> DataFrame:
    """Figures that a store gets wrong if each load replaces rows by their report month.

    In such a store a load of month M first removes all rows that report on M,
    whatever folder they came from, and then adds its own. Rows that report on
    another month than their folder's are therefore lost or kept several times. A
    copy of a row is still there at the end if it was added by the last load of
    the month it reports on, or later. That depends on the row's file and report
    month only, so sums per file decide, and no load is carried out.
    """
    lay = Layers(inp, chosen=inp.requests.select("load_month", "run_id", "requested_at"))
    clean = quality.without_errors(lay.standardized, inp.registry)
    sums = clean.groupBy("file_id", "report_month", "indicator_code").agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("rows")
    )
    first_file = inp.files.groupBy("load_month").agg(F.min("received_at").alias("first_received"))
    carried_out = inp.requests.join(first_file, "load_month").where("first_received <= requested_at")
    last_load = carried_out.groupBy(F.col("load_month").alias("report_month")).agg(
        F.max(F.struct("requested_at", "run_id")).alias("last_load")
    )
    added = lay.loaded_files.select(
        "file_id", F.struct("requested_at", F.col("effective_run_id").alias("run_id")).alias("load")
    )
    current = Layers(inp).loaded_files.select("file_id", F.lit(1).alias("current"))
    stays = F.col("last_load").isNull() | (F.col("load") >= F.col("last_load"))
    copies = (
        sums.join(added, "file_id").join(last_load, "report_month", "left")
        .groupBy("file_id", "report_month", "indicator_code")
        .agg(F.first("value").alias("value"), F.first("rows").alias("rows"), F.count_if(stays).alias("copies"))
        .join(current, "file_id", "left").fillna(0, ["current"])
    )
    extra = F.greatest(F.col("copies") - F.col("current"), F.lit(0))
    lost = F.greatest(F.col("current") - F.col("copies"), F.lit(0))
    return copies.groupBy("report_month", "indicator_code").agg(
        F.sum(F.col("value") * F.col("copies")).alias("old_value"),
        F.sum(F.col("value") * F.col("current")).alias("new_value"),
        F.sum(F.col("rows") * extra).alias("extra_rows"),
        F.sum(F.col("rows") * lost).alias("lost_rows"),
    ).where("extra_rows > 0 or lost_rows > 0")


def old_store_differences(spark: SparkSession, tables: str) -> DataFrame:
    """National figures that come out wrong where loads replace rows by report month."""
    return store_by_report_month_differences(read_inputs(spark, tables))
