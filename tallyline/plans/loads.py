"""Load jobs that write the stored tables: monthly load, request replay, restart,
registry snapshot, exception reports, BI export and partial gold refresh.

Each job takes a Spark session, the folder of input tables and a store root
(a fresh folder under the session's checkpoint folder when omitted), writes
its tables and returns a small DataFrame describing what it did.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyline.functions.per_file import beside_records
from tallyline.functions.text import iso_seconds
from tallyline.operators import ids, marts, quality, reports, requests
from tallyline.operators.brief import monthly_brief as assemble_brief
from tallyline.plans.gold_ledger import GoldLedger
from tallyline.plans.layers import EXCEPTION_COLUMNS, RAW_COLUMNS, Layers
from tallyline.plans.reporting import REGISTRY_COLUMNS
from tallyline.sources.folders import read_registry_workbook, read_submission_folder
from tallyline.sources.store import LoadInterrupted, Store, default_store_root
from tallyline.sources.tables import Inputs, read_inputs

SUMMARY_COLUMNS = [
    "load_month", "files_read", "raw_rows", "clean_rows", "exceptions", "status", "loaded_at",
]
EXPORT_DATASETS = [
    "gold_indicator_mart", "vw_indicator_summary_national", "vw_indicator_trend_national",
    "dq_exceptions", "dq_exceptions_monthly", "dim_indicator_registry", "late_reporting_flags",
]


FILE_RESULT_COLUMNS = ["load_month", "source_file", "status", "raw_rows", "clean_rows", "exceptions"]

class RegistryKeyError(ValueError):
    """The registry is empty, or has a NULL or repeated indicator code or a NULL name."""


def check_registry(registry: DataFrame) -> None:
    """Fail when the registry is empty or breaks its key; runs before anything is written."""
    stats = registry.agg(
        F.count_if(F.col("indicator_code").isNull()).alias("null_codes"),
        F.count_if(F.col("indicator_name").isNull()).alias("null_names"),
        (F.count("indicator_code") - F.count_distinct("indicator_code")).alias("repeats"),
        (F.count(F.lit(1)) == 0).alias("empty"),
    ).first()
    bad = {k: v for k, v in stats.asDict().items() if v}
    if bad:
        raise RegistryKeyError(f"indicator registry breaks its key: {bad}")


def _store(spark: SparkSession, root: str | None, stop_after_writes: int | None = None) -> Store:
    return Store(spark, root or default_store_root(spark), stop_after_writes)


def registry_snapshot(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Check the registry's key, then replace the stored registry snapshot with it."""
    registry = read_inputs(spark, tables).registry
    check_registry(registry)
    store = _store(spark, store_root)
    store.overwrite(registry.select(*REGISTRY_COLUMNS), "dim_indicator_registry")
    return store.read("dim_indicator_registry")


def _month_status(lay: Layers) -> DataFrame:
    """Per requested month: its effective request time and whether any file was there."""
    eff = lay.chosen_requests
    files = lay.inputs.files.groupBy("load_month").agg(F.min("received_at").alias("first_received"))
    return eff.join(files, "load_month", "left").select(
        "load_month",
        "requested_at",
        F.when(
            F.col("first_received").isNotNull()
            & (F.col("first_received") <= F.col("requested_at")),
            F.lit("loaded"),
        ).otherwise(F.lit("no_files")).alias("status"),
    )


def brief_from_tables(raw: DataFrame, clean: DataFrame, exc: DataFrame, gold: DataFrame,
                      registry: DataFrame, req: DataFrame) -> DataFrame:
    """Monthly brief lines from stored layers."""
    return assemble_brief(
        months=marts.requested_months(req),
        intake=marts.intake_stats(raw, req),
        clean_counts=marts.clean_row_counts(clean, req),
        issues=marts.dq_monthly(exc),
        late_teams=marts.late_teams_by_month(marts.late_flags(raw)),
        summary=marts.national_summary(gold, registry),
    )


def write_exception_reports(store: Store, issues: DataFrame, months: list[str]) -> None:
    """One CSV file per month, ``reports/exceptions_<month>.csv``, header-only when empty.

    ``issues`` are numbered rows of ``reports.exception_report_rows``, or the
    exception log with ``rule_no``, which needs no numbers to be put in order.
    """
    order = ["ord"] if "ord" in issues.columns else reports.ORDER_IN_MONTH
    files = issues.withColumn("file", F.format_string("exceptions_%s.csv", "load_month")).select(
        "file", *dict.fromkeys([*order, *reports.REPORT_COLUMNS])
    )
    names = [f"exceptions_{m}.csv" for m in months]
    store.write_csv_files(files, "reports", names, "file", order, reports.REPORT_COLUMNS)


def _write_month_layers(store: Store, lay: Layers, annotated: DataFrame, months: list[str]) -> None:
    raw = lay.with_ids(annotated)
    store.replace_partitions(raw.select(*RAW_COLUMNS), "raw_submissions", "load_month", months)
    store.replace_partitions(
        raw.where(~F.col("has_error")).select(*RAW_COLUMNS), "clean_submissions", "load_month", months
    )
    exc = ids.with_issue_ids(quality.exceptions(annotated), beside_records(lay.id_offsets))
    store.replace_partitions(
        exc.select("id", *EXCEPTION_COLUMNS), "dq_exceptions", "load_month", months
    )


def _refresh_gold_and_brief(store: Store, inp: Inputs) -> None:
    clean = store.read("clean_submissions")
    gold = marts.gold_mart(clean, inp.registry)
    store.overwrite(gold, "gold_indicator_mart", partition_by="report_month")
    brief = brief_from_tables(
        store.read("raw_submissions"), clean, store.read("dq_exceptions"),
        store.read("gold_indicator_mart"), inp.registry, inp.requests,
    )
    requested = [r[0] for r in inp.requests.select("load_month").distinct().collect()]
    store.replace_partitions(brief, "monthly_brief", "report_month", requested)


def load_summary(store: Store, lay: Layers, status: DataFrame) -> DataFrame:
    """Per requested month: files read and the stored row and issue counts."""
    files = lay.loaded_files.groupBy("load_month").agg(F.count(F.lit(1)).alias("files_read"))

    def counts(name: str, alias: str) -> DataFrame:
        return store.read(name).groupBy("load_month").agg(F.count(F.lit(1)).alias(alias))

    loaded = F.col("status") == F.lit("loaded")
    out = (
        status.join(files, "load_month", "left")
        .join(counts("raw_submissions", "raw_rows"), "load_month", "left")
        .join(counts("clean_submissions", "clean_rows"), "load_month", "left")
        .join(counts("dq_exceptions", "exceptions"), "load_month", "left")
    )
    return out.select(
        "load_month",
        *[F.when(loaded, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(c)
          for c in ("files_read", "raw_rows", "clean_rows", "exceptions")],
        "status",
        iso_seconds(F.col("requested_at")).alias("loaded_at"),
    )


def run_monthly_load(
    spark: SparkSession, inp: Inputs, store: Store, months: list[str] | None = None,
    rule_set: quality.RuleSet | None = None,
) -> DataFrame:
    """Load every requested month, or only ``months``, as of its latest request into ``store``.

    Order: registry check, registry snapshot, raw, clean and exception
    partitions of the loaded months, gold for all months, exception reports,
    brief. Months whose request finds no file are reported as 'no_files' and
    not written; if such a month was asked for by name, the load fails before
    it writes anything. Data, reports and briefs of other months stay.
    ``rule_set`` has the aliases, recodes and rules, if they are not the usual ones.
    """
    check_registry(inp.registry)
    chosen = inp if months is None else inp.of_months(months)
    lay = Layers(chosen, rule_set=rule_set)
    status = _month_status(lay).persist(StorageLevel.MEMORY_AND_DISK)
    annotated = lay.annotated.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loaded = [
            r[0] for r in status.where(F.col("status") == "loaded").select("load_month").collect()
        ]
        if missing := sorted(set(months or []) - set(loaded)):
            raise FileNotFoundError(f"no submission files for month(s): {', '.join(missing)}")
        store.overwrite(inp.registry.select(*REGISTRY_COLUMNS), "dim_indicator_registry")
        _write_month_layers(store, lay, annotated, loaded)
        _refresh_gold_and_brief(store, chosen)
        write_exception_reports(store, quality.exceptions(annotated), loaded)
        return load_summary(store, lay, status).select(*SUMMARY_COLUMNS)
    finally:
        annotated.unpersist()
        status.unpersist()
        lay.release()


def monthly_load(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Load every requested month: conform, standardize, validate, replace the month's
    raw, clean and exception partitions, rebuild gold, write reports and the brief."""
    return run_monthly_load(spark, read_inputs(spark, tables), _store(spark, store_root))


def load_folder(
    spark: SparkSession, root: str, registry_workbook: str, store: Store,
    months: list[str] | None = None, rule_set: quality.RuleSet | None = None,
) -> DataFrame:
    """Load month folders of CSV and workbook submissions with a registry workbook.

    Every month folder is loaded as it is now. With ``months`` only their
    folders are read, and other months keep what is stored; a month without a
    submission file stops the load before anything is written, as does a faulty
    registry. Files that cannot be read never stop the others.

    Returns one row per file read with its status and row counts; the store
    keeps those of all months as ``file_results``.
    """
    registry = read_registry_workbook(spark, registry_workbook).persist(StorageLevel.MEMORY_AND_DISK)
    persisted = [registry]
    try:
        check_registry(registry)
        try:
            files, records = read_submission_folder(spark, root, months)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise FileNotFoundError(f"no month folder to load under {root}") from error
        persisted += [df.persist(StorageLevel.MEMORY_AND_DISK) for df in (files, records)]
        now = files.groupBy("load_month").agg(F.max("received_at").alias("requested_at")).select(
            F.crc32(F.col("load_month").cast("binary")).alias("run_id"), "load_month", "requested_at",
            F.lit("folder").alias("trigger"),
        )
        run_monthly_load(spark, Inputs(files, records, registry, now), store, months, rule_set)
        aliases = (rule_set or quality.RuleSet()).aliases
        status = requests.file_status_for(files, requests.effective_requests(now), aliases)
        result = status.select("load_month", "source_file", "status")
        for layer, count in (("raw_submissions", "raw_rows"), ("clean_submissions", "clean_rows"),
                             ("dq_exceptions", "exceptions")):
            of_file = store.read(layer).groupBy("load_month", "source_file").agg(
                F.count(F.lit(1)).alias(count)
            )
            result = result.join(of_file, ["load_month", "source_file"], "left").fillna(0, [count])
        loaded = [r[0] for r in now.select("load_month").collect()]
        store.replace_partitions(result, "file_results", "load_month", loaded)
    finally:
        for df in persisted:
            df.unpersist()
    return store.read("file_results").where(F.col("load_month").isin(loaded)).select(*FILE_RESULT_COLUMNS)


def refresh_from_folder(
    spark: SparkSession, root: str, registry_workbook: str, store: Store,
    months: list[str] | None = None, rule_set: quality.RuleSet | None = None,
) -> DataFrame:
    """Load month folders, then export the reporting datasets of all stored months.

    Nothing is exported if the load fails. Returns the datasets' row counts.
    """
    load_folder(spark, root, registry_workbook, store, months, rule_set)
    return export_store(spark, store)


def load_one_month(spark: SparkSession, inp: Inputs, store: Store, month: str) -> DataFrame:
    """Load one month into a store that may hold others, and report on that month."""
    return run_monthly_load(spark, inp, store, [month])


def resume_interrupted_load(
    spark: SparkSession, tables: str, store_root: str | None = None, stop_after_writes: int = 3
) -> DataFrame:
    """Stop a monthly load after ``stop_after_writes`` writes, then run it again.

    The rerun needs no cleanup: every write replaces whole partitions or
    tables with content determined by the inputs alone (ids and time stamps
    included), so the finished tables equal those of one uninterrupted load.
    """
    root = store_root or default_store_root(spark)
    inp = read_inputs(spark, tables)
    try:
        run_monthly_load(spark, inp, Store(spark, root, stop_after_writes))
    except LoadInterrupted:
        pass
    return run_monthly_load(spark, inp, Store(spark, root))


def replay_load_requests(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Apply every load request in time order, each replacing its month.

    Every request is judged as if it were its month's latest, at its own time.
    Validation does not depend on the request, so all file versions that any
    request loads are validated once; a request's counts are sums over its
    files. Requests are applied in waves: wave k holds the k-th request of
    every month, and months never share partitions, so one write per table
    and wave applies them in order.
    """
    inp = read_inputs(spark, tables)
    store = _store(spark, store_root)
    check_registry(inp.registry)
    all_requests = inp.requests.select("load_month", "run_id", "requested_at")
    lay = Layers(inp, chosen=all_requests)
    validated = lay.annotated_rows.persist(StorageLevel.MEMORY_AND_DISK)
    per_file = (
        validated.groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(~F.col("has_error")).alias("clean_rows"),
            F.sum(F.size("issues")).alias("exceptions"),
        )
    )
    per_request = (
        lay.loaded_files.select("effective_run_id", "file_id")
        .join(per_file, "file_id", "left")
        .groupBy(F.col("effective_run_id").alias("run_id"))
        .agg(
            F.count(F.lit(1)).alias("files_read"),
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("raw_rows", "clean_rows", "exceptions")],
        )
    )
    first_seen = inp.files.groupBy("load_month").agg(F.min("received_at").alias("first_received"))
    order = Window.partitionBy("load_month").orderBy("requested_at", "run_id")
    result = (
        inp.requests.join(first_seen, "load_month", "left")
        .join(per_request, "run_id", "left")
        .withColumn("wave", F.row_number().over(order))
        .withColumn(
            "status",
            F.when(
                F.col("first_received").isNotNull()
                & (F.col("first_received") <= F.col("requested_at")),
                F.lit("loaded"),
            ).otherwise(F.lit("no_files")),
        )
    ).persist(StorageLevel.MEMORY_AND_DISK)
    annotated = lay.annotated
    try:
        store.overwrite(inp.registry.select(*REGISTRY_COLUMNS), "dim_indicator_registry")
        _write_month_layers(store, lay, annotated, [])  # the tables exist even if no request loads a file
        waves = result.where(F.col("status") == "loaded").select("wave", "run_id", "load_month").collect()
        for wave in sorted({w["wave"] for w in waves}):
            runs = [w["run_id"] for w in waves if w["wave"] == wave]
            months = [w["load_month"] for w in waves if w["wave"] == wave]
            wave_rows = annotated.where(F.col("effective_run_id").isin(runs))
            _write_month_layers(store, lay, wave_rows, months)
        _refresh_gold_and_brief(store, inp)
    finally:
        validated.unpersist()
        lay.release()
    loaded = F.col("status") == F.lit("loaded")
    return result.select(
        "run_id",
        "load_month",
        "requested_at",
        *[F.when(loaded, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(c)
          for c in ("files_read", "raw_rows", "clean_rows", "exceptions")],
        "status",
    )


def export_frames(raw: DataFrame, exc_with_ids: DataFrame, gold: DataFrame,
                  registry: DataFrame) -> dict[str, DataFrame]:
    """The seven BI datasets from stored (or freshly computed) layers."""
    summary = marts.national_summary(gold, registry)
    return {
        "gold_indicator_mart": gold.select(*marts.GOLD_COLUMNS),
        "vw_indicator_summary_national": summary,
        "vw_indicator_trend_national": marts.national_trend(summary),
        "dq_exceptions": exc_with_ids.select("id", *EXCEPTION_COLUMNS),
        "dq_exceptions_monthly": marts.dq_monthly(exc_with_ids),
        "dim_indicator_registry": registry.select(*REGISTRY_COLUMNS),
        "late_reporting_flags": marts.late_flags(raw),
    }


def write_exports(spark: SparkSession, store: Store, frames: dict[str, DataFrame]) -> DataFrame:
    """Write each dataset as CSV with a header; return the manifest of row counts.

    Counts are taken while writing (``observe``), so no dataset is read twice.
    """
    from pyspark.sql import Observation

    counts = []
    for name in EXPORT_DATASETS:
        obs = Observation(name)
        store.write_csv(frames[name].observe(obs, F.count(F.lit(1)).alias("rows")),
                        f"exports/{name}")
        counts.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(counts, "dataset string, rows bigint")


def export_store(spark: SparkSession, store: Store) -> DataFrame:
    """Export the reporting datasets from the stored tables; return their row counts."""
    frames = export_frames(
        store.read("raw_submissions"), store.read("dq_exceptions"),
        store.read("gold_indicator_mart"), store.read("dim_indicator_registry"),
    )
    return write_exports(spark, store, frames)


def bi_export(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Export the seven reporting datasets (all months) as CSV; return names and row counts."""
    inp = read_inputs(spark, tables)
    lay = Layers(inp)
    issues, gold = (df.persist(StorageLevel.MEMORY_AND_DISK) for df in (lay.exception_ids, lay.gold))
    try:
        frames = export_frames(lay.raw_rows, issues, gold, inp.registry)
        return write_exports(spark, _store(spark, store_root), frames)
    finally:
        issues.unpersist()
        gold.unpersist()
        lay.release()


def full_refresh(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Monthly load, then the BI export over the tables it wrote.

    A broken registry key fails the load before any write, and then nothing is
    exported.
    """
    inp = read_inputs(spark, tables)
    store = _store(spark, store_root)
    run_monthly_load(spark, inp, store)
    return export_store(spark, store)


def exceptions_report(
    spark: SparkSession, tables: str, store_root: str | None = None
) -> DataFrame:
    """Write each loaded month's exception report as CSV; return the rows in report order."""
    lay = Layers(read_inputs(spark, tables))
    status = _month_status(lay)
    months = [r[0] for r in status.where(F.col("status") == "loaded").select("load_month").collect()]
    rows = reports.exception_report_rows(lay.exceptions_full)
    write_exception_reports(_store(spark, store_root), rows, months)
    return rows


def gold_month_merge(spark: SparkSession, tables: str, store_root: str | None = None) -> DataFrame:
    """Bring stored gold up to date after reloads by changing only the cells they touch.

    Gold is first built with every month loaded as of its first request. The
    months' latest requests then drop some file versions and read others; only
    the records of the latter are read, and only cells that either kind adds
    to are written anew.
    """
    inp = read_inputs(spark, tables)
    ledger = GoldLedger(_store(spark, store_root), inp.registry)
    first = Layers(inp, chosen=requests.first_requests(inp.requests), one_request_per_month=True)
    before = first.loaded_files.select("file_id")
    now = Layers(inp).loaded_files.select("file_id")
    ledger.change(0, first.clean_rows, dropped=before.limit(0), counted=before)
    added = inp.files.join(now.join(before, "file_id", "left_anti"), "file_id", "left_semi")
    ledger.change(
        1, Layers(replace(inp, files=added)).clean_rows,
        dropped=before.join(now, "file_id", "left_anti"), counted=now,
    )
    return ledger.gold()
