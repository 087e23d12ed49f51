"""Data-quality rules and the row-level exception log.

Each rule is data: an order number, the field it reports, a severity, a
predicate column and a message column. One projection turns the rules into an
``issues`` array per row; the exception log is that array exploded, the clean
layer the rows without an error. Every rule sees the rows of one file only.

Context beyond the row itself:
  * duplicates: rows are dealt by their record key, which is the only time that whole
    rows are shuffled, and ranked by position;
  * outliers: each file's exact quartiles (see ``quantiles``), computed first;
  * registry membership: a left join to the registry codes, which the planner
    broadcasts while they are under its size threshold.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.lineage import ensure_checkpoint_dir
from tallyline.functions.per_file import beside_records
from tallyline.functions.text import ISO_DATE_SHAPE, blank, decimal_text
from tallyline.operators.conform import REGION_RECODES
from tallyline.operators.headers import HEADER_ALIASES
from tallyline.operators.quantiles import quantiles_of_counts, value_counts

ERROR = "error"
WARNING = "warning"

# Fields that must be present on every row.
REQUIRED_FIELDS = ["report_month", "team", "indicator_code", "value"]
# Allowed region values (exact text).
VALID_REGIONS = ["North", "South", "East", "West"]
# Columns that identify a record for duplicate detection within one file.
DUPLICATE_KEYS = ["report_month", "team", "indicator_code", "region", "gender", "age_band"]
# Outlier rule: flag values above p75 + 3 * (p75 - p25) when a file has more
# than 10 non-NULL values.
FENCE_MULTIPLIER = 3.0
FENCE_MIN_VALUES = 10

MISSING_REQUIRED = "Missing required field"
UNKNOWN_INDICATOR = "Indicator code not found in registry"
NOT_NUMERIC = "Value is not numeric"
NEGATIVE = "Negative values not allowed"
MISSING_REGION = "Missing region (disaggregation incomplete)"
INVALID_REGION = "Invalid region value: "
BAD_DATE = "Invalid date format (expected YYYY-MM-DD)"
DUPLICATE = "Duplicate record detected on keys: " + ", ".join(DUPLICATE_KEYS)
OUTLIER = "Potential outlier value: "

FILE_KEY = ["load_month", "source_file"]


@dataclass(frozen=True)
class RuleSet:
    """The settings of a load that teams may agree to change."""

    aliases: dict[str, str] = field(default_factory=lambda: dict(HEADER_ALIASES))
    region_recodes: dict[str, str] = field(default_factory=lambda: dict(REGION_RECODES))
    valid_regions: list[str] = field(default_factory=lambda: list(VALID_REGIONS))
    required_fields: list[str] = field(default_factory=lambda: list(REQUIRED_FIELDS))


@dataclass(frozen=True)
class Rule:
    """One data-quality rule; ``order`` fixes its place in reports and ids."""

    order: int
    name: str
    field: str
    severity: str
    fires: Column
    message: Column


def value_fences(counts: DataFrame) -> DataFrame:
    """Value count, exact quartiles and upper outlier fence of each file with a non-NULL value.

    ``counts`` are the files' ``value_counts``. Columns: file_id, n, p25, p75, upper, applies.
    """
    q = quantiles_of_counts(counts, ["file_id"], "value", {"p25": 0.25, "p75": 0.75})
    return q.select(
        "file_id", "n", "p25", "p75",
        (F.col("p75") + F.lit(FENCE_MULTIPLIER) * (F.col("p75") - F.col("p25"))).alias("upper"),
        (F.col("n") > F.lit(FENCE_MIN_VALUES)).alias("applies"),
    )


def outlier_fences(rows: DataFrame) -> DataFrame:
    """``value_fences`` of every file with at least one row.

    ``n`` is 0 and the quartiles are NULL in a file without values. Columns: file_id,
    load_month, source_file, n, p25, p75, upper, applies.
    """
    files = rows.select("file_id", *FILE_KEY).distinct()
    fences = value_fences(value_counts(rows, ["file_id"], "value"))
    return files.join(fences, "file_id", "left").select(
        "file_id", *FILE_KEY, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "p25", "p75", "upper",
        F.coalesce("applies", F.lit(False)).alias("applies"),
    )


# How many different short hashes stand for record keys when rows are sorted by them.
KEY_HASHES = 1 << 62


def with_repeats(rows: DataFrame) -> DataFrame:
    """Add ``_repeated``: whether an earlier row of the file has the same record key.

    Short hashes come first in the order, so that keys are seldom compared in full.
    """
    same_key = Window.partitionBy("_hash", "file_id", *DUPLICATE_KEYS).orderBy(F.col("row_ref").asc_nulls_last())
    return (
        rows.withColumn("_hash", F.pmod(F.xxhash64("file_id", *DUPLICATE_KEYS), F.lit(KEY_HASHES)))
        .withColumn("_repeated", F.col("row_ref").isNotNull() & (F.rank().over(same_key) > 1))
        .drop("_hash")
    )


def repeated_records(rows: DataFrame) -> DataFrame:
    """``file_id`` and ``row_ref`` of rows that repeat the key of an earlier row in their file."""
    return with_repeats(rows).where("_repeated").select("file_id", "row_ref")


def known_fences(rows: DataFrame) -> DataFrame:
    """``value_fences``, computed at once from the values alone and kept as a checkpoint."""
    ensure_checkpoint_dir(rows.sparkSession)
    counts = value_counts(rows, ["file_id"], "value").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return value_fences(counts).checkpoint()
    finally:
        counts.unpersist()


def rules(rule_set: RuleSet | None = None) -> list[Rule]:
    """All rules in report order, as column expressions over the context frame.

    Required fields beyond the usual four are numbered after the other rules,
    so that the ids of issues logged before stay the same.
    """
    rule_set = rule_set or RuleSet()
    c = F.col

    def required(order: int, f: str) -> Rule:
        fires = c(f).isNull() if f == "value" else blank(c(f))
        return Rule(order, f"required_{f}", f, ERROR, fires, F.lit(MISSING_REQUIRED))

    out = [required(i, f) for i, f in enumerate(REQUIRED_FIELDS, 1) if f in rule_set.required_fields]
    region_missing = blank(c("region"))
    upper_text = decimal_text(F.bround(c("_upper"), 2))
    out += [
        Rule(5, "unknown_indicator", "indicator_code", ERROR,
             ~c("_known_code"), F.lit(UNKNOWN_INDICATOR)),
        Rule(6, "non_numeric", "value", ERROR, c("value").isNull(), F.lit(NOT_NUMERIC)),
        Rule(7, "negative", "value", ERROR,
             F.coalesce(c("value") < F.lit(0.0), F.lit(False)), F.lit(NEGATIVE)),
        Rule(8, "missing_region", "region", WARNING, region_missing, F.lit(MISSING_REGION)),
        Rule(9, "invalid_region", "region", WARNING,
             ~region_missing & ~F.coalesce(c("region").isin(rule_set.valid_regions), F.lit(False)),
             F.concat(F.lit(INVALID_REGION), c("region"))),
        Rule(10, "date_format", "submitted_on", WARNING,
             ~F.coalesce(c("submitted_on").rlike(ISO_DATE_SHAPE), F.lit(False)),
             F.lit(BAD_DATE)),
        Rule(11, "duplicate", "record", WARNING,
             c("_repeated"), F.lit(DUPLICATE)),
        Rule(12, "outlier", "value", WARNING,
             F.coalesce(c("_applies") & (c("value") > c("_upper")), F.lit(False)),
             F.concat(F.lit(OUTLIER), decimal_text(c("value")),
                      F.lit(" (upper bound ~ "), upper_text, F.lit(")"))),
    ]
    added = [f for f in rule_set.required_fields if f not in REQUIRED_FIELDS]
    return out + [required(i, f) for i, f in enumerate(added, len(RULE_NAMES) + 1)]


RULE_NAMES = [
    "required_report_month", "required_team", "required_indicator_code", "required_value",
    "unknown_indicator", "non_numeric", "negative", "missing_region", "invalid_region",
    "date_format", "duplicate", "outlier",
]


# Extra context each rule needs, beyond the standardized row.
_RULE_CONTEXT = {"unknown_indicator": "codes", "duplicate": "repeats", "outlier": "fence"}


def with_context(std: DataFrame, registry: DataFrame, parts: set[str]) -> DataFrame:
    """Join the per-file and registry context that the requested rules need.

    ``parts`` is a subset of {"codes", "repeats", "fence"}.
    """
    ctx = std
    if "repeats" in parts:
        ctx = with_repeats(ctx)
    if "fence" in parts:
        fences = beside_records(known_fences(std)).select(
            "file_id", F.col("upper").alias("_upper"), F.col("applies").alias("_applies")
        )
        ctx = ctx.join(fences, "file_id", "left")
    if "codes" in parts:
        codes = (
            registry.where(F.col("indicator_code").isNotNull())
            .select(F.col("indicator_code").alias("_code"))
            .distinct()
            .withColumn("_known", F.lit(True))
        )
        ctx = (
            ctx.join(codes, F.col("indicator_code") == F.col("_code"), "left")
            .withColumn("_known_code", F.coalesce(F.col("_known"), F.lit(False)))
            .drop("_code", "_known")
        )
    return ctx


def _issue(rule: Rule) -> Column:
    return F.when(
        rule.fires,
        F.struct(
            F.lit(rule.order).alias("rule_no"),
            F.lit(rule.field).alias("field"),
            rule.message.alias("issue"),
            F.lit(rule.severity).alias("severity"),
        ),
    )


def annotate(std: DataFrame, registry: DataFrame, rule_set: RuleSet | None = None) -> DataFrame:
    """Attach the list of fired rules to every standardized row.

    Adds ``issues`` (array of structs rule_no, field, issue, severity),
    ``has_error`` and ``has_warning``; keeps the standardized columns.
    """
    ctx = with_context(std, registry, {"codes", "repeats", "fence"})
    all_rules = rules(rule_set)
    # Evaluate every predicate once; the issue list and the two flags reuse them.
    flagged = ctx.select(
        "*", *[r.fires.alias(f"_fires_{r.order}") for r in all_rules]
    )
    fired = {r.order: F.col(f"_fires_{r.order}") for r in all_rules}
    has_error = F.lit(False)
    has_warning = F.lit(False)
    for r in all_rules:
        if r.severity == ERROR:
            has_error = has_error | fired[r.order]
        else:
            has_warning = has_warning | fired[r.order]
    issues = [
        F.when(fired[r.order], F.struct(
            F.lit(r.order).alias("rule_no"),
            F.lit(r.field).alias("field"),
            r.message.alias("issue"),
            F.lit(r.severity).alias("severity"),
        ))
        for r in all_rules
    ]
    return flagged.select(
        *std.columns,
        # Most rows have no issue, and need no list of all rules to be searched.
        F.when(has_error | has_warning, F.array_compact(F.array(*issues))).otherwise(F.array()).alias("issues"),
        has_error.alias("has_error"),
        has_warning.alias("has_warning"),
    )


def without_errors(
    std: DataFrame, registry: DataFrame, rule_set: RuleSet | None = None
) -> DataFrame:
    """The standardized rows on which no error rule fires.

    Errors need only the row and the registry, so neither duplicates nor
    quartiles are computed. The filter names the rows' places, which keeps the
    planner from moving it below the standardization: there every rule would
    parse its cells again.
    """
    errors = [r for r in rules(rule_set) if r.severity == ERROR]
    parts = {_RULE_CONTEXT[r.name] for r in errors if r.name in _RULE_CONTEXT}
    clean = reduce(and_, [~r.fires for r in errors])
    placed = std.withColumn("_place", F.monotonically_increasing_id())
    return with_context(placed, registry, parts).where((F.col("_place") >= 0) & clean).select(*std.columns)


def exceptions(annotated: DataFrame) -> DataFrame:
    """The exception log: one row per fired rule of every row.

    Columns: load_month, source_file, row_ref, field, issue, severity,
    report_month, team, indicator_code, created_at, rule_no, file_id.
    """
    return annotated.select(
        "load_month", "source_file", "file_id", "row_ref", "report_month", "team",
        "indicator_code", "created_at", F.inline("issues"),
    ).select(
        "load_month", "source_file", "row_ref", "field", "issue", "severity",
        "report_month", "team", "indicator_code", "created_at", "rule_no", "file_id",
    )


ISSUE_COLUMNS = ["load_month", "source_file", "row_ref", "field", "issue", "severity"]


def rule_issues(std: DataFrame, registry: DataFrame, rule_names: list[str]) -> DataFrame:
    """Rows flagged by the named rules only, in the log's first six columns.

    Only the context those rules need is computed: a region check never pays
    for the duplicate or quartile shuffles.
    """
    chosen = [r for r in rules() if r.name in rule_names]
    parts = {_RULE_CONTEXT[r.name] for r in chosen if r.name in _RULE_CONTEXT}
    ctx = with_context(std, registry, parts)
    if len(chosen) == 1:
        r = chosen[0]
        return ctx.where(r.fires).select(
            "load_month", "source_file", "row_ref",
            F.lit(r.field).alias("field"), r.message.alias("issue"),
            F.lit(r.severity).alias("severity"),
        )
    return ctx.select(
        "load_month", "source_file", "row_ref",
        F.inline(F.array_compact(F.array(*[_issue(r) for r in chosen]))),
    ).select(*ISSUE_COLUMNS)
