"""The layered plan of one load: file status, standardized rows, raw, clean, exceptions, gold.

``Layers`` wires the operators together lazily; each property is a DataFrame
whose plan Spark optimizes as a whole when an action runs. Nothing here
collects data to the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark import StorageLevel

from tallyline.functions.per_file import beside_records
from tallyline.operators import conform, ids, marts, quality, requests
from tallyline.sources.tables import Inputs

RAW_COLUMNS = [
    "id", "load_month", "source_file", "row_ref", "report_month", "team", "indicator_code",
    "region", "gender", "age_band", "value", "submitted_on", "loaded_at",
]
EXCEPTION_COLUMNS = [
    "load_month", "source_file", "row_ref", "field", "issue", "severity",
    "report_month", "team", "indicator_code", "created_at",
]


class Layers:
    """All derived frames of a load of ``inputs`` as of ``chosen`` requests.

    ``chosen`` defaults to each month's effective (latest) request.
    """

    def __init__(self, inputs: Inputs, chosen: DataFrame | None = None,
                 one_request_per_month: bool | None = None,
                 rule_set: quality.RuleSet | None = None):
        self.inputs = inputs
        self._chosen = chosen
        self.rule_set = rule_set or quality.RuleSet()
        # With at most one chosen request per month every file is loaded once.
        self._single = chosen is None if one_request_per_month is None else one_request_per_month

    # Frames this object persists; ``release`` drops them.
    _PERSISTED = ("loaded_files", "id_offsets")

    def release(self) -> None:
        """Unpersist the frames this load persisted (only those already built)."""
        for name in self._PERSISTED:
            df = self.__dict__.pop(name, None)
            if df is not None:
                df.unpersist()
        for name in ("load_versions", "conformed", "standardized", "annotated_rows", "annotated", "raw_rows",
                     "raw", "clean_rows", "clean", "exceptions_full", "exceptions",
                     "exception_ids", "gold", "national_summary", "late_flags", "dq_monthly"):
            self.__dict__.pop(name, None)

    @cached_property
    def chosen_requests(self) -> DataFrame:
        if self._chosen is not None:
            return self._chosen
        return requests.effective_requests(self.inputs.requests)

    @cached_property
    def file_status(self) -> DataFrame:
        return requests.file_status_for(
            self.inputs.files, self.chosen_requests, self.rule_set.aliases
        )

    @cached_property
    def loaded_files(self) -> DataFrame:
        """The per-file load plan: one row per (request, loaded file), small next
        to the records and read by every later step, so it is persisted."""
        cols = [c for c in self.file_status.columns if c not in ("header", "stripped", "mapped")]
        return (
            requests.loaded_files(self.file_status)
            .select(*cols)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )

    @cached_property
    def load_versions(self) -> DataFrame:
        """Each loaded file version once, whatever the number of requests loading it."""
        loaded = beside_records(self.loaded_files)
        return loaded if self._single else loaded.dropDuplicates(["file_id"])

    @cached_property
    def conformed(self) -> DataFrame:
        return conform.conform_records(self.inputs.records, self.load_versions)

    @cached_property
    def standardized(self) -> DataFrame:
        return conform.standardize_values(self.conformed, self.rule_set.region_recodes)

    @cached_property
    def annotated_rows(self) -> DataFrame:
        """Standardized rows with their fired rules (independent of request time).

        Not persisted: most jobs read them once. Those that read them more often persist
        what they need.
        """
        return quality.annotate(self.standardized, self.inputs.registry, self.rule_set)

    @cached_property
    def annotated(self) -> DataFrame:
        """Annotated rows stamped with the load request that reads them."""
        return conform.stamp_rows(self.annotated_rows, beside_records(self.loaded_files))

    @cached_property
    def id_offsets(self) -> DataFrame:
        offsets = ids.file_offsets(self.inputs.files, self.inputs.records)
        return offsets.persist(StorageLevel.MEMORY_AND_DISK)

    def with_ids(self, rows: DataFrame) -> DataFrame:
        return ids.with_row_ids(rows, beside_records(self.id_offsets))

    @cached_property
    def raw_rows(self) -> DataFrame:
        """Raw layer without ids (cheaper for counts and rollups)."""
        return conform.stamp_rows(self.standardized, beside_records(self.loaded_files))

    @cached_property
    def raw(self) -> DataFrame:
        return self.with_ids(self.raw_rows).select(*RAW_COLUMNS)

    @cached_property
    def clean_rows(self) -> DataFrame:
        """Clean layer without ids; needs no warning rule."""
        clean = quality.without_errors(self.standardized, self.inputs.registry, self.rule_set)
        return conform.stamp_rows(clean, beside_records(self.loaded_files))

    @cached_property
    def clean(self) -> DataFrame:
        return self.with_ids(self.clean_rows).select(*RAW_COLUMNS)

    @cached_property
    def exceptions_full(self) -> DataFrame:
        """Exception log with rule order and file id (for ordering and ids)."""
        return quality.exceptions(self.annotated)

    @cached_property
    def exceptions(self) -> DataFrame:
        return self.exceptions_full.select(*EXCEPTION_COLUMNS)

    @cached_property
    def exception_ids(self) -> DataFrame:
        return ids.with_issue_ids(self.exceptions_full, beside_records(self.id_offsets)).select(
            "id", *EXCEPTION_COLUMNS
        )

    @cached_property
    def gold(self) -> DataFrame:
        return marts.gold_mart(self.clean_rows, self.inputs.registry)

    @cached_property
    def national_summary(self) -> DataFrame:
        return marts.national_summary(self.gold, self.inputs.registry)

    @cached_property
    def late_flags(self) -> DataFrame:
        return marts.late_flags(self.raw_rows)

    @cached_property
    def dq_monthly(self) -> DataFrame:
        return marts.dq_monthly(self.exceptions)
