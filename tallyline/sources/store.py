"""Stored tables of the reporting job: Parquet folders partitioned by month.

A load replaces whole month partitions. Months that have rows are replaced in
one write with dynamic partition overwrite; a month that is loaded but now has
no rows is replaced by an empty partition (static overwrite of that one
folder), so old rows never survive a reload. A table that is first written
without any month gets an empty partition too, so that it can be read. Every write is deterministic for
the same inputs, so a load that stops part way is finished by running it
again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyline.functions.lineage import ensure_checkpoint_dir


# Schemas of the stored tables, read back with them so that partition values
# such as '2025' stay text instead of being inferred as numbers.
_ROW = (
    "id bigint, source_file string, row_ref bigint, report_month string, team string, "
    "indicator_code string, region string, gender string, age_band string, value double, "
    "submitted_on string, loaded_at string, load_month string"
)
STREAM_FILE_COLUMNS = (
    "file_id bigint, load_month string, source_file string, file_format string, "
    "sheet_name string, header array<string>, received_at timestamp"
)
_CELL = "indicator_code string, region string, gender string, age_band string, "
TABLE_SCHEMAS = {
    "raw_submissions": _ROW,
    "clean_submissions": _ROW,
    "dq_exceptions": (
        "id bigint, source_file string, row_ref bigint, field string, issue string, "
        "severity string, report_month string, team string, indicator_code string, "
        "created_at string, load_month string"
    ),
    "gold_indicator_mart": (
        _CELL + "actual_value double, baseline double, target double, "
        "progress_to_target double, report_month string"
    ),
    "gold_cells": (
        "report_month string, " + _CELL + "actual_value double, baseline double, "
        "target double, progress_to_target double, month string"
    ),
    "gold_contributions": (
        "file_id bigint, report_month string, " + _CELL + "value double, rows bigint, "
        "step bigint, month string"
    ),
    "stream_versions": STREAM_FILE_COLUMNS + ", step bigint",
    "stream_rows": (
        "file_id bigint, load_month string, source_file string, row_ref bigint, "
        "report_month string, team string, " + _CELL + "value double, submitted_on string, "
        "loaded_at string, step bigint"
    ),
    "stream_issue_counts": (
        "file_id bigint, report_month string, severity string, n bigint, step bigint"
    ),
    "stream_late_counts": (
        "file_id bigint, report_month string, team string, flagged_rows bigint, step bigint"
    ),
    "file_results": (
        "source_file string, status string, raw_rows bigint, clean_rows bigint, "
        "exceptions bigint, load_month string"
    ),
    "monthly_brief": "section string, line_no bigint, text string, report_month string",
}

# Delimited text: a header line, quotes where needed, doubled inside a quoted cell.
CSV_OPTIONS = {"header": True, "escape": '"'}

# Characters written as %XX in partition folder names (as Spark's own writer does).
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


def partition_folder(column: str, value: str) -> str:
    """Folder name of one partition value, escaped like Spark's partitioned writes."""
    if value is None:
        return f"{column}=__HIVE_DEFAULT_PARTITION__"
    text = "".join(
        f"%{ord(ch):02X}" if ch in _ESCAPED or ord(ch) < 0x20 else ch for ch in value
    )
    return f"{column}={text}"


class LoadInterrupted(RuntimeError):
    """Raised when a load is stopped on purpose after a number of writes."""


def default_store_root(spark: SparkSession) -> str:
    """A fresh folder for stored tables under the session's shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/tallyline-store-{uuid.uuid4().hex}"


class Store:
    """Paths and writes of the stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, stop_after_writes: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.writes = 0
        self.stop_after_writes = stop_after_writes

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _wrote(self) -> None:
        self.writes += 1
        if self.stop_after_writes is not None and self.writes >= self.stop_after_writes:
            raise LoadInterrupted(f"stopped after {self.writes} writes")

    def read(self, name: str) -> DataFrame | None:
        reader = self.spark.read
        if name in TABLE_SCHEMAS:
            reader = reader.schema(TABLE_SCHEMAS[name])
        try:
            return reader.parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def overwrite(self, df: DataFrame, name: str, partition_by: str | None = None) -> None:
        """Replace the whole table."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.path(name))
        self._wrote()

    def replace_partitions(
        self, df: DataFrame, name: str, part_col: str, values: list[str], file_format: str = "parquet"
    ) -> None:
        """Replace exactly the partitions ``values`` of ``part_col`` with the rows of ``df``.

        ``df`` must only hold rows of those partitions. Partitions among
        ``values`` without rows become empty; other partitions stay untouched.
        """
        wanted = set(values)
        if not wanted and name in TABLE_SCHEMAS and self.read(name) is None:
            wanted = {None}
        df = df.where(F.col(part_col).isin(list(wanted))) if wanted else df.limit(0)
        present = {r[0] for r in df.select(part_col).distinct().collect()}
        if present:
            (
                df.write.mode("overwrite").format(file_format).options(**CSV_OPTIONS)
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(part_col)
                .save(self.path(name))
            )
        empty = df.drop(part_col).limit(0)
        for value in wanted - present:
            empty.write.mode("overwrite").format(file_format).options(**CSV_OPTIONS).save(
                f"{self.path(name)}/{partition_folder(part_col, value)}"
            )
        self._wrote()

    def write_step(
        self, df: DataFrame, name: str, step: int, partition_by: str | None = None
    ) -> None:
        """Write the rows that one step adds to a table; doing the step again replaces them."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{self.path(name)}/step={step}")
        self._wrote()

    def write_csv_files(
        self, df: DataFrame, name: str, files: list[str], file_col: str, order: list[str], columns: list[str]
    ) -> None:
        """Write ``columns`` as one CSV file per name in ``files``, its rows in order; no rows give a header only.

        Spark names the files that it writes itself, so they are written aside
        and then take the place of earlier files of their name.
        """
        aside = f"{self.path(name)}/_new-{uuid.uuid4().hex}"
        one_task_each = df.repartition(file_col).sortWithinPartitions(file_col, *order)
        one_task_each.select(file_col, *columns).write.partitionBy(file_col).options(**CSV_OPTIONS).csv(aside)
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(aside)
        fs = folder.getFileSystem(conf)
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf)
        rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
        replace = self.spark.sparkContext._gateway.new_array(rename, 1)
        replace[0] = rename.OVERWRITE
        for file in files:
            written = f"{aside}/{partition_folder(file_col, file)}"
            if not fs.exists(jvm.org.apache.hadoop.fs.Path(written)):
                df.select(*columns).limit(0).coalesce(1).write.options(**CSV_OPTIONS).csv(written)
            part = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{written}/part-*"))[0].getPath()
            context.rename(part, jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/{file}"), replace)
        fs.delete(folder, True)
        self._wrote()

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to a table, which is created if need be."""
        df.write.mode("append").parquet(self.path(name))
        self._wrote()

    def write_csv(self, df: DataFrame, name: str, partition_by: str | None = None) -> None:
        """Write ``df`` as delimited text with a header line; quote where needed."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.options(**CSV_OPTIONS).csv(self.path(name))
        self._wrote()
