"""Read the input tables of the reporting job.

Inputs are Parquet tables named ``<name>.parquet`` in one folder:

* ``submission_files``: one row per received file (month folder, base name,
  format, workbook sheet, header cells, arrival time);
* ``submission_records``: one row per data record (file, position, cells);
* ``indicator_registry``: indicator definitions with baseline and target;
* ``load_requests``: requests to (re)load a month folder.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = ["submission_files", "submission_records", "indicator_registry", "load_requests"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Inputs:
    """The four input tables as lazy DataFrames."""

    files: DataFrame
    records: DataFrame
    registry: DataFrame
    requests: DataFrame

    def of_months(self, months: list[str]) -> Inputs:
        """The files and requests of some load months; records and registry stay whole."""
        chosen = F.col("load_month").isin(months)
        return replace(self, files=self.files.where(chosen), requests=self.requests.where(chosen))


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(
        files=read_table(spark, folder, "submission_files"),
        records=read_table(spark, folder, "submission_records"),
        registry=read_table(spark, folder, "indicator_registry"),
        requests=read_table(spark, folder, "load_requests"),
    )
