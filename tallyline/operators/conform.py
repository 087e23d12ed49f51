"""Conform records onto the standard columns and standardize their values.

Records carry their cells in the order of their own file's header. A single
equi-join on ``file_id`` attaches each loaded file's header positions; every
standard column is then one array lookup. The join is left to Spark: adaptive
execution broadcasts the file side when it is small and otherwise splits the
partitions of very large files (skew join), so one huge file never becomes a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import (
    iso_seconds,
    iso_seconds_offset,
    null_if_na_token,
    plain_number,
    strip_space,
)
from tallyline.operators.headers import STANDARD_COLUMNS, position_column

# Region spellings recoded after stripping (exact text).
REGION_RECODES = {"NORTH": "North", "Nrth": "North"}

FILE_COLUMNS = ["load_month", "source_file", "file_id"]


def conform_records(records: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row per record of a loaded file, cells placed by the file's header.

    ``loaded`` has one row per loaded file version with its header
    positions; ``row_ref`` is the record position.
    """
    positions = [position_column(c) for c in STANDARD_COLUMNS]
    files = loaded.select(*FILE_COLUMNS, *positions)
    joined = records.join(files, "file_id", "inner")
    cells = F.col("cells")
    out = [F.col(c) for c in FILE_COLUMNS] + [F.col("record_no").alias("row_ref")]
    for name in STANDARD_COLUMNS:
        pos = F.col(position_column(name))
        cell = F.when(pos > 0, F.try_element_at(cells, pos))
        out.append(null_if_na_token(cell).alias(name))
    return joined.select(*out)


def standardize_values(
    conformed: DataFrame, region_recodes: dict[str, str] = REGION_RECODES
) -> DataFrame:
    """Region trim and recode, date separators and numeric values.

    Columns: load_month, source_file, file_id, row_ref, the eight standard
    columns (value as double). The load time is stamped per request later
    (``stamp_rows``), so one standardization serves every request.
    """
    region = strip_space(F.col("region"))
    recode = F.create_map(*[F.lit(x) for kv in region_recodes.items() for x in kv])
    return conformed.withColumns(
        {
            "region": F.coalesce(F.try_element_at(recode, region), region) if region_recodes else region,
            "submitted_on": F.translate(F.col("submitted_on"), "/", "-"),
            "value": plain_number(F.col("value")),
        }
    )


def stamp_rows(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Attach each row's load request and its time stamps.

    ``loads`` maps file_id to the request that loads it (``effective_run_id``,
    ``requested_at``); a file loaded by several requests yields one row per
    request. Adds ``loaded_at`` and ``created_at``.
    """
    stamps = loads.select(
        "file_id", "effective_run_id", "requested_at",
        iso_seconds(F.col("requested_at")).alias("loaded_at"),
        iso_seconds_offset(F.col("requested_at")).alias("created_at"),
    )
    return rows.join(stamps, "file_id", "inner")


STANDARDIZED_COLUMNS = (
    FILE_COLUMNS + ["row_ref"] + STANDARD_COLUMNS + ["loaded_at"]
)
