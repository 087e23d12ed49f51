"""Map each file's header cells onto the standard submission columns.

Header cells are stripped of surrounding white space (case kept) and renamed
through a fixed alias table; the standard names map to themselves and any
other name is ignored. Everything is computed per file with array
expressions, so no per-file loop runs on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import strip_space

# The eight standard submission columns, in their standard order.
STANDARD_COLUMNS = [
    "report_month",
    "team",
    "indicator_code",
    "region",
    "gender",
    "age_band",
    "value",
    "submitted_on",
]

# Header aliases accepted for standard columns (exact, case-sensitive).
HEADER_ALIASES = {
    "month": "report_month",
    "indicator": "indicator_code",
    "reported_value": "value",
    "age_group": "age_band",
    "submission_date": "submitted_on",
}


def _name_map(aliases: dict[str, str]) -> Column:
    pairs = []
    for name in STANDARD_COLUMNS:
        pairs += [F.lit(name), F.lit(name)]
    for alias, name in aliases.items():
        pairs += [F.lit(alias), F.lit(name)]
    return F.create_map(*pairs)


def standard_name(header_cell: Column, aliases: dict[str, str] = HEADER_ALIASES) -> Column:
    """Standard column name for an already stripped header cell, or NULL."""
    return F.try_element_at(_name_map(aliases), header_cell)


def position_column(name: str) -> str:
    return f"pos_{name}"


def with_header_map(files: DataFrame, aliases: dict[str, str] = HEADER_ALIASES) -> DataFrame:
    """Add the header map of every file.

    Adds: ``stripped`` (header cells without surrounding white space),
    ``mapped`` (standard name per cell or NULL), ``pos_<column>`` (1-based
    position of the first cell mapping to each standard column, 0 if none),
    ``missing``, ``ignored``, ``aliased`` and ``conflict``.
    """
    stripped = F.transform("header", lambda h: strip_space(h))
    with_cells = files.withColumn("stripped", stripped).withColumn(
        "mapped", F.transform("stripped", lambda h: standard_name(h, aliases))
    )
    known = F.filter("mapped", lambda m: m.isNotNull())
    pairs = F.arrays_zip(F.col("stripped").alias("cell"), F.col("mapped").alias("std"))
    cols = {
        "missing": F.filter(
            F.array(*[F.lit(c) for c in STANDARD_COLUMNS]),
            lambda c: F.array_position(F.col("mapped"), c) == F.lit(0),
        ),
        "ignored": F.transform(
            F.filter(pairs, lambda p: p["std"].isNull()), lambda p: p["cell"]
        ),
        "aliased": F.size(
            F.filter(pairs, lambda p: p["std"].isNotNull() & (p["std"] != p["cell"]))
        ).cast("bigint"),
        "conflict": F.size(known) != F.size(F.array_distinct(known)),
    }
    for name in STANDARD_COLUMNS:
        cols[position_column(name)] = F.array_position(F.col("mapped"), name).cast("int")
    return with_cells.withColumns(cols)


def header_conformance(files: DataFrame) -> DataFrame:
    """Per file: standard columns missing, header cells ignored, alias count, conflict."""
    return with_header_map(files).select(
        "file_id", "missing", "ignored", "aliased", "conflict"
    )
