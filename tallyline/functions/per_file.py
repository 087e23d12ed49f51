"""Tables with one small row per file, as joined to the records of those files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to so many rows are copied to every executor, which spares shuffling the records.
# The planner's own threshold counts bytes and is passed by some ten thousand files.
COPIED_FILES = 2_000_000


def beside_records(files: DataFrame) -> DataFrame:
    """Mark ``files`` to be copied to every executor in joins, unless there are too many.

    The rows are counted, so ``files`` should be persisted or checkpointed.
    """
    return F.broadcast(files) if files.count() <= COPIED_FILES else files
