"""Shuffle documents globally and deal them out to shards, in two passes.

The first pass scatters the rows by a seeded hash over buckets that each fit
into a task's memory. The second shuffles every bucket in memory (Fisher-Yates)
and writes it. Buckets one after another make up one long random order, which
is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallyline.llm.storage import new_folder, stored
from tallyline.sources.tables import read_table

SHARDS = 16
BUCKET_BYTES = 16 << 20


def write_shuffled_shards(
    docs: DataFrame, path: str, shards: int = SHARDS, bucket_bytes: int = BUCKET_BYTES, seed: int = 7
) -> None:
    """Write ``docs`` in random order to ``path``, in one folder for each shard.

    All columns are kept, and ``shard`` and ``slot`` (the row's place in its
    shard, from 0) are added; columns that already have these names are
    replaced. The order depends on ``doc_id``, ``seed`` and the bucket count.
    Rows that share a ``doc_id`` go to the same bucket.
    """
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    buckets = 1 + size // bucket_bytes
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(buckets)).cast("int")
    counts = stored(docs.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n")), "buckets")
    rows = counts.agg(F.sum("n")).first()[0] or 0
    before = W.orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    first = stored(
        counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")),
        "bucket-starts",
    )
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record")
    shuffled = (
        docs.select(bucket.alias("bucket"), record)
        .repartitionById(buckets, "bucket")
        .sortWithinPartitions("record.doc_id")
        .groupBy("bucket")
        .agg(F.shuffle(F.collect_list("record"), seed).alias("records"))
        .join(first, "bucket")
        .select("first", F.posexplode("records").alias("nth", "record"))
    )
    shard, slot = _cut(F.col("first") + F.col("nth"), rows, shards)
    (
        shuffled.select("record.*", shard.alias("shard"), slot.alias("slot"))
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").parquet(path)
    )


def _cut(position: Column, rows: int, shards: int) -> tuple[Column, Column]:
    """Shard and slot of a position when the first ``rows % shards`` shards hold one row more."""
    low, longer = divmod(rows, shards)
    edge = longer * (low + 1)
    is_longer = position < edge
    behind = position - edge
    shard = F.when(is_longer, F.floor(position / (low + 1))).otherwise(
        longer + F.floor(behind / max(1, low))
    )
    slot = F.when(is_longer, position % (low + 1)).otherwise(behind % max(1, low))
    return shard.cast("int"), slot.cast("long")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards and report them as read back from the files."""
    path = new_folder(spark, "shards")
    docs = read_table(spark, tables_dir, "documents")
    write_shuffled_shards(docs, path)
    schema = docs.drop("shard", "slot").schema.add("slot", "long").add("shard", "integer")
    text = F.coalesce(F.col("text"), F.lit(""))
    return spark.read.schema(schema).parquet(path).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
