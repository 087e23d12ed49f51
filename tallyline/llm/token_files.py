"""Token ids in Parquet files that can be read by document, column and page.

Documents stand in ascending order of ``doc_id`` across and within the files,
so the minima and maxima in the page indexes lead a filter on ``doc_id`` to few
pages. Ids are a list column with a dictionary, which packs them into as many
bits as the distinct ids of a row group need; positions and sizes are delta
encoded. Row groups are kept small enough to be written and read in little
memory.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.llm.encoding import (
    ID_TYPE, default_tokenizer, encoder, id_list_array, tokenizer_json,
)
from tallyline.llm.storage import new_folder
from tallyline.sources.tables import read_table

END_ID = 0

_SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, tokens array<int>"

PARQUET_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_part": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.dictionary.page.size": str(1 << 20),
    "compression": "zstd",
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID
) -> None:
    """Encode whole texts and write their ids, each document's followed by ``end_id``.

    Null texts count as empty. Rows without a ``doc_id`` come first; rows that
    share one stand together, in an order set by their texts.
    """
    content = tokenizer_json(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, end, start = TaskContext.get().partitionId(), np.array([end_id], ID_TYPE).tobytes(), 0
        ids = encoder(content).ids
        for batch in batches:
            at, texts = 0, batch.column(1)
            while at < len(texts):
                packed, size = [], 0
                while at + len(packed) < len(texts) and size < 16 << 20:
                    packed.append(ids(texts[at + len(packed)].as_py() or "") + end)
                    size += len(packed[-1])
                n = np.array([len(p) // 4 for p in packed], np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(n)),
                    pa.array(np.full(len(n), part, np.int32)),
                    pa.array(start + np.cumsum(n) - n),
                    pa.array(n),
                    id_list_array(packed),
                ], ["doc_id", "part", "start_in_part", "n_tokens", "tokens"])
                at += len(n)
                start += int(n.sum())

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(encode, _SCHEMA)
        .write.options(**PARQUET_OPTIONS).parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``tokens``."""
    files = spark.read.schema(_SCHEMA).parquet(path)
    # One row for each file; only two narrow columns are read for it.
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    first = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return files.join(F.broadcast(first), "part").select(
        "doc_id", (F.col("first") + F.col("start_in_part")).alias("start"), "n_tokens", "tokens"
    )


@F.arrow_udf(T.LongType())
def ids_checksum(tokens: pa.Array) -> pa.Array:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    values = tokens.values.to_numpy().astype(ID_TYPE, copy=False)
    ends = tokens.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids to token files and report each document as read back."""
    path = new_folder(spark, "token-files")
    docs = read_table(spark, tables_dir, "documents")
    write_token_files(docs, path, default_tokenizer("byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", ids_checksum("tokens").alias("ids_crc32")
    )
