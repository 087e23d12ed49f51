"""Pack tokenized documents into as few sequences of a fixed length as possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallyline.llm.encoding import (
    ID_TYPE, default_tokenizer, encoder, id_list_array, tokenizer_json,
)
from tallyline.llm.packing_plan import Filling, plan_sequences
from tallyline.llm.storage import stored
from tallyline.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0

_PIECE = (
    "part int, doc_id long, piece int, start long, length int, rank long, "
    "tokens array<int>, ids_crc32 long"
)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Every document's ids with ``end_id`` behind them, cut where they exceed ``capacity``.

    One row per piece: its place in the document, tokens and their checksum.
    ``part`` and ``rank`` number the pieces of each length within one task.
    Null texts count as empty and give one piece with the end id.
    """
    content = tokenizer_json(tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, end = TaskContext.get().partitionId(), np.array([end_id], ID_TYPE).tobytes()
        seen = np.zeros(capacity + 1, np.int64)
        encode = encoder(content).ids
        for batch in batches:
            rows, tokens, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, int(seen[length]), zlib.crc32(own)))
                    tokens.append(own)
                    seen[length] += 1
                size += len(ids)
                if size > 16 << 20:
                    yield _pieces(part, rows, tokens)
                    rows, tokens, size = [], [], 0
            if rows:
                yield _pieces(part, rows, tokens)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECE)


def _pieces(part: int, rows: list[tuple], tokens: list[bytes]) -> pa.RecordBatch:
    doc_id, piece, start, length, rank, crc = map(list, zip(*rows))
    return pa.RecordBatch.from_arrays([
        pa.array([part] * len(rows), pa.int32()),
        pa.array(doc_id, pa.int64()),
        pa.array(piece, pa.int32()),
        pa.array(start, pa.int64()),
        pa.array(length, pa.int32()),
        pa.array(rank, pa.int64()),
        id_list_array(tokens),
        pa.array(crc, pa.int64()),
    ], ["part", "doc_id", "piece", "start", "length", "rank", "tokens", "ids_crc32"])


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Place every piece of every document in a sequence.

    Returns ``doc_id``, ``piece``, ``start`` and ``length`` (the piece within
    its document), ``tokens``, ``ids_crc32``, ``sequence_id`` and ``offset``
    (its place there; a sequence has no gaps). The tokens are written once to
    the shared folder. The plan is made from the histogram of lengths, of at
    most ``capacity`` rows; each piece finds its own place in it by its rank
    among the pieces of its length.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, end_id), "token-pieces")
    by_part = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    before = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    first = by_part.select(
        "part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank")
    )
    place = _placement(plan_sequences(counts))
    return (
        pieces.join(first, ["part", "length"])
        .withColumn("place", place("length", F.col("first_rank") + F.col("rank")))
        .select("doc_id", "piece", "start", F.col("length").cast("long"), "tokens", "ids_crc32",
                "place.sequence_id", "place.offset")
    )


def _placement(plan: list[Filling]):
    """A function of (length, rank among that length) that gives sequence and offset."""
    slots, sequence = {}, 0
    for filling in plan:
        offset = 0
        for length, many in filling.pieces:
            slots.setdefault(length, []).append((filling.copies * many, many, sequence, offset))
            offset += length * many
        sequence += filling.copies
    tables = {}
    for length, rows in slots.items():
        total, many, sequence_id, offset = np.array(rows, np.int64).T
        tables[length] = (np.cumsum(total) - total, many, sequence_id, offset)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        out = np.zeros((2, len(rank)), np.int64)
        for n in np.unique(length).tolist():
            rows = np.flatnonzero(length == n)
            first, many, sequence_id, offset = tables[n]
            slot = np.searchsorted(first, rank[rows], side="right") - 1
            copy, nth = np.divmod(rank[rows] - first[slot], many[slot])
            out[:, rows] = sequence_id[slot] + copy, offset[slot] + nth * n
        return pa.StructArray.from_arrays([pa.array(out[0]), pa.array(out[1])], ["sequence_id", "offset"])

    return place


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document stands in the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs, default_tokenizer("word_bpe_49k.json")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
