"""Approximate nearest neighbours with forests of sorted hash strings.

Rows are dealt into blocks of bounded size, and each block gets a forest: every
tree holds the block's rows in order of a string of random hyperplane signs. A
query descends each tree to the rows that share its longest prefix, then
shortens the prefix in all trees together until they offer enough candidates.
Those are scored exactly. All queries visit all blocks, block by block, and the
best of each block meet at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallyline.llm.storage import stored
from tallyline.sources.tables import read_table

NEIGHBOURS = 20
TREES = 48
STRING_BITS = 24
BLOCK_ROWS = 8192
QUERY_ROWS = 1024
# Rows that the trees of a block must offer together, counted once per tree: this
# share of the block's rows, and so many more.
OFFERED_SHARE = 0.5
OFFERED_LEAST = 2000

_BLOCK = "size int, block int, ids binary, vectors binary, strings binary, rows binary, longest double"


def _strings(vectors: np.ndarray, longest: float, bits: int, trees: int) -> np.ndarray:
    """One hash string per tree and row, as integers.

    Each vector gets one more component that brings it to length ``longest``.
    The angle to a query then orders rows as their inner product with it does.
    """
    planes = np.random.default_rng(0).normal(size=(vectors.shape[1] + 1, trees * bits))
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    signs = np.column_stack([vectors, rest]) @ planes > 0
    return signs.reshape(len(vectors), trees, bits).transpose(1, 0, 2) @ (1 << np.arange(bits)[::-1])


def _vectors(arrays: pd.Series) -> np.ndarray:
    return np.stack(arrays.to_list()).astype(np.float64)


class Forest:
    """The sorted hash strings of one block, a row of ``strings`` and ``rows`` for each tree."""

    def __init__(self, ids, vectors, strings, rows, longest):
        self.ids, self.vectors, self.longest = ids, vectors, longest
        self.strings, self.rows = strings, rows

    @classmethod
    def grow(cls, ids: np.ndarray, vectors: np.ndarray) -> Forest:
        longest = float(np.sqrt((vectors**2).sum(axis=1).max()))
        strings = _strings(vectors, longest, STRING_BITS, TREES)
        rows = np.argsort(strings, axis=1, kind="stable")
        return cls(ids, vectors, np.take_along_axis(strings, rows, 1), rows, longest)

    def candidates(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Per query the rows that share a prefix with it in some tree."""
        norms = np.sqrt((queries**2).sum(axis=1, keepdims=True))
        own = _strings(queries / norms, 1.0, STRING_BITS, TREES)
        offered = OFFERED_SHARE * len(self.ids) + OFFERED_LEAST
        low = np.zeros((TREES, len(queries)), np.int64)
        high = np.zeros_like(low)
        waiting = np.arange(len(queries))
        for cut in range(STRING_BITS + 1):  # prefixes get shorter by one sign at a time
            prefix = own[:, waiting] >> cut
            for tree in range(TREES):
                low[tree, waiting] = np.searchsorted(self.strings[tree], prefix[tree] << cut)
                high[tree, waiting] = np.searchsorted(self.strings[tree], (prefix[tree] + 1) << cut)
            enough = (high - low)[:, waiting].sum(axis=0) >= offered
            waiting = waiting[~enough]
        for q in range(len(queries)):
            seen = np.zeros(len(self.ids), bool)
            for tree in range(TREES):
                seen[self.rows[tree, low[tree, q] : high[tree, q]]] = True
            yield np.flatnonzero(seen)

    def nearest(self, query_ids, queries, count: int):
        """The best candidates of each query: query id, row id and inner product."""
        for own_id, query, rows in zip(query_ids, queries, self.candidates(queries)):
            rows = rows[self.ids[rows] != own_id]
            score = (self.vectors[rows] * query).sum(axis=1)
            if len(rows) > count:
                least = np.partition(score, len(rows) - count)[len(rows) - count]
                rows, score = rows[score >= least], score[score >= least]
            best = np.lexsort((self.ids[rows], -score))[:count]
            yield np.full(len(best), own_id), self.ids[rows[best]], score[best]


def nearest_neighbours(rows: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` rows with the largest inner product found for each query.

    Both frames have ``vec_id`` and ``embedding``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double
    precision; ties go to the smaller ``vec_id``, and a query never finds its
    own id. Rows without an id or vector, zero vectors and those with null or
    non-finite components take no part. Vectors of different sizes are not
    compared.
    """
    rows, queries = _usable(rows), _usable(queries)
    blocks = 1 + rows.count() // BLOCK_ROWS
    query_blocks = 1 + queries.count() // QUERY_ROWS
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def grow(keys: tuple, block: pd.DataFrame) -> pd.DataFrame:
        forest = Forest.grow(block.vec_id.to_numpy(), _vectors(block.embedding))
        return pd.DataFrame([(
            *map(int, keys), forest.ids.tobytes(), forest.vectors.tobytes(),
            forest.strings.astype(np.int32).tobytes(), forest.rows.astype(np.int32).tobytes(),
            forest.longest,
        )], columns=["size", "block", "ids", "vectors", "strings", "rows", "longest"])

    def gather(keys: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [(*map(int, keys), block.vec_id.to_numpy().tobytes(), _vectors(block.embedding).tobytes())],
            columns=["size", "query_block", "query_ids", "queries"],
        )

    index = stored(
        rows.withColumn("block", part(blocks)).groupBy("size", "block").applyInPandas(grow, _BLOCK),
        "forests",
    )
    asked = queries.withColumn("query_block", part(query_blocks)).groupBy(
        "size", "query_block"
    ).applyInPandas(gather, "size int, query_block int, query_ids binary, queries binary")
    visits = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                visit = batch.slice(row, 1).to_pylist()[0]
                yield from _visit(visit, count)

    found = index.join(visits, ["size", "block"]).repartition(
        blocks * query_blocks, "size", "block", "query_block"
    ).mapInArrow(search, "query_id long, vec_id long, score double")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def _visit(visit: dict, count: int) -> Iterator[pa.RecordBatch]:
    ids = np.frombuffer(visit["ids"], np.int64)
    forest = Forest(
        ids,
        np.frombuffer(visit["vectors"]).reshape(len(ids), -1),
        np.frombuffer(visit["strings"], np.int32).reshape(-1, len(ids)),
        np.frombuffer(visit["rows"], np.int32).reshape(-1, len(ids)),
        visit["longest"],
    )
    query_ids = np.frombuffer(visit["query_ids"], np.int64)
    queries = np.frombuffer(visit["queries"]).reshape(len(query_ids), -1)
    found = list(forest.nearest(query_ids, queries, count))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"]
    )


def _usable(rows: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"),
        F.size("embedding").alias("size"),
    ).where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest embeddings of every embedding whose id is divisible by 20."""
    rows = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(rows, rows.where("vec_id % 20 = 0"))
