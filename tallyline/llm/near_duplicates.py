"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

Two fingerprints are linked if they differ in at most ``max_bits`` bits. Every
bit position gets a nonzero vector of ``max_bits + 1`` binary digits, and every
nonzero vector of that length makes a table, whose mask holds the positions
with an odd inner product. At most ``max_bits`` positions never span the whole
space, so some vector is orthogonal to all of them: its mask avoids every bit
in which a linked pair differs, and the pair surely meets in that table. Half
the bits stay in each mask, so that few others meet there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.components import connected_components
from tallyline.llm.fingerprints import simhash
from tallyline.llm.storage import stored
from tallyline.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
# Fingerprints of one masked value that are compared with each other directly.
COMPARED_AT_ONCE = 2000

_LINK = "a long, b long, crowded boolean"


def covering_masks(max_bits: int) -> list[int]:
    """Masks of which at least one avoids any ``max_bits`` given positions, as signed longs."""
    vectors = 2 ** (max_bits + 1) - 1
    position = [1 + i % vectors for i in range(64)]
    masks = [
        sum(1 << i for i in range(64) if (position[i] & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = [simhash(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Group the documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest ``doc_id`` of the group, for every row of ``docs``. Equal texts
    share a fingerprint and enter the search once. Texts without words, null
    ones too, have fingerprint zero and are linked like any other. Rows without
    a ``doc_id`` are searched, but never name a group that has another id.
    """
    if max_bits < 0 or max_bits % 2 or max_bits > 8:
        raise ValueError("max_bits must be 0, 2, 4, 6 or 8")
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    groups = stored(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-prints"
    )
    links = _links(groups.select("fingerprint"), max_bits)
    roots = connected_components(links)
    named = groups.join(roots, groups.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    # Only groups of several fingerprints need another name than their own first id.
    linked = named.where("root <> fingerprint").select("root").distinct()
    first = (
        named.join(linked, "root", "left_semi")
        .groupBy("root").agg(F.min("first_id").alias("group_id"))
    )
    names = named.join(first, "root", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id")
    )
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other."""
    masked = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m)))
        for i, m in enumerate(covering_masks(max_bits))
    ]
    met = prints.select(F.explode(F.array(*masked)).alias("place"), "fingerprint")
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compare(batches, max_bits)

    found = stored(
        met.repartition(tasks, "place").sortWithinPartitions("place").mapInArrow(compare, _LINK),
        "print-links",
    )
    # A crowded place is linked through common neighbours: two fingerprints differ in
    # at most max_bits bits just if some value is within half as many bits of both.
    near = found.where("crowded").select("a").distinct().select(
        "a", F.explode(_ball("a", max_bits // 2)).alias("between")
    )
    least = near.groupBy("between").agg(F.min("a").alias("b"))
    through = near.join(least, "between").where("a <> b").select("a", "b")
    return found.where("not crowded").select("a", "b").union(through)


def _ball(column: str, radius: int):
    """All values within ``radius`` bits of a column."""
    flips = [
        sum(1 << i for i in bits) for r in range(radius + 1) for bits in combinations(range(64), r)
    ]
    signed = np.array(flips, np.uint64).view(np.int64).tolist()
    return F.transform(F.lit(signed), lambda flip: F.col(column).bitwiseXOR(flip))


def _compare(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints of each place; batches come in order of place."""
    place, prints = np.empty(0, np.int64), np.empty(0, np.int64)
    crowded = None
    for batch in batches:
        place = np.concatenate([place, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy()])
        last = int(np.searchsorted(place, place[-1]))  # the last place may go on
        yield from _link_places(place[:last], prints[:last], max_bits, crowded)
        place, prints = place[last:], prints[last:]
        if last:
            crowded = None
        if len(prints) > COMPARED_AT_ONCE or crowded is not None:
            yield _crowd(prints)
            crowded, place, prints = place[0], place[:0], prints[:0]
    yield from _link_places(place, prints, max_bits, crowded)


def _link_places(place, prints, max_bits, crowded) -> Iterator[pa.RecordBatch]:
    """``crowded``: a place whose first fingerprints have been handed on as crowded."""
    if not len(place):
        return
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    ends = np.append(starts[1:], len(place))
    if crowded is not None and place[0] == crowded:
        yield _crowd(prints[: ends[0]])
        starts, ends = starts[1:], ends[1:]
    pairs = ends - starts > 1
    a, b = [], []
    for start, end in zip(starts[pairs].tolist(), ends[pairs].tolist()):
        group = np.unique(prints[start:end])
        if len(group) > COMPARED_AT_ONCE:
            yield _crowd(group)
            continue
        bits = group.view(np.uint64)
        near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= max_bits
        root = _least_reachable(near)
        moved = root != np.arange(len(group))
        a.append(group[moved])
        b.append(group[root[moved]])
    if a:
        a, b = np.concatenate(a), np.concatenate(b)
        yield _batch(a, b, np.zeros(len(a), bool))


def _least_reachable(near: np.ndarray) -> np.ndarray:
    """For each row of a small symmetric matrix of links, the first row it leads to."""
    root = np.arange(len(near))
    while True:
        nearest = np.where(near, root[None, :], len(near)).min(axis=1)
        if np.array_equal(nearest, root):
            return root
        root = nearest


def _crowd(prints: np.ndarray) -> pa.RecordBatch:
    return _batch(prints, prints, np.ones(len(prints), bool))


def _batch(a, b, crowded) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(a), pa.array(b), pa.array(crowded)], ["a", "b", "crowded"]
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without those that are near copies of one with a smaller ``doc_id``.

    All columns stay. Rows that share a ``doc_id`` count as one document; rows
    without one are kept.
    """
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its near-duplicate group."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )
