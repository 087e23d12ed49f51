"""Near-duplicate documents by similarity sketches of their word shingles.

A document's set holds its distinct shingles. Every set gets a sketch with a
fixed number of coordinates, filled in rounds: in each round every shingle is
hashed to one coordinate and to a value, and the least value stays in those
coordinates that earlier rounds left empty. After as many rounds as there are
coordinates, each further round offers all shingles to one coordinate, so none
stays empty. Two sets agree in a coordinate about as often as they share
shingles. Bands of coordinates bring similar sets together, and the sets
themselves decide whether two documents are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.components import connected_components
from tallyline.llm.fingerprints import words_of
from tallyline.llm.storage import stored
from tallyline.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
COORDINATES = 512
# Chance that two sets just similar enough share no band.
MISSED = 1e-8
# Shingles whose sketches are filled together, and those of a block of sets compared in one task.
SKETCHED_AT_ONCE = 1 << 20
COMPARED_AT_ONCE = 1 << 20

_SET = pa.struct([
    ("n_shingles", pa.int64()),
    ("set_key", pa.binary()),
    ("places", pa.list_(pa.int64())),
])
_SET_DDL = "struct<n_shingles: long, set_key: binary, places: array<long>>"


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of MurmurHash3)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; fewer words make one shingle."""
    words = words_of(text or "")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(length, len(words))
    shingles = np.full(len(words) - n + 1 if n else 0, n, np.uint64)
    for i in range(n):
        shingles = mixed(shingles + hashes[i : i + len(shingles)])
    return np.unique(shingles)


def sketches(sets: list[np.ndarray], coordinates: int = COORDINATES) -> np.ndarray:
    """One row of ``coordinates`` values for every set; no set may be empty."""
    empty = np.uint64(2**64 - 1)
    out = np.full(len(sets) * coordinates, empty)
    shingles = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * coordinates):
        value = mixed(shingles + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        if turn < coordinates:
            place = row * coordinates + (value % np.uint64(coordinates)).astype(np.int64)
        else:
            place = row * coordinates + turn - coordinates
        free = out[place] == empty
        np.minimum.at(out, place[free], value[free])
        if turn % 4 == 3:
            unfinished = (out.reshape(-1, coordinates) == empty).any(axis=1)[row]
            shingles, row = shingles[unfinished], row[unfinished]
            if not len(row):
                break
    return out.reshape(-1, coordinates)


def band_rows(percent: int, coordinates: int = COORDINATES) -> int:
    """The most coordinates per band that still bring all similar sets together."""
    rows = 1
    while (1 - (percent / 100) ** (rows + 1)) ** (coordinates // (rows + 1)) <= MISSED:
        rows += 1
    return rows


def band_places(found: np.ndarray, rows: int) -> np.ndarray:
    """A number for every band of every sketch, equal where the bands are equal."""
    bands = found.shape[1] // rows
    parts = found[:, : bands * rows].reshape(-1, bands, rows)
    place = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for i in range(rows):
        place = mixed(place + parts[:, :, i])
    return place.view(np.int64)


def first_similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the first one that it reaches over pairs of similar sets.

    Each set reached looks for those not reached yet by the sets that hold its
    shingles. What has been reached leaves the lists, so a close group is done
    after a few looks.
    """
    size = np.array([len(s) for s in sets])
    end = np.cumsum(size)
    owner = np.repeat(np.arange(len(sets)), size)
    number = np.unique(np.concatenate(sets), return_inverse=True)[1]
    root = np.full(len(sets), -1)
    listed = 2 * len(sets) + 1
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first] = first
        reached = [first]
        while reached and (left := np.count_nonzero(root < 0)):
            if 2 * left < listed:
                listed, kept = left, root[owner] < 0
                holders = owner[kept][np.argsort(number[kept], kind="stable")]
                upto = np.cumsum(np.bincount(number[kept], minlength=number.max() + 1))
                since = np.concatenate([[0], upto[:-1]])
            one = reached.pop()
            own = number[end[one] - size[one] : end[one]]
            n = upto[own] - since[own]
            at = np.arange(n.sum()) + np.repeat(since[own] - np.cumsum(n) + n, n)
            shared = np.bincount(holders[at], minlength=len(sets))
            near = 100 * shared >= percent * (size[one] + size - shared)
            found = np.flatnonzero(near & (root < 0))
            root[found] = first
            reached += found.tolist()
    return root


def similar_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Group the documents whose shingle sets share ``percent`` of their union or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable over links, for every row of ``docs``; other columns
    may have any names. Texts without words, null ones too, have no shingles and
    are linked with nothing. Rows that share a ``doc_id`` count as one document
    with all their links. Rows without a ``doc_id`` are not linked and have no
    ``component_id``. An empty table gives an empty result.
    """
    rows = band_rows(percent)

    @F.arrow_udf(_SET_DDL)
    def sketched(texts: pa.Array) -> pa.Array:
        return _sketched([shingle_set(t.as_py(), shingle_words) for t in texts], rows)

    sets = stored(
        docs.select("doc_id", sketched.asNondeterministic()("text").alias("s")).select("doc_id", "s.*"),
        "shingle-sets",
    )
    known = sets.where("n_shingles > 0 and doc_id is not null")
    copied = (
        known.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first <> last")
    )
    copies = stored(
        known.join(copied, "set_key").where("doc_id <> first").select("set_key", "doc_id", "first"),
        "equal-sets",
    )
    single = known.join(copies, ["set_key", "doc_id"], "left_anti")
    teams = _candidates(single).join(single.select("doc_id", "n_shingles"), "doc_id")
    near = _confirmed(docs.select("doc_id", "text"), teams, shingle_words, percent)
    roots = connected_components(
        copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b")).union(near)
    )
    return sets.join(roots, sets.doc_id == roots.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def _sketched(sets: list[np.ndarray], rows: int) -> pa.Array:
    places = [np.empty(0, np.int64)] * len(sets)
    filled = [i for i, s in enumerate(sets) if len(s)]
    while filled:
        size = np.cumsum([len(sets[i]) for i in filled])
        n = max(1, int(np.searchsorted(size, SKETCHED_AT_ONCE)))
        for i, found in zip(filled[:n], band_places(sketches([sets[i] for i in filled[:n]]), rows)):
            places[i] = found
        filled = filled[n:]
    return pa.StructArray.from_arrays(
        [
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, places)]).astype(np.int32),
                np.concatenate([np.empty(0, np.int64), *places]),
            ),
        ],
        fields=list(_SET),
    )


def _candidates(sets: DataFrame) -> DataFrame:
    """``doc_id`` and ``team`` of all documents that may be linked; links stay within a team.

    A place is named by its first document. All names that a document meets belong
    to one team, so only names need to be connected, not documents.
    """
    met = sets.select(F.explode("places").alias("place"), "doc_id").repartition("place")
    shared = (
        met.groupBy("place").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first <> last")
    )
    names = stored(
        met.join(shared, "place").groupBy("doc_id").agg(F.collect_set("first").alias("firsts"))
        .select("doc_id", "firsts", F.array_min("firsts").alias("name")),
        "shared-places",
    )
    roots = connected_components(names.select(F.explode("firsts").alias("a"), F.col("name").alias("b")))
    return names.join(roots, names.name == roots.node, "left").select(
        "doc_id", F.coalesce("root", "name").alias("team")
    )


def _confirmed(docs: DataFrame, teams: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all documents of a team with similar sets.

    A team whose sets are too many for one task is cut into blocks, and every
    two blocks are compared in a task of their own. Texts take less room on the
    way there than their sets.
    """
    large = (
        teams.groupBy("team").agg(F.sum("n_shingles").alias("size"))
        .where(F.col("size") > COMPARED_AT_ONCE)
        .select("team", F.ceil(F.col("size") / COMPARED_AT_ONCE).alias("blocks"))
    )
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    pairs = F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: other != block),
        lambda other: F.least(block, other) * F.col("blocks") + F.greatest(block, other),
    )
    dealt = teams.join(large, "team", "left").select(
        "team", F.explode(F.coalesce(pairs, F.array(F.lit(0).cast("long")))).alias("part"), "doc_id",
    )
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, found = None, [], []
        for batch in batches:
            team, part, doc = (batch.column(i).to_pylist() for i in range(3))
            for i, text in enumerate(batch.column(3)):
                if key != (team[i], part[i]):
                    yield from _linked(ids, found, percent)
                    key, ids, found = (team[i], part[i]), [], []
                ids.append(doc[i])
                found.append(shingle_set(text.as_py(), shingle_words))
        yield from _linked(ids, found, percent)

    return stored(
        dealt.join(docs, "doc_id").select("team", "part", "doc_id", "text")
        .repartition(tasks, "team", "part").sortWithinPartitions("team", "part")
        .mapInArrow(compare, "a long, b long"),
        "similar-sets",
    )


def _linked(ids: list[int], sets: list[np.ndarray], percent: int) -> Iterator[pa.RecordBatch]:
    if len(ids) < 2:
        return
    ids, root = np.array(ids), first_similar(sets, percent)
    moved = root != np.arange(len(ids))
    if moved.any():
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"]
        )


def document_similarity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of those that share 85% of their three-word shingles."""
    found = similar_documents(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
    return found.withColumn("kept", F.expr("coalesce(doc_id = component_id, true)"))
