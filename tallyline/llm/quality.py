"""Text quality by pairwise ranking.

A linear score is learned from preference pairs, each a text labelled good
beside one labelled bad: the probability that the good one wins is the logistic
function of the difference of their scores (the Bradley-Terry model). The score
at the quantile that splits the labelled texts as their labels do becomes the
threshold between documents to keep and to reject.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources.tables import read_table

# Labelled texts are compared in groups of about so many, with so many of either label at least.
GROUP_TEXTS = 1_000
OPPONENTS = 50
# The threshold's rank among all labelled texts is right to one part in so many.
THRESHOLD_RANKS = 100_000

# Kinds of bytes: space and control, line break, a-z, A-Z, digit, sentence mark, other mark,
# part of a non-ASCII character.
_KINDS = 8
_KIND = np.zeros(256, np.uint8)
_KIND[10] = 1
_KIND[33:127] = 6
_KIND[97:123] = 2
_KIND[65:91] = 3
_KIND[48:58] = 4
_KIND[[ord(c) for c in ".,;:?'\"-()"]] = 5
_KIND[128:] = 7
_BYTES_AT_ONCE = 1 << 20


def text_features(text: str | None) -> np.ndarray:
    """Measures of a whole text: which kinds of bytes follow each other, length and repetition.

    Null and empty texts have only zeros.
    """
    out = np.zeros(_KINDS**2 + 6)
    if not text:
        return out
    raw = np.frombuffer(text.encode(), np.uint8)
    pairs = np.zeros(_KINDS**2, np.int64)
    for i in range(0, len(raw), _BYTES_AT_ONCE):
        kind = _KIND[raw[i : i + _BYTES_AT_ONCE + 1]]
        pairs += np.bincount(kind[:-1] * _KINDS + kind[1:], minlength=_KINDS**2)
    out[: _KINDS**2] = np.sqrt(pairs / len(raw))
    words, lines = text.split(), text.split("\n")
    out[_KINDS**2 :] = (
        1,
        np.log1p(len(raw)),
        np.log1p(len(words)),
        len(set(words)) / max(1, len(words)),
        len(set(lines)) / len(lines),
        np.log1p(len(text) / max(1, len(words))),
    )
    return out


@dataclass(frozen=True)
class QualityRanker:
    """A fitted linear score and its threshold."""

    weights: np.ndarray
    threshold: float

    def score(self, text: str | None) -> float:
        """From 0 to 1; at least 0.5 at or above the threshold."""
        distance = float(text_features(text) @ self.weights) - self.threshold
        return float(1 / (1 + np.exp(-np.clip(distance, -30, 30))))

    def scores(self, text: Column | str) -> Column:
        ranker = self

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array([ranker.score(t.as_py()) for t in texts], pa.float64())

        return score.asNondeterministic()(text)


def _feature_bytes(texts: pa.Array) -> pa.Array:
    return pa.array([text_features(t.as_py()).astype(np.float32).tobytes() for t in texts], pa.binary())


def _matrix(column: pa.Array) -> np.ndarray:
    """Stored features as one row of numbers per text."""
    width = len(text_features(None))
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, width).astype(np.float64)


def compared_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every labelled text beside one of the other label: ``good``, and features ``x`` and ``other``.

    Texts are dealt by a hash of their ids into groups of about ``GROUP_TEXTS`` and compared
    within them. Texts of a rare label serve in several groups, so that none is without
    them; each still has one row of its own. Empty unless both labels have texts.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select(
        "doc_id", (F.col("quality") == 1).alias("good")
    )
    texts = docs.select("doc_id", F.arrow_udf(_feature_bytes, "binary")("text").alias("x")).join(known, "doc_id")
    counts = {r.good: r["count"] for r in known.groupBy("good").count().collect()}
    groups = -(-sum(counts.values()) // GROUP_TEXTS)
    copies = {good: min(groups, -(-OPPONENTS * groups // n)) for good, n in counts.items()}
    last = F.when(F.col("good"), copies.get(True, 1) - 1).otherwise(copies.get(False, 1) - 1)
    dealt = texts.withColumn("copy", F.explode(F.sequence(F.lit(0), last))).withColumn(
        "group", F.pmod(F.xxhash64("doc_id") + F.col("copy"), F.lit(max(1, groups)))
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("x", "ascending")])
        good, own = np.array(group["good"]), np.array(group["copy"]) == 0
        sides = {label: np.flatnonzero(good == label) for label in (True, False)}
        rows, others = [], []
        for label, texts_of_label in sides.items():
            if len(sides[not label]):
                rows.append(texts_of_label)
                others.append(np.resize(sides[not label], len(texts_of_label)))
        rows, others = (np.concatenate([np.zeros(0, int), *side]) for side in (rows, others))
        kept = own[rows]
        x = group["x"]
        return pa.table({"good": good[rows[kept]], "x": x.take(rows[kept]), "other": x.take(others[kept])})

    return dealt.groupBy("group").applyInArrow(compare, "good boolean, x binary, other binary")


def fit_ranker(docs: DataFrame, labels: DataFrame) -> QualityRanker:
    """Learn from all texts labelled 1 (good) and 0 (bad) in ``labels.quality``.

    Each step of the fit is summed over all comparisons where they are; only these
    sums reach the planning machine. Rows with other or null labels don't count.
    Without examples of both labels every text scores 0.5.
    """
    compared = compared_texts(docs, labels).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit(compared)
    finally:
        compared.unpersist()


def _slope_and_curve(compared: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the logistic loss of all comparisons."""
    width = len(weights)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            sign = np.where(np.array(batch["good"]), 1.0, -1.0)
            difference = (_matrix(batch["x"]) - _matrix(batch["other"])) * sign[:, None]
            wins = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
            total[0] += difference.T @ (wins - 1)
            total[1:] += (difference * (wins * (1 - wins))[:, None]).T @ difference
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "part": total.ravel()})

    parts = compared.mapInArrow(sums, "place long, part double").groupBy("place").agg(F.sum("part").alias("total"))
    total = np.zeros((width + 1) * width)
    for place, part in parts.collect():
        total[place] = part
    total = total.reshape(width + 1, width)
    return total[0], total[1:]


def _fit(compared: DataFrame) -> QualityRanker:
    counts = {r.good: r["count"] for r in compared.groupBy("good").count().collect()}
    weights = np.zeros(len(text_features(None)))
    if not counts:
        return QualityRanker(weights, 0.0)
    ridge = None
    for _ in range(25):  # Newton's method on the logistic loss of the differences
        slope, curve = _slope_and_curve(compared, weights)
        if ridge is None:  # in proportion to how much each measure varies
            spread = 4 * np.diag(curve)
            varies = spread > 1e-9 * sum(counts.values())
            ridge = np.where(varies, 1e-3 * spread, 1.0)
        step = np.where(varies, np.linalg.solve(curve + np.diag(ridge), slope + ridge * weights), 0)
        weights = weights - step
        if np.abs(step * np.sqrt(spread / sum(counts.values()))).max() < 1e-6:
            break
    return QualityRanker(weights, _threshold(compared, weights, counts.get(False, 0) / sum(counts.values())))


def _threshold(compared: DataFrame, weights: np.ndarray, bad: float) -> float:
    """The score below which the share ``bad`` of all labelled texts lies."""

    @F.arrow_udf("double")
    def score(x: pa.Array) -> pa.Array:
        return pa.array(_matrix(x) @ weights)

    half = 0.5 / compared.count()
    sides = F.percentile_approx("score", [max(0.0, bad - half), min(1.0, bad + half)], THRESHOLD_RANKS)
    return float(np.mean(compared.select(score("x").alias("score")).agg(sides).first()[0]))


def is_held_out(doc_id: Column | str) -> Column:
    """A third of all documents, chosen by a checksum of the id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def ranker_from_tables(spark: SparkSession, tables_dir: str, docs: DataFrame) -> QualityRanker:
    """A ranker learned from the table ``labels``, without held-out documents."""
    labels = read_table(spark, tables_dir, "labels")
    return fit_ranker(docs, labels.where(~is_held_out("doc_id")))


def keep_good_documents(docs: DataFrame, ranker: QualityRanker) -> DataFrame:
    """The documents that score 0.5 or more, with all their columns."""
    return docs.where(ranker.scores("text") >= 0.5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: good)."""
    docs = read_table(spark, tables_dir, "documents")
    ranker = ranker_from_tables(spark, tables_dir, docs)
    return docs.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), ranker.scores("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
