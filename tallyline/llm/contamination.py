"""Find benchmark passages in documents with an FM-index per shard of the documents.

Every run of 13 words of a benchmark item is a phrase; an item of fewer words
is one phrase. Each batch of documents is a shard: its words are numbered by the
benchmark's vocabulary, and the stretches that hold nothing but such words, long
enough for a phrase, are indexed. No other stretch can hold a phrase. All phrases
are then searched at once, and their places merged into spans of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.phrase_index import PhraseIndex
from tallyline.sources.tables import read_table

PHRASE_WORDS = 13
# A document is contaminated if at least this share of its words lies in benchmark phrases.
CONTAMINATED_SHARE_INVERSE = 20
# Benchmark text searched in one pass over the documents; more text takes more passes.
BENCHMARK_BYTES_AT_ONCE = 16 << 20

# A-Z become a-z; digits, letters and all bytes of non-ASCII characters make up words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)

_FOUND = (
    "struct<n_words: long, spans: array<struct<start: long, end: long>>, items: array<string>>"
)
_FOUND_TYPE = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of digits, ASCII letters and non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class Phrases:
    """The numbered words and the phrases of a set of benchmark items."""

    def __init__(self, items: list[tuple[str, str | None]], length: int):
        self.number: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)]
            for i in range(max(1, len(words) - length + 1) if words else 0):
                owners.setdefault(tuple(words[i : i + length]), set()).add(item)
        self.by_length = {
            n: np.array([p for p in owners if len(p) == n], np.int64)
            for n in sorted({len(p) for p in owners})
        }
        self.owners = {
            n: [sorted(owners[tuple(p)]) for p in phrases.tolist()]
            for n, phrases in self.by_length.items()
        }

    def search(self, texts: list[str | None], before: list[dict | None]) -> list[dict]:
        """Per text: its word count, merged spans of hit words and the items found in it.

        ``before`` holds what earlier passes found in the same texts.
        """
        counts, runs, docs, at = [], [], [], []
        least = min(self.by_length, default=0)
        for doc, text in enumerate(texts):
            words = words_of(text)
            counts.append(len(words))
            if not least or len(words) < least:
                continue
            numbers = np.fromiter((self.number.get(w, 0) for w in words), np.int64, len(words))
            edge = np.flatnonzero(np.diff(np.concatenate([[False], numbers > 0, [False]])))
            for start, end in edge.reshape(-1, 2).tolist():
                if end - start >= least:
                    runs += [numbers[start:end], np.zeros(1, np.int64)]
                    docs.append(np.full(end - start + 1, doc))
                    at.append(np.arange(start, end + 1))
        hits: dict[int, list[tuple[int, int]]] = {}
        items: dict[int, set[str]] = {}
        if runs:
            index, docs, at = PhraseIndex(np.concatenate(runs)), np.concatenate(docs), np.concatenate(at)
            for length, phrases in self.by_length.items():
                which, place = index.find(phrases)
                for doc, start in np.unique(np.stack([docs[place], at[place]]), axis=1).T.tolist():
                    hits.setdefault(doc, []).append((start, start + length))
                for doc, phrase in np.unique(np.stack([docs[place], which]), axis=1).T.tolist():
                    items.setdefault(doc, set()).update(self.owners[length][phrase])
        out = []
        for doc, n in enumerate(counts):
            earlier = before[doc] or {"spans": [], "items": []}
            spans = hits.get(doc, []) + [(s["start"], s["end"]) for s in earlier["spans"]]
            out.append({
                "n_words": n,
                "spans": [{"start": s, "end": e} for s, e in merged(spans)],
                "items": sorted(items.get(doc, set()).union(earlier["items"])),
            })
        return out


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def benchmark_hits(
    text: Column | str, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS
) -> Column:
    """What of a benchmark each text holds: ``n_words``, ``spans`` of word positions, ``items``.

    ``benchmark`` has ``item_id`` and ``text``. Items are named by their id as
    text; items without an id are looked for, and named by an empty string.
    Null texts hold no words. Ids that repeat count as one item. The benchmark
    travels with the tasks, in as many passes as its size takes.
    """
    rows = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text"
    ).where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    passes = 1 + size // BENCHMARK_BYTES_AT_ONCE
    found = F.lit(None).cast(_FOUND)
    for i in range(passes):
        part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i)
        phrases = Phrases([tuple(r) for r in part.collect()], phrase_words)
        found = _search(phrases)(text, found)
    return found


def _search(phrases: Phrases):
    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        return pa.array(phrases.search(texts.to_pylist(), before.to_pylist()), _FOUND_TYPE)

    return search.asNondeterministic()


def _n_hit(found: Column) -> Column:
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def _is_contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (n_hit * CONTAMINATED_SHARE_INVERSE >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which less than a twentieth repeats the benchmark, with all columns."""
    name = "benchmark_hits"
    while name in docs.columns:
        name += "_"
    found = docs.withColumn(name, benchmark_hits("text", benchmark))
    hit = F.col(name)
    return found.where(~_is_contaminated(_n_hit(hit), hit["n_words"])).select(docs.columns)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    docs = read_table(spark, tables_dir, "documents")
    benchmark = read_table(spark, tables_dir, "benchmark")
    found = docs.select("doc_id", benchmark_hits("text", benchmark).alias("found"))
    n_hit = F.col("n_hit")
    return (
        found.select(
            "doc_id",
            F.col("found.n_words").alias("n_words"),
            _n_hit(F.col("found")).alias("n_hit"),
            F.size("found.items").cast("long").alias("n_items"),
            F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        )
        .withColumn("contaminated", _is_contaminated(n_hit, F.col("n_words")))
    )
