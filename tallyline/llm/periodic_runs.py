"""Stretches of text that repeat the same words over and over.

A run is a longest stretch of words in which words a period apart are equal; it
holds at least two periods and a least number of words. A text is read once,
word by word. The earlier places of the current words tell at which lags the
text repeats itself, and every such lag keeps the place where its match began.
When a match ends and was as long as its lag, it was a run.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12

_FOUND = (
    "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>,"
    " collapsed: string>"
)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND_TYPE = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def periodic_runs(words: list, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start, then period.

    A run's second and later periods match what lies one period before, so at
    least half of ``least_words`` words match in a row. Places are therefore kept
    for groups of that many words: few groups of ordinary text come twice.
    """
    width = max(1, (least_words + 1) // 2)
    groups = list(zip(*(islice(words, i, None) for i in range(width))))
    if len(set(groups)) == len(groups):
        return []
    places: dict[tuple, list[int]] = {}
    matches: dict[int, int] = {}  # lag -> where its match began
    runs = []

    def end(lag: int, began: int, at: int) -> None:
        if at - began >= max(lag, least_words - lag):
            runs.append((began - lag, at - began + lag, lag))

    for last, group in enumerate(groups, width - 1):
        going = {}
        for lag, began in matches.items():
            if words[last] == words[last - lag]:
                going[lag] = began
            else:
                end(lag, began, last)
        matches = going
        earlier = places.setdefault(group, [])
        for place in _outside_runs(earlier, matches, last, width):
            lag = last - place
            if lag not in matches:
                matches[lag] = _match_begin(words, last - width + 1, lag)
        earlier.append(last)
    for lag, began in matches.items():
        end(lag, began, len(words))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _outside_runs(earlier: list[int], matches: dict[int, int], last: int, width: int) -> list[int]:
    """The earlier places that can start a new match that matters.

    Within a run, lags above its period are multiples of it, which end with the
    run, or match for less than a period. A match that outlasts the run is taken
    up after it.
    """
    kept = earlier
    if len(earlier) > 1:
        for lag, began in matches.items():
            if last - began >= lag:
                first = bisect_left(kept, began - lag + width - 1)
                kept = kept[:first] + kept[bisect_left(kept, last - lag, first) :]
    return kept


def _match_begin(words: list, at: int, lag: int) -> int:
    while at > lag and words[at - 1] == words[at - 1 - lag]:
        at -= 1
    return at


def collapsed(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that repeat a run's first period."""
    out, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        out += words[at:start]
        at = max(at, end)
    return out + words[at:]


def repeated_stretches(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text of every document.

    Words are what stands between ASCII white space; ``runs`` has the first word
    (from 0), length and smallest period of each run. The collapsed text keeps the
    first period of every run and has one space between words. Null and empty texts
    have no words and no runs. Repeated rows stay; other columns may have any
    names; an empty table gives an empty result. A text is read in one piece.
    """

    @F.arrow_udf(_FOUND)
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = (text.as_py() or "").encode().split()
            runs = periodic_runs(words, least_words)
            rows.append({
                "n_words": len(words),
                "runs": [dict(zip(("start", "length", "period"), run)) for run in runs],
                "collapsed": b" ".join(collapsed(words, runs)).decode(),
            })
        return pa.array(rows, _FOUND_TYPE)

    return docs.select("doc_id", found.asNondeterministic()("text").alias("f")).select("doc_id", "f.*")


def run_checksums(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and checksums of runs and collapsed text."""
    # Ties go to the smaller start, then the smaller period.
    longest = F.array_max(F.transform(
        "runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))
    ))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        repeated_stretches(docs).withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("longest.s")).alias("start"),
            F.col("longest.length").alias("length"),
            (-F.col("longest.p")).alias("period"),
            F.expr("1000 * longest.length div -longest.p").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
