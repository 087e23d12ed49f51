"""Find license notices in documents by patience alignment with known wordings.

Words that occur once in the text and once in the template are anchors. The
longest run of anchors in the same order on both sides is kept, and the gaps
between them are aligned in the same way, after equal words at their ends.
Coverage is the share of the template's words that find a partner. Names,
variants and versions tell licenses apart: all of the template's must find a
partner, and no other may stand between the partners. In a full license text
this holds for its title. Of notices that overlap, the closest match is kept.

The wordings are in the folder ``licenses``: full texts, and short notices and
file headers in ``notices.json``.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections import Counter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources.tables import read_table

WORDINGS = Path(__file__).parent / "licenses"


def known_notices(folder: Path = WORDINGS) -> dict[str, str]:
    """Wordings by license; further ones of the same license have keys "license:number"."""
    given = json.loads((folder / "notices.json").read_text(encoding="utf-8"))
    wordings = [(name, w) for name, several in given["notices"].items() for w in several]
    wordings += [
        (license_, f"{lead} {name}")
        for license_, names in given["names"].items() for name in names for lead in given["leads"]
    ]
    wordings += [(f.stem, f.read_text(encoding="utf-8")) for f in sorted((folder / "texts").glob("*.txt"))]
    out: dict[str, str] = {}
    seen: Counter = Counter()
    for name, wording in wordings:
        out[f"{name}:{seen[name]}" if seen[name] else name] = wording
        seen[name] += 1
    return out


NOTICES = known_notices()
LEAST_COVERAGE = 0.8
# Names and variants of licenses; versions are told by their form.
TELLING = frozenset("""
    0bsd affero agpl agplv3 apache artistic attribution boost bsd bsl cc cc0 cddl clause clear commons creative
    documentation domain eclipse epl eupl fdl font gfdl gnu gpl gplv1 gplv2 gplv3 isc lesser lgpl lgplv2 lgplv3 library mit modified mozilla mpl nc nd new
    noncommercial noderivatives noderivs odbl ofl python reserved revised sa sharealike simplified unlicense
    wtfpl zero zlib
""".split())
# A notice is looked for in stretches of so many times its own words.
STRETCH = 1.5
# Wordings of more words are full texts, whose first words are the title.
NOTICE_WORDS, TITLE_WORDS = 100, 8
# What an unmatched word between two partners in a full text takes from their worth.
GAP_COST = 0.1

_WORD = re.compile(r"\w+(?:\.\w+)*")
_VERSION = re.compile(r"\d{1,2}(?:\.\d{1,2})?")
# Versions as v3 or 3.0, read as 3.
_LONG_VERSION = re.compile(r"(?<![\w.])(?:v(\d{1,2}(?:\.[1-9]\d?)?)(?:\.0)?|(\d{1,2})\.0)(?!\.?\w)")


def words_of(text: str | None) -> list[str]:
    """Lower-cased words; a full stop within a number or name is part of it."""
    return _WORD.findall(_LONG_VERSION.sub(lambda m: m[1] or m[2], (text or "").lower()))


def tells(word: str) -> bool:
    """Whether a word is a name, variant or version that tells licenses apart."""
    return word in TELLING or _VERSION.fullmatch(word) is not None


class Wording(NamedTuple):
    """A template with what is looked up for every text."""

    license: str
    words: list[str]
    known: frozenset[str]
    telling: frozenset[int]  # positions of the words that tell licenses apart


def wordings_of(templates: dict[str, list[str]]) -> dict[frozenset[str], list[Wording]]:
    """Templates by the telling words that a text must have."""
    out: dict[frozenset[str], list[Wording]] = {}
    for name, words in templates.items():
        if words:
            head = words if len(words) <= NOTICE_WORDS else words[:TITLE_WORDS]
            telling = frozenset(j for j, w in enumerate(head) if tells(w))
            wording = Wording(name.partition(":")[0], words, frozenset(words), telling)
            out.setdefault(frozenset(words[j] for j in telling), []).append(wording)
    return out


def same_license(text: list[str], wording: Wording, pairs: list[tuple[int, int]]) -> bool:
    """All telling words of the template have partners, and no other stands between these."""
    head = [i for i, j in pairs if len(wording.words) <= NOTICE_WORDS or j < TITLE_WORDS]
    if not wording.telling <= {j for _, j in pairs}:
        return False
    if len(wording.words) > NOTICE_WORDS and not wording.telling:
        return True
    return not any(tells(text[i]) for i in set(range(head[0], head[-1])).difference(head))


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Positions of partner words in the text and in the template, in order."""
    out, open_ = [], [(0, len(text), 0, len(template))]
    while open_:
        a, a_end, b, b_end = open_.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            out.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            out.append((a_end, b_end))
        anchors = _anchors(text, template, a, a_end, b, b_end)
        if not anchors:
            continue
        for i, j in anchors:
            open_.append((a, i, b, j))
            out.append((i, j))
            a, b = i + 1, j + 1
        open_.append((a, a_end, b, b_end))
    return sorted(out)


def _anchors(text, template, a, a_end, b, b_end) -> list[tuple[int, int]]:
    """The longest ascending run of words that are unique on both sides."""
    in_text, in_template = Counter(text[a:a_end]), Counter(template[b:b_end])
    place = {w: i for i, w in enumerate(text[a:a_end], a) if in_text[w] == 1}
    pairs = [
        (place[w], j) for j, w in enumerate(template[b:b_end], b)
        if in_template[w] == 1 and w in place
    ]
    tops: list[int] = []  # text position of the least last anchor of each run length
    ends: list[int] = []
    previous = [-1] * len(pairs)
    for n, (i, _) in enumerate(pairs):
        at = bisect_left(tops, i)
        previous[n] = ends[at - 1] if at else -1
        tops[at : at + 1], ends[at : at + 1] = [i], [n]
    run, n = [], ends[-1] if ends else -1
    while n >= 0:
        run.append(pairs[n])
        n = previous[n]
    return run[::-1]


def _closest(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The run of pairs that is worth most, so that stray partners far off are left out."""
    best, best_run, worth, first = 0.0, (0, 0), 0.0, 0
    for n, (i, _) in enumerate(pairs):
        worth -= GAP_COST * (i - pairs[n - 1][0] - 1) if n else 0
        if worth <= 0:
            worth, first = 0.0, n
        worth += 1
        if worth > best:
            best, best_run = worth, (first, n + 1)
    return pairs[slice(*best_run)]


def _starts(words: list[str], where: dict[str, list[int]], wording: Wording, need: float, width: int):
    """Where a stretch begins that has enough words of the template, in order."""
    known = wording.known
    if wording.telling and len(wording.words) <= NOTICE_WORDS:
        # The notice is around each of its telling words, so around the rarest.
        rare = min((where[wording.words[j]] for j in wording.telling), key=len)
        after = 0
        for at in rare:
            for start in range(max(after, at - width + 1), at + 1):
                if words[start] in known and sum(w in known for w in words[start : start + width]) >= need:
                    yield start
            after = at + 1
        return
    total = np.concatenate([[0], np.cumsum([w in known for w in words])])
    ends = np.minimum(np.arange(len(words)) + width, len(words))
    yield from (s for s in np.flatnonzero(total[ends] - total[:-1] >= need).tolist() if words[s] in known)


def _places(words: list[str], where: dict[str, list[int]], wording: Wording, least_coverage: float):
    """Start, end and number of partners of each place where a text has the wording."""
    template = wording.words
    need = least_coverage * len(template)
    if len(words) < need or sum(w in where for w in template) < need:
        return
    width, full_text = int(STRETCH * len(template)) + 1, len(template) > NOTICE_WORDS
    at = 0
    for start in _starts(words, where, wording, need, width):
        if start < at:
            continue
        stretch = words[start : start + width]
        pairs = align(stretch, template)
        if full_text:
            # The stretch may begin before the notice and end within it.
            pairs = _closest(pairs)
            if len(pairs) >= need:
                start += pairs[0][0]
                stretch = words[start : start + width]
                pairs = _closest(align(stretch, template))
        if len(pairs) >= need and (full_text or pairs[0][0] == 0) and same_license(stretch, wording, pairs):
            at = start + pairs[-1][0] + 1
            yield start + pairs[0][0], at, len(pairs)
        elif full_text:
            at = start + len(template) // 16


def find_notices(
    text: str | None, wordings: dict[frozenset[str], list[Wording]], least_coverage: float = LEAST_COVERAGE
) -> list[dict]:
    """Every notice in a whole text: license, coverage, first word and end, in words."""
    words = words_of(text)
    where: dict[str, list[int]] = {}
    for i, word in enumerate(words):
        where.setdefault(word, []).append(i)
    found = []
    for telling, several in wordings.items():
        if telling <= where.keys():
            for wording in several:
                size = len(wording.words)
                for start, end, n in _places(words, where, wording, least_coverage):
                    # Partners less the words without one on either side; telling words count more.
                    worth = 3 * n - size - (end - start) + 2 * len(wording.telling)
                    found.append((worth, start, end, wording.license, n / size))
    out: list[dict] = []
    for _, start, end, name, coverage in sorted(found, key=lambda f: (-f[0], f[1:])):
        if all(end <= o["start"] or o["end"] <= start for o in out):
            out.append({"license": name, "coverage": coverage, "start": start, "end": end})
    return sorted(out, key=lambda o: o["start"])


def notices_in(
    text: str | None, templates: dict[str, list[str]], least_coverage: float = LEAST_COVERAGE
) -> list[dict]:
    """Every notice in a whole text, from the words of each template."""
    return find_notices(text, wordings_of(templates), least_coverage)


def license_notices(text: Column | str, notices: dict[str, str] = NOTICES) -> Column:
    """The notices in each text, an array that is empty for null and empty texts."""
    wordings = wordings_of({name: words_of(wording) for name, wording in notices.items()})
    notice = pa.struct([
        ("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64()),
    ])

    @F.arrow_udf("array<struct<license: string, coverage: double, start: long, end: long>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([find_notices(t.as_py(), wordings) for t in texts], pa.list_(notice))

    return find.asNondeterministic()(text)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its license notices: how many, which, and the best coverage."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", license_notices("text").alias("notices")).select(
        "doc_id",
        F.size("notices").alias("n_notices"),
        F.array_sort(F.array_distinct("notices.license")).alias("licenses"),
        F.array_max("notices.coverage").alias("coverage"),
        "notices",
    )
