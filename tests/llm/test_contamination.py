import random

import numpy as np
from pyspark.sql import functions as F

from tallyline.llm.contamination import (
    Phrases, benchmark_hits, document_contamination, drop_contaminated, merged, words_of,
)
from tallyline.llm.phrase_index import PhraseIndex

from llm.rows import documents, prose, texts


def test_index_finds_every_occurrence():
    rng = random.Random(2)
    runs = [[rng.randint(1, 4) for _ in range(rng.randint(1, 40))] for _ in range(40)]
    text = np.array([w for run in runs + runs[:5] for w in [*run, 0]])
    phrases = np.array([[rng.randint(1, 5) for _ in range(3)] for _ in range(60)])
    which, place = PhraseIndex(text).find(phrases)
    expected = {
        (n, i) for n, p in enumerate(phrases.tolist())
        for i in range(len(text) - 2) if text[i : i + 3].tolist() == p
    }
    assert set(zip(which.tolist(), place.tolist())) == expected
    assert len(which) == len(expected)


def brute_force(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, wording in items:
        own = words_of(wording)
        for i in range(max(1, len(own) - 12) if own else 0):
            phrase = own[i : i + 13]
            for k in range(len(words) - len(phrase) + 1):
                if words[k : k + len(phrase)] == phrase:
                    hit.update(range(k, k + len(phrase)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def cases():
    items = [("1", prose(100, 40)), ("2", prose(101, 13)), ("10", "Short, item!"), ("3", prose(100, 40)),
             ("4", ""), ("5", None)]
    given = texts()[:5] + [
        prose(5, 50) + " " + prose(100, 25) + " " + prose(6, 30),
        prose(100, 40) * 2, "a short item in here", prose(101, 13).upper().replace(" ", "--"),
        prose(101, 12), prose(7, 3000) + " short ITEM",
    ]
    return given, items


def test_hits_equal_brute_force(spark):
    given, items = cases()
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = documents(spark, given).select("doc_id", benchmark_hits("text", benchmark).alias("f"))
    for r in rows.where("doc_id is not null").collect():
        hit = sum(s.end - s.start for s in r.f.spans)
        assert (r.f.n_words, hit, r.f["items"]) == brute_force(given[r.doc_id], items)


def test_later_passes_add_to_earlier_ones():
    given, items = cases()
    first = Phrases(items[:2], 13).search(given, [None] * len(given))
    assert Phrases(items[2:], 13).search(given, first) == Phrases(items, 13).search(given, [None] * len(given))


def test_contaminated_documents_go(spark):
    given, items = cases()
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    kept = drop_contaminated(documents(spark, given), benchmark)
    assert kept.columns == documents(spark).columns
    expected = {
        i for i, t in enumerate(given)
        if not (b := brute_force(t, items))[1] or 20 * b[1] < b[0]
    }
    assert {r.doc_id for r in kept.collect()} == expected | {None}
    assert 10 in expected and 5 not in expected
    assert drop_contaminated(documents(spark), benchmark.limit(0)).count() == len(texts()) + 1


def test_spans_that_overlap_or_touch_are_joined():
    assert merged([(5, 8), (0, 2), (7, 9), (2, 3)]) == [(0, 3), (5, 9)]
