import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm import similar_sets as ss

from llm.rows import SCHEMA, documents, prose, texts


def edited(text: str, edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def shingles(text: str | None, length: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def expected_groups(given: list, length: int, percent: int) -> list[int]:
    """First document reachable from each one, by comparing all pairs."""
    sets = [shingles(t, length) for t in given]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def test_sketches_agree_as_often_as_sets():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 900).astype(np.uint64)
    a, b = pool[:600], pool[100:700]
    one, other = ss.sketches([a, b])
    assert abs(np.mean(one == other) - 500 / 700) < 0.08
    few = ss.sketches([pool[:1], pool[:3], pool[:1]])
    assert (few != 2**64 - 1).all() and (few[0] == few[2]).all()


def test_bands_miss_almost_no_similar_sets():
    for percent in (50, 80, 85, 95):
        rows = ss.band_rows(percent)
        assert (1 - (percent / 100) ** rows) ** (ss.COORDINATES // rows) <= ss.MISSED


@pytest.mark.parametrize("length,percent", [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, length, percent):
    base = [prose(100 + i, 120) for i in range(6)]
    given = texts() + base + [edited(t, 1 + k, k) for k in range(12) for t in base]
    found = ss.similar_documents(documents(spark, given), length, percent).collect()
    groups = expected_groups(given, length, percent)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == dict(enumerate(groups))
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id is not None} == {
        i: len(shingles(t, length)) for i, t in enumerate(given)
    }
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert len(found) == len(given) + 1 and 20 < len(set(groups)) < len(given) - 50


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ss, "COMPARED_AT_ONCE", 900)
    base = prose(7, 100)
    given = [edited(base, 1 + i % 4, i) for i in range(60)]
    found = ss.similar_documents(documents(spark, given), 3, 85).where("doc_id is not null").collect()
    groups = expected_groups(given, 3, 85)
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(groups))
    assert 1 < len(set(groups)) < len(given)


def test_repeated_ids_and_empty_table(spark):
    rows = [(1, prose(1, 50), "", "", 0, ""), (1, prose(1, 50), "", "", 0, ""),
            (2, prose(2, 50), "", "", 0, ""), (2, prose(1, 50), "", "", 0, "")]
    found = ss.similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.component_id for r in found] == [1] * 4
    assert ss.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_query_keeps_one_document_of_each_group(spark, tmp_path):
    docs = documents(spark).where(F.col("doc_id").isNotNull())
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = ss.document_similarity_groups(spark, str(tmp_path)).collect()
    groups = expected_groups(texts(), 3, 85)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {
        (i, len(shingles(t, 3)), g, i == g) for i, (t, g) in enumerate(zip(texts(), groups))
    }
