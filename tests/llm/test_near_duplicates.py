import numpy as np
import xxhash
from pyspark.sql import functions as F

from tallyline.llm import near_duplicates as nd
from tallyline.llm.components import connected_components
from tallyline.llm.fingerprints import simhash

from llm.rows import documents, prose, texts


def roots(links: np.ndarray) -> np.ndarray:
    return nd._least_reachable(links)


def test_masks_avoid_any_few_bits():
    rng = np.random.default_rng(0)
    masks = nd.covering_masks(4)
    for _ in range(3000):
        differing = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(m & differing == 0 for m in masks)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "A b  C\td e\x0bb c d"
    words = "a b c d e b c d".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash(text, 4) == expected
    assert simhash("B c", 4) == xxhash.xxh64_intdigest("b c", 42)
    assert simhash(None, 4) == simhash(" \n", 4) == 0


def test_groups_equal_brute_force(spark):
    base = [prose(i, 300) for i in range(8)]
    near = [t.replace("word7 ", "changed ", 1) for t in base] + [t + " end" for t in base]
    given = texts() + base + near
    rows = nd.near_duplicates(documents(spark, given)).collect()
    prints = np.array([simhash(t, 4) for t in given], np.uint64)
    first = roots(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4)
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == dict(enumerate(first))
    assert len(rows) == len(given) + 1
    assert len(set(first)) < len(given) - 20


def test_crowded_places_are_linked_through_common_neighbours(spark):
    rng = np.random.default_rng(3)
    prints = set()
    for base in rng.integers(-(2**62), 2**62, 10).tolist():
        for _ in range(6):
            prints.add(base)
            for bit in rng.integers(0, 64, 3).tolist():
                base ^= (1 << bit) - (1 << 64 if bit == 63 else 0)
    prints = sorted(prints)
    rows = spark.createDataFrame([(p,) for p in prints], "a long")
    ball = rows.select("a", F.explode(nd._ball("a", 2)).alias("z"))
    links = ball.join(ball.groupBy("z").agg(F.min("a").alias("b")), "z").select("a", "b")
    found = {r.node: r.root for r in connected_components(links).collect()}
    bits = np.array(prints).view(np.uint64)
    first = roots(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 4)
    assert [found.get(p, p) for p in prints] == [prints[i] for i in first]


def test_one_document_of_each_group_stays(spark):
    given = ["same text of five words", "same text of five words", "another", None, ""]
    kept = nd.keep_one_of_each_group(documents(spark, given))
    assert kept.columns == documents(spark).columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["0", "2", "3", "None"]


def test_empty_table(spark):
    assert nd.near_duplicates(documents(spark).limit(0)).count() == 0
