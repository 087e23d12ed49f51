"""Repeated records are found by their full keys, however their hashes fall."""

from __future__ import annotations

import random

import pytest

from tallyline.operators import quality


@pytest.mark.parametrize("hashes", [quality.KEY_HASHES, 40, 1])
def test_repeats_equal_brute_force(spark, monkeypatch, hashes):
    monkeypatch.setattr(quality, "KEY_HASHES", hashes)
    rng = random.Random(1)
    rows = [
        (file, row, *(rng.choice([None, "a", "b"]) for _ in quality.DUPLICATE_KEYS))
        for file in (1, 2) for row in range(300)
    ]
    schema = "file_id long, row_ref long, " + ", ".join(f"{k} string" for k in quality.DUPLICATE_KEYS)
    found = quality.repeated_records(spark.createDataFrame(rows, schema)).collect()
    seen, repeats = set(), set()
    for file, row, *key in rows:
        if (file, *key) in seen:
            repeats.add((file, row))
        seen.add((file, *key))
    assert sorted(map(tuple, found)) == sorted(repeats) and repeats
