"""The conversations in here are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from tallyline.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def cheapest(initials: list[str], faults: list[str]) -> tuple[int, str]:
    """Least cost and edits by trying all ways, row by row."""
    best = inserted({"": (0, "")})
    for initial, fault in zip(initials, faults):
        after: dict[str, tuple[int, str]] = {}
        extra = 3 if fault == "truncated" else 0
        for last, (cost, edits) in best.items():
            ways = [(last, cost + 4, "D")]
            if fault not in ("blank", "duplicate"):
                follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
                ways += [(initial, cost + extra, "K")] if initial in list(follows) else []
                ways += [(r, cost + 3 + extra, "R") for r in follows if r != "s"]
            for role, total, edit in ways:
                after[role] = min(after.get(role, (10**9, "")), (total, edits + edit))
        best = inserted(after)
    return min(best[last] for last in ("", "a") if last in best)


def inserted(best: dict) -> dict:
    for _ in range(3):
        for last, (cost, edits) in list(best.items()):
            role = "a" if last == "u" else "u"
            best[role] = min(best.get(role, (10**9, "")), (cost + 3, edits + "I"))
    return best


def test_cheapest_edits_equal_brute_force():
    rng = random.Random(2)
    for _ in range(3000):
        rows = rng.randrange(9)
        initials = [rng.choice(["s", "u", "a", "u", "a", "t", ""]) for _ in range(rows)]
        faults = [rng.choice(["", "", "", "blank", "duplicate", "truncated"]) for _ in range(rows)]
        assert cr.Lattice(initials, faults).cheapest() == cheapest(initials, faults)


def test_long_conversation():
    initials = list("ua" * 3000)
    initials[2000] = "a"
    cost, edits = cr.Lattice(initials, [""] * len(initials)).cheapest()
    assert (cost, edits.count("R"), len(edits)) == (3, 1, 6000)


def test_repair(spark):
    rows = [
        (1, 3, "assistant", "Yes.", "x"), (1, 0, "system", "Be kind.", "x"),
        (1, 1, "user", "Is it so?", "x"), (1, 1, "user", "Is it so?", "x"), (1, 6, "user", "And", "x"),
        (2, None, None, None, "x"), (3, None, "user", "Hello.", None), (None, 1, "user", "  \t", None),
    ]
    found = {r.conv_id: r for r in cr.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (3, 0, 1, 1, 1)
    assert (one.cost, one.audit) == (8, "KKDKD")
    assert [tuple(t) for t in one.turns] == [
        ("system", "Be kind."), ("user", "Is it so?"), ("assistant", "Yes.")
    ]
    assert (found[2].gaps, found[2].blank, found[2].cost, found[2].audit, found[2].turns) == (0, 1, 4, "D", [])
    assert (found[3].cost, found[3].audit) == (3, "KI")
    assert [tuple(t) for t in found[3].turns] == [("user", "Hello."), ("assistant", "")]
    assert found[None].blank == 1
    assert cr.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_checksum_of_turns(spark):
    turns = spark.sql("select array(struct('user' as role, 'Hi.' as text), struct('assistant' as role, '' as text)) as turns")
    expected = hashlib.sha256(b"user:Hi.\nassistant:").hexdigest()
    assert turns.select(cr.turns_sha256(F.col("turns"))).first()[0] == expected
