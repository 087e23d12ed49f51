import hashlib
import random

from tallyline.llm import periodic_runs as pr

from llm.rows import SCHEMA, documents, texts


def every_run(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """All runs by trying every period at every place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            begin = at
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            length = at - begin + period
            if at > begin and length >= max(least, 2 * period):
                found.setdefault((begin - period, length), period)
            at += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> list[int]:
    words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(90))]
    for _ in range(rng.randrange(4)):
        start, period = rng.randrange(90), rng.randrange(1, 12)
        for i in range(start + period, min(len(words), start + rng.randrange(5, 60))):
            words[i] = words[i - period]
    return words


def test_runs_equal_brute_force():
    rng, total = random.Random(4), 0
    for _ in range(3000):
        words = repetitive(rng)
        for least in (12, rng.choice([2, 5, 20])):
            runs = pr.periodic_runs(words, least)
            assert runs == every_run(words, least)
            total += len(runs)
    assert total > 3000


def test_long_periodic_text_is_one_run():
    words = ["buy", "it", "now", "or", "never", "again", "my", "friend"] * 50_000
    assert pr.periodic_runs(words) == [(0, len(words), 8)]


def test_checksums_equal_plain_python(spark):
    given = texts() + ["la " * 30, "x " + "a b c " * 9 + "y " + "a b c " * 9, "a b\x1fc " * 7 + "é"]
    rows = {r.doc_id: r for r in pr.run_checksums(documents(spark, given)).collect()}
    for i, text in enumerate(given):
        words = (text or "").encode().split()
        runs = every_run(words) if len(words) < 1000 else []
        repeated = {w for start, n, period in runs for w in range(start + period, start + n)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        kept = b" ".join(w for at, w in enumerate(words) if at not in repeated)
        assert tuple(rows[i]) == (
            i, len(runs), best[0], best[1], best[2], 1000 * best[1] // best[2] if runs else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept).hexdigest(),
        )
    assert len(rows) == len(given) + 1 and rows[None].n_runs == 0
    assert pr.run_checksums(spark.createDataFrame([], SCHEMA)).count() == 0
