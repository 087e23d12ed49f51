"""Small documents made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    out = [f"w{rng.randrange(vocabulary):x}é" if rng.random() < 0.1 else f"word{rng.randrange(vocabulary)}"
           for _ in range(words)]
    return " ".join(out)


def texts() -> list[str | None]:
    """Null, empty, blank, very long, repeated, short and oddly spaced texts."""
    long_text = prose(1, 30_000)
    return [
        None, "", "  \n ", "one", "two words", long_text, long_text + " tail",
        "a  b\n \nc\t\td ", "<|endoftext|> x <|im_end|> </s>", "é , . \x1c x.\x01 ’s 's ..",
        *[prose(i % 20, 60 + i % 20) for i in range(60)],
    ]


def documents(spark: SparkSession, given: list[str | None] | None = None) -> DataFrame:
    """Documents with a column whose name operators use themselves, and a row without values."""
    rows = [(i, t, "en", "made-up", len(t or ""), "x") for i, t in enumerate(given or texts())]
    return spark.createDataFrame([*rows, (None,) * 6], SCHEMA).repartition(3)
