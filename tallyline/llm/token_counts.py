"""How many tokens each section of a document takes, from encoding the whole document once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.encoding import default_tokenizer, encoder, tokenizer_json
from tallyline.sources.tables import read_table

_SECTION = "doc_id long, section int, start long, end long, n_tokens double"


def line_ends(text: str) -> np.ndarray:
    """Where the lines of a text end (exclusive); a line break belongs to the line it ends."""
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
    ends[-1] -= 1
    return ends[:-1] if len(ends) > 1 and ends[-1] == ends[-2] else ends


def tokens_by_section(
    start: np.ndarray, end: np.ndarray, section_end: np.ndarray, rule: str = "first"
) -> np.ndarray:
    """Tokens of each section, from character spans of tokens and ends of adjoining sections.

    A token that crosses a boundary counts for the section of its ``first`` or
    ``last`` character, or by ``share``: for each section as the part of its
    characters that lies there. The sum is the token count under every rule.
    """
    first = np.searchsorted(section_end, start, side="right")
    last = np.searchsorted(section_end, end - 1, side="right")
    if rule in ("first", "last"):
        return np.bincount(first if rule == "first" else last, minlength=len(section_end)) * 1.0
    if rule != "share":
        raise ValueError(f"unknown rule {rule!r}")
    inside = first == last
    out = np.bincount(first[inside], minlength=len(section_end)) * 1.0
    for token in np.flatnonzero(~inside):
        edges = [start[token], *section_end[first[token] : last[token]], end[token]]
        out[first[token] : last[token] + 1] += np.diff(edges) / (end[token] - start[token])
    return out


def section_tokens(docs: DataFrame, tokenizer_path: str, rule: str = "first") -> DataFrame:
    """Token counts of every line of every document.

    Returns ``doc_id``, ``section`` (from 0), ``start`` and ``end`` (characters)
    and ``n_tokens``. The counts of a document add up to those of its whole
    text. Null and empty texts have one empty section without tokens.
    """
    content = tokenizer_json(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                _, start, end = encoder(content).spans(text)
                ends = line_ends(text)
                rows.append((doc_id, ends, tokens_by_section(start, end, ends, rule)))
                size += len(ends)
                if size > 100_000:
                    yield _sections(rows)
                    rows, size = [], 0
            if rows:
                yield _sections(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, _SECTION)


def _sections(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, ends, tokens = zip(*rows)
    sizes = [len(e) for e in ends]
    return pa.RecordBatch.from_arrays([
        pa.array(doc_id, pa.int64()).take(pa.array(np.repeat(np.arange(len(rows)), sizes))),
        pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])),
        pa.array(np.concatenate([np.concatenate([[0], e[:-1]]) for e in ends]).astype(np.int64)),
        pa.array(np.concatenate(ends).astype(np.int64)),
        pa.array(np.concatenate(tokens)),
    ], ["doc_id", "section", "start", "end", "n_tokens"])


def document_section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of all documents."""
    docs = read_table(spark, tables_dir, "documents")
    return section_tokens(docs, default_tokenizer("byte_bpe_50k.json"))
