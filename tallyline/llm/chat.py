"""Conversations as training text, with a loss mask over the assistant's tokens.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. The three
marks are special tokens, so no token joins a text to what surrounds it. A
backslash goes between every ``<`` and ``|`` in roles and texts, behind those
that stand there already, so that no text can contain a mark; taking one
backslash out again restores the text.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.encoding import ID_TYPE, default_tokenizer, encoder, tokenizer_json
from tallyline.llm.storage import stored

START, SEPARATOR, END = MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
TRAINED_ROLE = "assistant"

_BAR = re.compile(r"<(\\*)\|")
_ESCAPED_BAR = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(
    f"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}", re.DOTALL
)


def escape(text: str) -> str:
    return _BAR.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED_BAR.sub(r"<\1|", text)


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and where its trained texts start and end."""
    out, spans, at = [], [], 0
    for turn in turns:
        head = START + escape(turn["role"] or "") + SEPARATOR
        text = escape(turn["text"] or "")
        if turn["role"] == TRAINED_ROLE:
            spans.append((at + len(head), at + len(head) + len(text)))
        out += [head, text, END]
        at += len(head) + len(text) + len(END)
    return "".join(out), spans


def token_mask(start: np.ndarray, end: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie wholly in one of the spans; both are in ascending order."""
    if not spans:
        return np.zeros(len(start), bool)
    first, last = np.array(spans).T
    at = np.searchsorted(first, start, side="right") - 1
    return (at >= 0) & (end <= last[at])


def format_conversations(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` text, ``tokens`` and ``loss_mask``.

    ``conversations`` has a row per turn with ``conv_id``, ``turn``, ``role``
    and ``text``. Turns stand in order of ``turn``, then role and text, nulls
    first; repeated rows are repeated turns. Null roles and texts count as
    empty. The mask is true for the tokens of the assistant's texts. A
    conversation is one training example, so its turns are gathered in one row.
    """
    content = tokenizer_json(tokenizer_path)

    @F.arrow_udf("struct<formatted: string, tokens: array<int>, loss_mask: array<boolean>>")
    def formatted(turns: pa.Array) -> pa.Array:
        rows = []
        for conversation in turns:
            text, spans = render(conversation.as_py())
            ids, start, end = encoder(content, MARKS).spans(text)
            mask = token_mask(start, end, spans)
            rows.append({"formatted": text, "tokens": ids.astype(np.int32), "loss_mask": mask})
        return pa.array(rows, pa.struct([
            ("formatted", pa.string()),
            ("tokens", pa.list_(pa.int32())),
            ("loss_mask", pa.list_(pa.bool_())),
        ]))

    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return (
        conversations.groupBy("conv_id").agg(turns.alias("turns"))
        .select("conv_id", formatted.asNondeterministic()("turns").alias("f"))
        .select("conv_id", "f.*")
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def trained_texts(content: str, tokens: np.ndarray, mask: np.ndarray) -> list[str]:
    """The texts under the mask, one for each run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]])))
    runs = [tokens[a:b].tolist() for a, b in edges.reshape(-1, 2)]
    decode = encoder(content, MARKS).tokenizer.decode_batch
    return [unescape(t) for t in decode(runs, skip_special_tokens=False)]


def conversation_checksums(conversations: DataFrame) -> DataFrame:
    """Format and write all conversations, read them back and report what they hold.

    Per ``conv_id``: the number of turns and a checksum of their roles and
    texts, from the formatted text; length and checksum of what the loss mask
    covers, from the tokens; and the length of the formatted text.
    """
    path = default_tokenizer("byte_bpe_50k.json")
    content = tokenizer_json(path)
    written = stored(format_conversations(conversations, path), "conversations")

    @F.arrow_udf("struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string>")
    def checksums(formatted: pa.Array, tokens: pa.Array, masks: pa.Array) -> pa.Array:
        rows = []
        for text, ids, mask in zip(formatted, tokens, masks):
            turns = read_turns(text.as_py())
            trained = "".join(trained_texts(
                content, ids.values.to_numpy().astype(ID_TYPE),
                mask.values.to_numpy(zero_copy_only=False),
            ))
            rows.append({
                "n_turns": len(turns),
                "turns_sha256": _sha256("".join(f"{r}\n{t}\n" for r, t in turns)),
                "loss_chars": len(trained),
                "loss_sha256": _sha256(trained),
            })
        return pa.array(rows)

    return written.select(
        "conv_id", checksums("formatted", "tokens", "loss_mask").alias("c"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    ).select("conv_id", "c.*", "formatted_chars")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
