import zlib

import numpy as np
import pytest

from tallyline.llm.encoding import default_tokenizer, encoder, tokenizer_json
from tallyline.llm.packing import pack_documents
from tallyline.llm.packing_plan import plan_sequences

from llm.rows import documents, texts


@pytest.mark.parametrize("rounds", [0, 30])
def test_plan_places_every_piece_in_few_sequences(rounds):
    rng = np.random.default_rng(1)
    for pieces, capacity in ((1, 10), (50, 64), (5000, 256)):
        counts = np.bincount(rng.integers(1, capacity + 1, pieces), minlength=capacity + 1)
        plan = plan_sequences(counts, rounds)
        placed = np.zeros(capacity + 1, int)
        for filling in plan:
            assert filling.copies > 0 and sum(n * k for n, k in filling.pieces) <= capacity
            for length, many in filling.pieces:
                placed[length] += many * filling.copies
        assert placed.tolist() == counts.tolist()
        least = max(int((counts[capacity // 2 + 1 :]).sum()), -(-int(counts @ np.arange(capacity + 1)) // capacity))
        assert sum(f.copies for f in plan) <= least * 1.02 + 1


def test_nothing_to_plan():
    assert plan_sequences(np.zeros(9, int)) == []


def test_pieces_hold_all_tokens_and_fill_sequences_without_gaps(spark):
    path = default_tokenizer("word_bpe_49k.json")
    rows = pack_documents(documents(spark), path, capacity=100).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert r.length == len(r.tokens) <= 100
        assert r.ids_crc32 == zlib.crc32(np.array(r.tokens, "<u4").tobytes())
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    ids = encoder(tokenizer_json(path)).ids
    for doc_id, text in [*enumerate(texts()), (None, None)]:
        pieces = sorted(by_doc.pop(doc_id), key=lambda r: r.piece)
        assert [r.start for r in pieces] == [100 * i for i in range(len(pieces))]
        assert sum((r.tokens for r in pieces), []) == [*np.frombuffer(ids(text or ""), "<u4").tolist(), 0]
    assert not by_doc
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100


def test_empty_table(spark):
    assert pack_documents(documents(spark).limit(0), default_tokenizer("word_bpe_49k.json")).count() == 0
