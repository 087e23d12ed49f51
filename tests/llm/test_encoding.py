import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm.encoding import WordEncoder, default_tokenizer, tokenizer_json

from llm.rows import texts

ENCODERS = {
    name: WordEncoder(tokenizer_json(default_tokenizer(name)))
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json")
}
PIECES = ["a", "B", " ", "  ", "\n", "\t", ".", ",", "é", "é", "9", "'s", "<|endoftext|>", "The", "\x1c", "Σ"]


def same_as_in_one_piece(name: str, text: str) -> None:
    encoder = ENCODERS[name]
    whole = encoder.tokenizer.encode(text, add_special_tokens=False)
    assert np.frombuffer(encoder.ids(text), "<u4").tolist() == whole.ids
    if name.startswith("byte"):
        _, start, end = encoder.spans(text)
        assert list(zip(start.tolist(), end.tolist())) == whole.offsets


@pytest.mark.parametrize("name", ENCODERS)
def test_word_by_word_gives_the_ids_of_the_whole_text(name):
    for text in texts():
        same_as_in_one_piece(name, text or "")


@pytest.mark.parametrize("name", ENCODERS)
@settings(max_examples=400, deadline=None)
@given(parts=st.lists(st.sampled_from(PIECES), max_size=14))
def test_any_mix_of_spaces_and_marks(name, parts):
    same_as_in_one_piece(name, "".join(parts))


@pytest.mark.parametrize("name", ENCODERS)
@settings(max_examples=400, deadline=None)
@given(words=st.lists(st.text(max_size=6), max_size=6), ends=st.sampled_from([",", ".", ", x"]))
def test_any_unicode_text(name, words, ends):
    same_as_in_one_piece(name, f"{ends} ".join(words) + ends)


@pytest.mark.parametrize("name", ENCODERS)
def test_letters_that_normalization_takes_apart(name):
    # Upper-case dotted I, and Devanagari, Hebrew and Tibetan letters with marks.
    for letter in "\u0130\u0958\ufb2a\u0f43":
        same_as_in_one_piece(name, f"AL{letter}, VEL{letter}. {letter}")
