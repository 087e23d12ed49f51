"""Tokenize whole texts with a ``tokenizers`` file, a word at a time.

Words repeat far more often than documents do, so a worker sends every distinct
word through the tokenizer once and remembers its ids. A text is cut only where
the tokenizer's own pre-tokenizer always cuts, so the ids are those of encoding
the text in one piece:

* before a space that is followed by a visible character;
* around a single line break that stands between visible characters;
* between the comma or full stop that ends a word and what the tokenizer's
  normalizer leaves as a letter before it;
* around the tokenizer's special strings.

This holds for tokenizers that split letters from punctuation and that either
drop white space or put one leading space into the word behind it.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Words remembered per worker (about 200 bytes each); beyond it the memory starts afresh.
REMEMBERED_WORDS = 1_300_000
# Longer words are encoded but not remembered.
REMEMBERED_CHARS = 40

ID_TYPE = np.dtype("<u4")

_WORD_START = re.compile(r"(?= \S)")
_PLAIN_WORD = re.compile(r"\n?\S(?:.*\S)?", re.DOTALL)


def tokenizer_json(path: str) -> str:
    """The tokenizer file's content, read where the job is planned.

    Workers get the content (about 2 MB) with their task, so the file needs to
    exist on the planning machine only.
    """
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, content: str, special_tokens: tuple[str, ...] = ()):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        if special_tokens:
            self.tokenizer.add_special_tokens(list(special_tokens))
        added = self.tokenizer.get_added_tokens_decoder().items()
        self._added = {t.content: i for i, t in added}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or r"(?!)")
        self._known: dict[str, bytes] = {}
        self._starts: dict[str, bytes] = {}
        self._letters: dict[str, bool] = {}
        self._ends = {c: self._encode([c])[0] for c in ",."}
        self._ignores_case = self._encode([" The"]) == self._encode([" the"])
        self._bytes: np.ndarray | None = None

    def ids(self, text: str) -> bytes:
        """Ids of a whole text, as packed bytes."""
        if self._special.search(text):
            out, at = [], 0
            for found in self._special.finditer(text):
                out.append(self._plain_ids(text[at : found.start()]))
                out.append(np.array([self._added[found[0]]], ID_TYPE).tobytes())
                at = found.end()
            return b"".join(out) + self._plain_ids(text[at:])
        return self._plain_ids(text)

    def _plain_ids(self, text: str) -> bytes:
        if not text:
            return b""
        first, *words = text.replace("\n", " \n").split(" ")
        known = self._known
        start = self._starts.get(first)
        if start is None:
            start = self._encode([first])[0]
            if len(first) <= REMEMBERED_CHARS and len(self._starts) < REMEMBERED_WORDS // 10:
                self._starts[first] = start
        try:
            return start + b"".join([known[w] for w in words])
        except KeyError:
            pass
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new = {w for w in words if w not in known}
        if not first or first[-1].isspace() or not all(map(_PLAIN_WORD.fullmatch, new)):
            return b"".join(self._encode(_WORD_START.split(text)))
        found = self._encode_words(new)
        out = start + b"".join(
            [known[w] if w in known else found[w] for w in words]
        )
        known.update((w, b) for w, b in found.items() if len(w) <= REMEMBERED_CHARS)
        return out

    def _encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words as they stand behind a space, or behind the line break they start with."""
        stems = {w: self._stem(w) for w in words}
        whole = [w for w in set(stems.values()) if w not in self._known]
        found = dict(zip(whole, self._encode([w if w[0] == "\n" else f" {w}" for w in whole])))
        for w, stem in stems.items():
            if stem != w:
                ids = found[stem] if stem in found else self._known[stem]
                found[w] = ids + self._ends[w[-1]] if len(stem) < len(w) else ids
        return found

    def _stem(self, word: str) -> str:
        """The word without a final comma or full stop, and in lower case if that is the same."""
        if word[-1] in self._ends and self._is_letter(word[-2:-1]):
            word = word[:-1]
        if self._ignores_case and word.isascii():
            return word.lower()
        return word

    def _is_letter(self, char: str) -> bool:
        """Whether a character still ends in a letter once the tokenizer has normalized it."""
        known = self._letters.get(char)
        if known is None:
            normalizer = self.tokenizer.normalizer
            normal = normalizer.normalize_str(char) if normalizer else char
            known = self._letters[char] = normal[-1:].isalpha()
        return known

    def _encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text in one piece; few at a time, since encodings take much memory."""
        out, part, size = [], [], 0
        for i, text in enumerate(texts):
            part.append(text)
            size += len(text)
            if size >= 500_000 or i == len(texts) - 1:
                found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
                out += [array("I", e.ids).tobytes() for e in found]
                part, size = [], 0
        return out

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a whole text with each token's first character and end (exclusive).

        For byte-level tokenizers without a normalizer: their tokens spell the
        text's bytes one after another, so spans follow from token lengths. A
        token that holds part of a character spans the whole character.
        """
        ids = np.frombuffer(self.ids(text), ID_TYPE)
        end = np.cumsum(self._token_bytes()[ids])
        start = end - self._token_bytes()[ids]
        raw = np.frombuffer(text.encode(), np.uint8)
        if len(raw) == len(text):
            return ids, start, end
        char = np.cumsum((raw & 0xC0) != 0x80) - 1
        return ids, char[start], char[end - 1] + 1

    def _token_bytes(self) -> np.ndarray:
        """Length in bytes of what each id stands for."""
        if self._bytes is None:
            vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
            self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            for token, i in vocabulary.items():
                self._bytes[i] = len(token.encode()) if token in self._added else len(token)
        return self._bytes


@lru_cache(maxsize=1)
def encoder(content: str, special_tokens: tuple[str, ...] = ()) -> WordEncoder:
    """The worker's encoder for a tokenizer; kept between the tasks it runs."""
    return WordEncoder(content, special_tokens)


def id_list_array(packed: list[bytes]) -> pa.Array:
    """An Arrow list<int32> column from packed ids, one item per row."""
    ends = np.zeros(len(packed) + 1, np.int32)
    np.cumsum([len(p) // 4 for p in packed], out=ends[1:])
    values = pa.array(np.frombuffer(b"".join(packed), np.int32))
    return pa.ListArray.from_arrays(pa.array(ends), values)
