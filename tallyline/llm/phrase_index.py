"""An FM-index over short runs of words, for finding exact phrases."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


class PhraseIndex:
    """Finds every occurrence of a phrase in a text of word numbers.

    ``text`` holds numbers from 1 and ends each run with 0; phrases never cross
    a 0. Suffixes are sorted as if every 0 were a symbol of its own, smaller
    than all words and than the zeros behind it. The transformed text is kept
    as a wavelet matrix, one row of bits for each binary digit of a word
    number, and suffix positions are kept for every eighth word and for the
    first word of each run.
    """

    def __init__(self, text: np.ndarray):
        order = _suffix_order(text)
        self.before = text[order - 1]  # the word in front of each suffix
        self.first = np.searchsorted(text[order], np.arange(text.max() + 2))
        self.digits = int(text.max()).bit_length()
        self.ones, rest = [], self.before
        for digit in reversed(range(self.digits)):
            bits = (rest >> digit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bits)]))
            rest = np.concatenate([rest[bits == 0], rest[bits == 1]])
        sampled = (order % SAMPLE_EVERY == 0) | (self.before == 0)
        self.position = np.where(sampled, order, -1)

    def _rank(self, word: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each word stands in front of the first ``upto`` suffixes."""
        start = np.zeros_like(upto)
        for ones, digit in zip(self.ones, reversed(range(self.digits))):
            bit = (word >> digit) & 1 == 1
            zeros = len(ones) - 1 - ones[-1]
            start = np.where(bit, zeros + ones[start], start - ones[start])
            upto = np.where(bit, zeros + ones[upto], upto - ones[upto])
        return upto - start

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and text position of every occurrence; one phrase a row."""
        which = np.flatnonzero(phrases.max(axis=1) < len(self.first) - 1)
        low = np.zeros(len(which), np.int64)
        high = np.full(len(which), len(self.before), np.int64)
        for word in phrases.T[::-1]:
            word = word[which]
            low = self.first[word] + self._rank(word, low)
            high = self.first[word] + self._rank(word, high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        times = high - low
        row = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(which, times), self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step to the suffix in front until one is sampled."""
        steps, at = np.zeros(len(row), np.int64), self.position[row]
        open_ = np.flatnonzero(at < 0)
        while len(open_):
            word = self.before[row[open_]]
            row[open_] = self.first[word] + self._rank(word, row[open_])
            steps[open_] += 1
            at[open_] = self.position[row[open_]]
            open_ = open_[at[open_] < 0]
        return at + steps


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix positions in order, by doubling the sorted length; zeros differ by position."""
    n, ends = len(text), text == 0
    rank = text + int(ends.sum())
    rank[ends] = np.arange(ends.sum())
    length = 1
    while True:
        behind = np.concatenate([rank[length:], np.full(min(length, n), -1)])[:n]
        order = np.lexsort((behind, rank))
        new = (np.diff(rank[order]) != 0) | (np.diff(behind[order]) != 0)
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(new)])
        if new.all():
            return order
        length *= 2
