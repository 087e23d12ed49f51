"""SimHash fingerprints of texts over hashed word shingles."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import islice

import numpy as np
import xxhash

# ASCII letters A-Z become a-z; every other byte stays.
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BYTE_AT = (np.arange(8, dtype=np.uint16) * 256)[None, :]
_BITS_OF = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)

SHINGLE_SEED = 42
_SHINGLES_AT_ONCE = 200_000


def words_of(text: str) -> list[bytes]:
    """UTF-8 words between ASCII white space, with A-Z in lower case."""
    return text.encode().translate(_LOWER).split()


def shingles_of(words: list[bytes], length: int) -> Iterable[bytes]:
    """Runs of ``length`` words joined by spaces; fewer words make one run."""
    if len(words) <= length:
        return [b" ".join(words)] if words else []
    return map(b" ".join, zip(*(islice(words, i, None) for i in range(length))))


def simhash(text: str | None, length: int) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half the shingle hashes.

    Shingles count as often as they occur. A text without words, empty or null,
    has fingerprint zero.
    """
    words = words_of(text or "")
    if not words:
        return 0
    counts, total = np.zeros(64, np.int64), 0
    shingles = iter(shingles_of(words, length))
    digest = xxhash.xxh64_digest
    while part := [digest(s, SHINGLE_SEED) for s in islice(shingles, _SHINGLES_AT_ONCE)]:
        raw = np.frombuffer(b"".join(part), np.uint8).reshape(-1, 8)
        seen = np.bincount((raw + _BYTE_AT).ravel(), minlength=2048).reshape(8, 256)
        counts += (seen @ _BITS_OF).ravel()
        total += len(part)
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes(), "big")
