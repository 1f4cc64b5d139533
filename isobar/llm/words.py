"""Words of a text and hashes over them, computed in tasks with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, in UTF-8. Hashes have 64 bits and are the same in
every process, so they can be compared across tasks.
"""

from __future__ import annotations

import numpy as np

PIECE = 1 << 19  # bytes hashed at a time, so that a huge text needs little memory besides its own
LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits; a bijection."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> list[np.ndarray]:
    """At least the first n powers of the base and of its inverse, modulo 2**64."""
    if not _POWERS or len(_POWERS[0]) < n:
        steps = [np.full(1 << n.bit_length(), b, dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64))]
        for s in steps:
            s[0] = 1
        _POWERS[:] = [np.cumprod(s, dtype=np.uint64) for s in steps]
    return _POWERS


def _pieces(text: bytes):
    """The text in pieces of about PIECE bytes, cut only at white space."""
    at = 0
    while at < len(text):
        end = at + PIECE
        while end < len(text) and not _SPACE[text[end]]:
            end += 1
        yield text[at:end]
        at = end


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word of the text, in order."""
    out = []
    for piece in _pieces(text):
        codes = np.frombuffer(piece, dtype=np.uint8)
        blank = np.ones(len(codes) + 2, dtype=bool)
        blank[1:-1] = _SPACE[codes]
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        if not len(edges):
            continue
        first, end = edges[::2], edges[1::2]
        up, down = _powers(len(codes) + 1)
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[codes] * up[: len(codes)], out=sums[1:])
        out.append(mix((sums[end] - sums[first]) * down[first]))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` successive words; none if there are fewer words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + words[i : i + n]
    return mix(total)


def shingle_set(text: bytes, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a text in lower-case ASCII.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = word_hashes(text.translate(LOWER_ASCII))
    if 0 < len(words) < width:
        return window_hashes(words, len(words)) ^ np.uint64(len(words))
    return np.unique(window_hashes(words, width))
