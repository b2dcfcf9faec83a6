"""Sets of word shingles as sorted 64-bit hashes, and their minwise signatures."""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240229)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
for _c in b" \t\n\v\f\r":
    _BYTE[_c] = 0
_PLACE = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _RNG.integers(1, 2**31, (1024, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
#: Texts are hashed in pieces of this many bytes, cut between words.
PIECE = 1 << 20


def _powers(step: int, count: int) -> np.ndarray:
    powers = np.full(count, np.uint64(step % 2**64))
    powers[0] = 1
    return np.multiply.accumulate(powers)


_STEP = 0x9E3779B97F4A7C15
_UP, _DOWN = (_powers(x, 1 << 16) for x in (_STEP, pow(_STEP, -1, 2**64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _piece_words(data: bytes) -> np.ndarray:
    """Each byte counts with a power for its place; dividing by that of the first byte makes a
    word's sum the same wherever it stands."""
    global _UP, _DOWN
    if len(data) > len(_UP):
        _UP, _DOWN = (_powers(x, len(data)) for x in (_STEP, pow(_STEP, -1, 2**64)))
    values = _BYTE[np.frombuffer(data, np.uint8)]
    inside = values != 0
    starts = np.flatnonzero(inside[1:] > inside[:-1]) + 1
    if len(inside) and inside[0]:
        starts = np.concatenate(([0], starts))
    if not len(starts):
        return np.empty(0, np.uint64)
    values *= _UP[:len(values)]
    return _mixed(np.add.reduceat(values, starts) * _DOWN[starts])


def word_hashes(data: bytes) -> np.ndarray:
    """A hash for each word of a UTF-8 text, with A-Z lower-cased, in order."""
    data, parts, at = data.lower(), [], 0
    while len(data) - at > PIECE:
        cut = next((k for k in range(at + PIECE, at, -1) if data[k] in b" \t\n\v\f\r"), 0)
        if not cut:  # one word longer than a piece
            cut = next((k for k in range(at + PIECE, len(data)) if data[k] in b" \t\n\v\f\r"),
                       len(data))
        parts.append(_piece_words(data[at:cut]))
        at = cut
    return np.concatenate([*parts, _piece_words(data[at:])])


def shingle_set(data: bytes | None, width: int) -> np.ndarray:
    """The distinct shingles of ``width`` words; a shorter text is one shingle, no words are none."""
    words = word_hashes(data or b"")
    if not len(words):
        return words
    k = min(width, len(words))
    count = len(words) - k + 1
    total = np.full(count, k, np.uint64)
    for i in range(k):
        total += words[i:i + count] * _PLACE[i]
    total = _mixed(total)
    total.sort()
    return total[np.concatenate(([True], total[1:] != total[:-1]))]


def signature(shingles: np.ndarray, functions: int) -> np.ndarray:
    """For each of ``functions`` hash functions, the least value any shingle takes (32 bits)."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.min([(short[at:at + 2048] * _FACTORS[:functions]).min(axis=1)
                   for at in range(0, len(short), 2048)], axis=0)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` of their union."""
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)) or not len(a):
        return False
    both = np.concatenate((a, b))
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)
