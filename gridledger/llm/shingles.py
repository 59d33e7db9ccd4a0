"""Sets of hashed word shingles, computed with numpy a text at a time."""

from __future__ import annotations

from functools import cache

import numpy as np

WORDS = 5
FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))  # A-Z lower, ASCII white space a space
PIECE = 1 << 18
BASE = 0x9E3779B97F4A7C15 | 1
ODD = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all their bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * ODD[0]
    x = (x ^ (x >> np.uint64(27))) * ODD[1]
    return x ^ (x >> np.uint64(31))


@cache
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    up, down = np.full(PIECE + 1, BASE, np.uint64), np.full(PIECE + 1, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def word_hashes(text: str) -> np.ndarray:
    """A hash of every word, in order. Long texts are taken in pieces that end between words."""
    data = text.encode("utf-8", "surrogatepass").translate(FOLD)
    if len(data) > PIECE:
        parts, at = [], 0
        while at < len(data):
            end = len(data) if at + PIECE >= len(data) else data.rfind(b" ", at, at + PIECE) + 1
            if end <= at:  # a word longer than a piece
                end = data.find(b" ", at) % (len(data) + 1)
                word = np.frombuffer(data[at:end].ljust(-(-(end - at) // 8) * 8, b"\0"), np.uint64)
                parts.append(mix(np.array([(mix(word + np.arange(len(word), dtype=np.uint64)) * ODD[2]).sum(dtype=np.uint64)])))
            else:
                parts.append(hash_piece(data[at:end]))
            at = end
        return np.concatenate(parts)
    return hash_piece(data)


def hash_piece(data: bytes) -> np.ndarray:
    letters = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(letters) + 2, np.int8)
    inside[1:-1] = letters != 32
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = powers()
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * up[: len(letters)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles; fewer words make one shingle, none an empty set."""
    words = word_hashes(text) if text else np.zeros(0, np.uint64)
    if not len(words):
        return words
    if len(words) < WORDS:
        return mix(np.array([(words * ODD[: len(words)]).sum(dtype=np.uint64) + np.uint64(len(words))]))
    n = len(words) - WORDS + 1
    total = words[:n] * ODD[0]
    for i in range(1, WORDS):
        total += words[i : i + n] * ODD[i]
    return np.unique(mix(total))


def set_hash(tokens: np.ndarray) -> int:
    """One signed 64-bit hash for a whole set."""
    return int(mix(np.array([mix(tokens ^ ODD[3]).sum(dtype=np.uint64) + np.uint64(len(tokens))])).view(np.int64)[0])
