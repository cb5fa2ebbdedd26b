"""Word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

import numpy as np

WORDS = 5
BASE, INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
#: Odd multipliers that tell the places of a shingle's words apart.
PLACES = [pow(0xD1342543DE82EF95, i + 1, 1 << 64) for i in range(WORDS)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct shingles of five words of each text, A-Z in lower case.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.  A word's hash is a polynomial in its bytes, taken
    from running sums over all texts.
    """
    parts = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join([b"", *parts, b""]), np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    powers = np.full(len(data) + 1, BASE, np.uint64)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(powers)[:-1], dtype=np.uint64)])
    powers[1:] = INVERSE
    words = mixed((sums[ends] - sums[starts]) * np.cumprod(powers)[starts])
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(p) + 1 for p in parts)]))
    places = np.array(PLACES, np.uint64)
    if len(words) >= WORDS:
        full = mixed(sum(words[i:len(words) - WORDS + 1 + i] * places[i] for i in range(WORDS)))
    found = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        n = end - start
        if n >= WORDS:
            found.append(np.unique(full[start:end - WORDS + 1]))
        else:
            found.append(mixed(np.array([(words[start:end] * places[:n]).sum() + np.uint64(n)], np.uint64)) if n else np.zeros(0, np.uint64))
    return found
