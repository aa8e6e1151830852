"""Word hashes of whole texts, computed for many documents at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# ASCII white space: space and the control characters 9 to 13.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)
np.seterr(over="ignore")  # hashes wrap around
_BYTE_VALUE = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)
_BASE = 0x5851F42D4C957F2D
CHUNK = 1 << 20


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (splitmix64's final steps)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, CHUNK + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), CHUNK + 1)


def chunks(texts: Iterable[str | None], lower: bool = True) -> Iterator[tuple[int, list[bytes]]]:
    """Texts in UTF-8 (A-Z lower-cased by default), grouped so that arrays
    over a group stay small: (number of the first text, texts).  A longer
    text forms a group of its own."""
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode() if isinstance(text, str) else b""
        data = data.lower() if lower else data
        if group and size + len(data) > CHUNK:
            yield first, group
            first, group, size = i, [], 0
        group.append(data)
        size += len(data) + 1
    if group:
        yield first, group


def word_hashes(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts, and where each text's words
    begin among them (one more entry than texts)."""
    data = np.frombuffer(b"\n".join(group) + b"\n", np.uint8)
    space = SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], space)).view(np.int8)))
    begin, end = edge[::2], edge[1::2]
    ends = np.cumsum([len(t) + 1 for t in group])
    first = np.concatenate(([0], np.searchsorted(begin, ends)))
    if len(data) > CHUNK:  # powers are tabulated for a chunk; longer texts go piece by piece
        parts, at = [], 0
        while at < len(begin):
            upto = max(at + 1, int(np.searchsorted(end, begin[at] + CHUNK, "right")))
            parts.append(span_hashes(data[begin[at] : end[upto - 1]], begin[at:upto] - begin[at], end[at:upto] - begin[at]))
            at = upto
        return np.concatenate(parts) if parts else np.zeros(0, np.uint64), first
    return span_hashes(data, begin, end), first


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each ``data[begin:end]``: the difference of two prefix sums of
    a polynomial, shifted so that it doesn't depend on the place."""
    up, down = (_UP, _DOWN) if len(data) <= CHUNK else (_powers(_BASE, len(data)), _powers(pow(_BASE, -1, 2**64), len(data)))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[data] * up[: len(data)], dtype=np.uint64)))
    return scramble((total[end] - total[begin]) * down[begin] + (end - begin).astype(np.uint64) * _STEP)


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``length`` words; a text
    with fewer words gives its whole sequence, one without words nothing."""
    n = len(words)
    if n == 0:
        return words
    size = min(length, n)
    out, factor = np.full(n - size + 1, size, np.uint64), _STEP
    for i in range(size):
        out += words[i : n - size + 1 + i] * factor
        factor *= _STEP
    out = np.sort(scramble(out))
    return out[np.concatenate(([True], out[1:] != out[:-1]))]
