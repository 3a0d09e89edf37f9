"""Word and shingle hashes of many texts at once, computed with array operations on their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 1 << 18
_RNG = np.random.default_rng(20240229)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACES = b" \t\n\x0b\x0c\r"
#: White space and ASCII punctuation: what stands between the words of running text.
PUNCTUATION = SPACES + bytes(c for c in range(33, 127) if not chr(c).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Hashes words between `separators`; A-Z count as a-z."""

    def __init__(self, separators: bytes = SPACES):
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        self.code = _RNG_TABLE.copy()
        self.code[ord("A"):ord("Z") + 1] = self.code[ord("a"):ord("z") + 1]
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per chunk of whole texts: index of its first text, word hashes, and each text's first word (one more at the end)."""
        held, size, first = [], 0, 0
        for i, text in enumerate(texts):
            held.append((text or "").encode("utf-8", "surrogatepass"))
            size += len(held[-1]) + 1
            if size >= CHUNK_BYTES or i == len(texts) - 1:
                yield first, *self._hash(held, size)
                held, size, first = [], 0, i + 1

    def _hash(self, held: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size + 1:
            self.up, self.down = _powers(_BASE, size + 1), _powers(_INVERSE, size + 1)
        data = np.frombuffer(b"\n" + b"\n".join(held) + b"\n", np.uint8)
        inside = self.is_word[data]
        turns = np.flatnonzero(inside[1:] != inside[:-1])
        before, last = turns[0::2], turns[1::2]
        sums = np.cumsum(self.code[data[:-1]] * self.up[:size], dtype=np.uint64)
        words = mix((sums[last] - sums[before]) * self.down[before])
        starts = np.cumsum([0] + [len(x) + 1 for x in held])
        return words, np.searchsorted(before, starts)


_RNG_TABLE = _RNG.integers(1, 1 << 63, 256, np.uint64)


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` words; a shorter text is one run as a whole."""
    n = min(length, len(words))
    if not n:
        return words
    out = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        out = out * _ODD + words[k:len(words) - n + 1 + k]
    return mix(out)
