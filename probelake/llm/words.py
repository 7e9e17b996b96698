"""Words and word n-grams of a text as 64-bit hashes, computed with numpy on whole texts.

Two views of a text are used: its *plain* words (runs of anything but ASCII
white space, unchanged) and its *folded* words (lower case, ASCII punctuation
removed), which ignore layout and punctuation.
"""

from __future__ import annotations

import numpy as np

ASCII_SPACE = b" \t\n\x0b\x0c\r"
_FOLD = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = {}


def plain(text: str | None) -> list[bytes]:
    """Words of the text, unchanged, in UTF-8."""
    return (text or "").encode("utf-8", "replace").split()


def folded(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(_FOLD).split()


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest table so far is kept."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        factors = np.full(max(n, 4096), base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(factors)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair, from one running sum: equal content gives equal hashes."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    back = powers(_INVERSE, len(values) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    if not words:
        return np.zeros(0, dtype=np.uint64)
    text = np.frombuffer(b" ".join(words), dtype=np.uint8)
    gaps = np.flatnonzero(text == 0x20)
    starts = np.concatenate(([0], gaps + 1))
    return spans(text.astype(np.uint64) + np.uint64(1), starts, np.concatenate((gaps, [len(text)])))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n consecutive words; empty when there are fewer."""
    count = len(hashes) - n + 1
    if count < 1:
        return np.zeros(0, dtype=np.uint64)
    starts = np.arange(count)
    return spans(hashes, starts, starts + n)


def shingle_set(words: list[bytes], n: int = 5) -> np.ndarray:
    """Sorted distinct n-gram hashes; a shorter text is one shingle, an empty one has none."""
    hashes = word_hashes(words)
    return np.unique(ngrams(hashes, min(n, len(hashes)))) if len(hashes) else hashes
