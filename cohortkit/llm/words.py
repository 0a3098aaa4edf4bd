"""Words of whole texts as 64-bit hashes, for the operators that compare or count words.

A word is a run of bytes other than the ASCII white space characters. Hashing
works on the bytes of an Arrow string column with numpy, a block of documents at
a time, so memory stays bounded whatever the length of the column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Bytes other than digits, lower-case a-z and those of characters beyond ASCII.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 1 << 18), base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0][:n], _POWERS[1][:n]


def word_spans(raw: np.ndarray, at: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in bytes that hold several texts; ``at`` has the texts' limits, ``gaps`` marks bytes between words."""
    word = ~gaps[raw]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    edges = at[(at > 0) & (at < len(raw))]  # a word never reaches into the next text
    first[edges] = word[edges]
    last[edges - 1] = word[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def text_blocks(texts: pa.Array, block: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, limits of the rows' texts) for blocks of about ``block`` bytes.

    Null texts count as empty. A text longer than a block has one of its own.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    n = len(texts)
    _, limits, data = texts.buffers()
    offsets = np.frombuffer(limits, np.int64, n + 1, texts.offset * 8) if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def hashed_words(texts: pa.Array, lower: bool = True,
                 gaps: np.ndarray = _SPACE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, hashes, bounds) by block: row i has the words hashes[bounds[i]:bounds[i + 1]].

    With ``lower``, A-Z count as a-z. Words are runs of bytes that ``gaps`` doesn't mark. Different words
    share a hash with a probability of about 2**-64 a pair.
    """
    for row, raw, at in text_blocks(texts):
        if lower:
            raw = raw + ((raw - np.uint8(65)) < 26) * np.uint8(32)
        starts, ends = word_spans(raw, at, gaps)
        power, inverse = _powers(len(raw) + 1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(raw * power[:-1], dtype=np.uint64, out=sums[1:])
        h = (sums[ends] - sums[starts]) * inverse[starts]
        h = mix(h + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        yield row, h, np.searchsorted(starts, at)


def window_hashes(h: np.ndarray, width: int) -> np.ndarray:
    """A hash for every window of ``width`` successive words."""
    n = len(h) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = h[:n].copy()
    for i in range(1, width):
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + h[i:i + n]
    return mix(out)
