"""Vectorised word hashing over Arrow text columns."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Odd multiplier of the polynomial word hash.
BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at a time.
CHUNK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit (murmur's finalizer)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and its inverse modulo 2 ** 64, for i below n."""
    steps = [np.full(n, b, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64))]
    for s in steps:
        s[0] = 1
    return np.cumprod(steps[0]), np.cumprod(steps[1])


def byte_table(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes separate words, and the value of each byte once A-Z are lower-cased."""
    is_separator = np.zeros(256, bool)
    is_separator[list(separators)] = True
    values = np.arange(256, dtype=np.uint64)
    values[65:91] += np.uint64(32)
    return is_separator, mix(values + np.uint64(1))


#: Words are runs of anything but white space.
BLANKS = byte_table(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters and digits and of non-ASCII characters.
PUNCTUATION = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))


def word_hashes(texts: pa.Array, table: tuple[np.ndarray, np.ndarray] = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``texts``, in order, and where each row's words begin.

    Row i has the words ``offsets[i]:offsets[i + 1]``; a NULL row has none.
    Equal words have equal hashes in any row, task and run.  The bytes are
    hashed in chunks that end between words, so memory beyond the result does
    not grow with a text's length.
    """
    is_separator, values = table
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    buffers = texts.buffers()
    rows = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    hashes, begins, at, end = [], [], int(rows[0]), int(rows[-1])
    while at < end:
        to, span = min(at + CHUNK, end), CHUNK
        while to < end:
            gaps = np.flatnonzero(is_separator[data[at:to]])
            row = int(rows[np.searchsorted(rows, to, "right") - 1])
            cut = max(row, at + int(gaps[-1]) + 1 if len(gaps) else at)
            if cut > at:
                to = cut
                break
            span *= 2
            to = min(at + span, end)
        part = data[at:to]
        inside = ~is_separator[part]
        first = np.zeros(len(part) + 1, bool)
        first[0] = first[-1] = True
        first[rows[np.searchsorted(rows, at) : np.searchsorted(rows, to)] - at] = True
        begin = np.flatnonzero(inside & (first[:-1] | np.concatenate(([True], ~inside[:-1]))))
        stop = np.flatnonzero(inside & (first[1:] | np.concatenate((~inside[1:], [True]))))
        power, inverse = powers(max(CHUNK, 1 << (len(part) - 1).bit_length()))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[part] * power[: len(part)])))
        hashes.append(mix((sums[stop + 1] - sums[begin]) * inverse[begin]))
        begins.append(begin + at)
        at = to
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(n + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(begins), rows)
