"""Words of text columns as numpy arrays, for operators that run on Arrow batches.

A word is a run of digits, letters and non-ASCII characters, with A-Z folded to
a-z.  That rule can be read off UTF-8 bytes, so a block of texts is split and
hashed with a few array operations instead of a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 1 << 18

# Each byte as it counts in a word: 0 ends a word, A-Z become a-z.
_FOLDED = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b * (b > 127) for b in range(256)],
                   dtype=np.uint8)
# Bytes between words when texts are only split at ASCII white space.
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of a block of texts; row ``r`` has the words ``rows[r]`` to ``rows[r + 1]``."""

    data: np.ndarray    # folded bytes of all texts, 0 between words
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray    # byte after each word
    rows: np.ndarray
    hashes: np.ndarray  # 64-bit hash of each word

    def text(self, first: int, last: int) -> list[str]:
        """The words ``first`` to ``last`` (exclusive) as strings."""
        if first >= last:
            return []
        span = self.data[self.starts[first]:self.ends[last - 1]].tobytes()
        return [w.decode() for w in span.split(b"\0") if w]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    steps = np.full(max(n, 1), _BASE, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges (start, stop) of about ``limit`` bytes of text each; a longer text is a block of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > limit:
            yield start, row
            start, held = row, 0
        held += size
    if start < len(texts):
        yield start, len(texts)


def split_words(texts: pa.Array, verbatim: bool = False) -> Words:
    """Words of a block of texts; null texts have none.

    ``verbatim`` words are what stands between white space, unfolded.
    """
    text = pa.large_string()
    padded = pc.binary_join_element_wise(pc.fill_null(texts.cast(text), ""), pa.scalar("", text), pa.scalar(" ", text))
    offsets = np.frombuffer(padded.buffers()[1], dtype=np.int64)[padded.offset:padded.offset + len(padded) + 1]
    raw = np.frombuffer(padded.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    data = raw if verbatim else _FOLDED[raw]
    inside = ~_SPACE[raw] if verbatim else data != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[0::2], edges[1::2]
    rows = np.searchsorted(starts, offsets - offsets[0])
    if not len(starts):
        return Words(data, starts, ends, rows, np.zeros(0, dtype=np.uint64))
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    terms = (data[inside].astype(np.uint64) + np.uint64(1)) * powers(int(lengths.max()))[place]
    return Words(data, starts, ends, rows, mix(np.add.reduceat(terms, first)))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they lie within one text."""
    n = len(words.hashes)
    last = np.repeat(words.rows[1:], np.diff(words.rows))
    within = np.arange(n) + size <= last
    total = np.full(n, size, dtype=np.uint64)
    for k, factor in enumerate(powers(size + 1)[1:]):
        total[:max(n - k, 0)] += words.hashes[k:] * factor
    return mix(total), within
