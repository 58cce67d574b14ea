"""A set of 64-bit tokens as a filter of bounded size, for scans that look for few of many."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 64 bits per token within these bounds; a larger set only lets more other tokens through.
LEAST_BITS, MOST_BITS = 1 << 13, 1 << 27
# The bits of a token that serve as its hashes start here.
PROBES = (0, 18, 36)


@dataclass(frozen=True)
class TokenFilter:
    """A Bloom filter over 64-bit tokens."""

    bits: np.ndarray

    def possible(self, tokens: np.ndarray) -> np.ndarray:
        """False for tokens that are surely not in the set."""
        mask, found = np.uint64(len(self.bits) * 64 - 1), np.ones(len(tokens), dtype=bool)
        for shift in PROBES:
            bit = (tokens >> np.uint64(shift)) & mask
            found &= (self.bits[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
        return found


def token_filter(tokens: DataFrame) -> TokenFilter:
    """Filter of the ``token`` column; its words are put together by Spark and at most ``MOST_BITS`` arrive here."""
    size = min(max(64 * tokens.count(), LEAST_BITS), MOST_BITS)
    size = 1 << (size - 1).bit_length()
    bit = F.explode(F.array(*[F.shiftrightunsigned("token", s).bitwiseAND(F.lit(size - 1)) for s in PROBES]))
    words = (tokens.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow())
    bits = np.zeros(size // 64, dtype=np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return TokenFilter(bits)
