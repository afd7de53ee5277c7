"""Context-triggered piecewise hashing: short fingerprints that stay alike when texts do.

A rolling hash over eight bytes cuts a text wherever its value meets a trigger, so an edit
moves only the cuts near it. Each chunk gives one character of the signature. A fingerprint
holds the signatures for two neighbouring block sizes, and two fingerprints are compared by
edit distance at a block size that both have.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType

from furrow.llm.text import as_bytes

WINDOW = 8
SMALLEST_BLOCK = 4
# The block size aims at no more than this many chunks, and at no less than half as many.
CHUNKS = 64
# Signatures without a common run of this many characters are unrelated.
COMMON_RUN = 4
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _signature(rolling: np.ndarray, block: int) -> str:
    """One character per chunk; a chunk ends at each trigger, and the rest is the last one."""
    ends = np.flatnonzero((rolling & np.uint32(block - 1)) == block - 1) + 1
    starts = np.concatenate(([0], ends[ends < len(rolling)]))
    sums = np.add.reduceat(rolling, starts, dtype=np.uint64) * _SPREAD
    return ALPHABET[(sums >> np.uint64(58)).astype(np.intp)].tobytes().decode()


def fingerprint(text: bytes) -> str:
    """``block:signature:signature at twice the block``. An empty text gives ``0::``."""
    if not text:
        return "0::"
    padded = bytes(WINDOW - 1) + text
    windows = np.ndarray((len(text),), "<u8", padded, strides=(1,))
    rolling = ((windows * _SPREAD) >> np.uint64(32)).astype(np.uint32)
    block = SMALLEST_BLOCK
    while block * CHUNKS < len(text):
        block *= 2
    first, second = _signature(rolling, block), _signature(rolling, block * 2)
    while len(first) < CHUNKS // 2 and block > SMALLEST_BLOCK:
        block //= 2
        first, second = _signature(rolling, block), first
    return f"{block}:{first}:{second}"


def _common_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, 1 bit per character of ``a``."""
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for c in b:
        met = free & places.get(c, 0)
        free = ((free + met) | (free - met)) & full
    return len(a) - free.bit_count()


def signature_likeness(a: str, b: str) -> float:
    """1 minus the share of characters that an edit by insertions and deletions touches."""
    if a == b:
        return 1.0
    run = min(COMMON_RUN, len(a), len(b))
    if not run or {a[i : i + run] for i in range(len(a) - run + 1)}.isdisjoint(
        b[i : i + run] for i in range(len(b) - run + 1)
    ):
        return 0.0
    return 2 * _common_length(a, b) / (len(a) + len(b))


def fingerprint_likeness(a: str, b: str) -> float:
    """0 to 1; equal fingerprints are 1, and so are two empty texts. Fingerprints without a
    block size in common are 0: one text is then over twice as long as the other."""
    if a == b:
        return 1.0
    (size_a, *parts_a), (size_b, *parts_b) = a.split(":"), b.split(":")
    own = {int(size_a) * (i + 1): s for i, s in enumerate(parts_a)}
    other = {int(size_b) * (i + 1): s for i, s in enumerate(parts_b)}
    return max((signature_likeness(own[k], other[k]) for k in own.keys() & other.keys() if k), default=0.0)


@pandas_udf(StringType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return texts.map(fingerprint)


@pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([fingerprint_likeness(x, y) for x, y in zip(a, b)], dtype=float)


def text_fingerprint(text: str | Column) -> Column:
    """The fingerprint of a whole text column; a null text is empty."""
    return _fingerprints(as_bytes(text))


def likeness(a: str | Column, b: str | Column) -> Column:
    """How alike two fingerprint columns are, from 0 to 1."""
    return _likeness(a, b)
