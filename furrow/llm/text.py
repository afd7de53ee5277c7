"""Text helpers shared by the operators of this package.

Texts travel to Python as UTF-8 bytes: ``bytes.lower`` changes A-Z only and ``bytes.split``
separates at exactly the characters x20 and x09 to x0D, which is how words are defined here.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
ROWS_PER_BATCH = 1000
# Distinct words whose ids a task remembers before it starts afresh; this bounds its memory.
REMEMBERED_WORDS = 1_000_000


def as_bytes(text: str | Column) -> Column:
    """The text as UTF-8 bytes; a null text is empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column, F.lit("")).cast("binary")


def document_key() -> tuple[Column, Column]:
    """128 bits, ``a`` and ``b``, that tell documents apart by doc_id and text, nulls included."""
    return F.xxhash64("doc_id", "text").alias("a"), F.xxhash64("text", F.lit(1), "doc_id").alias("b")


def small_batches(spark: SparkSession) -> None:
    """Keep Arrow batches small enough that a run of very long texts fits a Python worker."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= ROWS_PER_BATCH:
        spark.conf.set(key, str(ROWS_PER_BATCH))


def _word_bytes() -> bytes:
    """A byte map that lower-cases A-Z and turns white space into xFF, which UTF-8 never uses."""
    table = bytearray(range(256)).lower()
    for c in WHITE_SPACE.encode():
        table[c] = 0xFF
    return bytes(table)


_WORD_BYTES = _word_bytes()
_PIECE = 1 << 20
# Fixed random factors, one for each position in a word, and one for each 4096 positions.
_NEAR, _FAR = np.random.default_rng(7).integers(1, 1 << 63, (2, 4096), np.uint64) * np.uint64(2) + np.uint64(1)


def _hash_words(raw: np.ndarray) -> np.ndarray:
    inside = raw != 0xFF
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.empty(0, np.uint64)
    starts = np.cumsum(lengths) - lengths
    letters = raw[inside].astype(np.uint64) + np.uint64(1)
    position = np.arange(len(letters)) - np.repeat(starts, lengths)
    letters *= _NEAR[position & 4095]
    if lengths.max() > 4096:
        letters *= _FAR[(position >> 12) & 4095]
    return mix(np.add.reduceat(letters, starts))


def word_ids(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a text with A-Z lower-cased, in order."""
    raw = text.translate(_WORD_BYTES)
    parts, start = [np.empty(0, np.uint64)], 0
    while start < len(raw):
        stop = raw.find(b"\xff", start + _PIECE)
        stop = len(raw) if stop < 0 else stop
        parts.append(_hash_words(np.frombuffer(raw, np.uint8, stop - start, start)))
        start = stop
    return np.concatenate(parts)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    return values * np.uint64(0xD6E8FEB86659FD93)


def shingles(ids: np.ndarray, length: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of all runs of ``length`` words. A shorter text
    counts as one shingle, a text without words has none."""
    if len(ids) == 0:
        return ids
    width = min(length, len(ids))
    count = len(ids) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = mix(total + ids[i : i + count])
    return np.unique(total)


def columns(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples of Python values of the named columns."""
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in names))


def without(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns that an operator is about to add, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def as_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Pack a stream of row tuples into Arrow batches of a bounded size."""
    while block := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(zip(*block), schema)], schema=schema
        )
