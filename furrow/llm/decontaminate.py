"""Find benchmark passages in documents, small edits included, by the q-gram lemma.

If two strings of n characters differ by at most k edits, they share at least n + 1 - q(k + 1)
of their q-grams, and those lie on nearby diagonals. Benchmark items are cut into overlapping
segments. A document is scanned for places with enough q-grams of any segment; there, shared
q-grams are counted per segment in overlapping diagonal bands, and each band that reaches the
bound is verified by alignment within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from furrow.llm.text import as_batches, as_bytes, columns, document_key, small_batches
from furrow.session import run_folder
from furrow.sources.tables import SourceTables

Q = 8
# Length of a segment and the distance between the starts of two, in bytes of normalised text.
SEGMENT = 80
STEP = 20
# Share of a segment's length that may be edited.
EDITS = 0.05
# Items are matched in blocks of at most this much text; each block is one pass over the documents.
BLOCK_BYTES = 4_000_000
_TABLE_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
SCHEMA = "doc_id {id}, item_id {item}, start long, length long, edits long"


def normalised(text: bytes) -> bytes:
    """Letters of all scripts case-folded and each run of white space as one space."""
    folded = text.decode("utf-8", "surrogateescape").casefold().encode("utf-8", "surrogateescape")
    return b" ".join(folded.split())


def _grams(text: bytes) -> np.ndarray:
    """All q-grams of a text as 64-bit numbers."""
    return np.ndarray((max(0, len(text) - Q + 1),), "<u8", text, strides=(1,))


def _slots(grams: np.ndarray) -> np.ndarray:
    return ((grams * _SPREAD) >> np.uint64(64 - _TABLE_BITS)).astype(np.uint32)


def band_distance(a: bytes, b: bytes, most: int) -> int:
    """The fewest edits that turn ``a`` into a part of ``b`` starting within its first
    ``2 * most + 1`` bytes; ``most + 1`` when more are needed. Only that band is computed."""
    width = 3 * most + 1
    above = [0] * (2 * most + 1) + [most + 1] * most
    for i, c in enumerate(a):
        row, left = [], most + 1
        for j in range(width):
            at = i + j
            cost = above[j] + (at >= len(b) or b[at] != c)
            if j + 1 < width and above[j + 1] + 1 < cost:
                cost = above[j + 1] + 1
            if left + 1 < cost:
                cost = left + 1
            row.append(cost)
            left = cost
        if min(row) > most:
            return most + 1
        above = row
    return min(above)


def _whole_words(text: bytes, start: int, length: int) -> bool:
    """Whether a stretch neither begins nor ends within a word. Scripts from Thai on, such as
    Chinese and Japanese, mostly put no spaces between words, so there a word may end anywhere."""
    before, found, after = (
        part.decode("utf-8", "ignore")
        for part in (text[max(0, start - 4) : start], text[start : start + length], text[start + length : start + length + 4])
    )
    pairs = (before[-1:], found[:1]), (found[-1:], after[:1])
    return not any(a.isalnum() and b.isalnum() and max(a, b) < "\u0e00" for a, b in pairs)


@dataclass
class Passages:
    """The segments of a block of benchmark items, with an index of their q-grams."""

    segments: list[tuple[object, bytes]]

    def __post_init__(self):
        grams = [_grams(text) for _, text in self.segments]
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        offset = np.concatenate([np.arange(len(g)) for g in grams])
        values = np.concatenate(grams)
        order = np.argsort(values, kind="stable")
        self.grams, self.owner, self.offset = values[order], owner[order], offset[order]
        self.known = np.zeros(1 << _TABLE_BITS, bool)
        self.known[_slots(values)] = True
        self.most = [int(EDITS * len(text)) for _, text in self.segments]
        self.least = [len(text) + 1 - Q * (k + 1) for (_, text), k in zip(self.segments, self.most)]
        self.span = max(len(text) for _, text in self.segments) + max(self.most)
        self.fewest = min(self.least)

    def matches(self, text: bytes) -> Iterator[tuple[object, int, int, int]]:
        """(item, start, length, edits) of each segment found in a normalised text."""
        grams = _grams(text)
        if not len(grams):
            return
        total = np.concatenate(([0], np.cumsum(self.known[_slots(grams)], dtype=np.int32)))
        # Shared q-grams in the stretch that begins at each place, whatever segment they are of.
        stretch = total[np.minimum(np.arange(len(grams)) + self.span, len(grams))] - total[:-1]
        dense = np.flatnonzero(stretch >= self.fewest)
        if not len(dense):
            return
        for run in np.split(dense, np.flatnonzero(np.diff(dense) > self.span) + 1):
            yield from self._in_region(text, grams, int(run[0]), min(len(grams), int(run[-1]) + self.span))

    def _in_region(self, text: bytes, grams: np.ndarray, start: int, stop: int) -> Iterator[tuple]:
        values = grams[start:stop]
        low, high = np.searchsorted(self.grams, values), np.searchsorted(self.grams, values, "right")
        shared = high - low
        place = np.repeat(np.arange(start, stop), shared)
        entry = np.arange(shared.sum()) - np.repeat(np.cumsum(shared) - shared, shared) + np.repeat(low, shared)
        owner, diagonal = self.owner[entry], place - self.offset[entry]
        # Bands of 2(k + 1) diagonals that begin every k + 1; each diagonal lies in two of them.
        wide = np.array(self.most)[owner] + 1
        band = np.floor_divide(diagonal, wide)
        keys = np.concatenate((np.stack((owner, band), 1), np.stack((owner, band - 1), 1)))
        found, counts = np.unique(keys, axis=0, return_counts=True)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for (segment, at), count in zip(found.tolist(), counts.tolist()):
            if count < self.least[segment]:
                continue
            most, wanted = self.most[segment], self.segments[segment][1]
            first = max(0, at * (most + 1))
            part = text[first : first + len(wanted) + 3 * most + 2]
            exact = part.find(wanted)
            if len(wanted) < 2 * Q and not (exact >= 0 and _whole_words(text, first + exact, len(wanted))):
                continue
            edits = 0 if exact >= 0 else band_distance(wanted, part, most + 1)
            if edits <= most:
                key, value = (segment, first // len(wanted)), (edits, first + max(exact, 0))
                best[key] = min(value, best.get(key, value))
        for (segment, _), (edits, first) in best.items():
            item, wanted = self.segments[segment]
            yield item, first, len(wanted), edits


def segments_of(item: object, text: bytes) -> list[tuple[object, bytes]]:
    """An item's segments; a shorter item is one segment. Less than Q bytes match nothing."""
    text = normalised(text)
    if len(text) <= SEGMENT:
        return [(item, text)] if len(text) >= Q else []
    starts = [*range(0, len(text) - SEGMENT, STEP), len(text) - SEGMENT]
    return [(item, text[s : s + SEGMENT]) for s in starts]


def _blocks(items: DataFrame) -> Iterator[Passages]:
    """The benchmark in blocks of bounded size, read one part at a time."""
    block, size = [], 0
    for item, text in items.select("item_id", as_bytes("text").alias("t")).distinct().toLocalIterator():
        found = segments_of(item, bytes(text))
        block += found
        size += sum(len(s) for _, s in found)
        if size >= BLOCK_BYTES:
            yield Passages(block)
            block, size = [], 0
    if block:
        yield Passages(block)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents (doc_id, text) hold passages of benchmark items (item_id, text).

    One row per doc_id, item_id and separate place: ``start`` and ``length`` of the matched
    stretch in the document's normalised text (case-folded, white space as single spaces,
    UTF-8 bytes) and ``edits``, the most edits in one of its segments. Every copied passage of
    SEGMENT + STEP bytes is found if at most EDITS of each stretch differs, and shorter items
    as a whole. Items under 2 * Q bytes are found only without edits and as whole words, items
    under Q bytes never. Documents without such passages have no row. Null texts match nothing, null ids
    are kept, repeated rows of either table add no rows.
    """
    spark = docs.sparkSession
    small_batches(spark)
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = SCHEMA.format(id=kinds[0], item=kinds[1])
    folder = run_folder(spark, "benchmark-leaks")
    none = spark.createDataFrame([], schema)
    none.write.parquet(folder)
    arrow = to_arrow_schema(none.schema)
    texts = docs.select("doc_id", as_bytes("text").alias("t"))
    for passages in _blocks(benchmark):
        shared = spark.sparkContext.broadcast(passages)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            batches = iter(batches)
            found = (
                (doc, item, start, length, edits)
                for doc, text in columns(batches, "doc_id", "t")
                for item, start, length, edits in _merged(shared.value.matches(normalised(text)))
            )
            yield from as_batches(found, arrow)

        texts.mapInArrow(scan, schema).write.mode("append").parquet(folder)
        shared.unpersist()
    return spark.read.schema(schema).parquet(folder).distinct()


def _merged(found: Iterator[tuple[object, int, int, int]]) -> Iterator[tuple[object, int, int, int]]:
    """Join the touching segments of an item into one stretch."""
    by_item: dict[object, list[tuple[int, int, int]]] = {}
    for item, start, length, edits in found:
        by_item.setdefault(item, []).append((start, start + length, edits))
    for item, spans in by_item.items():
        spans.sort()
        first, last, edits = spans[0]
        for start, stop, more in spans[1:]:
            if start > last:
                yield item, first, last - first, edits
                first, last, edits = start, stop, more
            else:
                last, edits = max(last, stop), max(edits, more)
        yield item, first, last - first, edits


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark passage in any document."""
    tables = SourceTables(spark, source_dir)
    return find_leaks(tables.table("documents"), tables.table("benchmark"))


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with all columns, without the documents that hold a benchmark passage."""
    keyed = docs.select(F.struct("*").alias("d"), F.concat_ws("/", *document_key()).alias("key"))
    leaks = find_leaks(keyed.select(F.col("key").alias("doc_id"), "d.text"), benchmark)
    return keyed.join(leaks.select(F.col("doc_id").alias("key")), "key", "left_anti").select("d.*")
