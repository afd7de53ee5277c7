"""Find lines that many documents share and drop them by per-document keep bitmaps.

Line hashes are range-partitioned by hash and document and sorted by position, so a line that
a third of all documents hold is spread over many tasks. Each task streams its lines once and
counts a document at its first occurrence of a line. Only lines at the two ends of a task can
go on in another one; their counts are added up afterwards. What moves between tasks are
hashes and positions, never text: the result is one compressed bitmap per document.
"""

from __future__ import annotations

import zlib
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType

from furrow.llm.text import WHITE_SPACE, as_batches, as_bytes, columns, document_key, small_batches, without
from furrow.session import run_folder
from furrow.sources.tables import SourceTables

MIN_DOCS = 10
MIN_CHARS = 1
ADDED = ("n_lines", "n_dropped")
_STRIPPED = WHITE_SPACE.encode()
# A line to drop; a line whose count goes on in another task; the count of such a line.
_DROP, _OPEN, _COUNT = 0, 1, 2


def _line_hashes(min_chars: int):
    @pandas_udf("array<bigint>")
    def hashes(texts: pd.Series) -> pd.Series:
        def of(text: bytes) -> list[int | None]:
            keys = [line.strip(_STRIPPED).lower() for line in text.split(b"\n")]
            return [
                xxhash.xxh3_64_intdigest(k) - (1 << 63) if len(k.decode("utf-8", "replace")) >= min_chars else None
                for k in keys
            ]

        return texts.map(of)

    return hashes


def _stream_repeats(min_docs: int):
    def run(batches):
        lines = columns(batches, "_line", "a", "b", "_lines", "_pos")

        def rows():
            at_start, last = True, None
            for line, found in groupby(lines, itemgetter(0)):
                docs, document, held = 0, None, []
                for row in found:
                    if row[1:3] != document:
                        docs, document = docs + 1, row[1:3]
                    held.append(row)
                    if at_start or docs >= min_docs:
                        yield from ((_OPEN if at_start else _DROP, *r) for r in held)
                        held.clear()
                if at_start:
                    yield _COUNT, line, 0, 0, 0, docs
                last = None if at_start else (line, docs, held)
                at_start = False
            if last:
                line, docs, held = last
                yield from ((_OPEN, *r) for r in held)
                yield _COUNT, line, 0, 0, 0, docs

        names = ("kind", "line", "a", "b", "lines", "pos")
        yield from as_batches(rows(), pa.schema([(n, pa.int64()) for n in names]))

    return run


@pandas_udf(BinaryType())
def _bitmap(lines: pd.Series, dropped: pd.Series) -> pd.Series:
    def of(count: int, positions: np.ndarray) -> bytes:
        keep = np.ones(count, bool)
        keep[positions] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pd.Series([of(n, p) for n, p in zip(lines, dropped)], dtype=object)


def keep_bitmaps(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Per document with lines to drop: its key, its line count and a bitmap of lines to keep.

    ``docs`` has doc_id and text. A line is compared without white space at its ends and with
    A-Z lower-cased; a line whose remaining length is below ``min_chars`` code points always
    stays. A line found in at least ``min_docs`` documents is dropped everywhere, repeats in one
    document counting once. Rows equal in doc_id and text are one document. A null or empty
    text has one empty line. The bitmap is zlib-compressed, one bit per line, first line first.
    """
    spark = docs.sparkSession
    small_batches(spark)
    hashed = docs.select(*document_key(), _line_hashes(min_chars)(as_bytes("text")).alias("_hashes"))
    lines = hashed.select("a", "b", F.size("_hashes").alias("_lines"), F.posexplode("_hashes").alias("_pos", "_line"))
    ordered = (
        lines.where(F.col("_line").isNotNull())
        .repartitionByRange("_line", "a", "b")
        .sortWithinPartitions("_line", "a", "b", "_pos")
    )
    folder = run_folder(spark, "repeated-lines")
    ordered.mapInArrow(
        _stream_repeats(min_docs), "kind long, line long, a long, b long, lines long, pos long"
    ).write.parquet(folder)
    found = spark.read.parquet(folder)
    # At most two lines per task have their count continued elsewhere.
    common = found.where(F.col("kind") == _COUNT).groupBy("line").agg(F.sum("pos").alias("n"))
    common = F.broadcast(common.where(F.col("n") >= min_docs).select("line"))
    open_lines = found.where(F.col("kind") == _OPEN).join(common, "line", "left_semi").select(*found.columns)
    dropped = found.where(F.col("kind") == _DROP).union(open_lines)
    return (
        dropped.groupBy("a", "b")
        .agg(F.max("lines").alias("lines"), F.collect_set("pos").alias("dropped"))
        .select("a", "b", "lines", F.size("dropped").alias("n_dropped"), _bitmap("lines", "dropped").alias("keep"))
    )


@pandas_udf(BinaryType())
def _kept_text(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
    def of(text: bytes, bitmap: bytes | None) -> bytes:
        if bitmap is None:
            return text
        lines = text.split(b"\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=len(lines))
        return b"\n".join(line for line, kept in zip(lines, keep) if kept)

    return pd.Series([of(t, b) for t, b in zip(texts, bitmaps)], dtype=object)


def drop_common_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """All rows and columns of ``docs`` with the common lines gone from ``text``.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; columns of ``docs`` with these names
    are replaced. The other lines stay as they are, joined by line feeds; a document of which no
    line stays has an empty text, and a null text becomes empty. An empty table stays empty.
    """
    own = without(docs, *ADDED)
    bitmaps = keep_bitmaps(docs, min_docs, min_chars)
    keyed = own.select(F.struct("*").alias("d"), *document_key())
    joined = keyed.join(bitmaps, ["a", "b"], "left")
    n_lines = F.regexp_count(F.coalesce("d.text", F.lit("")), F.lit("\n")).cast("long") + 1
    return joined.select(
        *[(_kept_text(as_bytes("d.text"), "keep").cast("string") if c == "text" else F.col(f"d.`{c}`")).alias(c) for c in own.columns],
        n_lines.alias("n_lines"),
        F.coalesce(F.col("n_dropped").cast("long"), F.lit(0)).alias("n_dropped"),
    )


def drop_lines_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's line counts and the digest of the text that is left of it."""
    docs = SourceTables(spark, source_dir).table("documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
