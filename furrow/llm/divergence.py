"""Audit how far the sources of a language differ in the words they use.

Only terms of several documents are compared. They are found by iceberg prefix refinement: a
term cannot occur in more documents than any of its beginnings, so term beginnings are counted
from short to long, and below a beginning of too few documents nothing longer is looked at.
The long tail of rare words is dropped while it is still short, and no vocabulary ever has to
fit into one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.components import stored
from furrow.llm.text import as_batches, as_bytes, columns, small_batches
from furrow.sources.tables import SourceTables

MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Shares of a term are given in parts of this number.
UNIT = 10**9
# The first beginnings have this many bytes; each further level doubles them.
FIRST_PREFIX = 4
# A task hands on its counts after this many bytes of text, which bounds its memory.
TASK_BYTES = 64 << 20
# Cells of the table of shares that one comparison task holds.
BLOCK_CELLS = 1_000_000


def _term_bytes() -> bytes:
    """A byte map that lower-cases A-Z, keeps other letters and all non-ASCII bytes, and turns
    the rest into spaces."""
    return bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in bytearray(range(256)).lower())


_TERM_BYTES = _term_bytes()


def count_beginnings(docs: DataFrame) -> DataFrame:
    """Documents and occurrences of each term and each term beginning, added up per task.

    A row has the ``lang``, the ``level``, the ``term`` or beginning in bytes, and whether it
    is ``whole``. Whole terms also have their ``source`` and ``occurrences``. A beginning of
    level n has FIRST_PREFIX * 2**n bytes and stands for longer terms only; a whole term
    belongs to the first level whose beginnings are not shorter. Rows of level -1 have no term;
    they name the languages and sources that occur.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        terms, documents, beginnings, held = {}, {}, {}, 0

        def found() -> Iterator[tuple]:
            for (lang, source), seen in documents.items():
                yield lang, -1, None, True, source, 0, 0
                times = terms[lang, source]
                for term, n in seen.items():
                    yield lang, _level(len(term)), term, True, source, n, times[term]
            for (lang, level), seen in beginnings.items():
                for term, n in seen.items():
                    yield lang, level, term, False, None, n, 0

        for text, lang, source in columns(batches, "text", "lang", "source"):
            words = text.translate(_TERM_BYTES).split()
            terms.setdefault((lang, source), Counter()).update(words)
            distinct = set(words)
            documents.setdefault((lang, source), Counter()).update(distinct)
            level, size = 0, FIRST_PREFIX
            while distinct := {w for w in distinct if len(w) > size}:
                beginnings.setdefault((lang, level), Counter()).update({w[:size] for w in distinct})
                level, size = level + 1, 2 * size
            held += len(text)
            if held >= TASK_BYTES:
                yield from found()
                terms, documents, beginnings, held = {}, {}, {}, 0
        yield from found()

    schema = "lang string, level int, term binary, whole boolean, source string, documents long, occurrences long"
    kinds = pa.schema([("lang", pa.string()), ("level", pa.int32()), ("term", pa.binary()), ("whole", pa.bool_()),
                       ("source", pa.string()), ("documents", pa.int64()), ("occurrences", pa.int64())])
    return docs.mapInArrow(lambda batches: as_batches(count(batches), kinds), schema)


def _level(length: int) -> int:
    return max(0, (length - 1) // FIRST_PREFIX).bit_length()


def frequent_terms(counts: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The ``lang`` and ``term`` of all whole terms in at least ``min_documents`` documents of
    the language, from the counts of ``count_beginnings``."""
    kept, parents, level = None, None, 0
    while True:
        rows = counts.where(F.col("level") == level)
        if parents is not None:
            parent = F.substring("term", 1, FIRST_PREFIX << (level - 1))
            rows = rows.withColumn("parent", parent).join(parents.hint("shuffle_hash"), ["lang", "parent"], "left_semi")
        enough = rows.groupBy("lang", "term", "whole").agg(F.sum("documents").alias("n")).where(F.col("n") >= min_documents)
        enough = stored(enough.select("lang", "term", "whole"), "frequent-beginnings")
        terms = enough.where("whole").select("lang", "term")
        kept = terms if kept is None else kept.union(terms)
        parents = enough.where("NOT whole").select("lang", F.col("term").alias("parent"))
        level += 1
        if parents.isEmpty():
            return kept


def _share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * count / total), by long division in steps that fit 64 bits."""
    whole, rest = np.zeros_like(count), count
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digit
    return 1 + whole


def _compare(table: pa.Table) -> pa.Table:
    """The divergence of each source from each other one over the terms of one block."""
    lang, source, term, n = (table.column(c).combine_chunks() for c in ("lang", "source", "term", "n"))
    is_head = np.asarray(pc.is_null(term).to_numpy(zero_copy_only=False), bool)
    names = source.filter(pa.array(is_head))
    totals = n.filter(pa.array(is_head)).to_numpy()
    cells = pa.array(~is_head)
    terms = term.filter(cells).dictionary_encode()
    counts = np.zeros((len(names), len(terms.dictionary)), np.int64)
    row = pc.index_in(source.filter(cells), value_set=names).to_numpy()
    counts[row, terms.indices.to_numpy()] = n.filter(cells).to_numpy()
    shares = _share(counts + 1, totals[:, None])
    values = [((own - shares) ** 2 // shares).sum(1) for own in shares]
    others = np.arange(len(names))
    return pa.table({
        "lang": pa.repeat(lang[0], len(names) ** 2),
        "source": names.take(pa.array(np.repeat(others, len(names)))),
        "item": names.take(pa.array(np.tile(others, len(names)))),
        "value": np.concatenate(values),
    })


def _pairs(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """``value`` of each ordered pair of a language's sources, summed over all kept terms.

    Terms are dealt into blocks by hash. A block holds the shares of all sources for its terms
    as one table, so a pair costs one pass over two of its rows, and one sum per pair and block
    is shuffled. Terms that neither source uses count too.
    """
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("sources") / BLOCK_CELLS)).cast("int")
    sized = groups.withColumn("blocks", blocks)
    # Each block gets one head row per source with its total, also if it uses none of the terms.
    block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    heads = sized.select("lang", block.alias("block"), "source", F.lit(None).cast("binary").alias("term"), F.col("total").alias("n"))
    cells = counts.join(sized.select("lang", "source", "blocks"), ["lang", "source"])
    cells = cells.select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "source", "term", "n")
    parts = heads.union(cells).groupBy("lang", "block").applyInArrow(_compare, "lang string, source string, item string, value long")
    return parts.where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _telling_terms(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """``value`` of each term that a source uses more than its language does."""

    def share(n: str, total: str) -> Column:
        return F.expr(f"1 + (CAST({n} + 1 AS DECIMAL(28,0)) * {UNIT} DIV {total})")

    of_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    shares = counts.join(of_lang, ["lang", "term"]).join(groups, ["lang", "source"])
    shares = shares.select("lang", "source", F.col("term").cast("string").alias("item"), share("n", "total").alias("p"), share("lang_n", "lang_total").alias("q"))
    return shares.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) DIV q").alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Rank, for each source of each language, the other sources by how much its words differ
    from theirs, and the terms that set it apart from its language.

    ``docs`` has text, lang and source; nulls count as empty texts or names. Terms are runs of
    letters and non-ASCII characters with A-Z lower-cased. A language keeps the terms of at least
    ``min_documents`` of its documents, repeated rows counted each. A kept term's share in a group
    is 1 + floor(UNIT * (count + 1) / (all counts + kept terms)), and a difference between shares
    p and q weighs floor((p - q)^2 / q).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, by falling
    value, then item). Part "pair" has all other sources of the language; without kept terms
    their value is 0. Part "term" has the ``top_terms`` terms used more than in the language.
    Without documents there are no rows.
    """
    small_batches(docs.sparkSession)
    named = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    found = stored(count_beginnings(docs.select(as_bytes("text").alias("text"), *named)), "term-beginnings")
    kept = frequent_terms(found.where("level >= 0"), min_documents)
    # Kept terms are distinct, so each task can hold its part of them and needs no sort of the counts.
    counts = found.where("whole AND level >= 0").join(kept.hint("shuffle_hash"), ["lang", "term"], "left_semi")
    counts = stored(counts.groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("n")), "term-counts")

    # One row per language and source.
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("uses"))
    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    groups = found.where("level < 0").select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
    groups = groups.fillna(0, ["uses", "terms"])
    of_lang = Window.partitionBy("lang")
    groups = groups.select(
        "lang", "source", "terms", F.count(F.lit(1)).over(of_lang).alias("sources"),
        (F.col("uses") + F.col("terms")).alias("total"), (F.sum("uses").over(of_lang) + F.col("terms")).alias("lang_total"),
    )
    groups = stored(groups, "source-totals")

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = F.row_number().over(by_value)
    pairs = _pairs(groups, counts).select("lang", "source", F.lit("pair").alias("part"), "item", "value", ranked.alias("rank"))
    telling = _telling_terms(groups, counts).select("lang", "source", F.lit("term").alias("part"), "item", "value", ranked.alias("rank"))
    return pairs.union(telling.where(F.col("rank") <= top_terms))


def compare_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The divergence of all sources of the documents table."""
    return source_divergence(SourceTables(spark, source_dir).table("documents").select("text", "lang", "source"))
