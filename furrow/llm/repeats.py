"""Remove passages that occur more than once anywhere, found by merging Burrows-Wheeler transforms.

A repeated passage has the same anchor wherever it stands: of the runs a third as long, the one with the lowest hash.
So only anchors that occur again matter. Where all their surroundings are equal too, every
passage there is repeated, and equal surroundings count once from then on.

What is left are the edges of repeats. The passages around an anchor fall into a few ranges, and
those of a range share a long core, so only places with an equal core can repeat each other. The
core becomes one symbol between the few bytes on its sides. These short strings form shards. Each
shard's Burrows-Wheeler transform is built on its own, and the transforms are merged by refining
their interleaving one symbol at a time. Each step splits the places that no longer agree, so
after as many steps as a passage has symbols, what still lies together is repeated. No merged
text is sorted again. Where very many places share a core, they are first dealt to smaller groups
by more of the bytes beside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from furrow.llm.components import StepTables
from furrow.llm.text import as_bytes, document_key, mix, small_batches, without
from furrow.sources.tables import SourceTables

LENGTH = 200
# Passages around an anchor that are compared together; their core lacks this many bytes less one.
RANGE = 23
SHARD_ROWS = 4_000
# Distinct strings dealt to one group, and the most that may share a core there.
GROUP_ROWS = 20_000
ADDED = ("n_bytes", "n_removed", "n_spans")
# UTF-8 never uses this byte; it stands before and after each text.
_END = 0xFF
_PLACE = np.uint64((1 << 24) - 1)
_PIECE = 1 << 20
# Any large odd number; it makes the order of a run's words count.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def anchor_length(length: int) -> int:
    """Longer anchors recur less by chance, shorter ones are fewer."""
    return length // 3


def run_hashes(text: bytes, starts: np.ndarray | None, length: int) -> np.ndarray:
    """64-bit hashes of the runs of ``length`` bytes that begin at ``starts``, or everywhere."""
    words = np.ndarray((len(text) - 7,), "<u8", text, 0, (1,))
    if starts is None:
        words = mix(words)
    count = len(text) - length + 1 if starts is None else len(starts)
    found = np.zeros(count, np.uint64)
    for at in [*range(0, length - 8, 8), length - 8]:
        found *= _FACTOR
        found += words[at : at + count] if starts is None else mix(words[starts + at])
    return mix(found)


def anchors(text: bytes, length: int) -> np.ndarray:
    """Places of the runs that are lowest in some stretch of ``length`` bytes."""
    gram = anchor_length(length)
    width = length - gram + 1
    found = [np.empty(0, np.int64)]
    for begin in range(0, len(text) - length + 1, _PIECE):
        hashes = run_hashes(text[begin : begin + _PIECE + length - 1], None, gram)
        # The place in the low bits makes the leftmost of equal hashes the lowest.
        keys = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
        padded[: len(keys)] = keys
        blocks = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, 1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        count = len(keys) - width + 1
        lowest = np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])
        found.append(begin + (lowest[np.diff(lowest, prepend=~lowest[:1]) != 0] & _PLACE).astype(np.int64))
    return np.unique(np.concatenate(found))


def transform(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """A text's places in the order of the ``depth`` symbols that follow them, and the symbol before each."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    done = 1
    while done < depth:
        _, rank = np.unique(rank * len(text) + np.roll(rank, -done), return_inverse=True)
        done *= 2
    order = np.argsort(rank, kind="stable")
    return order, text[order - 1]


def merge(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the transforms of shards. Returns the shard of each merged place, and the
    number of its group, in which all places agree in the next ``depth`` symbols."""
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint16), [len(t) for t in transforms])
    before = np.concatenate(transforms)
    group = np.zeros(len(shard), np.int64)
    symbols = np.empty_like(before)
    for _ in range(depth):
        symbols[np.argsort(shard, kind="stable")] = before
        order = np.argsort(symbols, kind="stable")
        shard, group, ordered = shard[order], group[order], symbols[order]
        split = (group[1:] != group[:-1]) | (ordered[1:] != ordered[:-1])
        group = np.concatenate(([0], np.cumsum(split)))
    return shard, group


def repeated_starts(strings: np.ndarray, depth: int, origin: np.ndarray, several: np.ndarray) -> np.ndarray:
    """Which places of these strings, one per row, begin ``depth`` symbols that another place
    begins too. ``origin`` names where each place comes from; the same origin twice is no repeat,
    unless its row stands for ``several`` places."""
    shards = [strings[i : i + SHARD_ROWS].ravel() for i in range(0, len(strings), SHARD_ROWS)]
    built = [transform(s, depth) for s in shards]
    shard, group = merge([b for _, b in built], depth)
    offsets = np.cumsum([0, *(len(s) for s in shards)])
    place = np.empty(len(shard), np.int64)
    place[np.argsort(shard, kind="stable")] = np.concatenate([o + at for (o, _), at in zip(built, offsets)])
    first = np.flatnonzero(np.diff(group, prepend=-1))
    source = origin.ravel()[place]
    again = np.minimum.reduceat(source, first) != np.maximum.reduceat(source, first)
    again |= np.logical_or.reduceat(np.repeat(several, strings.shape[1])[place], first)
    found = np.empty(len(place), bool)
    found[place] = again[group]
    return found.reshape(strings.shape)


def _anchored(length: int):
    """Each text's anchors, their hashes and those of all that one passage with them can hold."""
    gram = anchor_length(length)
    margin = length - gram

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, hashes, around = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for text in batch.column("t").to_pylist():
                at = anchors(text, length)
                places.append(at)
                if len(at):
                    hashes.append(run_hashes(text, at, gram))
                    around.append(run_hashes(b"\xff" * margin + text + b"\xff" * length, at, margin + length))
            sizes = [len(p) for p in places[1:]]
            a, b = (np.repeat(batch.column(c).to_numpy(), sizes) for c in ("a", "b"))
            found = [np.concatenate(places), np.concatenate(hashes).view(np.int64), np.concatenate(around).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (a, b, *found)], ["a", "b", "at", "hash", "around"])

    return run


def _ranged(length: int):
    """For each range of passages around given anchors: the first passage's start, a hash of
    the anchor, range and core, and the bytes on both sides of the core."""
    gram = anchor_length(length)
    margin, side = length - gram, RANGE - 1
    firsts = np.arange(0, margin + 1, RANGE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, text, places in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "t", "places"))):
                padded = b"\xff" * margin + text + b"\xff" * (length + RANGE)
                at = np.array(places, np.int64)
                at = at[at <= len(text) - gram]
                anchor = run_hashes(padded, at + margin, gram)
                starts = (at[:, None] + firsts).ravel()
                key = mix(np.repeat(anchor, len(firsts)) + np.tile(firsts.astype(np.uint64), len(at)))
                whole = (starts + side >= margin) & (starts + length <= margin + len(text))
                starts, key = starts[whole], key[whole]
                core = mix(key + run_hashes(padded, starts + side, length - side))
                raw = np.frombuffer(padded, np.uint8)
                sides = np.concatenate((np.arange(side), np.arange(length, length + side)))
                flanks = raw[starts[:, None] + sides]
                offsets = pa.py_buffer((np.arange(len(starts) + 1) * 2 * side).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(starts), a)), pa.array(np.full(len(starts), b)), pa.array(starts - margin),
                        pa.array(core.view(np.int64)),
                        pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(flanks.tobytes())]),
                    ],
                    ["a", "b", "start", "core", "sides"],
                )

    return run


def _merged(length: int):
    """The repeated passages of one group of distinct strings, for those that stand for one place."""
    side = RANGE - 1

    def run(table: pa.Table) -> pa.Table:
        a, b, starts, several = (table.column(c).to_numpy() for c in ("a", "b", "start", "several"))
        _, document = np.unique(np.stack((a, b), 1), axis=0, return_inverse=True)
        cores, core = np.unique(table.column("core").to_numpy(), return_inverse=True)
        flanks = np.frombuffer(b"".join(table.column("sides").to_pylist()), np.uint8).reshape(-1, 2 * side)
        strings = np.full((len(a), 2 * side + 2), _END, np.min_scalar_type(len(cores) + _END))
        strings[:, :side], strings[:, side], strings[:, side + 1 : -1] = flanks[:, :side], core + _END + 1, flanks[:, side:]
        origin = (document.ravel()[:, None] << 40) + starts[:, None] + np.arange(strings.shape[1])
        found = repeated_starts(strings, RANGE, origin, several)[:, :RANGE]
        # A passage that runs over an end of its text is none.
        inside = np.lib.stride_tricks.sliding_window_view(strings != _END, RANGE, axis=1).all(2)[:, :RANGE]
        found = found & inside & ~several[:, None]
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edges == 1)
        _, last = np.nonzero(edges == -1)
        return pa.table({"a": a[row], "b": b[row], "start": starts[row] + first, "stop": starts[row] + last - 1 + length})

    return run


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document with repeats: its key ``a``, ``b`` and ``spans``, the sorted (start, stop) of
    stretches in which each run of ``length`` bytes occurs elsewhere too. Spans may touch, and
    reach beyond the ends of the text."""
    small_batches(docs.sparkSession)
    tables = StepTables(docs.sparkSession, "repeats")
    keyed = docs.select(*document_key(), as_bytes("text").alias("t"))
    found = keyed.where(F.octet_length("t") >= length).mapInArrow(
        _anchored(length), "a long, b long, at long, hash long, around long"
    )
    found = tables.store(found, "anchors")
    again = tables.store(found.join(_recurring(found, "hash", "at"), "hash", "left_semi"), "recurring-anchors")
    tables.drop("anchors")

    # Should two documents ever agree in ``a``, both get looked at.
    place = F.struct("a", "at")
    kinds = again.groupBy("hash", "around").agg(F.min(place).alias("one"), (F.min(place) != F.max(place)).alias("several"))
    kinds = tables.store(kinds, "surroundings")
    equal = again.join(kinds.where("several").select("hash", "around"), ["hash", "around"], "left_semi")
    equal = equal.select("a", "b", (F.col("at") - (length - anchor_length(length))).alias("start"), (F.col("at") + length).alias("stop"))

    mixed = kinds.groupBy("hash").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("hash")
    edges = kinds.join(mixed, "hash", "left_semi").groupBy("one.a").agg(F.collect_set("one.at").alias("places"))
    ranges = keyed.join(edges, "a").mapInArrow(_ranged(length), "a long, b long, start long, core long, sides binary")
    ranges = tables.store(ranges, "ranges")
    shared_cores = tables.store(ranges.join(_recurring(ranges, "core", "start"), "core", "left_semi"), "shared-cores")
    tables.drop("ranges")

    place = F.struct("a", "b", "start")
    strings = shared_cores.groupBy("core", "sides").agg(F.min(place).alias("one"), (F.min(place) != F.max(place)).alias("several"))
    strings = tables.store(strings, "strings")
    shared = shared_cores.join(strings.where("several").select("core", "sides"), ["core", "sides"], "left_semi")
    # The bytes beyond an end are cut off with the span.
    shared = shared.select("a", "b", "start", (F.col("start") + length + RANGE - 1).alias("stop"))

    open_cores = strings.groupBy("core").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("core")
    unsure = strings.join(open_cores, "core", "left_semi").select("core", "sides", "several", "one.*")
    unsure = tables.store(unsure, "edges")
    unsure, certain = _split(unsure, tables, length)
    groups = 1 + unsure.count() // GROUP_ROWS
    merged = unsure.groupBy(F.pmod("core", F.lit(groups))).applyInArrow(_merged(length), "a long, b long, start long, stop long")
    each = equal.union(shared).union(certain).union(merged)
    spans = each.groupBy("a", "b").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    spans = tables.store(spans, "spans")
    tables.drop(*tables.names - {"spans"})
    return spans


def _split(edges: DataFrame, tables: StepTables, length: int) -> tuple[DataFrame, DataFrame]:
    """Deal the strings of a core that more than GROUP_ROWS of them share to smaller groups.

    The passages of a string from its ``low``-th to its ``high``-th all hold the bytes between the
    start of the last and the end of the first. So strings that repeat one of them agree in these
    bytes, which become part of the core. Halving the passages makes them more, until a group is
    small enough or a single passage is left, which all strings of the group then repeat. Returns
    the strings still to be merged, and the spans of those single passages.
    """
    side = RANGE - 1
    columns, small = edges.columns, []
    rows = edges.withColumns({"low": F.lit(0), "high": F.lit(side)})
    for level in range(side.bit_length() + 1):
        sizes = rows.groupBy("core").agg(F.count(F.lit(1)).alias("n"))
        # At most one core in GROUP_ROWS strings, so these are few.
        large = F.broadcast(tables.store(sizes.where(F.col("n") > GROUP_ROWS).select("core"), f"large-cores-{level}"))
        small.append(rows.join(large, "core", "left_anti").select(*columns))
        rows = rows.join(large, "core", "left_semi")
        if level == side.bit_length() or large.isEmpty():
            break
        middle = F.expr("(low + high) div 2").cast("int")
        halves = F.array(F.struct(F.col("low").alias("l"), middle.alias("h")), F.struct((middle + 1).alias("l"), F.col("high").alias("h")))
        rows = rows.withColumn("half", F.explode(halves)).where("half.l <= half.h")
        rows = rows.select(*columns, F.col("half.l").alias("low"), F.col("half.h").alias("high"))
        common = F.expr(f"substring(sides, high + 1, {side} - high + low)")
        # No passage runs over an end of its text.
        rows = rows.where(~F.contains(common, F.lit(bytes([_END])))).withColumn("core", F.xxhash64("core", "low", common))
        rows = tables.store(rows, f"halves-{level}")
    start = F.col("start") + F.col("low")
    certain = rows.where("not several").select("a", "b", start.alias("start"), (start + length).alias("stop"))
    return reduce(DataFrame.union, small), certain


def _recurring(rows: DataFrame, key: str, at: str) -> DataFrame:
    """The values of ``key`` that stand at more than one place. A place met twice, in repeated
    rows, counts once."""
    place = F.xxhash64("a", at)
    ends = rows.groupBy(key).agg(F.min(place).alias("first"), F.max(place).alias("last"))
    return ends.where("first != last").select(key)


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """All rows and columns of ``docs`` (doc_id, text) with every repeated passage gone.

    A byte goes if a run of ``length`` bytes that covers it starts anywhere else too, in the same
    document or another, judged on the texts as given. ``text`` becomes the remaining UTF-8 bytes
    (binary, since a cut may fall within a character). Adds ``n_bytes``, ``n_removed`` and
    ``n_spans``; columns with these names are replaced. Null texts are empty, shorter texts stay
    whole, and rows equal in doc_id and text are one document.
    """
    own = without(docs, *ADDED)

    @pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, found):
            kept, done, removed, runs = [], 0, 0, 0
            for span in [] if spans is None else spans:
                start, stop = max(0, span["start"]), min(len(text), span["stop"])
                if start > done or not runs:
                    kept.append(text[done:start])
                    runs += 1
                removed += max(0, stop - max(start, done))
                done = max(done, stop)
            rows.append((b"".join([*kept, text[done:]]), removed, runs))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    keyed = own.select(F.struct("*").alias("d"), *document_key()).join(repeated_spans(docs, length), ["a", "b"], "left")
    done = keyed.select("d", cut(as_bytes("d.text"), "spans").alias("c"))
    return done.select(
        *[F.col("c.kept" if c == "text" else f"d.`{c}`").alias(c) for c in own.columns],
        F.octet_length(F.coalesce("d.text", F.lit(""))).cast("long").alias("n_bytes"), "c.n_removed", "c.n_spans",
    )


def drop_repeats_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages of 200 bytes."""
    docs = SourceTables(spark, source_dir).table("documents").select("doc_id", "text")
    return drop_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
