"""Score texts with a word-pair language model smoothed by deleted interpolation.

A word's probability mixes its maximum-likelihood estimate after the previous word, its share
of all words, and a floor for unknown words. The mixture depends on how often the previous
word was seen, and its weights are learned by expectation-maximisation on documents whose
counts are left out (deleted) meanwhile.

Documents are handled in blocks. A block asks for the counts of its distinct words and pairs,
as sorted 64-bit keys cut into ranges; one group per range adds up what all blocks found and
answers every block in its own key order. So each key moves once per block instead of once per
occurrence, a frequent word is no larger than a rare one, and no task holds the whole model.
The number of ranges grows with the texts, so a range's size does not.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.text import as_bytes, mix, small_batches, word_ids
from furrow.session import run_folder
from furrow.sources.tables import SourceTables

BLOCK_BYTES = 3_000_000
# Text for each range of keys. One task holds what all blocks ask of a range.
RANGE_BYTES = 6_000_000
# One training document in this many is left out while the mixture weights are learned.
DELETED = 16
TRAINING, LEFT_OUT, UNSEEN = 0, 1, 2
# A word that no text has; it ends each text and also stands before the first word.
_END_WORD = b"\xfe"
# Estimates are put into this many steps per factor of two before the weights are learned.
_STEPS = 4
_ROUNDS = 60

_ASKED = "block long, fold int, order int, range int, keys binary, counts binary"
_ANSWERED = "block long, order int, range int, kept binary, deleted binary, tokens long, types long"
_EVIDENCE = "bucket int, pair int, word int, n long"
_SCORED = "doc_id {id}, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _pack(values: np.ndarray) -> bytes:
    """64-bit numbers with equal bytes side by side, which compresses well when they are small."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


class _Block:
    """The words and word pairs of a block of texts: per token, its place among the sorted
    distinct keys. Pair keys have 48 bits; a rare collision only shifts an estimate."""

    def __init__(self, texts: list[bytes]):
        end = word_ids(_END_WORD)
        words = word_ids(b"".join(t + b" " + _END_WORD + b" " for t in texts))
        self.sizes = np.diff(np.flatnonzero(words == end[0]), prepend=-1)
        before = np.concatenate((end, words[:-1]))
        self.keys, self.places, self.counts = zip(
            *(
                np.unique(k, return_inverse=True, return_counts=True)
                for k in (words, mix(before * np.uint64(3) + words) >> np.uint64(16))
            )
        )
        # The word before a text's first one is the end of the text before it.
        self.before = np.concatenate((self.places[0][-1:], self.places[0][:-1]))


def _bounds(order: int, ranges: int) -> np.ndarray:
    """The first key of each range of the key space."""
    bits = 64 if order == 0 else 48
    return np.array([(i << bits) // ranges for i in range(ranges)], np.uint64)


def _ask(ranges: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        block = _Block(table.column("t").to_pylist())
        fold = table.column("fold")[0].as_py()
        rows = []
        for order in (0, 1):
            keys, counts = block.keys[order], block.counts[order]
            cuts = [*np.searchsorted(keys, _bounds(order, ranges)), len(keys)]
            for i in range(ranges):
                part = slice(cuts[i], cuts[i + 1])
                if cuts[i] < cuts[i + 1]:
                    steps = np.diff(keys[part], prepend=np.uint64(0))
                    rows.append((key[0].as_py(), fold, order, i, _pack(steps), _pack(counts[part])))
        return _table(rows, _ASKED)

    return run


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {
        "long": pa.int64(), "bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "double": pa.float64(),
        "boolean": pa.bool_(), "string": pa.string(),
    }
    fields = [(name, kinds[kind]) for name, kind in (f.split() for f in schema.split(", "))]
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(fields)})


def _answer(key: tuple, table: pa.Table) -> pa.Table:
    """Add up one range of keys over all blocks and tell each block its counts."""
    keys = [np.cumsum(_unpack(k.as_buffer()), dtype=np.uint64) for k in table.column("keys")]
    ends = np.cumsum([len(k) for k in keys])
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    del keys
    places = np.split(places, ends[:-1])
    kept, deleted = np.zeros((2, len(distinct)), np.int64)
    for fold, counts, mine in zip(table.column("fold").to_pylist(), table.column("counts"), places):
        if fold != UNSEEN:
            # A block asks for each key once.
            (kept if fold == TRAINING else deleted)[mine] += _unpack(counts.as_buffer()).astype(np.int64)
    order, part = key[0].as_py(), key[1].as_py()
    rows = [
        (block, order, part, _pack(kept[mine]), _pack(deleted[mine]), 0, 0)
        for block, mine in zip(table.column("block").to_pylist(), places)
    ]
    rows.append((-1, order, part, b"", b"", int((kept + deleted).sum()), int(((kept + deleted) > 0).sum())))
    return _table(rows, _ANSWERED)


def _counts(answers: pa.Table, column: str, order: int) -> np.ndarray:
    rows = sorted((r for r in answers.to_pylist() if r["order"] == order), key=lambda r: r["range"])
    return np.concatenate([_unpack(r[column]) for r in rows]).astype(np.float64)


def _estimates(block: _Block, words: np.ndarray, pairs: np.ndarray, tokens: float) -> tuple[np.ndarray, ...]:
    """Per token: the context's frequency bucket, and the estimates by pair and by word."""
    context = words[block.before]
    pair = pairs[block.places[1]] / np.maximum(context, 1)
    return np.log2(context + 1).astype(int), np.minimum(pair, 1), words[block.places[0]] / max(tokens, 1)


@dataclass(frozen=True)
class Mixture:
    """Corpus totals, and per context bucket the weights of pair, word and floor estimates."""

    tokens: int
    types: int
    weights: dict[int, tuple[float, float, float]]

    def table(self, buckets: int) -> np.ndarray:
        """Weights by bucket; one without evidence takes those of the nearest bucket below."""
        rows, last = [], (0.0, 0.5, 0.5)
        for bucket in range(buckets):
            last = self.weights.get(bucket, last)
            rows.append(last)
        return np.array(rows)


def learn_weights(evidence: list[tuple[float, float, float, float]], rounds: int = _ROUNDS) -> tuple[float, float, float]:
    """Expectation-maximisation for the weights of three estimates, from rows of
    (pair, word, floor, count). The floor keeps a small share, so nothing is impossible."""
    values = np.array(evidence, float)
    estimates, counts = values[:, :3], values[:, 3]
    weights = np.full(3, 1 / 3)
    for _ in range(rounds):
        parts = estimates * weights
        weights = (parts / parts.sum(1, keepdims=True) * counts[:, None]).sum(0) + 1e-3
        weights /= weights.sum()
    return tuple(weights.tolist())


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score the whole text of every row of ``docs`` (doc_id, text), learning from the rows where
    ``held_out`` is false.

    Words are runs of characters other than x20 and x09 to x0D with A-Z lower-cased; each text
    ends with one end token. Returns doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (log10 probability by add-one word counts), score (the
    model's log10 probability). Null and empty texts have just the end token. A null ``held_out``
    counts as true. Without training rows all words are unknown. Repeated rows count and are
    scored each.
    """
    spark = docs.sparkSession
    small_batches(spark)
    row = F.xxhash64("doc_id", "text")
    fold = F.when(F.coalesce(held_out, F.lit(True)), UNSEEN).when(F.pmod(row, F.lit(DELETED)) == 0, LEFT_OUT).otherwise(TRAINING)
    placed = docs.select("doc_id", as_bytes("text").alias("t"), fold.alias("fold"), F.shiftright(row, 8).alias("row"))
    sizes = dict(placed.groupBy("fold").agg(F.sum(F.octet_length("t"))).collect())
    blocks = {f: 1 + (sizes.get(f) or 0) // BLOCK_BYTES for f in (TRAINING, LEFT_OUT, UNSEEN)}
    count = F.when(F.col("fold") == TRAINING, blocks[TRAINING]).when(F.col("fold") == LEFT_OUT, blocks[LEFT_OUT])
    block = F.pmod("row", count.otherwise(blocks[UNSEEN])) * 3 + F.col("fold")
    # The keys of a block do not depend on the order of its texts.
    placed = placed.select("doc_id", "t", "fold", block.alias("block"))
    ranges = 1 + sum(size or 0 for size in sizes.values()) // RANGE_BYTES

    folder = run_folder(spark, "word-counts")
    asked = placed.groupBy("block").applyInArrow(_ask(ranges), _ASKED)
    asked.groupBy("order", "range").applyInArrow(_answer, _ANSWERED).write.parquet(folder)
    answers = spark.read.schema(_ANSWERED).parquet(folder)
    totals = answers.where((F.col("block") == -1) & (F.col("order") == 0)).agg(F.sum("tokens"), F.sum("types")).first()
    tokens, types = totals[0] or 0, totals[1] or 0
    answers = answers.where("block >= 0")

    def evidence(key: tuple, texts: pa.Table, counts: pa.Table) -> pa.Table:
        own = _Block(texts.column("t").to_pylist())
        words, pairs = _counts(counts, "kept", 0), _counts(counts, "kept", 1)
        bucket, pair, word = _estimates(own, words, pairs, tokens)
        level = [np.where(p > 0, np.round(np.log2(np.maximum(p, 1e-300)) * _STEPS), 1).astype(int) for p in (pair, word)]
        # Levels lie between -1023 * _STEPS and 1.
        codes, n = np.unique((bucket << 40) + ((1 - level[0]) << 20) + (1 - level[1]), return_counts=True)
        parts = codes >> 40, 1 - (codes >> 20 & 0xFFFFF), 1 - (codes & 0xFFFFF), n
        return _table(list(zip(*(p.tolist() for p in parts))), _EVIDENCE)

    left_out = placed.where(F.col("fold") == LEFT_OUT).groupBy("block")
    seen = left_out.cogroup(answers.where(F.col("block") % 3 == LEFT_OUT).groupBy("block")).applyInArrow(evidence, _EVIDENCE)
    # Bounded by the buckets and steps of the estimates, not by the corpus.
    by_bucket: dict[int, list[tuple[float, float, float, float]]] = {}
    for bucket, pair, word, n in seen.groupBy("bucket", "pair", "word").agg(F.sum("n")).collect():
        estimates = [2.0 ** (level / _STEPS) if level <= 0 else 0.0 for level in (pair, word)]
        by_bucket.setdefault(bucket, []).append((*estimates, 1 / (types + 1), n))
    mixture = Mixture(tokens, types, {b: learn_weights(rows) for b, rows in sorted(by_bucket.items())})
    schema = _SCORED.format(id=docs.schema["doc_id"].dataType.simpleString())

    def score(key: tuple, texts: pa.Table, counts: pa.Table) -> pa.Table:
        own = _Block(texts.column("t").to_pylist())
        words, pairs = (_counts(counts, "kept", i) + _counts(counts, "deleted", i) for i in (0, 1))
        bucket, pair, word = _estimates(own, words, pairs, mixture.tokens)
        weights = mixture.table(int(bucket.max()) + 1)[bucket]
        logs = np.log10(weights[:, 0] * pair + weights[:, 1] * word + weights[:, 2] / (mixture.types + 1))
        seen_words = words[own.places[0]]
        base = np.log10((seen_words + 1) / (mixture.tokens + mixture.types + 1))
        starts = np.cumsum(own.sizes) - own.sizes
        sums = [np.add.reduceat(v, starts) for v in ((seen_words > 0).astype(np.int64), base, logs)]
        unseen = [f == UNSEEN for f in texts.column("fold").to_pylist()]
        rows = zip(texts.column("doc_id").to_pylist(), unseen, own.sizes.tolist(), *(s.tolist() for s in sums))
        return _table(list(rows), schema)

    scored = placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def held_out(doc_id: Column) -> Column:
    """A seventh of all ids, chosen by checksum, that a model is tested on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log probability of every document under a model of the documents not held out."""
    return score_texts(SourceTables(spark, source_dir).table("documents"), held_out(F.col("doc_id")))
