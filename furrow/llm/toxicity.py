"""Score texts for toxicity and locate the sentences that cause it, from document labels only.

Labels mark whole documents, yet a few sentences make a document toxic. This is multiple-
instance learning: each sentence gets a probability from its words, and a document is toxic
unless none of its sentences is (noisy-or). Training raises the document likelihood, which
teaches the sentence scores without any sentence label.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from furrow.llm.components import stored
from furrow.llm.text import REMEMBERED_WORDS, as_bytes, columns, small_batches, without
from furrow.sources.tables import SourceTables

# The most labelled documents a model is fitted on, the most known word parts these may hold in
# all, and the most words it weighs.
TRAINING_DOCUMENTS = 20_000
TRAINING_PARTS = 32_000_000
VOCABULARY = 4096
# Lengths in bytes of the word beginnings that a model can weigh.
PREFIXES = (3, 4, 5, 6, 7)
ADDED = ("score", "predicted", "toxic_sentences")
SENTENCE_ENDS = b".!?\n"
_BLOCK_BYTES = 4 << 20
_STEPS = 400
_PENALTY = 0.02


def _letters() -> bytes:
    """A byte map that keeps letters and digits, lower-cases A-Z, and turns sentence ends into
    line feeds and all other ASCII characters into spaces. Lengths do not change."""
    table = bytearray(range(256))
    for c in range(128):
        char = bytes([c])
        table[c] = char.lower()[0] if char.isalnum() else 10 if char in SENTENCE_ENDS else 32
    return bytes(table)


LETTERS = _letters()


def word_parts(word: bytes) -> list[bytes]:
    """What a model can weigh of a word: the word, and its beginnings, marked with a star, so
    that inflected and compound forms of a word count too."""
    return [word, *(word[:n] + b"*" for n in PREFIXES if len(word) > n)]


class _WordWeights(dict):
    """The summed weights of a word's known parts, None for none; remembered per task."""

    def __init__(self, weights: dict[bytes, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float | None:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        known = [self.weights[p] for p in word_parts(word) if p in self.weights]
        value = self[word] = sum(known) if known else None
        return value


@dataclass(frozen=True)
class SentenceModel:
    """Weights of word parts, the weight of any sentence that has known ones, and the chance
    that a document is labelled toxic although no sentence shows it."""

    weights: dict[bytes, float]
    bias: float
    leak: float

    @cached_property
    def _words(self) -> _WordWeights:
        return _WordWeights(self.weights)

    def sentence(self, words: set[bytes]) -> float:
        known = [w for w in map(self._words.__getitem__, words) if w is not None]
        if not known:
            return 0.0
        return 1 / (1 + math.exp(-min(30.0, max(-30.0, self.bias + math.fsum(known)))))

    def score(self, text: bytes) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's probability, and (start, length, probability) in bytes of each
        sentence that is toxic more likely than not."""
        clean, start, found = 1 - self.leak, 0, []
        for sentence in text.translate(LETTERS).split(b"\n"):
            p = self.sentence(set(sentence.split()))
            clean *= 1 - p
            if p >= 0.5:
                found.append((start, len(sentence), p))
            start += len(sentence) + 1
        return min(1.0, max(0.0, 1 - clean)), found


class _Block:
    """Some documents of the sample: their labels, and the word parts of each sentence."""

    def __init__(self, labels: list[int], found: list[bytes]):
        parts = np.frombuffer(b"".join(found), np.int32)
        ends = np.flatnonzero(parts < 0)
        self.toxic = np.array(labels, float)
        self.lengths = np.diff(ends, prepend=-1) - 1
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.of_document = np.searchsorted(np.cumsum([len(f) // 4 for f in found]), ends, "right")
        self.word = parts[parts >= 0]

    def slope(self, theta: np.ndarray) -> np.ndarray:
        """The gradient of the noisy-or log-likelihood of this block's labels."""
        p = np.empty(0)
        if len(self.starts):
            p = 1 / (1 + np.exp(-np.clip(theta[-2] + np.add.reduceat(theta[self.word], self.starts), -30, 30)))
        leak = 1 / (1 + np.exp(-theta[-1]))
        clean = np.exp(np.bincount(self.of_document, np.log1p(-np.minimum(p, 1 - 1e-9)), len(self.toxic))) * (1 - leak)
        # d log-likelihood / d log(1 - p), the same for every part of a document.
        pull = np.where(self.toxic == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)
        at_sentence = pull[self.of_document] * p
        words = np.bincount(self.word, np.repeat(at_sentence, self.lengths), len(theta) - 2)
        return np.append(words, [at_sentence.sum(), (pull * leak).sum()])


def _blocks(batches: Iterator[pa.RecordBatch], most_parts: int) -> list[_Block]:
    """Pack documents (label, word parts as 32-bit numbers, each sentence ended by -1) into
    blocks. Documents beyond ``most_parts`` word parts in all are left out of the sample."""
    blocks, labels, found, size, total = [], [], [], 0, 0
    for label, parts in columns(batches, "_toxic", "s"):
        total += len(parts) // 4
        if total > most_parts and (blocks or labels):
            break
        labels.append(label)
        found.append(parts)
        size += len(parts)
        if size >= _BLOCK_BYTES:
            blocks.append(_Block(labels, found))
            labels, found, size = [], [], 0
    return [*blocks, _Block(labels, found)] if labels else blocks


def _fit(blocks: list[_Block], words: int) -> np.ndarray:
    """Gradient ascent (Adam) on the likelihood of the document labels. Returns the weights of
    the word parts, then the bias and the leak, both as log-odds."""
    theta = np.zeros(words + 2)
    theta[-2], theta[-1] = -2.0, -4.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    documents = sum(len(b.toxic) for b in blocks)
    for step in range(1, _STEPS + 1):
        slope = sum(b.slope(theta) for b in blocks)
        slope[:-2] -= _PENALTY * documents**0.5 * theta[:-2]
        slope /= documents
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        theta += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return theta


def train(
    docs: DataFrame,
    labels: DataFrame,
    most: int = TRAINING_DOCUMENTS,
    vocabulary: int = VOCABULARY,
    most_parts: int = TRAINING_PARTS,
) -> SentenceModel:
    """Fit a sentence model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    The sample holds at most ``most`` labelled documents, picked by a hash of their id, and at
    most ``most_parts`` of their word parts, so that its size is bounded however long the texts
    are. A document with several labels is toxic if one of them says so. Null or other labels are
    ignored, and so are labels of unknown documents. Without labels of both kinds every text gets
    their rate. The ``vocabulary`` words and word beginnings weighed are those whose presence
    differs most between the two labels.

    The sample is stored once in the shared folder. The fit runs in one task, which packs the
    sample into blocks; the driver only receives the weights.
    """
    small_batches(docs.sparkSession)
    marks = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    marks = marks.groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").cast("int").alias("_toxic"))
    # Bounded by ``most`` rows of two numbers.
    chosen = F.broadcast(marks.orderBy(F.xxhash64("_id"), "_id").limit(most))
    sample = docs.join(chosen, docs["doc_id"] == chosen["_id"]).select("_toxic", as_bytes("text").alias("_text"))
    sample = stored(sample, "toxicity-sample")

    @pandas_udf("array<binary>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(set(t.translate(LETTERS).split())))

    totals = dict(sample.groupBy("_toxic").count().collect())
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return SentenceModel({}, 0.0, 1.0 if bad else 0.0)
    rate = bad / (bad + good)

    @pandas_udf("array<binary>")
    def parts(words: pd.Series) -> pd.Series:
        return words.map(word_parts)

    words = sample.select("_toxic", F.explode(distinct_words("_text")).alias("word"))
    counts = words.groupBy("word").agg(F.sum("_toxic").alias("t"), F.count(F.lit(1)).alias("n"))
    counts = counts.select(F.explode(parts("word")).alias("part"), "t", "n").groupBy("part").agg(F.sum("t").alias("t"), F.sum("n").alias("n"))
    telling = (F.col("t") - F.col("n") * rate) / F.sqrt(F.col("n") * (rate * (1 - rate)) + 1.0)
    best = counts.where(F.col("n") >= 3).orderBy(F.abs(telling).desc(), "part").limit(vocabulary)
    known = [bytes(r["part"]) for r in best.select("part").collect()]
    if not known:
        return SentenceModel({}, 0.0, rate)
    index = {w: i for i, w in enumerate(known)}

    @pandas_udf("binary")
    def known_parts(texts: pd.Series) -> pd.Series:
        def of(text: bytes) -> bytes:
            sentences = (sorted(set(s.split())) for s in text.translate(LETTERS).split(b"\n"))
            found = ([index[p] for w in words for p in word_parts(w) if p in index] for words in sentences)
            return np.array([p for f in found if f for p in (*f, -1)], np.int32).tobytes()

        return texts.map(of)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if blocks := _blocks(batches, most_parts):
            yield pa.RecordBatch.from_arrays([pa.array([_fit(blocks, len(known))])], ["theta"])

    rows = sample.select("_toxic", known_parts("_text").alias("s"), F.xxhash64("_text").alias("h"))
    rows = rows.repartition(1).sortWithinPartitions("h", "_toxic").select("_toxic", "s")
    theta = rows.mapInArrow(fit, "theta array<double>").first()[0]
    return SentenceModel(dict(zip(known, theta)), theta[-2], 1 / (1 + math.exp(-theta[-1])))


def _scored(model: SentenceModel, text: Column) -> Column:
    @pandas_udf("score double, sentences array<struct<start int, length int, score double>>")
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.score(t) for t in texts], columns=["score", "sentences"])

    return run(as_bytes(text))


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """All rows and columns of ``docs`` with the toxicity of their whole ``text``.

    Adds ``score`` (0 to 1), ``predicted`` (1 from a score of 0.5) and ``toxic_sentences``, the
    start, length (in UTF-8 bytes) and score of each offending sentence. Columns of ``docs``
    with these names are replaced. Null and empty texts get the model's lowest score.
    """
    small_batches(docs.sparkSession)
    own = without(docs, *ADDED)
    # The text is scored once; both fields come from that one struct.
    scored = docs.select(F.struct(*[F.col(f"`{c}`") for c in own.columns]).alias("row"), _scored(model, F.col("text")).alias("found"))
    return scored.select(
        "row.*",
        F.col("found.score").alias("score"),
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        F.col("found.sentences").alias("toxic_sentences"),
    )


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, chosen by checksum, whose labels never train a model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the held-out labels."""
    tables = SourceTables(spark, source_dir)
    docs = tables.table("documents").select("doc_id", "text")
    model = train(docs, tables.table("labels").where(~held_out(F.col("doc_id"))))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "toxic_sentences")
