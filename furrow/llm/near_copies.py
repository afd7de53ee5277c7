"""Link documents whose sets of word runs are nearly equal, by a grouped prefix join.

Two sets that are similar enough share a word run among their first few in any common order.
The order puts rare runs first, so a common passage brings nobody together. For long texts
the order covers a fixed share of all runs, chosen by hash, which is enough for the first few;
a text with too few runs in that share uses all of them as well, so that no link is lost.
Documents with equal sets count once, and those with equal sizes, sketches and runs in the
order form one group that is matched as a whole. First each group is compared with the best placed one it
meets; what that links needs no further comparison. Then all group pairs across components
that can still reach the threshold are expanded to their members and verified in full.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, BooleanType

from furrow.llm.components import connected_components, stored
from furrow.llm.text import as_bytes, document_key, shingles, small_batches, word_ids
from furrow.sources.tables import SourceTables

WORDS = 5
PERCENT = 80
# Texts of these sizes or more use the order's next smaller share of runs.
_TIERS = (0, 64, 256, 1024, 4096)
# Columns of the parity sketch: 64 bits each.
_SKETCH = 8
# Where more groups than this share a run, so many of them tell which text is the most typical.
_COMPARED = 8
# Runs before a common one that are looked at to tell whether two groups met already.
_EARLIER = 4


def _share(size: int, percent: int) -> float:
    """The share of runs that the order needs for sets of at least this size: the most that may
    differ, four standard deviations, and a margin for runs that are not rare. Hardly any set
    has fewer runs in that share than may differ; one that has also uses the order of all runs."""
    differ = 1 - percent / 100
    return min(1.0, (differ + 4 * (differ / size) ** 0.5) / 0.85) if size else 1.0


def _profiles(words: int, percent: int):
    """Per text: the size of its set, the set's 128-bit hash, a parity sketch, and for each tier
    that the text or a similar one can be in, the runs that the order covers."""
    limits = [np.uint64(min((1 << 64) - 1, int(_share(size, percent) * (1 << 64)))) for size in _TIERS]

    @pandas_udf("n long, node binary, sketch array<long>, tiers array<struct<tier int, runs array<long>>>")
    def profile(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            runs = shingles(word_ids(text), words)
            size = len(runs)
            bits = np.bincount((runs >> np.uint64(3)).astype(np.int64) % (64 * _SKETCH), minlength=64 * _SKETCH) & 1
            sketch = np.packbits(bits.astype(np.uint8)).view(np.int64)
            own = {int(np.searchsorted(_TIERS, s, "right")) - 1 for s in (size, -(-percent * size // 100))}
            # Low hashes come first in the sorted set.
            covered = {t: runs[: np.searchsorted(runs, limits[t], "right")].view(np.int64) for t in own}
            # More runs than may differ are sure to hold a common one; with fewer, all runs count.
            if size and min(map(len, covered.values())) <= size - -(-percent * size // 100):
                covered[0] = runs.view(np.int64)
            tiers = [{"tier": t, "runs": covered[t]} for t in sorted(covered)]
            rows.append((size, set_hash(runs), sketch, tiers if size else []))
        return pd.DataFrame(rows, columns=["n", "node", "sketch", "tiers"])

    return profile


def set_hash(runs: np.ndarray) -> bytes | None:
    return hashlib.blake2b(runs.tobytes(), digest_size=16).digest() if len(runs) else None


def _can_reach(percent: int) -> Column:
    """Whether sets of n and m runs can share enough of them, when their first common run is at
    place ``pos`` of one and ``qos`` of the other. Each run that only one set has changes one
    bit of the parity sketches, so these can't differ in more bits than the sets in runs."""
    needed = f"(({percent} * (n + m) + {99 + percent}) div {100 + percent})"
    bits = " + ".join(f"bit_count(sketch[{i}] ^ other[{i}])" for i in range(_SKETCH))
    return F.expr(f"n - pos >= {needed} AND m - qos >= {needed} AND {bits} <= n + m - 2 * {needed}")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs of nodes (``u``, ``v``) whose sets reach the threshold."""

    @pandas_udf(BooleanType())
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        def test(x: bytes, y: bytes) -> bool:
            one, two = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(one, two, assume_unique=True))
            return 100 * both >= percent * (len(one) + len(two) - both)

        return pd.Series([test(x, y) for x, y in zip(a, b)], dtype=bool)

    left = sets.select(F.col("node").alias("u"), F.col("runs").alias("a"))
    right = sets.select(F.col("node").alias("v"), F.col("runs").alias("b"))
    return pairs.join(left, "u").join(right, "v").where(alike("a", "b")).select("u", "v")


def near_copy_classes(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its key (``a``, ``b``), doc_id, ``n_shingles``,
    ``component_id`` and ``part``, a name for the documents that links reach.

    A text's set holds its distinct runs of ``words`` words, A-Z lower-cased; with fewer words
    it holds the whole sequence, and without words it is empty and linked with nothing (its part
    is null). Two documents are linked when their sets share ``percent`` per cent of their union.
    component_id is the smallest doc_id of the part; null ids take part, but name it only if
    there is no other. Repeated rows are linked like any equal texts.
    """
    small_batches(docs.sparkSession)
    read = docs.select(*document_key(), "doc_id", _profiles(words, percent)(as_bytes("text")).alias("p"))
    read = read.select("a", "b", "doc_id", "p.*").withColumn("grp", F.xxhash64("n", "sketch", "tiers"))
    rows = stored(read, "profiles")

    # One node per distinct set, one group per size, order and sketch.
    nodes = rows.where("n > 0").groupBy("node").agg(
        F.min("n").alias("n"), F.min("grp").alias("grp"), F.min(F.struct("a", "b")).alias("row")
    )
    nodes = stored(nodes, "nodes")
    groups = nodes.groupBy("grp").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("size"))
    places = stored(_places(rows, percent).join(groups.select("grp", "head"), "grp"), "shared-runs")
    met = places.select("grp").union(groups.where("size > 1").select("grp")).distinct()
    sets = stored(_sets(docs, nodes.join(met, "grp", "left_semi"), words), "sets")

    # First comparisons: the members of a group with its head, and each group with the ones that
    # have a run earliest. Of these, the shortest is often a copy cut short, and the longest a whole one.
    # Where many share a run, also with the most typical of them, which may be the original of all.
    ends = [F.min(F.struct("pos", (sign * F.col("n")).alias("by"), "n", "head", "sketch")) for sign in (1, -1)]
    best = places.groupBy("run").agg(F.array_distinct(F.array(*ends)).alias("hubs"))
    met = places.join(best, "run").withColumn("hub", F.explode("hubs")).drop("hubs").unionByName(_with_typical(places))
    hubs = met.select(
        "n", "pos", "sketch", F.col("hub.n").alias("m"), F.col("hub.pos").alias("qos"), F.col("hub.sketch").alias("other"),
        F.col("head").alias("u"), F.col("hub.head").alias("v"),
    )
    members = nodes.join(groups.where("size > 1").select("grp", "head"), "grp").select(F.col("node").alias("u"), F.col("head").alias("v"))
    first = hubs.where(_can_reach(percent)).select("u", "v").union(members).where("u != v").distinct()
    links = stored(_verified(first, sets, percent), "links")

    # Then everything across components that can still reach the threshold.
    parts = connected_components(links)
    placed = nodes.join(parts, "node", "left").select("node", "grp", F.coalesce("component", "node").alias("part"))
    placed = stored(placed, "placed")
    across = _open_pairs(places, placed, percent)
    one = placed.select("grp", "part", F.col("node").alias("u"))
    two = placed.select(F.col("grp").alias("grq"), F.col("part").alias("q"), F.col("node").alias("v"))
    expanded = across.join(one, ["grp", "part"]).join(two, ["grq", "q"]).select("u", "v")
    links = stored(links.union(_verified(expanded, sets, percent)), "links")

    parts = connected_components(links)
    labelled = rows.join(parts, "node", "left").select(
        "a", "b", "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("part")
    )
    labelled = stored(labelled, "classes")
    least = labelled.where(F.col("part").isNotNull()).groupBy("part").agg(F.min("doc_id").alias("least"))
    named = labelled.join(least, "part", "left")
    return named.select("a", "b", "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"), "part")


def _places(rows: DataFrame, percent: int) -> DataFrame:
    """Each group's first runs in the common order, as far as other groups have them too: run,
    grp, the place ``pos`` in the order, n and sketch. Runs that nobody else has come first."""
    runs = rows.select("grp", F.explode("tiers").alias("t")).select(
        "grp", F.explode("t.runs").alias("run"), F.col("t.tier").alias("tier")
    )
    runs = runs.select("grp", "tier", F.xxhash64("run", "tier").alias("run"))
    often = runs.groupBy("run").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    known = stored(runs.join(often, "run").distinct(), "repeated-runs")
    several = known.groupBy("run").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low != high").select("run")
    # A group's row: the number of its runs in each tier, and how many of them others have.
    tiers = F.transform("tiers", lambda t: F.struct(t["tier"].alias("tier"), F.size(t["runs"]).alias("runs")))
    size = rows.groupBy("grp").agg(F.min(F.struct("n", "sketch", tiers.alias("tiers"))).alias("g"))
    size = size.select("grp", "g.n", "g.sketch", F.explode("g.tiers").alias("t")).select("grp", "n", "sketch", "t.tier", "t.runs")
    shared = known.join(several, "run", "left_semi").groupBy("grp", "tier").agg(
        F.array_sort(F.collect_list(F.struct("docs", "run"))).alias("order")
    )
    placed = shared.join(size, ["grp", "tier"]).select(
        "grp", "n", "sketch", (F.col("runs") - F.size("order")).alias("alone"), F.posexplode("order").alias("i", "o")
    )
    placed = placed.select("grp", "n", "sketch", (F.col("alone") + F.col("i")).alias("pos"), "o.run")
    return placed.where(F.expr(f"pos <= n - ({percent} * n + 99) div 100"))


def _with_typical(places: DataFrame) -> DataFrame:
    """The rows of ``places`` whose run many groups have, with the most typical of these as ``hub``.

    Copies with changes of their own differ less from their original than from each other. So the
    original has the fewest differing sketch bits against a few groups chosen by hash.
    """
    many = places.groupBy("run").agg(F.count(F.lit(1)).alias("groups")).where(F.col("groups") > _COMPARED)
    busy = places.join(many.select("run"), "run", "left_semi")
    some = busy.groupBy("run").agg(*[F.min_by("sketch", F.xxhash64("grp", F.lit(k))).alias(f"s{k}") for k in range(_COMPARED)])
    far = F.expr(" + ".join(f"bit_count(sketch[{i}] ^ s{k}[{i}])" for k in range(_COMPARED) for i in range(_SKETCH)))
    hub = F.struct("pos", far.cast("long").alias("by"), "n", "head", "sketch")
    typical = busy.join(some, "run").groupBy("run").agg(F.min_by(hub, F.struct(far, "head")).alias("hub"))
    return busy.join(typical, "run")


def _sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The full set of each of these nodes, from the text of one document that has it."""

    @pandas_udf(BinaryType())
    def runs(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingles(word_ids(text), words).tobytes())

    texts = docs.select(*document_key(), "text").join(nodes.select("node", "row.a", "row.b"), ["a", "b"])
    # A repeated row would bring its set twice.
    texts = texts.groupBy("node").agg(F.first("text").alias("text"))
    return texts.select("node", runs(as_bytes("text")).alias("runs"))


def _open_pairs(places: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups, each within one component, that lie in different components and may yet
    be similar. Runs held within a single component bring up nothing and go first."""
    units = placed.select("grp", "part").distinct()
    found = places.select("run", "pos", "n", "sketch", "grp").join(units, "grp")
    mixed = found.groupBy("run", "part").agg(F.count(F.lit(1)).alias("groups")).groupBy("run").agg(
        F.max(F.struct("groups", "part"))["part"].alias("main"), F.count(F.lit(1)).alias("parts")
    )
    found = found.join(mixed.where("parts > 1").select("run", "main"), "run")
    earlier = Window.partitionBy("grp", "part").orderBy("pos", "run").rowsBetween(-_EARLIER, -1)
    found = stored(found.withColumn("before", F.collect_list("run").over(earlier)), "open-runs")
    across = _meetings(found, percent)
    one, two = F.struct("part", "grp"), F.struct(F.col("q").alias("part"), F.col("grq").alias("grp"))
    across = across.select(F.least(one, two).alias("x"), F.greatest(one, two).alias("y")).distinct()
    across = across.select("x.grp", "x.part", F.col("y.grp").alias("grq"), F.col("y.part").alias("q"))
    same = units.join(units.select("grp", F.col("part").alias("q")), "grp").where("part < q")
    return across.union(same.select("grp", "part", "grp", "q"))


def _meetings(found: DataFrame, percent: int) -> DataFrame:
    """Groups of different components that have a run in common and may be similar. However many
    runs two groups share in a row, they meet at the first."""
    other = found.select(
        "run", F.col("pos").alias("qos"), F.col("n").alias("m"), F.col("sketch").alias("other"), F.col("grp").alias("grq"),
        F.col("part").alias("q"), F.col("before").alias("past"),
    )
    # Two groups of different components are never both in the run's largest one.
    differ = F.expr("part < q OR (part > q AND q = main)")
    # A pair that has an earlier run in common comes up there. This test is the slowest and comes last.
    new = ~F.arrays_overlap("before", "past")
    return found.where("part != main").join(other, "run").where(differ & _can_reach(percent) & new)


def keep_one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each class of near copies, that of the smallest doc_id.

    All columns stay as they are. Documents without words all stay; rows equal in doc_id and text
    count as one document.
    """
    classes = near_copy_classes(docs, words, percent)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "a", "b")
    kept = classes.where(F.col("part").isNotNull()).groupBy("part").agg(F.min(order).alias("k")).select("k.a", "k.b")
    kept = kept.union(classes.where(F.col("part").isNull()).select("a", "b").distinct())
    keyed = docs.select(F.struct("*").alias("d"), *document_key())
    return keyed.join(kept, ["a", "b"], "left_semi").dropDuplicates(["a", "b"]).select("d.*")


def link_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's set size and class, for runs of three words and a similarity of 0.9."""
    docs = SourceTables(spark, source_dir).table("documents").select("doc_id", "text")
    return near_copy_classes(docs, words=3, percent=90).select("doc_id", "n_shingles", "component_id")
