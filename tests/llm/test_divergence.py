"""The source audit equals exact counting on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from furrow.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _brute(rows, least: int, top: int) -> set[tuple]:
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(low) for t in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= least]
        names = [s for g, s in groups if g == lang]

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        of = {s: shares(groups[lang, s]) for s in names}
        whole = shares(sum((groups[lang, s] for s in names), Counter()))
        f = lambda p, q: (p - q) ** 2 // q
        for s in names:
            pairs = [(sum(f(of[s][t], of[o][t]) for t in kept), o) for o in names if o != s]
            terms = [(f(of[s][t], whole[t]), t) for t in kept if groups[lang, s][t] and of[s][t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


def test_divergence_equals_exact_counts(spark):
    rng = random.Random(8)
    words = ["Ähre", "ähre", "barley", "Barley", "barn", "barns", "rye", "x", "ein" * 9, "ein" * 9 + "e", "日本語の長い言葉", "日本語", "oat", "q" * 3000, "q" * 3001]
    rare = [f"{w}{'abc'[i % 3] * i}" for i, w in enumerate(words)]
    rows = []
    for i in range(160):
        pool = words[i % 4 :] + rng.sample(rare, 2)
        text = "".join(rng.choice(pool) + rng.choice([" ", "7", "\n", "_", "."]) for _ in range(rng.randrange(30)))
        rows.append((text, ["de", "en", None][i % 3], ["a", "b", "c", None, "é"][i % 5]))
    rows += [(None, "en", "only nulls"), ("", "fr", "x"), ("one two", "fr", "y"), *[("same same", "it", "x")] * 4, (None, None, None)]
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], "text string, lang string, source string, level int, term string")
    got = source_divergence(docs, top_terms=4)
    assert {tuple(r) for r in got.collect()} == _brute(rows, 3, 4)
    assert got.count() == len(_brute(rows, 3, 4))
    assert source_divergence(docs.where("false")).count() == 0
