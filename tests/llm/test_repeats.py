"""Repeat removal against a brute-force count of all byte runs, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from furrow.llm import repeats


@pytest.mark.parametrize("length, group_rows", [(40, repeats.GROUP_ROWS), (64, repeats.GROUP_ROWS), (40, 1), (64, 3)])
def test_repeats_match_brute_force(spark, monkeypatch, length, group_rows):
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [letters(30), letters(55), letters(150)]
    rows = [(i, letters(rng.randrange(90)) + shared[i % 3] + letters(rng.randrange(90)), "x") for i in range(30)]
    rows += [(50, "ab" * 100, "x"), (51, rows[2][1], "x"), (52, None, "x"), (53, "", "x"), (None, shared[2] * 2, "x")]
    got = repeats.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_spans string"), length).collect()
    texts = [(i, (t or "").encode()) for i, t, _ in rows]
    seen = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    want = {}
    for i, t in texts:
        gone = {j for k in range(len(t) - length + 1) if seen[t[k : k + length]] > 1 for j in range(k, k + length)}
        want[i] = (bytes(c for j, c in enumerate(t) if j not in gone), len(t), len(gone), sum(j - 1 not in gone for j in gone))
    assert {r["doc_id"]: (bytes(r["text"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in got} == want
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.drop_repeats(none, length).count() == 0


def test_a_passage_in_very_many_texts_is_dealt_to_many_groups(spark, monkeypatch):
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abcdefgh", k=n))
    # Half of the texts have the same 15 letters before the passage, so that side alone cannot part them.
    passage, before = letters(60), letters(15)
    rows = [(i, letters(40) + before * (i % 2) + passage + letters(40)) for i in range(600)]
    merged = repeats._merged

    def bounded(length):
        run = merged(length)

        def checked(table):
            assert table.num_rows <= 300, table.num_rows
            return run(table)

        return checked

    monkeypatch.setattr(repeats, "GROUP_ROWS", 50)
    monkeypatch.setattr(repeats, "_merged", bounded)
    got = repeats.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 40).collect()
    texts = [(i, t.encode()) for i, t in rows]
    seen = Counter(t[k : k + 40] for _, t in texts for k in range(len(t) - 39))
    gone = {i: len({j for k in range(len(t) - 39) if seen[t[k : k + 40]] > 1 for j in range(k, k + 40)}) for i, t in texts}
    assert {r["doc_id"]: r["n_removed"] for r in got} == gone
