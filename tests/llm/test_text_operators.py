"""The text operators on small hand-built rows, against brute-force answers.

All texts are made up for the tests. ``odd`` has null ids and texts, an empty and a very long
text, repeated rows, and extra columns named like those that the operators add or use.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from furrow.llm import decontaminate, language_model, line_dedup, mixing, near_copies, page_text, toxicity, url_lists
from furrow.llm.components import connected_components
from furrow.llm.fingerprints import fingerprint, fingerprint_likeness, likeness, text_fingerprint

WORDS = "field rain soil crop seed plough barley oats turnip hedge lane gate barn tractor harrow sow reap mow dry wet".split()
SCHEMA = "doc_id long, text string, source string, score string, size string, a string, b string, d string, n string, target string"


def prose(seed: int, words: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1) + i // 3) % len(WORDS)] + str((seed * i) % 11) for i in range(words))


ROWS = [
    (1, prose(1, 60), "s1"),
    (2, prose(1, 60), "s1"),
    (3, prose(1, 60) + " end", "s2"),
    (4, prose(4, 50) + "\nCommon line \n" + prose(5, 9), None),
    (5, "common LINE\n" + prose(6, 20), "s2"),
    (6, "\tcommon line", "s2"),
    (6, "\tcommon line", "s2"),
    (7, None, "s1"),
    (8, "", None),
    (None, prose(9, 30), "s1"),
    (None, None, None),
    (10, prose(10, 40_000), "s3"),
    (11, " \n \n", "s3"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, *"xxxxxxx") for r in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def none(odd):
    return odd.where("false")


def test_url_lists_judge_by_fetch_time(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    events = spark.createDataFrame(
        [
            ("spam", "bad.example", "add", day(2)), ("spam", "bad.example", "add", day(2)),
            ("spam", "bad.example", "remove", day(5)), ("spam", "bad.example", "add", day(8)),
            ("ads", "fine.example/Offers", "add", day(1)), ("spam", None, "add", day(1)),
            ("both", "tie.example", "add", day(3)), ("both", "tie.example", "remove", day(3)),
        ],
        "list_name string, entry string, action string, listed_at timestamp",
    )
    rows = [
        ("https://www.Bad.example:80/x", day(1), False), ("http://a.bad.example./", day(2), True),
        ("http://bad.example", day(5), False), ("http://u@bad.example/?q", day(9), True),
        ("http://notbad.example/", day(9), False), ("https://fine.example/offers?x=1", day(3), True),
        ("https://fine.example/", day(3), False), ("http://tie.example/", day(4), False),
        (None, day(4), False), ("no url", day(4), False), ("http://bad.example", None, False),
        ("http://bad.example", day(9), True), ("http://bad.example", day(9), True),
    ]
    captures = spark.createDataFrame([(u, t, e, "x") for u, t, e in rows], "url string, fetched_at timestamp, want boolean, entry string")
    got = url_lists.filter_captures(captures, events).collect()
    assert len(got) == len(rows) and all(r["blocked"] == r["want"] for r in got)
    assert {r["entry"] for r in got} == {None, "bad.example", "fine.example/offers"}
    assert not url_lists.filter_captures(captures, events.where("false")).where("blocked").count()


def test_toxicity_learns_sentences_from_document_labels(spark, odd):
    rng = random.Random(5)
    texts = [(i, ". ".join(" ".join(rng.choices(WORDS, k=6)) for _ in range(5)) + (". you nasty" + "xyz"[i % 3] if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(300)] + [(None, 1, 1), (1, None, 1)], "doc_id long, toxic int, quality int")
    model = toxicity.train(docs, labels)
    got = toxicity.score_toxicity(docs.where("doc_id >= 300"), model).collect()
    assert sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in got) >= 98
    for r in got:
        for start, length, p in r["toxic_sentences"]:
            assert p >= 0.5 and "nasty" in r["text"].encode()[start : start + length].decode()
    scored = toxicity.score_toxicity(odd, model)
    assert scored.count() == len(ROWS) and scored.where("score between 0 and 1").count() == len(ROWS)
    assert toxicity.train(docs, labels.where("toxic = 0")).score(b"nasty")[0] == 0


def test_common_lines_go(odd, none):
    got = line_dedup.drop_common_lines(odd, min_docs=3)
    texts = Counter((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in got.collect())
    want = Counter()
    for i, text, _ in ROWS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if x.strip().lower() != "common line"]
        want[(i, "\n".join(kept), len(lines), len(lines) - len(kept))] += 1
    assert texts == want
    assert line_dedup.drop_common_lines(none).count() == 0


def _sets(length):
    found = []
    for _, text, _ in ROWS:
        w = (text or "").lower().split()
        found.append({tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))} if w else set())
    return found


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_near_copies_match_brute_force(spark, odd, none, words, percent):
    # Copies of one text with one to four words changed, so that some pairs link and others don't.
    base = prose(3, 120).split()
    rows = [(100 + i, " ".join(f"new{i}" if j % 29 == i % 7 and j < 29 * (i % 4 + 1) else w for j, w in enumerate(base))) for i in range(40)]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    every = [(i, t) for i, t, _ in ROWS] + rows
    sets = _sets(words)
    sets += [{tuple(t.split()[i : i + words]) for i in range(len(t.split()) - words + 1)} for _, t in rows]
    part = list(range(len(every)))
    for i in range(len(every)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                part = [part[j] if p == part[i] else p for p in part]
    want = Counter()
    for k, (i, _) in enumerate(every):
        ids = [every[m][0] for m in range(len(every)) if part[m] == part[k] and every[m][0] is not None]
        want[(i, len(sets[k]), min(ids, default=None))] += 1
    got = near_copies.near_copy_classes(docs, words, percent)
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got.collect()) == want
    assert near_copies.near_copy_classes(none).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 200)]
    got = dict(connected_components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert got == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 160)}, 200: 200}


def test_language_model_beats_word_counts(spark, odd, none):
    texts = [(i, " ".join(w for k in range(20) for w in ("the", WORDS[(i + k) % 20], "of", WORDS[(i + k) % 20]))) for i in range(200)]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    test = F.col("doc_id") % 7 == 2
    got = language_model.score_texts(docs, test).collect()
    every = [(i, t) for i, t, _ in ROWS] + texts
    words = lambda t: [*(t or "").lower().split(), None]
    seen = Counter(w for i, t in every if i is not None and i % 7 != 2 for w in words(t))
    total = sum(seen.values())
    want = Counter(
        (i, i is None or i % 7 == 2, len(words(t)), sum(w in seen for w in words(t)), total,
         round(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words(t)), 4))
        for i, t in every
    )
    assert Counter((*r[:5], round(r["base_score"], 4)) for r in got) == want
    held = [r for r in got if r["held_out"] and r["n_tokens"] == 81]
    assert sum(r["score"] for r in held) > 0.7 * sum(r["base_score"] for r in held)
    assert all(r["score"] < 0 for r in got)
    assert language_model.score_texts(none, test).count() == 0


def test_language_model_ranges_grow_with_the_texts(odd, monkeypatch):
    ranges, ask = [], language_model._ask
    monkeypatch.setattr(language_model, "_ask", lambda n: ranges.append(n) or ask(n))
    test = F.col("doc_id") % 7 == 2
    scores = []
    for size in (10_000_000, 10_000):
        monkeypatch.setattr(language_model, "RANGE_BYTES", size)
        scores.append(sorted(map(str, language_model.score_texts(odd, test).collect())))
    text = sum(len((t or "").encode()) for _, t, _ in ROWS)
    assert ranges == [1, 1 + text // 10_000] and scores[0] == scores[1]


def test_mix_meets_targets(odd, none):
    got = mixing.mix_sources(odd).collect()
    size = Counter()
    for _, text, source in ROWS:
        size[source] += len((text or "").split())
    assert len(got) == len(ROWS)
    taken = Counter()
    for r in got:
        assert r["source_size"] == size[r["source"]] and 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    targets = {r["source"]: r["target"] for r in got}
    assert sum(targets.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - t) <= 2 for s, t in targets.items())
    weights = dict(zip(["s1", "s2", "s3", None], [1, 2, 3, 1]))
    free = [targets[s] / weights[s] for s in targets if targets[s] < 3 * size[s] - 1e-6]
    assert max(free) == pytest.approx(min(free)) and all(3 * size[s] <= weights[s] * free[0] + 1e-6 for s in targets if targets[s] >= 3 * size[s] - 1e-6)
    assert sorted(map(str, mixing.mix_sources(odd).collect())) == sorted(map(str, got))
    assert mixing.mix_sources(none).count() == 0


def test_fingerprints_survive_edits(odd):
    text, other = prose(2, 900).encode(), prose(13, 900).encode()
    edited = text[:2000] + b" inserted words " + text[2000:]
    assert fingerprint_likeness(fingerprint(text), fingerprint(edited)) > 0.9
    assert fingerprint_likeness(fingerprint(text), fingerprint(other)) < 0.3
    assert fingerprint(b"") == fingerprint(b"") == "0::" and fingerprint_likeness("0::", fingerprint(text)) == 0
    assert fingerprint(b"a" * 5000) == fingerprint(b"a" * 5000)
    got = odd.select("text", text_fingerprint("text").alias("f")).select("text", "f", likeness("f", "f").alias("same")).collect()
    assert all(r["same"] == 1 and r["f"] == fingerprint((r["text"] or "").encode()) for r in got)


def test_band_distance_is_edit_distance():
    assert decontaminate.band_distance(b"harvest", b"harvest", 2) == 0
    assert decontaminate.band_distance(b"harvest", b"xharvst", 2) == 1
    assert decontaminate.band_distance(b"harvest", b"harmless", 1) == 2


def test_benchmark_passages_are_found(spark, odd, none):
    item = "Which of these fields was ploughed first, and how many furrows did the two horses draw before noon on that day?"
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "short"), (None, prose(77, 30))], "item_id long, text string")
    typo = item.replace("horses", "horzes").replace(" the ", "  THE\n")
    docs = spark.createDataFrame([(20, prose(2, 300) + " " + item), (21, typo + prose(3, 9)), (22, item[:60]), (None, item)], "doc_id long, text string")
    docs = odd.select("doc_id", "text").union(docs)
    got = decontaminate.find_leaks(docs, items)
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(20, 1), (21, 1), (None, 1)}
    assert decontaminate.drop_leaking_documents(docs, items).count() == len(ROWS) + 1
    assert decontaminate.find_leaks(none, items).count() == decontaminate.find_leaks(docs, items.where("false")).count() == 0


@pytest.mark.parametrize(
    "item",
    [
        "À l'été, où les blés étaient déjà mûrs, l'aîné a fauché le pré près de la forêt, et le cadet a réparé la clôture.",
        "Летом, когда пшеница уже созрела, старший брат косил луг у леса, а младший чинил старую ограду.",
    ],
)
def test_benchmark_passages_in_capitals_are_found(spark, item):
    docs = spark.createDataFrame([(1, prose(2, 50) + " " + item.upper()), (2, prose(3, 50))], "doc_id long, text string")
    got = decontaminate.find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [(r["doc_id"], r["item_id"], r["edits"]) for r in got.collect()] == [(1, 7, 0)]


def test_short_benchmark_items_are_found_as_whole_words(spark):
    items = spark.createDataFrame([(1, "Red barns"), (2, "白い馬"), (3, "été doré")], "item_id long, text string")
    texts = ["Two red barns.", "A hatred barns know", "red barnsley", "red barn", "昨日白い馬を見た。", "L'ÉTÉ DORÉ", "été dorée", "red barnsley, red barns"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decontaminate.find_leaks(docs, items).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in got} == {(0, 1, 0), (4, 2, 0), (5, 3, 0), (7, 1, 0)}


def test_page_text_keeps_the_article(spark):
    page = """<!doctype html><title>T</title><body class="with-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
    <div class=post><h2>Oats &amp; barley</h2><p>Sow   early, if the <b>soil</b> is dry.<p>Reap late.<script>x("</p>")</script></div>
    <div id="comments"><p>Thank you, this was a great read.</p></div><form>Subscribe, now.</form><footer>2024</footer>"""
    rows = [(1, "u", page, "x"), (2, "u", None, "x"), (3, None, "", "x"), (None, "u", "<<p <", "x"), (5, "u", "<p>" * 20_000 + "deep", "x")]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    texts = {r["page_id"]: (r["text"], r["n_chars"]) for r in got.collect()}
    want = "Oats & barley\nSow early, if the soil is dry.\nReap late."
    assert texts[1] == (want, len(want)) and texts[2] == texts[3] == ("", 0) and texts[5] == ("deep", 4)


STORY = "".join(f"<p>{prose(i, 60)}, and so on. Then, at dusk, it rained.</p>" for i in range(1, 11))


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=story>{STORY}</div><article><p>Read more.</p></article>",
        f'<div class="has-sidebar"><article>{STORY}</article><div class="sidebar"><p>Weather, today.</p></div></div>',
        f'<div class="sidebar-layout"><div>{STORY}</div><div class="sidebar"><p>Weather, today.</p></div></div>',
        f"<form id=page><nav><a href=/>Home</a></nav><div>{STORY}</div></form>",
    ],
)
def test_page_text_follows_the_running_text(page):
    text = page_text.main_text(f"<body><nav><a href=/>Home</a></nav>{page}<footer>Weather, today.</footer></body>")
    assert set(page_text.main_text(STORY).split("\n")) <= set(text.split("\n"))
    assert page_text.main_text(STORY).count("\n") == 9 and "Weather" not in text and "Home" not in text


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div>{}</div>", "<div><div>{}</div></div>", "{}"])
def test_page_text_keeps_tables_lists_and_code(around):
    table = "<table>" + "".join(f"<tr><td>cell {i:03}<td>unit {i:03}</tr>" for i in range(20)) + "</table>"
    items = "<ul>" + "".join(f"<li>item {i}</li>" for i in range(60)) + "</ul>"
    code = "<pre>" + "".join(f"<span>x{i}</span> <span>=</span> <span>{i}</span>\n" for i in range(30)) + "</pre>"
    story = around.format(STORY + table + items + code + '<div class="comments"><p>Nice, thanks.</p></div>')
    text = page_text.main_text(f"<body><ul><li><a>One</a><li><a>Two</a><li><a>Three</a></ul>{story}</body>")
    lines = text.split("\n")
    assert [x for x in lines if x[:4] in ("cell", "unit")] == [f"{k} {i:03}" for i in range(20) for k in ("cell", "unit")]
    assert [x for x in lines if x[:4] == "item"] == [f"item {i}" for i in range(60)]
    assert lines[-1] == " ".join(f"x{i} = {i}" for i in range(30)) and len(lines) == 10 + 40 + 60 + 1


def test_page_text_never_takes_comments_for_the_article():
    comments = "".join(f"<p>{prose(i, 80)}, I think. So there, thanks.</p>" for i in range(20))
    story = "<p>Sow early, if the soil is dry. Reap late.</p><p>Then, rest.</p>"
    want = "Sow early, if the soil is dry. Reap late.\nThen, rest."
    for page in (
        f'<article>{story}</article><div class="comments">{comments}</div>',
        f'<article>{story}<section id="comment-list">{comments}</section></article>',
        f'<div>{story}</div><div id="disqus_thread">{comments}</div>',
        f'<div class="open-comments"><article>{story}</article></div>',
    ):
        assert page_text.main_text(page) == want


def test_page_text_keeps_paragraphs_with_telling_names():
    names = ("market-share", "login-help", "related-work")
    story = STORY + "".join(f'<p class="{n}">Here, {n} is part of the story, as it were.</p>' for n in names)
    lines = page_text.main_text(f'<article>{story}<div class="social-share"><p>Share, now.</p></div></article>').split("\n")
    assert lines[10:] == [f"Here, {n} is part of the story, as it were." for n in names]
    assert page_text.main_text("<nav><a>Home</a></nav><article><p><a href=/x>Read the report</a></p></article>") == "Read the report"


def test_near_copies_meet_when_the_order_covers_too_little(spark, monkeypatch):
    # With hardly any runs in the order of long texts, links rest on the order of all runs.
    monkeypatch.setattr(near_copies, "_share", lambda size, percent: 0.001 if size else 1.0)
    texts = [prose(1, 300), prose(1, 300) + " end", prose(2, 300), prose(3, 90), prose(3, 88), prose(7, 1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_copies.near_copy_classes(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3, 5: 5}


def test_groups_with_many_common_runs_meet_once(spark):
    rows = [(r, r, 300, [0] * 8, g, g, 1, list(range(max(0, r - 4), r))) for r in range(20) for g in (1, 2, 3)]
    found = spark.createDataFrame(rows, "run long, pos long, n long, sketch array<long>, grp long, part long, main long, before array<long>")
    got = near_copies._meetings(found, 90).select("grp", "grq").collect()
    assert sorted(tuple(sorted(r)) for r in got) == [(1, 2), (1, 3), (2, 3)]


def test_one_of_each_near_copy_stays(odd):
    got = near_copies.keep_one_of_each(odd)
    assert got.columns == odd.columns
    kept = Counter(r["doc_id"] for r in got.collect())
    assert kept == Counter([1, 4, 5, 6, 7, 8, None, None, 10, 11])


def test_copies_are_compared_with_their_original_first(spark):
    # Made-up sketches: the original has no bits set, each copy has three of its own.
    rows = [(1, g, 0, 100 + g % 3, f"{g:02}", [7 << 3 * g if g else 0] + [0] * 7) for g in range(20)]
    rows += [(2, g, 0, 100, f"{g:02}", [0] * 8) for g in range(3)]
    places = spark.createDataFrame(rows, "run long, grp long, pos long, n long, head string, sketch array<long>")
    got = near_copies._with_typical(places).select("run", "grp", "hub.head").collect()
    assert sorted(map(tuple, got)) == [(1, g, "00") for g in range(20)]
