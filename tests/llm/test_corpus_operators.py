"""Corpus operators on small tables with nulls, empty texts, ties, repeats and clashing columns.

All texts are made up for the tests.
"""

from __future__ import annotations

import io
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cirrus.llm import html_text, near_duplicates, token_files
from cirrus.llm.components import connected_components
from cirrus.llm.conversations import chat_texts
from cirrus.llm.decontamination import Benchmark, _overlaps, decontaminated, with_overlaps
from cirrus.llm.fingerprints import containment, distinct_shingles, merged, merged_by, resemblance, sketch
from cirrus.llm.licenses import TEXTS, with_licenses
from cirrus.llm.mixing import mixed
from cirrus.llm.token_counts import frequent_pre_tokens, with_token_counts
from cirrus.llm.token_files import encode_corpus
from cirrus.llm.toxicity import learn_weights, segments, with_toxicity

LETTERS = [f"word{i}" for i in range(400)]


def words(seed: int, count: int) -> list[str]:
    return random.Random(seed).choices(LETTERS, k=count)


@pytest.fixture(scope="module")
def docs(spark):
    long = " ".join(words(1, 300))
    rows = [
        (1, long, "a"),
        (2, long, "a"),
        (3, long.replace("word7 ", "other "), None),
        (4, " ".join(words(2, 30_000)), "b"),
        (5, "", "b"),
        (6, None, "c"),
        (7, " \n\t ", "c"),
        (8, "One", "a"),
        (8, "One", "a"),
        (None, "no id here", "a"),
        (9, "x" * 50_000, "a"),
    ]
    # Columns named like results of the operators must not disturb them.
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {"score": F.lit("s"), "size": F.lit("s"), "n_words": F.lit("s"), "component": F.lit("s"), "items": F.lit("s")}
    )


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_components_match_union_find(spark):
    rng = random.Random(4)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(12)]
    least = {x: x for link in links for x in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = connected_components(spark.createDataFrame([*links, (None, 1)], "a long, b long")).collect()
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert sorted(map(tuple, got)) == sorted((x, least[x]) for x in linked)


def test_near_duplicates(docs):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, words=5).collect()}
    assert [got[i].component_id for i in (1, 2, 3)] == [1, 1, 1]
    assert [got[i].kept for i in (1, 2, 3, 4, 5, 6, 7, 8, 9, None)] == [True, False, False] + [True] * 7
    assert got[5].n_shingles == got[6].n_shingles == got[7].n_shingles == 0 and got[8].n_shingles == 1
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_spanning_links_join_what_all_links_join():
    rng = random.Random(8)
    for _ in range(60):
        base = rng.sample(range(1000), 40)
        sets = []
        for _ in range(25):
            own = set(base if rng.random() < 0.8 else rng.sample(range(1000), 40))
            own -= set(rng.sample(sorted(own), rng.randrange(8)))
            sets.append(np.array(sorted(own | set(rng.sample(range(1000), rng.randrange(5)))), np.uint64))

        def groups(links):
            least = list(range(25))
            for _ in least:
                for a, b in links:
                    least[a] = least[b] = min(least[a], least[b])
            return least

        both = [(a, b, len(np.intersect1d(sets[a], sets[b]))) for a in range(25) for b in range(a)]
        every = [(a, b) for a, b, n in both if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n)]
        assert groups(near_duplicates.spanning_links(list(range(25)), sets, 80)) == groups(every)


def test_segments_match_definition():
    """Maximal segments: found by taking the best segment and searching again beside it."""

    def best_first(scores, at=0):
        best = max(
            ((sum(scores[i:j]), -i, -j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0, 0, 0)
        )
        if best[0] <= 0:
            return []
        i, j = -best[1], -best[2]
        return [*best_first(scores[:i], at), (at + i, at + j - 1, best[0]), *best_first(scores[j:], at + j)]

    rng = random.Random(2)
    for _ in range(200):
        hits = [(i, rng.choice([1.25, 2.5, 3.75])) for i in range(14) if rng.random() < 0.4]
        scores = [dict(hits).get(i, -1.5) for i in range(14)]
        assert sum(s for *_, s in segments(hits, 1.5)) == pytest.approx(sum(s for *_, s in best_first(scores)))


def test_toxicity_held_out(spark, docs):
    rows = []
    for i in range(600):
        text = words(i, 80)
        if i % 6 == 0:
            text[10:10] = ["vile", "Slur"]
        rows.append((i, " ".join(text), int(i % 6 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = learn_weights(table, table.where("doc_id < 400").select("doc_id", "toxic"))
    judged = with_toxicity(table, weights).where("doc_id >= 400").collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in judged)
    assert all(r.passages[0]["first"] == 10 for r in judged if r.toxic)
    odd = with_toxicity(docs, weights)
    assert odd.count() == docs.count() and odd.where("score < 0 or score >= 0.5 or score is null").count() == 0
    assert learn_weights(table, table.limit(0)) == {}


def test_fingerprints(spark, docs):
    texts = [" ".join(words(5, 500)), " ".join(words(5, 500)[:400] + words(6, 100)), "", "one two"]
    pairs = [(a, b) for a in texts for b in texts]

    def exact(text):
        w = text.lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    a, b = sketch(F.col("a")), sketch(F.col("b"))
    got = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", resemblance(a, b).alias("alike"), containment(a, b).alias("within"), distinct_shingles(a).alias("n")
    )
    for r in got.collect():
        x, y = exact(r.a), exact(r.b)
        assert r.alike == pytest.approx(len(x & y) / len(x | y) if x | y else 1, abs=0.15)
        assert r.within == pytest.approx(len(x & y) / len(x) if x else 1, abs=0.2)
        assert r.n == pytest.approx(len(x), rel=0.3)
    rows = docs.select("source", sketch(F.col("text")).alias("own"))
    one = {r.source: r.own for r in merged_by(rows, ["source"], "own").collect()}
    two = rows.where("source = 'b'").agg(F.max("own").alias("a"), F.min("own").alias("b")).select(merged(F.col("a"), F.col("b"))).first()[0]
    assert one["b"] == two and None in one


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_the_library(spark, tmp_path, name):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "'s", "don't", "\xa0", "\x1c", "　", "é", "日本", "12", ".", "<|endoftext|>", "\0"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(500)] + [None, "x" * 20_000]
    library = Tokenizer.from_file(tokenizer(name))
    ids = [library.encode(x or "", add_special_tokens=False).ids for x in texts]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = with_token_counts(table, tokenizer(name), limit=3).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.over_limit) for r in counts] == [(len(x), len(x) > 3) for x in ids]
    back = encode_corpus(table, tokenizer(name), str(tmp_path / "ids")).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.ids_crc32) for r in back] == [(len(x) + 1, zlib.crc32(np.array([*x, 1], "<u4").tobytes())) for x in ids]
    assert [r.start for r in back] == [sum(r.n_tokens for r in back[:i]) for i in range(len(back))]


def test_token_files_of_odd_tables(docs, tmp_path):
    assert encode_corpus(docs, tokenizer("word_bpe_49k.json"), str(tmp_path / "a")).count() == docs.count()
    assert encode_corpus(docs.limit(0), tokenizer("word_bpe_49k.json"), str(tmp_path / "b")).count() == 0


def test_packed_blocks_round_trip():
    rng = np.random.default_rng(1)
    writer, given = token_files.TokenFileWriter(), []
    for top in (0, 1, 50, 49_408, 2**32 - 1):
        for size in (0, 1, 1023, 3000):
            ids = rng.integers(0, top, size, np.uint32, endpoint=True)
            if size:
                ids[rng.integers(size)] = top
            writer.add(ids)
            given.append(ids)
    read = list(token_files.read_documents(io.BytesIO(b"".join(writer.parts()))))
    assert all((a == b).all() and len(a) == len(b) for a, b in zip(given, read, strict=True))


def test_overlaps_match_brute_force():
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def expected(items, text):
        own, hit, found = word.findall(text), set(), set()
        for item, other in items:
            other = word.findall(other)
            n = min(10, len(other))
            windows = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(item)
        return len(own), sorted(hit), sorted(found)

    rng = random.Random(5)
    for turn in range(150):
        letters = ["a", "b", "é"] if turn % 2 else [str(i) for i in range(12)]
        items = [(i, " ".join(rng.choices(letters, k=rng.choice([0, 1, 9, 10, 14, 40] if turn % 5 == 0 else [10, 25])))) for i in range(5)]
        texts = []
        for _ in range(6):
            text = rng.choices([*letters, "zz"], k=rng.randrange(40))
            text[5:5] = rng.choice(items)[1].split()[rng.randrange(9) :]
            texts.append(", ".join(text))
        got = _overlaps(Benchmark([(i, x.encode()) for i, x in items]), [x.encode() for x in texts])
        assert list(zip(*got[:3], strict=True)) == [expected(items, x) for x in texts]


def test_longest_matches_of_items_with_shared_openings(monkeypatch):
    def expected(items, text):
        found = set()
        for item, other in items:
            own = set()
            for i in range(len(text)):
                for j in range(len(other)):
                    n = 0
                    while i + n < len(text) and j + n < len(other) and text[i + n] == other[j + n]:
                        n += 1
                    if n >= min(10, len(other)):
                        own.add((i, i + n))
            found |= {(item, a, b - a) for a, b in own if not any(c <= a and b <= d and (a, b) != (c, d) for c, d in own)}
        return sorted(found)

    rng = random.Random(6)
    for turn in range(60):
        monkeypatch.setattr("cirrus.llm.decontamination.PAIRS", 5 if turn % 2 else 2_000_000)
        letters = [str(i) for i in range(2 if turn % 3 == 0 else 40)]
        opening = rng.choices(letters, k=12)
        items = [(i, opening + rng.choices(letters, k=rng.randrange(20))) for i in range(4)] + [(4, opening[:4])]
        texts = [rng.choices(letters, k=rng.randrange(9)) + rng.choice(items)[1] + ["zz"] + rng.choice(items)[1][1:] for _ in range(4)]
        got = _overlaps(Benchmark([(i, " ".join(x).encode()) for i, x in items]), [" ".join(x).encode() for x in texts])[3]
        assert [sorted((m["item_id"], m["first"], m["words"]) for m in x) for x in got] == [expected(items, x) for x in texts]


def test_decontamination(spark, docs, monkeypatch):
    passage = " ".join(words(1, 300)[40:60])
    items = spark.createDataFrame([(1, passage), (2, "One"), (3, None), (None, "x"), (4, "")], "item_id long, text string")
    clean = decontaminated(docs, items)
    assert sorted(r.doc_id or 0 for r in clean.collect()) == [0, 4, 5, 6, 7, 9]
    assert clean.columns == docs.columns and clean.where("items = 's'").count() == 6
    once = with_overlaps(docs.select("doc_id", "text"), items).drop("matches").collect()
    monkeypatch.setattr("cirrus.llm.decontamination.BLOCK_CHARS", 60)
    assert with_overlaps(docs.select("doc_id", "text"), items).drop("matches").collect() == once
    assert decontaminated(docs, items.limit(0)).count() == docs.count()


def test_page_texts(spark):
    def page(body, top="Welcome to our site"):
        return f"<html><head><title>t</title></head><body><div class=top>{top}</div><nav>m</nav>{body}<footer>f</footer>"

    rows = [(i, f"http://a.example/{i}", page(f"<div><h1>T{i} &amp; co</h1><p>one  <b>two<br>three<p>x{i}</div>")) for i in range(5)]
    rows += [(10, "http://b.example/", page("<p>alone</p>")), (11, None, "<p>a<script>x</script>"), (12, "http://a.example/", None), (13, "no", "<div>" * 3000 + "deep")]
    got = {r.page_id: r.text for r in html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {
        **{i: f"T{i} & co\none two three\nx{i}" for i in range(5)},
        10: "Welcome to our site\nalone",
        11: "a",
        12: "",
        13: "deep",
    }


def test_names_within_articles_are_no_marks():
    html = (
        '<div class="layout has-sidebar"><div class="site-footer">f</div><div id="main-nav">n</div><article>'
        '<h2 id="related-work">Related work</h2><section id="social-history"><p>Life</section><h2 id="cookies">Cookies</h2>'
        '<p class="notice">Bake <span class="ad-hoc">them</span></p><div class="comments wide">First!</div>'
        '<div class="share-buttons">Post</div></article><h2 id="notice">After</h2></div>'
    )
    assert html_text.main_text(html, None).split("\n") == ["Related work", "Life", "Cookies", "Bake them", "After"]


def test_repeated_siblings_of_all_pages_are_template(spark):
    def page(i):
        menu = "<div><p>Home</p><p>About</p></div>"
        return f"<body>{menu}<div><h1>T{i}</h1><p>one {i}</p><p>two {i}</p></div><ul><li>Terms<li>Press</ul><h3>end {i}</h3><h3>Imprint</h3>"

    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(6)] + [(10 + i, f"http://b.example/{i}", page(0)) for i in range(4)]
    got = {r.page_id: r.text for r in html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"T{i}\none {i}\ntwo {i}\nend {i}" for i in range(6))
    assert all("one 0\ntwo 0" in got[10 + i] for i in range(4))


def test_licenses(spark, docs):
    rows = [(1, "Text.\nReleased under the MIT license!\nmore"), (2, "Licensed under the\nApache License, version 2.0"), (3, "MIT")]
    got = {r.doc_id: r for r in with_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].licenses == ["MIT"] and got[1].notices[0]["line"] == 1 and got[1].notices[0]["similarity"] == 1
    assert got[2].licenses == ["Apache-2.0"] and got[3].notices == []
    assert with_licenses(docs).where("size(notices) = 0").count() == docs.count()


def test_licenses_across_lines_and_in_full(spark):
    prose = " ".join(words(3, 60))
    rows = [(x, f"{prose}\n{text}\n{prose}") for x, text in TEXTS]
    rows += [("Apache-2.0", f"{prose}\n{prose} Licensed under the Apache\nLicense, Version 2.0. {prose}"), ("ISC", f"{prose} licensed under the ISC license {prose}")]
    got = with_licenses(spark.createDataFrame(rows, "id string, text string")).collect()
    assert [r.id for r in got if r.id not in r.licenses] == []
    assert [n["line"] for n in got[-2].notices] == [1]


def test_chat_texts(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None), ("user", "")]
    rows = [(c, i, *turns[i]) for c, n in ((1, 2), (2, 4), (3, 1), (4, 4)) for i in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "bye"), (5, 1, "assistant", "bye"), (None, 0, "user", "x"), (6, 0, None, "hi")]
    got = chat_texts(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("conv_id").collect()
    assert [(r.conv_id, r.n_turns) for r in got] == [(2, 4), (5, 2), (6, 1)]
    assert got[1].chat == "<|user|>\nhi\n<|end|>\n<|assistant|>\nbye\n<|end|>\n"


def test_mixing(spark, docs):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randrange(200)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixed(table).join(table.select("doc_id", "source"), "doc_id").toPandas()
    sizes = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in ("a", "b", "c", None)}
    weights, full, left = {"a": 3, "b": 1, "c": 2, None: 3}, {}, 1.5 * sum(sizes.values())
    while over := [s for s in weights if s not in full and left * weights[s] / sum(w for x, w in weights.items() if x not in full) > 2 * sizes[s]]:
        full |= {s: 2 * sizes[s] for s in over}
        left = 1.5 * sum(sizes.values()) - sum(full.values())
    for s in weights:
        own = got[got["source"].isna() if s is None else got["source"] == s]
        target = full.get(s, left * weights[s] / sum(w for x, w in weights.items() if x not in full))
        assert own["target"].iloc[0] == pytest.approx(target)
        assert own["taken"].sum() == pytest.approx(target, rel=0.02)
    assert (got["taken"] <= 2 * got["size"]).all()
    assert mixed(docs).count() == docs.count() and mixed(docs.limit(0)).count() == 0


def test_mixing_reaches_tiny_sources(spark):
    rows = [(i, " ".join(["w"] * 5_000), "large") for i in range(400)] + [(1_000 + i, "a few words", f"tiny {i}") for i in range(3_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixed(table).join(table.select("doc_id", "source"), "doc_id").groupBy("source")
    sums = got.agg(F.first("target").alias("target"), F.sum("taken").alias("taken"), F.sum(F.size("places")).alias("places")).toPandas()
    assert len(sums) == 3_001 and (sums["places"] > 0).all()
    assert ((sums["taken"] - sums["target"]).abs() <= 0.01 * sums["target"]).all()


def test_every_stretch_of_the_mix_has_all_sources_near_their_shares(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randrange(20, 60)), rng.choice("aaaaaaabbcc")) for i in range(6_000)]
    rows += [(10_000 + i, "a few words", "tiny") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixed(table).join(table.select("doc_id", "source"), "doc_id").withColumn("place", F.explode("places")).toPandas()
    assert not got.duplicated("place").any()
    assert (got.groupby("doc_id").size() == -(-got.groupby("doc_id")["taken"].first() // got.groupby("doc_id")["size"].first())).all()
    order = got.sort_values("place").reset_index(drop=True)
    whole = order.groupby("source")["size"].sum() / order["size"].sum()
    for start in range(0, len(order) - 1_000, 500):
        stretch = order[start : start + 1_000]
        shares = stretch.groupby("source")["size"].sum() / stretch["size"].sum()
        assert set(shares.index) == {"a", "b", "c", "tiny"}
        assert (shares - whole).abs().max() < 0.01


def test_frequent_pre_tokens(spark):
    table = spark.createDataFrame([("the cat and the dog",), ("the end",), (None,), ("",)], "text string").repartition(3)
    assert frequent_pre_tokens(table)[0] == " the"
    assert frequent_pre_tokens(table.limit(0)) == frequent_pre_tokens(table.where("text is null")) == []
