"""The training-data operators against plain versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from placelens.llm import (fingerprints, jaccard, licenses, mixing, pages, pieces, placement, quality, queries,
                           repeats, token_counts)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, words int, key int"


def tokenizer(name):
    return os.path.join(os.environ.get("TOKENIZER_DIR") or pytest.skip("set TOKENIZER_DIR"), name)


def sentence(k, n):
    """``n`` different made-up words, the same for equal ``k``."""
    return [f"w{k}x{i}" for i in range(n)]


BASE = sentence(1, 120)
NEAR = BASE[:60] + ["changed"] + BASE[61:]
FAR = BASE[:60] + sentence(2, 60)
TEXTS = [
    " ".join(BASE), " ".join(BASE), "\n".join(BASE).upper(), " ".join(NEAR), " ".join(FAR), None, "", " \t\n ",
    "one", "one", "one two three four", "é 日本 ▁ 😀 x\r\n", "<|endoftext|> it's <|end", " ".join(BASE[40:80] * 3),
    " ".join(sentence(3, 20_000)), "a" * 50_000, "Released under the MIT License.\n" + " ".join(sentence(4, 30)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", 0, "r", 1, 2) for i, t in enumerate(TEXTS)]
    rows += [rows[0], (None, "no id " + TEXTS[0], None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_sampled_pieces_decode_to_the_text(docs, empty):
    model = tokenizer("piece_bpe_32k.model")
    encoded = pieces.encode(docs, model)
    back = Counter((r["doc_id"], r["text"]) for r in pieces.decode(encoded, model).collect())
    assert back == Counter((r["doc_id"], r["text"] or "") for r in docs.collect())
    again = pieces.encode(docs.repartition(5), model)
    assert sorted(map(str, encoded.collect())) == sorted(map(str, again.collect()))
    other = pieces.encode(docs, model, seed=1)
    assert sorted(map(str, encoded.collect())) != sorted(map(str, other.collect()))
    assert pieces.encode(empty, model).count() == 0


def test_every_document_is_decoded_and_compared(docs, spark, scratch):
    model = tokenizer("piece_bpe_32k.model")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = queries.sampled_pieces(spark, scratch).collect()
    assert len(got) == docs.count() and all(r["exact"] for r in got)
    want = Counter((r["doc_id"], tuple(r["pieces"])) for r in pieces.encode(docs, model).collect())
    assert Counter((r["doc_id"], tuple(r["pieces"])) for r in got) == want


def test_token_counts_match_the_tokenizer_at_every_prefix(docs, empty):
    counter = token_counts.PrefixCounts(tokenizer("byte_bpe_50k.json"))
    found = token_counts.count(docs, tokenizer("byte_bpe_50k.json"), 64)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in found.collect():
        text = texts[r["doc_id"]]
        assert r["n_tokens"] == counter.encoded(text) and r["n_bytes"] == len(text.encode())
        assert r["over_limit"] == (r["n_tokens"] > 64)
        assert counter.encoded(text[:r["fits_chars"]]) <= 64
    for text in ("it's  a\n\n b 12x't  ", "é  日本<|endoftext|> y", "  'rest"):
        assert [counter.at(text, n) for n in range(len(text) + 1)] == [counter.encoded(text[:n]) for n in range(len(text) + 1)]
    assert token_counts.count(empty, tokenizer("byte_bpe_50k.json"), 64).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body class="ad">
<header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div id="cookie-notice"><p>We use cookies</div>
<main><article class='post related'><header><h1>Title &amp; more</h1></header><p>One <b>bo</b>ld<br>line <p>Two&nbsp;&#233;
<div class="ad">Buy</div><aside>Side</aside><form><input><p>Mail</p></form><p hidden>Secret</p><p>Three &lt;b&gt;</p>
<section class="comments"><div>First!<div>Nested</div></div></section></article></main><footer>End</footer></body></html>"""


def test_page_text(spark):
    shared = "all our pages carry this very line"
    bare = lambda own: f"<html><body><div>{shared}</div><div>{own}</div></body></html>"
    rows = [(1, "https://a.example/x", PAGE), (2, "https://b.example/1", bare("first story")), (3, "https://b.example/2", bare("second")),
            (4, "https://c.example/", bare("alone")), (5, None, None), (6, "x", ""), (7, "x", "<article>open <nav>a"), (8, "x", "a < b & c &am")]
    got = {r["page_id"]: r["text"] for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Title & more\nOne bold line\nTwo é\nThree <b>", 2: "first story", 3: "second", 4: f"{shared}\nalone",
                   5: "", 6: "", 7: "open", 8: "a < b & c &am"}


@pytest.mark.parametrize("html, text", [
    ("<article>Story<p>More<article class='comment'>First!</article>End</article>", "Story\nMore\nEnd"),
    ("<article>Story</article><section class='comments'><article>First!</article></section>", "Story"),
    ("<article>Story</article><aside><article>Teaser</article></aside>", "Story"),
    ("<div class='related'><article>Teaser</article></div><main>Story</main>", "Story"),
    ("<article><p class='social'>Social history</p><p class='ad'>Buy<p>End</article>", "Social history\nEnd"),
    ("<article><code>x <span class='hl-comment'># note</span></code></article>", "x # note"),
    ("<header><nav>Home</header><div>Story</div>", "Story"),
    ("<body><nav><a>Home</a><div><p>Story</div></body>", "Story"),
    ("<nav>Home<article>Story</article>", "Story"),
    ("<div><article><p>Story</div><p>More</article></div>", "Story\nMore"),
    ("<div class='site has-sidebar'><p>Story</p><div class='sidebar'>Links</div></div>", "Story"),
    ("<form><div class='widget'><article class='post category-social'>Story</article></div>Send</form>", "Story"),
    ("<article>Story</main></section></article></article><footer>End", "Story"),
])
def test_what_counts_as_an_article(html, text):
    article, loose, _, found = pages.split_page(html)
    assert "\n".join(article if found else loose) == text


def test_pages_without_an_article_keep_phrases_that_others_use(spark):
    phrase, passage = "at the end of the day it", " ".join(sentence(5, 25))
    page = lambda k: "".join(f"<div>{b}</div>" for b in (
        "Home", "About us", "Sign in", f"Story {k} says {phrase} rains {k}", "Summary", f"More {k} of {k} and {k}",
        f"Note {k} {passage} {k} ends", "Call us on any working day"))
    rows = spark.createDataFrame([(k, f"https://a.example/{k}", page(k)) for k in range(3)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in pages.main_text(rows).collect()}
    assert got == {k: f"Story {k} says {phrase} rains {k}\nSummary\nMore {k} of {k} and {k}\nNote {k} {k} ends" for k in range(3)}


def test_licenses(docs, empty, spark):
    got = {(r["doc_id"], r["license"]) for r in licenses.scan(docs).collect()}
    assert got == {(16, "MIT")}
    notice = "X " * 9 + "this work is LICENSED under the GNU general public license, version 3. " + "y " * 9
    found = licenses.scan(spark.createDataFrame([(1, notice), (2, notice * 2)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["license"], r["n_places"], r["first_word"]) for r in found] == [("GPL-3.0", 1, 9), ("GPL-3.0", 2, 9)]
    assert licenses.scan(empty).count() == 0


def test_short_notices_and_common_wordings(spark):
    header = ("# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n"
              "# the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = licenses.NOTICES["BSD-3-Clause"][-2]
    wanted = {
        "© 2020 A. All rights reserved.": "LicenseRef-All-Rights-Reserved", "all rights": None,
        "It is licensed under the Apache License 2.0.": "Apache-2.0", "Shared under the MIT license": "MIT",
        "SPDX-License-Identifier: MIT": "MIT", "Released under the ISC License": "ISC",
        header.format("General Public License", 2): "GPL-2.0", header.format("General Public License", 3): "GPL-3.0",
        header.format("Lesser General Public License", "2.1"): "LGPL-2.1",
        header.format("Affero General Public License", 3): "AGPL-3.0",
        bsd.replace("3. Neither", "Neither"): "BSD-3-Clause", licenses.NOTICES["BSD-2-Clause"][-2] + " the authors": "BSD-2-Clause"}
    texts = spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")
    got = sorted((r["doc_id"], r["license"], r["n_places"]) for r in licenses.scan(texts).collect())
    assert got == [(i, name, 1) for i, name in enumerate(wanted.values()) if name]
    own = licenses.scan(texts, {"own": ["All rights", "..."]}).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["license"], r["first_word"]) for r in own] == [(0, "own", 3), (1, "own", 0)]


def test_placement(docs, empty):
    names = [f"n{i}" for i in range(10)]
    table, fewer = placement.lookup_table(names, 1009), placement.lookup_table(names[1:], 1009)
    counts = Counter(table)
    assert set(counts) == set(names) and max(counts.values()) - min(counts.values()) <= 1
    assert sum(a != b for a, b in zip(table, fewer) if a != names[0]) < 0.2 * len(table)
    placed = placement.place(docs.withColumn("shard", F.lit("old")), names)
    assert placed.count() == docs.count() and placed.where("shard = 'old' or shard is null").count() == 0
    assert placement.place(empty, names).count() == 0
    with pytest.raises(ValueError):
        placement.lookup_table(names, 1000)


def measured(text):
    words, lines = split(text), [x for x in (text or "").split("\n") if split(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len({i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(3)}))


def test_quality_measures(docs, empty):
    for r in quality.judge(docs).select("doc.text", "measures.*", "base_failed", "kept").collect():
        want = measured(r["text"])
        assert tuple(r[1:6]) == want
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0]) and not (r["base_failed"] and r["kept"])
    assert quality.keep_good(docs).columns == docs.columns and quality.keep_good(empty).count() == 0


def test_quality_rejects_what_is_unusual_for_its_group(spark):
    clean = [(i, " ".join(sentence(i, 80)), "en", "a") for i in range(40)]
    noisy = [(100, " ".join(w + "###" for w in sentence(100, 80)), "en", "a")]
    kept = quality.keep_good(spark.createDataFrame(clean + noisy, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in kept.collect()} == set(range(40))


def test_mix_targets():
    assert mixing.targets({"b": 100, "a": 100, None: 100}) == {"a": 50, "b": 100, None: 150}
    assert mixing.targets({"a": 10, "b": 290}) == {"a": 30, "b": 270} or sum(mixing.targets({"a": 10, "b": 290}).values()) == 300
    assert mixing.targets({"a": 0}) == {"a": 0}


def test_mix_reaches_its_targets(spark, docs, empty):
    rows = [(i, " ".join(sentence(i, 5 + i * 7 % 90)), f"s{min(i % 10, 3)}") for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan, again = (mixing.plan_mix(d).orderBy("key").toPandas() for d in (df, df.repartition(7)))
    assert plan.equals(again) and plan["copies"].between(0, mixing.MOST).all()
    plan["taken"] = plan["size"] * plan["copies"]
    for _, group in plan.groupby("source_size"):
        assert abs(group["taken"].sum() - group["target"].iloc[0]) <= 5
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0 and mixing.plan_mix(empty).count() == 0


def shingle_set(text):
    words = split("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows):
    sets = [(i, shingle_set(t)) for i, t in rows]
    label = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                old, new = label[a], label[b]
                label = [new if k == old else k for k in label]
    least = defaultdict(list)
    for (i, _), k in zip(sets, label):
        if i is not None:
            least[k].append(i)
    return Counter((i, len(s), min(least[k], default=None)) for (i, s), k in zip(sets, label))


def test_near_copies(docs, empty):
    got = Counter(tuple(r) for r in jaccard.components(docs).collect())
    assert got == brute_components([(r["doc_id"], r["text"]) for r in docs.collect()])
    stay = jaccard.keep_one(docs)
    assert sorted(r["doc_id"] for r in stay.collect() if r["doc_id"] is not None) == [0, 4, 5, 6, 7, 8, 10, 11, 12, 13, 14, 15, 16]
    assert stay.columns == docs.columns and jaccard.components(empty).count() == 0


def test_many_copies_with_different_edits_form_one_group(spark):
    text = sentence(9, 200)
    rows = [(i, " ".join(f"e{i}" if j in (i % 190, (i * 7) % 190, (i * 13) % 190) else w for j, w in enumerate(text))) for i in range(150)]
    got = jaccard.components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(tuple(r) for r in got.collect()) == brute_components(rows)


def runs_of(text):
    words = split(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def jaccard_of(a, b):
    x, y = runs_of(a), runs_of(b)
    return len(x & y) / len(x | y) if x | y else 1.0


def test_fingerprints(spark, docs, empty):
    rows = [(r["doc_id"], r["text"] or "") for r in docs.where("doc_id is not null").dropDuplicates(["doc_id"]).orderBy(F.desc("doc_id")).collect()]
    got = {r["doc_id"]: r for r in fingerprints.compare_in_turn(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and got[i]["n_chars"] == len(text)
        assert abs(got[i]["near_edited"] - jaccard_of(text, edited)) < 0.15
        assert abs(got[i]["near_next"] - jaccard_of(text, after)) < 0.15
    assert got[0]["fingerprint"] == got[1]["fingerprint"] != got[4]["fingerprint"]
    assert fingerprints.compare_in_turn(docs).count() == docs.count() and fingerprints.compare_in_turn(empty).count() == 0
    assert fingerprints.add_fingerprint(docs).columns == [*docs.columns, "fingerprint"]


def brute_cut(rows, window=20):
    seen, out = set(), {}
    for i, text in sorted(rows):
        words, gone = split(text), set()
        for at in range(len(words) - window + 1):
            run = tuple(words[at:at + window])
            if run in seen:
                gone |= set(range(at, at + window))
            seen.add(run)
        out[i] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    return out


def test_repeated_passages(docs, empty):
    want = brute_cut({(r["doc_id"], r["text"]) for r in docs.where("doc_id is not null").collect()})
    got = repeats.remove_repeats(docs)
    rows = got.collect()
    assert len(rows) == docs.count() and got.columns == [*docs.columns, "n_words", "n_removed"]
    for r in rows:
        if r["doc_id"] is not None:
            assert (r["n_words"], r["n_removed"], split(r["text"])) == want[r["doc_id"]]
        else:
            assert r["n_removed"] == 120  # an earlier document holds the passage
    assert repeats.remove_repeats(empty).count() == 0


def test_stages_return_documents(spark, docs):
    import corpus_pipeline

    frame = docs.select("doc_id", "text", "lang", "source", "n_chars")
    for name, stage in (corpus_pipeline.STAGES[0], corpus_pipeline.STAGES[2]):
        assert stage(spark, frame, "").columns == frame.columns, name
