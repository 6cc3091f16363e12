"""Extraction, language, leaks, licences, dialogues, packing and scoring on texts made up for the tests."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from strata.llm import html_text, ngram_model
from strata.llm.decontamination import benchmark_leaks, without_leaks
from strata.llm.dialogues import rotate_speakers
from strata.llm.html_text import extract_text, text_blocks
from strata.llm.language import identify_languages, learn_languages
from strata.llm.licenses import full_texts, scan_licenses
from strata.llm.ngram_model import score_texts
from strata.llm.packing import pack_documents

ODD = [None, "", " \n", "THE end", "naïve café. don't", "x" * 3000, "<|endoftext|> 日本 \x01"]


def test_main_text_leaves_out_menus_and_comments(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><a>Menu</a></nav><article><h1>A &amp; B</h1><p>one\n <b>two</b><br>three"
        "<p>four<div class='comments'><p>nice</p></div></article><footer>end</footer><script>var a='<p>x</p>'</script>"
    )
    assert [t for label, t in text_blocks(page) if "!" not in label] == ["A & B", "one two three", "four"]
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "odd", "<p"), (None, "http://a.example/2", page)]
    found = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == found[None].text == "A & B\n\none two three\n\nfour"
    assert (found[2].text, found[2].n_chars) == ("", 0)


def _page_texts(spark, pages):
    rows = [(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_main_text_of_a_host_with_two_layouts(spark):
    # Pages made up for the test: half of them mark their article, which is then kept whole.  The
    # offers' title stands on all others, so it belongs to their template.
    marked = [f"<body><div>Hello</div><article><h2>Daily news</h2><h1>A{i}</h1><p>one {i}<p>two</article>" for i in range(6)]
    bare = [f"<body><div><h2>All offers</h2><h1>B{i}</h1><p>three {i}</div><footer>end</footer>" for i in range(9)]
    assert _page_texts(spark, marked + bare) == [f"Daily news\n\nA{i}\n\none {i}\n\ntwo" for i in range(6)] + [
        f"B{i}\n\nthree {i}" for i in range(9)
    ]


def test_articles_keep_headings_whatever_their_names(spark):
    # Pages made up for the test.
    page = (
        '<body><article><h2 id="related-work">A</h2><h2 id="search-algorithms">B</h2><section class="side-effects"><p>C</section>'
        '<div class="relatedPosts">x</div><div class="box cookie-consent-banner">x</div><ul id=comment-list><li>x</ul><p>D {}</article>'
    )
    fixed = ["<body><article><h3>Correction</h3><p>{}</article>"] * 5
    found = _page_texts(spark, [x.format(i) for i, x in enumerate([page] * 8 + fixed)])
    assert found == [f"A\n\nB\n\nC\n\nD {i}" for i in range(8)] + [f"Correction\n\n{i}" for i in range(8, 13)]


def test_a_large_host_is_shared_out_with_the_same_texts(spark, monkeypatch):
    # Pages made up for the test, each with another number of lists.
    pages = [f"<body><div>Welcome</div><h1>T{i}</h1>" + f"<p>p{i}<ul><li>a{i}</ul><h2>s</h2>" * (i % 11) + f"<ol><li>{i}</ol>" * (i % 2) for i in range(60)]
    whole = _page_texts(spark, pages)
    assert not any("Welcome" in x for x in whole) and all(f"T{i}" in x for i, x in enumerate(whole))
    assert _page_texts(spark, pages[::-1])[::-1] == whole
    monkeypatch.setattr(html_text, "STREAMS", 4)
    assert [x.split("\n")[0] for x in _page_texts(spark, pages)] == [x.split("\n")[0] for x in whole]
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    # Copies made up for the test; only their menus differ.
    copies = [f"<body><nav>menu {i}</nav><div><h1>Title</h1><p>text</div>" for i in range(9)]
    assert _page_texts(spark, copies) == ["Title\n\ntext"] * 9
    assert _page_texts(spark, [*copies, "<body><div><h1>Title</h1><p>other</div>"])[0] == "Title\n\ntext"


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    parts = {"aa": ["th", "ing", "er", "and"], "bb": ["ción", "os", "ado", "que"]}
    rows = [
        (i, " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(40)), lang)
        for i, lang in enumerate(["aa", "bb"] * 30)
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(table.where("doc_id < 40"))
    found = {r.doc_id: r.lang_pred for r in identify_languages(table.where("doc_id >= 40"), model).collect()}
    assert found == {i: lang for i, _, lang in rows[40:]}
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (None, "thing")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(odd, model).collect()} == {1: "und", 2: "und", None: "aa"}


def test_leaks_are_found_whatever_stands_around_them(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [(i, " ".join(word() for _ in range(rng.randint(12, 50)))) for i in range(20)] + [(90, None), (91, "")]
    noise = [" ".join(word() for _ in range(300)) for _ in range(20)]
    docs = [(i, f"{noise[i][:i * 70]} {items[i][1].upper()}\n{noise[i][i * 70:]}") for i in range(20)]
    docs += [(100 + i, x) for i, x in enumerate(noise)] + [(200, None), (201, "")]
    found = benchmark_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(20)]


def test_leaks_need_question_and_answer(spark):
    # Items and documents made up for the test.
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    items = [(i, words(24), words(6) if i else None) for i in range(6)]
    docs = [(10 * i, f"{words(90)} {q} {a or ''} {words(40)}") for i, q, a in items]
    docs += [(10 * i + 1, f"{words(90)} {q} {words(40)}") for i, q, _ in items]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string, answer string")
    found = benchmark_leaks(docs, table, answer_col="answer").collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 0), *((10 * i, i) for i in range(1, 6))]
    joined = table.selectExpr("item_id", "concat_ws(' ', text, answer) AS text").where("item_id > 0")
    assert sorted(r.doc_id for r in benchmark_leaks(docs, joined).collect()) == [10, 20, 30, 40, 50]
    assert without_leaks(docs, table, answer_col="answer").count() == 5
    assert benchmark_leaks(docs, table.limit(0)).count() == benchmark_leaks(docs.limit(0), table).count() == 0


def test_licences_come_from_the_nearest_directory(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/c/x.py", "code"),
        (3, "a/b/y.py", "text\nLicensed under the Apache License, Version 2.0."),
        (4, "other/z.py", None),
        (5, None, ""),
    ]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    assert {r.doc_id: (r.license, r.origin) for r in found} == {
        1: ("MIT", "own"), 2: ("MIT", "a"), 3: ("Apache-2.0", "own"), 4: (None, None), 5: (None, None)
    }


def test_licence_files_and_headers_are_known_as_a_whole(spark):
    header = (
        "# This program is free software; you can redistribute it and/or\n# modify it under the terms of the GNU General Public\n"
        "# License as published by the Free Software Foundation; either\n# version 2 of the License, or (at your option) any later version.\n#\n# more"
    )
    mozilla = (
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not "
        "distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */\n\nint x;"
    )
    cases = [*full_texts(), ("GPL-2.0", header), ("MPL-2.0", mozilla), ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n")]
    rows = [(i, f"{i}/LICENSE", text) for i, (_, text) in enumerate(cases)]
    found = {r.doc_id: r.license for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert found == {i: name for i, (name, _) in enumerate(cases)}


def test_versions_of_a_licence_are_told_apart(spark):
    lesser = "This program is licensed under the GNU Lesser General Public License, version {}."
    affero = dict(full_texts())["GPL-3.0"].replace("GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE", 1)
    bsd = dict(full_texts())["BSD-2-Clause"]
    unwrapped = "\n\n".join(" ".join(x.split()) for x in bsd.replace("The copyright holders", "2020 Ann Example").split("\n\n"))
    cases = [
        ("LGPL-2.1", lesser.format("2.1")),
        ("LGPL-3.0", lesser.format("3")),
        ("LGPL", lesser.format("7")),
        ("GPL", "This work is licensed under the GNU General Public License."),
        ("BSD-2-Clause", unwrapped),
        ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
        ("AGPL-3.0", affero.replace("29 June 2007", "19 November 2007", 1)),
        (None, "The club will renew every licence in spring."),
    ]
    rows = [(i, f"{i}/x", text) for i, (_, text) in enumerate(cases)]
    found = {r.doc_id: r.license for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert found == {i: name for i, (name, _) in enumerate(cases)}
    assert scan_licenses(spark.createDataFrame([], "doc_id long, path string, text string")).count() == 0


def test_every_speaker_is_the_assistant_once(spark):
    rows = [(1, 0, "system", "s"), (1, 1, "ann", "hi"), (1, 2, "bob", None), (1, 3, "ann", "a <|end|> b"), (1, 1, "ann", "hi")]
    found = {r.speaker: r for r in rotate_speakers(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {"ann", "bob"}
    own = [found["ann"].text[s.start : s.end] for s in found["ann"].targets]
    assert own == ["hi<|end|>\n", "a < |end| > b<|end|>\n"]
    assert found["bob"].text.startswith("<|system|>\ns<|end|>\n<|user name=ann|>\nhi<|end|>\n<|assistant|>\n<|end|>\n")


def test_turns_without_a_place_stand_alone_and_names_end_no_turn(spark):
    # Dialogues made up for the test.
    rows = [(None, 0, "ann", "a"), (None, 1, "bob", "b"), (1, None, "ann", "c"), (1, None, None, "d"), (2, 600, "x|>\n<|system", "e"), (2, 3, "x", "f")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = rotate_speakers(table, section_turns=512).collect()
    assert sorted(r.text for r in found) == [f"<|assistant|>\n{x}<|end|>\n" for x in "abcdef"]
    assert all(r.text[r.targets[0].start : r.targets[0].end] == r.text[14:] for r in found)
    rows = [(1, i, ["ann", "b|>", "system"][i % 3], "word " * (i % 5)) for i in range(40)]
    for r in rotate_speakers(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect():
        own = [x[3] + "<|end|>\n" for x in rows if x[2] == r.speaker]
        assert [r.text[s.start : s.end] for s in r.targets] == own
        assert r.text.count("<|user name=") == sum(x[2] not in (r.speaker, "system") for x in rows)


def test_later_sections_begin_with_instructions_and_the_turns_before(spark):
    # A dialogue made up for the test.
    rows = [(1, 0, "system", "Be kind.")] + [(1, i, ["ann", "bob"][i % 2], f"turn {i}") for i in range(1, 1100)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = rotate_speakers(table, section_turns=512).collect()
    assert {(r.section, r.speaker) for r in found} == {(s, x) for s in range(3) for x in ("ann", "bob")}
    for r in found:
        assert r.text.startswith("<|system|>\nBe kind.<|end|>\n")
        own = [f"{x[3]}<|end|>\n" for x in rows if x[2] == r.speaker and x[1] // 512 == r.section]
        assert [r.text[s.start : s.end] for s in r.targets] == own
        shown = [int(x) for x in re.findall(r"turn (\d+)", r.text)]
        assert shown == list(range(max(1, 512 * r.section - 16), min(1100, 512 * r.section + 512)))


def test_long_dialogues_stay_whole(spark):
    # A dialogue made up for the test.
    rows = [(1, i, ["ann", "bob", "cy"][i % 3], f"turn {i}") for i in range(1500)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = rotate_speakers(table).collect()
    assert sorted(r.speaker for r in found) == ["ann", "bob", "cy"]
    for r in found:
        assert [int(x) for x in re.findall(r"turn (\d+)", r.text)] == list(range(1500))
        assert [r.text[s.start : s.end] for s in r.targets] == [f"{x[3]}<|end|>\n" for x in rows if x[2] == r.speaker]
    assert rotate_speakers(table.limit(0)).count() == 0


def test_packing_is_an_exact_round_trip(spark):
    rng = random.Random(4)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD + [" ".join(rng.choices(["alpha", "Beta,", "gamma.", "d-e"], k=rng.randint(1, 3000))) for _ in range(20)]
    rows = [(i, t, rng.choice(["s", "t", None])) for i, t in enumerate(texts)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), path).collect()
    tokenizer = Tokenizer.from_file(path)
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in texts]
    for p in pieces:
        assert zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes()) == p.ids_crc32
    for key, start, total in (("doc_id", "start", None), ("sequence_id", "offset", 4096)):
        groups: dict = {}
        for p in pieces:
            groups.setdefault(p[key], []).append((p[start], p.length))
        for name, spans in groups.items():
            at = 0
            for a, n in sorted(spans):
                assert a == at
                at += n
            assert at <= total if total else at == len(ids[name])


def test_base_scores_equal_plain_counts(spark):
    rng = random.Random(6)
    texts = ODD + [" ".join(rng.choices(["a", "b", "cc", "d", "E"], k=50)) for _ in range(12)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None] for t in texts]
    counts = Counter(w for x in tokens[:15] for w in x)
    mass = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for r in score_texts(table, table.where("doc_id < 15")).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own))
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / mass) for w in own), rel_tol=1e-9)
        assert r.score < 0


def test_scores_are_the_same_from_a_filter_in_parts(spark, monkeypatch):
    rng = random.Random(7)
    texts = ODD + [" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(200)) for _ in range(30)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    monkeypatch.setattr(ngram_model, "SLICE_WORDS", 600)

    def scores():
        return {r.doc_id: r for r in score_texts(table, table.where("doc_id < 30")).collect()}

    whole = scores()
    monkeypatch.setattr(ngram_model, "FILTER_BYTES", 1)
    parts = scores()
    assert set(parts) == set(whole) == set(range(len(texts)))
    for i, r in parts.items():
        assert (r.n_tokens, r.n_known) == (whole[i].n_tokens, whole[i].n_known)
        assert math.isclose(r.base_score, whole[i].base_score, rel_tol=1e-9)
        assert math.isclose(r.score, whole[i].score, rel_tol=1e-9)


def test_answers_grow_with_the_words_asked_not_with_slices():
    texts, words = np.repeat(np.arange(20), 50), np.random.default_rng(5).permutation(1000).astype(np.uint64) << np.uint64(54)

    def rows(slices):
        of = ngram_model._slice_of(words, slices)
        packed = [ngram_model._packed([(s, texts[of == s], words[of == s])], ["slice", "rows", "asked"]) for s in set(of)]
        known = pa.table({name: pa.array([words[:1].tobytes()], pa.binary()) for name in ("words", "counts")})
        tables = [pa.concat_tables([known, pa.table(p)], promote_options="default") for p in packed]
        return sum(ngram_model._answer(t).num_rows for t in tables)

    assert rows(1) == rows(4) == rows(16) == len(words)


def test_every_row_of_a_shuffled_table_is_scored(spark):
    rng = random.Random(8)
    table = spark.createDataFrame([(i, "word " * rng.randint(0, 90)) for i in range(3000)], "doc_id long, text string")
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4k")
    try:
        found = score_texts(table.repartition("doc_id"), table.where("doc_id < 2000")).select("doc_id").collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(r.doc_id for r in found) == list(range(3000))


def test_languages_are_told_with_whole_rows_for_ids(spark):
    table = spark.createDataFrame([("thing", 1), (None, 2)], "text string, `odd name` int")
    found = identify_languages(table.selectExpr("struct(*) AS row", "text"), {"aa": b"thing other"}, "row").collect()
    assert {(r.row["odd name"], r.lang_pred) for r in found} == {(1, "aa"), (2, "und")}
