"""Every corpus operator on small made-up texts, odd ones included."""
import os
import random
import sys
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parent))
import plain
from quarterlake.llm import (components, id_marks, jaccard_join, license_rules, line_dedup, packing, page_text, personal_data,
                             phrase_index, quality_rules, url_rules, warc_archives)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, region string, line string"


def some_texts(seed=5, count=60):
    """Made-up texts: random prose, copies with few changes, shared lines, and odd ones."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["Été", "ß", "İx"]
    texts = []
    for i in range(count):
        if i % 3 and texts:
            base = (r.choice(texts) or "x").split(" ")
            for _ in range(r.randint(0, 4)):
                base[r.randrange(len(base))] = r.choice(words)
            texts.append(" ".join(base))
        else:
            texts.append(" ".join(r.choice(words) + r.choice(["", "", ".", "\nA shared line of text\n"]) for _ in range(r.randint(1, 120))))
    return texts + [None, "", " \t\n", "one", "ONE", "a  b", "x " * 3000, "#$ " * 40]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(some_texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, "s", None, "clash", "clash") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_covers_every_token_once(docs, rows, nothing):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, capacity=128).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == list(np.cumsum([0] + [n for _, n in sorted(parts)])[:-1])
        assert sum(n for _, n in parts) <= 128
    for doc_id, text in rows:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert packing.pack_documents(nothing).count() == 0


def test_idle_workers_forget_words(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(packing, "IDLE_SECONDS", 0.5)
    with packing._remembered(path) as known:
        known.of("some words")
    with packing._remembered(path) as again:
        time.sleep(1)
        assert again is known and packing._token_bytes.cache_info().currsize == 1
    time.sleep(1.5)
    assert packing._token_bytes.cache_info().currsize == 0


def test_room_tree_finds_the_tightest_sequence():
    r, tree, rooms = random.Random(1), packing.RoomTree(100), []
    for _ in range(500):
        need = r.randint(0, 100)
        assert tree.tightest(need) == min((x for x in rooms if x >= need), default=None)
        rooms.append(r.randint(0, 100))
        tree.change(rooms[-1], 1)
        if len(rooms) > 20:
            tree.change(rooms.pop(r.randrange(20)), -1)


def test_line_dedup_shuffles_each_text_once(spark, docs):
    plan = line_dedup.without_repeated_lines(docs)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    joins = []
    for line in plan:
        joins = [d for d in joins if d < depth(line)]
        if line.lstrip(" :+-").startswith("Join"):
            joins.append(depth(line))
        # Below a join, a text is neither cut into lines nor held a second time.
        assert not joins or "split(" not in line and line.count("text, text#") <= 1, line


def test_line_dedup_keeps_the_first_holder(spark, docs, rows, nothing):
    got = {r.doc_id: r.kept_lines for r in line_dedup.drop_repeated_lines(docs, batches=7).collect()}
    assert got == plain.kept_lines(rows)
    assert line_dedup.drop_repeated_lines(nothing).count() == 0
    cleaned = line_dedup.without_repeated_lines(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == len(rows)


def test_many_repeated_lines_and_clashing_columns(spark):
    many = "\n".join(f"A repeated line {i}" for i in range(200_000))
    docs = spark.createDataFrame([(1, many, 1, "x"), (2, many.upper() + "\nshort", 2, "y"), (3, None, 3, "z")],
                                 "doc_id long, text string, _lost int, lines string")
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert [(got[i].text == t, got[i]._lost, got[i].lines) for i, t in ((1, many), (2, "short"), (3, None))] == [
        (True, 1, "x"), (True, 2, "y"), (True, 3, "z")]


def test_later_batches_read_merged_runs(spark, docs, rows, scratch):
    runs = line_dedup.LineRuns(spark, scratch)
    got = {r.doc_id: r.kept_lines for r in line_dedup.drop_repeated_lines(docs, batches=4, runs=runs).collect()}
    assert got == plain.kept_lines(rows)
    assert [len(level) for level in runs.levels] == [2, 1]  # the first two runs were merged, the last two not yet


def test_sketches_leave_out_no_partner(spark):
    rng = np.random.default_rng(3)
    for percent in (30, 50, 80, 95):
        sets = []
        for size in rng.integers(1, 900, 60):
            sets.append(np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64)))
            sets.append(np.unique(np.r_[sets[-1][rng.random(len(sets[-1])) < rng.uniform(0.3, 1)], sets[-1][:1]]))
        sizes = np.array([len(s) for s in sets])
        shared = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
        linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
        np.fill_diagonal(linked, False)
        found = jaccard_join.may_have_partner(sizes, [jaccard_join.parity_sketch(s) for s in sets], percent)
        assert not (linked.any(axis=1) & ~found).any()
        assert percent < 80 or not found.all()


def test_much_larger_partners_are_linked_at_low_similarity(spark):
    words = [f"w{i}" for i in range(1390)]
    docs = spark.createDataFrame([(1, " ".join(words[:705])), (2, " ".join(words))], "doc_id long, text string")
    assert {r.component_id for r in jaccard_join.near_duplicate_groups(docs, 1, 50).collect()} == {1}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (1, 50)])
def test_near_copies_equal_all_pairs(docs, rows, nothing, width, percent):
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicate_groups(docs, width, percent).collect()}
    assert got == plain.components(rows, width, percent)
    assert jaccard_join.near_duplicate_groups(nothing).count() == 0


def test_split_regions_lose_no_link(docs, rows):
    sets, links = jaccard_join.near_duplicate_links(docs, 3, 70, region_bytes=2000)
    found = {r.node: r.component for r in components.smallest_reachable(links).collect()}
    assert {i: found.get(i, i) for i, _ in rows} == plain.components(rows, 3, 70)


def test_large_group_of_near_copies_is_spread_over_tasks(spark, scratch, monkeypatch):
    r, join = random.Random(4), jaccard_join.region_links
    rows = []
    for i in range(200):
        words = [f"w{k}" for k in range(100)]
        for k in range(r.choice([0, 1, 1, 2, 2, 3, 4, 6])):
            words[r.randrange(100)] = f"x{i}x{k}"
        rows.append((i, " ".join(words)))

    def recorded(ids, sets, percent):
        with open(f"{scratch}/{ids[0]}-{len(ids)}", "w"):
            return join(ids, sets, percent)

    monkeypatch.setattr(jaccard_join, "region_links", recorded)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    _, links = jaccard_join.near_duplicate_links(df, 3, 80, region_bytes=20_000)
    found = {x.node: x.component for x in components.smallest_reachable(links).collect()}
    assert {i: found.get(i, i) for i, _ in rows} == plain.components(rows, 3, 80)
    # A text has about 400 bytes.
    assert max(int(f.split("-")[1]) for f in os.listdir(scratch)) < 100


def test_rows_without_id_and_repeated_rows_stay_or_go_once(spark):
    text = " ".join(f"w{i}" for i in range(40))
    df = spark.createDataFrame([(None, text), (3, text), (3, text), (5, text), (6, None), (6, None)], "doc_id long, text string")
    assert sorted(map(str, (r.doc_id for r in jaccard_join.one_of_each_group(df).collect()))) == ["3", "6", "None"]


def test_rows_are_picked_by_id_exactly(spark):
    docs = spark.createDataFrame([(i if i % 10 else None, f"t{i}", "clash") for i in range(3000)] + [(7, "t7", "clash")] * 2,
                                 "doc_id long, text string, region string")
    ids = spark.range(0, 3000, 7).select(F.col("id").alias("doc_id"))
    some = [r.doc_id for r in id_marks.possible_rows(docs, ids).collect()]
    assert {i for i in range(0, 3000, 7) if i % 10} <= set(some) and some.count(7) == 3 and len(some) < 600
    left = id_marks.rows_without(docs, ids)
    assert left.columns == docs.columns
    expected = [f"t{i}" for i in range(3000) if i % 10 == 0 or i % 7]
    assert sorted(r.text for r in left.collect()) == sorted(expected)
    assert id_marks.rows_without(docs, ids.limit(0)).count() == 3002 and id_marks.possible_rows(docs, ids.limit(0)).count() == 0


def test_chain_of_links_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 501), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components.smallest_reachable(chain).collect()}
    assert got == {**{i: 0 for i in range(101)}, 500: 500, 501: 500}


def test_phrases_are_found_exactly_and_with_gaps(spark, docs, rows, nothing):
    items = [(1, " ".join(rows[0][1].split()[:20])), (12, "ONE"), (2, "never seen words"), (3, None), (4, "...")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in phrase_index.find_test_passages(docs, bench).collect()}
    assert got == {i: plain.hit_words(t, items) for i, t in rows}
    assert phrase_index.find_test_passages(nothing, bench).count() == 0
    near = spark.createDataFrame([(1, "alpha beta x gamma"), (2, "alpha x y beta gamma")], "doc_id long, text string")
    index = phrase_index.build_index(near, f"{spark.sparkContext.getCheckpointDir()}/near-index")
    phrase = spark.createDataFrame([(9, "alpha beta gamma")], "item_id long, text string")
    assert [r.n_hit for r in phrase_index.search(index, phrase).orderBy("doc_id").collect()] == [0, 0]
    assert [r.n_hit for r in phrase_index.search(index, phrase, slop=1).orderBy("doc_id").collect()] == [4, 0]


def test_quality_counts_and_adaptive_verdicts(spark, docs, rows, nothing):
    judged = quality_rules.judge(docs).collect()
    assert {r.doc_id: r.n_repeat_words for r in judged} == {i: plain.repeated_words(t) for i, t in rows}
    assert all(not r.kept for r in judged if r.n_words < 20)
    assert quality_rules.judge(nothing).count() == 0
    # One made-up source writes with many symbols: that is usual there, but not elsewhere.
    prose = lambda i, noise: " ".join(f"word{i * 50 + k}" + ("#" if k < noise else "") for k in range(50))
    made = [(i, prose(i, 25 + i % 9), "en", "tags") for i in range(300)] + [(i, prose(i, 30 if i == 999 else 0), "en", "news") for i in range(700, 1000)]
    verdicts = quality_rules.judge(spark.createDataFrame(made, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in verdicts.where("not kept").collect()] == [999]


def test_quality_limits_follow_clean_prose_in_a_noisy_source(spark):
    # Made-up texts: 200 of prose, 90 full of symbols, one of long words only and one of short ones.
    r = random.Random(2)
    words = ["".join(r.choice("abcdefghij") for _ in range(r.randint(2, 9))) for _ in range(2000)]
    prose = lambda some: " ".join(r.choice(some) + r.choice(["", "", "", "", "\n"]) for _ in range(200))
    texts = [prose(words) for _ in range(200)] + [prose([w + "##" for w in words]) for _ in range(90)]
    texts += [prose([w for w in words if len(w) > 7]), prose([w for w in words if len(w) < 5])]
    df = spark.createDataFrame([(i, t, "en", "hot") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules.judge(df).where("kept").collect()} == set(range(200))


def test_archives_return_every_page(spark, scratch):
    html = "<p>" + "x" * 200
    pages = spark.createDataFrame([(2, "http://a/", html), (1, "http://b/\r\nX: y", html), (3, None, None), (4, "u", "short"), (5, "u", "short"),
                                   (None, "n", html)], "page_id long, url string, html string")
    index = warc_archives.write_archives(pages, scratch)
    got = {r.page_id: r for r in warc_archives.read_records(index, scratch).collect()}
    assert {k: (v.record_type, v.refers_to, v.payload_bytes) for k, v in got.items()} == {
        1: ("response", None, 203), 2: ("revisit", 1, 203), None: ("revisit", 1, 203), 3: ("response", None, 0),
        4: ("response", None, 5), 5: ("response", None, 5)}
    assert got[1].payload.decode() == html and got[2].payload_digest == plain.sha256(html)
    one = index.where(F.col("record_id") == got[4].record_id)
    assert [r.payload for r in warc_archives.read_records(one, scratch).collect()] == [b"short"]


def test_url_rules_written_and_mined(spark):
    # Made-up labelled URLs: pages with both tokens are blocked.
    labelled = spark.createDataFrame([(f"http://h{i % 7}.org/win/{'cash' if i % 2 else 'game'}/{i}", bool(i % 2)) for i in range(400)],
                                     "url string, blocked boolean")
    pages = spark.createDataFrame([(1, "http://x.com/cash/win"), (2, "http://x.com/game"), (3, "HTTP://A.B.NET/x?y"), (4, None), (5, "no scheme"),
                                   (6, "http://EXAMPLE.net/en/a#b")], "page_id long, url string")
    rules = [url_rules.HostRule("block", "net", "/"), url_rules.HostRule("allow", "example.net", "/en/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, labelled, rules).collect()}
    assert got == {1: ("x.com", "/cash/win", None, "block"), 2: ("x.com", "/game", None, "allow"), 3: ("a.b.net", "/x", "net/", "block"),
                   4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("example.net", "/en/a", "example.net/en/", "allow")}


def test_personal_data_spans(spark, nothing):
    # Made-up personal data.
    texts = ["é ann@mail.example.com, +1 (555) 010-9999", "4111 1111 1111 1111 and 4111 1111 1111 1112", "300.1.1.1 then 10.0.0.255.",
             None, "", "a@b.c_d@e.f", "7" * 9000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(texts[r.doc_id][s.begin:s.end], s.kind) for s in r.base_spans] for r in personal_data.find_personal_data(df).collect()}
    assert got == {0: [("ann@mail.example.com", "email"), ("+1 (555) 010-9999", "phone")],
                   1: [("4111 1111 1111 1111", "card")], 2: [("10.0.0.255", "ip")],
                   3: [], 4: [], 5: [("a@b.c", "email"), ("_d@e.f", "email")], 6: []}
    assert personal_data.find_personal_data(nothing).count() == 0


def test_spelt_out_addresses_are_candidates_as_a_whole(spark):
    # Made-up addresses.
    texts = ["Write to jane [at] mail.example.co.uk.", "JOE [AT] EXAMPLE [DOT] ORG, or call", "ann at mail dot example dot com now", "Is that bo@x.example.com. Then"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data._candidates(personal_data.strict_spans(df)).select("doc_id", "candidates").collect()
    assert {r.doc_id: [texts[r.doc_id][c.begin:c.end] for c in r.candidates] for r in found} == {
        0: ["jane [at] mail.example.co.uk"], 1: ["JOE [AT] EXAMPLE [DOT] ORG"], 2: ["ann at mail dot example dot com"], 3: ["bo@x.example.com"]}


def test_running_sums_of_long_arrays(spark):
    df = spark.range(3).select((F.col("id") * 400).cast("int").alias("n")).select(
        F.when(F.col("n") > 0, F.sequence(F.lit(1), "n")).otherwise(F.array().cast("array<int>")).cast("array<bigint>").alias("x"))
    for r in df.select("x", personal_data.running_sums(F.col("x")).alias("s")).collect():
        assert r.s == [sum(r.x[:i]) for i in range(len(r.x))]


def test_votes_reveal_reliable_labelers():
    # Two labelers agree with the truth, the third votes at random.
    patterns = [((1, 1, 1), 50), ((1, 1, -1), 50), ((-1, -1, 1), 100), ((-1, -1, -1), 100)]
    belief = personal_data.estimate_reliability(patterns)
    assert min(belief[:2]) > 0.9 and max(belief[2:]) < 0.1


def test_page_text_without_boilerplate(spark):
    page = ("<html><head><title>t</title><script>'</p>'</script></head><body><nav>menu</nav><div class='cookie-notice'>ok?</div>"
            "<article><h1>Head &amp; shoulders</h1><p>A <b>bo</b>ld\n word<br>next<div class=ad>buy</div></article><footer>f</body>")
    plain_pages = [(i, "http://h.org/", f"<div>Read all about it here today</div><div>story {i} has words{i} of its own</div>") for i in range(10, 16)]
    df = spark.createDataFrame([(1, "http://a.org/", page), (2, None, None), *plain_pages], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(df).collect()}
    assert got == {1: "Head & shoulders A bold word next", 2: "", **{i: f"story {i} has words{i} of its own" for i in range(10, 16)}}


def test_apostrophes_and_wrappers_lose_no_text():
    assert page_text.read_blocks("<article><p title=it's>one</p><p title='a > b'>it's two</p></article>") == (["one", "it's two"], True)
    assert page_text.read_blocks("<div id='page-header-wrapper'><div class=menu>m</div><article>text</article></div>") == (["text"], True)
    assert page_text.read_blocks("<nav><article>n</article></nav>") == ([], False)
    assert page_text.read_blocks("<div class=related><article>teaser</article></div><p>body</p>") == (["body"], False)


def test_articles_keep_what_near_copies_share():
    shared = ["A paragraph that all copies of the article hold", "And one more of the same kind"]
    pages = [[*shared, f"Changed on day {i}"] for i in range(6)] + [[f"Other story number {i} of this host"] for i in range(3)]
    assert page_text.unique_text(pages, [True] * 9) == [" ".join(p) for p in pages]


def test_common_phrases_stay_in_sentences():
    pages = [["Read all about it here today", f"Story{i} says that at the end of the day it rained{i}"] for i in range(5)]
    assert page_text.unique_text(pages, [False] * 5) == [p[1] for p in pages]


def test_repeated_tokens_equal_a_plain_search():
    r = random.Random(3)
    streams = [np.array([r.randrange(4) for _ in range(r.randint(0, 30))], np.int64) for _ in range(8)]
    runs = {}
    for s in streams:
        for i in range(len(s) - 2):
            runs.setdefault(tuple(s[i:i + 3]), set()).add(s.tobytes())
    for s, got in zip(streams, page_text.repeated_tokens(streams, 3, 4)):
        want = {i + k for i in range(len(s) - 2) if len(runs[tuple(s[i:i + 3])]) >= 4 for k in range(3)}
        assert set(np.flatnonzero(got)) == want


def test_licenses_by_ordered_rules(spark, nothing):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software. The above copyright notice and this "
           "permission notice shall be included in all copies. THE SOFTWARE IS PROVIDED \"AS IS\". In no event shall the authors be liable.")
    texts = [mit, "Text. Licensed under the Apache License, Version 2.0. More.", "No such thing.", None,
             "This work is licensed under the GNU General Public License, version 3."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.licenses for r in license_rules.find_licenses(df).collect()} == {0: ["MIT"], 1: ["Apache-2.0"], 2: [], 3: [], 4: ["GPL-3.0"]}
    assert license_rules.find_licenses(nothing).count() == 0


# Standard notices, shortened, with made-up authors.
GNU = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {} as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY. See the GNU {} for more details.
 */"""
AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY WARRANTIES ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER BE LIABLE."""
BSD = """Copyright (c) 2020, A. Author
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
{} Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
{} Redistributions in binary form must reproduce the above copyright notice.
"""
NOTICES = [
    ("/*\n" + GNU.format("General Public License", "2", "General Public License"), ["GPL-2.0-or-later"]),
    ("/*\n" + GNU.format("General Public License", "3", "General Public License"), ["GPL-3.0-or-later"]),
    ("/*\n" + GNU.format("Lesser General Public License", "2.1", "Lesser General Public License"), ["LGPL-2.x"]),
    ("/*\n" + GNU.format("Affero General Public License", "3", "Affero General Public License"), ["AGPL-3.0"]),
    ("""/*
 * Copyright (c) 2020 A. Author
 *
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, subject to the following conditions:
 *
 * The above copyright notice and this permission notice shall be included in all
 * copies or substantial portions of the Software.
 *
 * THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. IN NO EVENT SHALL
 * THE AUTHORS BE LIABLE FOR ANY CLAIM.
 */""", ["MIT"]),
    ("""# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS.""", ["Apache-2.0"]),
    ("""// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at http://mozilla.org/MPL/2.0/.""", ["MPL-2.0"]),
    ("""Copyright 2020 A. Author
Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted.""", ["ISC"]),
    (BSD.format("1.", "2.") + AS_IS, ["BSD-2-Clause"]),
    (BSD.format("*", "*") + """* Neither the name of the copyright holder nor the names of its
  contributors may be used to endorse products. """ + AS_IS, ["BSD-3-Clause"]),
    ("// SPDX-License-Identifier: Apache-2.0\nint x;", ["Apache-2.0"]),
    ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note OR MIT) */", ["GPL-2.0-only", "MIT"]),
]


def test_standard_license_notices(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(NOTICES)], "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in license_rules.find_licenses(df).collect()}
    assert got == {i: names for i, (_, names) in enumerate(NOTICES)}
