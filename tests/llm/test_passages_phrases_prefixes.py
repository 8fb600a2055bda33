"""Repeated passages, collocations and conversation prefixes against plain readings, on made-up texts."""
import hashlib
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarterlake.llm import phrase_mining, prefix_trie, quality_rules, repeated_passages
from quarterlake.llm.repeated_passages import LENGTH

SCHEMA = "doc_id long, text string, lang string, source string, anchor string, bucket string"


def frame(spark, texts):
    langs = ["en", None, "und"]
    return spark.createDataFrame([(i, t, langs[i % 3], "s", "clash", "clash") for i, t in texts], SCHEMA)


def plain_removal(rows):
    owner, out = {}, {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - LENGTH + 1):
            if owner.setdefault(data[at:at + LENGTH], doc_id) != doc_id:
                gone[at:at + LENGTH] = b"\1" * LENGTH
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc_id] = len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)
    return out


@pytest.mark.parametrize("crowd", [repeated_passages._CROWD, 1])
def test_passages_of_earlier_documents_go(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "_CROWD", crowd)
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcé") for _ in range(r.randint(1, 9)))
    passages = [" ".join(word() for _ in range(n)) for n in (8, 12, 15, 40, 200)] + ["x" * 700, "ab" * 300]
    texts = []
    for _ in range(80):
        parts = [r.choice(passages)[r.randint(0, 9):] if r.random() < 0.5 else " ".join(word() for _ in range(r.randint(0, 30))) for _ in range(4)]
        texts.append("".join(parts))
    rows = list(enumerate(texts + [None, "", "short", "y" * LENGTH, "y" * LENGTH, texts[0]]))
    got = repeated_passages.without_repeats(frame(spark, rows)).collect()
    assert {x.doc_id: (x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in got} == plain_removal(rows)
    assert repeated_passages.without_repeats(frame(spark, rows).limit(0)).count() == 0


def plain_collocations(rows, support, top):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        inner = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= frequent[p[i:i + k]]}
        ranked = []
        for p in frequent.keys() - inner:
            a = f[p]
            score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, n[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)}
    return out


@pytest.mark.parametrize("shard_bytes", [1, 5000, 1 << 25])
def test_collocations_equal_a_full_count(spark, shard_bytes):
    r = random.Random(4)
    words = ["New", "York", "of", "the", "Été", "a-b", "x", "y\tz"] + [f"w{i}" for i in range(20)]
    texts = [r.choice([" ", ", ", "  "]).join(r.choice(words) if r.random() < 0.7 else "new YORK city hall of fame" for _ in range(r.randint(0, 40))) for _ in range(150)]
    docs = frame(spark, list(enumerate(texts + [None, "", ".;!", "one"]))).repartition(5)
    got = phrase_mining.collocations(docs, support=5, top=30, shard_bytes=shard_bytes)
    assert {tuple(x) for x in got.collect()} == plain_collocations([(x.lang, x.text) for x in docs.collect()], 5, 30)
    assert phrase_mining.collocations(docs.limit(0)).count() == 0


def test_counting_phrases_takes_few_bytes_per_word():
    texts = pa.array(["one two three four five six seven eight nine ten " * 100] * 5000, pa.large_string())
    tracemalloc.start()
    _, times = phrase_mining._distinct(texts, 2, lambda _, hashes: np.ones(len(hashes), dtype=bool))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert times.sum() == 5000 * 999
    assert peak < 45 * 5_000_000


def test_counts_of_words_and_their_total(spark):
    docs = spark.createDataFrame([(None, f"w{i} v{i % 50} made up") for i in range(2000)], "lang string, text string").coalesce(1)
    counts = phrase_mining._hashed_counts(docs.select(F.lit("und").alias("lang"), "text"), 1, 40, None, 1 << 20)
    rows = counts.collect()
    assert sorted(r.f for r in rows if r.hash is not None) == [40] * 50 + [2000, 2000]
    assert sum(r.f for r in rows if r.hash is None) == 8000


def test_spelling_phrases_takes_apart_a_few_texts_at_a_time():
    texts = pa.array(["a few words that come again and again " * 100] * 6000, pa.large_string())
    tracemalloc.start()
    got = {p: f for _, phrases, counts in phrase_mining._spelled(texts, lambda _, h: np.ones(len(h), dtype=bool))
           for p, f in zip(phrases.to_pylist(), counts.tolist())}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got["a"] == 600_000 and got["again and again"] == 600_000 and got["again a"] == 594_000
    assert peak < 5 * len(texts[0].as_py()) * len(texts)


@pytest.mark.parametrize("width", [1, 2, 6])
def test_prefix_nodes_equal_a_plain_trie(spark, width):
    r = random.Random(5)
    turns = [(c, t, r.choice(["user", None]), r.choice(["hi", "yes", "", None, "no"])) for c in range(60) for t in range(r.randint(0, 9))]
    turns += [(70, None, "user", "first"), (70, 0, "user", "second"), (71, 0, "user", "first")]
    silent = [80, 81]
    talks = defaultdict(list, {c: [] for c in silent})
    for c, t, role, text in sorted(turns, key=lambda x: (x[0], x[1] is not None, x[1] or 0)):
        talks[c].append((role or "", text or ""))
    members = defaultdict(list)
    for c, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(c)
    want = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        want[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
            sum(all(len(talks[c]) == len(n) for c in members[n]) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest() if ends else None)
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    rows = prefix_trie.lay_out(prefix_trie.identify_turns(df), ids, width)
    nodes = prefix_trie.prefix_nodes(rows).join(prefix_trie.ending_digests(prefix_trie.endings(rows)), "key", "left")
    got = {(n.conv_id, n.depth): (n.parent_conv_id, n.n_convs, n.n_children, n.n_leaves, n.saved_chars, n.digest) for n in nodes.collect()}
    assert got == want
    nothing = prefix_trie.lay_out(prefix_trie.identify_turns(df.limit(0)))
    assert prefix_trie.prefix_nodes(nothing).count() == 0


def test_good_documents_keep_their_columns(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    docs = frame(spark, [(1, prose), (1, "#"), (2, prose), (3, None)]).withColumn("kept", F.lit("clash"))
    kept = quality_rules.good_documents(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]
