"""Corpus operators against brute force on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from healthsync.llm import (exact_dedup, html_text, licenses, mixing, near_dedup, packing, quality_rules, repeated_spans,
                            toxicity, url_rules)

SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def words(rng, n, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(n))


def made_up_texts():
    """Long, copied, nearly copied, blank and odd texts, made up for the tests."""
    rng = random.Random(3)
    base, passage = words(rng, 300), words(rng, 120)
    edited = base.split()
    edited[50], edited[200] = "other", "words"
    texts = [base, base, base.upper() + ".", " ".join(edited), f"{words(rng, 80)}\n{passage}\n{words(rng, 60)}",
             f"{passage} {words(rng, 90)}", f"{words(rng, 40)} {passage} é {passage}", None, "", "", " \n\t ", "one", "a b c",
             "aa " * 600, words(rng, 30_000), "x" * 3000, "éß漢 " * 300]
    return texts + [words(rng, rng.randrange(1, 400)) for _ in range(20)]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with repeated rows, a repeated id, a null id, nulls in all columns and a column named like an output."""
    rows = [(i, t, ["en", "de", None][i % 3], ["a", None, "b"][i % 3], "mine") for i, t in enumerate(made_up_texts())]
    rows += [rows[0], (1, "another text with the id of the second", "en", "a", None), (None, rows[4][1], None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_keep_the_largest_id_once(docs, empty):
    rows = exact_dedup.exact_duplicates(docs, carry={"text": F.coalesce("text", F.lit(""))}).collect()
    assert len(rows) == docs.count()
    groups = {}
    for row in rows:
        groups.setdefault(row["text"], []).append(row)
    for group in groups.values():
        largest = max((r["doc_id"] for r in group if r["doc_id"] is not None), default=None)
        assert {r["keep_id"] for r in group} == {largest} and {r["group_size"] for r in group} == {len(group)}
        assert [r["doc_id"] for r in group if r["kept"]] == [largest]
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_quality_measures_match_plain_counts(docs, empty):
    measured = quality_rules.measure(docs.select("doc_id", "text", F.col("text").alias("whole")), ["whole"]).collect()
    for row in measured:
        text = row["whole"] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(found, found[1:], found[2:]))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (
            len(found), sum(map(len, found)), len(covered), len(lines) - len(set(lines)))
    judged = quality_rules.judge_quality(docs).collect()
    assert len(judged) == docs.count()
    assert not any(r["kept"] for r in judged if r["n_words"] < 50)
    assert quality_rules.judge_quality(empty).count() == 0


def test_documents_far_above_their_source_fail(spark):
    rng = random.Random(5)
    rows = [(i, words(rng, 100), "en", "a", None) for i in range(300)]
    rows.append((300, " ".join(w + "###" for w in words(rng, 100).split()), "en", "a", None))
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, SCHEMA))
    assert [r["doc_id"] for r in judged.filter("not kept").collect()] == [300]


@pytest.mark.parametrize("n", [100, 400])
def test_junk_in_a_tenth_of_a_source_fails(spark, n):
    rng = random.Random(12)
    rows = [(i, " ".join(w + "###" * (i % 10 == 0) for w in words(rng, 100).split()), "en", "a", None) for i in range(n)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r["doc_id"] for r in judged.filter("not kept").collect()) == list(range(0, n, 10))


def test_limits_follow_their_source(spark):
    """Symbols are usual in one source and rare in the other, where a few of them are no junk yet."""
    rng = random.Random(14)
    code = lambda: " ".join(w + "#" * (rng.random() < 0.5) for w in words(rng, rng.randrange(80, 300)).split())
    rows = [(i, code(), "en", "code", None) for i in range(1000)]
    rows += [(1000 + i, words(rng, rng.randrange(80, 300)), "en", "prose", None) for i in range(1000)]
    rows += [(2000, code(), "en", "prose", None), (2001, words(rng, 100) + " #1 #2", "en", "prose", None)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, SCHEMA))
    assert [r["doc_id"] for r in judged.filter("not kept").collect()] == [2000]


def test_sources_that_differ_do_not_raise_each_others_limits(spark):
    """The median document of the language is prose and the upper quartile code."""
    rng = random.Random(15)
    code = lambda: " ".join(w + "#" * (rng.random() < 0.5) for w in words(rng, 100).split())
    rows = [(i, code(), "en", "code", None) for i in range(450)]
    rows += [(450 + i, words(rng, 100), "en", "prose", None) for i in range(550)] + [(1000, code(), "en", "prose", None)]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, SCHEMA))
    assert [r["doc_id"] for r in judged.filter("not kept").collect()] == [1000]


def removed(texts, span):
    often = Counter(t[i:i + span] for t in texts for i in range(len(t) - span + 1))
    out = []
    for text in texts:
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - span + 1):
            gone[i:i + span] |= often[text[i:i + span]] > 1
        out.append((len(text), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()),
                    hashlib.sha256(np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()).hexdigest()))
    return Counter(out)


@pytest.mark.parametrize("most_runs", [repeated_spans.MAX_RUNS, 1])
def test_repeated_spans_match_brute_force(docs, empty, monkeypatch, most_runs):
    """With one run per suffix array at most, all differing runs take the way for large groups."""
    monkeypatch.setattr(repeated_spans, "MAX_RUNS", most_runs)
    rows = repeated_spans.remove_repeated_spans(docs).collect()
    found = Counter((r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in rows)
    assert found == removed([(r["text"] or "").encode() for r in docs.collect()], repeated_spans.SPAN)
    assert repeated_spans.remove_repeated_spans(empty).count() == 0


def test_near_duplicates(docs, empty):
    rows = near_dedup.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    classes = {}
    for row in rows:
        classes.setdefault((row["class_id"], row["class_size"]), []).append(row)
    # The first text, its repeated row, its copy, its upper-case form and its edited form.
    assert [(c, n) for c, n in classes if n > 2] == [(0, 5)]
    assert sorted(r["doc_id"] for r in classes[0, 5]) == [0, 0, 1, 2, 3]
    assert all(sum(r["kept"] for r in group) == 1 for (_, size), group in classes.items() if size > 1)
    assert near_dedup.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("block", [near_dedup.BLOCK_TEXTS, 7])
def test_versions_that_resemble_only_their_original_join_its_class(spark, monkeypatch, block):
    """Each version has another passage replaced, so it aligns with the original but with few other versions."""
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", block)
    rng = random.Random(9)
    original = words(rng, 400).split()
    texts = [original]
    for i in range(60):
        start = rng.randrange(340)
        texts.append(original[:start] + words(rng, 60).split() + original[start + 60:])
    rows = [(i, " ".join(t), None, None, None) for i, t in enumerate(texts)]
    hashed = [near_dedup.order_minhash(near_dedup.word_hashes(r[1])) for r in rows]
    agreeing = {i for i, h in enumerate(hashed) if i and (h == hashed[0]).any()}
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(agreeing) > 40 and {found[i] for i in agreeing} == {0}


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            row[j], before = (before + 1 if x == y else max(row[j], row[j - 1])), row[j]
    return row[-1]


def test_banded_alignment_matches_full_alignment():
    rng = random.Random(1)
    for _ in range(300):
        a = [rng.randrange(rng.choice([3, 50])) for _ in range(rng.randint(1, 60))]
        b = list(a)
        for _ in range(rng.randint(0, 12)):
            at = rng.randrange(len(b) + 1)
            b[at:at + rng.randrange(2)] = [rng.randrange(50)] * rng.randrange(2)
        share = longest_common(a, b) / max(len(a), len(b))
        found = near_dedup.aligned_share(np.array(a, dtype="u4"), np.array(b, dtype="u4"))
        assert found == pytest.approx(share) if share >= 0.8 else found < 0.8


def test_components(spark):
    links = [(1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (9, 8), (8, 7), (11, 11)]
    found = near_dedup.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 8: 7, 9: 7}


def test_packing_round_trip(docs, empty):
    pieces = packing.pack_documents(docs.select("text", F.monotonically_increasing_id().alias("doc_id")).cache()).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for group in by_doc.values():
        at = 0
        for p in sorted(group, key=lambda p: p["start"]):
            assert p["start"] == at and len(p["ids"]) == 4 * p["length"]
            at += p["length"]
        assert at == group[0]["doc_tokens"]
    for group in by_sequence.values():
        at = 0
        for p in sorted(group, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 2048 and (at == 2048 or at & at - 1 == 0)
    tokenizer = packing.WordIds(packing.tokenizer_json()).tokenizer
    expected = Counter(np.array(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1], dtype="<u4").tobytes()
                       for r in docs.collect())
    assert expected == Counter(b"".join(p["ids"] for p in sorted(g, key=lambda p: p["start"])) for g in by_doc.values())
    assert packing.pack_documents(empty).count() == 0


def test_word_cache_gives_the_tokenizers_ids():
    ids = packing.WordIds(packing.tokenizer_json())
    for text in ["It's Foo's, x’s!", "a\x1cb\x85c d", "<|endoftext|> É é ǅ İ ß", "  A,b.C;  \n\n12a3 Don't.,", "漢字、カナ ABC."]:
        assert np.frombuffer(ids.text(text), "<u4").tolist() == ids.tokenizer.encode(text, add_special_tokens=False).ids


def test_best_fill_is_the_best():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 4) for _ in range(rng.randint(0, 6))}
        room, sums = rng.randint(1, 60), {0}
        for length, count in counts.items():
            sums = {s + k * length for s in sums for k in range(count + 1)}
        chosen = packing.best_fill(counts, room)
        assert sum(chosen) == max(s for s in sums if s <= room)
        assert all(chosen.count(length) <= count for length, count in counts.items())


def test_mixing_meets_targets(spark, docs, empty):
    rng = random.Random(4)
    rows = [(i, words(rng, rng.randint(20, 60)), "en", s, None) for i, s in enumerate(["a"] * 1500 + ["b"] * 60 + [None] * 300)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).toPandas()
    mixed["source"] = mixed["doc_id"].map({r[0]: r[3] or "none" for r in rows})
    mixed["taken"] = mixed["size"] * mixed["copies"]
    by = mixed.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    total = by["size"].sum()
    assert by["target"].sum() == pytest.approx(total)
    assert by.loc["b", "target"] == 3 * by.loc["b", "size"] == by.loc["b", "taken"]  # capped; 5 and 1 share the rest
    assert by.loc["a", "target"] / 5 == pytest.approx(by.loc["none", "target"])
    assert ((by["taken"] - by["target"]).abs() <= 30).all() and mixed["copies"].max() <= 3
    again = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(5)).toPandas()
    assert mixed.set_index("doc_id")["copies"].equals(again.set_index("doc_id")["copies"].reindex(mixed["doc_id"]))
    assert mixing.mix_sources(docs).count() == docs.count()
    assert mixing.mix_sources(empty).count() == 0


def test_toxicity_finds_insults_in_held_out_texts(spark, docs, empty):
    """Mild insults planted in texts that are made up for the test."""
    rng = random.Random(6)
    insults = ["idiot", "worthless", "pathetic"]
    rows = []
    for i in range(600):
        text = words(rng, 60).split()
        if toxic := i % 5 == 0:
            text[rng.randrange(60)] = rng.choice(insults)
            text[rng.randrange(60)] = rng.choice(insults)
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_from_labels(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table, model).filter(toxicity.held_out()).collect()
    assert len(scored) > 100
    assert sum((r["score"] >= toxicity.THRESHOLD) != bool(r["toxic"]) for r in scored) <= 0.03 * len(scored)
    odd = toxicity.score_toxicity(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    assert toxicity.score_toxicity(empty, toxicity.train_toxicity(table.limit(0))).count() == 0


def test_toxicity_finds_fifty_different_insults(spark):
    """Insults made up for the test: each is in few of the documents to learn from."""
    rng = random.Random(21)
    insults = ["".join(rng.choice("bcdfgklmprstvz") + rng.choice("aeiou") for _ in range(4)) for _ in range(50)]
    rows = []
    for i in range(3000):
        text = words(rng, 40).split()
        if toxic := i % 5 == 0:
            text.insert(rng.randrange(40), insults[i // 5 % 50])
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_from_labels(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(table, model).filter(toxicity.held_out()).collect()
    found = [r["score"] >= toxicity.THRESHOLD for r in scored if r["toxic"]]
    alarms = [r["score"] >= toxicity.THRESHOLD for r in scored if not r["toxic"]]
    assert sum(found) >= 0.9 * len(found) and sum(alarms) <= 0.02 * len(alarms)


def test_toxicity_learns_from_texts_that_begin_alike(spark):
    """All texts share a header; the insult is planted in texts that are made up for the test."""
    rng = random.Random(10)
    header = "Example forum, archive of all posts of the year. "
    rows = [(header + words(rng, 30) + (" you idiot" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "text string, toxic int")
    scored = toxicity.score_toxicity(table, toxicity.train_toxicity(table)).collect()
    assert all((r["score"] >= toxicity.THRESHOLD) == bool(r["toxic"]) for r in scored)


def test_main_text(spark):
    page = """<html><head><title>T</title></head><body><header><p>Site, name</p></header><nav><a href="/">Home</a></nav>
      <div class="cookie-notice"><p>We use cookies, yes.</p></div>
      <div id="content"><h1>Caf&eacute;</h1><p>First, a   long<br>line &amp; more.<p>Second <b>bo</b>ld
      <script>var t = "</p>";</script><ul><li>x<li>y</ul><section id="comments"><p>I disagree, a lot.</p></section></div>
      <aside><p>Other, things</p></aside><form><p>Search</p></form><footer><p>End</p></footer></body></html>"""
    assert html_text.main_text(page) == "Café\n\nFirst, a long line & more.\n\nSecond bold\n\nx\n\ny"
    deep = "<div>" * 3000 + "<p>deep, text" + "</div>" * 3000
    rows = [(1, page, "mine"), (1, page, None), (None, None, None), (2, "", ""), (3, "just text", ""), (4, deep, ""), (5, "<p><", "")]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert [r["text"] for r in found[2:]] == ["", "", "just text", "deep, text", "<"]
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_main_text_keeps_paragraphs_and_headings_beside_the_article():
    lead, end = "A long lead, with commas, that opens the text. " * 3, "A long end, with commas, that closes the text. " * 3
    middle = [f"Paragraph {i}, of the text, " * 8 for i in range(9)]
    page = (f"<body><h1>Title</h1><p>{lead}</p><div>{''.join(f'<p>{m}</p>' for m in middle)}</div><p>{end}</p>"
            f"<p><a href='/'>{'Another page, ' * 9}</a></p></body>")
    assert html_text.main_text(page) == "\n\n".join(t.strip() for t in ["Title", lead, *middle, end])


@pytest.mark.parametrize("wrapper", ['class="content has-sidebar"', 'id="page-with-header"'])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_in_a_wrapper_named_after_its_layout(wrapper, tag):
    page = (f"<body><div {wrapper}><{tag}><p>First, a paragraph of the text.</p><p>Second, another one.</p></{tag}>"
            "<div class='sidebar'><p>Other, things</p></div></div></body>")
    assert html_text.main_text(page) == "First, a paragraph of the text.\n\nSecond, another one."


@pytest.mark.parametrize("wrap", ["{}", "<div><div>{}</div></div>"])
def test_main_text_without_an_article_keeps_what_stands_beside_the_paragraphs(wrap):
    paragraphs = [f"Paragraph {i}, of the text, and a little more of it." for i in range(9)]
    page = ("<body><nav><a href='/'>Home</a></nav><h1>Title</h1><p>By A. Writer</p>"
            + wrap.format(f"<div>{''.join(f'<p>{p}</p>' for p in paragraphs)}</div>")
            + "<p>A short end.</p><ul><li>x<li>y</ul><table><tr><td>1<td>2</table><section><h2>Last</h2><p>Fine.</p></section>"
              "<div class='advert'><p>Buy this, now.</p></div><p><a href='/b'>Another page</a></p></body>")
    assert html_text.main_text(page).split("\n\n") == [
        "Title", "By A. Writer", *paragraphs, "A short end.", "x", "y", "1 2", "Last", "Fine."]


@pytest.mark.parametrize("page, text", [
    ("<article><p>One, two, three.</p></article><article><p>Four.</p></article>", "One, two, three.\n\nFour."),
    ("<article><p data-a=it's class=b>If <math><mi>x</mi><mo>=</mo><mn>2</mn></math>, stop.</p></article>", "If x=2, stop."),
    ("<article><p title='a > b' data-c=\"it's\">Text</p></article>", "Text")])
def test_main_text_of_odd_markup(page, text):
    assert html_text.main_text(page) == text


def test_url_rules_match_a_search_over_all_rules(spark):
    rng = random.Random(7)
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
             ("com", "/de/", "block"), ("a.example.org", "/", "block"), ("example.org", "/es/x", "allow")]
    urls = [f"http{s}://{h}{p}" for s in ("", "s") for h in ("Example.org", "a.example.org", "b.a.example.org", "x.com", "org", "notexample.org", "com:80")
            for p in ("", "/", "/es/", "/es/x1?q=/", "/en/12#t", "/fr/a", "/de/", "?a", "/ES/")]
    urls = urls + rng.choices(urls, k=50) + [None, "", "example.org/es/", "://", "mailto:a@b.org"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    table = spark.createDataFrame([(h, p, v, h + p) for h, p, v in rules], "host string, path string, verdict string, rule string")
    found = {r["page_id"]: r for r in url_rules.judge_urls(pages, table).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path, host = re.match(r"[^?#]*", rest[len(host):])[0], host.lower()
        fitting = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fitting, default=(0, None, "allow"))
        assert (found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) == (host, path, rule, verdict)
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0


def test_licenses(spark, docs, empty):
    assert all(re.search(licenses.SIGNAL.removeprefix("(?i)"), name, re.I) for names in licenses.FAMILIES.values() for name in names)
    rng = random.Random(8)
    notices = {"MIT": "Released under the MIT License.", "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
               "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the same).", "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0."}
    rows = [(i, f"{words(rng, 60)}\n{text}\n{words(rng, 20)}", None, None, family) for i, (family, text) in enumerate(notices.items())]
    rows += [(10 + i, f"{words(rng, 60)}\nYou need a license to drive {words(rng, 5)}", None, None, None) for i in range(20)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["doc_id"]: r["families"] for r in found} == {r[0]: [r[4]] if r[4] else [] for r in rows}
    assert [r["notices"][0]["paragraph"] for r in found if r["families"]] == [1] * 4
    assert licenses.scan_licenses(docs).count() == docs.count()
    assert licenses.scan_licenses(empty).count() == 0


# The usual notices of source files as they are wrapped there.
WRAPPED = {
    "GPL-3.0": """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or
modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2
of the License, or (at your option) any later version.""",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:""",
    "MIT": """Permission is hereby granted, free of charge, to any person
obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction""",
    "Apache-2.0": """# Licensed under the Apache
# License, Version 2.0 (the "License"); you may not use this file
# except in compliance with the License.""",
}


def test_wrapped_license_notices(spark):
    """Each notice counts once, between lines of other text."""
    rng = random.Random(13)
    lines = lambda: "\n".join(words(rng, 12) for _ in range(5))
    rows = [(i, f"{lines()}\n{notice}\n{lines()}", None, None, None) for i, notice in enumerate(WRAPPED.values())]
    rows.append((9, f"{lines()}\nReleased under the MIT License.\nYou need a driving license.\n{lines()}", None, None, None))
    found = {r["doc_id"]: [n["family"] for n in r["notices"]] for r in licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {**{i: [family] for i, family in enumerate(WRAPPED)}, 9: ["MIT"]}
