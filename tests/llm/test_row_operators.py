"""Operators that work row by row, against plain versions of the same definitions."""

from __future__ import annotations

import math
import re
import time
import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from text_samples import no_documents, odd_documents, odd_texts, prose

from turnstile.llm import license_scan, line_rules, main_text, masked_lm, packing, tokens
from turnstile.llm.dom import Page
from turnstile.llm.queries import tokenizer_json
from turnstile.llm.sample_pages import PageWriter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json(name))


def table_texts(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")


def test_token_counts_equal_the_tokenizer(spark, small):
    plain = tokenizer("byte_bpe_50k.json")
    for docs in (odd_documents(spark), table_texts(spark, small)):
        given = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
        counts = [len(e.ids) for e in plain.encode_batch([t for _, t in given], add_special_tokens=False)]
        expected = [(i, len(t.encode()), n, n > 1024) for (i, t), n in zip(given, counts, strict=True)]
        found = rows(tokens.count_tokens(docs, tokenizer_json("byte_bpe_50k.json")), "doc_id", "n_bytes", "n_tokens", "over_limit")
        assert found == sorted(expected, key=repr)


def test_prefix_counts_answer_budgets():
    plain, memo = tokenizer("byte_bpe_50k.json"), tokens.Memo(tokenizer_json("byte_bpe_50k.json"), True)
    text = "It wasn't 12,345 — naïve words\n\n  and   spaces. " * 3
    counts = tokens.PrefixCounts(text, memo)
    for end in range(len(text) + 1):
        if end == len(text) or text[end - 1 : end + 1].strip() == text[end - 1 : end].strip() != "":  # the end of a word
            assert counts.at(end) == len(plain.encode(text[:end], add_special_tokens=False).ids)
    kept = counts.fit(10)
    assert len(plain.encode(text[:kept], add_special_tokens=False).ids) <= 10 < counts.total


@pytest.mark.parametrize("made", [True, False])
def test_packing_is_an_exact_round_trip(spark, small, made):
    docs = odd_documents(spark) if made else table_texts(spark, small)
    plain = tokenizer("word_bpe_49k.json")
    expected = Counter()
    whole = {}
    for r in docs.select("doc_id", "text").collect():
        ids = [*plain.encode(r.text or "", add_special_tokens=False).ids, 1]
        expected[r.doc_id] += len(ids)
        whole.setdefault(r.doc_id, set()).add(tuple(ids))
    pieces = packing.pack(docs, tokenizer_json("word_bpe_49k.json")).collect()
    assert sum(p.length for p in pieces) == sum(expected.values())
    by_sequence = defaultdict(list)
    for p in pieces:
        parts = [ids[p.start : p.start + p.length] for ids in whole[p.doc_id] if len(ids) == p.doc_tokens]
        assert p.ids_crc32 in {zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part)) for part in parts}
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    found = Counter()
    for p in pieces:
        found[p.doc_id] += p.length
    assert found == expected


def test_packing_pads_little(spark, medium):
    pieces = packing.pack(table_texts(spark, medium).coalesce(1), tokenizer_json("word_bpe_49k.json"))
    sizes = [r[0] for r in pieces.groupBy("sequence_id").agg({"length": "sum"}).select("sum(length)").collect()]
    padding = sum(0 if n & (n - 1) == 0 else 2048 - n for n in sizes)
    assert padding < 0.01 * sum(sizes)


def line_measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if times[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_line_rules_measure_whole_texts(spark, small):
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    for docs in (odd_documents(spark), table_texts(spark, small)):
        judged = line_rules.apply_line_rules(docs)
        expected = [(r.doc_id, *line_measures(r.text)) for r in docs.select("doc_id", "text").collect()]
        assert rows(judged, *names) == sorted(expected, key=repr)
        assert judged.where("base_failed AND kept").count() == 0


def test_furniture_lines_go_and_prose_stays(spark):
    clean = prose(5, 150)
    text = f"Skip to main content\n{clean}\nThis site uses cookies"
    kept = line_rules.apply_line_rules(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert kept.kept and kept.clean_text == clean


@pytest.mark.parametrize(
    "junk",
    [
        "About us | Contact us | Our team | Press office | Job offers",
        "Home page > All news > Local news > River news",
        "BUY THIS NOW AND SAVE A LOT OF MONEY TODAY",
        "About us\nContact us\nOur team\nPress office",
    ],
)
def test_menus_and_shouted_lines_go(spark, junk):
    before, after = f"A Short Headline\n{prose(5, 150)}", "The FBI said: read and/or write | then 安全 NBA.\n安全 NBA"
    clean = f"{before}\n{after}"
    texts = [(1, f"{before}\n{junk}\n{after}"), (2, "\n".join(line + f"\n{junk} {i}" for i, line in enumerate([junk] * 30)))]
    kept = line_rules.apply_line_rules(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.kept for r in kept] == [True, False] and kept[0].clean_text == clean


def license_places(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = []
    for phrase, label in license_scan.BASE_PHRASES.items():
        part = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(part)] == part]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_license_phrases_are_found_everywhere(spark, small):
    for docs in (odd_documents(spark), table_texts(spark, small)):
        found = license_scan.scan_licenses(docs)
        expected = [(r.doc_id, *license_places(r.text)) for r in docs.select("doc_id", "text").collect()]
        assert rows(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == sorted(expected, key=repr)


def test_license_notices_with_edited_words(spark):
    # Made-up notices, each with the labels it should get.
    long_gpl = "under the terms of the GNU General Public License as published by the Free Software Foundation; either version {} of the License"
    notices = [
        ("permission is hereby granted free of any charge to any person obtaining a copy of this software", "mit"),
        ("permission is hereby granted to any person of good will obtaining some copy of software", ""),
        ("Licensed under the Apache License 2.0", "apache-2.0"),
        ("Licensed under the Apache License, Version 1.1", ""),
        ("the public license version 2.0", ""),
        (long_gpl.format(3), "gpl,gpl-3.0"),
        (long_gpl.format(2), "gpl,gpl-2.0"),
        (long_gpl.format("two"), "gpl"),
        ("GNU General Public License, either version 3", "gpl,gpl-3.0"),
        ("GNU Lesser General Public License version 3", "gpl,lgpl"),
        ("licensed under CC BY-SA 4.0", "cc-by,cc-by-sa-4.0"),
        ("Creative Commons Attribution-NonCommercial 4.0 International License", "cc-by-nc-4.0"),
        ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", ""),
        ("a person of the public domain with or without a license of this software", ""),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(notices)], "doc_id long, text string")
    found = {row.doc_id: row for row in license_scan.scan_licenses(docs).collect()}
    assert [(text, found[i].labels) for i, (text, _) in enumerate(notices)] == notices
    assert found[0].base_labels == "" and found[0].score == 1 - 1 / 16 and found[1].score == 0 and found[6].score == 1


def test_license_notices_in_a_very_long_text(spark):
    """Time grows with the length of a text, and every one of many notices counts."""
    text = "all rights reserved licensed under the apache license version 2 0 and " * 100_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.monotonic()
    found = license_scan.scan_licenses(docs).first()
    assert (found.n_words, found.n_base, found.last_word, found.labels) == (1_200_000, 100_000, 1_199_988, "apache-2.0,reserved")
    assert time.monotonic() - start < 60


def test_main_text_of_a_page(spark):
    html = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
    <nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>
    <article><h1>Boats &amp; tides</h1><p>The first   boats came in <b>at dawn</b>, and the harbour filled quickly.</p>
    <p>By noon caf&eacute;s along the quay had sold out of bread, coffee and most of their fish.</p></article>
    <section class="comments"><h3>Comments</h3><div class="comment"><p>Nice read, thanks.</p></div></section>
    <footer>Copyright 2024</footer></body></html>"""
    pages = [(1, "u", html), (2, "u", None), (3, None, ""), (4, "u", "<div"), (None, "u", "<script>x")]
    found = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[1] == (
        "Boats & tides\nThe first boats came in at dawn, and the harbour filled quickly.\n"
        "By noon cafés along the quay had sold out of bread, coffee and most of their fish."
    )
    assert [texts[i] for i in (2, 3, 4, None)] == [""] * 4
    assert all(r.n_chars == len(r.text) for r in found.collect())


RIVER = "<p>" + "The river rose by two metres in the night and the old bridge was closed. " * 4 + "</p><p>A short second paragraph.</p>"
MENU = '<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>'


@pytest.mark.parametrize(
    "page",
    [
        f'<article><header class="entry-header"><h1>Flood</h1></header>{RIVER}</article><footer><p>Contact</p></footer>',
        f'<div class="story more"><h1>Flood</h1>{RIVER}</div><footer><p>Contact</p></footer>',
        f"<h1>Flood</h1><article>{RIVER}</article><footer><p>Contact</p></footer>",
        f"<h1>Flood</h1>{RIVER}<footer><p>Contact</p></footer>",
        f"<article><h1>Flood</h1>{RIVER}</article><div>Contact the office, Example Press 2024</div>",
        f'<article><h1>Flood</h1>{RIVER}</article><div class="more"><h3>Contact</h3><ul><li><a href="/1">Other</a></li></ul></div>',
    ],
)
def test_main_text_in_unusual_layouts(page):
    text = main_text.main_texts([f"<body>{MENU}{page}</body>"], main_text.trained_trees())[0]
    assert text.startswith("Flood\nThe river rose") and text.endswith("A short second paragraph.")


def test_main_text_of_pages_the_model_has_not_seen():
    htmls = [PageWriter(seed).page() for seed in range(100_000, 100_300)]
    found, right = main_text.main_texts(htmls, main_text.trained_trees()), 0
    for html, text in zip(htmls, found, strict=True):
        page = Page(html)
        kept = [block.tag == "page" or block.attributes.endswith(" keep") for block in page.blocks]
        right += text == "\n".join(line for i, line in page.lines if kept[i])
    assert right >= 0.87 * len(htmls)


@pytest.mark.parametrize("html", ["<b>" * 80_000 + "<div>" * 50_000, "<a " * 200_000, "<p><table><td>" + "<b>" * 80_000 + "<div>" * 50_000])
def test_unclosed_tags_take_linear_time(html):
    trees, start = main_text.trained_trees(), time.monotonic()
    assert main_text.main_texts([html + "end"], trees) in (["end"], [""])
    assert time.monotonic() - start < 30


def test_language_model_prefers_words_in_their_usual_order(spark):
    r = Random(0)
    parts = (["the", "a", "one"], ["old", "small", "red"], ["boat", "house", "dog"], ["sees", "finds", "likes"])
    texts = [" ".join(r.choice(parts[i % 4]) for i in range(200)) for _ in range(200)]
    mixed = texts[0].split()
    r.shuffle(mixed)
    docs = spark.createDataFrame([*enumerate(texts), (-1, " ".join(mixed))], "doc_id long, text string")
    found = {row.doc_id: row.mean_log_likelihood for row in masked_lm.score_texts(docs).where("doc_id <= 0").collect()}
    assert found[0] > found[-1] + 1


@pytest.mark.parametrize("common", [masked_lm.COMMON, 200])
def test_language_model_tells_rare_words_of_one_ending_apart(spark, monkeypatch, common):
    monkeypatch.setattr(masked_lm, "COMMON", common)
    # Made-up words: 200 frequent ones, and others that share the ending "zz".
    usual = " ".join(f"w{i % 200}" for i in range(600))
    texts = [usual + " " + " ".join(["fizz"] * 2 + ["buzz"]) for _ in range(20)]
    ends = [(-1, "fizz buzz fizz"), (-2, "qzz\u00a0BUZZ fizz")]
    docs = spark.createDataFrame([*enumerate(texts), *ends], "doc_id long, text string")
    found = {row.doc_id: row for row in masked_lm.score_texts(docs).where("doc_id < 0").collect()}
    assert {row.n_words for row in found.values()} == {3}
    # The classes are the same, so the scores differ by the counts of "fizz" (43 in all) and "qzz" (1) alone.
    assert found[-1].log_likelihood - found[-2].log_likelihood == pytest.approx(math.log(43 / 1), abs=1e-4)


def test_endings_are_numbered_alike_inside_and_outside_of_tasks(spark):
    words = ["a", "é", "ab", "naïve", "日本語", "x\U0001f600", "\U0001f600"]
    counts = masked_lm.word_counts(spark.createDataFrame([(" ".join(words),)], "text string")).collect()
    assert {row.word: row.ending for row in counts} == {word: masked_lm.Vocabulary.ending(word) for word in words}


def test_language_model_learns_from_every_word_once(spark, monkeypatch):
    side, hidden = bytes(masked_lm.SIDE), []
    texts = [side + bytes(range(start, start + n)) + side for start, n in ((1, 9), (10, 0), (10, 1), (11, 30))]

    def in_this_process(df, run, schema):
        return spark.createDataFrame(pa.Table.from_batches(run(iter(df.toArrow().to_batches()))))

    monkeypatch.setattr(masked_lm, "map_batches", in_this_process)
    monkeypatch.setattr(masked_lm.Network, "learn", lambda self, classes, at: hidden.extend(classes[at].tolist()))
    masked_lm.train(spark.createDataFrame([(bytearray(text),) for text in texts], "classes binary"))
    assert sorted(hidden) == list(range(1, 41))


def test_language_model_handles_odd_rows(spark):
    found = masked_lm.score_texts(odd_documents(spark)).collect()
    assert len(found) == len(odd_texts())
    assert all((r.mean_log_likelihood is None) == (r.n_words == 0) and r.log_likelihood <= 0 for r in found)


def test_empty_tables_give_empty_results(spark):
    none = no_documents(spark)
    assert tokens.count_tokens(none, tokenizer_json("byte_bpe_50k.json")).count() == 0
    assert packing.pack(none, tokenizer_json("word_bpe_49k.json")).count() == 0
    assert line_rules.apply_line_rules(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    assert masked_lm.score_texts(none).count() == 0
