"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, pages and captures below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridfleet.llm import (
    bpe, decontamination, exact_dedup, language, main_text, near_dedup, sharding, suffix_dedup, url_filter,
)
from gridfleet.llm.components import connected_components
from gridfleet.llm.revisits import resolve_revisits

SYLLABLES = "ka lo mi tu re sa no pe vi do gra ster ung ion".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `__wanted` string, digest string"


def sentence(seed: int, words: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(SYLLABLES, rng.integers(1, 4))) for _ in range(words)]


def texts() -> list[str | None]:
    base = sentence(1, 200)
    near = [" ".join(base[:k] + ["other"] + base[k + 1:]) for k in (20, 90, 150)]
    own = [" ".join(sentence(s, 60)) for s in range(2, 12)]
    passage = " ".join(sentence(99, 30))
    return [
        " ".join(base), *near, *own, own[0], own[0].upper(), own[1].replace(" ", " \n\t"), own[2] + " " + passage,
        passage + " " + own[3], passage, None, "", "   ", "one", "One", "two words", "!!! ???", "é" * 40, "a" * 5000,
        "a b " * 3000, "x\x00y\x1cz", "<|endoftext|> it's 42",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", 0, "clash", "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_shards_are_contiguous_gapless_and_near_equal(docs, none):
    rows = sorted(sharding.assign_shards(docs, 4).collect())
    assert [r.doc_id for r in rows] == list(range(len(texts())))
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    total, largest = sum(r.size for r in rows), max(r.size for r in rows)
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / 4) <= largest
    for r, text in zip(rows, texts()):
        raw = (text or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    assert sharding.assign_shards(none, 4).count() == 0


def test_written_shards_hold_every_document(spark, docs, tmp_path):
    sharding.write_shards(docs, 3, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).select("doc_id").distinct().count() == len(texts())


def test_exact_copies(docs, none):
    keys: dict[str, list[int]] = {}
    for i, t in enumerate(texts()):
        keys.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    expected = {i: (min(ids), len(ids)) for ids in keys.values() for i in ids}
    rows = exact_dedup.find_copies(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == expected and len(rows) == len(expected)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(keys)
    assert exact_dedup.find_copies(none).count() == 0


def test_one_row_of_each_text_stays_whatever_its_id(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (0, "b"), (None, "c"), (None, "c"), (None, "a"), (2, "d"), (None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clash"))
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [("a", 1), ("b", 0), ("c", None), ("d", 2), ("e", None)]


def test_summaries_never_miss_a_frequent_digest(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "HEAVY_SHARE", 10)
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
                                      .cast("binary").alias("digest")).repartition(7)
    assert [bytes(r.digest) for r in exact_dedup.frequent_digests(rows).collect()] == [b"hot"]


def test_near_copies_match_all_pairs(docs, none):
    sets = []
    for t in texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_dedup.find_near_copies(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert near_dedup.find_near_copies(none).count() == 0


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(500, 100 + i) for i in range(50)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in (*range(100, 150), 500)}


@pytest.mark.parametrize("common", [32, 1])
def test_repeated_passages_match_all_substrings(docs, none, monkeypatch, common):
    monkeypatch.setattr(suffix_dedup, "_SLICE", 900)
    monkeypatch.setattr(suffix_dedup, "SAMPLE", 2)
    monkeypatch.setattr(suffix_dedup, "COMMON", common)
    first: dict[bytes, int] = {}
    raw = [(t or "").encode() for t in texts()]
    n = suffix_dedup.LENGTH
    for i, b in enumerate(raw):
        for k in range(len(b) - n + 1):
            first.setdefault(b[k:k + n], i)
    rows = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs).collect()}
    for i, b in enumerate(raw):
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - n + 1):
            gone[k:k + n] |= first[b[k:k + n]] < i
        spans = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if b else 0
        kept = bytes(c for c, g in zip(b, gone) if not g)
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, bytes(rows[i].kept)) == (
            len(b), int(gone.sum()), spans, kept)
    assert suffix_dedup.remove_repeats(none).count() == 0


def test_a_common_passage_does_not_fill_a_part(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SAMPLE", 4)
    monkeypatch.setattr(suffix_dedup, "PART_BYTES", 1 << 14)
    passage = " ".join(sentence(99, 20))
    rows = [(i, " ".join([*sentence(1000 + i, 12), passage, *sentence(9000 + i, 12)])) for i in range(2000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    sizes = {}
    for part, pieces in suffix_dedup.deal_texts(texts).collect():
        kind, *row = suffix_dedup._unpack(pieces)
        if kind != "runs":
            sizes[part] = sizes.get(part, 0) + len(suffix_dedup._windows(kind, *row)[0])
    assert max(sizes.values()) < 4 * np.mean(list(sizes.values()))
    found = {r.doc for r in suffix_dedup.repeated_runs(texts).collect()}
    assert found == set(range(1, 2000))


@pytest.mark.parametrize("held", [200_000, 0], ids=["small", "large"])
@pytest.mark.parametrize("items", [
    [(1, " ".join(sentence(99, 30)).upper()), (20, "two, WORDS"), (3, None), (4, "...")], []])
def test_contamination_matches_all_windows(spark, docs, items, held, monkeypatch):
    """Also for a benchmark with more windows than a task holds."""
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", held)
    def words(t):
        return re.findall(r"[0-9a-z\x80-\U0010ffff]+", "".join(c.lower() if c.isascii() else c for c in t or ""))

    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows: dict[tuple[str, ...], set[int]] = {}
    for item, t in items:
        w = words(t)
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    rows = {r.doc_id: r for r in decontamination.find_benchmark_text(docs, benchmark).collect()}
    for i, t in enumerate(texts()):
        w, hit, ids = words(t), set(), set()
        for at in range(len(w)):
            for size in {len(k) for k in windows}:
                found = windows.get(tuple(w[at:at + size]), set())
                if found and at + size <= len(w):
                    hit |= set(range(at, at + size))
                    ids |= found
        assert (rows[i].n_words, rows[i].n_hit, set(rows[i]["items"])) == (len(w), len(hit), ids)
        assert {k for s in rows[i].spans for k in range(s["first"], s["last"] + 1)} == hit
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(r.n_hit == 0 for r in rows.values())


def test_bpe_equals_the_tokenizer_library(spark, docs, none):
    tokenizers = pytest.importorskip("tokenizers")
    exact = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    vocabulary = bpe.load_vocabulary(spark)
    encoded = bpe.encode_documents(docs, vocabulary)
    rows = {r.doc_id: r for r in encoded.collect()}
    for i, t in enumerate(texts()):
        ids = exact.encode(t or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].packed_ids, "<u4").tolist() == ids
        assert rows[i].decoded == exact.decode(ids, skip_special_tokens=False)
    assert dict(bpe.decode_documents(encoded, vocabulary).collect()) == {i: r.decoded for i, r in rows.items()}
    assert bpe.encode_documents(none, vocabulary).count() == 0


def test_languages_of_unseen_documents(spark, sf001):
    rows = language.document_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark, docs, none):
    model = language.fit_languages(docs)
    rows = {r.doc_id: r for r in language.predict_languages(docs, model).collect()}
    for i, t in enumerate(texts()):
        assert (rows[i].lang_pred == "und") == (not any(c.isalpha() for c in t or ""))
    assert language.fit_languages(none) is None
    assert {r.lang_pred for r in language.predict_languages(docs, None).collect()} == {"und"}


def test_unlabelled_texts_with_letters_stay(docs):
    kept = language.keep_known_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(texts()) if any(c.isalpha() for c in t or "")}


def test_rules_and_aliases_decide_addresses(spark):
    urls = ["http://shop.example.com/en/1", "HTTP://WWW.Example.com/en/1?x", "https://a.net/es/9", "a.net/es/9", None,
            "http://b.org", "http://c.org/x#f", "http://www.d.org/y.html", "https://d.org/y/", "http://net/fr/?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    links = spark.createDataFrame([  # c.org redirects to a blocked address; d.org to a blocked and an allowed one
        ("http://c.org/x#f", "https://a.net/es/9"), ("http://www.d.org/y.html", "https://d.org/y/"),
        ("https://d.org/y/", "https://e.net/fr/1"), ("https://e.net/fr/1", "https://f.com/"),
    ], "src string, dst string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_addresses(pages, links).collect()}
    assert got == {
        0: ("shop.example.com", "/en/1", "example.com/en/", "block"),
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 2: ("a.net", "/es/9", "net/es/", "block"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("b.org", "", None, "allow"),
        6: ("c.org", "/x", None, "block"), 7: ("www.d.org", "/y.html", None, "allow"),
        8: ("d.org", "/y/", None, "allow"), 9: ("net", "/fr/", "net/fr/", "block")}


def test_short_hosts_are_not_prefixes(spark):
    urls = ["http://www.org/a", "http://m.org/a", "http://www.m.org/a"]
    found = spark.createDataFrame([(u,) for u in urls], "url string").select(url_filter.canonical_address(F.col("url")))
    assert [r[0] for r in found.collect()] == ["https://www.org/a", "https://m.org/a", "https://m.org/a"]


def test_declared_addresses_are_aliases(spark):
    html = '<link href="https://a.org/x" rel="canonical"><meta http-equiv="refresh" content="0;url=https://b.org/">'
    pages = spark.createDataFrame([("http://www.a.org/1.html?utm_source=f", html), (None, None), ("", html)],
                                  "url string, html string")
    assert {r.dst for r in url_filter.alias_links(pages).collect()} == {
        "https://a.org/1", "https://a.org/x", "https://b.org/"}


def test_revisits_take_the_latest_earlier_response(spark):
    day = dt.datetime(2026, 3, 2)

    def capture(n, url, days, status, headers, digest=None):
        return (n, url, day + dt.timedelta(days=days), status, headers, digest, None)

    rows = [
        capture(1, "http://a.org/x", 0, 200, {"ETag": '"1"', "Content-Type": "text/html", "Date": "d0"}, "p1"),
        capture(2, "http://a.org/x", 3, 200, {"etag": '"2"'}, "p2"),
        capture(3, "https://www.a.org/x/", 2, 304, {"ETag": 'W/"1"', "Date": "d2", "Content-Type": "no"}),
        capture(4, "http://a.org/x", 4, 304, {"ETag": '"1"'}), capture(5, "http://a.org/x", 3, 304, None),
        capture(6, "http://b.org/", 1, 304, {}), capture(7, None, 1, 304, None),
        (8, "http://a.org/x", None, 304, None, None, None),
    ]
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(
        rows, "record_id long, url string, ts timestamp, status int, headers map<string,string>, "
              "payload_digest string, payload_length long")).collect()}
    assert {k: (r.state, r.refers_to, r.payload_digest) for k, r in got.items()} == {
        3: ("resolved", 1, "p1"), 4: ("changed", None, None), 5: ("resolved", 1, "p1"),
        6: ("missing", None, None), 7: ("missing", None, None), 8: ("missing", None, None)}
    assert got[3].headers == {"etag": 'W/"1"', "date": "d2", "content-type": "text/html"}


@pytest.mark.parametrize(("html", "text"), [
    ("<body><nav><a href=x>Menu</a></nav><article><h1>T</h1><p>One, two &amp; three.<p>Four\n five</article>"
     "<footer>f</footer>", "T One, two & three. Four five"),
    ('<div class="sidebar"><p>Side, bar, text</p></div><div id=main><p>Body <i>te</i>xt, here.</p><ul><li>a<li>b</ul>'
     '<form><p>Sign up</p></form></div><div class="comments"><p>I, too, say, this, much.</p></div>',
     "Body text, here. a b"),
    ("<script>var t='</p>';</script><p>a<br>b</p><!-- <p>no</p> --><p>5 < 6</p><p>cut <b", "a b 5 < 6 cut"),
    ("<script>for(i=0;i<n;i++){f(i)}</script><p>a</p><SCRIPT>x='<!--'</Script ><p>b</p><style><!-- p</style><p>c</p>"
     "<script>if(a<b)g('</scripts>')</script><p>d</p>", "a b c d"),
    ("no markup", "no markup"), ("", ""), (None, ""), ("<nav>only a menu</nav>", ""),
])
def test_main_text(html, text):
    assert main_text.extract_main_text(html) == text


@pytest.mark.parametrize("page", [
    "<article><header><h1>Title</h1></header><div>{}</div><section><h4>Note</h4><p>End.</p></section></article>",
    "<div><h1>Title</h1><div><div>{}</div></div><h4>Note</h4><p>End.</p><p><a href=x>More news</a></p></div>",
    "<div><h1>Title</h1><div><ul><li>{}</ul></div><div><h4>Note</h4><p>End.</p></div></div>",
])
@pytest.mark.parametrize("paragraphs", [1, 40])
def test_long_articles_keep_their_title_and_end(page, paragraphs):
    body = "<p>One, two, three, and four more words, in a row.</p>" * paragraphs
    text = main_text.extract_main_text(f"<body><nav>Menu</nav>{page.format(body)}</body>")
    assert text == " ".join(["Title", *re.findall("<p>(.*?)</p>", body), "Note End."])


@pytest.mark.parametrize("page", [
    '<div class="page has-sidebar"><h1>Title</h1>{}<div class="sidebar"><p>About, us.</p></div></div>',
    '<h1>Title</h1><div id="no-sidebar">{}</div><div class="comments"><p>I, too, say, this, and, much, more.</p></div>',
    '<div class="elementor-widget elementor-widget-heading"><h1>Title</h1></div><div class="elementor-widget">{}</div>'
    '<div class="elementor-widget elementor-widget-share"><p>Share, this.</p></div>',
    '<p>Home</p><div class="post has-comments"><article><h1>Title</h1>{}</article><div id="comments"><p>I, too.</p></div></div>',
])
@pytest.mark.parametrize("paragraphs", [2, 40])
def test_layout_names_do_not_drop_the_article(page, paragraphs):
    body = "<p>One, two, three, and four more words, in a row.</p>" * paragraphs
    text = main_text.extract_main_text(f"<body>{page.format(body)}</body>")
    assert text == " ".join(["Title", *re.findall("<p>(.*?)</p>", body)])


def test_long_comments_do_not_replace_a_short_article():
    comments = '<div id="comments">' + "<p>I, too, say, this, much.</p>" * 50 + "</div>"
    assert main_text.extract_main_text(f"<div><p>Short, but whole.</p></div>{comments}") == "Short, but whole."


@pytest.mark.parametrize(("page", "text"), [
    ("<main><h1>Title</h1><p>Intro.</p><article><p>One, two, three, four.</p></article><p>The end.</p></main>",
     "Title Intro. One, two, three, four. The end."),
    ("<article><p>Short.</p></article>" + '<article class="comment"><p>I, too, say, this, and, much, more.</p></article>' * 9,
     "Short."),
    ('<article><section id="related-work"><h2 id="social">Others</h2><p id="share-prices">Fell.</p></section>'
     '<div id="related-posts"><p>More, of, this.</p></div><p class="ad">Buy.</p></article>', "Others Fell."),
    ("<p>a</p><p title='1 > 0'>b</p><p title=\">c</p><p>d</p>", "a b c d"),
    ("<p>a</p><!-- <p>no</p>", "a"),
])
def test_main_text_keeps_all_of_the_article(page, text):
    assert main_text.extract_main_text(f"<body>{page}</body>") == text


@pytest.mark.parametrize("part", ["<a ", "<div>", "<div>a ", "<p '", "<!-", "</", "<span class=x>", '<a "> '])
def test_broken_pages_take_time_in_proportion(part):
    def seconds(times: int) -> float:
        start = time.process_time()
        main_text.extract_main_text(part * times)
        return time.process_time() - start

    seconds(100)
    assert seconds(32_000) < 16 * seconds(4_000) + 0.5


def test_odd_page_tables(spark):
    rows = [(1, "u", "<p>a</p>", "x"), (1, "u", "<p>a</p>", "x"), (2, None, None, "x"), (None, "", "", None),
            (3, "u", "<p>word, " * 100_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((r.page_id or 0, r.url, len(r.text)) for r in main_text.main_texts(pages).collect() if r.url)
    assert got == [(1, "u", 1), (1, "u", 1), (3, "u", 599_999)]
    assert main_text.main_texts(pages.where("false")).count() == 0


def test_main_text_of_all_pages(spark, sf001):
    rows = main_text.page_texts(spark, sf001).collect()
    assert len(rows) == 250 and all(r.n_chars == len(r.text) > 0 for r in rows)


def test_pipeline_stages_keep_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf001)
    assert 0.8 * docs.count() < out.count() < docs.count()
    assert out.join(docs, "doc_id", "left_anti").isEmpty()
    assert hashlib.sha256(out.first().packed_ids).hexdigest()
