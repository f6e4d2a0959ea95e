"""The corpus operators on small rows that the tests build, against brute force
or an exact round trip.  All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import time

import pyarrow as pa
import pytest

import corpus_pipeline
from poiscope.llm import (decontamination, html_text, language_id, language_model, line_dedup, mixing, near_duplicates,
                          quality_rules, toxicity, warc)

DOCS = "doc_id long, text string, lang string, source string, row string"


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice(["ka", "lo", "mi", "ter", "un", "zé"]) for _ in range(rnd.randint(1, 4)))
    rows = []
    for i in range(60):
        text = "\n".join(" ".join(word() for _ in range(rnd.randint(3, 20))) for _ in range(4))
        rows.append((3 * i, text, "xx", f"s{i % 3}", "own"))
        if i % 4 == 0:  # copies: exact, and with one word changed
            rows.append((3 * i + 1, text, "xx", "s0", "own"))
            rows.append((3 * i + 2, text.replace(text.split()[5], "changed", 1), "xx", None, "own"))
    rows += [(500, None, None, None, None), (501, "", "xx", "s1", ""), (502, " \n\t", "xx", "s1", ""), (503, "One", "xx", "s1", ""),
             (504, "one", "xx", "s1", ""), (None, "no id here", "xx", "s1", ""), (505, "long " * 30000, "xx", "s9", ""), rows[0]]
    return spark.createDataFrame(rows, DOCS)


def _set(text, n):
    w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def test_near_duplicates_equal_all_pairs(docs):
    rows = [(r.doc_id, _set(r.text, 3)) for r in docs.collect() if r.doc_id is not None]
    root = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in rows:
            for j, b in rows:
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = near_duplicates.near_duplicates(docs, 3, 85).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == root
    assert {r.doc_id: r.n_shingles for r in got if r.doc_id is not None} == {i: len(s) for i, s in rows}


def test_parities_leave_out_most_pairs_that_are_not_alike_and_no_other(spark):
    words = [f"w{i}" for i in range(300)]
    changed = lambda n: " ".join(f"new{i}" if i % 15 == 7 and i < 15 * n else w for i, w in enumerate(words))
    texts = spark.createDataFrame([(n, changed(n)) for n in range(21)], "doc_id long, text string")
    sets = texts.mapInArrow(near_duplicates._signatures(3, 5), near_duplicates._SETS).withColumnRenamed("n_shingles", "size")
    pairs = sets.where("doc_id = 0").alias("x").join(sets.alias("y"), near_duplicates._few_differences(85))
    found = {r[0] for r in pairs.select("y.doc_id").collect()}
    alike = {n for n in range(21) if 100 * (298 - 3 * n) >= 85 * (298 + 3 * n)}
    assert alike <= found <= alike | {max(alike) + 1, max(alike) + 2}


def test_lines_are_read_without_a_shuffle_of_texts(docs, monkeypatch):
    plans = {}

    def saved(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return df.localCheckpoint()

    monkeypatch.setattr(line_dedup, "saved", saved)
    line_dedup.without_repeated_lines(docs)
    assert "MapInArrow" in plans["lines"] and "Exchange" not in plans["lines"]


def test_lines_equal_a_scan_of_all_earlier_lines(docs):
    source = sorted({(r.doc_id, r.text) for r in docs.where("doc_id is not null and text is not null").collect()})
    before, want = [], {}
    for i, text in source:
        left = []
        for line in text.split("\n"):
            long = len(line.split()) >= 5
            if not line.split() or not any(line.lower().split() == x.lower().split() or long and len(x.split()) >= 5 and line_dedup.one_word_apart(line, x)
                                           for x in before):
                left.append(line)
            before.append(line)
        want[i] = "\n".join(left)
    got = line_dedup.without_repeated_lines(docs)
    assert got.columns == [*docs.columns, "lines_removed"]
    assert {r.doc_id: r.text for r in got.where("doc_id is not null and text is not null").collect()} == want


def test_lines_are_compared_with_every_kind_of_neighbour(spark):
    lines = ["p Z q r s t", "p q r s t", "p q r s W t", "All rights reserved.", "all  rights reserved.", "All rights kept.",
             "今天天气很好我们去公园", "今天天气很好我们去花园", "今天天气很好", "好", "好", "", " "]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.lines_removed} == {1, 2, 4, 7, 10}


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(1, "http://a/1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "x" * 300000)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), str(tmp_path / "w"), frame_bytes=100)
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None}
    for i, url, page in pages:
        payload = (page or "").encode()
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[i].payload_bytes, got[i].url) == (len(payload), url)
        assert got[i].refers_to or bytes(got[i].payload) == payload
    bundles = [bytes(r.content) for r in spark.read.format("binaryFile").load(str(tmp_path / "w")).collect()]
    assert warc.read_record(next(b for b in bundles if b"x" and len(b) and 5 in [r["page_id"] for s, n in warc.seek_table(b) for r in warc.parse_records(
        warc.zstandard.ZstdDecompressor().decompress(b[s:s + n]))]), "<urn:page:5>")["payload"] == b"x" * 300000


def test_mix_takes_each_target_to_the_word(docs):
    got = mixing.words_taken(docs, block=16).join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    totals = {}
    for r in got:
        assert 0 <= r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size
        t = totals.setdefault(r.source, [0, r.target, r.source_size])
        t[0] += r.taken
    assert all(abs(taken - target) <= 0.02 * size + 1 for taken, target, size in totals.values())


def test_mixed_corpus_holds_the_texts(docs):
    own = docs.dropDuplicates(["doc_id", "text"]).drop("row")
    texts = {(r.doc_id, r.text) for r in own.collect()}
    got = corpus_pipeline.mixed_sources(docs.sparkSession, own, "").collect()
    assert got and all((r.doc_id, r.text) in texts and 0 < r.taken <= 2 * r["size"] for r in got)
    assert len(got) == len({(r.doc_id, r.text) for r in got})


def test_benchmark_windows_equal_a_plain_search(spark, docs):
    rows = docs.where("doc_id is not null").select("doc_id", "text").distinct().collect()
    passage = next(r.text for r in rows if r.doc_id == 6)
    items = [("a", passage.upper().replace(" ", " - ")), ("b", "One"), ("c", None), ("d", "..."), ("e", "not in any of them at all, so no hit here")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    got = {r.doc_id: r for r in decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    for r in rows:
        w, hit, found = words(r.text), set(), set()
        for item, text in items:
            own = words(text)
            for window in (own[i:i + 10] for i in range(max(1, len(own) - 9) if own else 0)):
                for i in range(len(w) - len(window) + 1):
                    if w[i:i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        found.add(item)
        assert (got[r.doc_id].n_words, set(got[r.doc_id].hit_words), got[r.doc_id]["items"]) == (len(w), hit, sorted(found))


def test_counts_of_repeated_words_equal_a_plain_count(spark):
    texts = ["a b c d e a b c d e f", "x x x x x x x", "a b c d", "", None, "q w e r t y\n\nq w e r t y\n %% $"]
    got = quality_rules.text_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in got:
        w = (texts[r.doc_id] or "").split()
        windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        assert r.n_repeat_words == len({i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(5)})
        assert (r.n_words, r.word_chars) == (len(w), sum(map(len, w)))
    assert [r.n_dup_lines for r in got if r.doc_id == 5] == [1]


def test_rules_find_the_threshold_that_marks_bad_texts(spark):
    rows = [(i, "word " * 20 + "%& " * (15 if i % 5 == 0 else 0)) for i in range(200)]
    df = spark.createDataFrame([(i, " ".join(f"{w}{k}" for k, w in enumerate(t.split()))) for i, t in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i, _ in rows], "doc_id long, quality int")
    assert all(r.kept == (r.doc_id % 5 > 0) for r in quality_rules.judged(df, labels).collect())


def test_languages_and_likelihoods_of_unseen_texts(spark):
    rnd = random.Random(3)
    parts = {"xa": ["ban", "dor", "fik"], "xb": ["gul", "hes", "jop"]}
    text = lambda lang: " ".join("".join(rnd.choice(parts[lang]) for _ in range(rnd.randint(1, 2))) for _ in range(60))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["xa", "xb"] * 60)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    new = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(["xa", "xb"] * 5)] + [(90, None, None), (91, "12 !", None), (92, "12 – 15 €", None), (93, "😀 👍", None)], known.schema)
    got = language_id.identified(new, known).collect()
    assert all(r.lang_pred == (r.lang or "und") for r in got)
    other = known.limit(0).union(spark.createDataFrame([(i, "добрый день " * 9, "xc") for i in range(3)], known.schema))
    assert [r.lang_pred for r in language_id.identified(other, known.union(other)).collect()] == ["xc"] * 3
    got = {r.doc_id: r for r in language_model.scored(new, known).collect()}
    assert got[90].n_tokens == 1 and got[91].n_known == 1
    assert sum(got[i].score for i in range(10)) > sum(got[i].base_score for i in range(10))


def test_disguised_words_are_restored():
    import numpy as np
    table = np.full((27, 27), 1.0)
    for word in ["idiot", "stupid", "loser", "the"] * 50:
        codes = [0, *(ord(c) - 96 for c in word), 0]
        for a, b in zip(codes, codes[1:]):
            table[a, b] += 1
    decode = toxicity.decoder(np.log(table / table.sum(axis=1, keepdims=True)))
    for written, word in {"1d10t": "idiot", "stuuuupid": "stupid", "l o s e r": "loser", "$tup1d": "stupid"}.items():
        assert word in toxicity.restored(f"the {written} the", decode).split()
    for written, word in {'"1d10t"': "idiot", "(stup1d)": "stupid", "l0s3r": "loser", "1di0+": "idiot", "t h e": "the", "(1d10t!": "idiot"}.items():
        assert word in re.findall("[^\\W_]+", toxicity.restored(f"the {written} the", decode))
    assert toxicity.restored("(the loser!) the idiot! *", decode) == "(the loser!) the idiot! *"
    assert toxicity.restored("The loser, 2015", decode) == "the loser, 2015"


def test_main_text_leaves_out_what_is_not_the_article():
    page = ("<html><head><title>t</title></head><body><nav><a href=x>Menu</a></nav><div class='ad'>Buy</div><article><h1>Title &amp; more</h1>"
            "<p>First   <b>bold</b>\n text<p>Second &lt;one&gt;</article><div id='comments'><p>I say</p></div><footer>&copy;</footer></body></html>")
    assert html_text.main_text(page) == "Title & more\n\nFirst bold text\n\nSecond <one>"
    assert html_text.main_text(None) == html_text.main_text("<script>x</script>") == ""


def test_main_text_keeps_short_paragraphs_beside_long_ones():
    short = [f"Short {i}." for i in range(8)]
    article = [*short, *["long " * 400 + "end"] * 20, *short]
    page = "<p><a href=x>Home</a></p>" + "".join(f"<p>{x}</p>" for x in article) + "<p><a href=y>Next page</a></p>"
    assert html_text.main_text(page).split("\n\n") == article


@pytest.mark.parametrize("page, text", [
    ("<div><p class=notice>Note<p>Text</p><p>More</p></div>", "Text|More"),
    ("<ul><li class=ad>Buy<ul><li>now</ul><li>One<li>Two</ul><p>Text</p>", "One|Two|Text"),
    ("<div><p class=notice>Note</div><p>Text", "Text"),
    ("<head><title>t</title><body><p>Text", "Text"),
    ("<div class='content has-sidebar'><p>Text</p><div class='left sidebar'>Side</div></div>", "Text"),
    ("<div class='sidebar-wrap'><div class=menu>Menu</div><main><p>Text</p></main></div>", "Text"),
    ("<p>Text</p><span class=ad>Buy <span>now</span> or</span><div id=comments><article class=comment><p>I say</article></div>", "Text"),
])
def test_main_text_ends_asides_where_html_does(page, text):
    assert "|".join(x for x, _ in html_text.blocks(page)) == text


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (near_duplicates.near_duplicates(none), line_dedup.without_repeated_lines(none), mixing.words_taken(none),
                   decontamination.benchmark_hits(none, benchmark), quality_rules.judged(none, labels), language_id.identified(none, none),
                   language_model.scored(none, none)):
        assert result.collect() == []


def test_page_text_keeps_all_of_the_article():
    text = html_text.main_text
    assert text("<h1><a href=x>Title</a></h1><p>Long enough to be an article.</p>") == "Title\n\nLong enough to be an article."
    assert text("<article><ul><li><a>One item</a></li><li><a>Two</a></li></ul></article>") == "One item\n\nTwo"
    assert text("<p class='market-share'>Shares</p><div class=post-share>Send</div><p>More</p>") == "Shares\n\nMore"
    assert text("<header>Site</header><article><header><h1>Head</h1></header><p>Body</p></article>") == "Head\n\nBody"


@pytest.mark.parametrize("piece", ["<b ", '<b "\'', '<b a="', "<!", "</b", "<p class=x"])
def test_time_for_broken_markup_grows_with_its_length(piece):
    def seconds(n):
        begin = time.process_time()
        html_text.main_text(piece * n)
        return time.process_time() - begin

    assert seconds(80_000) < 12 * seconds(20_000) + 0.2  # in proportion: 4, with squares: 16


def test_time_for_repeated_passages_grows_with_their_length():
    item = " ".join(f"word{i}" for i in range(30))
    shared = type("Shared", (), {"value": [("1", item)]})()

    def seconds(n):
        batch = pa.RecordBatch.from_pydict({"text": [" ".join([item] * n)]})
        begin = time.process_time()
        found = next(decontamination._search(shared, 0, 10)(iter([batch])))
        assert len(found.column(2)[0]) == 30 * n
        return time.process_time() - begin

    seconds(10)
    assert seconds(4000) < 12 * seconds(1000) + 0.2
