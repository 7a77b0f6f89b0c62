"""Operators that estimate, learn or extract: planted cases, laws and empty tables."""

import collections
import time
from pydoc_data.topics import topics

import pandas as pd
import pytest
from pyspark.sql import functions as F

from plantao.llm import decontaminate, personal_data, quality, repeats, simhash
from plantao.llm.html_text import extract_text, main_text
from plantao.llm.language import fit_language_model, identify_language
from plantao.llm.licenses import TEMPLATES, scan_licences
from plantao.llm.mixing import mix_sources
from plantao.llm.url_filter import judge_urls
from tests.llm.samples import SCHEMA, documents, prose


def test_languages_are_told_apart(spark):
    # Made-up languages: words over different letters.
    import random
    rng = random.Random(1)
    def text(letters):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))
    rows = [(i, text("aeioulmn" if i % 2 else "éèkrstz"), "xx" if i % 2 else "yy") for i in range(80)]
    train = spark.createDataFrame([*rows[:40], (90, None, "xx"), (91, "abc", None)], "doc_id long, text string, lang string")
    odd = [(100, None, None), (101, "", None), (102, "12 !?", None), (103, "é", None)]
    test = spark.createDataFrame([*rows[40:], *odd], train.schema)
    got = {r.doc_id: r for r in identify_language(test, fit_language_model(train)).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[40:])
    assert [got[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3 and got[103].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = fit_language_model(train.limit(0))
    assert identify_language(test, nothing).filter("lang_pred <> 'und'").count() == 0


def test_copies_do_not_hide_a_language(spark):
    def frame(rows):
        return spark.createDataFrame(list(rows), "doc_id long, text string, lang string")
    different = [(i, prose(i, 30), "aa") for i in range(500)]
    copies = [(1000 + i, "éèk rst zzk krs tér " * 9, "bb") for i in range(5000)]
    assert {r.lang_pred for r in identify_language(frame(copies), fit_language_model(frame(copies))).collect()} == {"bb"}
    model = fit_language_model(frame(different + copies))
    assert identify_language(frame(different + copies), model).filter("lang_pred = 'bb'").count() == 5000


def test_long_texts_keep_their_language(spark, sf001):
    # The manual of Python's syntax is long English with a rich vocabulary.
    manual = " ".join(topics.values())
    texts = [manual[:20_000], manual[:200_000], manual, manual * 3]
    model = fit_language_model(spark.read.parquet(f"{sf001}/documents.parquet"))
    got = identify_language(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in got] == ["en"] * len(texts)


def test_faulty_texts_are_rejected(spark):
    good = [prose(i, 100) for i in range(30)]
    bad = [" ".join(f"{w}&&&" for w in prose(50, 90).split()), "SHOUT!! " * 90, "same " * 120, None, "short"]
    got = {r.doc_id: r.kept for r in quality.judge_quality(documents(spark, good + bad)).collect()}
    ids = [r.doc_id for r in sorted(documents(spark, good + bad).collect(), key=lambda r: r.hash)]
    assert [got[i] for i in ids] == [True] * 30 + [False] * 5


def test_reliable_rules_outweigh_traits_of_good_text():
    """Rule 0 finds faults in ordinary text, rule 1 in text that lacks the traits of rules 2 to 4."""
    counts = {"--ggg": 5000, "b-ggg": 400, "-bg--": 300, "-b-g-": 300, "-b---": 300, "b-g--": 1, "--g--": 20}
    got = quality.estimate_posteriors(pd.DataFrame(list(counts.items()), columns=["votes", "count"]))
    chance = dict(zip(got["votes"], got["quality"]))
    assert chance["b-ggg"] > 0.5 and chance["b-g--"] > 0.5 > chance["-bg--"]
    assert chance["--ggg"] >= chance["b-ggg"] and chance["--g--"] > 0.5


def test_quality_follows_labels(spark, sf001):
    """Of labelled documents that pass the plain limits, nearly all good ones stay and no bad one."""
    judged = quality.judge_quality(spark.read.parquet(f"{sf001}/documents.parquet")).filter("not base_failed")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    kept = {r.label: r.kept for r in judged.join(labels, "doc_id").groupBy("label").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.02


def test_personal_data_without_its_usual_form(spark):
    # All numbers and addresses are made up for the test.
    texts = ["Please call (017) 555-7713 now", "tel 020 7946 0958", "from 0044 20 7946 0958.", "ann.b (at) example.org",
             "call +1 (555) 123-4567", "call 2024-01-15 again", "we sold 020 7946 0958 pieces", "call host 192.168.100.20",
             *(f"write to person{i}[at]example.com" for i in range(5))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r.text for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked == ["Please call [PHONE] now", "tel [PHONE]", "from [PHONE].", "[EMAIL]", "call [PHONE]", *texts[5:7],
                      "call host [IP]", *["write to [EMAIL]"] * 5]
    found = personal_data.find_personal_data(docs).orderBy("doc_id").collect()
    assert [[(s.kind, texts[r.doc_id][s.start:s.end], s.checked) for s in r.spans] for r in found[:5]] == [
        [("phone", "(017) 555-7713", False)], [("phone", "020 7946 0958", False)], [("phone", "0044 20 7946 0958", False)],
        [("email", "ann.b (at) example.org", False)], [("phone", "+1 (555) 123-4567", True)]]


def test_licences(spark):
    texts = ["Under the MIT-License, under the mit license", "cc by nc by", None, "the of and",
             f"{prose(1, 40)} {TEMPLATES['bsd']} {prose(2, 40)}", "Apache License, Version 2.0"]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in scan_licences(docs).collect()}
    got = [got[r.doc_id] for r in sorted(docs.collect(), key=lambda r: r.hash)]
    assert [[(p.label, p.start) for p in r.phrases] for r in got] == [
        [("mit", 0), ("mit", 4)], [("cc-by-nc", 0)], [], [], [], [("apache-2", 0)]]
    span, = got[4].spans
    assert (span.label, span.start, span.score) == ("bsd", 40, 1.0)


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}


def test_url_rules_and_templates(spark):
    urls = ["http://A.Example.COM/en/1?q=://x", "https://www.example.com/en/", "http://x.com", "http://b.com/x#y", None,
            "no host", "http://a.example.com/en", "http://notexample.com/en/"]
    urls += [f"http://a.example.com/en/{i}" for i in range(20)]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string, template string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).orderBy("page_id").limit(8).collect()]
    assert got == [
        ("a.example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("x.com", "", None, "allow"), ("b.com", "/x", "com/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("a.example.com", "/en", "com/", "allow"), ("notexample.com", "/en/", "com/", "allow")]


@pytest.mark.parametrize("slugs", [40, 60])
def test_url_verdicts_do_not_depend_on_a_hosts_size(spark, slugs):
    # Up to 50 different segments stay as they are, more become one wildcard.
    rules = {"net/es/": "block", "net/2019/": "block"}
    words = ["".join(chr(97 + int(d)) for d in str(i)) for i in range(slugs)]
    urls = {"few": ["http://few.net/es/a", *(f"http://few.net/{w}" for w in words)],
            "most": [*(f"http://most.net/es/{i}" for i in range(900)), *(f"http://most.net/{w}/x" for w in words)],
            "year": [*(f"http://year.net/2019/{i}" for i in range(90)), *(f"http://year.net/2020/{i}" for i in range(90))],
            "deep": [*(f"http://deep.net/a/b/c/{w}/d" for w in words), "http://deep.net/es/1"]}
    pages = spark.createDataFrame([(f"{k}{i}", u) for k, us in urls.items() for i, u in enumerate(us)],
                                  "page_id string, url string")
    rows = judge_urls(pages, rules).collect()
    learned = collections.Counter((r.host, r.verdict) for r in rows if r.rule is None)
    assert learned == {("few.net", "allow"): slugs, ("most.net", "block"): slugs, ("year.net", "allow"): 90,
                       ("deep.net", "allow"): slugs}
    deep = {r.template for r in rows if r.host == "deep.net" and r.rule is None}
    assert len(deep) == (slugs if slugs <= 50 else 1) and all(t.endswith("/d") for t in deep)


def test_shared_segments_cost_nothing(spark):
    def seconds(shared):
        start = "/".join("abcdefgh"[i % 8] for i in range(shared))
        words = ["".join(chr(97 + int(d)) for d in str(i)) for i in range(60)]
        pages = spark.createDataFrame([(w, f"http://deep.net/{start}/{w}/x") for w in words], "page_id string, url string")
        before = time.monotonic()
        assert {r.template for r in judge_urls(pages, {"net/es/": "block"}).collect()} == {f"{start}/*/x"}
        return time.monotonic() - before
    seconds(4)
    assert seconds(40) < 2 * seconds(4) + 5


def test_mixture_keeps_its_budget(spark):
    texts = [prose(i, 50) for i in range(60)]
    rows = [(i, t, None if i % 30 == 0 else "big" if i % 6 else "small") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (99, None, "big")], "doc_id long, text string, source string")
    limited = mix_sources(docs, budget=6000, entropy=0.99, max_passes=10.0)
    assert limited.agg({"pass": "max"}).first()[0] == 9
    out = mix_sources(docs, budget=6000, entropy=0.99, max_passes=100.0).collect()
    words = collections.Counter()
    for r in out:
        words[r.source] += r.n_tokens
    assert 6000 - 3 * 50 <= sum(words.values()) <= 6000
    assert max(words.values()) < 2 * min(words.values())
    # A later pass over a document needs every earlier one.
    passes = collections.defaultdict(list)
    for r in out:
        passes[r.doc_id].append(r["pass"])
    assert all(sorted(p) == list(range(len(p))) for p in passes.values())


def test_partial_pass_skips_only_what_does_not_fit(spark):
    """One source is mostly one long text, which is longer than the part of a pass that it gets."""
    rows = [(i, prose(i, 10), "small") for i in range(50)] + [(i, prose(i, 10), "long") for i in range(100, 130)]
    for long_id in range(200, 212):
        docs = spark.createDataFrame([*rows, (long_id, prose(long_id, 900), "long")], "doc_id long, text string, source string")
        out = mix_sources(docs, budget=600, entropy=1.0, carry=["text"]).collect()
        words = collections.Counter()
        for r in out:
            words[r.source] += r.n_tokens
            assert len(r.text.split()) == r.n_tokens
        assert words == {"small": 300, "long": 300}
    everything = mix_sources(docs, budget=20 * 1700, max_passes=4.0).groupBy("doc_id").count()
    assert {r["count"] for r in everything.collect()} == {4}


PAGE = """<html><head><title>t</title><body><nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Big &amp; small</h1><p>First <b>bold</b>   text.<p>ok<div class="ad">Buy now</div></article>
<div id=comments><p>Nice post, thanks for it</div><footer>(c)</footer>"""


@pytest.mark.parametrize("html, text", [
    (PAGE, "Big & small First bold text. ok"), ("", ""), ("plain", "plain"), ("<p>a<br>b", "a b"),
    ("<script>var a='<p>x</p>'</script><p>y", "y"), ("<nav><ul><li>menu<article><p>z</p></article>", "z")])
def test_main_text(html, text):
    assert main_text(html) == text


def test_teaser_cards_do_not_displace_an_unmarked_body():
    body = [prose(i, n) for i, n in enumerate((60, 80, 8, 70))]
    paragraphs = "".join(f"<p>{text}</p>" for text in body)
    cards = "".join(f"<article><h3><a href=x>{prose(i, 4)}</a></h3><p>{prose(i + 9, 9)} <a href=x>more</a></p></article>"
                    for i in range(5))
    for page in (f"<div>{paragraphs}</div>{cards}", f"{cards}<div>{paragraphs}</div>"):
        assert main_text(f"<body>{page}</body>") == " ".join(body)
    # A marked body stays whole beside a short unmarked block, and so do several articles.
    assert main_text(f"<article>{paragraphs}</article><div>{prose(5, 12)}</div>") == " ".join(body)
    assert main_text("".join(f"<article><p>{text}</article>" for text in body)) == " ".join(body)


def test_articles_stay_whole():
    long = [f"<p>{prose(i, 60)}</p>" for i in range(3)]
    links = "<div><p>" + " ".join(f"<a href=x>{w}</a>" for w in prose(7, 12).split()) + "</p></div>"
    table = "<table><tr><td>a<td>12<tr><td>b<td>7</table>"
    body = f"<div>{long[0]}</div><section><p>short</p></section><div>{long[1]}</div>{links}{table}<div>{long[2]}</div>"
    plain = " ".join([prose(0, 60), "short", prose(1, 60), prose(7, 12), "a 12 b 7", prose(2, 60)])
    assert main_text(f"<body><nav>menu</nav>{body}<div class='site-footer'>(c)</div></body>") == plain
    inside = ("<p class='notice-period'>A month's notice.</p><pre>x = 1 <span class='hljs-comment'># one</span></pre>"
              "<div class='cookie-notice'>We use cookies</div><p class=ad>Buy now<p>The end.")
    assert main_text(f"<article>{long[0]}{inside}</article>") == f"{prose(0, 60)} A month's notice. x = 1 # one The end."


@pytest.mark.parametrize("tag", ["<p>", "<b>", "<div>", "<li><a href=x>", "<td>", "<span><p>"])
def test_unclosed_tags_take_time_in_proportion(tag):
    start = time.process_time()
    assert main_text(f"{tag}word " * 100_000).count("word") == 100_000
    assert time.process_time() - start < 20


def test_empty_tables(spark):
    docs, bench = documents(spark, []), spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([(1, None, None)], "page_id long, url string, html string")
    assert extract_text(pages).first().text == ""
    for result in (repeats.remove_repeats(docs), simhash.near_duplicates(docs), quality.judge_quality(docs),
                   personal_data.find_personal_data(docs), mix_sources(docs), scan_licences(docs),
                   decontaminate.benchmark_hits(docs, bench), judge_urls(pages.limit(0), RULES)):
        assert result.count() == 0
    assert decontaminate.drop_contaminated(documents(spark, ["a b"]), bench).columns == docs.columns
    assert SCHEMA.count(",") + 1 == len(docs.columns)
