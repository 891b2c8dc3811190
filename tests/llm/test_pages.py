import random

import pytest

from bourse.llm.html_text import extract_text, main_text
from bourse.llm.url_filter import UNWANTED_HOST_WORDS, judge_urls, label_by_host_words, train

# Made-up pages.
ARTICLE = "<h1>Title &amp; more</h1><p>First  paragraph,\n with a comma. It ends.<p>Second one,<br>as <b>b</b>old. Done.</p><ul><li>item</li></ul>"
WANT = "Title & more\n\nFirst paragraph, with a comma. It ends.\n\nSecond one, as bold. Done.\n\nitem"
AROUND = ("<html><head><title>T</title><style>p{}</style></head><body><header><p>Site</p></header><nav><a href=x>Home</a></nav>"
          "<div class='cookie-notice'>We use cookies, as you know, and more. Accept.</div>BODY<aside>Related, other.</aside>"
          "<form><label>Mail</label></form><script>var a = '<p>x</p>';</script><footer>© us, 2026.</footer></body></html>")


def test_article_without_what_surrounds_it():
    comments = "<section id='comments'><p>I think, at some length, that this is wrong. Really, it is.</p></section>"
    assert main_text(AROUND.replace("BODY", f"<article>{ARTICLE}<div class=ad>Buy, now.</div></article>{comments}")) == WANT
    assert main_text(AROUND.replace("BODY", f"<div class='post has-sidebar'>{ARTICLE}</div><div class=comments><p>No, never. Ever.</p></div>")) == WANT


PARAGRAPH = "<p>A paragraph of the article, with commas, words and more. It ends here.</p>"


@pytest.mark.parametrize("page", [
    f"<html><head><title>T</title><meta name=x>{PARAGRAPH * 2}",
    f"<head><title>T</title></head><body><form id=page><nav>Menu</nav><div>{PARAGRAPH * 2}</div><label>Mail</label><input></form>",
    f"<body><article>{PARAGRAPH}{PARAGRAPH.replace('<p>', '<p class=share-price>')}</article>",
    f"<body><article>{PARAGRAPH}<section id=notice-period>{PARAGRAPH}</section></article>",
    f"<body><article>{PARAGRAPH}<!-- {PARAGRAPH}</article>",
    f"<body><article>{PARAGRAPH}<div class=share-links-2024><a>Post</a><a>Mail</a></div><div class=share-via><a>Post</a></div>{PARAGRAPH}<form><p>Subscribe, now.</p></form></article>",
])
def test_unusual_markup_keeps_the_article(page):
    assert main_text(page) == "\n\n".join(["A paragraph of the article, with commas, words and more. It ends here."] * 2)


def test_odd_pages(spark):
    pages = [None, "", " ", "<p></p>", "plain, text.", "<p>cut &am", "<div>" * 2000 + "deep, text.", "<article><p>" + "long, text. " * 50000]
    rows = spark.createDataFrame([(k, None, html, "x") for k, html in enumerate(pages)], "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in extract_text(rows).collect()}
    assert got == {0: "", 1: "", 2: "", 3: "", 4: "plain, text.", 5: "cut &am", 6: "deep, text.", 7: ("long, text. " * 50000).strip()}
    assert extract_text(rows.limit(0)).collect() == []


def test_rules_come_before_the_model(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    urls = [None, "no scheme", "http://A.Example.NET/en/1?q", "http://notexample.net/en/", "https://x.org/fr/a#b", "https://x.org/fr", "http://net/x", "http://n.et"]
    pages = spark.createDataFrame([(k, u, "r") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, rules, train(label_by_host_words(pages))).collect()}
    assert got == {0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("a.example.net", "/en/1", "example.net/en/", "allow"),
                   3: ("notexample.net", "/en/", "net/", "block"), 4: ("x.org", "/fr/a", "org/fr/", "allow"),
                   5: ("x.org", "/fr", None, "allow"), 6: ("net", "/x", "net/", "block"), 7: ("n.et", "", None, "allow")}


def test_trees_find_unwanted_hosts_in_urls_they_have_not_seen(spark):
    # Made-up hosts: a tenth carry a word for unwanted sites.
    bad = [f"{w}-{k}.example.com" for k, w in enumerate(UNWANTED_HOST_WORDS[:8])]
    good = [f"www.site{chr(97 + k % 26)}{k}.example.org" for k in range(70)]
    urls = [(f"https://{h}/{'en' if k % 2 else 'de'}/{k * 7}", int(h in bad)) for k in range(12) for h in bad + good]
    table = spark.createDataFrame([(k, u, y) for k, (u, y) in enumerate(urls)], "page_id long, url string, label int")
    held_out = table.where("page_id % 4 = 0")
    model = train(table.where("page_id % 4 > 0"))
    rows = model.predict(held_out).collect()
    assert sum(r["blocked"] == bool(r["label"]) for r in rows) >= 0.98 * len(rows)


def test_hosts_outside_the_sample_have_statistics(spark):
    # Made-up hosts, whose names don't tell the unwanted ones apart.
    rnd = random.Random(6)
    hosts = ["".join(rnd.choice("abcdefgh") for _ in range(8)) + ".example" for _ in range(300)]
    urls = [(f"https://{h}/{rnd.randrange(10**6)}", k % 2) for k, h in enumerate(hosts) for _ in range(6)]
    table = spark.createDataFrame(urls, "url string, label int")
    rows = train(table, most=60).predict(table).collect()
    assert sum(r["blocked"] == bool(r["label"]) for r in rows) >= 0.98 * len(rows)
