"""URL rules, host reputation and main text of pages."""

import time

import pytest
from chatguard.llm.host_reputation import Rule, host_reputation, judge_urls, registered_domain, suffix
from chatguard.llm.main_text import extract_main_text, main_text

RULES = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("com", "/de/", "block")]
LONG = "Some words that make up an article of fair length, so that the text surges. " * 3


def judged(spark, urls, outcomes):
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id int, url string, upper string")
    found = judge_urls(pages, spark.createDataFrame(outcomes, "host string, good boolean"), RULES)
    return {r.url: (r.host, r.path, r["rule"], r.verdict) for r in found.collect()}


def test_longest_rule_wins_and_reputation_decides_the_rest(spark):
    outcomes = [("bad.net", False)] * 60 + [("good.net", True)] * 60 + [("new.net", None)] + [("a.org", False)] * 60
    found = judged(spark, [
        "http://A.org/x?y#z", "http://www.example.org/es/1", "http://myexample.org/es/1", "http://shop.com/de/", "http://shop.com/de",
        "http://bad.net", "http://good.net/", "http://new.net/a", "no scheme", None, "x://É.NET?a://b/"], outcomes)
    assert found == {
        "http://A.org/x?y#z": ("a.org", "/x", "org/", "allow"),
        "http://www.example.org/es/1": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "http://myexample.org/es/1": ("myexample.org", "/es/1", "org/", "allow"),
        "http://shop.com/de/": ("shop.com", "/de/", "com/de/", "block"),
        "http://shop.com/de": ("shop.com", "/de", None, "allow"),
        "http://bad.net": ("bad.net", "", None, "block"),
        "http://good.net/": ("good.net", "/", None, "allow"),
        "http://new.net/a": ("new.net", "/a", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x://É.NET?a://b/": ("É.net", "", None, "allow")}


def test_few_pages_borrow_from_the_domain(spark):
    outcomes = ([(f"h{i}.bad.net", False) for i in range(40)] + [(f"h{i}.good.net", True) for i in range(40)]
                + [("x.bad.net", True), ("x.good.net", True)])
    found = {r.host: r for r in host_reputation(spark.createDataFrame(outcomes, "host string, good boolean")).collect()}
    assert found["x.bad.net"].expected < 0.5 < found["x.good.net"].expected
    assert all(0 <= r.expected <= r.upper <= 1 for r in found.values())


def test_domains_under_suffixes_of_several_labels(spark):
    hosts = spark.createDataFrame([("a.b.co.uk",), ("b.co.uk",), ("co.uk",), ("a.b.com",), ("b.uk",), ("a.b.x.co.uk",), ("",)], "host string")
    found = hosts.select("host", registered_domain(hosts.host), suffix(hosts.host), registered_domain(hosts.host, ["co.uk", "x.co.uk"]))
    assert sorted(map(tuple, found.collect())) == [
        ("", "", "", ""), ("a.b.co.uk", "b.co.uk", "co.uk", "b.co.uk"), ("a.b.com", "b.com", "com", "b.com"),
        ("a.b.x.co.uk", "x.co.uk", "co.uk", "b.x.co.uk"), ("b.co.uk", "b.co.uk", "co.uk", "b.co.uk"),
        ("b.uk", "b.uk", "uk", "b.uk"), ("co.uk", "co.uk", "co.uk", "co.uk")]
    outcomes = [(f"h{i}.spam.co.uk", False) for i in range(40)] + [(f"h{i}.good{i % 9}.co.uk", True) for i in range(400)]
    verdicts = judged(spark, ["http://h1.spam.co.uk/", "http://h1.good1.co.uk/"], outcomes)
    assert {url: v[3] for url, v in verdicts.items()} == {"http://h1.spam.co.uk/": "block", "http://h1.good1.co.uk/": "allow"}


def test_ports_and_addresses(spark):
    hosts = spark.createDataFrame([("a.bad.com:8080",), ("10.1.2.3",), ("10.1.2.3:80",), ("[::1]:80",)], "host string")
    assert [r[0] for r in hosts.select(registered_domain(hosts.host)).collect()] == ["bad.com", "10.1.2.3", "10.1.2.3", "[::1]"]


def test_reputation_without_labels_or_pages(spark):
    assert judged(spark, ["http://a.net/"], [("a.net", None)])["http://a.net/"][3] == "allow"
    assert judged(spark, ["http://a.net/"], [])["http://a.net/"][3] == "allow"
    assert judged(spark, [], []) == {}


def test_main_text_keeps_the_article_only():
    page = (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy {LONG}</div>"
            f"<article><header><h1>Fish &amp; chips</h1></header><p>{LONG}<b>bold</b>\n&nbsp; end</p><ul><li>Short</li></ul>"
            f"<script>var a = '</p>' + \"{LONG}\";</script></article><div id=comments><p>{LONG}</p></div><footer>{LONG}</footer></body></html>")
    assert main_text(page) == f"Fish & chips\n{LONG}bold end\nShort"


@pytest.mark.parametrize("part", [
    "<script>x</script>", "<svg><path/></svg>", "<noscript><img></noscript>", "<iframe></iframe>", "<button>Go</button>",
    "<aside>More</aside>", "<div class=ad>Buy</div>", "<div class=share>Tell</div>", "<ul><li><a>1</a><li><a>2</a><li><a>3</a></ul>"])
def test_an_article_runs_on_behind_what_it_skips(part):
    page = f"<p>Before</p><nav>Home</nav><article><h1>Title</h1>{part}<p>{LONG}</p>{part}<p>The end.</p></article><nav>Home</nav><p>After</p>"
    assert main_text(page) == f"Title\n{LONG.strip()}\nThe end."


@pytest.mark.parametrize("before, after", [
    ("<div class='content has-sidebar'>", "</div>"), ("<div class=widget><div>", "</div></div>"),
    ("<ul><li class=menu-item>Home<li class=menu-item>News</ul>", ""), ("<div><li class=menu-item>Home</div>", ""),
    ("<head><title>T</title><body>", ""), ("<div><div class=ad>Buy</p></div></div>", "")])
def test_elements_around_and_before_an_article(before, after):
    assert main_text(f"{before}<article><p>{LONG}</p></article>{after}<div class=comments><p>{LONG}</div>") == LONG.strip()


def test_articles_keep_links_that_are_headings_or_paragraphs():
    menu = "<nav>Home</nav><ul><li><a>1</a><li><a>2</a></ul>"
    parts = "<div class=share-price>5 dollars</div><div id='related-work'>Others did it before.</div>"
    page = f"<article><h1><a href=/>Title</a></h1>{menu}<p>{LONG}</p>{parts}<nav>Next</nav><p><a href=/b>The end.</a></p></article>"
    assert main_text(page) == f"Title\n{LONG.strip()}\n5 dollars\nOthers did it before.\nThe end."


@pytest.mark.parametrize("name", ["ad", "top-banner", "site-footer", "share_buttons", "x comment-body", "related-posts", "ad-slot-2"])
def test_names_of_boilerplate(name):
    assert main_text(f"<p>{LONG}</p><div class='{name}'><p>{LONG}</div>") == LONG.strip()


def test_comments_marked_as_articles_stay_out():
    comment = f"<li class=comment><article class=comment-body><p>{LONG}</article>"
    assert main_text(f"<div><p>{LONG}</p></div><ol class=comment-list>{comment}{comment}</ol>") == LONG.strip()


def test_unseen_elements_part_no_text():
    assert main_text(f"<h1>Title</h1><script>x</script><p>{LONG}on<style>p</style>ward</p>") == f"Title\n{LONG}onward"


def test_short_articles_beside_a_long_one_are_left_out():
    short = "<article><p>Nice.</p></article>"
    page = f"<article><p>{LONG}</p><hr><nav>1</nav>{short}<nav>2</nav><p>The end.</p></article><nav>3</nav>{short}"
    assert main_text(page) == f"{LONG.strip()}\nThe end."


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p></p>", ""), ("plain", "plain"), ("a < b", "a < b"), ("<p>&lt;p&gt; &eacute;", "<p> é"),
    ("<![odd[ x ]]><p>text", "text"), ("<p title='a > b'>text", "text"), ("text<!-- never closed <p>more", "text"),
    ("<p class=ad>Buy<p>text", "text")])
def test_odd_markup(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<", "<a ", "<a b='", "<!--", "</p ", "<script>", "<div>", "&", "<p>", "<li>", "<ul><li>", "<b>", "<p><b></div>"])
def test_time_grows_with_the_page_only(part):
    start = time.process_time()
    main_text(part * 100_000)
    assert time.process_time() - start < 5


def test_extraction_as_a_column(spark):
    rows = spark.createDataFrame([(1, "<p>a"), (2, None), (1, "<p>a")], "id int, html string")
    assert sorted(map(tuple, rows.select("id", extract_main_text(rows.html)).collect())) == [(1, "a"), (1, "a"), (2, "")]
    assert rows.where("false").select(extract_main_text(rows.html)).collect() == []
