"""Articles of pages whose text is known, templates without any helpful markup, and odd HTML."""

from __future__ import annotations

import random
import re
import time
from html import unescape

from tablequality.llm.page_text import extract_main_text, match, parse, read_page, skeleton


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_articles_of_marked_up_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    rows = {r["page_id"]: r for r in extract_main_text(pages).collect()}
    assert len(rows) == pages.count()
    for r in pages.collect():
        article = re.search(r"<article>(.*)</article>", r["html"], re.S)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]+>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        got = rows[r["page_id"]]
        assert got["text"] == "\n".join(b for b in blocks if b) and got["n_chars"] == len(got["text"])


def test_template_is_learned_from_other_pages_of_the_host(spark):
    rng = random.Random(2)
    rows, want = [], {}
    for i in range(30):
        body = [words(rng, 12) for _ in range(rng.randint(3, 7))]
        html = "<div><div>Acme Daily News</div><div>Call us today</div></div><div>" + "".join(
            f"<div>{b}</div>" for b in body) + "</div><div>All rights reserved</div>"
        rows.append((i, f"https://acme.example/{i}", html))
        want[i] = "\n".join(body)
    copies = [(100 + i, f"https://copy.example/{i}", rows[0][2]) for i in range(5)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(
        spark.createDataFrame(rows + copies, "page_id long, url string, html string")).collect()}
    assert all(got[i] == want[i] for i in want)
    assert all(want[0] in got[100 + i] for i in range(5))  # copies alone say nothing about a template


def test_templates_longer_than_the_article_are_learned_on_small_hosts(spark):
    rng = random.Random(3)
    template = [words(rng, 30) for _ in range(6)]
    rows, want = [], {}
    for host, n in (("large", 30), ("small", 4), ("three", 3)):
        for i in range(n):
            body = [words(rng, 15) for _ in range(3)]
            html = "<nav>" + words(random.Random(1), 200) + "</nav>" + "".join(f"<div>{t}</div>" for t in template[:3])
            html += "<div>" + "".join(f"<p>{b}</p>" for b in body) + "</div>" + "".join(f"<div>{t}</div>" for t in template[3:])
            want[len(rows)] = "\n".join(body)
            rows.append((len(rows), f"https://{host}.example/{i}", html))
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == want


def test_simple_tree_matching_pairs_in_order():
    a, b = skeleton(parse("<ul><li>x<li>y<li>z</ul>")), skeleton(parse("<ul><li>q<li>x<li>z</ul>"))
    size, pairs = match(a, b)
    assert size == 8 and len(pairs) == 3
    assert match(skeleton(parse("<p>x")), skeleton(parse("<div>x</div>")))[0] == 1


def main_text(html):
    return "\n".join(read_page(html)[0])


def test_odd_markup():
    assert main_text("") == "" and main_text("just text") == "just text"
    assert main_text("<p>a &amp; b&nbsp;c <script>x='</p>'</script>d<!-- no --> e<p>f<br>g &am") == "a & b c d e\nf g &am"
    assert main_text("<article><header><h1>T</h1></header><p>x <span class='ad'>buy</span>y</p><div id='comments'>no</div></article>after") == "T\nx y"
    assert main_text("<header>no</header><nav><ul><li>no</ul></nav><form>no<p>no</form><div class='cookie-notice'>no</div><b>yes") == "yes"
    assert main_text("<p>one <b class='share'>never closed</p><p>two</p>") == "one\ntwo"


def test_names_never_leave_out_the_article():
    for name in ("layout no-sidebar", "site-content right-sidebar", "post comments-open", "search", "widget", "comments"):
        for tag in ("div", "section", "form"):
            page = "<nav>Menu</nav><{0} class='{1}'>{2}</{0}><div class='site-footer'>Imprint</div>"
            assert main_text(page.format(tag, name, "<article><p>A long report</p><p>in two parts</article>")) == "A long report\nin two parts"
            assert main_text(page.format(tag, name, "<p>A long report</p><p>in two parts")) == "A long report\nin two parts"
    template = "".join(f"<p>line {i} of the template</p>" for i in range(9))
    assert "short news" in main_text(f"{template}<div class='search'><article>short news</article></div>")
    assert main_text("<span class='share'><article>news</article></span>") == "news"
    # Articles by readers or about other pages are not the page's own.
    body = "<div>The report is longer than what readers say</div>"
    assert main_text(body + "<div id='comments' class='comments-area'><article>I agree</article></div>") == body[5:-6]
    assert body[5:-6] in main_text(body + "<div class='sidebar'><article>Read on</article></div>")


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, "<p>a"), (1, None, "<p>a"), (None, "x", None), (2, "http://h/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as host", "2 as text")
    got = extract_main_text(pages).collect()
    assert sorted(r["text"] for r in got) == ["", "", "a", "a"]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_deep_nesting_keeps_the_order_of_the_text():
    page = "<div>" * 5000 + "a<p>b</p><nav>no<p>no</p></nav>c" + "</div>d" * 5000
    assert main_text(page).split("\n") == ["a", "b", "c", *"d" * 5000]
    tree = skeleton(parse(page))
    assert match(tree, skeleton(parse(page.replace("b", "x"))))[0] > 5000


def test_long_lists_are_matched_in_order_at_once():
    items = lambda word, n: skeleton(parse("<ul>" + "".join(f"<li>{word} {i}</li>" for i in range(n)) + "<li>end</ul>"))
    start = time.process_time()
    size, pairs = match(items("a", 2000), items("b", 2000))
    assert size == 4004 and len(pairs) == 2001 and time.process_time() - start < 1
