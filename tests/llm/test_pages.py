import html
import itertools
import os
import random
import re
import time

from cartwheel.llm.pages import extract_pages, main_text, page_lines, page_texts, shared_lines
from tests.conftest import data_root


def test_marked_articles_come_out_whole(spark):
    folder = os.path.join(data_root(), "sf0.01")
    got = {r.page_id: (r.text, r.n_chars) for r in page_texts(spark, folder).collect()}
    rows = spark.read.parquet(f"{folder}/pages.parquet").collect()
    assert len(got) == len(rows)
    for row in rows:
        inner = re.search(r"<article>(.*)</article>", row.html, re.S)[1]
        blocks = re.split(r"</?(?:p|h1)>", inner)
        want = "\n".join(t for b in blocks if (t := " ".join(html.unescape(re.sub(r"<[^>]*>", " " if "<br>" in b else "", b)).split())))
        assert got[row.page_id] == (want, len(want))


def test_template_is_found_by_differencing_neighbours(spark):
    page = "<div>Site name</div><div>{}</div><p>Text &amp; more {}</p><div>All rights</div>"
    rows = [(i, f"http://a.example/x/{i}", page.format("Deals of the day", i), "x") for i in range(5)]
    rows += [(10, "http://b.example/1", page.format("Alone", 10), "x"), (11, None, None, "x"), (12, "odd", "", "x"),
             (13, "http://c.example/", "<p class='ad'>Buy<p>Keep <b>this<script>x = '<p>'</script></b> text<nav><p>Menu</nav><!-- <p>no", "x"),
             (14, "http://d.example/", "<p>" + "long " * 300_000, "x")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_pages(frame.coalesce(1)).collect()}
    assert [got[i] for i in range(5)] == [f"Text & more {i}" for i in range(5)]
    assert got[10] == "Site name\nAlone\nText & more 10\nAll rights" and got[11] == got[12] == ""
    assert got[13] == "Keep this text" and len(got[14]) == 5 * 300_000 - 1
    assert extract_pages(frame.limit(0)).count() == 0


def test_shared_lines_are_a_longest_common_subsequence():
    pick = random.Random(2)
    for _ in range(300):
        one, other = ([pick.choice("abcd") for _ in range(pick.randint(0, 8))] for _ in range(2))
        got = shared_lines(one, other)
        inside = lambda part: all(x in rest for rest in [iter(other)] for x in part)
        longest = max(n for n in range(len(one) + 1) if any(inside(c) for c in itertools.combinations(one, n)))
        assert len(got) == longest and inside([one[i] for i in sorted(got)])


def test_names_made_from_titles_do_not_drop_content():
    said = lambda html: [text for _, text in page_lines(html)]
    inside = '<h2 id="related-work">Work</h2><section id="search-algorithms">Trees</section><div class="share-prices">Up</div>'
    assert said(f'<article>{inside}<p class="big ad">Buy</p><div role="search">Find</div></article>') == ["Work", "Trees", "Up"]
    assert said('<h2 id="share-prices">Prices</h2><section id="search-trees">Trees</section><div id="footer-links">Us</div>') == ["Prices", "Trees"]


def test_skipped_elements_end_without_their_end_tag():
    said = lambda html: [text for _, text in page_lines(html)]
    head = "<html><head><meta charset=utf-8><title>No</title>"
    for body in ("<body><p>Yes", "<p>Yes", "Yes", "Yes<p>", "</head><body>Yes"):
        assert said(head + body) == ["Yes"]
    assert said("<ul><li class=menu>No<ul><li>No<li>No</ul>No<li>Yes</ul>") == ["Yes"]
    assert said("<ul><li class=menu>No</ul><article>Yes</article>") == ["Yes"]
    for one, other in (("dt", "dd"), ("dd", "dt")):
        assert said(f"<dl><{one} class=menu>No<{other}>Yes</dl>") == said(f"<dl><{one} class=menu>No</dl>Yes") == ["Yes"]
    for cell in ("td", "th"):
        inner = f"<table><tr><{cell} class=menu>No<table><tr><td>No</table>No"
        assert said(f"{inner}<td>Yes</table>") == said(f"{inner}<tr><td>Yes</table>") == said(f"{inner}</table>Yes") == ["Yes"]
        assert said(f"{inner}</tr><tr><td>Yes</table>") == ["Yes"]
    assert said("<table><tr class=menu><td>No<td>No<tr><td>Yes</table>") == said("<table><tr class=menu><td>No</td></table>Yes") == ["Yes"]


def test_copies_next_to_each_other_keep_their_article(spark):
    page = "<div>Site name</div><p>{}</p><p>Seen {} times</p><div>All rights</div>"
    story = lambda n: f"Story {n} " + f"says {n} " * 30
    # Two schemes, two crawls and exact copies of each story.
    rows = [(10 * n + i, f"{scheme}://a.example/x/{n}", page.format(story(n), seen))
            for n in range(3) for i, (scheme, seen) in enumerate([("http", 1), ("https", 2), ("http", 3), ("http", 3)])]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: r.text for r in extract_pages(frame).collect()}
    assert len(got) == len(rows)
    for n in range(3):
        for i in range(4):
            assert got[10 * n + i].startswith(story(n).strip()) and "Site name" not in got[10 * n + i] and "All rights" not in got[10 * n + i]


def test_comments_and_shares_inside_main_go():
    said = lambda html: main_text(page_lines(html), [])
    beside = "".join(f'<div class="{name}">No</div>' for name in ("comments-area", "related-posts", "share-buttons"))
    assert said(f'<main><p>Yes</p>{beside}<article class="comment">No</article></main>') == "Yes"
    assert said(f'<main>No<article class="post">Yes{beside}</article><article class="comment-body">No</article>No</main>') == "Yes"


def test_a_large_template_goes_from_short_stories():
    template = [f"Part {i} of what every page says" for i in range(20)]
    lines = lambda story: [("o", text) for text in [*template[:10], story, *template[10:]]]
    one, other = lines("A cat climbed the old tree"), lines("Rain fell all week long")
    assert main_text(one, [[text for _, text in other]]) == "A cat climbed the old tree"


def test_marks_that_never_end_and_equal_lines_take_seconds():
    started = time.monotonic()
    for mark in ("<a ", "<!", "</a ", '<a "', '<a =">"', "<script", "<!--"):
        assert page_lines("<p>Yes<p>" + mark * (1_000_000 // len(mark)))[0] == ("o", "Yes")
    one = ["x", *["same"] * 10_000, "y"]
    assert len(shared_lines(one, ["z", *["same"] * 9_000, "w"])) == 9_000
    assert time.monotonic() - started < 20


def test_partitions_do_not_show_in_the_texts(spark):
    page = "<div>{} site</div><p>{}</p><p>Seen {} times</p><div>All rights</div>"
    story = lambda n: f"Story {n} " + f"says {n} " * 30
    rows = []
    for host in "abc":
        # Runs of one to forty near copies, so that some fill whole partitions, and a page with a marked article.
        for n, copies in enumerate([1, 40, 1, 1, 3, 25, 2]):
            rows += [(len(rows) + i, f"http://{host}.example/{n}", page.format(host, story(n), i)) for i in range(copies)]
        rows.append((len(rows), f"http://{host}.example/3/x", f"<div>{host} site</div><article>Marked</article><div>All rights</div>"))
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    before, results = [spark.conf.get(name) for name in names], []
    try:
        for partitions in (1, 7, 50):
            for name, value in zip(names, (str(partitions), "false")):
                spark.conf.set(name, value)
            results.append({r.page_id: r.text for r in extract_pages(frame).collect()})
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    assert len(results[0]) == len(rows) and results[0] == results[1] == results[2]
    assert all("site" not in text and "All rights" not in text for text in results[0].values())
