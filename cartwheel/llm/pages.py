"""Main text of web pages by nearest-URL page differencing.

Each page becomes lines of text, one per block. Pages are ordered by URL path
within their host, and every page is paired with the nearest pages there that
are no near copies of it: lines are aligned by longest common subsequence, and
what both pages share outside an article element is the site's template and is
deleted. Near copies would share the article too. Markup settles what
one pair cannot show: lines inside navigation, headers, footers, forms,
adverts, notices and comments never count, and where a page marks its article,
the text outside it goes too. Text inside a marked article is kept even if
another page repeats it, since articles are copied between pages.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import isqrt
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartwheel.llm.batches import table, text_slices
from cartwheel.session import cut_lineage

# Quotes only count after an equals sign. What is not closed lasts to the end of the page, as in a browser.
TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([A-Za-z][A-Za-z0-9:-]*+)((?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.S)
NAMED = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""\shidden(?=[\s=>]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
BESIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "svg", "head"}
ARTICLE = {"article", "main"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav",
    "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Tags that leave an open head open.
IN_HEAD = {"html", "head", "meta", "link", "base"}
# Elements whose end tag may be left out, with those that end them by starting.
ROWS = {"tr", "tbody", "thead", "tfoot"}
CELLS = {"td", "th", *ROWS}
UNCLOSED = {"li": {"li", *CELLS}, "dt": {"dt", "dd", *CELLS}, "dd": {"dt", "dd", *CELLS}, "tr": ROWS, "td": CELLS, "th": CELLS}
HOLDERS = {"ul", "ol", "menu", "dl", "table"}
# Words of class, id and role names that mark what stands beside the article.
BESIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget",
}
# Words that say nothing about the content, so that "comments-area" or "share-buttons" is beside it.
PART_NAMES = {
    "area", "bar", "block", "body", "box", "buttons", "container", "form", "icons", "inner", "item", "items", "links",
    "list", "main", "outer", "panel", "posts", "section", "stories", "thread", "wrap", "wrapper",
}
# Their ids are often made from a title, such as "related-work".
TITLED = {"section", "h1", "h2", "h3", "h4", "h5", "h6"}
IN_ARTICLE, IN_MAIN, OUTSIDE = "a", "m", "o"
# The outer runs of near copies of a partition.
FIRST, LAST = "first", "last"
# Near copies share at least this part of their characters, and this part of the words in the lines that differ.
COPIED = 0.8
ALIKE = 0.5
# Bytes of pages kept in memory while they wait for the next page that differs; more go to a temporary file.
WAITING_BYTES = 16 << 20


def _names_part_beside(name: str) -> bool:
    """Whether a whole name like "comments-area" stands for a part beside the article, unlike "share-prices"."""
    words = {word for word in re.split(r"[^a-z]+", name) if word}
    return not BESIDE_NAMES.isdisjoint(words) and words <= BESIDE_NAMES | PART_NAMES


def _stands_beside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in BESIDE or (tag == "header" and not in_article) or HIDDEN.search(attributes):
        return True
    if tag in ("main", "html", "body"):
        return False
    for kind, value in NAMED.findall(attributes):
        names = value.strip("\"'").lower()
        # In an article only whole names count, since its parts are named after what they are about.
        whole = in_article or tag == "article"
        if kind.lower() == "id" and (whole or tag in TITLED):
            continue
        if any(map(_names_part_beside, names.split())) if whole else not BESIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", names)):
            return True
    return False


def _ends_unclosed(element: str, tag: str, closing: bool, inside: Counter) -> bool:
    """Whether a tag ends an open element of ``UNCLOSED``: its end tag, its next sibling or its parent's end tag.

    ``inside`` counts the other elements open in it, and is kept up to date.
    """
    nested = any(inside[x] for x in HOLDERS)
    if tag in UNCLOSED:
        return not nested and (tag == element or tag in UNCLOSED[element])
    if not closing:
        if not nested and tag in UNCLOSED[element]:
            return True
        inside[tag] += tag not in EMPTY
        return False
    if inside[tag]:
        inside[tag] -= 1
        return False
    if element in ("tr", "td", "th"):
        return tag == "table" or tag in ROWS and not nested
    return tag in HOLDERS or tag in BLOCKS and tag != "p"


def page_lines(html: str) -> list[tuple[str, str]]:
    """(place, text) of each block that is not beside the article; the place is in an article, else in main, or outside."""
    lines: list[tuple[str, str]] = []
    block: list[str] = []
    beside, depth, at = "", 0, 0
    inside: Counter = Counter()
    marked: Counter = Counter()

    def close() -> None:
        text = " ".join(unescape("".join(block)).split())
        if text:
            lines.append((IN_ARTICLE if marked["article"] else IN_MAIN if marked["main"] else OUTSIDE, text))
        block.clear()

    while found := TAG.search(html, at):
        if beside == "head" and html[at : found.start()].strip():
            beside = ""  # text starts the body
        if not beside:
            block.append(html[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in RAW:
            if not found[1]:
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*+(?:>|\Z)", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if beside in UNCLOSED:
            if not _ends_unclosed(beside, tag, bool(found[1]), inside):
                continue
            beside = ""
        elif beside == "head" and tag not in IN_HEAD:
            beside = ""
        elif beside:
            if tag == beside:
                depth += -1 if found[1] else tag not in EMPTY
            if depth == 0 or (beside == "p" and tag in BLOCKS):
                beside = ""
            if beside or tag == "p" and found[1]:
                continue
        if tag in BLOCKS:
            close()
        elif tag == "br":
            block.append(" ")
        if not found[1] and tag not in EMPTY and _stands_beside(tag, found[3], any(marked.values())):
            close()
            beside, depth = tag, 1
            inside.clear()
        elif tag in ARTICLE:
            marked[tag] = max(0, marked[tag] + (-1 if found[1] else 1))
    if not beside or beside == "head":
        block.append(html[at:])
    close()
    return lines


def shared_lines(one: list[str], other: list[str]) -> set[int]:
    """Positions in ``one`` of a longest common subsequence with ``other``.

    Each row of the length table is one whole number, in which a bit is 0 where
    the length grows by one, so a row costs a few operations on numbers with a
    bit per line. Every so many rows one is kept, and the way back works out the
    rows between them again.
    """
    both = set(one).intersection(other)
    places = [i for i, line in enumerate(one) if line in both]
    columns = [line for line in other if line in both]
    where = dict.fromkeys(both, 0)
    for j, line in enumerate(columns):
        where[line] |= 1 << j
    full = (1 << len(columns)) - 1

    def rows(row: int, start: int, end: int) -> Iterator[int]:
        for i in places[start:end]:
            yield row
            match = row & where[one[i]]
            row = ((row + match) | (row - match)) & full
        yield row

    step = isqrt(len(places)) + 1
    kept = [full]
    for start in range(0, len(places), step):
        *_, last = rows(kept[-1], start, start + step)
        kept.append(last)
    shared: set[int] = set()
    column = len(columns)
    for block in range(len(kept) - 2, -1, -1):
        table = list(rows(kept[block], block * step, (block + 1) * step))
        for i in range(len(table) - 1, 0, -1):
            # The last column up to this one at which the length grows.
            column = ((full ^ table[i]) & ((1 << column) - 1)).bit_length()
            if column and table[i - 1] >> (column - 1) & 1:
                shared.add(places[block * step + i - 1])
                column -= 1
    return shared


def near_copies(one: list[str], other: list[str]) -> bool:
    """Whether two pages tell the same story: they share most of their text, and the rest is alike or on one page only.

    Pages of one template with short stories share most of their text too, but the rest has other words.
    """
    if one == other:
        return True
    kept = shared_lines(one, other)
    shared = Counter(one[i] for i in kept)
    if 2 * sum(len(one[i]) for i in kept) < COPIED * (sum(map(len, one)) + sum(map(len, other))):
        return False
    rests = [Counter(word for line in (Counter(lines) - shared).elements() for word in line.split()) for lines in (one, other)]
    return not all(rests) or 2 * (rests[0] & rests[1]).total() >= ALIKE * (rests[0].total() + rests[1].total())


def outside_lines(lines: list[tuple[str, str]]) -> list[str]:
    return [text for place, text in lines if place == OUTSIDE]


def is_marked(lines: list[tuple[str, str]]) -> bool:
    return any(place != OUTSIDE for place, _ in lines)


def main_text(lines: list[tuple[str, str]], neighbours: list[list[str]]) -> str:
    """The lines of the articles, or else of main, or else those not shared with a neighbour's lines outside its article."""
    for marked in (IN_ARTICLE, IN_MAIN):
        if any(place == marked for place, _ in lines):
            return "\n".join(text for place, text in lines if place == marked)
    outside = outside_lines(lines)
    template: set[int] = set()
    for other in neighbours:
        if not near_copies(outside, other):
            template |= shared_lines(outside, other)
    return "\n".join(text for number, text in enumerate(outside) if number not in template)


class Edge(NamedTuple):
    """What a partition's neighbours need to know: its first and last page and what its outer runs of near copies met.

    Pages stand for the text outside their article. ``before`` is the page
    before the last run and ``after`` the one after the first, if the partition has it on the same host.
    """

    first_host: str
    first: str
    first_marked: bool
    last_host: str
    last: str
    last_marked: bool
    one_run: bool
    before: str | None
    after: str | None


def _lines(text: str | None) -> list[str]:
    return text.split("\n") if text else []


def separate_texts(pages: Iterator[tuple]) -> Iterator[tuple | Edge]:
    """(page, url, text, run) of the unmarked among ordered (page, url, host, marked, text outside articles), then an ``Edge`` if there are pages.

    Near copies next to each other form a run. All its pages are compared with
    the last page before it and the first page after it on their host. The first
    and the last run may go on in other partitions: their pages come with all
    their lines and the name of the run. For others ``run`` is None.
    """
    host, before, last, marked_last, waiting = None, None, None, False, 0
    first, after, runs = None, None, 0
    with SpooledTemporaryFile(WAITING_BYTES) as kept:

        def finish(following: str | None, run: str | None = None) -> Iterator[tuple]:
            kept.seek(0)
            for _ in range(waiting):
                page, url, text = pickle.load(kept)
                if not run:
                    text = main_text([(OUTSIDE, line) for line in _lines(text)], [_lines(x) for x in (before, following) if x is not None])
                yield page, url, text, run
            kept.seek(0)
            kept.truncate()

        for page, url, its_host, marked, text in pages:
            same_host = first is not None and its_host == host
            # What a marked page has outside its article is template, so it always tells its neighbours.
            if not (same_host and not marked and not marked_last and near_copies(_lines(text), _lines(last))):
                if runs == 1:
                    after = text if same_host else None
                yield from finish(text if same_host else None)
                before, waiting, runs = last if same_host else None, 0, runs + 1
            first = first or (its_host, text, marked)
            if runs == 1 and not marked:
                yield page, url, text, FIRST
            elif not marked:
                pickle.dump((page, url, text), kept)
                waiting += 1
            host, last, marked_last = its_host, text, marked
        yield from finish(None, LAST)
    if first:
        yield Edge(*first, host, last, marked_last, runs == 1, before, after)


def meet_neighbours(edges: DataFrame) -> DataFrame:
    """part, run, before and after: the pages next to the first and last run of each partition, wherever they lie.

    ``edges`` has one row per partition, with its number and the fields of ``Edge``.
    A run that fills whole partitions hands on what lies beyond it.
    """
    order = Window.orderBy("part")
    page = lambda text: F.struct(text.alias("text"))  # not null itself, also if there is no page
    copies = F.udf(lambda one, other: one is not None and near_copies(_lines(one), _lines(other)), "boolean", useArrow=False)
    edges = edges.withColumns({
        "previous": F.lag("last").over(order), "same_host": F.coalesce(F.lag("last_host").over(order) == F.col("first_host"), F.lit(False)),
        "next": F.lead("first").over(order), "next_same": F.coalesce(F.lead("first_host").over(order) == F.col("last_host"), F.lit(False)),
        "unmarked": ~F.col("first_marked") & ~F.coalesce(F.lag("last_marked").over(order), F.lit(True))})
    edges = edges.withColumn("joined", F.col("same_host") & F.col("unmarked") & copies("previous", "first"))
    edges = edges.withColumn("next_joined", F.coalesce(F.lead("joined").over(order), F.lit(False)))
    previous, following = page(F.when(F.col("same_host"), F.col("previous"))), page(F.when(F.col("next_same"), F.col("next")))
    known_before = F.when(~F.col("one_run"), page(F.col("before"))).when(~F.col("joined"), previous)
    known_after = F.when(~F.col("one_run"), page(F.col("after"))).when(~F.col("next_joined"), following)
    edges = edges.withColumns({
        "last_before": F.last(known_before, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "first_after": F.first(known_after, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))})
    edges = edges.withColumns({
        "first_before": F.when(F.col("joined"), F.lag("last_before").over(order)).otherwise(previous),
        "last_after": F.when(F.col("next_joined"), F.lead("first_after").over(order)).otherwise(following)})
    sides = [F.struct(F.lit(run).alias("run"), F.col(f"{run}_before.text").alias("before"), F.col(f"{run}_after.text").alias("after")) for run in (FIRST, LAST)]
    return edges.select("part", F.inline(F.array(*sides)))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of a few MB."""
    done: list[tuple] = []
    size = 0
    make = lambda: pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(zip(*done), schema)], schema=schema)
    for row in rows:
        done.append(row)
        size += 100 + sum(len(x) for x in row if isinstance(x, str))
        if size > 4 << 20:
            yield make()
            done, size = [], 0
    if done:
        yield make()


TEXTS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])
EDGE = pa.struct([(name, pa.bool_() if name in ("first_marked", "last_marked", "one_run") else pa.string()) for name in Edge._fields])
PARSED = pa.schema([*list(TEXTS)[:2], ("host", pa.string()), ("path", pa.string()), ("marked", pa.bool_()), ("text", pa.string()), ("outside", pa.string())])
READ = pa.schema([*list(TEXTS)[:3], ("run", pa.string()), ("part", pa.int32()), ("edge", EDGE)])


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    Marked articles are cut out where the page is read. Only text outside them is
    range-partitioned by host, path and id, so a large host spreads
    over many tasks, and each unmarked page is compared with the nearest pages before and
    after it that are no near copies. Runs at the edge of a partition get their neighbours from
    the next ones, so the partitioning does not show in the result. A page without such a
    neighbour on its host is judged by its markup alone. Null html gives the
    empty text; a null url is a host of its own. Repeated rows are all kept, and no pages give no rows.
    """
    address = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^/?#]*)([^?#]*)", 0)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_replace(address, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/]*", "")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in text_slices(batches, 4):
            for *page, html in zip(*(batch.column(i).to_pylist() for i in range(5))):
                lines = page_lines(html or "")
                marked = is_marked(lines)
                yield *page, marked, main_text(lines, []) if marked else None, "\n".join(outside_lines(lines))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        part = TaskContext.get().partitionId()
        rows = (row for batch in text_slices(batches, 4) for row in zip(*(batch.column(i).to_pylist() for i in range(5))))
        for x in separate_texts(rows):
            yield (None, None, None, None, part, x._asdict()) if isinstance(x, Edge) else (*x, part, None)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        neighbours: list[list[str]] = []
        for batch in text_slices(batches, 2):
            for page, url, text, is_page, before, after in zip(*(batch.column(i).to_pylist() for i in range(6))):
                if is_page:
                    text = main_text([(OUTSIDE, line) for line in _lines(text)], neighbours)
                    yield page, url, text, len(text)
                else:
                    neighbours = [_lines(x) for x in (before, after) if x is not None]

    run = lambda frame, rows, schema: frame.mapInArrow(lambda batches: _batches(rows(batches), schema), from_arrow_schema(schema))
    sized = F.length("text").cast("long").alias("n_chars")
    parsed = cut_lineage(run(pages.select("page_id", "url", host.alias("host"), path.alias("path"), "html"), parse, PARSED))
    ordered = parsed.select("page_id", "url", "host", "marked", "outside", "path").repartitionByRange(
        "host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    known = cut_lineage(run(ordered, read, READ))
    settled = parsed.filter("marked").select("page_id", "url", "text", sized).union(
        known.filter("edge IS NULL AND run IS NULL").select("page_id", "url", "text", sized))
    # The neighbours of a run come right before its pages.
    waiting = known.filter("run IS NOT NULL").select("page_id", "url", "text", F.lit(True).alias("is_page"), "part", "run")
    met = meet_neighbours(known.filter("edge IS NOT NULL").select("part", "edge.*")).withColumn("is_page", F.lit(False))
    both = waiting.unionByName(met, allowMissingColumns=True).repartition("part", "run").sortWithinPartitions("part", "run", "is_page")
    both = both.select("page_id", "url", "text", "is_page", "before", "after")
    return settled.union(run(both, compared, TEXTS))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_pages(table(spark, data_dir, "pages"))
