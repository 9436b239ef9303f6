"""Main text of web pages, with site templates found by counting repeated subtrees.

Each page is parsed once into blocks of text.  Every element around them that may belong to the site's
template is hashed from the hashes of its children, once with its text and once by its shape: tags and
class names alone, so that a menu is known again with other entries.  Spark counts beside how many
different texts of its host each subtree stands, and subtrees that stand beside many are deleted.  Only
pages that lose text by it are looked up, not their texts moved.

Tags, classes, ids and roles that name menus, notices and the like drop their element too, which is all
there is to go by on hosts with few pages.  Names are not believed where they would drop the page's
article or its title, as they often belong to the layout around them.

Copies of one article count once, so they keep their text.  Where a page has an ``article`` or
``main`` element, text outside it is left out, and nothing in it is deleted for being repeated.  On other
pages the element that holds the longest block, and all that is shaped like it, keep their text whatever their
shape.  Null and empty pages, and pages without text, give an empty text; repeated pages count as
pages of their own and get equal texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm.url_filter import url_host
from reckon.session import scratch_dir, share_package
from reckon.sources.tables import read_table

#: Different texts of a host beside which a subtree of the site's template stands at least.
TEMPLATE_PAGES = 5
#: The same as a share of the host's different texts: told apart by their longest block, or by what
#: stands outside the subtree, which is needed where the template is longer than the texts.
TEMPLATE_SHARE, TEMPLATE_SHARE_OUTSIDE = 0.05, 0.5

CONTENT = {"article", "main"}
CONTAINERS = {"aside", "div", "dl", "figure", "footer", "form", "header", "nav", "ol", "section", "table", "ul"}
BLOCKS = CONTENT | CONTAINERS | {
    "address", "blockquote", "body", "dd", "dt", "fieldset", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6",
    "hr", "html", "li", "p", "pre", "td", "th", "tr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose content is no markup, or never shown as text.  All that a head may hold is among them or void.
RAW = {"iframe", "noscript", "script", "select", "style", "svg", "template", "textarea", "title"}
#: Elements and words of class, id and role that mark what is not the article's text.
ASIDE_TAGS = {"aside", "button", "dialog", "footer", "form", "header", "menu", "nav"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe"}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_BLANKS = re.compile(r"\s+")
_HEAD_END = re.compile(r"</head\s*>|<body\b", re.I)


class _Element(NamedTuple):
    tag: str
    start: int
    number: int
    aside: bool
    mark: int
    names: str
    texts: list[int]
    shapes: list[int]


def _is_aside(tag: str, in_content: bool) -> bool:
    # An article's own header holds its title, and some sites put the whole page into a form.
    return tag in ASIDE_TAGS and tag != "form" and not (tag == "header" and in_content)


def _names(attributes: str) -> set[str]:
    """Words of an element's class, id and role."""
    return {word for found in _NAMES.findall(attributes) for word in re.split(r"[^a-z]+", "".join(found).lower())}


def _is_marked(tag: str, names: set[str]) -> bool:
    """Whether an element is no main text by its names, unless it turns out to hold the article."""
    return tag == "form" or (not names.isdisjoint(ASIDE_WORDS) and tag not in ("html", "body"))


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


class Block(NamedTuple):
    """A block of text, the hashes and shapes of the subtrees that hold it, and whether it is a main heading.

    ``named`` blocks are no main text by the names of elements around them.
    """

    text: str
    subtrees: list[int]
    shapes: list[int]
    heading: bool
    named: bool


def _raw_end(html: str, tag: str, at: int) -> int:
    """Where the content of a raw element ends that starts at ``at``."""
    end = re.compile(rf"</{re.escape(tag)}\s*>" + (r"|(?=</head\s*>|<body\b)" if tag == "title" else ""), re.I).search(html, at)
    if end:
        return end.end()
    # Without an end tag, markup goes on at once, and anything else up to the end of the head.
    if tag in ("noscript", "select", "svg", "template"):
        return at
    head_end = _HEAD_END.search(html, at)
    return head_end.start() if head_end else len(html)


def parse_page(html: str) -> list[Block]:
    """Blocks of text in page order."""
    blocks: list[tuple[str, tuple[int, ...], list[int], bool, bool, bool]] = []
    # Hash and shape of each element that may be template; none of those around the article or its title.
    subtrees: list[tuple[int, int] | None] = []
    exempt, opened = 0, Counter()
    # Whether each marked element still counts as marked, and the marked elements around each article.
    marks: list[bool] = []
    articles: dict[int, list[int]] = {}
    titled: set[int] = set()
    stack: list[_Element] = []
    pieces: list[str] = []
    at, content, has_content = 0, 0, False

    def marked(elements: list[_Element]) -> list[int]:
        return [x.mark for x in elements if x.mark >= 0]

    def unmark(numbers: list[int]) -> None:
        for number in numbers:
            marks[number] = False

    def flush() -> None:
        text = _BLANKS.sub(" ", unescape("".join(pieces))).strip()
        pieces.clear()
        if text:
            if stack and not content:
                stack[-1].texts.append(_digest(text))
            holders = tuple(x.number for x in stack if x.number >= 0)
            blocks.append((text, holders, marked(stack), content > 0, opened["h1"] > 0, any(x.aside for x in stack)))

    def close() -> None:
        nonlocal content, exempt
        element = stack.pop()
        opened[element.tag] -= 1
        content -= element.tag in CONTENT
        exempt = min(exempt, len(stack))
        if content:
            return
        own = _digest(f"text {element.tag} {element.texts}"), _digest(f"shape {element.tag} {element.names} {element.shapes}")
        if element.number >= 0 and subtrees[element.number] is not None:
            subtrees[element.number] = own
        if stack:
            stack[-1].texts.append(own[0])
            # Runs of the same shape, like the entries of a menu, count once.
            if stack[-1].shapes[-1:] != [own[1]]:
                stack[-1].shapes.append(own[1])

    while found := _TAG.search(html, at):
        pieces.append(html[at:found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if tag in BLOCKS:
            flush()
        if not tag:
            continue
        if found[1]:
            if opened[tag]:
                flush()
                while stack[-1].tag != tag:
                    close()
                close()
        elif tag in RAW:
            if not (tag == "svg" and found[3].endswith("/")):
                at = _raw_end(html, tag, at)
        elif tag == "br":
            pieces.append(" ")
        elif tag not in VOID and not found[3].endswith("/"):
            if tag in ("li", "p") and stack and stack[-1].tag == tag:
                close()
            number = -1
            if tag in CONTENT or tag == "h1":
                # What holds the article or its title is the page itself, not a part of the template.
                for element in stack[exempt:]:
                    if element.number >= 0:
                        subtrees[element.number] = None
                exempt = len(stack)
            if tag in CONTENT:
                content, has_content = content + 1, True
            if tag in CONTAINERS | ASIDE_TAGS and not content:
                number = len(subtrees)
                subtrees.append((0, 0))
            if tag in BLOCKS or tag in ASIDE_TAGS or found[3]:
                mark, names = -1, _names(found[3])
                if _is_marked(tag, names):
                    mark = len(marks)
                    marks.append(True)
                stack.append(_Element(tag, found.start(), number, _is_aside(tag, content > 0), mark, " ".join(sorted(names)), [], []))
                opened[tag] += 1
            if tag == "main":
                unmark(marked(stack))
            elif tag == "article" and not any(x.aside for x in stack):
                articles[found.start()] = marked(stack)
            elif tag == "h1" and content:
                holder = max(i for i, x in enumerate(stack) if x.tag in CONTENT)
                if stack[holder].start not in titled:
                    titled.add(stack[holder].start)
                    unmark(marked(stack[holder:]))
    pieces.append(html[at:])
    flush()
    while stack:
        close()
    if articles and all(any(marks[i] for i in around) for around in articles.values()):
        # All articles are marked, so the one with a title is the page's own, or else the first.
        own = [around for start, around in articles.items() if start in titled or not titled]
        unmark(own[0] if own else [])
    named = [aside or not (inside or not has_content) or any(marks[i] for i in around)
             for _, _, around, inside, _, aside in blocks]
    main = max((i for i in range(len(blocks)) if not named[i]), key=lambda i: len(blocks[i][0]), default=None)
    around_main = [] if main is None else list(blocks[main][1])
    kept_shapes = {subtrees[i][1] for i in around_main if subtrees[i] is not None}
    holder = around_main[-1] if around_main else None
    result = []
    for (text, holders, _, _, heading, _), is_named in zip(blocks, named):
        own = [subtrees[i] for i in holders if subtrees[i] is not None]
        shapes = [] if holder in holders else [shape for _, shape in own if shape not in kept_shapes]
        result.append(Block(text, [whole for whole, _ in own], shapes, heading, is_named))
    return result


def surroundings(page: list[Block]) -> list[dict[str, int | bool | None]]:
    """For each subtree of a page, hashes of the page's longest block and of the text outside the subtree.

    ``drops`` tells whether text is lost with the subtree that no name has dropped already.

    The main heading stands for the text outside, or else the longest block there.  A shape has
    only the longest block, which is always outside it.
    """
    texts = [block for block in page if not block.named]
    if not texts:
        return []
    main = _digest(max((block.text for block in texts), key=len))
    longest = [(block.text, set(block.subtrees)) for block in sorted(texts, key=lambda block: (not block.heading, -len(block.text)))]
    found = []
    for subtree in {subtree for block in texts for subtree in block.subtrees}:
        outside = next((text for text, inside in longest if subtree not in inside), None)
        found.append({"subtree": subtree, "main": main, "outside": None if outside is None else _digest(outside), "drops": True})
    unnamed = {shape for block in texts for shape in block.shapes}
    return found + [{"subtree": shape, "main": None, "outside": main, "drops": shape in unnamed}
                    for shape in {shape for block in page for shape in block.shapes}]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 200):
            part = batch.slice(first, 200)
            pages = [parse_page(html or "") for html in part.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(
                [[{"text": block.text, "subtrees": block.subtrees + block.shapes} for block in page if not block.named]
                 for page in pages],
                pa.list_(pa.struct([("text", pa.string()), ("subtrees", pa.list_(pa.int64()))]))), pa.array(
                [surroundings(page) for page in pages],
                pa.list_(pa.struct([(name, pa.int64()) for name in ("subtree", "main", "outside")] + [("drops", pa.bool_())])))],
                ["page_id", "url", "host", "blocks", "held"])


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """Id, url and main text of each page; blocks of text are joined by an empty line."""
    spark = pages.sparkSession
    share_package(spark)
    path, found_path = scratch_dir(spark, "page-blocks"), scratch_dir(spark, "page-templates")
    source = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                          url_host(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    (source.mapInArrow(_parse, "page_id long, url string, host string, "
                               "blocks array<struct<text: string, subtrees: array<long>>>, "
                               "held array<struct<subtree: long, main: long, outside: long, drops: boolean>>")
     .withColumn("page", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path))
    parsed = spark.read.parquet(path)

    held = parsed.select("page", F.xxhash64("host").alias("host"), F.inline("held"))
    hosts = (held.select("host", F.coalesce("main", "outside").alias("text")).distinct()
             .groupBy("host").agg(F.count("text").alias("texts")))
    # A row for each different text that a subtree stands beside: few rows are left of a template in each task.
    beside = (held.select("host", "subtree", F.posexplode(F.array("main", "outside")).alias("kind", "text"))
              .where("text is not null").distinct())
    template = (beside.groupBy("host", "subtree")
                .agg(F.count_if(F.col("kind") == 0).alias("mains"), F.count_if(F.col("kind") == 1).alias("outsides"))
                .where(F.greatest("mains", "outsides") >= template_pages).join(hosts, "host")
                .where((F.col("mains") >= F.greatest(F.lit(template_pages), F.col("texts") * TEMPLATE_SHARE))
                       | (F.col("outsides") >= F.greatest(F.lit(template_pages), F.col("texts") * TEMPLATE_SHARE_OUTSIDE)))
                .select("host", "subtree"))
    # Written first, so that Spark knows its size and only joins by a shuffle if it is large.
    (held.where("drops").join(template, ["host", "subtree"]).groupBy("page").agg(F.collect_set("subtree").alias("template"))
     .write.parquet(found_path))
    repeated = spark.read.parquet(found_path)
    kept = F.filter("blocks", lambda block: ~F.arrays_overlap(
        block["subtrees"], F.coalesce("template", F.array().cast("array<long>"))))
    return parsed.join(repeated, "page", "left").select(
        F.col("page_id").alias(id_col), F.col("url").alias(url_col),
        F.array_join(F.transform(kept, lambda block: block["text"]), "\n\n").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = read_table(spark, tables_dir, "pages")
    return main_texts(pages).withColumn("n_chars", F.length("text").cast("long"))
