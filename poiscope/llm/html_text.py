"""Main text of web pages by the distribution of text over blocks.

Markup is stripped to blocks of text.  The text lengths within a sliding window
of blocks surge where the article begins and dive where it ends; what lies
between is kept, with all text that joins it on either side.  Parts that the page itself marks as menus, adverts, comments
and the like are no text, and blocks that are mostly links weigh nothing.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Elements that never hold article text.
ASIDE = {"script", "style", "noscript", "template", "head", "nav", "header", "footer", "aside", "form", "button", "select",
         "textarea", "iframe", "svg", "dialog", "menu", "object", "canvas"}
#: Elements inside which text continues the same block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Words of a class, id or role that mark a part as something else than the article.
MARKED = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|menu|masthead|nav\w*|newsletter|notice|"
                    r"pagination|popup|promo\w*|related|repl(?:y|ies)|(?<![a-z][_-])share|(?:social|post|article|entry|page)[_-]share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Words before or after such a word by which a name says that an element has the part, not that it is the part.
_HAS = re.compile(r"(?:^|[_-])(?:has|have|with|without|no)[_-]|[_-](?:enabled|disabled|open|closed|collapsed)$", re.I)
#: Names of the element that holds the article.
HOLDS = re.compile(r"(?:main|article|(?:main|article|post|entry|story|page)[_-]?(?:content|body|text))$", re.I)
_BLOCKS = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl", "fieldset", "figcaption", "figure", "footer",
           "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "table", "ul"}
_CELLS = {"td", "th", "tr", "tbody", "thead", "tfoot"}
#: Elements whose end tag may be left out, and the start tags that end them.
ENDED_BY = {"p": _BLOCKS | {"li", "dt", "dd"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option", "optgroup"}, "td": _CELLS, "th": _CELLS,
            "tr": _CELLS - {"td", "th"}, "tbody": {"tbody", "tfoot"}, "thead": {"tbody", "tfoot"}, "head": _BLOCKS | INLINE | {"body"}}
#: Markup.  A tag that is not closed ends at the next one, and quotes count only after "=", so no tag is searched for twice.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^<>])*+)>?|<[!?][^<>]*+>?", re.S)
_NAME = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_ARTICLE = re.compile(r"<article[\s>]", re.I)
_HEADING = re.compile("h[1-6]$")
_RAW = {"script", "style", "textarea", "template", "noscript", "iframe"}
WINDOW = 3


def is_marked(attributes: str) -> bool:
    """True when a class, id or role names a part that isn't the article.  One that only says
    that the element has such a part doesn't, nor does any on the element that holds the article."""
    names = [x for found in _NAME.findall(attributes) for x in "".join(found).split()] if attributes else []
    return any(MARKED.search(x) and not _HAS.search(x) for x in names) and not any(HOLDS.match(x) for x in names)


def _end_before(name: str, inside: list[str]) -> None:
    """Take from the open elements those that the start tag ``name`` ends."""
    at = len(inside)
    for element in reversed(inside):
        at -= 1
        if name in ENDED_BY.get(element, ()):
            del inside[at:]
        elif element not in INLINE and element not in ENDED_BY:
            break


def blocks(page: str) -> list[tuple[str, int]]:
    """Text blocks in page order, each with how many of its characters are links.
    Links in headings and within an article element are text like any other."""
    out: list[tuple[str, int]] = []
    text: list[str] = []
    linked = at = 0
    link = heading = False
    inside: list[str] = []  # open elements
    hidden = 0  # how many are open with the outermost one that holds no article text, 0 outside of those
    articles = len(_ARTICLE.findall(page))

    def close() -> None:
        nonlocal linked
        whole = " ".join(html.unescape("".join(text)).split())
        if whole:
            out.append((whole, 0 if heading or "article" in inside else linked))
        text.clear()
        linked = 0

    while at < len(page):
        m = _TOKEN.search(page, at)
        if not hidden:
            run = page[at:m.start() if m else len(page)]
            text.append(run)
            linked += len(run) if link else 0
        if not m:
            break
        at = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        if m[1]:
            if name in inside and (hidden or name not in INLINE):
                while inside.pop() != name:
                    pass
        else:
            _end_before(name, inside)
        if len(inside) < hidden:
            hidden = 0
        if not hidden:
            if name == "a":
                link = not m[1]
            if name == "br":
                text.append(" ")
            if name not in INLINE:
                close()
                heading = not m[1] and bool(_HEADING.match(name))
        if m[1] or name in VOID or m[3].endswith("/"):
            continue
        if name in _RAW:
            close()
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if hidden and (name == "main" or name == "article" and articles == 1) and not is_marked(m[3]):
            hidden = 0  # what is around the article is no aside
        own_header = name == "header" and "article" in inside and not is_marked(m[3])  # holds the article's title
        aside = not hidden and (name in ASIDE and not own_header or name not in ("html", "body", "article", "main") and is_marked(m[3]))
        if name not in INLINE or aside or hidden and name == inside[hidden - 1]:
            inside.append(name)
        if aside:
            close()
            hidden = len(inside)
    close()
    return out


def between_surge_and_dive(found: list[tuple[str, int]], window: int = WINDOW, share: float = 0.2) -> list[str]:
    """The blocks from the first to the last window whose text is a fair share of a typical one, and on
    either side all further blocks, such as headings and short paragraphs, up to one that is mostly links."""
    lengths = [0 if 2 * linked > len(text) else len(text) for text, linked in found]
    sums = [sum(lengths[max(0, i - window + 1):i + window]) for i in range(len(lengths))]
    level = share * sorted(sums)[len(sums) // 2] if sums else 0
    dense = [i for i, s in enumerate(sums) if s >= level and lengths[i]]
    if not dense:  # all that is left are links: they are the text
        return [text for text, _ in found]
    first, last = dense[0], dense[-1]
    while first and lengths[first - 1]:
        first -= 1
    while last + 1 < len(lengths) and lengths[last + 1]:
        last += 1
    return [text for text, _ in found[first:last + 1]]


def main_text(page: str | None) -> str:
    """The article's blocks, joined by an empty line; an empty text if there are none."""
    return "\n\n".join(between_surge_and_dive(blocks(page or "")))


def extracted(pages: DataFrame) -> DataFrame:
    """``pages`` with its ``html`` column replaced by ``text``, the main text; a null html gives an empty text."""
    at = pages.columns.index("html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x) for x in batch.column(at).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(c for i, c in enumerate(batch.columns) if i != at), texts], names=[*(n for n in batch.schema.names if n != "html"), "text"])

    return pages.mapInArrow(run, StructType([f for f in pages.schema.fields if f.name != "html"]).add("text", "string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extracted(pages).withColumn("n_chars", F.length("text").cast("long"))
