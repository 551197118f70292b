"""Main text of web pages: what a site repeats on its pages is template, the rest is the article.

Every element outside the article is hashed with all it holds. Hashes are counted over the pages of a
host, each different page once, and elements found on several of them are removed. Elements that HTML or their class
mark as something other than the article go as well, so pages of small sites lose their menus too.
Text inside ``article`` or ``main`` stays even if a site repeats it, such as a licence below every article.

White space within a block becomes one space, and blocks are joined by one space in page order.

Defined cases: null and empty pages give an empty text. Pages without a host have no site template.
Copies of a page count as one page. Tags may be missing or crossed: an end tag closes what is open inside its
element, and one without a start is ignored. Other columns pass through, except those named like a result.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from touchline.llm.storage import staged

MANY_PAGES = 5

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style title textarea noscript iframe template xmp".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr".split())
REMOVED = set("nav aside footer form button select dialog menu object svg canvas audio video".split())
HEADING_AREAS = {"header", "head"}
ARTICLE = {"article", "main"}
ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol "
                     "p pre section table ul".split())
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
HOLDS_SIBLINGS = set("ul ol menu dl table select".split())

# Words in class, id or role that mark an element as something other than the article.
FURNITURE = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
                "newsletter subscribe popup modal overlay menu nav navbar navigation breadcrumb breadcrumbs sidebar footer masthead "
                "share sharing social related recommended pagination pager search login skip widget".split())
REMARKS = set("comment comments disqus replies respond".split())


@dataclass(slots=True)
class Element:
    tag: str
    parent: Element | None
    labels: frozenset[str] = frozenset()
    in_article: bool = False
    removed: bool = False
    holds_article: bool = False
    digest: int = 0
    parts: list[str] = field(default_factory=list)


def _labels(attributes: str) -> frozenset[str]:
    if not attributes or "=" not in attributes:
        return frozenset()
    return frozenset(w.lower() for groups in LABELS.findall(attributes) for w in LABEL_WORD.findall(" ".join(groups)))


def _close(stack: list[Element], depth: int) -> None:
    """Close the elements above ``depth``; each one's hash covers its tag and all it holds."""
    while len(stack) > depth:
        element = stack.pop()
        if not element.in_article:
            text = "\0".join(element.parts)
            element.digest = xxhash.xxh3_64_intdigest(f"{element.tag}\0{text}".encode("utf-8", "surrogatepass")) - (1 << 63)
            if text.strip("\0"):
                element.parent.parts.append(f"<{element.digest}>")
            else:
                element.digest = 0
            element.parts = []


def _opened(stack: list[Element], tag: str) -> int:
    """Where in the stack the element lies that a start tag closes by itself, or the stack's length."""
    if tag in ENDS_PARAGRAPH:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag == "p":
                return depth
            if stack[depth].tag not in INLINE:
                break
    elif tag in SIBLINGS:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in HOLDS_SIBLINGS:
                break
            if stack[depth].tag in SIBLINGS[tag]:
                return depth
    return len(stack)


def read_page(page: str) -> list[tuple[Element, str]]:
    """The page's texts, not yet decoded, with the elements that hold them; an empty text stands between blocks."""
    root = Element("", None)
    stack, texts, at, depths = [root], [], 0, {}
    while True:
        found = TAG.search(page, at)
        text = page[at:found.start() if found else len(page)]
        if text:
            texts.append((stack[-1], text))
            if not stack[-1].in_article and not text.isspace():
                stack[-1].parts.append(" ".join(text.split()))
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag, top = found[2].lower(), stack[-1]
        if tag not in INLINE:
            texts.append((top, ""))
        if found[1]:
            if depths.get(tag):
                depth = len(stack) - 1
                while stack[depth].tag != tag:
                    depth -= 1
                for element in stack[depth:]:
                    depths[element.tag] -= 1
                _close(stack, depth)
        elif tag in RAW:
            end = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            depth = _opened(stack, tag)
            for element in stack[depth:]:
                depths[element.tag] -= 1
            _close(stack, depth)
            top, labels = stack[-1], _labels(found[3])
            remark = bool(labels & REMARKS)
            article = tag in ARTICLE and not remark
            element = Element(tag, top, labels, top.in_article or article,
                              tag in REMOVED or tag in HEADING_AREAS and not top.in_article and tag != "head")
            if article and not top.in_article:
                above = top
                while above and not above.holds_article:
                    above.holds_article = True
                    above = above.parent
            stack.append(element)
            depths[tag] = depths.get(tag, 0) + 1
    _close(stack, 1)
    return texts


def _kept(element: Element, template: frozenset[int], known: dict[int, bool]) -> bool:
    """Whether neither the element nor one around it is removed."""
    path = []
    while element.parent and id(element) not in known:
        path.append(element)
        element = element.parent
    keep = known.get(id(element), True)
    for element in reversed(path):
        marked = element.labels & (FURNITURE | REMARKS) and element.tag not in ("html", "body", *ARTICLE) and not element.holds_article
        remark = element.tag in ARTICLE and element.labels & REMARKS
        repeated = element.digest in template and not element.holds_article and element.tag not in ("html", "body")
        keep = keep and not (element.removed or marked or remark or repeated)
        known[id(element)] = keep
    return keep


def main_text(page: str | None, template: frozenset[int] = frozenset()) -> str:
    """The article's text, without the elements whose hashes are in ``template``."""
    texts, known = read_page(page or ""), {}
    pieces = [markup.unescape(text) or " " for element, text in texts if not text or _kept(element, template, known)]
    return " ".join("".join(pieces).split())


def element_hashes(page: str | None) -> list[int]:
    """Hashes of the elements that may belong to a site's template: those outside the article that hold text."""
    texts, seen = read_page(page or ""), {}
    for element, _ in texts:
        while element.parent and id(element) not in seen:
            seen[id(element)] = element
            element = element.parent
    return sorted({e.digest for e in seen.values() if e.digest and not e.holds_article})


def _site_templates(pages: DataFrame, many: int) -> DataFrame:
    """(_host, _page, _template): for each different page, its elements that at least ``many`` pages of its host have."""

    @F.pandas_udf("array<bigint>")
    def hashes(texts: pd.Series) -> pd.Series:
        return texts.map(element_hashes)

    different = staged(pages.where("_host is not null and _page is not null").select("_host", "_page", hashes("_html").alias("elements"))
                       .groupBy("_host", "_page").agg(F.first("elements").alias("elements")), "page-elements")
    elements = different.select("_host", "_page", F.explode("elements").alias("element"))
    repeated = elements.groupBy("_host", "element").agg(F.count("*").alias("pages")).where(F.col("pages") >= many).drop("pages")
    return elements.join(repeated, ["_host", "element"]).groupBy("_host", "_page").agg(F.collect_list("element").alias("_template"))


def extract_text(pages: DataFrame, many: int = MANY_PAGES) -> DataFrame:
    """Replace ``html`` by ``text``, the main text of each row of ``pages`` (url, html, ...), and its length ``n_chars``."""
    kept = [c for c in pages.columns if c.lower() not in ("text", "n_chars", "html")]
    host = F.nullif(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]+)", 1)), F.lit(""))
    rows = pages.select(*(F.col(f"`{c}`") for c in kept), F.col("html").cast("string").alias("_html"),
                        F.when(host.isNotNull(), F.xxhash64(host)).alias("_host"), F.xxhash64("html").alias("_page"))

    @F.pandas_udf(StringType())
    def texts(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for sources, templates in parts:
            yield pd.Series([main_text(h, frozenset(() if t is None else t.tolist())) for h, t in zip(sources, templates)], dtype=object)

    return (rows.join(_site_templates(rows, many), ["_host", "_page"], "left")
            .select(*(F.col(f"`{c}`") for c in kept), texts("_html", "_template").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("bigint")))
