"""Extract the main text of web pages with a style tree per site.

The pages of one host are merged into a style tree: elements with the same tags
and classes on the way from the root are one node.  Each node gets an importance
from the entropy of what it holds over the host's pages, where copies of a page
count once.  A branch that shows
the same content everywhere tells nothing about a page and is removed; one whose
content changes is kept.  Branches whose presentation alone says what they are
(menus, page headers and footers, sidebars, notices, adverts, forms, comments)
have no importance on any page, which also serves hosts with few pages.  Layout
elements around an article or main element, such as a form or a box named after
its sidebar, do not set it aside, and inside an article single words of names
decide nothing.

On pages with an article or main element only its branches count.  They are
judged in the same way, but over distinct articles, so that an article shown on
several pages is not taken for a box that the site repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import staged

#: Pages that a node must be on before its content is judged, and the importance below which it goes.
LEAST_PAGES, LEAST_IMPORTANCE = 5, 0.2

#: Elements whose content is text for programs, not readers.
_RAW = "script style noscript template textarea title iframe svg math object canvas audio video".split()
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run inside a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rt rp s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_ASIDE = frozenset("nav footer aside form button select option datalist dialog menu head fieldset".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
#: Words in class names and ids that name such branches.
_ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
    "notices popup modal overlay newsletter subscribe subscription signup login sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs header masthead footer comment comments reply replies respond disqus related share sharing social pagination "
    "pager toolbar widget skip search".split()
)
#: Names, inside an article, of what others wrote there; it changes from page to page as the article does.
_FOREIGN_NAMES = frozenset(
    "ad ads advert adverts advertisement comment comments comment-list comments-area commentlist respond disqus_thread".split()
)
_MAIN = frozenset(("article", "main"))
#: Elements that hold a whole page or article and are never removed for what they hold.
_WHOLE = frozenset(("html", "body", "article", "main"))
#: An element that ends an open one of the listed kinds.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "body": {"head"},
}
_SCOPES = frozenset("ul ol dl table tbody thead tfoot select article section div body html".split())

#: A tag's attributes.  A quote opens a quoted value only right after the equals sign; elsewhere it is a plain character.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>" + "|".join(_RAW) + r")\b" + _ATTRIBUTES + r">.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>" + _ATTRIBUTES + r")>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s=/]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]*+)))?+")

#: Where a text is: on the page, in its main element, or in an article.
_PAGE, _IN_MAIN, _IN_ARTICLE = range(3)
#: Whether a branch is set aside: not, except for an article or main element in it, or except for a main element.
_KEPT, _LOOSE, _FIRM = range(3)

Block = tuple[tuple[int, ...], int, str]


def _style(name: str, attributes: str, place: int, parent: str) -> tuple[str, int]:
    """(how an element presents itself, whether that alone sets it aside: _KEPT, _LOOSE or _FIRM)."""
    found: dict[str, str] = {}
    for attribute, *values in _ATTRIBUTE.findall(attributes):
        found.setdefault(attribute.lower(), "".join(values).lower())  # of an attribute given twice, the first counts
    words = [w for key in ("class", "id") for w in re.findall(r"[^\W\d_]+", found.get(key, ""))]
    names = {*found.get("class", "").split(), *found.get("id", "").split()}
    firm = (name in _ASIDE and name != "form") or (name not in _MAIN and not _FOREIGN_NAMES.isdisjoint(names))
    telling = _ASIDE_WORDS if place == _PAGE else _ASIDE_WORDS - {"header"} if place == _IN_MAIN else frozenset()
    loose = (
        (name == "form" and parent != "body")  # some sites put the whole page into a form
        or (name == "header" and place == _PAGE)
        or found.get("role") in _ASIDE_ROLES
        or "hidden" in found
        or found.get("aria-hidden") == "true"
        or "display:none" in found.get("style", "").replace(" ", "")
        or (name not in _WHOLE and not telling.isdisjoint(words))
    )
    return " ".join([name, *sorted(set(words))]), _FIRM if firm else _LOOSE if loose else _KEPT


def _step(path: int, style: str) -> int:
    return int.from_bytes(blake2b(f"{path} {style}".encode(), digest_size=8).digest(), "little", signed=True)


def text_blocks(html: str) -> list[Block]:
    """(nodes, place, text) of each block of a page that is not set aside.

    The nodes are those below the body, main element or article that the block is
    in.  Where there is a main element or an article, only blocks in one come back.
    Unclosed and misnested elements are closed as browsers do; text without any
    element is a block of the page.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, int, int, int]] = [("", 0, _KEPT, _PAGE)]  # name, node, set aside, place
    held: list[str] = []

    def read(text: str) -> None:
        if not stack[-1][2]:
            held.append(text)

    def close_block() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            place = stack[-1][3]
            blocks.append((tuple(s[1] for s in stack[1:] if s[3] == place and s[0] not in _WHOLE), place, text))

    at = 0
    for token in _TOKEN.finditer(html):
        read(html[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if name == "br":
            read(" ")
        if not name or (name in _VOID and name in _INLINE):
            continue
        style, alone = ("", _KEPT) if token["end"] else _style(name, token["attributes"], stack[-1][3], stack[-1][0])
        opened = any(s[0] == name for s in stack)
        if name not in _INLINE:
            close_block()
        elif not alone and not opened:
            continue  # runs on in its block; only inline elements that are set aside are followed
        if name in _VOID:
            continue
        if token["end"]:
            while opened and stack.pop()[0] != name:
                pass
            continue
        if name not in _INLINE:
            _end_implied(stack, name)
        _, node, aside, place = stack[-1]
        place = max(place, {"main": _IN_MAIN, "article": _IN_ARTICLE}.get(name, _PAGE))
        if name == "main" or (name == "article" and aside == _LOOSE):
            aside = _KEPT
        stack.append((name, _step(node, style), max(aside, alone), place))
    read(html[at:])
    close_block()
    return [b for b in blocks if b[1] > _PAGE] or blocks


def _end_implied(stack: list[tuple[str, int, int, int]], name: str) -> None:
    """Close the elements that the start of a block element `name` ends: a paragraph, or a sibling such as the last item."""
    if stack[-1][0] == "p":
        stack.pop()
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth][0] in _ENDS.get(name, ()):
            del stack[depth:]
            return
        if stack[depth][0] in _SCOPES:
            return


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, without a port; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def style_trees(pages: DataFrame) -> DataFrame:
    """(host, node, pages, importance) of every node of each host's style tree.

    Pages of a host with the same blocks count as one page, however often it was fetched.
    Nodes in an article are counted over distinct articles, whatever is around them.
    importance is the entropy of the node's content over the pages that have it,
    as a share of the largest possible: 0 for one content everywhere, 1 for a
    content of its own on each page.
    """

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, copies, nodes, texts = [], [], [], []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                blocks = text_blocks(html or "")
                for place in sorted({b[1] for b in blocks}):
                    held: dict[int, object] = {}
                    page = blake2b(digest_size=16)
                    for path, _, text in (b for b in blocks if b[1] == place):
                        page.update(f"{path} {text}\n".encode("utf-8", "replace"))
                        for node in set(path):
                            held.setdefault(node, blake2b(digest_size=8)).update(text.encode("utf-8", "replace") + b"\n")
                    hosts.append(host)
                    copies.append(page.digest())
                    nodes.append(list(held))
                    texts.append([int.from_bytes(h.digest(), "little", signed=True) for h in held.values()])
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(hosts, pa.string()), pa.array(copies, pa.binary()), pa.array(nodes, lists), pa.array(texts, lists)],
                names=["host", "page", "nodes", "contents"],
            )

    n = F.col("pages")
    return (
        pages.select(host_of(F.col("url")).alias("host"), "html")
        .mapInArrow(contents, "host string, page binary, nodes array<long>, contents array<long>")
        .dropDuplicates(["host", "page"])
        .select("host", F.inline(F.arrays_zip(F.col("nodes").alias("node"), F.col("contents").alias("content"))).alias("node", "content"))
        .groupBy("host", "node", "content").agg(F.count("*").alias("n"))
        .groupBy("host", "node").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log2("n")).alias("repeated"))
        .select("host", "node", "pages", F.when(n > 1, 1 - F.col("repeated") / (n * F.log2(n))).otherwise(1.0).alias("importance"))
    )


def main_text(pages: DataFrame, trees: DataFrame) -> DataFrame:
    """(page_id, url, text): the blocks of each page's article, joined by a line feed.

    Null and empty pages, and pages of boilerplate alone, give an empty text.  One
    row comes back per input row; other columns are ignored.
    """
    removed = staged(
        trees.where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE))
        .groupBy("host").agg(F.collect_set("node").alias("removed"))
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, gone in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                gone = set(gone or ())
                texts.append("\n".join(t for path, _, t in text_blocks(html or "") if gone.isdisjoint(path)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return (
        pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
        .join(removed, "host", "left")
        .select("page_id", "url", "html", "removed")
        .mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
    )
