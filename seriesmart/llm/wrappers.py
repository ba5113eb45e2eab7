"""Main text of web pages, by wrappers inferred from pages of the same host.

A page is read as a stream of tags and texts. Pages of one host come from one template,
so their streams are folded and aligned one after the other into a wrapper: a regular
expression without alternatives. Neighbouring copies of the same tags become a repeated
group, parts that only some pages have become optional, and texts that differ become
slots. What all pages of a host have at the same place, and slots that only hold links, are
furniture. The article is what fills the other slots. Adverts and reader comments fill slots
too, so element names and words in the markup tell those apart.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections import Counter
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesmart.session import stored

PAGES_PER_HOST = 8     # pages that a wrapper is inferred from, at most
MIN_PAGES = 4          # fewer pages can't show what is fixed

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|textarea|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^<>]*+)>",
    re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements that never hold article text.
_FURNITURE = {"head", "title", "nav", "header", "footer", "aside", "form", "menu", "button", "dialog"}
# Words in class, id or role that mark menus, notices, adverts and reader comments.
_MARKS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
          "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "menu", "nav", "navbar", "navigation",
          "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor",
          "sponsored", "subscribe", "toolbar", "widget"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
           "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_REGION = {"article", "main"}
_PAGE = {"html", "body", *_REGION}   # what a word in their markup says holds for the page, not for its text


@dataclass
class Block:
    """A run of text without a block boundary in it, and where it stands."""

    place: str          # enclosing block elements
    parts: list[str] = field(default_factory=list)
    linked: int = 0     # characters inside links
    marked: bool = False   # in furniture, by the markup
    inside: bool = False   # in an article or main region

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def _is_furniture(name: str, attributes: str) -> bool:
    if name in _FURNITURE or name in _PAGE:
        return name in _FURNITURE
    words = {w for found in _ATTRIBUTE.findall(attributes) for w in re.split(r"[^a-z0-9]+", "".join(found).lower())}
    return bool(words & _MARKS)


def _ends(tokens: list[re.Match]) -> dict[int, int]:
    """Number of the closing tag for each opening one that has it."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for at, token in enumerate(tokens):
        name = (token[3] or "").lower()
        if name and name not in _INLINE and name not in _VOID:
            if not token[2]:
                opened.setdefault(name, []).append(at)
            elif opened.get(name):
                ends[opened[name].pop()] = at
    return ends


def blocks(page: str | None) -> list[Block]:
    """All texts of a page, in order.

    Tags may be left open: furniture without an end lasts until an article or main region starts.
    """
    page = page or ""
    tokens = list(_TOKEN.finditer(page))
    ends = _ends(tokens)
    found: list[Block] = []
    path: list[str] = []
    marked_to, links, region, at = -1, 0, 0, 0
    block = Block("")

    def take(text: str) -> None:
        if text:
            block.parts.append(entities.unescape(text) if "&" in text else text)
            if links:
                block.linked += len(text)

    for number, token in enumerate(tokens):
        take(page[at:token.start()])
        at = token.end()
        name, closing = (token[3] or "").lower(), bool(token[2])
        if name in _INLINE:
            if name == "a":
                links = max(0, links + (-1 if closing else 1))
        if not name or name in _INLINE:
            continue
        if block.parts and block.text:
            found.append(block)
        if closing:
            region -= name in _REGION and region > 0
            if name in path:
                del path[len(path) - 1 - path[::-1].index(name):]
        elif name not in _VOID:
            furniture_here = _is_furniture(name, token[4])
            if name in _REGION and not furniture_here and marked_to == len(tokens):
                marked_to = number - 1
            if furniture_here and number > marked_to:
                marked_to = ends.get(number, len(tokens))
            region += name in _REGION and number > marked_to
            if name == "p" and path and path[-1] == "p":
                path.pop()
            path.append(name)
        links = 0
        block = Block("/".join(path), marked=number < marked_to, inside=region > 0)
    take(page[at:])
    return [*found, block] if block.parts and block.text else found


# A wrapper is a list of items: [place, text or None for a slot, share of links, optional, repeated, pages].

def _folded(page: list[Block], everywhere: set[tuple[str, str]]) -> list[list]:
    """The page as wrapper items, copies of the same place side by side as one repeated slot.

    Texts that stand ``everywhere`` at their place are fixed and stay apart.
    """
    items: list[list] = []
    for block in page:
        text = block.text
        share = block.linked / max(1, len(text))
        if (items and items[-1][0] == block.place and items[-1][1] != text and share == items[-1][2] == 0
                and not everywhere & {(block.place, text), tuple(items[-1][:2])}):
            items[-1] = [block.place, None, 0.0, False, True, 1]
        else:
            items.append([block.place, text, share, False, False, 1])
    return items


def _align(wrapper: list[list], page: list[list]) -> list[list]:
    """The wrapper widened so that it also matches ``page``."""
    merged: list[list] = []
    keys = [[(item[0], item[1] if item[1] and len(item[1]) < 200 else None) for item in side] for side in (wrapper, page)]
    if not set(keys[0]) & set(keys[1]):
        keys = [[item[0] for item in side] for side in (wrapper, page)]
    for kind, a, b, c, d in SequenceMatcher(None, *keys, autojunk=False).get_opcodes():
        left, right = wrapper[a:b], page[c:d]
        if kind == "equal" or [i[0] for i in left] == [i[0] for i in right]:
            merged += [[x[0], x[1] if x[1] == y[1] else None, min(x[2], y[2]), x[3] or y[3], x[4] or y[4], x[5] + y[5]]
                       for x, y in zip(left, right)]
        else:
            merged += [[*item[:3], True, *item[4:]] for item in left + right]
    return merged


def infer_wrapper(pages: list[list[Block]]) -> list[list]:
    """The wrapper that matches all ``pages``, aligned one after the other."""
    everywhere = set.intersection(*({(b.place, b.text) for b in page} for page in pages))
    wrapper = _folded(pages[0], everywhere)
    for page in pages[1:]:
        wrapper = _align(wrapper, _folded(page, everywhere))
    return wrapper


def furniture(pages: list[list[Block]]) -> dict[str, list]:
    """What to leave out on a host: texts fixed at a place, and places that only ever hold links.

    Copies of one page would make an article look fixed. So of the texts that few pages
    have, a page must not share half with an earlier one, or it doesn't count.
    """
    shared = Counter(text for page in pages for text in {b.text for b in page})
    different: list[list[Block]] = []
    seen: list[set[str]] = []
    for page in pages:
        own = {b.text for b in page if shared[b.text] * 2 <= len(pages)}
        if own and all(len(own & other) * 2 < min(len(own), len(other)) for other in seen):
            different.append(page)
            seen.append(own)
    if len(different) < MIN_PAGES:
        return {}
    wrapper = infer_wrapper(different)
    fixed = sorted({(item[0], item[1]) for item in wrapper if item[1] and item[5] == len(different)})
    plain = {b.place for page in different for b in page if b.linked < 0.9 * len(b.text)}
    links = sorted({item[0] for item in wrapper if item[2] >= 0.9 and item[5] > 1} - plain)
    return {k: v for k, v in (("fixed", fixed), ("links", links)) if v}


@lru_cache(maxsize=4096)
def _read(rules: str | None) -> tuple[frozenset, frozenset]:
    rules = json.loads(rules) if rules else {}
    return frozenset(map(tuple, rules.get("fixed", ()))), frozenset(rules.get("links", ()))


def main_text(page: str | None, rules: str | None = None) -> str:
    """The article of a page, its blocks joined by one space, without its host's furniture.

    Where the page marks an article or main region only that region counts.
    """
    fixed, links = _read(rules)
    found = [b for b in blocks(page) if not b.marked]
    found = [b for b in found if b.inside] or found
    return " ".join(b.text for b in found if (b.place, b.text) not in fixed and b.place not in links)


def _host(url: str) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def host_rules(pages: DataFrame, per_host: int = PAGES_PER_HOST) -> DataFrame:
    """``(host, rules)`` for hosts whose wrapper has furniture, inferred from ``per_host`` pages each.

    Pages are drawn by a hash of their id: the lowest ranked of about eight times as many, a
    share that follows from the number of pages on the host. So a host with a third of
    all pages sends few to one task, and none gets too few by chance.
    """
    pages = pages.select("page_id", _host("url").alias("host"), "html", F.pmod(F.xxhash64("page_id", F.lit("wrapper")), F.lit(1 << 30)).alias("draw"))
    hosts = stored(pages.groupBy("host").agg(F.count("*").alias("n")).filter(F.col("n") >= MIN_PAGES), "hosts")
    some = pages.join(hosts, "host").filter(F.col("draw") * F.col("n") < 8 * per_host * (1 << 30))
    rank = F.row_number().over(Window.partitionBy("host").orderBy("draw", "page_id", "html"))
    drawn = some.withColumn("rank", rank).filter(F.col("rank") <= per_host).select("host", "page_id", "html")

    def infer(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["page_id", "html"])
        rules = furniture([blocks(page) for page in group["html"]])
        return pd.DataFrame({"host": [group["host"].iloc[0]], "rules": [json.dumps(rules, ensure_ascii=False)]}
                            if rules else {"host": [], "rules": []}).astype(object)

    return drawn.groupBy("host").applyInPandas(infer, "host string, rules string")


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` per row of ``pages(page_id, url, html)``.

    ``text`` is the article without menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, styles, markup and reader comments; it is empty for null or empty
    pages. ``n_chars`` counts its code points. Hosts with too few differing pages for a
    wrapper, and pages without a host, are read by their own markup alone.
    """
    rules = stored(host_rules(pages), "wrappers")

    def batches(rows):
        for batch in rows:
            texts = [main_text(page.as_py(), rule.as_py()) for page, rule in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    schema = T.StructType([T.StructField("page_id", pages.schema["page_id"].dataType),
                           T.StructField("url", T.StringType()), T.StructField("text", T.StringType()),
                           T.StructField("n_chars", T.LongType())])
    return (pages.select("page_id", "url", "html", _host("url").alias("host")).join(rules, "host", "left")
            .select("page_id", "url", "html", "rules").mapInArrow(batches, schema))
