"""Extracts the main text of web pages where the pages of a host agree that it is.

Each page's containers are scored by the text in them that is neither link nor side
matter. The best one's path of tags and classes, digits taken as alike, is the page's
vote. The path with most votes on a host then says where the text of its pages is; a
page without such a container is read by its own vote.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import saved
from reviewlens.llm.urls import host_of

CONTAINERS = {"body", "div", "article", "main", "section", "td", "center"}
BLOCKS = CONTAINERS | set(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hgroup hr html li ol p pre"
    " summary table tbody tfoot thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold main text, and words in a class, id or role that say so.
SIDE_TAGS = set(
    "aside audio button canvas dialog footer form head iframe menu nav noscript object script select style svg template"
    " textarea title video".split()
)
SIDE_WORDS = set(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice"
    " notices overlay pager pagination popup promo promotion recommended related replies respond search share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
#: Tags that end an open element of the kind: a list item ends the one before.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Share of the text that a container within another needs to be the better one.
MOST = 0.6


def is_side(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    """Whether the element is a menu, notice, form or other side matter, by its tag or what it is called."""
    if tag in SIDE_TAGS or "hidden" in attrs or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    called = re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(attrs.get(a) or "" for a in ("class", "id", "role"))).lower()
    # "with-sidebar" and the like are said of what stands beside one.
    said = set(re.findall(r"[a-z]+", re.sub(r"\b(has|no|with|without)[-_ ]+[a-z]+", " ", called)))
    return bool(said & SIDE_WORDS) or ("header" in said and not in_article)


class Page(HTMLParser):
    """The text blocks of a page, each with the container that it is in."""

    def __init__(self, html: str | None) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, container, whether it is side matter
        self.n_open: Counter[str] = Counter()
        # A path is a hash of the parent's path and the own name, so it has one length at any depth.
        self.paths, self.parents, self.tags = [""], [0], [""]
        self.blocks: list[tuple[int, str, int]] = []  # container, text, characters outside links
        self.text: list[str] = []
        self.links, self.at = 0, 0
        self.feed(html or "")
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.at, text, max(0, len(text) - self.links)))
        self.text, self.links = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in SIDE_TAGS:
            self.end_block()
            self.leave({"p"}, BLOCKS - {"p"})
            self.leave(ENDS.get(tag, set()), {"ul", "ol", "dl", "table"})
        if tag in VOID:
            self.text += [" "] * (tag == "br")
            return
        _, container, side = self.open[-1]
        side = side or is_side(tag, dict(attrs), self.n_open["article"] > 0)
        if tag in CONTAINERS:
            name = re.sub(r"\d+", "0", " ".join((dict(attrs).get("class") or "").split()))
            self.paths.append(xxhash.xxh3_64_hexdigest(f"{self.paths[container]}>{tag}.{name}"))
            self.parents.append(container)
            self.tags.append(tag)
            container = len(self.paths) - 1
        self.n_open[tag] += 1
        self.open.append((tag, container, side))
        self.at = container

    def leave(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` is open inside it."""
        if not any(self.n_open[t] for t in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                self.n_open.subtract(t for t, _, _ in self.open[i:])
                del self.open[i:]
                self.at = self.open[-1][1]
                return
            if self.open[i][0] in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in SIDE_TAGS:
            self.end_block()
        elif tag == "br":
            self.text.append(" ")
        self.leave({tag}, set() if tag in BLOCKS or tag in SIDE_TAGS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)
            if any(t == "a" for t, _, _ in self.open[-4:]):
                self.links += len(data)

    def best(self) -> int:
        """The container to take: from the whole page inwards while one holds most of the text, down to an article."""
        score = [0] * len(self.paths)
        for container, _, n in self.blocks:
            score[container] += n
        for i in range(len(score) - 1, 0, -1):
            score[self.parents[i]] += score[i]
        inner: dict[int, int] = {}
        for i in range(1, len(score)):
            if score[i] > score[inner.get(self.parents[i], 0)] * (self.parents[i] in inner):
                inner[self.parents[i]] = i
        at = 0
        while self.tags[at] != "article" and at in inner and score[inner[at]] > 0 and score[inner[at]] >= MOST * score[at]:
            if self.tags[inner[at]] == "section" and self.tags[at] not in ("", "body"):
                break
            at = inner[at]
        return at

    def main_text(self, path: str | None) -> str:
        """The blocks in the containers at ``path``; in the page's own best one if those are missing or empty."""
        inside = [p == path for p in self.paths]
        for i in range(1, len(inside)):
            inside[i] = inside[i] or inside[self.parents[i]]
        if not any(inside[c] for c, _, _ in self.blocks):
            best = self.best()
            for i in range(len(inside)):
                inside[i] = i == best or (i > 0 and inside[self.parents[i]])
        return "\n".join(text for c, text, _ in self.blocks if inside[c])


def votes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Each page's own path to its main text; null for a page without text."""
    for batch in batches:
        pages = [Page(html) for html in batch]
        yield pd.Series([p.paths[p.best()] if p.blocks else None for p in pages], dtype=object)


def texts(pages: pd.Series, paths: pd.Series) -> pd.Series:
    return pd.Series([Page(html).main_text(path) for html, path in zip(pages, paths)], dtype=object)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each page.

    Blocks are joined by line feeds, with single spaces inside them. Null, empty and
    textless pages have an empty text. Pages without an address vote among themselves.
    """
    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    voted = hosted.select("host", F.pandas_udf(votes, "string")("html").alias("path")).filter("path is not null")
    counted = voted.groupBy("host", "path").count()
    winners = saved(counted.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path")))
    text = F.pandas_udf(texts, "string")("html", "path")
    read = hosted.join(winners, "host", "left").select("page_id", "url", text.alias("text"))
    return read.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
