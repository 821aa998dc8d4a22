"""Main text of web pages by scoring the page's tree.

Every paragraph passes points for its length and its commas to the elements
that contain it, fewer the further up. An element's points are discounted by
the share of its text that is link text. The best container is the main text,
with all that stands around it except menus: elements that are mostly links.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never hold main text.
OUTSIDE = frozenset(
    "aside button canvas datalist dialog footer head iframe input label menu nav noscript object script search select "
    "style svg template textarea title".split()
)
OUTSIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words in a class or id that mark menus, adverts, comments and the like.
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr "
    "masthead menu modal nav navbar newsletter popup promo sidebar signup sponsor sponsored subscribe subscription toolbar".split()
)
#: Words that do so only alone or beside words of the first or the last list: "related-posts", but not "related-work".
UNSURE_NAMES = frozenset("banner header navigation notice promoted related respond share sharing social widget".split())
PLAIN_NAMES = frozenset(
    "area articles bar block box buttons container content icons inner items left links list main media page post posts right row section "
    "site stories top wrap wrapper".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag of the first kind ends an open element of the second kind.
ENDS = {
    **dict.fromkeys(BLOCKS, ("p",)),
    "li": ("p", "li"), "dt": ("p", "dt", "dd"), "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"), "th": ("p", "td", "th"), "tr": ("p", "td", "th", "tr"),
}
#: Open elements beyond which an implied end does not reach.
SCOPE = frozenset("article aside body div dl footer form header html main nav ol section table ul".split())
NAME = re.compile("[a-z]+")
#: Share of a paragraph's points for its parent, the parent's parent and so on.
LEVELS = (1.0, 0.5, 0.25, 0.125)
#: Outside the best container, text with a larger share of link text is a menu.
MENU_LINKS = 0.5
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class PageTree(HTMLParser):
    """The elements of a page in document order, with the text blocks inside them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents = ["#page"], [-1]
        self.text_chars, self.link_chars = [0], [0]
        self.open, self.outside, self.links = [0], 0, 0
        self.skipped = [False]
        self.blocks: list[tuple[int, str, bool]] = []
        self.words: list[str] = []
        self.linked = 0
        # Open elements by name, and the characters of prose in each outermost form.
        self.count: Counter[str] = Counter()
        self.forms: list[int] = []
        self.prose: dict[int, int] = {}

    def finish_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((self.open[-1], text, self.linked > MENU_LINKS * len(text)))
            if self.forms and (self.count["p"] or self.in_article()):
                self.prose[self.forms[0]] += len(text)
        self.words, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.finish_block()
        if tag == "br":
            self.words.append("\n")
        if tag in VOID:
            return
        for ended in ENDS.get(tag, ()):
            self.end(ended, within=SCOPE)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.text_chars.append(0)
        self.link_chars.append(0)
        self.open.append(len(self.tags) - 1)
        outside = tag in OUTSIDE or tag == "header" and not self.in_article()
        self.skipped.append(outside or bool(attrs) and tag not in ("body", "html", "article", "main") and self.is_outside(attrs))
        self.count[tag] += 1
        if tag == "form":
            self.forms.append(len(self.tags) - 1)
            self.prose[len(self.tags) - 1] = 0
        self.outside += self.skipped[-1]
        self.links += tag == "a"

    def in_article(self) -> bool:
        return bool(self.count["article"] or self.count["main"])

    def handle_endtag(self, tag):
        self.end(tag)

    def end(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        if not self.count[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[depth]]
            if name == tag:
                if tag in BLOCKS:
                    self.finish_block()
                self.close_down_to(depth)
                return
            if name in within:
                return

    def close_down_to(self, depth: int) -> None:
        while len(self.open) > depth:
            node = self.open.pop()
            self.skipped_end(node)

    def skipped_end(self, node: int) -> None:
        parent = self.parents[node]
        self.outside -= self.skipped.pop()
        self.links -= self.tags[node] == "a"
        self.count[self.tags[node]] -= 1
        if self.tags[node] == "form":
            self.forms.pop()
        if parent >= 0:
            self.text_chars[parent] += self.text_chars[node]
            self.link_chars[parent] += self.link_chars[node]

    def handle_data(self, data):
        if not self.outside:
            self.words.append(data)
            size = len(data.strip())
            self.text_chars[self.open[-1]] += size
            if self.links:
                self.link_chars[self.open[-1]] += size
                self.linked += size

    @staticmethod
    def is_outside(attrs) -> bool:
        for name, value in attrs:
            if value and name in ("class", "id"):
                for words in map(NAME.findall, value.lower().split()):
                    if not OUTSIDE_NAMES.isdisjoint(words) or not UNSURE_NAMES.isdisjoint(words) and UNSURE_NAMES.union(PLAIN_NAMES).issuperset(words):
                        return True
            if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in OUTSIDE_ROLES:
                return True
        return False

    def main_blocks(self) -> list[str]:
        self.finish_block()
        self.close_down_to(0)
        # A form goes, unless it wraps most of the page and holds its prose.
        gone = [False]
        for node, parent in enumerate(self.parents[1:], 1):
            gone.append(gone[parent] or 2 * self.prose.get(node, self.text_chars[0]) <= self.text_chars[0])
        self.blocks = [block for block in self.blocks if not gone[block[0]]]
        points: dict[int, float] = {}
        for node, text, _ in self.blocks:
            worth = 1 + text.count(",") + len(text) / 100
            if self.tags[node] in ("p", "pre", "li", "td", "blockquote", *HEADINGS):
                node = self.parents[node]
            for share in LEVELS:
                if node < 0:
                    break
                points[node] = points.get(node, 0.0) + share * worth
                node = self.parents[node]
        if not points:
            return []
        score = {n: p * (1 - self.link_chars[n] / max(self.text_chars[n], 1)) for n, p in points.items()}
        best = max(score, key=lambda n: (score[n], -n))
        above = best
        while above >= 0 and self.tags[above] not in ("article", "main"):
            above = self.parents[above]
        best = above if above >= 0 else best
        above, kept = self.ancestors(best), []
        for node, parent in enumerate(self.parents):
            if node == best or node in above:
                kept.append(True)
            elif parent in above:
                kept.append(self.tags[node] in HEADINGS or self.link_chars[node] <= MENU_LINKS * self.text_chars[node])
            else:
                kept.append(kept[parent])
        return [text for node, text, menu in self.blocks if kept[node] and not (menu and node in above)]

    def ancestors(self, node: int) -> set[int]:
        found = set()
        while (node := self.parents[node]) >= 0:
            found.add(node)
        return found


def main_text(html: str | None) -> str:
    """The main text of a page, one block per line; empty for null, empty or text-free pages."""
    if not html:
        return ""
    tree = PageTree()
    tree.feed(html)
    tree.close()
    return "\n".join(tree.main_blocks())


def extracted(html: Column) -> Column:
    """:func:`main_text` of a column of pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(html)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every stored page."""
    pages = spark.read.parquet(f"{sf_dir.rstrip('/')}/pages.parquet")
    return pages.select("page_id", "url", extracted(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
