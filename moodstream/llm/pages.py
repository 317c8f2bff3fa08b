"""Main text of web pages, found by the pages of a host together.

One page alone may mislead: a short article loses to a long sidebar, or a
container nests deeper than usual.  So every page scores its containers and
votes for the best one, named by its generalised path of tags and classes.
Spark counts the votes per host, and every page is extracted again from the
container that its host agrees on.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm.shared import text_of, written
from moodstream.session import ship_package
from moodstream.sources.tables import read_table

#: A path wins if this share of a host's votes is for it.  A host can have
#: several page layouts, hence several winners, ten at most.
WINNING_SHARE = 0.1
#: A child is the better container if it holds this share of the prose.
MOST = 0.85
#: An article or main element needs only this share.
HALF = 0.5
#: Steps of a path that count, from the container upwards.
STEPS = 12

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINERS = frozenset("html body main article section div td center form".split())
#: Elements whose edges end a block of text.
_BLOCKS = _CONTAINERS - {"td"} | _HEADINGS | frozenset(
    "address aside blockquote caption dd details dl dt fieldset figcaption figure footer header hr li menu nav "
    "ol p pre summary table tbody tfoot thead tr ul".split())
#: Elements that an opening tag ends, up to the nearest enclosing element of the second set.
_ENDS = {
    **dict.fromkeys(_BLOCKS - {"tr", "tbody", "thead", "tfoot", "caption"}, (frozenset({"p"}), _CONTAINERS | {"li", "blockquote"})),
    "li": (frozenset({"li"}), frozenset({"ul", "ol", "menu"})),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "tr": (frozenset({"tr"}), frozenset({"table"})),
    "td": (frozenset({"td", "th"}), frozenset({"table", "tr"})),
    "th": (frozenset({"td", "th"}), frozenset({"table", "tr"})),
    "option": (frozenset({"option"}), frozenset({"select"})),
}

#: Elements that never hold article text.
_JUNK_TAGS = frozenset(
    "head title script style noscript template nav menu footer aside form button select textarea label "
    "iframe object svg canvas dialog audio video".split())
_JUNK_ROLES = frozenset("navigation banner contentinfo complementary search alert dialog alertdialog menu menubar form".split())
#: Words in a class or id that mark menus, notices, adverts, reader comments and the like.
_JUNK_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr "
    "notice notices alert popup modal overlay newsletter subscribe subscription signup login share sharing social "
    "breadcrumb breadcrumbs menu nav navbar navigation sidebar widget related recommended footer comment comments "
    "reply replies respond disqus pagination pager toolbar search".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: ``has-sidebar`` describes what stands beside an element, not the element.
_BESIDE = frozenset("has with no without".split())
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def _name_words(attrs: dict[str, str]) -> set[str]:
    """The words of an element's class and id that tell what it is."""
    words = set()
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
        parts = [part.lower() for part in _WORD.findall(name)]
        words.update(p for i, p in enumerate(parts) if i == 0 or parts[i - 1] not in _BESIDE)
    return words


class _Page(HTMLParser):
    """A page as pieces of text in order, and elements as ranges of pieces."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.pieces: list[str | None] = []  # None ends a block
        self.prose: list[int] = []          # characters outside links
        self.tags, self.keys, self.parents, self.starts, self.ends = ["html"], [()], [-1], [0], [0]
        self.junk: list[tuple[int, int]] = []
        self.titles: list[int] = []         # first pieces of h1 elements
        self.articles: list[int] = []       # first pieces of elements that begin an article
        self.menus: list[int] = []          # first pieces of nav elements
        self.title = ""
        self.open = [0]
        self.counts: dict[str, int] = {}
        self.suspects: dict[int, str] = {}
        self.feed(html)
        if html.rfind("<!--") > html.rfind("-->"):
            self.rawdata = ""  # a comment without end reaches to the end of the page
        self.close()
        while self.open:
            self._leave()
        steps = [0] * (len(self.pieces) + 1)
        for start, end in self.junk:
            steps[start] += 1
            steps[end] -= 1
        self.dropped = [depth > 0 for depth in accumulate(steps)]
        self.upto = [0, *accumulate(0 if out else n for n, out in zip(self.prose, self.dropped))]

    def _piece(self, text: str | None, prose: int = 0) -> None:
        if text is not None or (self.pieces and self.pieces[-1] is not None):
            self.pieces.append(text)
            self.prose.append(prose)

    def _leave(self) -> None:
        node = self.open.pop()
        tag = self.tags[node]
        self.counts[tag] = self.counts.get(tag, 1) - 1
        if tag in _BLOCKS:
            self._piece(None)
        self.ends[node] = len(self.pieces)
        why = self.suspects.pop(node, None)
        # A form or header around an article or its title is only a wrapper.
        wraps = why == "wrapper" and (self.articles or [-1])[-1] >= self.starts[node] \
            and (tag == "form" or (self.menus or [-1])[-1] < self.starts[node])
        if why and not wraps:
            self.junk.append((self.starts[node], len(self.pieces)))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _ENDS:
            ended, within = _ENDS[tag]
            for depth in range(len(self.open) - 1, 0, -1):
                other = self.tags[self.open[depth]]
                if other in ended:
                    while len(self.open) > depth:
                        self._leave()
                    break
                if other in within:
                    break
        if tag in _BLOCKS:
            self._piece(None)
        elif tag in ("br", "td", "th"):
            self._piece(" ")
        if tag in _VOID or tag in ("html", "body") and tag in self.tags[1:]:
            return
        named = dict(attrs)
        parent = self.open[-1]
        node = len(self.tags)
        classes = ".".join(sorted({re.sub(r"\d.*", "#", c) for c in (named.get("class") or "").split()}))
        self.tags.append(tag)
        above = self.keys[parent]
        self.keys.append((*above[1 - STEPS:], f"{tag}.{classes}") if tag in _CONTAINERS else above)
        self.parents.append(parent)
        self.starts.append(len(self.pieces))
        self.ends.append(0)
        self.open.append(node)
        self.counts[tag] = self.counts.get(tag, 0) + 1
        if tag == "h1":
            self.titles.append(len(self.pieces))
        if tag in ("h1", "article", "main"):
            self.articles.append(len(self.pieces))
        if tag == "nav":
            self.menus.append(len(self.pieces))
        if why := self._suspect(tag, named, parent):
            self.suspects[node] = why

    def _suspect(self, tag: str, attrs: dict[str, str], parent: int) -> str | None:
        if tag in ("html", "body", "main"):
            return None
        if "hidden" in attrs or attrs.get("aria-hidden") == "true" or _HIDDEN.search(attrs.get("style") or ""):
            return "hidden"
        words = _name_words(attrs) if attrs else ()
        if tag == "header" or "header" in words and tag not in _HEADINGS:
            # The header of an article holds its title, that of a page does not.
            return "wrapper" if self.tags[parent] != "body" else "header"
        if tag == "form" or (attrs.get("role") or "").lower() in _JUNK_ROLES:
            return "wrapper"
        return "junk" if tag in _JUNK_TAGS or not _JUNK_WORDS.isdisjoint(words) else None

    def handle_endtag(self, tag: str) -> None:
        if tag in _VOID or not self.counts.get(tag):
            return
        while self.tags[self.open[-1]] != tag:
            self._leave()
        self._leave()

    def handle_data(self, data: str) -> None:
        if self.counts.get("title"):
            self.title += data
        self._piece(data, 0 if self.counts.get("a") else len("".join(data.split())))

    def prose_in(self, node: int) -> int:
        return self.upto[self.ends[node]] - self.upto[self.starts[node]]

    def blocks(self, node: int) -> list[str]:
        """The texts of an element's blocks, white space made single."""
        blocks, parts = [], []
        for at in range(self.starts[node], self.ends[node] + 1):
            piece = self.pieces[at] if at < self.ends[node] else None
            if piece is None:
                blocks.append(" ".join("".join(parts).split()))
                parts = []
            elif not self.dropped[at]:
                parts.append(piece)
        return [block for block in blocks if block]

    def best(self) -> int:
        """The smallest container with nearly all prose and the page's title."""
        children: dict[int, list[int]] = {}
        for node, parent in enumerate(self.parents):
            if self.tags[node] in _CONTAINERS:
                while parent > 0 and self.tags[parent] not in _CONTAINERS:
                    parent = self.parents[parent]
                children.setdefault(parent, []).append(node)
        # The article's heading is the longest one that the page's title repeats.
        title = "".join(self.title.split())
        said = {at: "".join((self.pieces[at] or "").split()) for at in self.titles if not self.dropped[at]}
        heads = [at for at, text in said.items() if text and title and (text in title or title in text)]
        head = max(heads, key=lambda at: len(said[at]), default=-1)
        node = 0
        while self.tags[node] != "article" and children.get(node):
            child = max(children[node], key=self.prose_in)
            needed = HALF if self.tags[child] in ("article", "main") else MOST
            loses = self.starts[node] <= head < self.ends[node] and not self.starts[child] <= head < self.ends[child]
            if loses or self.prose_in(child) < max(1, needed * self.prose_in(node)):
                break
            node = child
        return node


def page_vote(html: str) -> str | None:
    """The path of the container that holds a page's main text; a page whose
    text lies directly in its body has no say in the layout of others."""
    page = _Page(html)
    best = page.best()
    return None if page.tags[best] in ("html", "body") else ">".join(page.keys[best])


def page_text(html: str, agreed: list[str]) -> str:
    """Main text of a page, taken from the first agreed path on which it has
    text, else from the container that it would choose itself."""
    page = _Page(html)
    for path in agreed:
        steps = tuple(path.split(">"))
        same = [node for node, key in enumerate(page.keys) if key == steps and page.tags[node] in _CONTAINERS]
        node = max(same, key=page.prose_in, default=0)
        if node and page.prose_in(node):
            break
    else:
        node = page.best()
    return "\n\n".join(page.blocks(node))


def agreed_paths(votes: DataFrame) -> DataFrame:
    """host and its winning ``paths``, most votes first, from (host, path).

    Votes are counted before the shuffle, so a host of any size is cheap.
    """
    # Counting the paths, not filtering them, spares a second look at every page.
    counts = votes.where("host != ''").groupBy("host", "path").agg(F.count("path").alias("n")).where("n > 0")
    totals = counts.groupBy("host").agg(F.sum("n").alias("total"))
    winners = counts.join(totals, "host").where(F.col("n") >= WINNING_SHARE * F.col("total"))
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("rank"), "path")))
    return winners.groupBy("host").agg(F.transform(ranked, lambda won: won["path"]).alias("paths"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page``, the input row as a struct, and ``text``, its main text.

    ``pages`` needs url and html.  Pages without a host in their url are
    judged by themselves.  Null and empty pages, and pages without an article,
    have an empty text.  Equal rows all stay; no rows give no rows.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def vote(htmls: pd.Series) -> pd.Series:
        return pd.Series([page_vote(html) for html in htmls], dtype=object)

    @F.pandas_udf("string")
    def extract(htmls: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([page_text(html, () if agreed is None else agreed) for html, agreed in zip(htmls, paths)],
                         dtype=object)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#\s]*)", 1))
    votes = pages.select(host.alias("host"), vote(text_of("html")).alias("path"))
    # Written, so that Spark knows its size and can choose the join by it.
    agreed = written(agreed_paths(votes), "host-paths")
    rows = pages.select(F.struct(*pages.columns).alias("page"), host.alias("host"), text_of("html").alias("html"))
    return rows.join(agreed, "host", "left").select("page", extract("html", "paths").alias("text"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    found = extract_pages(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
