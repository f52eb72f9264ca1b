"""The main text of web pages, from a tree-structured graphical model.

Each block element of a page is content or not.  What an element looks like
speaks for one or the other, and so does its parent.  Messages passed from the
leaves to the root and back give every element its probability given the
whole page; the text of the elements that are probably content is kept.  The
potentials are counted on labelled pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages used for training, those with the smallest hashes of their ids among the ones that name their article.
TRAIN_PAGES = 400

# Elements that never hold page text, that have no end tag, and that belong to the text around them.
HIDDEN = {"script", "style", "noscript", "template", "iframe", "svg", "head", "title", "object", "canvas", "math"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# A new one of these ends an open one of the listed kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "select", "div", "article", "section", "body", "td"}
TEXTUAL = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption"}

# Words in the tag, class, id or role of containers that are not the article, and of those that are.
ASIDE_WORDS = re.compile(
    r"(?:^|[\W_])(nav\w*|menu\w*|header|masthead|footer|aside|sidebar|side(?!-)|ads?|advert\w*|sponsor\w*|promo\w*|banner"
    r"|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|form|search|comments?|respond|replies"
    r"|disqus|share|social|related|recommended|breadcrumbs?|pagination|pager|widget|toolbar|contentinfo"
    r"|complementary)(?=$|[\W_])")
MAIN_WORDS = re.compile(r"(?:^|[\W_])(article\w*|main|content|post|entry|story|text|body)(?=$|[\W_])")


class Page(HTMLParser):
    """Block elements in page order: parents, names, and the text with the element it belongs to."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.hints = [-1], ["html"], [0]
        self.length, self.linked = [0], [0]
        self.texts: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.hidden, self.links = 0, 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        block = self.open[-1][1]
        if tag in VOID:
            if tag in ("br", "hr"):
                self.texts.append((block, "\n"))
            return
        if tag in INLINE:
            self.links += tag == "a"
            self.open.append((tag, block))
            return
        if tag == "html":
            return
        if tag in CLOSES:
            self._end(CLOSES[tag], SCOPES - CLOSES[tag])
        else:
            self._end({"p"}, SCOPES)
        block = self.open[-1][1]
        if tag in HIDDEN:
            self.hidden += 1
            self.open.append((tag, block))
            return
        names = " ".join([tag, *(v for k, v in attrs if v and k in ("class", "id", "role"))]).lower()
        names = names if tag != "body" else "body"
        self.parents.append(block)
        self.tags.append("text" if tag in TEXTUAL else "item" if tag in CLOSES else "box")
        self.hints.append(1 if ASIDE_WORDS.search(names) else 2 if tag != "body" and MAIN_WORDS.search(names) else 0)
        self.length.append(0)
        self.linked.append(0)
        self.open.append((tag, len(self.parents) - 1))
        self.texts.append((len(self.parents) - 1, "\n"))

    def _end(self, tags: set[str], scope: set[str] = frozenset()) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.open[at][0]
            if tag in tags:
                for closed, _ in self.open[at:]:
                    self.hidden -= closed in HIDDEN
                    self.links -= closed == "a"
                if any(t not in INLINE for t, _ in self.open[at:]):
                    self.texts.append((self.open[at][1], "\n"))
                del self.open[at:]
                return
            if tag in scope:
                return

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, SCOPES if tag in INLINE or tag == "p" else frozenset())

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            block = self.open[-1][1]
            self.texts.append((block, data))
            n = len(data.strip())
            self.length[block] += n
            self.linked[block] += n * (self.links > 0)

    def looks(self) -> list[tuple]:
        """What each element shows: its kind, its name's hint, how much text it has and how much of that is links."""
        return [(tag, hint, (n > 0) + (n > 40) + (n > 200), 2 * linked > n > 0)
                for tag, hint, n, linked in zip(self.tags, self.hints, self.length, self.linked)]


class ContentModel:
    """Counts of looks by state, and of states by the parent's state, with one made-up case of each."""

    def __init__(self) -> None:
        self.seen: list[list[dict]] = [[{} for _ in range(4)] for _ in range(2)]
        self.moves = [[1.0, 1.0], [1.0, 1.0]]
        self.states = [1.0, 1.0]

    def learn(self, parents: list[int], looks: list[tuple], states: list[int]) -> None:
        for parent, look, state in zip(parents, looks, states):
            self.states[state] += 1
            if parent >= 0:
                self.moves[states[parent]][state] += 1
            for counts, value in zip(self.seen[state], look):
                counts[value] = counts.get(value, 0) + 1

    def finish(self) -> ContentModel:
        self.scores: dict[tuple, float] = {}
        self.down = [row[1] / sum(row) for row in self.moves]
        return self

    def score(self, look: tuple) -> float:
        """How many times likelier this look is for content."""
        if look not in self.scores:
            self.scores[look] = exp(sum(
                log((self.seen[1][i].get(v, 0) + 1) / (self.states[1] + 4))
                - log((self.seen[0][i].get(v, 0) + 1) / (self.states[0] + 4)) for i, v in enumerate(look)))
        return self.scores[look]

    def marginals(self, parents: list[int], looks: list[tuple]) -> list[float]:
        """Each element's probability of being content, by one pass up the tree and one down.

        Asides inside an element that is named as the article send nothing up:
        an article may hold any number of them.
        """
        n = len(parents)
        own = [self.score(look) for look in looks]  # odds from the element and everything below it
        to_parent = [1.0] * n
        named = [False] * n  # whether an element above is named as the article
        for i in range(1, n):
            named[i] = named[parents[i]] or looks[parents[i]][1] == 2
        from_0, from_1 = self.down
        for i in range(n - 1, 0, -1):
            if looks[i][1] == 1 and named[i]:
                continue
            odds = own[i]
            to_parent[i] = (1 - from_1 + from_1 * odds) / (1 - from_0 + from_0 * odds)
            own[parents[i]] = min(max(own[parents[i]] * to_parent[i], 1e-100), 1e100)
        belief = own[:]
        for i in range(1, n):
            above = belief[parents[i]] / to_parent[i]  # the parent's odds without this element's own say
            belief[i] = own[i] * (from_0 + above * from_1) / (1 - from_0 + above * (1 - from_1))
            belief[i] = min(max(belief[i], 1e-100), 1e100)
        return [b / (1 + b) for b in belief]


def label(page: Page) -> list[int]:
    """States by the page's own markup: inside a main container, and in nothing named as an aside."""
    states = [0]
    for parent, hint in zip(page.parents[1:], page.hints[1:]):
        states.append(0 if hint == 1 else 1 if hint == 2 else states[parent])
    for i in range(len(states) - 1, 0, -1):  # nothing inside an aside is content
        at = page.parents[i]
        while at >= 0 and states[i]:
            if page.hints[at] == 1:
                states[i] = 0
            at = page.parents[at]
    return states


def train(pages: list[str]) -> ContentModel:
    """Potentials from pages whose markup names the article.

    Asides also occur inside articles, and readers' comments read like
    articles.  So each page is learnt a second time with an aside in its
    article that holds copies of the article's elements.

    Lists, tables and links are as much a part of an article as paragraphs,
    though many templates have them in menus alone.  So a page is learnt once
    more with what lies outside its article, but isn't named as an aside,
    copied into it as content.  Both kinds of copies are made once for every
    time that the original was learnt, so such looks speak for neither side,
    and names and the place in the tree decide.
    """
    model = ContentModel()
    for html in pages:
        page = Page(html)
        states, looks = label(page), page.looks()
        if 1 not in states:
            continue
        model.learn(page.parents, looks, states)
        top = states.index(1)
        inside = [i for i in range(top + 1, len(states)) if states[i] and page.parents[i] == top] * 3
        n = len(states)
        model.learn([*page.parents, top, *[n] * len(inside)], [*looks, ("box", 1, 0, False), *(looks[i] for i in inside)],
                    [*states, 0, *[0] * len(inside)])
        outside = [look for look, state in zip(looks, states) if not state and look[1] != 1] * 3
        model.learn([*page.parents, *[top] * len(outside)], [*looks, *outside], [*states, *[1] * len(outside)])
    return model.finish()


def training_pages(rows: DataFrame) -> list[str]:
    """The pages to learn from; growing shares of the table are searched until there are enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([1 in label(Page(html.as_py())) for html in batch.column("html")], pa.bool_()))

    rows = rows.select(F.xxhash64("page_id").alias("place"), "page_id", "html")
    found, start, share = [], -(1 << 63), 2 * TRAIN_PAGES / max(rows.count(), 1)
    while len(found) < TRAIN_PAGES and start < 1 << 63:
        end = min(int((share - 0.5) * 2 ** 64), 1 << 63)
        part = rows.where(F.col("place").between(start, end - 1)).mapInArrow(run, rows.schema)
        found += part.orderBy("place", "page_id", F.xxhash64("html")).limit(TRAIN_PAGES - len(found)).collect()
        start, share = end, share * 8
    return [r.html for r in found]


def outside_asides(page: Page) -> list[bool]:
    """Which elements are in nothing named as an aside."""
    outside: list[bool] = []
    for parent, hint in zip(page.parents, page.hints):
        outside.append(hint != 1 and (parent < 0 or outside[parent]))
    return outside


def main_text(html: str, model: ContentModel | None) -> str:
    """The text of what is probably content; without a model, of all that is outside asides."""
    page = Page(html)
    content = [p > 0.5 for p in model.marginals(page.parents, page.looks())] if model else outside_asides(page)
    return " ".join("".join([text if content[block] else "\n" for block, text in page.texts]).split())


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages``.

    References are decoded, white space becomes one blank and blocks are
    joined by one.  A page without content, or with null html, has an empty
    text.  If no page of the table names its article, by tag, class, id or
    role, all text outside menus, footers and other asides is kept.  Null and
    repeated ids are kept as they are.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    sample = training_pages(rows)
    model = train(sample) if sample else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), model) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
