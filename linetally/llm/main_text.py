"""Extract the main text of web pages by scoring the page's tree.

Each paragraph passes points for its length and its commas to its parent and,
less of them, to the elements above. An element's points are discounted by the
share of its text that is inside links. If the best element stands in an article,
that is kept together with siblings that score well enough, headings, paragraphs and
further articles beside it. Otherwise nothing tells
where the text ends, so every block stays but links outside the elements that
score well, as unnamed menus have them.

Menus, forms, adverts and the like, told by tag, role, class or id, neither score
nor stay, unless a form or an element so named holds the main text itself. Inside an
article, a name like "related-work" is no such sign if the element has sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.texts import read, text_slices

# Elements that have no content and so no end tag.
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements within a line of text; all others begin and end a block.
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark
    q ruby rt rp s samp small span strike strong sub sup time tt u var wbr img br""".split())
# Elements that never hold main text.
_DROPPED = frozenset("""head title script style noscript template nav aside footer button select
    textarea iframe object svg canvas dialog menu""".split())
_DROPPED_ROLES = frozenset("""navigation banner contentinfo complementary search form dialog alert
    alertdialog menu menubar""".split())
# Words in a class or id that hint at everything else than main text. As forms do, such an
# element stays if it turns out to hold the main text, like a wrapper named has-sidebar.
_DROPPED_NAME = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|adsense|banner|breadcrumbs?|comments?|consent|"
    r"cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pager|"
    r"pagination|popup|promo|promoted|related|replies|share|sharing|sidebar|social|sponsor|"
    r"sponsored|subscribe|toolbar|widget)(?![a-z])")
# Names of adverts, notices and what readers add, which can outweigh a short article.
_ADDED_NAME = re.compile(r"(?:^|\s)(?:ads?|adverts?|advertisement|adsense|comments?|consent|cookies?|"
                         r"disqus|newsletter|popup|promo|related|replies|sponsor)(?![a-z])"
                         r"(?![-_](?:open|closed|on|off|enabled|disabled))")
# Whole names, and parts of names that mean no section of an article.
_PLAIN_NAME = re.compile(
    r"(?:^|\s)(?:banner|breadcrumbs?|footer|masthead|menu|modal|nav|navbar|navigation|notices?|pager|"
    r"pagination|popup|promo|promoted|related|replies|share|sharing|sidebar|social|toolbar|widget)"
    r"(?=\s|$)|(?<![a-z])(?:ads?|adverts?|advertisement|adsense|comments?|consent|cookies?|disqus|"
    r"newsletter|sponsor|sponsored|subscribe)(?![a-z])")
# What can stand in a head; all else ends it, as its end tag may be left out.
_IN_HEAD = frozenset("html head base link meta title style script noscript template".split())
# A start tag that ends open elements: what it closes, and where the search stops.
_LISTS = frozenset(["ul", "ol", "dl"])
_TABLES = frozenset(["table"])
_CLOSES = {"li": (frozenset(["li"]), _LISTS), "dt": (frozenset(["dt", "dd"]), _LISTS),
           "dd": (frozenset(["dt", "dd"]), _LISTS), "tr": (frozenset(["tr"]), _TABLES),
           "td": (frozenset(["td", "th"]), _TABLES), "th": (frozenset(["td", "th"]), _TABLES)}
_ARTICLES = frozenset(["article", "main"])
_TITLES = frozenset(["h1", "h2"])  # often a link to the page itself
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Ids of a site's own header and footer.
_FRAME_IDS = frozenset(["header", "site-header", "copyright", "colophon"])

# Points of a paragraph: 1, 1 per comma, and 1 per 100 characters up to 3. The elements
# above it get these shares.
_SHARES = (1.0, 0.5, 0.25)
# A sibling stays from this share of the best element's points on.
_SIBLING_SHARE = 0.2


# Reasons to doubt that an element holds main text, in the order of their decision.
_UNSURE, _ADDED, _HINTED = 1, 2, 3
_SENTENCE_END = re.compile(r"[.!?\u2026\u3002\uFF01\uFF1F]")


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


class _Element:
    __slots__ = ("tag", "parent", "dropped", "in_link", "in_article", "doubt", "added", "weight",
                 "holds", "out", "points", "chars", "link_chars", "holder", "mark")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool, in_link: bool) -> None:
        self.tag, self.parent, self.dropped, self.in_link = tag, parent, dropped, in_link
        self.in_article = tag in _ARTICLES or (parent is not None and parent.in_article)
        self.doubt, self.added, self.weight, self.holds, self.out = 0, False, 0.0, False, False
        self.points, self.chars, self.link_chars = 0.0, 0, 0
        self.holder, self.mark = self, None  # the innermost element that is no part of a line

    def inline(self) -> bool:
        return self.holder is not self

    def line(self) -> Iterator[_Element]:
        """The element and all above it."""
        at = self
        while at is not None:
            yield at
            at = at.parent

    def score(self) -> float:
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0


class _Tree(HTMLParser):
    """Blocks of text in page order, each with the element that holds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Element("", None, False, False)
        self.elements = [self.root]  # those that may hold main text, each after its parent
        self.blocks: list[tuple[_Element, str, int]] = []
        self._open: dict[str, int] = {}
        self._pieces: list[str] = []
        self._link_chars = 0

    def end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            self.blocks.append((self.at.holder, text, min(self._link_chars, len(text))))
        self._pieces, self._link_chars = [], 0

    def _leave(self, tags: frozenset[str], stops: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element with one of ``tags``, and all inside it."""
        if not any(self._open.get(t) for t in tags):
            return
        found = self.at
        while found.tag not in tags:
            if found.tag in stops or found.parent is None:
                return
            found = found.parent
        while True:
            if not self.at.inline():
                self.end_block()
            self._open[self.at.tag] -= 1
            last, self.at = self.at, self.at.parent
            if last is found:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self.at.tag == "head" and tag not in _IN_HEAD):
            self._leave(frozenset(["head"]))
        if tag not in _INLINE:
            if tag in _CLOSES:
                self._leave(*_CLOSES[tag])
            elif tag not in _EMPTY:
                self._leave(frozenset(["p"]), frozenset(["td", "th", "li", "button"]))
            self.end_block()
        if tag == "br":
            self._pieces.append("\n")
        if tag in _EMPTY:
            return
        above = self.at
        dropped = above.dropped or tag in _DROPPED
        if not dropped and tag == "header":  # an article's own header holds its title
            dropped = not any(self._open.get(t) for t in _ARTICLES)
        doubt, added = _HINTED if tag == "form" else 0, False
        if not dropped and attrs and tag not in ("html", "body"):
            own = {k: (v or "").lower() for k, v in attrs}
            names = f"{own.get('class', '')} {own.get('id', '')}"
            added = bool(_ADDED_NAME.search(names))
            if tag not in _ARTICLES:
                dropped = "hidden" in own or own.get("role") in _DROPPED_ROLES
                if (above.in_article and len(set(_DROPPED_NAME.findall(names))) == 1
                        and not _PLAIN_NAME.search(names)):
                    doubt, added = max(doubt, _UNSURE), False
                elif added:
                    doubt = _ADDED
                elif _DROPPED_NAME.search(names) or (
                        own.get("id") in _FRAME_IDS and not above.in_article):
                    doubt = _HINTED
        if doubt and tag in _INLINE:
            self.end_block()
        self.at = _Element(tag, above, dropped, above.in_link or tag == "a")
        self.at.doubt, self.at.added = doubt, added
        if tag in _INLINE and not doubt:
            self.at.holder = above.holder
        if not dropped:
            self.elements.append(self.at)
        self._open[tag] = self._open.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._leave(frozenset([tag]))

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and data.strip():
            self._leave(frozenset(["head"]))
        if not self.at.dropped:
            self._pieces.append(data)
            if self.at.in_link:
                self._link_chars += len(data.strip())


def _spread(tree: _Tree, marked: set[_Element]) -> None:
    """Set ``mark`` in each element to the nearest of ``marked`` that is or holds it, or None."""
    for e in tree.elements:
        e.mark = e if e in marked else e.parent.mark if e.parent is not None else None


def _without_unsure(tree: _Tree) -> list[tuple[_Element, str, int]]:
    """The blocks outside unsure elements without a sentence or with mostly links."""
    unsure = {e for e in tree.elements if e.doubt == _UNSURE}
    if not unsure:
        return tree.blocks
    _spread(tree, unsure)
    found: dict[_Element, list[int]] = {}
    for holder, text, link_chars in tree.blocks:
        if holder.mark is not None:
            seen = found.setdefault(holder.mark, [0, 0, 0])
            for i, n in enumerate((len(text), 2 * link_chars, bool(_SENTENCE_END.search(text)))):
                seen[i] += n
    return [b for b in tree.blocks if b[0].mark is None
            or (found[b[0].mark][1] <= found[b[0].mark][0] and found[b[0].mark][2])]


def _without_doubtful(tree: _Tree) -> list[tuple[_Element, str, int]]:
    """The blocks outside doubtful elements, save those that hold the page's main text.

    An element holds it that has one of the page's weightier articles or, where no plain
    article stands elsewhere, most of the page's points. Adverts, notices and what
    readers add must have all of the points.
    """
    blocks = _without_unsure(tree)
    for doubt in (_ADDED, _HINTED):
        if not any(e.doubt == doubt for e in tree.elements):
            continue
        for e in tree.elements:
            e.weight, e.holds = 0.0, False
        loose = 0.0  # points outside all articles
        for holder, text, link_chars in blocks:
            points = _points(text) * (1 - link_chars / len(text))
            holder.weight += points
            loose += 0 if holder.in_article else points
        for e in reversed(tree.elements[1:]):  # from the leaves up
            e.parent.weight += e.weight
        total = tree.root.weight
        articles = [e for e in tree.elements if e.tag in _ARTICLES and not e.added]
        least = max(max((e.weight for e in articles), default=0.0) / 2, loose / 4)
        for e in articles:
            e.holds = e.weight >= least
        # An article in no doubtful element, unless it is a mere teaser beside the text.
        _spread(tree, {e for e in tree.elements if e.doubt == doubt})
        plain = any(e.weight > loose / 10 and e.mark is None for e in articles)
        for e in reversed(tree.elements[1:]):
            e.parent.holds |= e.holds
        for e in tree.elements[1:]:
            most = e.weight == total > 0 if doubt == _ADDED else (
                e.weight > total / 2 and (e.in_article or not plain))
            e.out |= e.parent.out or (e.doubt == doubt and not e.holds and not most)
        blocks = [b for b in blocks if not b[0].out]
    return blocks


def main_text(html: str) -> str:
    """The page's main text: its blocks in order, joined by single spaces."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    tree.end_block()
    blocks = _without_doubtful(tree)
    scored: dict[int, _Element] = {}
    direct: dict[_Element, float] = {}
    for holder, text, link_chars in blocks:
        points = _points(text)
        above = holder if holder.tag != "p" or holder.parent is None else holder.parent
        direct[above] = direct.get(above, 0.0) + points * (1 - link_chars / len(text))
        for share in _SHARES:
            above.points += points * share
            above.chars += len(text)
            above.link_chars += link_chars
            scored[id(above)] = above
            if above.parent is None:
                break
            above = above.parent
    if not scored:
        return ""
    best = max(scored.values(), key=_Element.score)
    articles = [e for e in best.line() if e.tag in _ARTICLES]
    if not articles:
        # Several articles side by side can make the element around them the best.
        _spread(tree, {e for e in tree.elements if e.tag in _ARTICLES and not e.parent.in_article})
        inside: dict[_Element | None, float] = {}
        for holder, text, link_chars in blocks:
            inside[holder.mark] = inside.get(holder.mark, 0.0) + _points(text) * (1 - link_chars / len(text))
        loose = inside.pop(None, 0.0)
        if sum(inside.values()) > loose:
            articles = [max(inside, key=inside.__getitem__)]
    if not articles:
        least = max(max(direct.values()) * _SIBLING_SHARE, 1e-9)
        _spread(tree, {best, *(e for e, points in direct.items() if points >= least)})
        return " ".join(text for holder, text, link_chars in blocks
                        if 2 * link_chars <= len(text) or holder.tag in _TITLES
                        or holder.mark is not None)
    best = articles[-1]
    least = max(best.score() * _SIBLING_SHARE, 1e-9)
    beside = {e for e in tree.elements if e.parent is best.parent}
    _spread(tree, beside)
    kept = {e for e in beside if e is best or (id(e) in scored and e.score() >= least)}
    # A title links to another page in a teaser, but not in an article of this one.
    linked = {holder.mark for holder, text, link_chars in blocks
              if holder.tag in _HEADINGS and 2 * link_chars > len(text)}
    kept |= {e for e in beside if e.tag in _ARTICLES} - linked
    kept |= {holder.mark for holder, _, _ in blocks if holder.tag == "h1"} - linked - {None}
    return " ".join(text for holder, text, link_chars in blocks if holder.mark in kept
                    or (holder.mark is holder and 2 * link_chars <= len(text)
                        and (holder.tag == "p" or holder.tag in _HEADINGS)))


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    A null or empty ``html``, or one without main text, gives an empty text.
    Repeated rows each get their row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            texts = [main_text(h or "") for h in part.column("html").to_pylist()]
            yield pa.record_batch(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.col("html").cast("string"))
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))


def run_page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main texts of all ``pages``."""
    return page_texts(read(spark, base_dir, "pages"))
