"""Main text of web pages by scoring the containers of their paragraphs.

A page becomes a tree of elements. Each paragraph passes points for its length
and its commas to the elements around it, fewer with distance; an element's
points are discounted by the share of its text that is links. The best element
leads to the article: the article or main element around it, or else itself and
those of its siblings that aren't mostly links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfleet.llm.tables import read_corpus

#: Elements whose content is never article text.
DROPPED = frozenset(
    "script style noscript template head title nav footer aside form button select textarea iframe "
    "object svg canvas video audio map dialog menu".split())
#: Elements whose content is text up to their own end tag, whatever it looks like.
RAW = frozenset("script style textarea title iframe noscript template svg".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that don't break a text block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split())
#: An opening tag of the key closes an open element of the value, up to the next container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Blocks that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details div dl fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
HOLDS = frozenset("article aside body blockquote div dl footer header main nav ol section table td ul".split())

#: Words in class, id or role that mark menus, adverts, notices and comments.
UNWANTED = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|foot(?:er)?|"
    r"gdpr|login|masthead|menu|modal|nav\w*|newsletter|notices?|pager|pagination|popup|promo\w*|related|replies|"
    r"respond|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget|complementary|contentinfo|"
    r"search|(?:site|page|top)[_-]?(?:header|bar))(?=$|\s|[_-](?!(?:open|closed|on|off)(?:$|\s)))", re.I)
#: Those that mark text of its own kind, which can be longer than the article, unless they tell a state of the page.
_OWN_TEXT = re.compile(
    r"(?!(?:no|has|with|without|hide|show)[_-])(?:.*[_-])?(?:ads?|advert\w*|comments?|commentlist|consent|cookies?|disqus|"
    r"gdpr|login|modal|newsletter|notices?|popup|promo\w*|related|replies|respond|signup|sponsor\w*|subscribe)$", re.I)

_TAG_START = re.compile(r"<(?=[a-zA-Z/!?])")
#: A tag whose quoted values may hold '>', and one that ends at the next '>'.
_TAG, _PLAIN_TAG = (re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)({inner})>|<[!?/][^>]*+>", re.S) for inner in (
    r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+""", "[^>]*+"))
_RAW_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in RAW}
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: What may follow an unwanted word in an id. Other ids, like 'related-work', are made from headings.
_ID_REST = re.compile(
    r"(?:[_-](?:area|articles?|bar|block|box|buttons?|container|content|form|holder|inner|items?|links?|list|news|notice|panel|"
    r"posts?|section|stories|thread|title|widget|wrap|wrapper|\d+))*$", re.I)
_TEXT_ELEMENTS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: Names by which an article element is one reader's comment.
_COMMENT = re.compile(r"(?!(?:no|has|with|without|hide|show)[_-])(?:.*[_-])?(?:comments?|replies|disqus)$", re.I)
#: Elements nested deeper count as neighbours, which keeps the work for broken pages in proportion to their length.
_DEEPEST = 128
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

#: Points of a paragraph by itself, and for each so many characters up to a limit.
_BASE, _PER_CHARS, _MOST_LENGTH = 1.0, 100, 3.0
#: Points from which comments or notices can be all the text that a page has.
_LEAST_ALONE = 10.0
_SEMANTIC = {"article": 25.0, "main": 15.0}
#: Elements whose class and id tell nothing about their text, comments aside.
_UNMARKED = frozenset(("html", "body", "article", "main"))
#: Containers that are never an article by themselves.
_PARTS = frozenset("blockquote dl li ol table tbody td tr ul".split())


class _Element:
    __slots__ = ("tag", "parent", "points", "length", "linked", "dropped", "marks", "depth")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool,
                 marks: frozenset[str] = frozenset()) -> None:
        self.tag, self.parent, self.dropped, self.marks = tag, parent, dropped, marks
        self.depth = parent.depth + 1 if parent else 0
        self.points, self.length, self.linked = _SEMANTIC.get(tag, 0.0), 0, 0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.length) if self.length else 0.0

    def inside(self, other: _Element) -> bool:
        at: _Element | None = self
        while at is not None and at is not other:
            at = at.parent
        return at is other


def _never_article(tag: str, attributes: str, parent: _Element) -> bool:
    if tag in DROPPED:
        return True
    if tag == "header":  # an article's own header holds its title
        at: _Element | None = parent
        while at is not None and at.tag not in _SEMANTIC:
            at = at.parent
        return at is None
    return bool(attributes) and tag not in _UNMARKED and bool(_HIDDEN.search(attributes))


def _marks(tag: str, attributes: str) -> frozenset[str]:
    """The unwanted names in class, id and role, each up to its unwanted word."""
    marks = set()
    for kind, *values in _NAMES.findall(attributes) if attributes else ():
        names = "".join(values)
        for word in UNWANTED.finditer(names):
            mark = names[:word.end()].split()[-1].lower()
            if kind.lower() == "id" and (tag in _TEXT_ELEMENTS or not _ID_REST.match(names, word.end())):
                continue
            if tag not in _UNMARKED or (tag == "article" and _COMMENT.match(mark)):
                marks.add(mark)
    return frozenset(marks)


def _next_tag(html: str, at: int, plain: bool) -> tuple[int, re.Match | None, int, bool]:
    """(start, tag, end, plain) of the next tag or comment; at a page's end, or if it breaks off in a tag, no tag.

    Once a quote has no end, the tags that follow are ``plain``.
    """
    start = _TAG_START.search(html, at)
    if start is None:
        return len(html), None, len(html), plain
    if html.startswith("<!--", start.start()):
        stop = html.find("-->", start.end())
        return start.start(), None, stop + 3 if stop >= 0 else len(html), plain
    tag = None if plain else _TAG.match(html, start.start())
    if tag is None:
        plain, tag = True, _PLAIN_TAG.match(html, start.start())
    return start.start(), tag, tag.end() if tag else len(html), plain


def _blocks(html: str) -> tuple[_Element, list[tuple[_Element, str, int]]]:
    """The root, and for each text block outside dropped elements: its element, text and linked length."""
    at = root = _Element("html", None, False)
    blocks: list[tuple[_Element, str, int]] = []
    texts: list[str] = []
    linked = links = 0
    where, end = root, 0

    def close_block() -> None:
        nonlocal texts, linked
        if texts:
            text = " ".join(unescape("".join(texts)).split())
            if text:
                blocks.append((where, text, min(linked, len(text))))
            texts, linked = [], 0

    def leave(tags: frozenset[str] | set[str], within: frozenset[str] = frozenset()) -> None:
        """Close the nearest open element of ``tags``, unless one of ``within`` lies between."""
        nonlocal at
        up: _Element | None = at
        while up is not None and up.tag not in tags:
            up = None if up.tag in within else up.parent
        if up is not None and up.parent is not None:
            at = up.parent

    def text_until(stop: int) -> None:
        nonlocal linked, where
        if stop > end and not at.dropped:
            if not texts:
                where = at
            texts.append(html[end:stop])
            linked += (stop - end) * bool(links)

    plain = False
    while end < len(html):
        start, mark, after, plain = _next_tag(html, end, plain)
        text_until(start)
        end = after
        if mark is None or not mark[2]:
            continue
        closing, tag = mark[1], mark[2].lower()
        if tag == "a":
            links = 0 if closing else 1
        elif tag in VOID:
            if tag in ("br", "hr") and not at.dropped:
                texts.append(" ")
        elif tag not in INLINE:
            close_block()
            if closing:
                leave({tag})
            else:
                if tag in ENDS_PARAGRAPH:
                    leave({"p"}, HOLDS)
                if tag in CLOSES:
                    leave(CLOSES[tag], frozenset(("ul", "ol", "dl", "table", "select")))
                links = 0
                if not mark[3].endswith("/") or tag not in RAW:
                    at = at.parent if at.depth >= _DEEPEST else at
                    dropped = at.dropped or _never_article(tag, mark[3], at)
                    at = _Element(tag, at, dropped, frozenset() if dropped else _marks(tag, mark[3]))
                    if tag in RAW:
                        own_end = _RAW_ENDS[tag].search(html, end)
                        end = own_end.start() if own_end else len(html)
        elif not closing and not at.dropped and mark[3] and tag == "span":
            dropped, marks = _never_article(tag, mark[3], at), _marks(tag, mark[3])
            if dropped or marks:
                close_block()
                at = _Element(tag, at, dropped, marks)
        elif closing and at.tag == tag:
            close_block()
            at = at.parent or root
    close_block()
    return root, blocks


def _points(text: str) -> float:
    return _BASE + text.count(",") + min(len(text) / _PER_CHARS, _MOST_LENGTH)


def _wanted(blocks: list[tuple[_Element, str, int]]) -> list[tuple[_Element, str, int]]:
    """The blocks outside containers with unwanted names.

    Names around most of the page's paragraph points describe its layout, like
    'has-sidebar', and don't count. Comments and notices can outweigh an article,
    so their names count unless they are around its title or the page has no other text.
    """
    layout: frozenset[str] = frozenset()
    while True:
        kept, rest, titled = [], 0.0, set()
        held: dict[frozenset[str], float] = {}
        for block in blocks:
            element, text, linked = block
            points = _points(text) * (1 - linked / len(text))
            marks: frozenset[str] = frozenset()
            at: _Element | None = element
            while at is not None:
                marks = at.marks if at.marks - layout else marks  # the outermost container's
                at = at.parent
            if marks:
                held[marks] = held.get(marks, 0.0) + points
                if element.tag == "h1":
                    titled.add(marks)
            else:
                kept.append(block)
                rest += points
        own = {m: p for m, p in held.items() if m not in titled and any(map(_OWN_TEXT.match, m - layout))}
        others = {m: p for m, p in held.items() if m not in own}
        most = max(others, key=others.__getitem__, default=None)
        if most is None or 2 * others[most] <= rest + sum(others.values()):
            most = max(own, key=own.__getitem__, default=None)
            if most is None or kept or others or own[most] < _LEAST_ALONE:
                return kept
        layout |= most


def _whole_article(best: _Element) -> _Element:
    """The outermost article or main element around ``best``; without one, the widest container of the same text.

    A list, table or quotation is only part of an article, so its container counts.
    """
    at: _Element | None = best
    whole = None
    while at is not None:
        whole = at if at.tag in _SEMANTIC else whole
        at = at.parent
    if whole is not None:
        return whole
    while best.parent is not None and (best.tag in _PARTS or best.parent.length == best.length):
        best = best.parent
    return best


def extract_main_text(html: str | None) -> str:
    """The article's text blocks in page order with one space between them; empty if there are none."""
    root, blocks = _blocks(html or "")
    blocks = _wanted(blocks)
    elements: dict[_Element, None] = {}
    for element, text, linked in blocks:
        points = _points(text)
        up, share = element, 1.0 if element.tag in HOLDS else 0.5
        distance = 0
        while up is not None:
            up.length += len(text)
            up.linked += linked
            if up.tag in HOLDS:
                distance += 1
                up.points += points / distance
                elements[up] = None
            up = up.parent
    if not blocks:
        return ""
    best = max(elements, key=_Element.score, default=root)
    if best.score() <= 0:
        best = root
    best = _whole_article(best)

    def belongs(element: _Element) -> bool:
        if element.inside(best):
            return True
        if best.tag in _SEMANTIC or not element.inside(best.parent):
            return False
        side = element  # the best element's sibling that holds this block
        while side.parent is not best.parent and side is not best.parent:
            side = side.parent
        return side is best.parent or side.tag in ("h1", "h2") or 2 * side.linked <= side.length

    return " ".join([text for element, text, _ in blocks if belongs(element)])


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [extract_main_text(h.as_py()) for h in batch["html"]]
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """One row per page: (page_id, url, text).

    ``text`` is the article without menus, adverts, notices, forms and comments,
    with character references decoded. Null and empty pages, and pages without
    text, give an empty text. Repeated rows are extracted each.
    """
    narrow = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    id_type = narrow.schema["page_id"].dataType.simpleString()
    return narrow.mapInArrow(_extract_batches, f"page_id {id_type}, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page with its length in characters."""
    return main_texts(read_corpus(spark, root, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
