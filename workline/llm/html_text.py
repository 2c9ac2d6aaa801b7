"""Main text of web pages by a minimum cut between content and boilerplate.

Text blocks that stand in the same element form one node.  What a node looks like
(its elements, class names, links, length) gives it a capacity to the content side and
one to the boilerplate side; edges join neighbours in reading order and in the
document tree.  The minimum cut labels all nodes at once, so that a short paragraph
goes with the article around it and a long notice with its sidebar.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is no text of the page.
HIDDEN = {"script", "style", "noscript", "template", "textarea", "svg", "iframe", "object", "head", "title", "select", "button"}
#: Of these, the ones that only their own end tag ends; any other without an end tag hides nothing.
RAW = {"script", "style", "textarea", "title"}
#: Elements that stand within a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that hold one block of text; the node is the element around them.
LINES = {"p", "li", "h1", "h2", "h3", "h4", "h5", "h6", "dt", "dd", "td", "th", "tr", "blockquote", "pre", "figcaption"}
#: Elements that an opening block ends.
ENDED = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"}}

#: Elements of boilerplate and of content, and names that mark either in class, id or role.
BOILERPLATE = {"nav", "footer", "aside", "form", "menu", "dialog"}
CONTENT = {"article", "main"}
BOILERPLATE_NAMES = {
    "ad", "ads", "adbox", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "contentinfo", "cookie", "cookies", "disclaimer", "disqus", "footer", "form", "header", "login", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notification", "pagination", "popup", "promo", "promotion", "related", "replies", "reply", "search",
    "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
CONTENT_NAMES = {"article", "main", "content", "post", "story", "entry", "body", "text"}
#: Words that make a name tell of the layout around an element, as in ``has-sidebar``.
LAYOUT = {"has", "no", "with", "without"}

#: Capacities of each block: in a boilerplate element, in one with a boilerplate name, in one marked as content, and its words up to this many.
#: A name weighs less than a long text, as it may stand on a frame around the whole page.
MARKED, NAMED, WITHIN, LONG = 400, 25, 40, 60
#: Capacities of each node towards boilerplate: of mostly linked text, of other text.
LINKED, PLAIN = 12, 4
#: Edges: to the next node in reading order, and to the last node in the same parent element.
NEXT, SIBLING = 3, 6


class _Element:
    __slots__ = ("tag", "parent", "bad", "good", "node", "inside", "holder")

    def __init__(self, tag: str, parent: "_Element | None", attributes: str = ""):
        self.tag, self.parent, self.node, self.inside = tag, parent, -1, -1
        self.bad, self.good = (parent.bad, parent.good) if parent else (0, 0)
        names: set[str] = set()
        if "=" in attributes and tag not in ("body", "html"):
            for name in " ".join("".join(m) for m in NAMES.findall(attributes)).lower().split():
                parts = set(re.split(r"[^a-z]+", name))
                if LAYOUT.isdisjoint(parts):
                    names |= parts
        bad, good = not BOILERPLATE_NAMES.isdisjoint(names), not CONTENT_NAMES.isdisjoint(names)
        if tag in BOILERPLATE or tag == "header" and not self.good:
            self.bad += MARKED
        elif bad and not good:  # both together, as in post-header, say nothing
            self.bad, self.good = self.bad + NAMED, 0
        elif (tag in CONTENT or good and not bad) and not self.bad:
            self.good += WITHIN
        self.holder = parent.holder if parent and tag in LINES and self.bad == parent.bad else self


def text_blocks(page: str) -> list[tuple[str, _Element, float]]:
    """Blocks of text in page order: decoded text, the element that holds them, and the linked part."""
    top = here = _Element("html", None)
    out, parts, linked, in_link, at = [], [], 0, False, 0

    def flush() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append((text, here.holder, linked / max(1, sum(map(len, parts)))))
        parts, linked = [], 0

    def leave() -> None:
        nonlocal here
        opened[here.tag] -= 1
        here = here.parent

    last = page.rfind(">") + 1  # what follows can be no tag
    opened: Counter[str] = Counter()
    without_end: set[str] = set()
    while True:
        m = TOKEN.search(page, at, last)
        piece = page[at : m.start() if m else len(page)]
        if piece:
            parts.append(piece)
            linked += len(piece) * in_link
        if not m:
            break
        at = m.end()
        end, tag, attributes = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag in HIDDEN and not end:
            close = None if tag in without_end else re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at, last)
            if close:
                at = close.end()
            elif tag in RAW:
                break
            else:
                without_end.add(tag)
            continue
        if tag == "a":
            in_link = not end
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        flush()
        in_link = in_link and bool(end)
        if end:
            if opened[tag]:
                while here.tag != tag:
                    leave()
                leave()
        elif tag not in VOID:
            ended = ENDED.get(tag, {"p"})
            while here.tag in ended and here.parent:
                leave()
            if tag not in ("html", "body"):
                here = _Element(tag, here, attributes)
                opened[tag] += 1
    flush()
    return out


def content_side(content: list[int], boilerplate: list[int], edges: dict[tuple[int, int], int]) -> list[bool]:
    """Nodes on the content side of a minimum cut, by augmenting paths.

    Capacities join each node with both sides; edges run both ways.
    """
    n = len(content)
    excess = [c - b for c, b in zip(content, boilerplate)]  # what passes straight through a node is no matter
    room: list[dict[int, int]] = [{} for _ in range(n)]
    for (i, j), w in edges.items():
        room[i][j] = room[i].get(j, 0) + w
        room[j][i] = room[j].get(i, 0) + w
    settled = [False] * n  # on the content side for good: no path leads from there to the other side
    for start in range(n):
        while excess[start] > 0 and not settled[start]:
            came, queue, goal = {start: start}, deque([start]), -1
            while queue and goal < 0:
                i = queue.popleft()
                for j, w in room[i].items():
                    if w > 0 and j not in came and not settled[j]:
                        came[j] = i
                        if excess[j] < 0:
                            goal = j
                            break
                        queue.append(j)
            if goal < 0:
                for i in came:
                    settled[i] = True
                break
            flow, j = min(excess[start], -excess[goal]), goal
            while j != start:
                flow, j = min(flow, room[came[j]][j]), came[j]
            excess[start] -= flow
            excess[goal] += flow
            j = goal
            while j != start:
                room[came[j]][j] -= flow
                room[j][came[j]] += flow
                j = came[j]
    return settled


def main_text(page: str | None) -> str:
    """Text blocks of the content side, one a line."""
    links_only: list[bool] = []  # of each node
    member, content, boilerplate = [], [], []
    edges: dict[tuple[int, int], int] = {}
    blocks = text_blocks(page or "")
    for text, element, linked in blocks:
        link_list = linked > 0.5
        k = element.node
        if k < 0 or links_only[k] != link_list:  # the first text of this element, or a change between text and links
            k = element.node = len(links_only)
            links_only.append(link_list)
            content.append(0)
            boilerplate.append(LINKED if link_list else PLAIN)
            if k:
                edges[k - 1, k] = NEXT
            around = element.parent or element
            if around.inside >= 0:
                edges[around.inside, k] = edges.get((around.inside, k), 0) + SIBLING
            around.inside = k
        content[k] += element.good + (0 if link_list else min(text.count(" ") + 1, LONG))
        boilerplate[k] += element.bad
        member.append(k)
    side = content_side(content, boilerplate, edges)
    return "\n".join(text for (text, _, _), k in zip(blocks, member) if side[k])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                          pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``.

    ``text`` has the blocks of the main text in page order, one a line, character
    references decoded and blanks joined; it is empty for a null page or one without
    main text.
    """
    return pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(spark.read.parquet(f"{folder}/pages.parquet"))
