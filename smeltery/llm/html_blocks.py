"""Parse a web page into block elements and their text, tolerating malformed HTML."""

import re
from enum import IntEnum
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest


class ElementRole(IntEnum):
    """Semantic role of an element, inferred from its markup."""

    PLAIN = 0
    ARTICLE = 1
    MAIN = 2
    TITLE = 3
    HEADER = 4
    # Possible boilerplate: the name suggests it, but full-page wrappers can have such names too.
    SUSPECT = 5
    FURNITURE = 6


# HTML tags, grouped by how they are parsed and rendered.
_TEXT_BLOCKS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 legend li ol p pre "
    "summary table tbody tfoot th thead tr ul".split()
)
_CONTAINERS = frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav "
    "search section td".split()
)
_BLOCKS = _TEXT_BLOCKS | _CONTAINERS
_RAW_TEXT = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_WIDGET_TAGS = frozenset("audio button canvas object select svg template video".split())
# Open elements that a start tag implicitly closes. Every block tag also closes a paragraph.
_ENDED_BY = dict(li="li", dd="dd dt", dt="dd dt", td="td th", th="td th", tr="td th tr")
_IMPLIED_ENDS = {tag: {"p", *_ENDED_BY.get(tag, "").split()} for tag in _BLOCKS}
_TAG_ROLES = {
    "article": ElementRole.ARTICLE,
    "main": ElementRole.MAIN,
    "h1": ElementRole.TITLE,
    "header": ElementRole.HEADER,
    "form": ElementRole.SUSPECT,
    **dict.fromkeys(
        ["aside", "dialog", "footer", "menu", "nav", "search"], ElementRole.FURNITURE
    ),
}
# Keywords in class names, ids and ARIA roles that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"((?:[^<]++|<(?![a-z/!?]))*+)(?:<(?:!--.*?(?:-->|\Z)"
    rf"|({_RAW_TEXT})(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\2\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?|[^>]*+>?)|\Z)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class PageBlocks:
    """The parsed block structure of a page.

    `nodes` holds (path, parent, style, role) tuples, parents first. `path` hashes the tags and names
    from the root down, so it identifies the same location on every page of a site. Sibling
    containers with the same name are distinguished by position, while sibling paragraphs or list
    items with the same name share a node. `style` hashes a node's distinct child names, in order.
    `blocks` holds (node, text, link_chars) tuples in document order, with HTML entities decoded and
    whitespace collapsed. Inline markup, scripts, styles and widget contents are stripped.
    """

    def __init__(self, html: str):
        self.blocks: list[tuple[int, str, int]] = []
        self._nodes = [[0, -1, 0, ElementRole.PLAIN]]
        self._children: dict[tuple[int, str], list[int]] = {}
        self._open = [("", 0)]
        self._open_counts = dict.fromkeys(_BLOCKS, 0)
        self._pieces, self._link_chars = [], 0
        self._read(html)
        self.nodes = list(map(tuple, self._nodes))

    def _read(self, html: str) -> None:
        in_link, widget, widget_depth = False, None, 0
        for text, _, closing, tag, attributes in _TOKEN.findall(
            html.removeprefix("\ufeff")
        ):
            if text and not widget:
                self._pieces.append(unescape(text))
                self._link_chars += len(text.strip()) if in_link else 0
            tag = tag.lower()
            if tag in _BLOCKS:
                self._end_block()
                self._close(tag) if closing else self._enter(tag, attributes)
                # An unclosed widget ends with its enclosing block.
                widget = widget if len(self._open) >= widget_depth else None
            elif tag == "a":
                in_link = not closing and "href" in attributes.lower()
            elif tag == "br":
                self._pieces.append(" ")
            elif tag == "hr":
                self._end_block()
            elif closing and tag == widget:
                widget = None
            elif tag in _WIDGET_TAGS and not (
                closing or widget or attributes.endswith("/")
            ):
                widget, widget_depth = tag, len(self._open)
        self._end_block()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    (self._open[-1][1], text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def _enter(self, tag: str, attributes: str) -> None:
        while self._open[-1][0] in _IMPLIED_ENDS[tag]:
            self._close(self._open[-1][0])
        parent_index = self._open[-1][1]
        name, role = _classify_element(tag, attributes)
        siblings = self._children.setdefault((parent_index, name), [])
        if not siblings or tag in _CONTAINERS:
            parent = self._nodes[parent_index]
            if not siblings:
                parent[2] = _chain_hash(name, parent[2])
            siblings.append(len(self._nodes))
            self._nodes.append(
                [_chain_hash(name, parent[0] + len(siblings)), parent_index, 0, role]
            )
        self._open.append((tag, siblings[-1]))
        self._open_counts[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and its descendants. Unmatched end tags are ignored."""
        target_count = self._open_counts[tag] - 1
        while self._open_counts[tag] > target_count >= 0:
            self._open_counts[self._open.pop()[0]] -= 1


def _chain_hash(name: str, seed: int) -> int:
    return xxh3_64_intdigest(name.encode(), seed) >> 1


@lru_cache(maxsize=10_000)
def _classify_element(tag: str, attributes: str) -> tuple[str, ElementRole]:
    """Return an element's path segment, ignoring digits in attribute values, and its role."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", labels)}
    is_hidden = "hidden" in values or _HIDDEN_STYLE.search(values.get("style", ""))
    role = _TAG_ROLES.get(tag, ElementRole.PLAIN)
    if is_hidden or values.get("aria-hidden") == "true":
        role = ElementRole.FURNITURE
    elif values.get("role") == "main" or values.get("itemprop") == "articleBody":
        role = ElementRole.MAIN
    elif (
        role not in (ElementRole.MAIN, ElementRole.FURNITURE)
        and words & _BOILERPLATE_WORDS
    ):
        role = ElementRole.SUSPECT
    elif role == ElementRole.PLAIN and "header" in words and tag in _CONTAINERS:
        role = ElementRole.HEADER
    return " ".join([tag, *sorted(words)]), role
