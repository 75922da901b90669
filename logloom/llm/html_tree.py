"""Lenient HTML parser that builds a node tree and labels likely boilerplate elements."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML element categories. Any other element is inline.
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
PARAGRAPH_TAGS = HEADING_TAGS | _name_set(
    "address blockquote br caption dd dl dt figcaption figure hgroup hr legend li ol p pre summary"
    " table tbody tfoot thead tr ul"
)
CONTAINER_TAGS = _name_set(
    "article aside body center details dialog div fieldset footer form header main menu nav"
    " section td th"
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _name_set(
    "audio button canvas datalist iframe noframes noscript object script select style svg"
    " template textarea title video"
)

# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_LISTS = _name_set("dl menu ol table ul")
_CELLS = _name_set("td th")
_IMPLIED_END_TAGS = {
    "li": (_name_set("li"), _LISTS),
    "dd": (_name_set("dd dt"), _LISTS),
    "dt": (_name_set("dd dt"), _LISTS),
    "td": (_CELLS, _name_set("table")),
    "th": (_CELLS, _name_set("table")),
    "tr": (_name_set("tr"), _name_set("table")),
    "a": (_name_set("a"), _CELLS),
}

# Tags, ARIA roles and class/id keywords that mark the boilerplate around an article.
_BOILERPLATE_TAGS = _name_set("aside dialog footer menu nav")
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
_BOILERPLATE_WORDS = _name_set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies share sidebar social sponsor sponsored subscribe"
    " widget"
)
# Words that only describe position or layout, ignored when classifying a class name or id.
_LAYOUT_WORDS = _name_set(
    "area articles bar block bottom box buttons container form item left links list main page panel"
    " posts reader right section site slot thread top user wrap wrapper"
)
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class BoilerplateLabel(IntEnum):
    """Strength of the evidence that an element is boilerplate."""

    NONE = 0
    # An ambiguous match like ``has-sidebar`` or ``related-work``; another word may matter more.
    HINT = 1
    # An unambiguous class name or id, such as ``user-comments``.
    NAME = 2
    # The element has a boilerplate tag or ARIA role, or is hidden.
    ROLE = 3


@lru_cache(maxsize=4096)
def _classify_name(name: str, within_article: bool) -> BoilerplateLabel:
    """Classify a class name or id. A header inside an article holds its title, so it is content."""
    words = {word.lower() for word in _LABEL_WORD_PATTERN.findall(name)} - _LAYOUT_WORDS
    unmatched = words - _BOILERPLATE_WORDS - (set() if within_article else {"header"})
    if unmatched == words:
        return BoilerplateLabel.NONE
    return BoilerplateLabel.HINT if unmatched else BoilerplateLabel.NAME


@dataclass(eq=False, slots=True)
class Node:
    """An HTML element, or a text node if the tag is ``#text``."""

    tag: str
    parent: Node | None
    text: str = ""
    style_class: str = ""
    label: BoilerplateLabel = BoilerplateLabel.NONE
    is_furniture: bool = False
    children: list[Node] = field(default_factory=list)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", None)]
        self._current = self.nodes[0]
        self._depth = 0
        # Maps each tag to a stack of the depths of its open elements.
        self._open: defaultdict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and tag != "br":
            self._close(_name_set("p"), _IGNORED_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        attr_map = {name: value or "" for name, value in attrs}
        node = Node(
            tag,
            self._current,
            "",
            attr_map.get("class", ""),
            self._label(tag, attr_map),
        )
        self._add(node)
        if tag not in _VOID_TAGS:
            self._current = node
            self._depth += 1
            self._open[tag].append(self._depth)

    def handle_endtag(self, tag: str) -> None:
        if (
            not self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag})
            and tag == "p"
        ):
            self._add(Node("br", self._current))

    def handle_data(self, data: str) -> None:
        if self._current.tag not in _IGNORED_TAGS:
            self._add(Node("#text", self._current, data))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do, where the base class would raise an error."""
        return self.parse_bogus_comment(start, report)

    def _add(self, node: Node) -> None:
        self._current.children.append(node)
        self.nodes.append(node)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none."""
        return max(
            (depths[-1] for depths in map(self._open.get, tags) if depths), default=0
        )

    def _close(
        self, tags: frozenset[str], boundary_tags: frozenset[str] = frozenset()
    ) -> bool:
        """Close the innermost open element in ``tags``, along with its open descendants."""
        if not any(map(self._open.get, tags)):
            return False
        depth = self._depth if self._current.tag in tags else self._innermost(tags)
        if depth < self._depth and depth < self._innermost(boundary_tags):
            return False
        while self._depth >= depth:
            self._open[self._current.tag].pop()
            self._current, self._depth = self._current.parent, self._depth - 1
        return True

    def _label(self, tag: str, attributes: dict[str, str]) -> BoilerplateLabel:
        within_article = bool(self._open["article"])
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        if (
            is_hidden
            or tag in _IGNORED_TAGS
            or attributes.get("role") in _BOILERPLATE_ROLES
        ):
            return BoilerplateLabel.ROLE
        if tag in _BOILERPLATE_TAGS or (tag == "header" and not within_article):
            return BoilerplateLabel.ROLE
        if self._open["pre"] or self._open["code"]:
            return BoilerplateLabel.NONE
        # A heading's id is usually a slug of its text, so it does not indicate the element's role.
        attr_keys = ("class",) if tag in HEADING_TAGS else ("class", "id")
        names = " ".join(attributes.get(key, "") for key in attr_keys).split()
        min_label = BoilerplateLabel.HINT if tag == "form" else BoilerplateLabel.NONE
        return max(
            [min_label, *(_classify_name(name, within_article) for name in names)]
        )


def parse_page(html: str) -> list[Node]:
    """Parse any markup into nodes in document order, body first, decoding character references."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.nodes
