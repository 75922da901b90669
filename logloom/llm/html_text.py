"""Extract the main text of web pages using composite text density.

Articles have many characters per tag and few links. Each node gets a density score that measures
this, and the container with the highest sum of child densities is the core of the article. The
minimum density on the path from the body to that core is the threshold for including other nodes.
See Sun, Song and Liao, "DOM based content extraction via text density", 2011.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    BoilerplateLabel,
    Node,
    parse_page,
)
from logloom.llm.tasks import map_values

# Density sum multipliers for an ``article`` and for a container of the lead (the first substantial
# text after the headline). These let a short article outscore a long comment thread that is not
# labeled as comments.
_ARTICLE_WEIGHT, _LEAD_WEIGHT = 2.0, 4.0
# Density multiplier applied for each enclosing element whose class or id suggests boilerplate.
_LABEL_WEIGHT = 1 / 8
_MIN_LEAD_CHARS = 40
_LAYOUT_TAGS = CONTAINER_TAGS - {"td", "th"}
_LINK_CONTAINER_TAGS = _LAYOUT_TAGS | {"ul", "ol", "table"}


@dataclass(slots=True)
class SubtreeCounts:
    """Character and tag counts for a node and its descendants."""

    characters: int = 0
    link_characters: int = 0
    tags: int = 0
    link_tags: int = 0
    has_headline: bool = False

    def density(self, body_counts: SubtreeCounts) -> float:
        """Return characters per tag, scaled up for few links and down for many."""
        if not self.characters:
            return 0.0
        num_tags = max(self.tags, 1)
        non_link_chars = max(self.characters - self.link_characters, 1)
        expected_link_chars = (
            max(body_counts.link_characters, 1)
            / body_counts.characters
            * self.characters
        )
        base = math.log(
            self.characters / non_link_chars * self.link_characters
            + expected_link_chars
            + math.e
        )
        inverse_link_ratio = (
            self.characters
            / max(self.link_characters, 1)
            * num_tags
            / max(self.link_tags, 1)
        )
        return self.characters / num_tags * math.log(inverse_link_ratio, base)


def _count(nodes: list[Node]) -> dict[Node, SubtreeCounts]:
    """Compute subtree counts for each node, treating boilerplate text as link text."""
    counts = {node: SubtreeCounts(len(" ".join(node.text.split()))) for node in nodes}
    for node in reversed(nodes[1:]):
        node_counts = counts[node]
        parent_counts = counts[node.parent]
        if node.tag == "a" or node.is_furniture:
            node_counts.link_characters = node_counts.characters
        node_counts.has_headline |= node.tag in ("h1", "main")
        parent_counts.characters += node_counts.characters
        parent_counts.link_characters += node_counts.link_characters
        parent_counts.tags += node_counts.tags + (node.tag != "#text")
        parent_counts.link_tags += node_counts.link_tags + (node.tag == "a")
        parent_counts.has_headline |= node_counts.has_headline
    return counts


def _path_to_body(node: Node | None) -> list[Node]:
    path = []
    while node:
        path.append(node)
        node = node.parent
    return path


def _find_lead_ancestors(nodes: list[Node]) -> list[Node]:
    """Return the path from the lead to its lowest common ancestor with the headline.

    The body is excluded.
    """
    headline_indices = [
        i for i, node in enumerate(nodes) if node.tag == "h1" and not node.is_furniture
    ]
    if not headline_indices:
        return []
    headline_ancestors = set(_path_to_body(nodes[headline_indices[-1]]))
    for node in nodes[headline_indices[-1] :]:
        is_long = len(node.text.strip()) >= _MIN_LEAD_CHARS
        if is_long and not node.is_furniture and node.parent.tag not in ("a", "h1"):
            path = _path_to_body(node)[:-1]
            return path[
                : sum(ancestor not in headline_ancestors for ancestor in path) + 1
            ]
    return []


class _Page:
    """A page's node densities and the path from its article core up to the body."""

    def __init__(self, nodes: list[Node]):
        self._counts = _count(nodes)
        body_counts = self._counts[nodes[0]]
        self._density = {
            node: 0.0 if node.is_furniture else counts.density(body_counts)
            for node, counts in self._counts.items()
        }
        self._trust = {nodes[0]: 1.0}
        for node in nodes[1:]:
            self._trust[node] = self._trust[node.parent] * (
                _LABEL_WEIGHT if node.label else 1.0
            )
        containers = [
            node
            for node in nodes
            if node.tag in CONTAINER_TAGS and not node.is_furniture
        ]
        self._lead_path = _find_lead_ancestors(nodes)
        self._weights = dict.fromkeys(self._lead_path, _LEAD_WEIGHT)
        self.path = _path_to_body(max(reversed(containers), key=self._density_sum))
        self._threshold = min(map(self._density.get, self.path))

    def _density_sum(self, node: Node) -> float:
        weight = self._weights.get(node, 1.0) * (
            _ARTICLE_WEIGHT if node.tag == "article" else 1.0
        )
        return weight * sum(
            self._trust[child] * self._density[child] for child in node.children
        )

    def is_dense(self, node: Node) -> bool:
        return self._density[node] >= self._threshold > 0

    def _kin(self, node: Node) -> set[Node]:
        """Return the siblings that may continue a node's text.

        These are standalone paragraphs, containers with the same tag and class, and paragraph
        containers under a shared headline. Inside an ``article``, all siblings qualify.
        """
        parent = node.parent
        if parent.tag == "article":
            return set(parent.children) - {node}
        shares_headline = parent.tag != "main" and parent in self._lead_path[-1:]

        def is_continuation(sibling: Node) -> bool:
            if sibling.tag not in CONTAINER_TAGS:
                return parent.tag in CONTAINER_TAGS
            same_selector = (sibling.tag, sibling.style_class) == (
                node.tag,
                node.style_class,
            )
            is_specific = node.tag == "section" or bool(node.style_class)
            has_paragraphs = any(child.tag == "p" for child in sibling.children)
            return (same_selector and is_specific) or (
                shares_headline and has_paragraphs
            )

        return set(filter(is_continuation, parent.children)) - {node}

    def _is_title(self, node: Node) -> bool:
        """Return whether a node is the headline, or its wrapper next to the lead's container."""
        is_lead_sibling = (
            node.parent in self._lead_path[-1:] and node not in self._weights
        )
        title_tags = (
            HEADING_TAGS | {"header", "hgroup"}
            if node.parent.tag == "article"
            else {"h1"}
        )
        return node.tag in title_tags or (
            is_lead_sibling and self._counts[node].has_headline
        )

    def _content(self) -> list[Node]:
        """Return the core subtree, extended by continuing siblings that meet the density threshold."""
        selected, is_complete = self.path[:1], False
        for node, parent in zip(self.path, self.path[1:]):
            # An article or main element holds the full content, so only look for a headline outside it.
            is_complete |= node.tag in ("article", "main")
            if is_complete and self._counts[node].has_headline:
                break
            siblings = self._kin(node)
            if is_complete or not any(map(self.is_dense, siblings)):
                siblings.clear()
            siblings.update(child for child in parent.children if self._is_title(child))
            selected = [
                content_node
                for child in parent.children
                for content_node in (
                    selected if child is node else [child] if child in siblings else []
                )
            ]
        return selected

    def _is_link_list(self, node: Node) -> bool:
        counts = self._counts[node]
        is_mostly_links = 2 * counts.link_characters > counts.characters
        is_sparse = self._density[node] < self._threshold or self._density[node] == 0
        return node.tag in _LINK_CONTAINER_TAGS and is_mostly_links and is_sparse

    def blocks(self) -> Iterator[str]:
        """Yield the raw text of each content block. None on the stack marks the end of a block."""
        stack: list[Node | None] = [None, *reversed(self._content())]
        fragments: list[str] = []
        while stack:
            node = stack.pop()
            if node is None or node.tag in BLOCK_TAGS:
                yield "".join(fragments)
                fragments.clear()
            if node is None or node.is_furniture or self._is_link_list(node):
                continue
            fragments.append(node.text)
            if node.tag in BLOCK_TAGS:
                stack.append(None)
            stack.extend(reversed(node.children))


def _is_content_section(node: Node) -> bool:
    """Return whether a container has child paragraphs and either is a section or has a heading."""
    child_tags = {child.tag for child in node.children}
    return (
        node.tag != "form"
        and "p" in child_tags
        and (node.tag == "section" or bool(child_tags & HEADING_TAGS))
    )


def _mark_boilerplate(nodes: list[Node]) -> None:
    """Mark boilerplate nodes, using text density to override false positives from class or id names.

    Labels are cleared on the path to the densest subtree, as are hints on body text or dense
    sections.
    """
    article_ancestors = set()
    for node in reversed(nodes):
        if node.tag in ("article", "h1", "main") or node in article_ancestors:
            article_ancestors.update((node, node.parent))
    for node in nodes[1:]:
        label_threshold = (
            BoilerplateLabel.ROLE
            if node in article_ancestors
            else BoilerplateLabel.NAME
        )
        node.is_furniture = node.parent.is_furniture or node.label >= label_threshold
    if not any(node.label and not node.is_furniture for node in nodes):
        return
    first_pass = _Page(nodes)
    core_ancestors = set(first_pass.path)
    for node in nodes[1:]:
        is_text = node.tag not in _LAYOUT_TAGS or (
            _is_content_section(node) and first_pass.is_dense(node)
        )
        if node in core_ancestors or (node.label == BoilerplateLabel.HINT and is_text):
            node.label = BoilerplateLabel.NONE
        node.is_furniture |= node.parent.is_furniture or bool(node.label)


def html_to_main_text(html: str) -> str:
    """Extract a page's main text, one block per line, with whitespace collapsed."""
    nodes = parse_page(html)
    _mark_boilerplate(nodes)
    return "\n".join(
        filter(None, (" ".join(block.split()) for block in _Page(nodes).blocks()))
    )


def main_text(html: Column) -> Column:
    """Return the main text of each full HTML page, or an empty string if it is null or has none."""

    def extract_batch(pages: pa.Array) -> list[str]:
        return [
            html_to_main_text((page.as_py() or b"").decode(errors="replace"))
            for page in pages
        ]

    return map_values(html.cast("string").cast("binary"), extract_batch, "string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the extracted ``text``, overwriting any existing ``text``.

    Rows are processed independently, so ids may be null or duplicated. Markup may be malformed
    and nested to any depth. Ties between subtrees go to the innermost, then to the last.
    """
    return pages.withColumn("text", main_text(F.col("html"))).drop("html")
