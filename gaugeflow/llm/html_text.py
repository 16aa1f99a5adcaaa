"""Main-text extraction from web pages using composite text density.

The method follows Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011).
A node's density is its characters per tag, penalised for links. The node with the highest sum of
child densities is the core content node. The minimum density on the path from the body to that node
is the threshold for additional content. Density alone cannot distinguish an article from long
reader comments, so elements marked up as boilerplate are removed first, and paragraphs that are
siblings of the headline get extra weight. Pages are processed independently, with no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeflow.llm.batches import map_texts
from gaugeflow.llm.corpus import text_or_empty

# Tags grouped by their role in HTML. Any other tag is inline content of its enclosing block.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# Void elements have no content to hide, and a whole page is hidden only until its scripts have run.
_NEVER_HIDDEN_TAGS = _VOID_TAGS | {"body", "html"}
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_PARAGRAPH_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p pre".split())
_BLOCK_TAGS = _BOILERPLATE_TAGS.union(
    _PARAGRAPH_TAGS,
    "address article blockquote caption center dd details div dl dt fieldset figcaption figure"
    " hgroup li main ol section summary table tbody td tfoot th thead tr ul".split(),
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has[-_])(?<!with[-_])(?<!no[-_])"
    r"(?:ad|advert|advertisement|alert|banner|breadcrumb|comment|complementary|consent|contentinfo"
    r"|cookie|dialog|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice"
    r"|pagination|popup|promo|related|replies|reply|share|side-?bar|social|sponsor|sponsored"
    r"|subscribe)s?(?![a-z])"
)
# Blogs add categories and tags as CSS classes. These can contain any word, so they are ignored.
_TAXONOMY_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|tag)-\S*")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Density-sum weights for an ordinary paragraph and for one in an article or next to the headline.
_PARAGRAPH_WEIGHT, _STORY_WEIGHT = 2, 8
# Additional content must reach this fraction of the core node's density sum.
_EXTRA_CONTENT_RATIO = 0.5
# Within the content, a low-density container above this link-text ratio is treated as a menu.
_MENU_LINK_RATIO = 0.6


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the ``text`` extracted by ``main_text`` for each row.

    Null or empty ``html`` gives empty text, and malformed markup is parsed on a best-effort basis.
    Rows are processed independently, regardless of length or duplicates. Empty input gives empty
    output.
    """

    def extract_batch(html_batch: pa.Array) -> list[pa.Array]:
        return [pa.array(map(main_text, html_batch.to_pylist()), html_batch.type)]

    rows = pages.select("page_id", "url", text_or_empty("html").alias("text"))
    return map_texts(rows, extract_batch, "text string", slice_bytes=2**22)


def main_text(html: str) -> str:
    """Extract a page's main text blocks in order, whitespace collapsed, joined by blank lines."""
    body = _TreeBuilder().build(html)
    text_runs = [node for node in body.walk() if node.text]
    link_ratio = sum(run.link_chars for run in text_runs) / max(
        sum(run.chars for run in text_runs), 1
    )
    _remove_boilerplate(body)
    _compute_densities(body, link_ratio)

    path = _path_to_densest_node(body)
    threshold = min(node.density for node in path)
    content_roots = _select_content_nodes(path, threshold)
    content_nodes = (
        node
        for root in content_roots
        for node in root.walk(lambda n: n.is_menu(threshold))
    )
    return "\n\n".join(node.text for node in content_nodes if node.text)


@dataclass(slots=True, eq=False)
class _Node:
    """A block element or, if ``tag`` is empty, a text run between block boundaries."""

    tag: str = ""
    text: str = ""
    css_class: str | None = None
    labelled: bool = False
    children: list["_Node"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    tags: int = 0
    has_landmark: bool = False
    density: float = 0.0
    density_sum: float = 0.0
    best_sum: float = 0.0

    def walk(self, skip: Callable[["_Node"], bool] | None = None) -> Iterator["_Node"]:
        """Yield nodes at any depth in document order, pruning subtrees that match ``skip``."""
        stack = [self]
        while stack:
            node = stack.pop()
            if not (skip and skip(node)):
                yield node
                stack += node.children[::-1]

    def is_menu(self, threshold: float) -> bool:
        """Check for a low-density, link-heavy container with no child paragraph of non-link text."""
        if (
            self.links < 2
            or not self.tag
            or self.tag in _PARAGRAPH_TAGS
            or self.density > threshold
        ):
            return False
        has_prose = any(
            child.tag == "p" and child.link_chars < child.chars
            for child in self.children
        )
        return self.link_chars > _MENU_LINK_RATIO * self.chars and not has_prose


def _remove_boilerplate(body: _Node) -> None:
    """Remove nodes labelled as boilerplate, in place.

    A wrapper around an ``h1`` or ``main`` element and most of the other text is kept. When an
    article's own header is removed, its headline is preserved.
    """
    for node in reversed(list(body.walk())):
        if node.tag:
            node.children = [
                n for n in node.children if n.has_landmark or not n.labelled
            ]
            for child in node.children:
                if child.tag != "header" or node.tag == "article":
                    node.chars += child.chars
                    node.has_landmark |= child.has_landmark

    for node in body.walk():
        children, node.children = node.children, []
        for child in children:
            if not child.labelled or (
                child.tag != "header" and 2 * child.chars > body.chars
            ):
                node.children.append(child)
            elif node.tag == "article" and child.tag not in ("article", "aside"):
                node.children += [n for n in child.walk() if n.tag == "h1"][:1]


def _compute_densities(body: _Node, page_link_ratio: float) -> None:
    """Compute each subtree's counts and density bottom-up, in place."""
    for node in reversed(list(body.walk())):
        if node.tag:
            node.chars = node.link_chars = node.links = node.tags = 0
            is_story = node.tag == "article" or any(
                child.tag == "h1" for child in node.children
            )
            weight = _STORY_WEIGHT if is_story else _PARAGRAPH_WEIGHT
            for child in node.children:
                node.chars += child.chars
                node.link_chars += child.link_chars
                node.links += child.links
                node.tags += child.tags + bool(child.tag)
                node.density_sum += child.density * (weight if child.tag == "p" else 1)
                node.best_sum = max(node.best_sum, child.best_sum)
            if node.tag not in _PARAGRAPH_TAGS:
                node.best_sum = max(node.best_sum, node.density_sum)
        if node.chars:
            node.density = _composite_density(node, page_link_ratio)


def _composite_density(node: _Node, page_link_ratio: float) -> float:
    """Return the composite text density, using 1 for zero counts in denominators and logarithms."""
    chars, tags = node.chars, max(node.tags, 1)
    link_noise = (
        chars / max(chars - node.link_chars, 1) * node.link_chars
        + page_link_ratio * chars
    )
    log_base = math.log(max(link_noise, 1) + math.e)
    text_to_link_ratio = chars / max(node.link_chars, 1) * tags / max(node.links, 1)
    return chars / tags * math.log(text_to_link_ratio, log_base)


def _path_to_densest_node(root: _Node) -> list[_Node]:
    """Return the path from ``root`` to the node with the highest density sum."""
    path = [root]
    while best_children := [
        child for child in path[-1].children if child.best_sum == root.best_sum > 0
    ]:
        path.append(best_children[0])
    return path


def _select_content_nodes(path: list[_Node], threshold: float) -> Iterator[_Node]:
    """Yield the core node's enclosing article, or else all dense blocks with a comparable score.

    Siblings with the core node's tag and class are treated as continuations, regardless of length.
    """
    if articles := [node for node in path if node.tag == "article"]:
        yield articles[-1]
        return
    core = path[-1]
    min_density_sum = _EXTRA_CONTENT_RATIO * path[-1].density_sum
    siblings = path[-2].children if core.css_class else []
    continuations = {
        n for n in siblings if (n.tag, n.css_class) == (core.tag, core.css_class)
    }
    stack = [path[0]]
    while stack:
        node = stack.pop()
        if node in continuations:
            yield node
        elif node.density >= threshold and node.best_sum >= min_density_sum:
            if any(child.best_sum == node.best_sum > 0 for child in node.children):
                stack += node.children[::-1]
            elif node is core or any(child.tag in ("p", "") for child in node.children):
                yield node


class _TreeBuilder(HTMLParser):
    """Parser that builds a tree of block elements, reducing inline markup to text and link counts."""

    def __init__(self) -> None:
        super().__init__()
        self._open = [_Node("body")]
        self._open_tags: Counter[str] = Counter()
        # The element being skipped, and counts of the tags open inside it, including its own.
        self._unseen: str | None = None
        self._unseen_tags: Counter[str] = Counter()
        self._after_headline = False
        self._parts: list[str] = []
        self._in_link = False
        self._links = 0
        self._link_chars = 0

    def build(self, html: str) -> _Node:
        self.feed(html.removeprefix("\ufeff"))
        self.close()
        self._end_run()
        return self._open[0]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen:
            self._unseen_tags[tag] += 1
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, attrs)
        elif tag == "br":
            self._parts.append(" ")
        elif tag == "hr":
            self._end_run()
        elif tag in _NON_TEXT_TAGS or (
            tag not in _NEVER_HIDDEN_TAGS and _is_hidden(attrs)
        ):
            self._unseen, self._unseen_tags = tag, Counter([tag])
        elif tag == "a" and any(name == "href" for name, _ in attrs):
            self._in_link, self._links = True, self._links + 1

    def handle_endtag(self, tag: str) -> None:
        if self._unseen and self._unseen_tags[tag]:
            self._unseen_tags[tag] -= 1
            if not self._unseen_tags[self._unseen]:
                self._unseen = None
        elif tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            # Closing a block also closes any unclosed elements inside it.
            self._unseen = None
            self._end_run()
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._parts.append(data)
            if self._in_link:
                self._link_chars += len(data.strip())

    def _start_block(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_run()
        while self._open[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self._pop()
        # By HTML convention, an article nested in one that has a headline is a reader comment.
        in_article = self._open_tags["article"] > 0
        self._after_headline = in_article and (self._after_headline or tag == "h1")
        is_comment = tag == "article" and self._after_headline
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or is_comment
            or _is_hidden(attrs)
            or _has_boilerplate_attrs(attrs)
        )
        node = _Node(tag, labelled=is_boilerplate, has_landmark=tag in ("h1", "main"))
        node.css_class = dict(attrs).get("class")
        self._open[-1].children.append(node)
        self._open.append(node)
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._in_link = False
        return tag

    def _end_run(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            run = _Node(text=text, chars=len(text), links=self._links, tags=self._links)
            run.link_chars = min(self._link_chars, len(text))
            self._open[-1].children.append(run)
        self._parts, self._links, self._link_chars = [], 0, 0


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(
        name == "hidden"
        or (name == "style" and _HIDDEN_STYLE_PATTERN.search(value or ""))
        for name, value in attrs
    )


def _has_boilerplate_attrs(attrs: list[tuple[str, str | None]]) -> bool:
    return any(
        name in ("class", "id", "role") and value and _is_boilerplate_name(value)
        for name, value in attrs
    )


@lru_cache(maxsize=4096)
def _is_boilerplate_name(names: str) -> bool:
    words = _CAMEL_CASE_BOUNDARY.sub("-", _TAXONOMY_CLASS_PATTERN.sub("", names))
    return bool(_BOILERPLATE_NAME_PATTERN.search(words.lower()))
