"""Select the wrapper slots that contain the article, using text statistics from the site's pages."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

from tillhouse.llm.html_blocks import (
    COMMENTS,
    BOILERPLATE,
    HEADINGS,
    PROSE,
    TEXT,
    get_tag_name,
)
from tillhouse.llm.wrappers import Node

# Text must be identical on at least this many pages to count as template text.
_MIN_TEMPLATE_PAGES = 3
# A repeated box is a list entry if its first text (e.g. a name or date) averages at most this length.
_MAX_BYLINE_CHARS = 40
# The article spans multiple boxes if the runner-up has at least this fraction of the top box's text.
_COMPETING_SIBLING_RATIO = 0.6
# A box named after the boilerplate it contains is a layout container above this fraction of the page's text.
_LAYOUT_SHARE = 0.8


@dataclass(eq=False)
class _Box:
    """The subtree of a wrapper node used by one page. ``weight`` is its mean variable text length per page."""

    node: Node
    tag: str
    children: list[_Box]
    weight: float

    def walk(self) -> Iterator[_Box]:
        stack = [self]
        while stack:
            yield (box := stack.pop())
            stack += reversed(box.children)

    def slots(self) -> list[Node]:
        return [box.node for box in self.walk() if box.tag == TEXT]

    def holds(self, *tags: str) -> bool:
        return any(box.tag in tags for box in self.walk())

    def body_weight(self) -> float:
        return self.weight - sum(
            box.weight for box in self.walk() if box.tag in HEADINGS
        )


def article_slots(wrapper: Node, used: Collection[Node]) -> set[Node]:
    """Return the subset of a page's ``used`` slots that belong to its article.

    Elements marked as boilerplate are removed first. The article is then the box with the most text that
    varies between pages, plus the preceding headline. Template text and link lists inside it are dropped.
    """
    root = _build_box_tree(wrapper, used)
    page = root and _remove_boilerplate(root, root.weight, False)
    if not page:
        return set()
    article = _find_article(page)
    selected = set(
        _iter_content_slots(
            _remove_trailing_entries(article), drop_template=article.body_weight() > 0
        )
    )
    if selected and not article.holds("h1"):
        selected.update(_find_preceding_headline(article, page))
    return selected


def _build_box_tree(node: Node, used: Collection[Node]) -> _Box | None:
    if node.label == TEXT:
        weight = (
            0 if _is_template(node) else (node.chars - node.link_chars) / node.pages
        )
        return _Box(node, TEXT, [], weight) if node in used else None
    return _make_parent_box(
        node, [_build_box_tree(member, used) for member in node.members()]
    )


def _make_parent_box(node: Node, children: list[_Box | None]) -> _Box | None:
    present = [child for child in children if child]
    return (
        _Box(
            node,
            get_tag_name(node.label),
            present,
            sum(child.weight for child in present),
        )
        if present
        else None
    )


def _remove_boilerplate(box: _Box, page_weight: float, in_article: bool) -> _Box | None:
    if box.tag == TEXT:
        return box
    if box.node.label.startswith(BOILERPLATE) and not _contains_article(
        box, page_weight
    ):
        # A header may contain the article's headline, which varies between pages, unlike the site name.
        headings = [
            inner
            for inner in box.walk()
            if inner.tag in HEADINGS and "header" in box.node.label.lower()
        ]
        variable_headings = [
            inner
            for inner in headings
            if inner.tag == "h1" and inner.slots()[0].constant is None
        ]
        return _make_parent_box(box.node, headings if in_article else variable_headings)
    in_article = in_article or box.tag in ("article", "main")
    return _make_parent_box(
        box.node,
        [_remove_boilerplate(child, page_weight, in_article) for child in box.children],
    )


def _contains_article(box: _Box, page_weight: float) -> bool:
    """Check whether a box marked as boilerplate wraps the article, e.g. a form, misnamed box or unclosed menu."""
    if 2 * box.body_weight() <= page_weight:
        return False
    if box.node.label.startswith(COMMENTS) or box.tag == "aside":
        return box.holds("main", "h1")
    is_layout = box.tag in ("div", "form") and any(
        child.node.label.startswith(BOILERPLATE) for child in box.children
    )
    return box.holds("main", "h1", "article") or (
        is_layout and box.weight > _LAYOUT_SHARE * page_weight
    )


def _find_article(page: _Box) -> _Box:
    candidates = [box for box in page.walk() if box.tag == "article"]
    if candidates:
        best = max(
            candidates,
            key=lambda box: (box.holds("h1"), not _is_entry(box), box.weight),
        )
        if best.holds("h1") or 4 * _weight_excluding_entries(
            best
        ) >= _weight_excluding_entries(page):
            return best
    box = next((box for box in page.walk() if box.tag == "main"), page)
    while child := _find_dominant_child(box, is_page=box is page):
        box = child
    return box


def _find_dominant_child(box: _Box, is_page: bool) -> _Box | None:
    """Return the child containing the article, or None if ``box`` has its own prose or several candidates."""
    containers = [
        child for child in box.children if child.tag not in PROSE and child.tag != TEXT
    ]
    prose_weight = sum(
        child.body_weight()
        for child in box.children
        if child.tag in PROSE or child.tag == TEXT
    )
    titled = [
        child
        for child in containers
        if any(b.tag == "h1" and b.weight for b in child.walk()) and child.holds("p")
    ]
    best, *others = sorted(
        containers,
        key=lambda child: -_weight_excluding_entries(child)
        * (4 if child in titled else 1),
    ) or [None]
    if best is None or best.node.seen > best.node.pages or not best.weight:
        return None
    has_paragraphs = not is_page and any(
        child.tag == "p" and child.weight for child in box.children
    )
    competing_weight = max(
        [
            prose_weight,
            *(
                _weight_excluding_entries(child)
                for child in others
                if child.holds("p") or not best.holds("p")
            ),
        ]
    )
    threshold = (
        _COMPETING_SIBLING_RATIO
        * _weight_excluding_entries(best)
        * (2 if best in titled else 1)
    )
    return None if has_paragraphs or competing_weight >= threshold else best


def _remove_trailing_entries(article: _Box) -> _Box:
    """Remove entry lists, such as reader comments, that follow the article's last paragraph."""

    def is_entry_list(box: _Box) -> bool:
        return _is_entry(box) or any(map(_is_entry, box.children))

    children = article.children
    prose_indices = [
        index
        for index, child in enumerate(children)
        if child.holds("p") and not is_entry_list(child)
    ]
    end = prose_indices[-1] if prose_indices else len(children)
    return _make_parent_box(
        article.node,
        children[:end]
        + [child for child in children[end:] if not is_entry_list(child)],
    )


def _weight_excluding_entries(box: _Box) -> float:
    """Return the weight excluding list entries, such as comments and teasers, which can outweigh the article."""
    return (
        box.weight
        if box.tag == TEXT
        else 0 if _is_entry(box) else sum(map(_weight_excluding_entries, box.children))
    )


def _is_entry(box: _Box) -> bool:
    if (
        box.tag not in ("article", "div", "li")
        or box.node.seen <= box.node.pages
        or box.children[0].tag in HEADINGS
    ):
        return False
    first, *rest = box.slots()
    return (
        bool(rest)
        and box.holds("p", "div")
        and first.chars <= _MAX_BYLINE_CHARS * first.seen
    )


def _is_template(slot: Node) -> bool:
    return slot.constant is not None and slot.pages >= _MIN_TEMPLATE_PAGES


def _iter_content_slots(box: _Box, drop_template: bool) -> Iterator[Node]:
    if box.tag in HEADINGS:
        yield from box.slots()
        return
    for child in box.children:
        if child.tag != TEXT:
            yield from _iter_content_slots(child, drop_template)
        elif not (
            drop_template
            and _is_boilerplate_text(child.node, box)
            or _is_link_list(child.node, box)
        ):
            yield child.node


def _is_boilerplate_text(slot: Node, parent: _Box) -> bool:
    """Check for template text, exempting table cells and plain paragraphs, which can repeat and still be content."""
    return (
        _is_template(slot)
        and parent.tag not in ("td", "th")
        and parent.node.label != "p "
    )


def _is_link_list(slot: Node, parent: _Box) -> bool:
    return parent.tag not in ("p", "td", "th") and slot.link_chars > 0.7 * slot.chars


def _find_preceding_headline(article: _Box, page: _Box) -> list[Node]:
    headline: list[Node] = []
    for box in page.walk():
        if box is article:
            break
        if box.tag == "h1" and box.weight:
            headline = box.slots()
    return headline
