"""Parse HTML into a tree of block elements and text blocks.

Inline elements are merged into the surrounding text, omitted optional end tags are inferred, and
non-rendered content, such as scripts and comments, is skipped.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT = "#text"
# Label prefixes for elements whose markup identifies them as boilerplate or reader comments.
BOILERPLATE = "!"
COMMENTS = "!!"

# HTML elements grouped by parsing behaviour and purpose.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav search".split()
)
_LAYOUT_TAGS = frozenset(
    "article center details div hgroup main section table tbody td tfoot th thead tr".split()
)
_BLOCK_TAGS = PROSE | _BOILERPLATE_TAGS | _LAYOUT_TAGS
_NON_RENDERED_TAGS = frozenset(
    "audio canvas iframe noscript script select style svg template textarea title video".split()
)
_CONTROL_TAGS = frozenset("button label".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# Keywords in class names, ids and ARIA roles that indicate non-article content.
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion replies reply respond".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies copyright dialog foot footer header masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related share sharing side sidebar social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
# Class names with these prefixes describe a state or a topic, not the element's purpose.
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

# Elements nested deeper than this are flattened into their ancestor, as they are in browsers.
_MAX_DEPTH = 100

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)>?|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Part:
    """A block element with its children, or a text block with its count of link characters."""

    label: str
    children: list[Part] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0


def get_tag_name(label: str) -> str:
    """Extract the tag name from a label."""
    return label.lstrip(BOILERPLATE).partition(" ")[0]


def parse(page: str) -> Part:
    """Parse a page into a tree and return its root. Elements without text are omitted."""
    builder = _TreeBuilder()
    position = 0
    unclosed_tags = set()
    while match := _MARKUP.search(page, position):
        if match.start() > position:
            builder.add_text(page[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            builder.close(tag)
        elif tag not in _NON_RENDERED_TAGS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/") and tag not in unclosed_tags:
            if end_tag := re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(
                page, position
            ):
                position = end_tag.end()
            elif tag in ("script", "style"):
                position = len(page)
            else:
                unclosed_tags.add(tag)
    builder.add_text(page[position:])
    return builder.finish()


def _classify_element(tag: str, attributes: str) -> tuple[str, str, bool]:
    """Return an element's label prefix, the name distinguishing it from its siblings, and whether it is hidden."""
    prefix = BOILERPLATE if tag in _BOILERPLATE_TAGS else ""
    if not attributes:
        return prefix, "", False
    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    names = attrs.get("class", "").split()
    # Ignore heading and paragraph ids, which are anchors generated from the text.
    if tag not in PROSE and "id" in attrs:
        names.append(attrs["id"])
    semantic_names = [
        name for name in names if not name.startswith(_DESCRIPTIVE_PREFIXES)
    ] + [attrs.get("role", "")]
    words = {word.lower() for word in _NAME_WORD.findall(" ".join(semantic_names))}
    prefix = (
        COMMENTS
        if words & _COMMENT_WORDS
        else BOILERPLATE if words & _BOILERPLATE_WORDS else prefix
    )
    return prefix, re.sub(r"[0-9]+", "", names[0]) if names else "", bool(hidden)


class _TreeBuilder:
    def __init__(self) -> None:
        self._open: list[tuple[str, Part]] = [("", Part(""))]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = False
        # The tag whose text is being suppressed, its nesting count, and its stack depth.
        self._muted = ""
        self._muted_count = 0
        self._muted_depth = 0

    def add_text(self, raw: str) -> None:
        if not self._muted:
            text = (
                html.unescape(_OVERLONG_CHAR_REFERENCE.sub("�", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(text)
            self._after_break = self._after_break and text.isspace()
            self._link_chars += len(text.strip()) if self._in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            # Treat a single <br> as whitespace and two in a row as a paragraph break.
            if tag == "hr" or (tag == "br" and self._after_break):
                self._end_text()
            elif tag == "br":
                self.add_text(" ")
                self._after_break = True
            return
        prefix, name, hidden = _classify_element(tag, attributes)
        if tag in _BLOCK_TAGS:
            self._end_text()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            depth, parent = len(self._open), self._open[-1][1]
            should_nest = depth < _MAX_DEPTH or (
                prefix and not parent.label.startswith(BOILERPLATE)
            )
            self._open.append(
                (tag, Part(f"{prefix}{tag} {name}") if should_nest else parent)
            )
            self._open_tags[tag] += 1
        else:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            hidden = (
                hidden or prefix == BOILERPLATE or tag in _CONTROL_TAGS
            ) and not attributes.endswith("/")
        if hidden and not self._muted and tag not in ("html", "body"):
            self._muted, self._muted_count, self._muted_depth = tag, 0, len(self._open)
        self._muted_count += tag == self._muted

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
            remaining = self._open_tags[tag] - 1
            while 0 <= remaining < self._open_tags[tag]:
                self._pop()
            return
        self._in_link &= tag != "a"
        if tag == self._muted:
            self._muted_count -= 1
            self._muted = tag if self._muted_count else ""

    def finish(self) -> Part:
        self._end_text()
        while len(self._open) > 1:
            self._pop()
        return self._open[0][1]

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._open[-1][1].children.append(
                    Part(TEXT, text=text, link_chars=min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def _pop(self) -> None:
        tag, part = self._open.pop()
        self._open_tags[tag] -= 1
        self._in_link = False
        if len(self._open) < self._muted_depth:
            self._muted = ""
        parent = self._open[-1][1]
        if part is not parent and part.children:
            if part.label in ("div ", "section ", "td "):
                # Label unnamed containers by their first child.
                first_child = part.children[0]
                part.label += ">" + (
                    "links"
                    if 2 * first_child.link_chars > len(first_child.text)
                    else get_tag_name(first_child.label)
                )
            parent.children.append(part)
