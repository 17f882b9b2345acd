"""Wrapper induction: infer union-free regular expressions over the tags and text blocks of a site's pages.

As in RoadRunner (Crescenzi, Mecca and Merialdo, 2001), a wrapper is initialised from one page and aligned
with each subsequent page. A tag mismatch becomes a repeated group if it repeats a sibling, and an optional
node otherwise. A text mismatch turns template text into a data slot. Each step only generalises the
expression, so a wrapper matches every page it was induced from.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

from xxhash import xxh3_64_intdigest

from tillhouse.llm.html_blocks import PROSE, TEXT, Part, get_tag_name

GROUP = "#group"

# A layout may reuse an element a few times for different purposes. Above this count, treat the siblings as a list.
_MAX_SAME_LAYOUT_SIBLINGS = 4


@dataclass(slots=True, eq=False)
class Node:
    """A wrapper tree node: an element with ordered children, a text slot, or a ``GROUP`` of repeating siblings.

    ``seen`` counts its occurrences and ``pages`` counts the pages containing it. A slot also accumulates character
    counts, and ``constant`` is the hash of its text, or ``None`` if the text varies between occurrences.
    """

    label: str
    children: list[Node] = field(default_factory=list)
    optional: bool = False
    seen: int = 1
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    constant: int | None = None

    def __str__(self) -> str:
        """Render the expression without counts."""
        inner = "".join(map(str, self.children))
        body = {TEXT: TEXT, GROUP: f"({inner})+"}.get(
            self.label
        ) or f"<{self.label.strip()}>{inner}</>"
        return body + "?" * self.optional

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def size(self) -> int:
        """Return the number of nodes in this subtree."""
        return sum(1 for _ in self.walk())

    def members(self) -> list[Node]:
        """Return the children, with groups flattened."""
        return [
            node
            for child in self.children
            for node in (child.children if child.label == GROUP else [child])
        ]


def wrapper_of(part: Part) -> Node:
    """Build a wrapper from a single page, collapsing its paragraphs and lists into repeated groups."""
    if part.label == TEXT:
        digest = xxh3_64_intdigest(part.text.encode(errors="replace"))
        return Node(
            TEXT, chars=len(part.text), link_chars=part.link_chars, constant=digest
        )
    nodes = list(map(wrapper_of, part.children))
    if len(nodes) > 1:
        label_counts = Counter(node.label for node in nodes)
        first_index = {}
        repeated_labels = {
            label
            for label, n in label_counts.items()
            if n > (1 if get_tag_name(label) in PROSE else _MAX_SAME_LAYOUT_SIBLINGS)
        }
        repeat_spans = [
            (first_index.setdefault(node.label, index), index)
            for index, node in enumerate(nodes)
            if node.label in repeated_labels
        ]
        nodes = _group_repeats(nodes, repeat_spans, 1)
    return Node(part.label, nodes)


def generalise(wrapper: Node, other: Node, pages: int | None = None) -> Node:
    """Generalise ``wrapper`` in place to also match everything ``other`` matches. Do not reuse ``other`` afterwards.

    When both wrappers come from the same pages, pass ``pages`` as an upper bound on the page count.
    """
    wrapper.optional |= other.optional
    wrapper.seen += other.seen
    wrapper.pages = min(
        wrapper.pages + other.pages, pages or wrapper.pages + other.pages
    )
    if wrapper.label == TEXT:
        wrapper.chars += other.chars
        wrapper.link_chars += other.link_chars
        wrapper.constant = (
            wrapper.constant if wrapper.constant == other.constant else None
        )
    elif _layout_signature(wrapper) == _layout_signature(other):
        for child, other_child in zip(wrapper.children, other.children):
            generalise(child, other_child, pages)
    else:
        wrapper.children = _align_children(wrapper, other, pages)
    return wrapper


def match(wrapper: Node, part: Part) -> list[tuple[Node, Part]] | None:
    """Return a (slot, text block) pair for each text block of ``part``, or ``None`` if the wrapper does not match."""
    if wrapper.label != part.label:
        return None
    if wrapper.label == TEXT:
        return [(wrapper, part)]
    nodes = wrapper.children
    # Advance all NFA states together to avoid backtracking. Each is keyed by the index of its last matched node.
    states: dict[int, tuple | None] = {-1: None}
    for child in part.children:
        next_states, visited = {}, set()
        for last_index, path in sorted(states.items(), key=lambda state: state[0]):
            for index in set(_iter_candidate_indices(nodes, last_index)) - visited:
                visited.add(index)
                candidates = (
                    nodes[index].children
                    if nodes[index].label == GROUP
                    else [nodes[index]]
                )
                if child_matches := next(
                    filter(None, (match(candidate, child) for candidate in candidates)),
                    None,
                ):
                    next_states[index] = path, child_matches
        states = next_states
    accepting_states = [
        last_index
        for last_index in states
        if all(node.optional for node in nodes[last_index + 1 :])
    ]
    if not accepting_states:
        return None
    matches, path = [], states[min(accepting_states)]
    while path:
        path, child_matches = path
        matches += reversed(child_matches)
    return matches[::-1]


def encode(wrapper: Node) -> bytes:
    """Serialise a wrapper and its counts as compressed JSON."""

    def to_list(node: Node) -> list:
        stats = node.seen, node.pages, node.chars, node.link_chars, node.constant
        return [node.label, list(map(to_list, node.children)), node.optional, *stats]

    return zlib.compress(json.dumps(to_list(wrapper)).encode(), 1)


def decode(data: bytes) -> Node:
    """Deserialise a wrapper from the output of ``encode``."""

    def from_list(values: list) -> Node:
        return Node(values[0], list(map(from_list, values[1])), *values[2:])

    return from_list(json.loads(zlib.decompress(data)))


def _layout_signature(node: Node) -> list:
    return [
        _layout_signature(child) if child.label == GROUP else child.label
        for child in node.children
    ]


def _align_children(wrapper: Node, other: Node, pages: int | None) -> list[Node]:
    """Merge the children of two nodes along their common subsequence, and resolve the mismatches."""
    left_nodes = wrapper.members()
    right_nodes = other.members()
    matcher = SequenceMatcher(
        None,
        [node.label for node in left_nodes],
        [node.label for node in right_nodes],
        autojunk=False,
    )
    merged = []
    index_by_node = {}
    unmatched_indices = []
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        left = left_nodes[left_start:left_end]
        right = right_nodes[right_start:right_end]
        if opcode == "equal":
            for member, other_member in zip(left, right):
                index_by_node[member] = index_by_node[other_member] = len(merged)
                merged.append(generalise(member, other_member, pages))
        else:
            for member in left + right:
                member.optional, index_by_node[member] = True, len(merged)
                unmatched_indices.append(len(merged))
                merged.append(member)
    groups = (
        child.children
        for child in wrapper.children + other.children
        if child.label == GROUP
    )
    repeat_spans = [
        (index_by_node[members[0]], index_by_node[members[-1]]) for members in groups
    ]
    indices_by_label: dict[str, list[int]] = {}
    for index, node in enumerate(merged):
        indices_by_label.setdefault(node.label, []).append(index)
    for unmatched_index in unmatched_indices:
        same_label_indices = [
            index
            for index in indices_by_label[merged[unmatched_index].label]
            if index != unmatched_index
        ]
        if same_label_indices:
            repeat_spans.append(
                tuple(
                    sorted(
                        (
                            unmatched_index,
                            min(
                                same_label_indices,
                                key=lambda index: abs(index - unmatched_index),
                            ),
                        )
                    )
                )
            )
    return _group_repeats(merged, repeat_spans, wrapper.pages)


def _group_repeats(
    nodes: list[Node], repeat_spans: list[tuple[int, int]], pages: int
) -> list[Node]:
    """Merge overlapping ``repeat_spans`` (inclusive index ranges) and replace each span of ``nodes`` with a group."""
    end_by_start: dict[int, int] = {}
    start = -1
    for first, last in sorted(repeat_spans):
        start = first if first > end_by_start.get(start, -1) else start
        end_by_start[start] = max(last, end_by_start.get(start, last))
    result, index = [], 0
    while index < len(nodes):
        result.append(
            _build_group_node(nodes[index : end_by_start[index] + 1], pages)
            if index in end_by_start
            else nodes[index]
        )
        index = end_by_start.get(index, index) + 1
    return result


def _build_group_node(nodes: list[Node], pages: int) -> Node:
    """Build ``(a)+`` for a single sibling label, or ``(a? b?)+`` for several, which allows any order without a union."""
    optional = all(node.optional for node in nodes)
    node_by_label: dict[str, Node] = {}
    for node in nodes:
        node_by_label[node.label] = (
            generalise(node_by_label[node.label], node, pages)
            if node.label in node_by_label
            else node
        )
    for member in node_by_label.values():
        member.optional = optional or len(node_by_label) > 1
    return Node(GROUP, list(node_by_label.values()), optional)


def _iter_candidate_indices(nodes: list[Node], last_index: int) -> Iterator[int]:
    if last_index >= 0 and nodes[last_index].label == GROUP:
        yield last_index
    for index in range(last_index + 1, len(nodes)):
        yield index
        if not nodes[index].optional:
            return
