"""Parse HTML pages into blocks of visible text, each with its path of ancestor elements."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa

from curbside.llm.arrays import lengths_to_offsets

# Standard HTML elements, grouped by how they affect text flow.
NON_CONTENT_TAGS = "script|style|title|textarea|noscript|template|iframe|svg"
INLINE_TAGS = frozenset(
    "abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q"
    " rp rt ruby s samp small source span strike strong sub sup svg time tt u var wbr".split()
)
UNSCOPED_TAGS = frozenset(
    "area base body col embed head hr html input link meta track".split()
)
LANDMARK_TAGS = frozenset(("h1", "main"))
# The innermost open elements that each start tag implicitly closes. Any block closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "option": {"option"},
    **dict.fromkeys(("button", "label", "select"), set()),
}

# As in a browser, an unterminated comment, script or tag consumes the rest of the page.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(?!svg[^<>]*/>)({NON_CONTENT_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_DESCRIPTIVE_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"display\s*:\s*none|\shidden(?:=|\s*/?$|\s+[\w-]+=)", re.IGNORECASE
)

# (parent path id, the element's tag, the element's own tag and class words).
# Ancestor words are not repeated, since that would take memory quadratic in the nesting depth.
Path = tuple[int, str, frozenset[str]]
_ROOT_PATH: Path = (-1, "", frozenset())


class Blocks:
    """The text blocks of a batch of pages, with ``offsets`` marking the page boundaries."""

    def __init__(self, pages: Iterable[str]):
        path_to_id = {_ROOT_PATH: 0}
        page_blocks = [parse_blocks(page, path_to_id) for page in pages]
        self.offsets = lengths_to_offsets(list(map(len, page_blocks)))
        texts, path_ids, link_densities, opened_counts = (
            zip(*chain(*page_blocks)) if any(page_blocks) else [()] * 4
        )
        self.texts = pa.array(texts, pa.string())
        self.paths: list[Path] = list(path_to_id)
        self.path_numbers = np.array(path_ids, np.int64)
        self.link_shares = np.array(link_densities, np.float32)
        self.entered = np.array(opened_counts, np.int64)

    def path_word_uses(self) -> Counter[str]:
        """Count blocks by innermost tag and by each word in their ancestor path."""
        direct_counts = np.bincount(
            self.path_numbers, minlength=len(self.paths)
        ).tolist()
        subtree_counts = direct_counts.copy()
        children = defaultdict(list)
        for path_id in range(len(self.paths) - 1, 0, -1):
            parent_id = self.paths[path_id][0]
            subtree_counts[parent_id] += subtree_counts[path_id]
            children[parent_id].append(path_id)
        # Depth-first traversal: count a word only at the outermost element that has it.
        counts = Counter()
        ancestor_words = set()
        stack = [(0, None)]
        while stack:
            path_id, words_to_remove = stack.pop()
            if words_to_remove is not None:
                ancestor_words -= words_to_remove
                continue
            _, tag, words = self.paths[path_id]
            new_words = words - ancestor_words
            ancestor_words |= new_words
            counts[tag] += direct_counts[path_id]
            counts.update(dict.fromkeys(new_words, subtree_counts[path_id]))
            stack += [
                (path_id, new_words),
                *((child_id, None) for child_id in children[path_id]),
            ]
        return counts


def parse_blocks(
    page: str, path_to_id: dict[Path, int] | None = None
) -> list[tuple[str, int, float, int]]:
    """Return (decoded and trimmed text, path id, link density, opened count) for each block.

    The opened count is the number of enclosing elements that did not enclose the previous block.
    Path ids come from ``path_to_id``, which can be shared across pages and is updated in place.
    """
    leading_text, *parts = _MARKUP.split(page)
    parts += [None, "hr", "", ""]
    tree, blocks = _Tree(), []
    text_buffer = [leading_text]
    link_chars = 0
    in_link = False
    hidden_tags = []
    for name, attributes, text in zip(parts[1::4], parts[2::4], parts[3::4]):
        tag, is_closing, words = _parse_tag(name, attributes)
        if tag == "a":
            in_link = not is_closing
        elif tag == "br":
            text_buffer.append(" ")
        elif tag in INLINE_TAGS:
            matches_hidden_tag = hidden_tags and hidden_tags[-1] == tag
            if matches_hidden_tag and is_closing:
                hidden_tags.pop()
            elif matches_hidden_tag or ("hidden" in words and tag != "img"):
                hidden_tags.append(tag)
        elif tag:
            if text_buffer and (
                block := " ".join("".join(map(_unescape_html, text_buffer)).split())
            ):
                blocks.append(
                    (
                        block,
                        min(link_chars / len(block), 1),
                        *tree.add_block(len(block)),
                    )
                )
            text_buffer, link_chars, hidden_tags = [], 0, []
            if is_closing:
                tree.close(tag)
            elif tag not in UNSCOPED_TAGS:
                tree.open(tag, words)
        if text and not hidden_tags:
            text_buffer.append(text)
            link_chars += in_link and len(text)
    tree.finish(path_to_id or {_ROOT_PATH: 0})
    return [
        (block, node.path, link_density, opened_count)
        for block, link_density, node, opened_count in blocks
    ]


@dataclass(slots=True)
class _Node:
    """An HTML element, with its text length (``size``) and whether it contains a landmark."""

    tag: str
    words: frozenset[str]
    parent: "_Node | None"
    holds_landmark: bool = False
    size: int = 0
    path: int = 0


class _Tree:
    """An incrementally built element tree that tolerates missing and unmatched end tags."""

    def __init__(self):
        self._innermost = _Node("", frozenset(), None)
        self._nodes: list[_Node] = []
        self._open: defaultdict[str, int] = defaultdict(int)
        self._new = 0

    def add_block(self, size: int) -> tuple[_Node, int]:
        """Record a block and return its element and the count of newly opened enclosing elements."""
        opened_count, self._new = self._new, 0
        self._innermost.size += size
        return self._innermost, opened_count

    def open(self, tag: str, words: frozenset[str]) -> None:
        while self._innermost.tag in IMPLIED_END_TAGS.get(tag, ("p",)):
            self._pop()
        self._innermost = _Node(tag, words, self._innermost, tag in LANDMARK_TAGS)
        self._nodes.append(self._innermost)
        self._open[tag] += 1
        self._new += 1

    def close(self, tag: str) -> None:
        while self._open[tag] and self._pop() != tag:
            continue

    def finish(self, path_to_id: dict[Path, int]) -> None:
        """Assign a path id to every element that contains text.

        An element containing a landmark and most of the text is a page wrapper. Its names, such as
        ``with-sidebar``, describe the page layout rather than a block, so its words get a prefix.
        """
        while self._innermost.parent:
            self._pop()
        for node in filter(attrgetter("size"), self._nodes):
            words = node.words
            if node.holds_landmark and 2 * node.size > self._innermost.size:
                words = frozenset(f"wrapping {word}" for word in words)
            node.path = path_to_id.setdefault(
                (node.parent.path, node.tag, words), len(path_to_id)
            )

    def _pop(self) -> str:
        node, self._innermost = self._innermost, self._innermost.parent
        node.parent.size += node.size
        node.parent.holds_landmark |= node.holds_landmark
        self._open[node.tag] -= 1
        self._new -= self._new > 0
        return node.tag


def _unescape_html(text: str) -> str:
    """Decode character references, truncating long numbers as Python rejects thousands of digits."""
    return unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


@lru_cache(maxsize=4096)
def _parse_tag(
    name: str | None, attributes: str | None
) -> tuple[str, bool, frozenset[str]]:
    """Return the tag name, whether it is a closing tag, and the words describing the element."""
    if name is None:
        return "", False, frozenset()
    tag = name.lower().removeprefix("/")
    if tag == "a":
        return tag, name[0] == "/", frozenset()
    name_parts = _NAME_PART.findall(
        " ".join(_DESCRIPTIVE_ATTRIBUTE.findall(attributes))
    )
    words = {f"<{tag}>", *(f".{part.lower()}" for part in name_parts)}
    if _HIDDEN.search(attributes):
        words.add("hidden")
    return tag, name[0] == "/", frozenset(words)
