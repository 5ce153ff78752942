"""Parse and index the elements of an HTML page. Runs on executors, inside the extraction tasks.

Shop pages are rarely well formed, so parsing is lenient. An end tag closes elements up to and
including the nearest matching open tag, and is ignored if there is none. Void tags and `<x/>` close
immediately, start tags never implicitly close an element, and end of input closes all open elements.
The contents of comments, scripts and styles are ignored.
"""

import re
from collections import defaultdict
from html import unescape

from shelfwatch.functions.text import WHITE_SPACE

# HTML elements that never have content, including obsolete ones.
VOID_TAGS = frozenset(
    "area base basefont bgsound br col command embed frame hr image img input isindex keygen link "
    "menuitem meta nextid param source spacer track wbr".split()
)
ASCII_WHITE_SPACE = " \t\n\f\r"

_INSIDE_TAG = r"""(?:[^>=/]++|/(?!>)|=++\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
_MARKUP = re.compile(
    rf"""(<(?:
        /[^>]*+>?
      | (?i:script(?=[\s/>]){_INSIDE_TAG}>.*?(?:</\s*script\s*>|\Z))
      | (?i:style(?=[\s/>]){_INSIDE_TAG}>.*?(?:</\s*style\s*>|\Z))
      | [a-zA-Z]{_INSIDE_TAG}/?>?
      | !--(?:-?>|.*?(?:--!>|--\s*>|\Z))
      | [!?][^>]*+>?
    ))""",
    re.DOTALL | re.VERBOSE,
)
_START_TAG = re.compile(rf"<([a-zA-Z][^\s/>]*+)({_INSIDE_TAG})(/?)>")
_END_TAG = re.compile(r"</\s*([a-zA-Z][^\s/>]*)")
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=+\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

_OPENS, _CLOSES, _STANDS_ALONE, _IGNORED = range(4)


class _MemoCache(dict):
    """Bounded memoization cache. Generated pages repeat the same few tags many times."""

    SIZE = 20_000
    # A key can be a whole script or an inlined image, so the entry limit alone does not bound memory use.
    CHARACTERS = 2**22

    def __init__(self, compute):
        self.compute = compute
        self.characters = 0

    def __missing__(self, key):
        if len(self) >= self.SIZE or self.characters >= self.CHARACTERS:
            self.clear()
            self.characters = 0
        self.characters += len(key)
        value = self[key] = self.compute(key)
        return value


def _unescape_html(raw: str) -> str:
    try:
        return unescape(raw)
    except ValueError:
        # A character reference with thousands of digits exceeds Python's integer conversion limit.
        return unescape(re.sub(r"&#[0-9]{600,};?", "\N{REPLACEMENT CHARACTER}", raw))


def _classify_markup(markup: str) -> tuple[int, str, str]:
    if start_match := _START_TAG.match(markup):
        name = start_match[1].lower()
        is_empty = start_match[3] or name in VOID_TAGS or name in ("script", "style")
        return _STANDS_ALONE if is_empty else _OPENS, name, start_match[2]
    if end_match := _END_TAG.match(markup):
        return _CLOSES, end_match[1].lower(), ""
    return _IGNORED, "", ""


def _parse_attributes(inside_tag: str) -> tuple[dict[str, str], frozenset[str]]:
    attributes = {
        name.lower(): _unescape_html(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            inside_tag
        )
    }
    return attributes, frozenset(attributes.get("class", "").split())


def _parse_text_node(raw: str) -> str:
    text = _unescape_html(raw)
    if not text or text.strip(ASCII_WHITE_SPACE):
        return text
    return "\n" if "\n" in text else " "


_TAG_CACHE = _MemoCache(_classify_markup)
_ATTRIBUTE_CACHE = _MemoCache(_parse_attributes)


class Page:
    """A parsed HTML page. Each element is identified by the index of its start tag among all tags."""

    def __init__(self, html: str):
        tokens = _MARKUP.split(html)
        self._text_after = tokens[2::2]
        self._tags = list(map(_TAG_CACHE.__getitem__, tokens[1::2]))
        self.ends = ends = [len(self._tags)] * len(self._tags)
        self.by_tag = by_tag = defaultdict(list)
        self._by_class = {}

        open_elements, depth_by_tag = [], defaultdict(int)
        for position, (kind, name, _) in enumerate(self._tags):
            if kind == _OPENS:
                by_tag[name].append(position)
                open_elements.append((position, name))
                depth_by_tag[name] += 1
            elif kind == _CLOSES and depth_by_tag[name]:
                closed_tag = None
                while closed_tag != name:
                    element, closed_tag = open_elements.pop()
                    ends[element] = position
                    depth_by_tag[closed_tag] -= 1
            elif kind == _STANDS_ALONE:
                by_tag[name].append(position)
                ends[position] = position

    def find(self, tag: str, class_token: str | None = None) -> list[int]:
        """Return the matching elements in document order."""
        if not class_token:
            return self.by_tag.get(tag, [])
        return self.by_class(tag).get(class_token, [])

    def by_class(self, tag: str) -> dict[str, list[int]]:
        """Return the elements with the given tag, indexed by class token."""
        if tag not in self._by_class:
            class_index = self._by_class[tag] = defaultdict(list)
            for element in self.by_tag.get(tag, []):
                for token in self.classes(element):
                    class_index[token].append(element)
        return self._by_class[tag]

    def attributes(self, element: int) -> dict[str, str]:
        """Return the decoded attributes keyed by lower-cased name. Duplicate attributes keep the last value."""
        return _ATTRIBUTE_CACHE[self._tags[element][2]][0]

    def classes(self, element: int) -> frozenset[str]:
        """Return the class tokens."""
        return _ATTRIBUTE_CACHE[self._tags[element][2]][1]

    def text(self, element: int) -> str:
        """Return the trimmed text content. Whitespace-only text nodes collapse to one newline or space."""
        nodes = self._text_after[element : self.ends[element]]
        return (
            _unescape_html(nodes[0])
            if len(nodes) == 1
            else "".join(map(_parse_text_node, nodes))
        ).strip(WHITE_SPACE)
