"""Parse HTML, including malformed markup, into layout elements and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

# Elements nested deeper than this are merged into their ancestor. Their text is preserved.
MAX_DEPTH = 48

# HTML tags grouped by how the parser handles them.
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist head object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEAD_TAGS = frozenset("base link meta template".split())
_CONTAINER_TAGS = frozenset(
    "article aside dialog div fieldset footer form header main menu nav section table td".split()
)
_FLOW_TAGS = frozenset(
    "address blockquote caption center dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p pre "
    "summary tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _FLOW_TAGS

# Maps a start tag to the open tags it implicitly closes and the scope tags that bound the search for them.
_IMPLIED_END_TAGS = {
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
}

# Boilerplate hints: tags, ARIA roles, and keywords in a class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu nav navbar navigation newsletter notice popup promo related share sidebar social sponsored "
    "subscribe".split()
)

# Some site generators put these boilerplate hints on an element that wraps the whole page.
_WRAPPER_HINTS = frozenset({"form", "sidebar"})

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:({'|'.join(_RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PAGE_MODIFIER_RE = re.compile(r"(?:category|has|no|tag|with|without)[-_]")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Element:
    """A container element, or any other block with a class or id. ``node`` is a hash of its path from the site root.

    ``style`` lists the labels of its child blocks. ``furniture`` is true if the markup identifies the element or one of
    its ancestors as boilerplate, such as a menu or an ad.
    """

    node: int
    label: str
    parent: "Element | None" = None
    depth: int = 0
    furniture: bool = False
    may_wrap: bool = False
    is_article: bool = False
    in_article: bool = False
    style: list[str] = field(default_factory=list)
    children: dict[str, int] = field(default_factory=dict)

    def lineage(self) -> list["Element"]:
        """Return this element and its ancestors, up to the root."""
        return [self, *self.parent.lineage()] if self.parent else [self]


class _OpenTag(NamedTuple):
    """An entry on the open-tag stack: the tag, the element that owns its text, and whether that text is hidden."""

    tag: str
    element: Element
    unseen: bool


class ParsedPage:
    """A parsed page. ``elements`` lists parents before children; ``blocks`` has (element, text) pairs in page order."""

    def __init__(self, site: str, html: str):
        self.elements = [Element(stable_hash(site), "body")]
        self.blocks: list[tuple[Element, str]] = []
        self._open = [_OpenTag("", self.elements[0], False)]
        self._depths: dict[str, list[int]] = {}
        self._text: list[str] = []
        self._main: list[Element] = []
        self._headed: list[Element] = []
        self._has_headline = False

        position = 0
        for markup in _MARKUP_RE.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            _, slash, tag, attributes = markup.groups()
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[position:])
        self._end_block()
        self._settle_furniture()

    def _settle_furniture(self) -> None:
        """Clear the boilerplate flag on article wrappers (e.g. a form or "sidebar" layout), then propagate flags down.

        If a declared article has the headline and most of the page's text, also flag the elements alongside it.
        """
        for main in self._main:
            for element in main.lineage():
                element.furniture = False
        for element in self._undeclared_wrappers():
            element.furniture = False
        for element in self.elements[1:]:
            element.furniture |= element.parent.furniture

        text_sizes = [
            (element, len(text))
            for element, text in self.blocks
            if not element.furniture
        ]
        if (
            self._has_headline
            and sum(
                size if element.in_article else -size for element, size in text_sizes
            )
            > 0
        ):
            article_ancestors = {
                ancestor.node
                for el in self.elements
                if el.is_article
                for ancestor in el.lineage()
            }
            for element in self.elements:
                element.furniture |= (
                    not element.in_article and element.node not in article_ancestors
                )

    def _undeclared_wrappers(self) -> list[Element]:
        """If no article is declared, return wrappers containing a headline, other boilerplate and most of the text."""
        candidates = [
            element
            for h1_parent in self._headed
            for element in h1_parent.lineage()
            if element.may_wrap
        ]
        if self._main or not candidates:
            return []
        sizes, boilerplate_counts = Counter(), Counter()
        for element, text in self.blocks:
            sizes[element.node] += len(text)
        for element in reversed(self.elements[1:]):
            sizes[element.parent.node] += sizes[element.node]
            boilerplate_counts[element.parent.node] += (
                boilerplate_counts[element.node] + element.furniture
            )
        return [
            el
            for el in candidates
            if boilerplate_counts[el.node]
            and 2 * sizes[el.node] > sizes[self.elements[0].node]
        ]

    def _add_text(self, text: str) -> None:
        if text and self._open[-1].tag == "head" and not text.isspace():
            self._end("head")
        if text and not self._open[-1].unseen:
            self._text.append(_decode(text))

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append((self._open[-1].element, text))
            self._text.clear()

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            self._depths[self._open.pop().tag].pop()

    def _end(self, tag: str) -> None:
        """Close an element and its open descendants. The end tag of a visible inline element never closes a block."""
        if depths := self._depths.get(tag):
            is_innermost = depths[-1] == len(self._open) - 1
            if (
                is_innermost
                or tag in _BLOCK_TAGS
                or self._open[depths[-1]].unseen
                or depths[-1] > self._innermost(_BLOCK_TAGS)
            ):
                self._close_from(depths[-1])
        elif tag == "p":
            self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if self._open[-1].tag == "head" and tag not in _HEAD_TAGS:
            self._end("head")
        if tag in _BLOCK_TAGS or tag == "hr":
            self._end("p")
            if tag in _IMPLIED_END_TAGS:
                sibling_depth, scope_depth = map(
                    self._innermost, _IMPLIED_END_TAGS[tag]
                )
                if sibling_depth > scope_depth:
                    self._close_from(sibling_depth)
        if tag == "br":
            self._add_text(" ")
        if (
            tag in _VOID_TAGS
            or tag in ("html", "body")
            or tag not in _BLOCK_TAGS
            and attributes.endswith("/")
        ):
            return

        _, element, hidden = self._open[-1]
        attrs = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_RE.findall(attributes)
            }
            if attributes
            else {}
        )
        hidden = (
            hidden
            or tag in _HIDDEN_TAGS
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE_RE.search(attrs.get("style", "")))
        )
        if tag in _BLOCK_TAGS and not hidden:
            element = self._place(element, tag, attrs)
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(_OpenTag(tag, element, hidden))

    def _place(self, parent: Element, tag: str, attributes: dict[str, str]) -> Element:
        """Add a block and return the element that owns its text. Plain paragraphs, lists and headings use ``parent``."""
        names = f"{attributes.get('class', '')} {attributes.get('id', '') if tag[1:].isalpha() else ''}".split()
        words = {
            word.lower()
            for name in names
            if not _PAGE_MODIFIER_RE.match(name)
            for word in _NAME_TOKEN_RE.findall(name)
        }
        role = attributes.get("role", "").lower()
        label = ".".join([tag, *sorted(words), *role.split()])
        parent.style.append(label)
        if tag == "h1" and parent.in_article and not self._has_headline:
            self._has_headline = True
            self._main.append(parent)
        elif tag == "h1":
            self._headed.append(parent)
        if label in _FLOW_TAGS:
            return parent

        hints = (
            words & _BOILERPLATE_KEYWORDS
            | {tag} & _BOILERPLATE_TAGS
            | {role} & _BOILERPLATE_ROLES
        )
        is_boilerplate = bool(hints - {"header"} if parent.in_article else hints)
        if parent.depth >= MAX_DEPTH + is_boilerplate:
            return parent
        parent.children[label] = ordinal = parent.children.get(label, 0) + 1
        element = Element(
            stable_hash(f"{parent.node} {label} {ordinal}"),
            label,
            parent,
            parent.depth + 1,
            is_boilerplate,
        )
        element.may_wrap = is_boilerplate and hints <= _WRAPPER_HINTS
        element.is_article = not {"article", "main"}.isdisjoint((tag, role))
        element.in_article = element.is_article or parent.in_article
        self.elements.append(element)
        if "main" in (tag, role):
            self._main.append(element)
        return element


def stable_hash(text: str) -> int:
    """Return a signed 64-bit hash that is deterministic across processes."""
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


def _decode(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. Such character references are not valid code points anyway.
        return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))
