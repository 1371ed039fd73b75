"""Lenient HTML parser that splits a page into text blocks with their block-level ancestors. Accepts any string."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Element categories, based on the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label link mark meta nobr
    picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_BREAK_TAGS = frozenset(
    "area base body br col embed frame head hr html param track".split()
)
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "noframes",
    "iframe",
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}
# Inline controls and media whose content is excluded from the surrounding text.
_EMBEDDED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in [*_RAW_TEXT_TAGS, *_EMBEDDED_TAGS]
}
_WORD = re.compile(r"[a-z]+")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """A block-level element. ``blocks`` and ``length`` count the text blocks and characters in its subtree."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    blocks: int = 0
    length: int = 0
    has_twin: bool = False
    """Whether a sibling has the same ``step``, i.e. the same tag and the same words in its class attribute."""

    def __post_init__(self):
        self.step = (self.tag, *self.words_in("class"))

    def words_in(self, *attributes: str) -> list[str]:
        return _WORD.findall(
            " ".join(self.attributes.get(name, "") for name in attributes)
        )


@dataclass(eq=False)
class Block:
    text: str
    linked_length: int
    element: Element


@dataclass
class Page:
    """A parsed page. Blocks are in document order; elements list parents before children, starting with the body."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", {}, None)])
    blocks: list[Block] = field(default_factory=list)
    title: str = ""


def parse_page(markup: str) -> Page:
    """Split HTML at block-level tags and line breaks, decode entities and collapse whitespace.

    Missing end tags are inferred and unmatched ones are ignored. Comments, scripts, styles and controls are dropped.
    """
    parser = _PageParser()
    position = 0
    unclosed_tags = set()
    while match := _MARKUP.search(markup, position):
        parser.add_text(markup[position : match.start()])
        position, (closing_slash, tag, attributes) = match.end(), match.groups()
        tag = (tag or "").lower()
        if tag in _END_TAG_PATTERNS:
            if (
                not closing_slash
                and tag not in unclosed_tags
                and not attributes.endswith("/")
            ):
                if end_match := _END_TAG_PATTERNS[tag].search(markup, position):
                    if tag == "title":
                        parser.page.title = " ".join(
                            _decode_entities(
                                markup[position : end_match.start()]
                            ).split()
                        )
                    position = end_match.end()
                elif tag in ("script", "style"):
                    position = len(markup)
                else:
                    unclosed_tags.add(tag)
        elif tag == "a":
            parser.in_link = not closing_slash and "href" in attributes.lower()
        elif tag and tag not in _INLINE_TAGS:
            parser.end_block()
            if closing_slash:
                parser.close(tag)
            elif tag not in _BREAK_TAGS:
                parser.open(tag, attributes)
    parser.add_text(markup[position:])
    return parser.finish()


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


class _PageParser:
    def __init__(self):
        self.in_link = False
        self.page = Page()
        self._current = self.page.elements[0]
        self._open_tags = Counter()
        self._parts, self._linked_length = [], 0

    def add_text(self, text: str) -> None:
        if text := _decode_entities(text):
            self._parts.append(text)
            self._linked_length += len(text.strip()) * self.in_link

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.page.blocks.append(
                Block(text, min(self._linked_length, len(text)), self._current)
            )
            self._current.blocks += 1
            self._current.length += len(text)
        self._parts, self._linked_length = [], 0

    def open(self, tag: str, attributes: str) -> None:
        while self._current.tag == "p" or self._current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        parsed_attributes = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes.lower())
        }
        self._current = Element(tag, parsed_attributes, self._current)
        self.page.elements.append(self._current)
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in HEADINGS and self._current.tag in HEADINGS:
            tag = self._current.tag
        target_open_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_open_count, 0):
            self._pop()

    def finish(self) -> Page:
        self.end_block()
        sibling_counts = Counter(
            (element.parent, element.step) for element in self.page.elements
        )
        for element in reversed(self.page.elements[1:]):
            element.has_twin = sibling_counts[element.parent, element.step] > 1
            element.parent.blocks += element.blocks
            element.parent.length += element.length
        return self.page

    def _pop(self) -> None:
        self._open_tags[self._current.tag] -= 1
        self._current, self.in_link = self._current.parent, False
