"""Parse possibly malformed HTML into a tree of block elements and their text."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd td th caption figcaption address summary".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "html body main article section div center header footer nav aside menu dialog form fieldset "
    "hgroup blockquote figure details ul ol dl table thead tbody tfoot tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video "
    "button select textarea label".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, roles and class or id keywords that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog form".split())
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar search "
    "masthead banner footer contentinfo sidebar aside complementary widget related recommended "
    "notice cookie cookies consent gdpr alert alertdialog dialog modal popup disclaimer "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo "
    "newsletter subscribe signup login share sharing social comment comments replies".split()
)
# Classes such as "has-sidebar" and "tag-social" don't describe the element itself.
_QUALIFIER = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block element. ``names`` holds the words from its class, id, role and itemprop."""

    tag: str
    parent: "Element | None" = field(default=None, repr=False)
    names: frozenset[str] = frozenset()
    is_furniture: bool = False
    article: "Element | None" = field(default=None, repr=False)


class TextBlock(NamedTuple):
    """A run of text between block boundaries, with the number of characters inside links."""

    element: Element
    text: str
    link_chars: int

    def link_density(self) -> float:
        """Return the fraction of characters that are inside links."""
        return self.link_chars / len(self.text)


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    muted: bool
    in_link: bool


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the block elements and visible text blocks, both in document order."""
    parser = _PageParser()
    parser.feed(_preprocess_html(html))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


def _preprocess_html(html: str) -> str:
    """Rewrite markup that `HTMLParser` rejects or that makes it repeatedly rescan the page.

    Marked sections and unterminated comments end at the next ``>``, and unterminated tags are
    treated as text.
    """
    head, separator, tail = html.replace("<![", "<!-[").rpartition("-->")
    head, separator, tail = (head + separator + tail.replace("<!--", "<!")).rpartition(
        ">"
    )
    return head + separator + tail.replace("<", "&lt;")


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements, self.blocks = [Element("")], []
        self._open = [_OpenElement("", self.elements[0], False, False)]
        self._depths = defaultdict(list)
        self._parts = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag in _VOID_TAGS:
            self._separate(tag)
            return
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        elif tag == "a":
            self.handle_endtag(tag)
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        raw_names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        names = frozenset(
            word.lower() for word in _NAME_WORD.findall(_QUALIFIER.sub("", raw_names))
        )
        is_page_header = "header" in {tag, *names} and parent.element.article is None
        is_boilerplate = (
            is_page_header
            or tag in _BOILERPLATE_TAGS
            or not names.isdisjoint(_BOILERPLATE_WORDS)
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        skip_text = (
            parent.muted
            or is_hidden
            or tag in _NON_TEXT_TAGS
            or (is_boilerplate and tag not in _BLOCK_TAGS)
        )
        element = parent.element
        if tag in _BLOCK_TAGS:
            if not parent.muted:
                self.end_block()
            element = Element(
                tag,
                parent.element,
                names,
                is_boilerplate and tag not in ("html", "body"),
            )
            element.article = element if tag == "article" else parent.element.article
            self.elements.append(element)
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self._depths[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, element, skip_text, in_link))

    def handle_endtag(self, tag):
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if tag in _BLOCK_TAGS and not self._open[depth - 1].muted:
            self.end_block()
        overlaps_block = self._open[depth].element is not self._open[-1].element
        if overlaps_block and tag not in _BLOCK_TAGS and tag not in _NON_TEXT_TAGS:
            # Misnested inline tag: blocks that started inside it stay open.
            self._open[self._depths[tag].pop()] = self._open[depth - 1]._replace(tag="")
            return
        for entry in self._open[depth:]:
            del self._depths[entry.tag][-1:]
        del self._open[depth:]

    def handle_data(self, data):
        if not self._open[-1].muted:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._open[-1].in_link:
                self._link_chars += len(" ".join(data.split()))

    def end_block(self) -> None:
        """Flush the buffered text as a block."""
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                TextBlock(self._open[-1].element, text, self._link_chars)
            )
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _separate(self, tag: str) -> None:
        """Treat one ``<br>`` as whitespace; end the block on a second in a row or an ``<hr>``."""
        if self._open[-1].muted:
            return
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True

    def _end_implied(self, tag: str) -> None:
        tags_to_close = {
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
            *(HEADING_TAGS if tag in PARAGRAPH_TAGS else ()),
        }
        while self._open[-1].element.tag in tags_to_close:
            self.handle_endtag(self._open[-1].element.tag)
