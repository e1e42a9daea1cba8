"""Parse a web page as a stream of HTML events, producing one line per block of text."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain part of an article, never the whole article.
TEXT_BLOCK_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary th ul".split()
)
_BLOCK_TAGS = TEXT_BLOCK_TAGS | set(
    "article aside body center details dialog div fieldset footer form header hgroup hr main menu nav section "
    "table tbody td tfoot thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Boilerplate is identified by tag, ARIA role, or a keyword in the class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright foot footer gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply respond responses share sidebar signup social sponsor "
    "sponsored subscribe topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Names such as `has-sidebar`, `tag-cookies` or the generated `x3ad9f` do not describe the element's purpose.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*|\b[A-Za-z]*+\d++[A-Za-z]\w*"
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the lines from `first` (inclusive) to `end` (exclusive)."""

    tag: str
    classes: str
    parent: "Element | None"
    first: int
    is_furniture: bool = False
    is_unseen: bool = False
    end: int = 0

    def lineage(self) -> Iterator["Element"]:
        element = self
        while element:
            yield element
            element = element.parent


class Line(NamedTuple):
    text: str
    tags: int
    link_chars: int
    element: Element


def read_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and the elements its markup identifies as boilerplate."""
    reader = _LineReader()
    reader.feed(html)
    reader.close()
    return reader.lines, reader.furniture


class _LineReader(HTMLParser):
    """Streaming parser that tracks only the open elements and the current line. Tolerates unmatched tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.furniture: list[Element] = []
        self._element = Element("", "", None, 0)
        self._open = Counter()
        self._parts: list[str] = []
        self._tags = self._link_chars = 0
        self._in_link = self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self._end_line()
        if tag in _BLOCK_TAGS and not self._element.is_unseen:
            self.handle_endtag("p")
        while self._element.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close_element()
        self._tags += 1
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._in_link |= tag == "a" and any(name == "href" for name, _ in attrs)
            self._open_element(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open[tag]:
            while self._close_element().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._element.is_unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            self._link_chars += len(data.strip()) * self._in_link

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. Some versions of the base class raise an error instead."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._element.lineage():
            element.end = len(self.lines)

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        is_boilerplate = self._is_furniture(tag, attributes)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        is_ignored = tag in _IGNORED_TAGS or is_hidden
        if tag in _BLOCK_TAGS or is_ignored or is_boilerplate or self._open[tag]:
            is_ignored |= self._element.is_unseen
            classes = attributes.get("class", "")
            self._element = Element(
                tag, classes, self._element, len(self.lines), is_boilerplate, is_ignored
            )
            self._open[tag] += 1
            self.furniture += [self._element] * is_boilerplate

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        markers, words = {tag} & _BOILERPLATE_TAGS, set()
        if attributes:
            # Ignore heading ids, which are usually generated from the heading text.
            names = attributes.get("class", "") + (
                "" if tag in HEADING_TAGS else " " + attributes.get("id", "")
            )
            words = {
                word.lower()
                for word in _NAME_WORD_PATTERN.findall(
                    _IGNORED_NAME_PATTERN.sub("", names)
                )
            }
            markers |= (
                words & _BOILERPLATE_WORDS
                | {attributes.get("role")} & _BOILERPLATE_ROLES
            )
        # A header inside an article contains its title, so it is not boilerplate.
        in_article = (
            self._open["article"] or self._open["main"] or words & _ARTICLE_WORDS
        )
        return bool(markers - {"header"} if in_article else markers)

    def _close_element(self) -> Element:
        closed = self._element
        if closed.tag in _BLOCK_TAGS:
            self._end_line()
            self._in_link = False
        closed.end, self._element = len(self.lines), closed.parent
        self._open[closed.tag] -= 1
        return closed

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(Line(text, self._tags, self._link_chars, self._element))
            self._tags = 0
        self._parts, self._link_chars, self._after_break = [], 0, False
