"""Convert HTML to lines of text, leaving blank lines in place of markup and boilerplate."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Block-level elements for body text and page layout.
_PARAGRAPH_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_ITEM_TAGS = frozenset(
    "address caption dd dt figcaption hr li summary td th tr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div dl fieldset figure footer form header html main "
    "menu nav ol section table ul".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _ITEM_TAGS | _CONTAINER_TAGS
# Maps each start tag to the open sibling elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "tr": ("td", "th", "tr"),
}
_IMPLIED_END_TAGS |= {"td": ("td", "th"), "th": ("td", "th")}

# Tags, roles and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# A name like "has-sidebar" describes an element's context, not the element itself.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_CONTENT_TAGS = frozenset("body html main".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))"""
    r"""|(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"""|[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
# Python rejects integers with thousands of digits; eight digits already exceed the Unicode range.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """A block's text, its length excluding link text, and whether it is marked as main content."""

    text: str
    weight: int
    in_content: bool = False


BLANK_LINE = Line("", 0)


def extract_text_lines(page: str, gap: int) -> list[Line]:
    """Return visible blocks in order, with character references decoded and whitespace collapsed.

    A container boundary emits one blank line; boilerplate and article boundaries emit ``gap`` blank
    lines. No blank lines are emitted inside an article. Malformed markup is handled roughly as in a
    browser, in time linear in the page length.
    """
    layout, pos = _LayoutState(gap), 0
    while match := _MARKUP_PATTERN.search(page, pos):
        layout.add_text(page[pos : match.start()])
        pos, (closing_slash, tag, attributes) = match.end(), match.groups("")
        tag = tag.lower()
        if closing_slash:
            layout.close(tag)
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            pos = _RAW_TEXT_END_PATTERNS[tag].search(page, pos).end()
        elif tag:
            layout.open(tag, attributes)
    layout.add_text(page[pos:])
    layout.end_line()
    return layout.lines


class _LayoutState:
    """Parser state: the stack of open elements and the lines emitted so far."""

    def __init__(self, gap: int) -> None:
        self.lines: list[Line] = []
        self._gap = gap
        self._open: list[str] = []
        self._inside: Counter[str] = Counter()
        self._furniture_depths: list[int] = []
        self._parts: list[str] = []
        self._link_length = 0

    def add_text(self, text: str) -> None:
        if text and not self._furniture_depths:
            if "&" in text:
                text = html.unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text))
            self._parts.append(text)
            if self._inside["a"]:
                self._link_length += len(" ".join(text.split()))

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "a":
            self.close("a")
        elif tag in _BLOCK_TAGS:
            self.close("p")
            while self._open and self._open[-1] in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(self._open[-1])
            self._edge(tag)
            if tag in ("article", "main", "h1"):
                self._trust_wrapping_form()
        if tag not in _VOID_TAGS and not attributes.endswith("/"):
            if not self._hidden_for_good() and self._is_furniture(tag, attributes):
                self._leave_blanks(self._gap * (tag in _BLOCK_TAGS))
                self._furniture_depths.append(len(self._open))
            self._open.append(tag)
            self._inside[tag] += 1

    def close(self, tag: str) -> None:
        if not self._inside[tag]:
            return
        if tag in _BLOCK_TAGS:
            self.end_line()
        while True:
            closed_tag = self._open.pop()
            self._inside[closed_tag] -= 1
            if self._furniture_depths[-1:] == [len(self._open)]:
                self._furniture_depths.pop()
            if closed_tag in _BLOCK_TAGS:
                self._edge(closed_tag)
            if closed_tag == tag:
                return

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            weight = max(0, len(text) - self._link_length)
            is_prose = self._inside["article"] or any(
                self._inside[tag] for tag in _PARAGRAPH_TAGS
            )
            is_menu = not is_prose and 2 * weight < len(text)
            in_content = bool(self._inside["article"] or self._inside["main"])
            self.lines.append(
                BLANK_LINE if is_menu else Line(text, max(weight, 1), in_content)
            )
        self._parts, self._link_length = [], 0

    def _edge(self, tag: str) -> None:
        self.end_line()
        self._leave_blanks(
            self._gap if tag in ("article", "main") else tag in _CONTAINER_TAGS
        )

    def _leave_blanks(self, count: int) -> None:
        if not self._inside["article"] and not self._furniture_depths:
            self.lines += [BLANK_LINE] * count

    def _hidden_for_good(self) -> bool:
        return (
            bool(self._furniture_depths)
            and self._open[self._furniture_depths[-1]] != "form"
        )

    def _trust_wrapping_form(self) -> None:
        """Treat an enclosing form as content, as some site generators wrap the whole page in one."""
        if len(self._furniture_depths) == 1 and not self._hidden_for_good():
            self._furniture_depths.clear()

    def _is_furniture(self, tag: str, attributes: str) -> bool:
        markers = {tag} & _BOILERPLATE_TAGS
        if attributes and tag not in _CONTENT_TAGS:
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
                if (
                    key == "hidden"
                    or key == "style"
                    and _HIDDEN_STYLE_PATTERN.search(value)
                ):
                    return True
                for token in value.split() if key in ("class", "id", "role") else ():
                    words = re.findall("[a-z]+", token)
                    if _MODIFIER_WORDS.isdisjoint(words):
                        markers |= _BOILERPLATE_WORDS.intersection(words)
        # Keep a header inside an article, since it contains the headline.
        return bool(markers - {"header"} if self._inside["article"] else markers)
