"""Parse HTML into blocks of visible text, each labelled with its template slot and zone."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# Tags grouped by their behaviour in the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
_NON_TEXT_TAGS = set(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_FLOW_TAGS = _HEADING_TAGS | set("blockquote dd dl dt li ol p pre ul".split())
_IMPLICITLY_CLOSED_TAGS = set("dd dt li option td th tr".split())
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())

# Keywords in roles, class names and ids that indicate boilerplate.
_ADVERT_WORDS = set("ad ads adsbygoogle advert advertisement adverts sponsored".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    """alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply search share sidebar social sponsor
    subscribe widget""".split()
)
# Keywords indicating that a class name describes a state or topic instead, e.g. "has-sidebar".
_MODIFIER_WORDS = set("category has is no tag with without".split())
# Treat a generated name such as "3ad9" as one token to avoid accidental keyword matches.
_NAME_WORD_PATTERN = re.compile(
    r"[a-z]*+[0-9]++[a-z][a-z0-9]*|[A-Z]?[a-z]+|[A-Z]+|[0-9]+"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|(?<!-)visibility\s*:\s*hidden", re.IGNORECASE
)

_COMMENT_END_PATTERN = re.compile(r"--!?\s*>")
_MARKUP_START_PATTERN = re.compile(r"<[a-zA-Z/!?]")
_LONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{9,})")


class Zone(IntEnum):
    """Page region inferred from the markup. Higher values are more likely to be article content."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    """Text between block boundaries. ``slot`` identifies its position in the site's template."""

    text: str
    slot: int
    zone: int


class _Element(NamedTuple):
    tag: str
    slot: int = 0
    zone: Zone = Zone.UNMARKED
    shut_out: bool = False
    hidden: bool = False
    linked: bool = False


def parse_text_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in order, decoding character references and collapsing whitespace.

    As in a browser, an unterminated tag or comment consumes the rest of the page, and a numeric
    reference outside the Unicode range decodes to the replacement character.
    """
    parser = _BlockParser()
    parser.feed(_LONG_CHARREF_PATTERN.sub(_truncate_charref, html))
    parser.close()
    return parser.blocks


def _truncate_charref(reference: re.Match[str]) -> str:
    """Truncate to eight digits (already beyond Unicode) to avoid Python's int conversion limit."""
    return "&#" + (reference[1].lstrip("0")[:8] or "0")


class _BlockParser(HTMLParser):
    """HTML parser that tracks open elements and tolerates unmatched start and end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("")]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked, self._in_anchor = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._in_anchor |= tag == "a"
        if (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and not self._open[-1].hidden
        ):
            self._end_block()
        if tag in _VOID_TAGS:
            return
        if (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and not self._open_tags["svg"]
        ):
            self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        self._open.append(_build_element(self._open[-1], tag, dict(attrs)))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        # End the link here even if an unclosed nested block keeps the anchor element open.
        self._in_anchor &= tag != "a"
        if (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and not self._open[-1].hidden
        ):
            self._end_block()
        if tag not in _INLINE_TAGS or self._open[-1].tag in _INLINE_TAGS:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._pieces.append(data)
            self._linked += (
                len(data.strip()) if self._in_anchor and self._open[-1].linked else 0
            )

    def parse_comment(self, start: int, report: int = 1) -> int:
        """Skip a comment, also accepting the short form ``<!-->`` and the ``--!>`` terminator."""
        end_match = _COMMENT_END_PATTERN.search(self.rawdata, start + 2)
        return end_match.end() if end_match else len(self.rawdata)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The stdlib parser may raise on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        # The stdlib parser would retry unterminated markup from every "<", taking quadratic time.
        if not _MARKUP_START_PATTERN.match(self.rawdata):
            super().close()
        self._end_block()

    def _close(self, tag: str) -> None:
        while self._open_tags[tag]:
            if tag not in _INLINE_TAGS and not self._open[-1].hidden:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._open[-1]
            is_menu = element.zone == Zone.UNMARKED and 2 * self._linked > len(text)
            zone = Zone.FURNITURE if is_menu else element.zone
            self.blocks.append(Block(text, element.slot, zone))
        self._pieces, self._linked = [], 0


def _build_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    """Build an element, deriving its slot and zone from its parent and its own markup.

    Explicit article markup overrides an enclosing class name or form, since those often wrap whole
    pages. It does not override a landmark such as ``aside`` or a comment section.
    """
    # Ignore heading ids, which are usually generated from the heading text, e.g. "related-work".
    attr_keys = (
        ("role", "class")
        if tag in _HEADING_TAGS
        else ("role", "id", "class", "itemprop")
    )
    names = " ".join(attributes.get(key) or "" for key in attr_keys).split()
    tokenised_names = list(filter(None, map(_split_name, names)))
    words = {
        word
        for name in tokenised_names
        if _MODIFIER_WORDS.isdisjoint(name)
        for word in name
    }
    is_root = tag in ("html", "body")
    has_boilerplate_name = not is_root and not words.isdisjoint(_BOILERPLATE_WORDS)
    is_marked_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
    hidden = (
        parent.hidden or tag in _NON_TEXT_TAGS or (is_marked_hidden and not is_root)
    )
    linked = parent.linked or (tag == "a" and "href" in attributes)
    if tag in _INLINE_TAGS:
        # Keep sponsored link text, since it is part of the surrounding sentence.
        hidden |= tag != "a" and not words.isdisjoint(_ADVERT_WORDS)
        return _Element(tag, parent.slot, parent.zone, parent.shut_out, hidden, linked)

    excluded = parent.shut_out or (tag in _BOILERPLATE_TAGS and tag != "form")
    excluded |= has_boilerplate_name and (
        parent.zone > Zone.UNMARKED
        or not words.isdisjoint(("comment", "comments", "related"))
    )
    zone = parent.zone
    if excluded:
        zone = Zone.FURNITURE
    elif tag == "article" or attributes.get("itemprop") == "articleBody":
        zone = Zone.ARTICLE
    elif tag == "main" or attributes.get("role") == "main":
        zone = max(zone, Zone.MAIN)
    elif (
        has_boilerplate_name
        or tag == "form"
        or ("header" in (tag, *names) and zone < Zone.MAIN)
    ):
        zone = Zone.FURNITURE

    slot = parent.slot
    if tokenised_names or tag not in _FLOW_TAGS:
        slot = zlib.crc32(f"{tag}{tokenised_names[:1]}".encode(), slot)
    return _Element(tag, slot, zone, excluded, hidden, linked)


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(name) if word.isalpha()]
