"""HTML parsing into text blocks annotated with metadata from their markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# Content zones, derived from a block's enclosing markup. FURNITURE denotes boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = -1, 0, 1, 2

BLOCK_TYPE = (
    "struct<text: string, link_chars: int, tag: string, container: int, zone: int>"
)

# HTML tags, grouped by how they affect text extraction.
SKIPPED_TAGS = set(
    "script style title textarea noscript template iframe svg select".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr
    picture q rp rt ruby s samp small span strike strong sub sup time tt u var""".split()
)
IMPLICITLY_CLOSED_TAGS = set("li dt dd td th tr option".split())
BOILERPLATE_TAGS = set("nav header footer aside form menu dialog video audio".split())

# Keywords in class names, ids and roles that indicate boilerplate or main content.
BOILERPLATE_KEYWORDS = set(
    """ad ads adsense advert adverts advertisement advertising sponsor sponsored promo banner
    nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead footer contentinfo sidebar aside complementary widget related recommended
    cookie cookies consent gdpr notice disclaimer copyright modal popup dialog alertdialog
    newsletter subscribe signup login search share sharing social
    byline meta tags comment comments commentlist reply replies respond""".split()
)
ARTICLE_KEYWORDS = set("article articlebody post entry story".split())
MAIN_CONTENT_KEYWORDS = set("main content".split())

# Matches a comments section heading in English, German, French or Spanish.
COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*((reader )?comments?|leave a (comment|reply)|kommentare?|commentaires?|comentarios?)"
    r"[\W\d]*",
    re.I,
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.I | re.S | re.X | re.A,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes such as "has-sidebar" describe nearby content, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# No valid code point is this long, and Python raises on integers with thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class _BlockElement:
    """A block-level element. ``chars`` and ``titled`` (has an ``h1``) cover its whole subtree."""

    tag: str
    parent: int
    mark: int
    header: bool = False
    chars: int = 0
    titled: bool = False


def _classify_element(tag: str, attributes: str) -> tuple[int, bool]:
    """Return the zone implied by an element's tag and attributes, and whether it is hidden."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    identifiers = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    keywords = {
        word.lower()
        for word in re.findall(
            "[A-Z]*[a-z]+|[A-Z]+", _MODIFIER_CLASS_PATTERN.sub("", identifiers)
        )
    }
    if tag in ("html", "body"):
        return UNMARKED, False
    if keywords & ARTICLE_KEYWORDS:
        keywords.discard("header")
    if tag in BOILERPLATE_TAGS or (keywords & BOILERPLATE_KEYWORDS and tag != "main"):
        return FURNITURE, is_hidden
    if tag == "article" or keywords & ARTICLE_KEYWORDS:
        return ARTICLE, is_hidden
    return (
        MAIN if tag == "main" or keywords & MAIN_CONTENT_KEYWORDS else UNMARKED
    ), is_hidden


class _BlockParser:
    """Collects text blocks and tracks open elements, tolerating malformed HTML like a browser."""

    def __init__(self):
        self.boxes = [_BlockElement("", 0, UNMARKED)]
        self.blocks: list[tuple[str, int, int]] = []
        # Stack of open elements: (tag, index into self.boxes, in a link, in a hidden element).
        self.open = [("", 0, False, False)]
        self.depths: Counter[str] = Counter()
        self.parts: list[str] = []
        self.link_chars = 0
        self.after_break = False

    def add_text(self, raw: str) -> None:
        _, _, in_link, in_hidden = self.open[-1]
        if raw and not in_hidden:
            text = (
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", raw))
                if "&" in raw
                else raw
            )
            self.parts.append(text)
            self.link_chars += len(" ".join(text.split())) if in_link else 0
            self.after_break &= text.isspace()

    def end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            self.blocks.append((text, self.link_chars, self.open[-1][1]))
        self.parts, self.link_chars, self.after_break = [], 0, False

    def start(self, tag: str, attributes: str) -> None:
        if tag == "hr" or (tag == "br" and self.after_break):
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
            self.after_break = True
        if tag in VOID_TAGS:
            return
        is_inline = tag in INLINE_TAGS
        if not is_inline:
            self.end_block()
            parent_tag = self.boxes[self.open[-1][1]].tag
            if parent_tag in ("p", "head") or (
                parent_tag == tag and tag in IMPLICITLY_CLOSED_TAGS
            ):
                self.close(parent_tag)
        zone, is_hidden = _classify_element(tag, attributes)
        _, element_idx, in_link, in_hidden = self.open[-1]
        if not is_inline:
            is_header = tag == "header" or "header" in attributes.lower()
            self.boxes.append(
                _BlockElement(tag, element_idx, zone, is_header, titled=tag == "h1")
            )
            element_idx = len(self.boxes) - 1
        counts_as_link = (tag == "a" and "href" in attributes.lower()) or (
            is_inline and zone == FURNITURE
        )
        self.open.append(
            (
                tag,
                element_idx,
                in_link or counts_as_link,
                in_hidden or is_hidden or tag == "button",
            )
        )
        self.depths[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in INLINE_TAGS and tag not in VOID_TAGS:
            self.end_block()
        depth = self.depths[tag]
        while depth and self.depths[tag] == depth:
            if self.open[-1][0] not in INLINE_TAGS:
                self.end_block()
            self.depths[self.open.pop()[0]] -= 1

    def zones(self) -> list[int]:
        """Return each block element's zone, declared by markup or inferred from headings."""
        for text, _, element in self.blocks:
            self.boxes[element].chars += len(text)
        for element in reversed(self.boxes[1:]):
            self.boxes[element.parent].chars += element.chars
            self.boxes[element.parent].titled |= element.titled
        self._mark_comments()
        self._mark_titled_article(self._inherited())
        return self._inherited()

    def _inherited(self) -> list[int]:
        """Propagate zones from parents to children.

        A boilerplate element that contains the title and most of the page's text is treated as a
        layout wrapper instead.
        """
        zones = [UNMARKED]
        for element in self.boxes[1:]:
            parent_zone = zones[element.parent]
            is_wrapper = not element.header and 2 * element.chars > self.boxes[0].chars
            is_exempt = element.titled and (
                is_wrapper or (element.header and parent_zone > UNMARKED)
            )
            is_boilerplate = parent_zone == FURNITURE or (
                element.mark == FURNITURE and not is_exempt
            )
            zones.append(
                FURNITURE if is_boilerplate else max(parent_zone, element.mark)
            )
        return zones

    def _mark_comments(self) -> None:
        """Mark a comments heading and everything after it in its container as boilerplate."""
        comment_starts = {
            self.boxes[element_idx].parent: element_idx
            for text, _, element_idx in reversed(self.blocks)
            if re.fullmatch("h[2-6]", self.boxes[element_idx].tag)
            and COMMENTS_HEADING_PATTERN.fullmatch(text)
        }
        for element_idx, element in enumerate(self.boxes):
            if element_idx >= comment_starts.get(element.parent, len(self.boxes)):
                element.mark = FURNITURE

    def _mark_titled_article(self, zones: list[int]) -> None:
        """Mark the parent of an ``h1`` as an article if its body text is among the longest."""
        body_chars = Counter()
        for text, link_chars, element in self.blocks:
            if zones[element] != FURNITURE and self.boxes[element].tag != "h1":
                body_chars[self.boxes[element].parent] += len(text) - link_chars
        max_body_chars = max(body_chars.values(), default=0)
        for container_idx in {
            element.parent for element in self.boxes if element.tag == "h1"
        }:
            element = self.boxes[container_idx]
            if (
                3 * body_chars[container_idx] > max_body_chars
                and element.chars < self.boxes[0].chars
            ):
                element.mark = ARTICLE


def parse_html_blocks(markup: str) -> list[tuple[str, int, str, int, int]]:
    """Return a page's visible blocks in order, as ``BLOCK_TYPE`` tuples. Accepts any string.

    A block ends at a block-level tag or two consecutive line breaks. Character references are
    decoded and whitespace is collapsed. ``container`` is the index of the block's parent element.
    """
    parser, pos = _BlockParser(), 0
    while match := _MARKUP_PATTERN.search(markup, pos):
        parser.add_text(markup[pos : match.start()])
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if match["closing"]:
            parser.close(tag)
        elif tag in SKIPPED_TAGS and not match["attributes"].endswith("/"):
            end_match = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(markup, pos)
            pos = end_match.end() if end_match else len(markup)
        elif tag and tag not in SKIPPED_TAGS:
            parser.start(tag, match["attributes"])
    parser.add_text(markup[pos:])
    parser.end_block()
    zones, elements = parser.zones(), parser.boxes
    return [
        (*block, elements[i].tag, elements[i].parent, zones[i])
        for *block, i in parser.blocks
    ]
