"""Parse HTML into a nested token stream of block elements and the text runs between their tags.

Inline markup is flattened into the surrounding text. The parser accepts any input and runs in linear time.
Unclosed tags can nest blocks to any depth, so callers must traverse the tree without recursion.
"""

from __future__ import annotations

import html
import re
from collections import Counter

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, split into prose content and page layout.
PROSE_TAGS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption address hgroup summary".split()
)
_LAYOUT_TAGS = frozenset(
    "div main article section details fieldset center table thead tbody tfoot tr td th".split()
)
# Tags, and keywords in a class, id or role, that mark an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside menu dialog button select label svg object video audio".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar header masthead banner footer
    contentinfo copyright sidebar aside complementary widget related recommended share sharing social notice cookie
    cookies consent alert popup modal dialog newsletter subscribe signup login search ad ads advert adverts
    advertisement advertising sponsor sponsored promo comment comments reply replies discussion respond topbar topnav
    subnav sidenav rail gdpr paywall disclaimer adbox adslot""".split()
)
# Qualifiers that disable keyword matching: an element with class `has-sidebar` is not itself a sidebar.
_QUALIFIERS = frozenset("has with without no free tag category".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MAX_FORM_CHARS = 1000

_MARKUP = re.compile(
    r"""<(?: !-- .*? (?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe) (?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*) ((?: [^>=]+ | =\s*(?:"[^"]*"|'[^']*')? )*) >?
           | [!?/] [^>]* >? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Block:
    """An element with `children`, or a `text` node. Blocks with equal labels are treated as the same token."""

    __slots__ = (
        "tag",
        "label",
        "is_furniture",
        "children",
        "text",
        "chars",
        "link_chars",
        "holds_title",
        "has_prose",
    )

    def __init__(
        self,
        tag: str,
        label: str,
        is_boilerplate: bool = False,
        text: str = "",
        link_chars: int = 0,
    ):
        self.tag = tag
        self.label = label
        self.is_furniture = is_boilerplate
        self.children: list[Block] = []
        self.text = text
        self.chars = len(text)
        self.link_chars = link_chars
        self.holds_title = tag in ("h1", "main")
        self.has_prose = 2 * link_chars < self.chars


def parse_page(page_html: str | None) -> Block:
    """Parse a page and return its root block, dropping comments, scripts, styles and blocks with no text."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(page_html or "")
    builder.add_text(parts[0])
    for is_end_tag, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if is_end_tag:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _TreeBuilder:
    """Builds the block tree incrementally from tokens, inferring commonly omitted end tags."""

    def __init__(self):
        self._blocks = [Block("body", "body")]
        self._open: list[tuple[str, bool]] = []
        self._open_counts = Counter()
        self._run: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        self._run.append(
            html.unescape(_OVERSIZED_CHAR_REFERENCE.sub("�", text))
            if "&" in text
            else text
        )
        if self._open_counts["a"]:
            self._link_chars += len(self._run[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._run.append(" ")
            return
        # Ignore attributes inside `pre`, where class names such as `comment` are only for syntax highlighting.
        label, is_boilerplate = _classify_element(
            tag, "" if self._open_counts["pre"] else attributes
        )
        is_block = (
            tag in PROSE_TAGS
            or tag in _LAYOUT_TAGS
            or tag in ("nav", "header", "footer", "aside", "form")
        )
        if is_block:
            while self._blocks[-1].tag == "p" or self._blocks[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(self._blocks[-1].tag)
        elif attributes.endswith("/") and tag != "a":
            return
        has_block = is_block or is_boilerplate
        if has_block:
            self._end_run()
            self._blocks.append(Block(tag, label, is_boilerplate))
        self._open.append((tag, has_block))
        self._open_counts[tag] += 1

    def close(self, tag: str) -> None:
        if tag in PROSE_TAGS or tag in _LAYOUT_TAGS:
            self._end_run()
        target_open_count = self._open_counts[tag] - 1
        while 0 <= target_open_count < self._open_counts[tag]:
            innermost_tag, has_block = self._open.pop()
            self._open_counts[innermost_tag] -= 1
            if has_block:
                self._end_run()
                self._attach(self._blocks.pop())

    def finish(self) -> Block:
        while self._open:
            self.close(self._open[-1][0])
        self._end_run()
        _unmark_page_containers(self._blocks[0])
        return self._blocks[0]

    def _end_run(self) -> None:
        if self._run:
            text = " ".join("".join(self._run).split())
            self._attach(Block(TEXT, TEXT, False, text, self._link_chars))
            self._run, self._link_chars = [], 0

    def _attach(self, block: Block) -> None:
        if not block.chars:
            return
        if block.label in ("div", "td", "tr", "table"):
            # Distinguish layout elements that have no class, id or role by link density or first child tag.
            block.label += (
                ":links"
                if 2 * block.link_chars > block.chars
                else f":{block.children[0].tag}"
            )
        parent = self._blocks[-1]
        parent.children.append(block)
        parent.chars += block.chars
        parent.link_chars += block.link_chars
        parent.holds_title |= block.holds_title
        parent.has_prose |= block.has_prose and block.tag not in HEADINGS


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label, normalised to be stable across pages, and whether its markup indicates boilerplate."""
    is_boilerplate = tag in _BOILERPLATE_TAGS or tag == "form"
    if not attributes:
        return tag, is_boilerplate
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore a heading's id: it is usually a slug of the heading text and doesn't indicate its role.
    attr_keys = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    names = [name for key in attr_keys for name in attr_values.get(key, "").split()]
    for name in names:
        words = [part.lower().rstrip("0123456789") for part in _NAME_PART.findall(name)]
        if _QUALIFIERS.isdisjoint(words) and tag != "main":
            is_boilerplate |= not _BOILERPLATE_KEYWORDS.isdisjoint(words)
    is_boilerplate |= "hidden" in attr_values or bool(
        _HIDDEN_STYLE.search(attr_values.get("style", ""))
    )
    return (
        f"{tag}.{re.sub('[^A-Za-z]+', '', names[0])[:40]}" if names else tag
    ), is_boilerplate


def _unmark_page_containers(root: Block) -> None:
    """Clear the boilerplate flag on wrappers that contain most of their parent's text.

    Applies to large forms and to elements such as `content-sidebar` that contain an `h1` or `main`.
    """
    containers = [root]
    for block in containers:
        for child in block.children:
            if (
                child.holds_title or _is_page_form(child)
            ) and child.tag not in _BOILERPLATE_TAGS:
                if (
                    child.is_furniture
                    and 2 * child.chars > block.chars
                    and child.has_prose
                ):
                    child.is_furniture = False
                containers.append(child)


def _is_page_form(block: Block) -> bool:
    return block.tag == "form" and block.chars > _MAX_FORM_CHARS
