"""Parse HTML into a flat list of text blocks in a single linear-time pass, even for malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

BLOCK_TYPE = "struct<text: string, words: int, link_density: double, context: int>"

# Context flags derived from a block's ancestors. ``LABELLED`` marks the ``data-main`` attribute in training pages.
LINK, HEADING, CHROME, ARTICLE, HIDDEN, LABELLED = (1 << bit for bit in range(6))

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
_TAG_CONTEXT = {
    "a": LINK,
    **dict.fromkeys("h1 h2 h3 h4 h5 h6".split(), HEADING),
    **dict.fromkeys("aside dialog footer form header menu nav".split(), CHROME),
    **dict.fromkeys("article main".split(), ARTICLE),
    **dict.fromkeys("button select svg template".split(), HIDDEN),
}
# Keywords in class, id or role attributes that identify boilerplate and article content.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!no-)(?<!with-)(?:ad|advert|advertisement|alert|banner|breadcrumb|comment|complementary|"
    r"consent|contentinfo|cookie|footer|header|masthead|menu|nav|navbar|navigation|newsletter|notice|popup|promo|"
    r"related|replies|share|sidebar|social|sponsor|sponsored|subscribe|widget)s?(?![a-z])"
)
_ARTICLE_NAME_PATTERN = re.compile(r"(?<![a-z])(?:article|entry|post|story)(?![a-z])")


class Block(NamedTuple):
    """A text block. ``link_density`` is the fraction of words in links; ``context`` is a bitmask of context flags."""

    text: str
    words: int
    link_density: float
    context: int


class _OpenElementStack:
    """Stack of currently open elements and their context flags."""

    def __init__(self) -> None:
        self.stack, self.counts = [("", 0)], Counter()

    @property
    def context(self) -> int:
        return self.stack[-1][1]

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self.stack[-1][0] == tag:
            self.close(tag)
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self.stack.append((tag, _resolve_context(tag, attributes, self.context)))
            self.counts[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost matching element and its descendants. Unmatched end tags are ignored."""
        closed_tag = None
        while self.counts[tag] and closed_tag != tag:
            closed_tag, _ = self.stack.pop()
            self.counts[closed_tag] -= 1


def extract_text_blocks(page: str) -> list[Block]:
    """Extract the visible text between block-level tags, decoding entities and collapsing whitespace."""
    blocks: list[Block] = []
    text_runs: list[tuple[str, int]] = []
    open_elements, position = _OpenElementStack(), 0

    def append_text(text: str) -> None:
        if text and not open_elements.context & HIDDEN:
            text_runs.append((_decode_entities(text), open_elements.context))

    def flush_block() -> None:
        if text_runs and (words := "".join(text for text, _ in text_runs).split()):
            n_link_words = sum(
                len(text.split()) for text, context in text_runs if context & LINK
            )
            _, context = max(text_runs, key=lambda run: len(run[0].strip()))
            blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    min(n_link_words / len(words), 1.0),
                    context,
                )
            )
        text_runs.clear()

    for match in _MARKUP_PATTERN.finditer(page):
        append_text(page[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _BLOCK_TAGS:
            flush_block()
        if tag == "br":
            append_text(" ")
        elif closing_slash:
            open_elements.close(tag)
        elif tag:
            open_elements.open(tag, attributes)
    append_text(page[position:])
    flush_block()
    return blocks


def _decode_entities(text: str) -> str:
    # Numeric entities with thousands of digits exceed Python's int conversion limit and are invalid anyway.
    return html.unescape(re.sub(r"&#[0-9]{100,};?", "�", text)) if "&" in text else text


def _resolve_context(tag: str, attributes: str, parent_flags: int) -> int:
    # A header inside an article contains its title, so it is not boilerplate.
    flags = (
        0 if tag == "header" and parent_flags & ARTICLE else _TAG_CONTEXT.get(tag, 0)
    )
    if attributes:
        attr_values = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
        if "hidden" in attr_values or "display:none" in attr_values.get(
            "style", ""
        ).replace(" ", ""):
            flags |= HIDDEN
        if "data-main" in attr_values:
            flags |= LABELLED
        if tag in _BLOCK_TAGS and tag not in ("html", "body", "main"):
            names = " ".join(
                attr_values.get(name, "") for name in ("class", "id", "role")
            )
            if _BOILERPLATE_NAME_PATTERN.search(
                names.replace("header", "") if parent_flags & ARTICLE else names
            ):
                flags |= CHROME
            elif _ARTICLE_NAME_PATTERN.search(names):
                flags |= ARTICLE
    # Wrappers around <main>, such as a page-wide form, are only layout, so do not inherit their CHROME flag.
    return flags | (parent_flags & ~CHROME if tag == "main" else parent_flags)
