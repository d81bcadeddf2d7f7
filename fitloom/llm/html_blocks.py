"""Split a web page into text blocks annotated with their markup context. Malformed HTML never raises an error."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# HTML tags grouped by role.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# Class, id or role keywords that indicate boilerplate or content. A higher content rank is a stronger signal.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
CONTENT_NAME_RANKS = {
    "content": 1,
    "main": 1,
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
}
CONTENT_TAG_RANKS = {"main": 1, "article": 3}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))                                            # A comment,
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)>?    # a tag with its attributes,
      | <[!?/][^>]*>?                                                          # or a declaration.""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_CHAR_REFERENCE = re.compile(
    r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*"
)  # May exceed Python's int parsing limit.
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_FLAG = re.compile(r"\S*\b(?:has|with|no)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}


class ElementContext(NamedTuple):
    """Properties that text inherits from its enclosing elements."""

    tag: str = ""
    block_tag: str = ""
    is_link: bool = False
    is_hidden: bool = False
    n_furniture: int = 0
    in_form: bool = False
    in_header: bool = False
    content_rank: int = 0


class TextBlock(NamedTuple):
    """Text between two block boundaries, with character references decoded and whitespace collapsed."""

    text: str
    link_density: float
    place: ElementContext
    shared_depth: int  # Number of ancestor elements shared with the previous block.


def split_blocks(page: str) -> Iterator[TextBlock]:
    """Yield a page's visible text blocks in document order. One ``<br>`` becomes a space; two in a row end a block."""
    stack, open_counts, parts, block_context, after_break, shared_depth = (
        [ElementContext()],
        Counter(),
        [],
        None,
        False,
        0,
    )
    for text, tag, is_end, attributes in _tokenize_html(page):
        context = stack[-1]
        if text and not context.is_hidden:
            parts.append(
                (
                    html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)),
                    context.is_link,
                )
            )
            if not text.isspace():
                block_context = block_context or context
                after_break = False
        if tag in BLOCK_TAGS or (tag == "br" and after_break):
            if block_context and (
                block_text := " ".join("".join(part for part, _ in parts).split())
            ):
                n_link_chars = sum(
                    len(part.strip()) for part, is_link in parts if is_link
                )
                yield TextBlock(
                    block_text,
                    n_link_chars / len(block_text),
                    block_context,
                    shared_depth,
                )
                shared_depth = len(stack)
            parts, block_context = [], None
        elif tag == "br":
            parts.append((" ", False))
            after_break = True

        ends_previous = context.block_tag in _IMPLIED_END_TAGS.get(tag, ()) or (
            context.block_tag == "p" and tag in BLOCK_TAGS
        )
        tag_to_close = (
            tag
            if is_end or tag == "a"
            else context.block_tag if ends_previous else None
        )
        if open_counts[tag_to_close]:
            n_remaining = open_counts[tag_to_close] - 1
            while open_counts[tag_to_close] > n_remaining:
                open_counts[stack.pop().tag] -= 1
            shared_depth = min(shared_depth, len(stack))
        if (
            tag
            and not is_end
            and tag not in VOID_TAGS
            and (tag == "a" or not attributes.endswith("/"))
        ):
            stack.append(_build_child_context(stack[-1], tag, attributes))
            open_counts[tag] += 1


def _tokenize_html(page: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(preceding_text, tag, is_end, attributes)`` for each tag."""
    position = 0
    while match := _MARKUP.search(page, position):
        tag = (match[2] or "").lower()
        is_end = bool(match[1])
        text = page[position : match.start()]
        position = match.end()
        if tag in RAW_TEXT_TAGS and not is_end and not match[3].endswith("/"):
            tag, position = "", _RAW_TEXT_ENDS[tag].search(page, position).end()
        yield text, tag, is_end, match[3]
    yield page[position:], "html", True, ""


def _build_child_context(
    parent: ElementContext, tag: str, attributes: str
) -> ElementContext:
    is_hidden = tag in HIDDEN_TAGS
    is_boilerplate = tag in BOILERPLATE_TAGS
    rank = CONTENT_TAG_RANKS.get(tag, 0)
    is_header = tag == "header"
    if attributes and tag not in ("html", "body"):
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        identifiers = " ".join(
            values.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        names = {
            part.lower()
            for part in _NAME_PART.findall(_LAYOUT_FLAG.sub("", identifiers))
        }
        is_hidden |= "hidden" in values or bool(
            _HIDDEN_STYLE.search(values.get("style", ""))
        )
        is_boilerplate |= not names.isdisjoint(BOILERPLATE_NAMES)
        is_header |= "header" in names
        rank = max([rank, *(CONTENT_NAME_RANKS.get(name, 0) for name in names)])
    is_block = tag in BLOCK_TAGS
    return ElementContext(
        tag,
        tag if is_block else parent.block_tag,
        parent.is_link or (tag == "a" and "href" in attributes.lower()),
        parent.is_hidden or is_hidden or (is_boilerplate and not is_block),
        0 if tag == "main" else parent.n_furniture + is_boilerplate,
        # Some sites wrap the whole page in a form, or leave their header unclosed.
        tag == "form" or (parent.in_form and tag not in CONTENT_TAG_RANKS),
        is_header or (parent.in_header and tag not in CONTENT_TAG_RANKS),
        max(rank, parent.content_rank),
    )
