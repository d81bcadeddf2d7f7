"""Extract the main text of web pages with a two-pass, rule-based block classifier (Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop-word density. The second resolves
ambiguous blocks from their nearest good or bad neighbours. Semantic markup is used where available: elements marked
as boilerplate are dropped, and the boundaries of a marked-up article count as good neighbours.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from fitloom.llm.frames import map_text_chunks
from fitloom.llm.html_blocks import (
    CONTENT_TAG_RANKS,
    HEADING_TAGS,
    TextBlock,
    split_blocks,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the they this to was we were
    which will with you
    als am auch auf aus bei das dem den der des die ein eine einer er es für im ist mit nach nicht sich sie sind und
    von war wie wird zu
    au aux avec ce dans de du elle en est et il la le les ne nous ou par pas plus pour que qui se son sont sur un une
    al como con del el las lo los más no para pero por su sus una y
    """.split())

GOOD = "good"
NEAR_GOOD = "near good"
SHORT = "short"
BAD = "bad"

Labels = dict[int, str]  # Keyed by block index, in document order.


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters, and densities assume a short stop-word list."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 160
    low_stop_density: float = 0.08
    high_stop_density: float = 0.15
    max_link_density: float = 0.5


def extract_main_text(html: Column, rules: BlockRules | None = None) -> Column:
    """Extract each page's article text, excluding menus, headers, footers, sidebars, notices, ads, forms and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. Returns an empty string for a page that is null, empty or has no article.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text(page or "", rules or BlockRules())
                for page in pages.to_pylist()
            ],
            pa.string(),
        )

    return map_text_chunks(make_valid_utf8(html), extract_batch, "string")


def extract_page_text(page: str, rules: BlockRules) -> str:
    """Extract the main text of a single page."""
    blocks = list(split_blocks(page))
    # A layout wrapper named after an adjacent sidebar must not cause the article inside it to count as boilerplate.
    n_wrappers = min(
        (block.place.n_furniture for block in blocks if _is_article_title(block)),
        default=0,
    )
    labels = {
        i: _classify_context_free(block, rules)
        for i, block in enumerate(blocks)
        if not _is_boilerplate(block, n_wrappers)
    }
    rank = _article_rank(blocks, labels)
    labels = _filter_to_article(blocks, labels, rank)
    if GOOD not in labels.values():
        labels = {
            i: GOOD if label == NEAR_GOOD else label for i, label in labels.items()
        }
    relaxed_labels = [
        NEAR_GOOD if label != GOOD and _may_be_prose(blocks[i], rules, rank) else label
        for i, label in labels.items()
    ]
    keep_mask = _classify_by_neighbours(relaxed_labels, edge=GOOD if rank else BAD)
    return "\n".join(blocks[i].text for i in compress(labels, keep_mask))


def _is_title(block: TextBlock) -> bool:
    return block.place.block_tag == "h1"


def _is_article_title(block: TextBlock) -> bool:
    return _is_title(block) and block.place.content_rank == CONTENT_TAG_RANKS["article"]


def _is_boilerplate(block: TextBlock, n_wrappers: int) -> bool:
    context = block.place
    is_article_heading = (
        context.block_tag in HEADING_TAGS
        and context.content_rank > CONTENT_TAG_RANKS["main"]
    )
    return (
        context.n_furniture > n_wrappers
        or context.in_form
        or (context.in_header and not is_article_heading)
    )


def _may_be_prose(block: TextBlock, rules: BlockRules, rank: int) -> bool:
    """Check for a heading, paragraph or article block that may be content without stop words (e.g. tables or code)."""
    if block.link_density > rules.max_link_density and not _is_title(block):
        return False
    return rank > 0 or (
        block.place.block_tag in (*HEADING_TAGS, "p") and "©" not in block.text
    )


def _classify_context_free(block: TextBlock, rules: BlockRules) -> str:
    if block.link_density > rules.max_link_density or "©" in block.text:
        return BAD
    if len(block.text) < rules.short_length:
        return BAD if block.link_density else SHORT
    words = block.text.lower().replace(",", " ").replace(".", " ").split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / max(1, len(words))
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return GOOD
    return NEAR_GOOD if stop_density >= rules.low_stop_density else BAD


def _article_rank(blocks: Sequence[TextBlock], labels: Labels) -> int:
    """Return the highest content rank among good blocks, falling back to the longest block, or 0 if unranked.

    An ``<article>`` element also counts if it contains a title, or if the page has no good blocks.
    """
    good_blocks = [blocks[i] for i, label in labels.items() if label == GOOD]
    article_blocks = [
        blocks[i]
        for i in labels
        if blocks[i].place.content_rank == CONTENT_TAG_RANKS["article"]
    ]
    longest = sorted((blocks[i] for i in labels), key=lambda block: len(block.text))[
        -1:
    ]
    candidates = (
        [*good_blocks, *filter(_is_title, article_blocks)]
        if good_blocks
        else article_blocks + longest
    )
    return max((block.place.content_rank for block in candidates), default=0)


def _filter_to_article(
    blocks: Sequence[TextBlock], labels: Labels, rank: int
) -> Labels:
    """Keep the blocks whose content rank is at least ``rank``.

    Containers identified by attribute often exclude the title, so titles are kept too. Low ranks are unreliable, so
    those results are narrowed further to the title's container.
    """
    include_title = rank < CONTENT_TAG_RANKS["article"]
    article_indices = [
        i
        for i in labels
        if blocks[i].place.content_rank >= rank
        or (include_title and _is_title(blocks[i]))
    ]
    labels = {i: labels[i] for i in article_indices}
    return (
        labels
        if rank > CONTENT_TAG_RANKS["main"]
        else _filter_to_title_container(blocks, labels)
    )


def _filter_to_title_container(blocks: Sequence[TextBlock], labels: Labels) -> Labels:
    """Keep the blocks in the closest ancestor of the last ``<h1>`` that contains at least a third of the good text.

    This separates an article from adjacent comments and notices when none of them has semantic markup.
    """
    title_index = max((i for i in labels if _is_title(blocks[i])), default=None)
    if title_index is None or GOOD not in labels.values():
        return labels
    shared_depths = [block.shared_depth for block in blocks]
    depths = [
        *reversed(list(accumulate(shared_depths[title_index:0:-1], min))),
        math.inf,
        *accumulate(shared_depths[title_index + 1 :], min),
    ]
    good_by_depth = sorted(
        (
            (depths[i], len(blocks[i].text))
            for i, label in labels.items()
            if label == GOOD
        ),
        reverse=True,
    )
    cumulative_lengths = list(accumulate(length for _, length in good_by_depth))
    min_depth = good_by_depth[
        bisect_left(cumulative_lengths, cumulative_lengths[-1] / 3)
    ][0]
    return {i: label for i, label in labels.items() if depths[i] >= min_depth}


def _classify_by_neighbours(labels: Sequence[str], edge: str) -> list[bool]:
    """Resolve ambiguous labels from their nearest good or bad neighbours and return a mask of the good blocks.

    Near-good blocks are resolved first and need one good neighbour. Short blocks then need two.
    """
    for ambiguous, n_required in ((NEAR_GOOD, 1), (SHORT, 2)):
        windows = zip(
            labels,
            _forward_fill_labels(labels, edge),
            _forward_fill_labels(labels[::-1], edge)[::-1],
            strict=True,
        )
        labels = [
            (
                label
                if label != ambiguous
                else GOOD if neighbours.count(GOOD) >= n_required else BAD
            )
            for label, *neighbours in windows
        ]
    return [label == GOOD for label in labels]


def _forward_fill_labels(labels: Sequence[str], edge: str) -> list[str]:
    return [edge := label if label in (GOOD, BAD) else edge for label in labels]
