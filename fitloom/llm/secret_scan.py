"""Detect and redact secrets using only built-in Spark expressions, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    exists,
    flatten,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from fitloom.llm.randomness import let, looks_random

# Secret patterns: values assigned to credential-like names, cloud access keys, and long hex or encoded strings.
ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = r"[0-9a-f]{24,}"
ENCODED_STRING_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
MIN_ASSIGNED_LENGTH = 6

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_PREFIX_SUM_BLOCK_SIZE = 256


def find_secrets(
    text: Column, level: float = 0.05, *, with_names: bool = False
) -> Column:
    """Return an array of ``(kind, start, end)`` for all secrets in a text, sorted by start, then in ``KINDS`` order.

    Positions are zero-based code point offsets with an exclusive end. Only spans of different kinds can overlap.

    - ``assign``: a value of six or more characters that is assigned to a password, secret, token or API key.
      ``with_names`` extends the span to the whole assignment, from that name to the end of the value.
    - ``access``: a cloud access key. ``hex``: 24 or more lowercase hexadecimal digits.
    - ``random``: any other encoded string of 20 or more symbols, from more than one character class, that passes
      :func:`fitloom.llm.randomness.looks_random` at false discovery rate ``level``.

    Long texts are not truncated. Null or empty text returns an empty array.
    """

    def is_random_token(token: Column) -> Column:
        return ~token.rlike(
            r"^(?:[A-Z]?[a-z/_-]+|[A-Z/_-]+|[0-9/_-]+)$"
        ) & looks_random(token, level)

    def has_min_length(value: Column) -> Column:
        return length(value) >= MIN_ASSIGNED_LENGTH

    def scan(valid_text: Column) -> Column:
        pattern_spans = concat(
            _find_match_spans(
                valid_text,
                "assign",
                ASSIGNMENT_PATTERN,
                has_min_length,
                group=1,
                whole_match=with_names,
            ),
            _find_match_spans(valid_text, "access", ACCESS_KEY_PATTERN),
            _find_match_spans(valid_text, "hex", HEX_STRING_PATTERN),
        )
        random_spans = _find_match_spans(
            valid_text, "random", ENCODED_STRING_PATTERN, is_random_token
        )
        return sort_array(
            let(pattern_spans, lambda spans: _union_random_spans(spans, random_spans))
        )

    def resolve_kind_name(span: Column) -> Column:
        kind = lit(list(KINDS))[span["kind"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return transform(
        let(make_valid_utf8(coalesce(text, lit(""))), scan), resolve_kind_name
    )


def redact_secrets(
    text: Column, mask: str = "[REDACTED]", level: float = 0.05
) -> Column:
    """Replace each span from :func:`find_secrets` with ``mask``, merging overlaps. Null input returns null."""
    valid_text = make_valid_utf8(text)

    def mask_spans(utf32_text: Column, spans: Column) -> Column:
        # With starts and ends sorted independently, the unredacted text runs exactly from each end to the next start.
        ends = array_prepend(sort_array(spans["end"]), 0)
        starts = array_append(spans["start"], length(valid_text))
        return array_join(
            zip_with(
                ends,
                starts,
                lambda a, b: when(a <= b, _substring_utf32(utf32_text, a, b)),
            ),
            mask,
        )

    def redact(spans: Column) -> Column:
        redacted = let(
            encode(valid_text, "UTF-32"),
            lambda utf32_text: mask_spans(utf32_text, spans),
        )
        return when(size(spans) == 0, text).otherwise(redacted)

    return let(find_secrets(text, level), redact)


def _substring_utf32(utf32_text: Column, start: Column, end: Column) -> Column:
    """Extract a substring from UTF-32 bytes, whose fixed width avoids scanning the preceding characters.

    A temporary space prefix keeps a leading U+FEFF from being dropped as a byte order mark.
    """
    padded = concat(
        lit(" ".encode("utf-32-be")),
        substring(utf32_text, 4 * start + 1, 4 * (end - start)),
    )
    return substr(decode(padded, "UTF-32"), lit(2))


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None = None,
    group: int = 0,
    whole_match: bool = False,
) -> Column:
    """Return ``(start, kind index, end)`` for each match of capture ``group`` that satisfies ``predicate``.

    The group must be at the end of the pattern. With ``whole_match``, the span covers the full match, but
    ``predicate`` still applies only to the group. Spark's regex extraction does not return positions, so they are
    derived from the cumulative lengths of the matches and the gaps between them.
    """

    def compute_spans(values: Column) -> Column:
        matches = regexp_extract_all(text, lit(pattern), 0)
        end_deltas = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        ends = _prefix_sums(F.slice(end_deltas, 1, size(values)))
        if whole_match:
            values = zip_with(
                values, matches, lambda value, match: when(value.isNotNull(), match)
            )
        spans = zip_with(
            values, ends, lambda value, end: _span(kind, end - length(value), end)
        )
        return F.filter(spans, lambda span: span["start"].isNotNull())

    candidates = regexp_extract_all(text, lit(pattern), group)
    accepted = (
        transform(candidates, lambda value: when(predicate(value), value))
        if predicate
        else candidates
    )
    return let(
        accepted,
        lambda values: when(exists(values, isnotnull), compute_spans(values)).otherwise(
            F.array()
        ),
    )


def _span(kind: str, start: Column, end: Column) -> Column:
    """Build a span struct with its fields in sort key order."""
    kind_index = lit(KINDS.index(kind))
    return struct(
        start.cast("int").alias("start"),
        kind_index.alias("kind"),
        end.cast("int").alias("end"),
    )


def _union_random_spans(pattern_spans: Column, random_spans: Column) -> Column:
    """Append random spans not already in ``pattern_spans``. Bounds are packed into integers for hash-based lookup."""

    def pack_bounds(spans: Column) -> Column:
        return transform(
            spans,
            lambda span: shiftleft(span["start"].cast("bigint"), 32) + span["end"],
        )

    new_bounds = array_except(pack_bounds(random_spans), pack_bounds(pattern_spans))
    return concat(
        pattern_spans,
        transform(
            new_bounds,
            lambda packed: _span("random", shiftright(packed, 32), packed % (1 << 32)),
        ),
    )


def _prefix_sums(values: Column) -> Column:
    """Return the prefix sums of a non-empty array, computed in blocks because each append copies the accumulator."""

    def cumsum_from_zero(array: Column) -> Column:
        return aggregate(
            array,
            F.array(lit(0)),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def cumsum_per_block(array: Column) -> Column:
        block_starts = sequence(lit(1), size(array), lit(_PREFIX_SUM_BLOCK_SIZE))
        return transform(
            block_starts,
            lambda start: F.slice(
                cumsum_from_zero(F.slice(array, start, _PREFIX_SUM_BLOCK_SIZE)),
                2,
                _PREFIX_SUM_BLOCK_SIZE,
            ),
        )

    def merge_blocks(blocks: Column) -> Column:
        block_offsets = F.slice(
            cumsum_from_zero(transform(blocks, lambda sums: element_at(sums, -1))),
            1,
            size(blocks),
        )
        return flatten(
            zip_with(
                blocks,
                block_offsets,
                lambda sums, offset: transform(sums, lambda x: x + offset),
            )
        )

    return let(let(values, cumsum_per_block), merge_blocks)
