"""Tests for secret scanning against a Python regex reference, and for the error rates of the randomness tests.

All passwords, tokens and keys in this file are synthetic test data.
"""

import math
import random
import re
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col
from fitloom.llm.randomness import ENCODINGS, infer_encoding, looks_random, p_values
from fitloom.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import prose, table
from tests.support import collect_sorted_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
HEX_SECRET = "9c1f07b3e5a2d84607fb3a9e51c2d8a4"
BASE62_SECRET = "".join(random.Random(0).choices("".join(ENCODINGS["base62"]), k=32))
TEXTS = [
    None,
    "",
    f"😀é PassWord : 'made.up-1' and API_KEY={HEX_SECRET}",
    'token=short token=token=abcdef "secret":"a1b2c3" paſſword=abcdefg',
    "AKIA" + "X" * 15 + " xAKIAAKIA" + "Y" * 12 + " apikey=AKIA" + "0" * 30,
    f"{HEX_SECRET[:23]} g{HEX_SECRET[:24]}g",
    f"{prose(1, 30_000)} é passwd=at-the-end",
    "ü token=abcdef," * 1000,
    "a" * 50_000,
]


def shaped_spans(text: str | None, with_names: bool = False) -> list[tuple]:
    spans = [
        (match.start(0 if with_names else group), pattern_index, match.end(group), kind)
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def evaluate_on_texts(spark, texts, column_fn) -> list:
    return [
        value
        for _, value in collect_sorted_rows(
            table(spark, enumerate(texts)).select("doc_id", column_fn(col("text")))
        )
    ]


def test_secret_spans_match_reference_on_edge_cases(spark):
    actual = evaluate_on_texts(spark, TEXTS, find_secrets)
    assert actual[5].pop(0) == {
        "kind": "random",
        "start": 0,
        "end": 23,
    }, "one digit short of the hexadecimal shape"
    assert [[tuple(span.values()) for span in spans] for spans in actual] == list(
        map(shaped_spans, TEXTS)
    )
    assert evaluate_on_texts(spark, [], find_secrets) == []


def test_with_names_includes_key_name_in_assignment_span(spark):
    texts = [*TEXTS[:5], *TEXTS[6:]]
    actual = evaluate_on_texts(
        spark, texts, lambda text: find_secrets(text, with_names=True)
    )
    assert actual[2][0] == {"kind": "assign", "start": 3, "end": 24}
    expected = [shaped_spans(text, with_names=True) for text in texts]
    assert [[tuple(span.values()) for span in spans] for spans in actual] == expected


def test_detects_and_redacts_random_strings_and_pattern_matches(spark):
    texts = [
        f"\ufeffé {BASE62_SECRET}\ufeff😀",
        f"token={HEX_SECRET}.x, {HEX_SECRET}",
        f"secret={BASE62_SECRET}",
        "nothing here",
        "",
        None,
    ]
    assert [
        [span["kind"] for span in spans]
        for spans in evaluate_on_texts(spark, texts, find_secrets)[:3]
    ] == [
        ["random"],
        ["assign", "hex", "hex"],
        ["assign"],
    ]
    redacted = evaluate_on_texts(spark, texts, lambda text: redact_secrets(text, "#"))
    assert redacted == [
        "\ufeffé #\ufeff😀",
        "token=#, #",
        "secret=#",
        "nothing here",
        "",
        None,
    ]
    assert not any(map(shaped_spans, evaluate_on_texts(spark, TEXTS, redact_secrets)))


def test_p_values_match_formulas_and_encodings_are_inferred(spark):
    values = [int(symbol, 16) for symbol in HEX_SECRET]
    n = len(HEX_SECRET)
    n_digits = sum(value < 10 for value in values)
    n_transitions = sum((a < 10) != (b < 10) for a, b in pairwise(values))
    p_same_class_pair = (5 / 8) ** 2 + (3 / 8) ** 2
    p_same_class_triple = (5 / 8) ** 3 + (3 / 8) ** 3
    variance = (n - 1) * p_same_class_pair * (1 - p_same_class_pair) + 2 * (n - 2) * (
        p_same_class_triple - p_same_class_pair**2
    )
    z_scores = [
        (n_digits - n * 5 / 8) / math.sqrt(n * 15 / 64),
        (n_transitions - (n - 1) * (1 - p_same_class_pair)) / math.sqrt(variance),
        sum((a - 7.5) * (b - 7.5) for a, b in pairwise(values))
        / 21.25
        / math.sqrt(n - 1),
    ]
    two_sided_p_values = [math.erfc(abs(z) / 2**0.5) for z in z_scores]
    assert evaluate_on_texts(spark, [HEX_SECRET], p_values)[0] == pytest.approx(
        [1, *two_sided_p_values], abs=0.06
    )
    tokens = [
        HEX_SECRET,
        HEX_SECRET.upper(),
        "MZXW6YTB",
        BASE62_SECRET,
        "a+B",
        "a_B",
        "a+_",
    ]
    encoding_names = evaluate_on_texts(
        spark, tokens, lambda text: infer_encoding(text)["name"]
    )
    assert encoding_names == [
        "hex",
        "upper hex",
        "base32",
        "base62",
        "base64",
        "base64url",
        None,
    ]


@pytest.mark.parametrize(("length", "most_missed"), [(20, 0.06), (64, 0.015)])
def test_false_negative_rate_is_within_limit_for_key_length(spark, length, most_missed):
    rng = random.Random(length)
    keys = [
        "".join(rng.choices("".join(char_classes), k=length))
        for char_classes in ENCODINGS.values()
        for _ in range(300)
    ]
    assert (
        np.mean(evaluate_on_texts(spark, keys, lambda text: looks_random(text, 0.05)))
        >= 1 - most_missed
    )


def test_non_random_strings_are_not_flagged(spark):
    non_random_strings = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "usr/local/lib/python3/dist/packages",
        "ABCDEFGHIJKLmnopqrstuvwx0123",
        "a1B2a1B2a1B2a1B2a1B2a1B2",
        "MAX_CONNECTIONS_PER_HOST_V2",
        "2025-03-09T12-30-00-backup",
    ]
    assert evaluate_on_texts(spark, non_random_strings, find_secrets) == [[]] * len(
        non_random_strings
    )
