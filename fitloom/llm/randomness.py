"""Statistical randomness tests for strings, implemented as built-in Spark expressions.

The symbols of a generated key are independent and uniform over its encoding's alphabet; those of words, identifiers,
paths and counters are not. Each test returns a p-value under the null hypothesis that the string is random.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_remove,
    array_repeat,
    array_sort,
    cbrt,
    coalesce,
    concat,
    exp,
    get,
    least,
    length,
    lit,
    ltrim,
    position,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

# Character classes by encoding. Order matters: a string is assigned the first encoding that contains all its symbols.
ENCODINGS = {
    "hex": (string.digits, "abcdef"),
    "upper hex": (string.digits, "ABCDEF"),
    "base32": ("234567", string.ascii_uppercase),
    "base36": (string.digits, string.ascii_lowercase),
    "upper base36": (string.digits, string.ascii_uppercase),
    "base62": (string.digits, string.ascii_uppercase, string.ascii_lowercase),
    "base64": ("+/" + string.digits, string.ascii_uppercase, string.ascii_lowercase),
    "base64url": ("-_" + string.digits, string.ascii_uppercase, string.ascii_lowercase),
}
REFERENCE_LENGTH = 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Inside higher-order functions, Spark would otherwise re-evaluate it at every reference.
    """
    return get(transform(array(value), lambda bound: body(bound)), 0)


def infer_encoding(token: Column) -> Column:
    """Return the token's encoding as a ``(name, alphabet, classes)`` struct, or null if none matches."""
    encodings = [
        struct(
            lit(name).alias("name"),
            lit("".join(classes)).alias("alphabet"),
            lit(list(classes)).alias("classes"),
        )
        for name, classes in ENCODINGS.items()
    ]
    return get(
        F.filter(
            array(*encodings), lambda encoding: ltrim(token, encoding["alphabet"]) == ""
        ),
        0,
    )


def p_values(token: Column) -> Column:
    """Return the p-values of four tests on a token of at least three symbols, or null if its encoding is unknown.

    The tests are chi-squared on symbol frequencies, chi-squared on character class frequencies (digits and letter
    cases), a runs test on character classes, and a serial correlation test on adjacent symbols.
    """

    def compute_p_values(encoding: Column) -> Column:
        symbols = split(token, "")
        symbol_codes = transform(
            symbols, lambda symbol: position(symbol, encoding["alphabet"]) - 1
        )
        class_sizes = transform(encoding["classes"], lambda members: length(members))
        alphabet_size = length(encoding["alphabet"])

        def run_tests(codes: Column) -> Column:
            classes = transform(
                codes,
                lambda x: (x >= class_sizes[0]).cast("int")
                + (x >= class_sizes[0] + class_sizes[1]).cast("int"),
            )
            class_probs = transform(class_sizes, lambda n: n / alphabet_size)
            uniformity_p_value = _chi_squared_p_value(
                codes, array_repeat(1 / alphabet_size, alphabet_size)
            )
            class_p_values = let(
                classes,
                lambda c: let(
                    class_probs,
                    lambda p: array(_chi_squared_p_value(c, p), _runs(c, p)),
                ),
            )
            return concat(
                array(uniformity_p_value),
                class_p_values,
                array(_serial_correlation_p_value(codes, alphabet_size)),
            )

        return when(encoding.isNotNull(), let(symbol_codes, run_tests))

    return let(infer_encoding(token), compute_p_values)


def looks_random(token: Column, level: float) -> Column:
    """Return whether the token passes all randomness tests at a length-dependent false discovery rate.

    Applies the Benjamini-Hochberg procedure to the four tests. The rate is ``level`` for up to 20 symbols and falls
    with the square of the length beyond that, which bounds the fraction of generated strings that are missed. The
    tests have little power on short tokens, so those must meet a stricter threshold.
    """
    fdr = level * least(lit(1.0), F.pow(REFERENCE_LENGTH / length(token), 2))
    adjusted = transform(
        array_sort(p_values(token)), lambda p, rank: p * 4 / (rank + 1)
    )
    return coalesce(array_min(adjusted) > fdr, lit(False))


def _sum_terms(
    values: Column, term: Callable[[Column], Column] = lambda value: value
) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + term(value))


def _sum_adjacent_pairs(
    values: Column, term: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``term`` over all pairs of adjacent elements."""
    n_pairs = size(values) - 1
    return _sum_terms(
        zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), term)
    )


def _normal_upper_tail(z: Column) -> Column:
    """Approximate the standard normal survival function at ``z`` to within 0.0002 (Bowling et al., 2009)."""
    return let(z, lambda x: 1 / (1 + exp(1.5976 * x + 0.07056 * x * x * x)))


def _chi_squared_p_value(values: Column, probs: Column) -> Column:
    """Return the p-value of Pearson's test that value ``i`` has probability ``probs[i]``.

    Uses the Wilson-Hilferty approximation for the upper tail.
    """
    n = size(values)
    variance = 2 / (9 * (size(probs) - 1))
    terms = transform(
        probs,
        lambda prob, i: F.pow(n - size(array_remove(values, i)) - n * prob, 2) / prob,
    )
    return _normal_upper_tail(
        (cbrt(_sum_terms(terms) / n / (size(probs) - 1)) - 1 + variance)
        / sqrt(variance)
    )


def _runs(classes: Column, probs: Column) -> Column:
    """Return the two-sided p-value of the runs test on ``classes``, given class probabilities ``probs``."""
    n = size(classes)
    p_two_equal = _sum_terms(probs, lambda p: p * p)
    p_three_equal = _sum_terms(probs, lambda p: p * p * p)
    n_changes = _sum_adjacent_pairs(classes, lambda a, b: (a != b).cast("double"))
    variance = (n - 1) * p_two_equal * (1 - p_two_equal) + 2 * (n - 2) * (
        p_three_equal - p_two_equal * p_two_equal
    )
    return 2 * _normal_upper_tail(
        F.abs(n_changes - (n - 1) * (1 - p_two_equal)) / sqrt(variance)
    )


def _serial_correlation_p_value(values: Column, alphabet_size: Column) -> Column:
    """Return the two-sided p-value for lag-1 correlation, assuming values uniform on 0 to ``alphabet_size - 1``."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    products = _sum_adjacent_pairs(values, lambda a, b: (a - mean) * (b - mean))
    return 2 * _normal_upper_tail(F.abs(products) / variance / sqrt(size(values) - 1))
