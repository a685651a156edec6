"""Randomness tests, as column expressions, to distinguish random keys from words, names and paths.

Each token is parsed as digits in the smallest matching encoding, then tested like the output of a
random number generator (Knuth, The Art of Computer Programming, section 3.3.2).
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    btrim,
    cbrt,
    ceil,
    coalesce,
    exp,
    floor,
    greatest,
    least,
    length,
    lit,
    log1p,
    position,
    size,
    split,
    sqrt,
    transform,
    when,
)

from txnflow.functions.expressions import nested_literal, let
from txnflow.llm.arrays import index_range, total

# Alphabets used to encode keys, smallest first.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_letters,
    "base64": string.digits + string.ascii_letters + "+/",
    "base64url": string.digits + string.ascii_letters + "-_",
}

# All alphabet symbols, roughly by descending frequency in prose and code. Digit values are
# assigned in this order, so natural text skews towards the low end of every alphabet.
SYMBOL_ORDER = "etaoinsrhldcu-_/mfpgwybv012kxETAOINSRHLDCUMFPGWYBV3456789jqzKXJQZ+"
POOLED_CELLS = 4

# For natural text, a test's mean surprisal grows linearly with token length: by 1 for every
# CHARS_PER_SURPRISAL characters. This length adjustment is capped at MAX_ALLOWANCE_CHARS.
CHARS_PER_SURPRISAL = 5
MAX_ALLOWANCE_CHARS = 200

RANDOMNESS_TESTS = (
    "symbol_uniformity",
    "pooled_uniformity",
    "runs",
    "serial_correlation",
)


def detect_encoding(token: Column) -> Column:
    """Return the name of the smallest encoding containing every character of `token`, or null."""
    matches = (
        when(btrim(token, lit(chars)) == "", name) for name, chars in ENCODINGS.items()
    )
    return coalesce(*matches)


def compute_surprisals(token: Column, encoding: Column) -> Column:
    """Return -ln p for each of `RANDOMNESS_TESTS`, assuming `token` is uniform over its alphabet."""
    alphabets = {
        name: sorted(chars, key=SYMBOL_ORDER.index) for name, chars in ENCODINGS.items()
    }
    alphabet_map = nested_literal(
        {k: "".join(v) for k, v in alphabets.items()}, "map<string, string>"
    )

    def run_tests(alphabet: Column) -> Column:
        digits = transform(split(token, ""), lambda c: position(c, alphabet) - 1)
        return let(
            digits, lambda digits: _run_randomness_tests(digits, length(alphabet))
        )

    return let(alphabet_map[encoding], run_tests)


def text_p_value(token: Column, encoding: Column) -> Column:
    """Return the probability that natural text of this length looks at least as random as `token`.

    For a random key, the sum of the surprisals (Fisher's method) is gamma-distributed with scale 1.
    Natural text is assumed to follow the same distribution, with a scale that grows with length.
    """
    scale = 1 + least(length(token), lit(MAX_ALLOWANCE_CHARS)) / CHARS_PER_SURPRISAL

    def gamma_cdf(x: Column) -> Column:
        return 1 - exp(-x) * sum(
            x**i / math.factorial(i) for i in range(len(RANDOMNESS_TESTS))
        )

    return let(total(compute_surprisals(token, encoding)) / scale, gamma_cdf)


def _run_randomness_tests(digits: Column, base: Column) -> Column:
    n, midpoint = size(digits), (base - 1) / 2
    # Per-symbol counts are sparse for short keys, so also pool the symbols into a few bins.
    pooled_bins = transform(digits, lambda digit: floor(digit * POOLED_CELLS / base))
    pooled_probs = transform(
        index_range(lit(POOLED_CELLS)),
        lambda i: (ceil((i + 1) * base / POOLED_CELLS) - ceil(i * base / POOLED_CELLS))
        / base,
    )
    lag_products = transform(
        index_range(n - 1),
        lambda i: (digits[i] - midpoint) * (digits[i + 1] - midpoint),
    )
    # Every alphabet has an even size, so a run above or below the midpoint ends with probability 1/2.
    n_sign_changes = size(F.filter(lag_products, lambda product: product < 0))
    return array(
        _uniformity_surprisal(digits, array_repeat(1 / base, base)),
        _uniformity_surprisal(pooled_bins, pooled_probs),
        _two_sided_surprisal((2 * n_sign_changes - (n - 1)) / sqrt(n - 1)),
        _two_sided_surprisal(
            total(lag_products) / ((base * base - 1) / 12) / sqrt(n - 1)
        ),
    )


def _uniformity_surprisal(bin_ids: Column, bin_probs: Column) -> Column:
    """Return -ln p for Pearson's chi-squared test, using the Wilson-Hilferty approximation."""

    def run_chi_squared_test(bin_ids: Column) -> Column:
        def chi_squared_term(prob: Column, bin_id: Column) -> Column:
            expected = prob * size(bin_ids)
            return (
                size(F.filter(bin_ids, lambda x: x == bin_id)) - expected
            ) ** 2 / expected

        dof = size(bin_probs) - 1
        variance = 2 / (9 * dof)
        cube_root = cbrt(total(transform(bin_probs, chi_squared_term)) / dof)
        return _upper_tail_surprisal((cube_root - 1 + variance) / sqrt(variance))

    return let(bin_ids, run_chi_squared_test)


def _two_sided_surprisal(z: Column) -> Column:
    return _upper_tail_surprisal(F.abs(z)) - math.log(2)


def _upper_tail_surprisal(z: Column) -> Column:
    """Approximate -ln P(Z > z) for a standard normal Z (logistic fit of Bowling et al., 2009)."""
    logit = let(z, lambda z: 1.5976 * z + 0.07056 * z**3)
    return let(logit, lambda u: greatest(u, lit(0.0)) + log1p(exp(-F.abs(u))))
