"""Statistical tests of whether a token was drawn at random from its encoding's alphabet."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# Common encodings for secret keys, ordered by increasing alphabet size.
ALPHABETS = {
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base32_lower": ascii_lowercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# These twelve letters make up about 80% of prose in European languages.
_FREQUENT_LETTERS = "etaoinshrdlu"


def _get_char_class(symbol: str) -> str:
    return "a" if symbol.islower() else "A" if symbol.isupper() else "0"


def _get_frequency_bin(symbol: str) -> str:
    if symbol.lower() in _FREQUENT_LETTERS:
        return "e" if symbol.islower() else "E"
    return _get_char_class(symbol)


_SYMBOLS = ascii_letters + digits + "+/-_"
_CLASSES = str.maketrans({symbol: _get_char_class(symbol) for symbol in _SYMBOLS})
_CELLS = str.maketrans({symbol: _get_frequency_bin(symbol) for symbol in _SYMBOLS})


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers ``token``, or None if none does.

    A token without digits is treated as mixed-case: every long word fits a single-case alphabet,
    whereas a key in such an alphabet almost always contains a digit.
    """
    symbols = set(token)
    min_alphabet_size = len(ALPHABETS["base62"]) if symbols.isdisjoint(digits) else 0
    candidates = (
        name
        for name, alphabet in ALPHABETS.items()
        if len(alphabet) >= min_alphabet_size and symbols.issubset(alphabet)
    )
    return next(candidates, None)


def randomness_p_value(token: str, alphabet: str) -> float:
    """Return the p-value for the null hypothesis that ``token`` is random, combining four tests by Fisher's method."""
    p_values = (
        uniformity_test(token, alphabet),
        # Most symbols never appear in a short token, so also test them pooled into a few large bins.
        uniformity_test(token.translate(_CELLS), alphabet.translate(_CELLS)),
        runs_test(token.translate(_CLASSES)),
        serial_correlation_test([alphabet.index(symbol) for symbol in token]),
    )
    return chi_squared_tail(
        -2 * sum(math.log(max(p, 1e-300)) for p in p_values), 2 * len(p_values)
    )


def uniformity_test(token: str, alphabet: str) -> float:
    """Return the p-value of Pearson's chi-squared test that symbol frequencies in ``token`` match ``alphabet``."""
    expected_per_symbol = len(token) / len(alphabet)
    weighted_squares = sum(
        observed * observed / (expected_per_symbol * alphabet.count(symbol))
        for symbol, observed in Counter(token).items()
    )
    return chi_squared_tail(weighted_squares - len(token), len(set(alphabet)) - 1)


def runs_test(classes: str) -> float:
    """Return the two-sided p-value of the Wald-Wolfowitz runs test, generalized to any number of classes."""
    n = len(classes)
    counts = Counter(classes).values()
    sum_squares = sum(count**2 for count in counts)
    sum_cubes = sum(count**3 for count in counts)
    scaled_variance = (
        sum_squares * (sum_squares + n * (n + 1)) - 2 * n * sum_cubes - n**3
    )
    if scaled_variance <= 0:
        return 1.0
    num_runs = 1 + sum(left != right for left, right in pairwise(classes))
    return _two_sided_p_value(
        (num_runs - (n + 1 - sum_squares / n))
        / math.sqrt(scaled_variance / (n * n * (n - 1)))
    )


def serial_correlation_test(values: Sequence[int]) -> float:
    """Return the p-value of Knuth's serial correlation test on consecutive values."""
    n, total = len(values), sum(values)
    scaled_variance = n * sum(value * value for value in values) - total**2
    if scaled_variance == 0:
        return 0.0
    sum_products = sum(left * right for left, right in pairwise([*values, values[0]]))
    return _two_sided_p_value(
        ((n * sum_products - total**2) / scaled_variance + 1 / (n - 1)) * math.sqrt(n)
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability, which is a finite sum for integer degrees of freedom."""
    if statistic <= 0:
        return 1.0
    half_statistic, is_odd = statistic / 2, dof % 2
    powers = (step + is_odd / 2 for step in range(dof // 2))
    series = sum(
        math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
        for power in powers
    )
    return min(1.0, series + is_odd * math.erfc(math.sqrt(half_statistic)))


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))
