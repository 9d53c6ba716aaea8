"""Trigram expressions for fuzzy name matching.

Text is lower-cased and tokenised into words, which are runs of Unicode letters and digits. Each word is padded
with two leading spaces and one trailing space, and all its three-character substrings are extracted. Two
strings are compared by the Jaccard similarity of their trigram sets: intersection size over union size.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_SIMILARITY = Fraction(3, 10)

WORD_SEPARATOR = r"[^\p{L}\p{N}]+"
# Matches overlapping trigrams, excluding those that end in two spaces because they span a word boundary.
TRIGRAM = r"(?=(.(?!  )..))."


def padded_words(text: Column | str) -> Column:
    """Normalise text to a single string of padded words containing all its trigrams. Null input returns null."""
    words = F.trim(F.regexp_replace(F.lower(text), WORD_SEPARATOR, "  "))
    return F.concat(F.lit("  "), words, F.lit(" "))


def trigrams(padded_text: Column | str) -> Column:
    """Extract the distinct trigrams from the output of :func:`padded_words`."""
    return F.array_distinct(F.regexp_extract_all(padded_text, F.lit(TRIGRAM), 1))


def shared_trigrams(query_trigrams: str, padded_text: str) -> Column:
    """Count the ``query_trigrams`` found in ``padded_text``, without building that text's trigram set."""
    return F.expr(
        f"size(filter({query_trigrams}, trigram -> contains({padded_text}, trigram)))"
    )


def similarity(intersection_size: str, size_sum: str) -> Column:
    """Compute the Jaccard similarity of two sets from their intersection size and the sum of their sizes."""
    return F.expr(
        f"coalesce(try_divide({intersection_size}, {size_sum} - {intersection_size}), 0D)"
    )


def is_similar(intersection_size: str, size_sum: str, threshold: Fraction) -> Column:
    """Check whether two sets, not both empty, meet the threshold. Integer arithmetic keeps the boundary exact."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    numerator, denominator = threshold.as_integer_ratio()
    return F.expr(
        f"({intersection_size}) * {numerator + denominator}L >= ({size_sum}) * {numerator}L"
    )
