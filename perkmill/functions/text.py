"""Cleaning and matching of free text."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind keeps matching linear-time on text with long runs of internal whitespace.
_OUTER_WHITESPACE_PATTERN = r"(?U)^\s++|(?<!\s)\s++\z"
# Spark has no Unicode normalization function, but it bundles the ICU library.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def strip_space(text: Column) -> Column:
    """Strip surrounding whitespace, including the tabs and non-breaking spaces `trim` leaves."""
    return F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def is_blank(text: Column) -> Column:
    """Check whether text is empty or only whitespace; null for null input."""
    return ~text.rlike(r"(?U)\S")


def has_text(text: Column) -> Column:
    """Check whether text contains a non-whitespace character; false for null input."""
    return text.isNotNull() & ~is_blank(text)


def normalize_text(text: Column) -> Column:
    """Strip surrounding whitespace and convert to lowercase."""
    return F.lower(strip_space(text))


def normalize_key(key: Column) -> Column:
    """Cast an id of any type to a lowercase string, preserving padding and leading zeros."""
    return F.lower(key.cast("string"))


def numeric_key(key: Column) -> Column:
    """Apply `normalize_key`, then trim spaces and leading zeros from numeric ids of any length."""
    return F.regexp_replace(
        normalize_key(key), r"^ *+(?:0(?=[0-9]))*+([0-9]++) *+\z", "$1"
    )


def loose_key(key: Column) -> Column:
    """Strip surrounding whitespace and leading zeros from a string id."""
    return F.regexp_replace(strip_space(key), "^0+(?=.)", "")


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether text contains any keyword as an exact substring; false for null input."""
    return text.isNotNull() & reduce(
        or_, (text.contains(keyword) for keyword in keywords), F.lit(False)
    )


def fold_accents(text: Column) -> Column:
    """Remove accents by decomposing to NFD and dropping combining marks."""
    return F.regexp_replace(_normalize_unicode(text, "decompose"), r"\p{M}", "")


def sport_name(text: Column) -> Column:
    """Normalize a sport name to stripped, lowercase NFC; null if blank."""
    return F.when(has_text(text), normalize_text(_normalize_unicode(text, "compose")))


def _normalize_unicode(text: Column, method: str) -> Column:
    use_compatibility_forms = F.lit(False)
    return F.when(
        text.isNotNull(),
        F.java_method(F.lit(_NORMALIZER), F.lit(method), text, use_compatibility_forms),
    )
