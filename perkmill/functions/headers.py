"""Normalize source file headers to ASCII or Unicode column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from perkmill.functions.text import normalize_text


def ascii_name(header: Column) -> Column:
    """Normalize a header for the payroll feeds: `Durée (min)` becomes `dur_e_min_`.

    Each run of characters outside `[a-z0-9_]` becomes one underscore, then `__` is replaced by `_`.
    """
    underscored = F.regexp_replace(normalize_text(header), "[^a-z0-9_]+", "_")
    return F.replace(underscored, F.lit("__"), F.lit("_"))


def unicode_name(header: Column) -> Column:
    """Normalize a header for the lenient feeds: `Durée (min)` becomes `durée_min`.

    Punctuation is removed, accents are preserved and each space becomes an underscore.
    """
    cleaned = F.regexp_replace(normalize_text(header), r"(?U)[^\p{L}\p{N}_\s]", "")
    return F.translate(cleaned, " ", "_")
