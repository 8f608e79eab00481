"""Text column helpers: label normalisation and letter-run tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters.
LETTER_RUN = r"\p{L}+"


def normalise_label(col: Column | str) -> Column:
    """Trim and lower-case a free-typed class label."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def letter_tokens(col: Column | str) -> Column:
    """Array of the letter runs of the lower-cased text; null text gives no tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(LETTER_RUN), 0)


def split_items(col: Column | str, sep: str = ",") -> Column:
    """Distinct, trimmed, lower-cased, non-empty entries of a separated list, sorted."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(F.coalesce(c, F.lit("")), sep)
    cleaned = F.transform(parts, lambda x: F.lower(F.regexp_replace(x, r"^\s+|\s+$", "")))
    kept = F.filter(cleaned, lambda x: F.length(x) > 0)
    return F.array_sort(F.array_distinct(kept))
