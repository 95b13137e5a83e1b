"""Free-text tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mentions(text: Column | str, word: str) -> Column:
    """Case-insensitive substring test; NULL text gives NULL (false in a filter)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.lower(col).contains(word.lower())


def normalized_verdict(verdict: Column | str) -> Column:
    """Chart-review verdict trimmed and lower-cased."""
    col = F.col(verdict) if isinstance(verdict, str) else verdict
    return F.lower(F.trim(col))
