"""Code-set membership."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_list(codes: Iterable[int]) -> str:
    """A code list as SQL literal text, e.g. ``(1, 2, 3)``."""
    return "(" + ", ".join(str(int(c)) for c in codes) + ")"


def in_codes_sql(column: str, codes: Iterable[int]) -> str:
    return f"{column} IN {code_list(codes)}"


def in_codes(col: str, codes: Iterable[int]) -> Column:
    """Membership in a literal code list; pushed to Parquet scans as ``In``.

    Built from SQL text so that a long list costs one call to the JVM.
    """
    return F.expr(in_codes_sql(col, codes))


def tier_sql(code: str, definition) -> str:
    return (
        f"CASE WHEN {in_codes_sql(code, definition.broad)} THEN 'broad' "
        f"WHEN {in_codes_sql(code, definition.acute)} THEN 'acute' "
        f"WHEN {in_codes_sql(code, definition.gs)} THEN 'gs' END"
    )


def tier_of(code: str, definition) -> Column:
    """'broad', 'acute' or 'gs' for a diagnosis code of the definition, else NULL."""
    return F.expr(tier_sql(code, definition))
