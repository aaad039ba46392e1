"""Lenient numeric parsing of text cells.

Raw CSV-shaped tables keep every cell as text.  A cell becomes a number
when, after its outer blanks are removed, it reads as one; anything else
(``?``, empty, words) becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with optional fraction and
# exponent; the only word accepted is NaN.
_NUMBER = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_NAN = r"(?i)\A[+-]?nan\z"


def lenient_number(cell: Column | str, dtype: str = "float", allow_nan: bool = False) -> Column:
    """Text cell -> number of ``dtype``; non-numeric text -> null.

    With ``allow_nan`` the word NaN keeps its meaning, otherwise it counts as
    non-numeric text too, as the words for infinity always do.
    """
    text = F.trim(F.col(cell) if isinstance(cell, str) else cell)
    ok = text.rlike(_NUMBER)
    if allow_nan:
        return F.when(ok, text.try_cast(dtype)).when(text.rlike(_NAN), F.lit(float("nan")).cast(dtype))
    return F.when(ok, text.try_cast(dtype))


def whole_number(text: Column) -> Column:
    """A text holding a whole number ('12', '12.0', '1e3') as bigint; others null."""
    exact = F.trim(text).try_cast("decimal(38,10)")
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))
