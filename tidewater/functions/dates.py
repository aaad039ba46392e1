"""Strict ISO-8601 date parsing for document date fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by T and a time HH:mm[:ss[.fraction]].
ISO_DATE = r"\A\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?\z"


def iso_timestamp(text: Column | str) -> Column:
    """UTC timestamp of an ISO date text; any other text or an invalid date -> null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(ISO_DATE), t.try_cast("timestamp"))
