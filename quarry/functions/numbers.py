"""Reading numbers out of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_int(text) -> Column:
    """Integer read from text that, after trimming spaces, is an optional minus sign and ASCII
    digits (leading zeros allowed); anything else - empty, 'n/a', '1,024', NULL - gives NULL."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("int"))
