"""Tokenisers and text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens_sql(line) -> Column:
    """Split at every single space and keep all pieces: k spaces give k+1 tokens."""
    return F.split(_col(line), " ", -1)


def tokens_jvm(line) -> Column:
    """Split at every single space, dropping empty pieces at the end of the line.

    Leading and inner empty pieces stay.  An empty line gives one empty token and a line of
    only spaces gives none (the behaviour of ``String.split(" ")`` on the JVM).
    """
    c = _col(line)
    return (F.when(c == "", F.array(F.lit("")))
             .when(F.rtrim(c) == "", F.array().cast("array<string>"))
             .otherwise(F.split(F.rtrim(c), " ", -1)))


def nonempty_tokens(tokens) -> Column:
    return F.filter(_col(tokens), lambda t: t != "")


def lowercase(c) -> Column:
    """Unicode lower-casing; punctuation stays."""
    return F.lower(_col(c))


# The white-space characters removed around keys: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (see ``WHITE_SPACE``); no regular expression."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))
