"""Tokenising lines of text.

Lines are split at single spaces (U+0020) only; tabs and no-break spaces stay
inside tokens.  Trailing empty tokens are dropped while leading and inner ones
are kept, so ``"a  b"`` gives ``a, "", b``, ``" a"`` gives ``"", a``, a line of
only spaces gives no token and the empty line gives one empty token.  Words are
compared as exact strings: case, punctuation and Unicode form all matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column) -> Column:
    """``array<string>`` of the tokens of ``line``.

    ``rtrim`` removes only U+0020, which is exactly the set of trailing empty
    tokens; a non-empty line made only of spaces yields no token at all.
    """
    trimmed = F.rtrim(line)
    only_spaces = (line != F.lit("")) & (trimmed == F.lit(""))
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(trimmed, " "))
