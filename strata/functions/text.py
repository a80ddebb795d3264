"""String rules.

Keys coming from the source systems differ in case and in trailing spaces while
meaning the same thing.  ``fold`` gives the comparison form used by every join,
deduplication and grouping on such keys: upper case, trailing spaces removed.
Only U+0020 counts as a space; tabs and other whitespace are data.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Comparison form of a string: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(col_of(c)))


def key_fold(c: str | Column) -> Column:
    """Comparison form of a key that may also carry leading spaces."""
    return F.upper(F.trim(col_of(c)))


def trim_spaces(c: str | Column) -> Column:
    """Leading and trailing U+0020 removed; NULL stays NULL."""
    return F.trim(col_of(c))


def strip_separator(c: str | Column, sep: str = "-") -> Column:
    """Every occurrence of ``sep`` removed."""
    return F.replace(col_of(c), F.lit(sep), F.lit(""))


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Removes one leading ``prefix`` matched in any case; no trimming first."""
    c = col_of(c)
    n = len(prefix)
    return F.when(F.upper(F.substring(c, 1, n)) == prefix.upper(),
                  F.substring(c, n + 1, 2 ** 31 - 1)).otherwise(c)


def split_category(c: str | Column, width: int = 5) -> Column:
    """First ``width`` characters of a composite product key, '-' turned into '_'."""
    return F.replace(F.substring(col_of(c), 1, width), F.lit("-"), F.lit("_"))


def split_product_key(c: str | Column, start: int = 7) -> Column:
    """Product part of a composite key: from ``start`` for as many characters as
    the key has without trailing spaces."""
    c = col_of(c)
    return F.substring(c, F.lit(start), F.length(F.rtrim(c)))


def whole_word(c: str | Column, word: str) -> Column:
    """True when ``word`` occurs in the text as a whole word, case ignored.

    A whole word is bounded on each side by the start or end of the text or by
    a character that is not a letter, digit or underscore.
    """
    boundary = r"[\p{L}\p{N}_]"
    pattern = f"(?iu)(?<!{boundary}){re.escape(word)}(?!{boundary})"
    return F.coalesce(col_of(c).rlike(pattern), F.lit(False))


def prefer_known(primary: str | Column, fallback: str | Column, unknown: str = "n/a") -> Column:
    """The primary value unless it is ``unknown``, then the fallback, then ``unknown``."""
    p = col_of(primary)
    return F.when(p != F.lit(unknown), p).otherwise(F.coalesce(col_of(fallback), F.lit(unknown)))
