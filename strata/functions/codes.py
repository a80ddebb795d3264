"""Code vocabularies and the rules that decode them.

Closed vocabularies (gender, product line) map a trimmed, upper-cased code to a
label and everything else, NULL included, to ``'n/a'``.  The country list is
open: known aliases map to a name, blanks to ``'n/a'``, and any other value
passes through trimmed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_of

UNKNOWN = "n/a"

# CRM gender codes -> label.
CRM_GENDER: dict[str, str] = {"F": "Female", "M": "Male"}

# ERP gender spellings -> label.
ERP_GENDER: dict[str, str] = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# Product line codes -> label.
PRODUCT_LINE: dict[str, str] = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# Country aliases (compared upper case) -> standard name.
COUNTRY_ALIASES: dict[str, str] = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _grouped(mapping: Mapping[str, str]) -> dict[str, list[str]]:
    by_label: dict[str, list[str]] = {}
    for code, label in mapping.items():
        by_label.setdefault(label, []).append(code)
    return by_label


def decode_codes(c: str | Column, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Closed vocabulary on ``upper(trim(c))``; anything else gives ``default``."""
    code = F.upper(F.trim(col_of(c)))
    out: Column | None = None
    for label, codes in _grouped(mapping).items():
        cond = code.isin(*codes)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def normalize_aliases(c: str | Column, aliases: Mapping[str, str], blank: str = UNKNOWN,
                      extra_blank: Sequence[str] = ()) -> Column:
    """Open vocabulary: aliases (case ignored) map to names, NULL or blank to
    ``blank``, anything else passes through trimmed."""
    raw = col_of(c)
    t = F.trim(raw)
    out = F.when(raw.isNull() | (t == F.lit("")), F.lit(blank))
    for label, codes in _grouped(aliases).items():
        out = out.when(F.upper(t).isin(*codes), F.lit(label))
    if extra_blank:
        out = out.when(t.isin(*extra_blank), F.lit(blank))
    return out.otherwise(t)
