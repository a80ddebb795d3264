"""Column builders: each returns a Spark ``Column`` made of built-in functions.

They carry the cleansing rules (trimming, code decoding, key splitting, date
parsing, money repair, calendar attributes) and know nothing about tables, so
the same rule can be used by a batch job, a streaming job or an audit.
"""

from strata.functions.codes import (
    COUNTRY_ALIASES, CRM_GENDER, ERP_GENDER, PRODUCT_LINE, decode_codes, normalize_aliases,
)
from strata.functions.dates import (
    calendar_attributes, date_key, null_after, parse_int_date, timestamp_literal,
    whole_years_between,
)
from strata.functions.money import derive_unit_price, repair_amount
from strata.functions.text import (
    col_of, fold, key_fold, prefer_known, split_category, split_product_key, strip_prefix,
    strip_separator, trim_spaces, whole_word,
)

__all__ = [
    "COUNTRY_ALIASES", "CRM_GENDER", "ERP_GENDER", "PRODUCT_LINE", "calendar_attributes",
    "col_of", "date_key", "decode_codes", "derive_unit_price", "fold", "key_fold",
    "normalize_aliases", "null_after", "parse_int_date", "prefer_known", "repair_amount",
    "split_category", "split_product_key", "strip_prefix", "strip_separator", "timestamp_literal",
    "trim_spaces",
    "whole_word", "whole_years_between",
]
