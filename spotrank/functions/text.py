"""Text normalisation and tokenisation as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode White_Space character (tabs, line breaks, no-break and ideographic spaces).
_EDGE_SPACE = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$"
# A token is a maximal run of Unicode letters and decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; ``trim`` only removes blanks."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_text(c: Column | str) -> Column:
    """Strip white space at both ends, then lower-case (locale-independent); null stays null."""
    return F.lower(strip_unicode(c))


def tokens(c: Column | str) -> Column:
    """Distinct lower-cased tokens of a string as an array (empty for null).

    Tokens are split before lower-casing, because lower-casing can turn one letter
    into a letter plus a combining mark.
    """
    raw = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.array_distinct(F.transform(raw, lambda t: F.lower(t)))


def escape_key_part(c: Column | str) -> Column:
    """Escape '%' as '%25', then '+' as '%2B', so '+' can separate key parts."""
    return F.replace(F.replace(_col(c), F.lit("%"), F.lit("%25")), F.lit("+"), F.lit("%2B"))
