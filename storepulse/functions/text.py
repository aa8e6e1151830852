"""Reason-text cleanup as native column expressions.

All three return NULL for NULL and run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invisible characters stripped before comparing reasons: variation
# selector-16, zero-width space, zero-width joiner, word joiner.
INVISIBLE_CHARS = r"[\x{FE0F}\x{200B}\x{200D}\x{2060}]"

# Runs of ASCII white space collapsed to one space (no vertical tab).
ASCII_SPACE_RUN = r"[ \t\n\r\f]+"

# Characters with the Unicode White_Space property.
UNICODE_SPACE = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Punctuation dropped for the second matching tier.
MATCH_PUNCTUATION = "/,()"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_space(c: Column | str) -> Column:
    """Trim leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def normalize_reason(c: Column | str) -> Column:
    """Drop invisible characters, collapse spaces, trim and uppercase."""
    cleaned = F.regexp_replace(F.regexp_replace(_col(c), INVISIBLE_CHARS, ""), ASCII_SPACE_RUN, " ")
    return F.upper(strip_unicode_space(cleaned))


def normalize_reason_no_punct(c: Column | str) -> Column:
    """``normalize_reason`` without slashes, commas and parentheses.

    White space is not collapsed again, so ``a / b`` becomes ``A  B``.
    """
    return F.translate(normalize_reason(c), MATCH_PUNCTUATION, "")


def sentence_case(c: Column | str) -> Column:
    """First character uppercased, the rest lowercased, nothing trimmed."""
    c = _col(c)
    return F.concat(F.upper(F.substr(c, F.lit(1), F.lit(1))), F.lower(F.substr(c, F.lit(2))))
