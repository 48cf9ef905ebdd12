"""Column functions for the text found in landed pages.

All functions return native Spark ``Column`` expressions, so they run inside
whole-stage code generation on the executors; none of them is a Python UDF.
The Unicode tables they need (white space, decimal digits of every script)
are derived at import time from the ``unicodedata`` rules, not typed in.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _java_class(chars: str) -> str:
    return "".join(f"\\x{{{ord(c):X}}}" for c in chars)


# Characters Python's str.strip() removes: every code point whose isspace() is true.
SPACE_CHARS = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())
SPACE_CLASS = "[" + _java_class(SPACE_CHARS) + "]"
_STRIP_PATTERN = f"^{SPACE_CLASS}+|{SPACE_CLASS}+$"

# Decimal digits of every script other than ASCII, with their ASCII value, so
# that a full-width '１２' reads as 12 as it does for a Unicode-aware parser.
_NON_ASCII_DIGITS = "".join(
    chr(c) for c in range(0x80, sys.maxunicode + 1)
    if unicodedata.category(chr(c)) == "Nd")
_ASCII_EQUIVALENTS = "".join(str(unicodedata.digit(ch)) for ch in _NON_ASCII_DIGITS)

# Dash characters the site uses for a minus sign: EN DASH and MINUS SIGN.
_MINUS_LOOKALIKES = "–−"

# Named and numeric entities the pages use, decoded in this order with
# '&amp;' last so that '&amp;lt;' stays the literal text '&lt;'.
HTML_ENTITIES = (
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&nbsp;", " "),
    ("&amp;", "&"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_strip(c: Column | str) -> Column:
    """Strip Unicode white space (incl. U+3000 and NBSP) from both ends.

    Spark's ``trim`` only removes ASCII spaces; this matches ``str.strip()``
    by trimming the full set of white-space characters (no regex)."""
    return F.btrim(_col(c), F.lit(SPACE_CHARS))


def ascii_digits(c: Column | str) -> Column:
    """Replace decimal digits of any script by the ASCII digit of equal value."""
    return F.translate(_col(c), _NON_ASCII_DIGITS, _ASCII_EQUIVALENTS)


def decode_entities(c: Column | str) -> Column:
    out = _col(c)
    for entity, char in HTML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def has_markup(c: Column | str) -> Column:
    """Whether an HTML fragment may hold tags or entities."""
    return F.contains(_col(c), F.lit("<")) | F.contains(_col(c), F.lit("&"))


def element_text(fragment: Column | str) -> Column:
    """Text of an HTML fragment: tags removed, entities decoded, white space
    stripped.  Most table cells hold plain text, so tag removal and entity
    decoding only run on fragments that contain '<' or '&'."""
    f = _col(fragment)
    cleaned = decode_entities(F.regexp_replace(f, r"<[^>]*>", ""))
    return unicode_strip(F.when(has_markup(f), cleaned).otherwise(f))


def clean_int(c: Column | str) -> Column:
    """The site's integer cleaning rule as a BIGINT column.

    Null or blank gives 0; EN DASH and MINUS SIGN become '-'; every character
    that is neither a decimal digit (any script, by value) nor '-' is dropped
    ('+', ',', '.', units, a full-width minus); what is left must be an
    optional '-' and digits, else 0.  Values that do not fit in 64 bits give
    null so that callers can reject them instead of storing a wrong number.
    """
    text = F.coalesce(_col(c), F.lit(""))
    # most cells are plain ASCII numbers, which need neither the digit table nor a pattern;
    # a cast would cut a number off at its point
    grouped = F.when(~F.contains(text, F.lit(".")), F.replace(text, F.lit(","), F.lit("")).try_cast("bigint"))
    plain = F.translate(text, _MINUS_LOOKALIKES + "+,.", "--").try_cast("bigint")
    s = F.translate(text, _MINUS_LOOKALIKES + _NON_ASCII_DIGITS, "--" + _ASCII_EQUIVALENTS)
    s = F.regexp_replace(s, r"[^0-9-]", "")
    return F.coalesce(grouped, plain, F.when(s.rlike(r"^-?[0-9]+$"), s.try_cast("bigint")).otherwise(F.lit(0).cast("bigint")))


def last_digit(c: Column | str) -> Column:
    """Last character of a text as its digit value (any script), else 0."""
    last = F.substring(_col(c), -1, 1)
    return F.coalesce(last.try_cast("int"), ascii_digits(last).try_cast("int"), F.lit(0))


def is_blank(c: Column | str) -> Column:
    """True for null or for text that is empty after Unicode stripping."""
    return F.coalesce(F.length(unicode_strip(c)) == 0, F.lit(True))
