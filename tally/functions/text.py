"""Text expressions: trimming, splitting multi-valued fields and validating numeric text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 through U+0020: the set that Java's String.trim() removes from both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c: Column | str) -> Column:
    """Remove characters U+0000..U+0020 from both ends (``F.trim`` would leave tabs and controls)."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return, as left behind by files written with CRLF line ends."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or holds only characters U+0000..U+0020."""
    return strip_control(c) == F.lit("")


def split_entries(c: Column | str, sep: str = "|") -> Column:
    """Split at every literal ``sep``, strip each piece and drop empty pieces; order and repeats stay.

    A null input gives null (no entries), an empty string an empty array.
    """
    pieces = F.split(_col(c), re.escape(sep), -1)
    return F.filter(F.transform(pieces, strip_control), lambda piece: piece != F.lit(""))


def genre_entries(c: Column | str = "genres") -> Column:
    """Genre entries of a catalog genre list: ``split_entries`` on the pipe separator."""
    return split_entries(c, "|")


def last_field(c: Column | str, sep: str) -> Column:
    """Text after the last literal ``sep``, or the whole value when ``sep`` does not occur."""
    return F.substring_index(_col(c), sep, -1)


def is_integer_text(c: Column | str) -> Column:
    """Optional sign followed by decimal digits only ('4.5', '12.0' and 'x3' are not integers)."""
    return _col(c).rlike(_INTEGER)


def is_decimal_number(c: Column | str) -> Column:
    """A finite decimal number with optional fraction and exponent; 'NaN' and 'Infinity' are not."""
    return _col(c).rlike(_DECIMAL)
