"""Text cleaning: whitespace, titles, comma-separated lists and integers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode whitespace, the characters Python's str.isspace() accepts:
# tab, line feed, vertical tab, form feed, carriage return, the four
# information separators U+001C..U+001F, space, next line, no-break space,
# ogham space mark, en quad .. hair space (U+2000..U+200A), line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A title is cut from its first run of four ASCII digits to the end
# ("Harbor2020 Re-release" -> "Harbor").
YEAR_SUFFIX = "(?s)[0-9]{4}.*"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_title(c) -> Column:
    """Revenue title as it is matched to film titles: year suffix cut, then stripped."""
    return strip_ws(F.regexp_replace(_col(c), YEAR_SUFFIX, ""))


def list_items(c) -> Column:
    """Array of the stripped items of a comma-separated list; NULL stays NULL.

    Empty items, 'N/A' and repeats are kept.
    """
    return F.transform(F.split(_col(c), ",", -1), lambda x: strip_ws(x))


def parse_int(c) -> Column:
    """BIGINT written by the text after stripping whitespace: optional sign, digits.

    Anything else ("12.0", "1,234", "N/A", out of range) gives NULL.
    """
    s = strip_ws(c)
    return F.when(s.rlike("^[+-]?[0-9]+$"), s.try_cast("bigint"))
