"""Parsing of film document fields and rating values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from marquee.functions.text import _col, parse_int

# An unsigned number with optional decimals, matched over a whole value.
NUMBER = "[0-9]+(?:\\.[0-9]+)?"
OUT_OF_10 = f"^{NUMBER}/10\\z"
PERCENT = f"^({NUMBER})%\\z"
OUT_OF_100 = f"^({NUMBER})/100\\z"


def year_number(c) -> Column:
    """Release year as BIGINT; ranges such as '2019–2022' and 'N/A' give NULL."""
    return parse_int(c)


def runtime_minutes(c) -> Column:
    """Runtime in minutes: every 'min' removed, then parsed ('1 h 30 min' gives NULL)."""
    return parse_int(F.replace(_col(c), F.lit("min"), F.lit("")))


def box_office_amount(c) -> Column:
    """Box office as BIGINT: '$' and ',' removed, then parsed ('N/A' gives NULL)."""
    return parse_int(F.translate(_col(c), "$,", ""))


def _tenths_text(number: Column) -> Column:
    """Number x (text) divided by ten, printed with one decimal, halves rounded up."""
    whole = F.regexp_extract(number, "^([0-9]+)", 1).try_cast("decimal(38,0)")
    first_decimal = F.regexp_extract(number, "^[0-9]+\\.([0-9])", 1)
    rounded = (whole + F.when(first_decimal >= F.lit("5"), 1).otherwise(0)).cast("string")
    n = F.length(rounded)
    return F.when(n == 1, F.concat(F.lit("0."), rounded, F.lit("/10"))).otherwise(
        F.concat(F.substring(rounded, 1, n - 1), F.lit("."), F.substring(rounded, n, 1), F.lit("/10"))
    )


def normalize_rating(c) -> Column:
    """Rating value on the common 'x/10' text scale, or NULL when unreadable.

    'x/10' is kept as it is; 'x%' and 'x/100' become x/10 with one decimal
    ('52%' -> '5.2/10', '75/100' -> '7.5/10'); anything else gives NULL.
    """
    v = _col(c)
    return (
        F.when(v.rlike(OUT_OF_10), v)
        .when(v.rlike(PERCENT), _tenths_text(F.regexp_extract(v, PERCENT, 1)))
        .when(v.rlike(OUT_OF_100), _tenths_text(F.regexp_extract(v, OUT_OF_100, 1)))
    )


def rating_format(c) -> Column:
    """Format class of a raw rating value: 'x/10', 'x%', 'x/100', 'null' or 'other'."""
    v = _col(c)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(v.rlike(OUT_OF_10), F.lit("x/10"))
        .when(v.rlike(PERCENT), F.lit("x%"))
        .when(v.rlike(OUT_OF_100), F.lit("x/100"))
        .otherwise(F.lit("other"))
    )


def rating_score(c) -> Column:
    """Exact decimal score of a normalised value: the text before its first '/'."""
    return F.substring_index(_col(c), "/", 1).try_cast("decimal(38,9)")


MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"


def release_date(c) -> Column:
    """Date of a text such as '05 Mar 2021'; any other text gives NULL."""
    text = F.col(c) if isinstance(c, str) else c
    day, month, year = (F.substring(text, start, size) for start, size in ((1, 2), (4, 3), (8, 4)))
    number = ((F.instr(F.lit(MONTHS), month) + 2) / 3).cast("int").cast("string")
    written = text.rlike(r"\A[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}\z")
    return F.when(written, F.concat_ws("-", year, number, day).try_cast("date"))
