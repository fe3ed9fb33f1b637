"""Column expressions shared by every job.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation and need no Python at run time. The Unicode
folding helpers that Spark lacks live apart, in :mod:`marquee.functions.unicode`.
"""

from marquee.functions.text import (
    WHITESPACE,
    clean_title,
    list_items,
    parse_int,
    strip_ws,
)
from marquee.functions.film import (
    box_office_amount,
    normalize_rating,
    rating_format,
    rating_score,
    release_date,
    runtime_minutes,
    year_number,
)
from marquee.functions.keys import surrogate_key

__all__ = [
    "WHITESPACE", "clean_title", "list_items", "parse_int", "strip_ws",
    "box_office_amount", "normalize_rating", "rating_format",
    "rating_score", "release_date", "runtime_minutes", "year_number",
    "surrogate_key",
]
