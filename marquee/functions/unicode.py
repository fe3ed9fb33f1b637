"""Unicode normalisation that Spark has no built-in for (NFKC, full case folding).

These are vectorised Arrow UDFs meant for distinct names and titles, not for
fact-sized columns.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, SparkSession, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

_SPACES = re.compile(r"\s+")


def _fold(text: str | None, nfkc: bool) -> str | None:
    if text is None:
        return None
    if nfkc:
        text = unicodedata.normalize("NFKC", text)
    return _SPACES.sub(" ", text.casefold()).strip()


@pandas_udf(StringType())
def _casefold_spaces(s: pd.Series) -> pd.Series:
    return s.map(lambda t: _fold(t, False), na_action="ignore")


@pandas_udf(StringType())
def _nfkc_casefold_spaces(s: pd.Series) -> pd.Series:
    return s.map(lambda t: _fold(t, True), na_action="ignore")


def _without_note(title: str) -> str | None:
    """A folded title without the edition note at its end, or None if it has none."""
    if title.endswith(")"):
        rest, mark, note = title[:-1].rpartition("(")
    else:
        rest, mark, note = title.rpartition(" - ")
    known = note in ("3d", "imax", "re-release") or note.endswith("edition")
    if mark and known and not set("()[]{}") & set(note) and " - " not in note:
        return rest.strip()
    return None


def _title_forms(title: str, cleaned: str) -> list[str]:
    forms = [_fold(title, True)]
    form = _fold(cleaned, True)
    while form is not None:
        forms.append(form)
        form = _without_note(form)
    return [form for form in forms if form]


@pandas_udf(ArrayType(StringType()))
def _forms(titles: pd.Series, cleaned: pd.Series) -> pd.Series:
    return pd.Series([_title_forms(t, c) for t, c in zip(titles, cleaned)], dtype=object)


def _ship() -> None:
    from marquee.session import ship_package

    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)


def casefold_spaces(c) -> Column:
    """Case-folded text with whitespace runs folded to one space and stripped."""
    _ship()
    return _casefold_spaces(F.col(c) if isinstance(c, str) else c)


def nfkc_casefold_spaces(c) -> Column:
    """As :func:`casefold_spaces`, after Unicode NFKC normalisation."""
    _ship()
    return _nfkc_casefold_spaces(F.col(c) if isinstance(c, str) else c)


def title_forms(title: Column, cleaned: Column) -> Column:
    """Folded forms of a revenue title, the closest first.

    They are the title itself, its cleaned text, and that text with trailing
    edition notes such as '(IMAX)' or ' - Anniversary Edition' taken off one
    by one. Both texts must not be NULL; empty forms are left out.
    """
    _ship()
    return _forms(title, cleaned)
