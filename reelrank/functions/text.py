"""Column expressions for catalogue text: titles with a year suffix and genre lists.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.schemas import NO_GENRE

# A title ends with one or more spaces, '(', four digits, ')' and optional spaces.
# Group 1 is the name before the suffix, group 2 the year. '\z' anchors at the very
# end (plain '$' would also accept a final line break).
TITLE_YEAR_PATTERN = r"(?s)^(.*?) +\(([0-9]{4})\) *\z"

GENRE_SEPARATOR = "|"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip spaces only (tabs and other blanks are kept)."""
    return F.btrim(_col(c), F.lit(" "))


def title_year(c) -> Column:
    """The release year of ``Name (1998)`` as INT, NULL when there is no usable suffix."""
    digits = F.regexp_extract(_col(c), TITLE_YEAR_PATTERN, 2)
    return F.when(digits != "", digits.try_cast("int"))


def title_name(c) -> Column:
    """The name before the year suffix, space-trimmed; NULL when there is no suffix."""
    title = _col(c)
    return F.when(title.rlike(TITLE_YEAR_PATTERN),
                  trim_spaces(F.regexp_extract(title, TITLE_YEAR_PATTERN, 1)))


def title_or_whole(c) -> Column:
    """The name before the suffix when there is one, else the whole title; both space-trimmed."""
    return F.coalesce(title_name(c), trim_spaces(c))


def genre_pieces(c, separator: str = GENRE_SEPARATOR) -> Column:
    """Split a genre list at every separator, keeping empty pieces (``A||B`` gives three)."""
    return F.split(_col(c), rf"\Q{separator}\E", -1)


def clean_genres(c, separator: str = GENRE_SEPARATOR) -> Column:
    """Trimmed genre tokens in order; empty tokens and the placeholder dropped, repeats kept.

    NULL or empty lists give an empty array.
    """
    tokens = F.transform(genre_pieces(c, separator), trim_spaces)
    kept = F.filter(tokens, lambda g: (g != "") & (g != NO_GENRE))
    return F.coalesce(kept, F.array().cast("array<string>"))


def distinct_genres(c) -> Column:
    """The distinct clean tokens of a genre list, first occurrence order."""
    return F.array_distinct(clean_genres(c))


def ignore_case_pattern(pattern: str) -> str:
    """A Java regex that matches ``pattern`` ignoring case, accented letters included."""
    return "(?iu)" + pattern


def _nfc_casefold(values: pd.Series) -> pd.Series:
    return values.map(lambda t: None if t is None else unicodedata.normalize("NFC", t).casefold())


def normalize_fold(c) -> Column:
    """Unicode NFC, then full case folding ('Straße' -> 'strasse', composed and decomposed
    accents equal). Spark has no NFC function, so this is a small vectorised (Arrow)
    Python helper applied per batch."""
    return _normalize_fold_udf()(_col(c))


_NORMALIZE_FOLD = None


def _normalize_fold_udf():
    global _NORMALIZE_FOLD
    if _NORMALIZE_FOLD is None:
        _NORMALIZE_FOLD = F.pandas_udf(_nfc_casefold, "string")
    return _NORMALIZE_FOLD
