"""Localized weekday and month names from the JVM's Unicode locale data.

The names are constant expressions. Spark constant-folds them into a single map literal during
query planning, so each row needs only one lookup.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.columns import ColumnLike, as_column

LANGUAGES = (
    "en",
    "nl",
    "de",
    "fr",
    "es",
    "it",
    "pt",
    "pl",
    "da",
    "sv",
    "tr",
    "cs",
    "fi",
)

_MONDAY_TO_SUNDAY = [date(2024, 1, day) for day in range(1, 8)]
_JANUARY_TO_DECEMBER = [date(2024, month, 1) for month in range(1, 13)]
# Suffixes stripped to get the dictionary form: the trailing period of an abbreviation, and the
# Finnish case ending that means "on", as in "on Monday".
_DEFAULT_SUFFIX_PATTERN = "[.]$"
_SUFFIX_PATTERN_BY_LANGUAGE = {"fi": "na$"}


def language_code(language: ColumnLike) -> Column:
    """Trim and lowercase a two-letter language code. Return null if it is unsupported."""
    code = F.lower(F.trim(as_column(language)))
    return F.when(code.isin(*LANGUAGES), code)


def day_name_localized(
    day: ColumnLike, language: Column | str, short: bool = False
) -> Column:
    """Return the localized weekday name. `language` is a language code or a column of codes."""
    names = _localized_names(_MONDAY_TO_SUNDAY, "EEE" if short else "EEEE", language)
    return F.get(names, F.weekday(as_column(day)))


def month_name_localized(
    day: ColumnLike, language: Column | str, short: bool = False
) -> Column:
    """Return the localized standalone month name, not the inflected form used in full dates."""
    names = _localized_names(_JANUARY_TO_DECEMBER, "LLL" if short else "LLLL", language)
    return F.get(names, F.month(as_column(day)) - 1)


def _localized_names(
    days: Sequence[date], pattern: str, language: Column | str
) -> Column:
    entries = (
        f"'{code}', array({', '.join(_name_sql(day, pattern, code) for day in days)})"
        for code in LANGUAGES
    )
    return F.try_element_at(F.expr(f"map({', '.join(entries)})"), F.lit(language))


def _name_sql(day: date, pattern: str, code: str) -> str:
    formatted = f"to_csv(struct(DATE '{day}'), map('dateFormat', '{pattern}', 'locale', '{code}'))"
    return f"regexp_replace({formatted}, '{_SUFFIX_PATTERN_BY_LANGUAGE.get(code, _DEFAULT_SUFFIX_PATTERN)}', '')"
