"""String search, concatenation and splitting functions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.columns import ColumnLike, as_column

# Marker prepended to each match. These Unicode noncharacters should never occur in input text.
_MATCH_MARK = "\ufdd0\uffff\ufdef"


def with_flags(pattern: str, flags: str) -> str:
    """Apply inline regex flags: i (case-insensitive), m (multiline) and s (dotall)."""
    if set(flags) - set("ims"):
        raise ValueError(f"flags must be among i, m and s, not {flags!r}")
    return f"(?u{flags}:{pattern})"


def regexp_instr(
    text: ColumnLike,
    pattern: str,
    position: int = 1,
    occurrence: int = 1,
    flags: str = "",
) -> Column:
    """Return the start of the nth match, searching from `position`, or 0 if there is none.

    Positions are 1-based code point offsets into the full string. Spark's built-in `regexp_instr`
    counts UTF-16 code units and finds only the first match.
    """
    if position < 1 or occurrence < 1:
        raise ValueError("position and occurrence count from 1")
    suffix = F.substr(as_column(text), F.lit(position))
    marked = F.regexp_replace(suffix, with_flags(pattern, flags), f"{_MATCH_MARK}$0")
    before_match = F.substring_index(marked, _MATCH_MARK, occurrence)
    start = F.length(before_match) - (occurrence - 1) * len(_MATCH_MARK) + position
    return F.when(before_match != marked, start).when(suffix.isNotNull(), 0)


def contains(text: ColumnLike, substring: str, case_sensitive: bool = False) -> Column:
    """Check whether the text contains the literal `substring`."""
    if case_sensitive:
        return F.contains(as_column(text), F.lit(substring))
    return F.contains(F.lower(as_column(text)), F.lower(F.lit(substring)))


def join_values(
    values: Sequence[ColumnLike], separator: str = "; ", null_as: str = "NULL"
) -> Column:
    """Concatenate values as strings, replacing nulls with `null_as` instead of skipping them."""
    string_cols = (
        F.coalesce(as_column(value).cast("string"), F.lit(null_as)) for value in values
    )
    return F.concat_ws(separator, *string_cols)


def name_part(full_name: ColumnLike, part_number: int) -> Column:
    """Return the nth part (1-based) of a dot-separated name, or null if out of range."""
    return F.get(F.split(as_column(full_name), r"\."), part_number - 1)
