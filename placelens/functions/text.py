"""Text expressions: tokens, blank text, line feeds, outer white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of letters, digits or underscores, optionally followed by
# apostrophe-letter groups ("isn't", "o'clock").
TOKEN_PATTERN = r"[\p{L}\p{N}_]+(?:'\p{L}+)*"

_OUTER_SPACE = r"(?U)^\s+|\s+$"
_BLANK = r"(?U)^\s*$"


def col_of(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Lower-cased tokens of ``text`` in order; NULL for NULL text."""
    return F.regexp_extract_all(F.lower(col_of(text)), F.lit(TOKEN_PATTERN), 0)


def strip_outer_space(text: Column | str) -> Column:
    """Removes leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col_of(text), _OUTER_SPACE, "")


def query_text(text: Column | str) -> Column:
    """A typed query: outer white space removed, NULL read as the empty string."""
    return strip_outer_space(F.coalesce(col_of(text), F.lit("")))


def strip_newlines(text: Column | str) -> Column:
    """Deletes line feeds; the words on either side join.  Carriage returns stay."""
    return F.replace(col_of(text), F.lit("\n"), F.lit(""))


def is_blank(text: Column | str) -> Column:
    """True for NULL, empty or all-white-space text."""
    c = col_of(text)
    return c.isNull() | c.rlike(_BLANK)


def fill_blank_text(text: Column | str, filler: str = "NA") -> Column:
    """NULL, empty or all-white-space text becomes ``filler``; other text is kept."""
    return F.when(is_blank(text), F.lit(filler)).otherwise(col_of(text))
