"""Text column expressions: code folding, blanking and packed-key slicing.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Width of the person id at the front of a packed student-program key; one
# separator character follows it, then the program code.
PERSON_ID_WIDTH = 7


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: ColumnOrName) -> Column:
    """Code as compared by a case-insensitive, trailing-space-insensitive collation.

    Used for codes tested against literal lists (levels, statuses, flags, phone
    types, countries) and for report sort keys. Ids and join keys compare exactly.
    """
    return F.upper(F.rtrim(_col(c)))


def null_to_blank(c: ColumnOrName) -> Column:
    """The value, or ``''`` when it is NULL; existing ``''`` stays ``''``."""
    return F.coalesce(_col(c), F.lit(""))


def blank_to_null(c: ColumnOrName) -> Column:
    """The value, or NULL when it holds nothing but spaces."""
    col = _col(c)
    return F.when(F.trim(col) != "", col)


def coalesce_first(*cols: ColumnOrName) -> Column:
    """First non-NULL argument; ``''`` counts as a value."""
    return F.coalesce(*[_col(c) for c in cols])


def string_left(c: ColumnOrName, n: int) -> Column:
    """First ``n`` characters (code points), or the whole text when shorter."""
    return F.left(_col(c), F.lit(n))


def string_length(c: ColumnOrName) -> Column:
    """Length in characters, trailing spaces not counted (leading ones are)."""
    return F.length(F.rtrim(_col(c)))


def string_from(c: ColumnOrName, position: int) -> Column:
    """The text without trailing spaces from character ``position`` on; ``''`` if shorter.

    This is the safe form of "the last ``len - (position - 1)`` characters":
    short keys give ``''`` instead of a negative count.
    """
    return F.substr(F.rtrim(_col(c)), F.lit(position))


def key_person_part(key: ColumnOrName, width: int = PERSON_ID_WIDTH) -> Column:
    """Person id at the front of a packed student-program key."""
    return string_left(key, width)


def key_program_part(key: ColumnOrName, width: int = PERSON_ID_WIDTH) -> Column:
    """Program code after the person id and one unchecked separator character."""
    return string_from(key, width + 2)
