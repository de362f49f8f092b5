"""How CSV cell text is read: missing cells, numbers, whole numbers and labels.

All functions return JVM-side Column expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal with optional sign, point and exponent, after trimming spaces.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optional sign and digits only: what a CSV reader types as an integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """A cell is missing when it is null, empty, or 'NaN' in any letter case."""
    c = _col(c)
    return c.isNull() | (c == "") | (F.lower(c) == "nan")


def clean_cell(c) -> Column:
    """The cell's text, or null when it is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def clean_cells(cells) -> Column:
    """Normalise every missing cell of an array to null; other text is kept exactly."""
    return F.transform(_col(cells), clean_cell)


def reads_as_number(c) -> Column:
    """True when the trimmed text is a decimal literal (false for null)."""
    return F.coalesce(F.trim(_col(c)).rlike(NUMBER_PATTERN), F.lit(False))


def reads_as_integer(c) -> Column:
    return F.coalesce(F.trim(_col(c)).rlike(INTEGER_PATTERN), F.lit(False))


def to_double(c) -> Column:
    """The cell's numeric value, or null when it is missing or not a number."""
    c = _col(c)
    return F.when(reads_as_number(c), F.trim(c).try_cast("double"))


def is_whole(c) -> Column:
    """True when the cell reads as a number without a fraction."""
    v = to_double(c)
    return F.coalesce((v % 1.0) == 0.0, F.lit(False))


def parse_label(y) -> Column:
    """0 or 1 for a valid label text ('1', ' 1', '1.0'), else null."""
    v = to_double(y)
    return F.when(v == 0.0, F.lit(0)).when(v == 1.0, F.lit(1))


def label_status(y) -> Column:
    """'missing' for null or blank text, 'invalid' when not 0 or 1, else 'ok'."""
    y = _col(y)
    return (F.when(y.isNull() | (F.trim(y) == ""), F.lit("missing"))
            .when(parse_label(y).isNull(), F.lit("invalid"))
            .otherwise(F.lit("ok")))


def finite(c) -> Column:
    """True for a value that is neither null nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)
