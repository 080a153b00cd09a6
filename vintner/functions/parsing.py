"""Strict text-to-value parsing for raw lab measurements.

Raw lab drops carry every measurement as text, with decimal commas, padding,
junk markers and empty strings mixed in. These helpers turn such text into
typed values with JVM-side expressions, so they stay inside whole-stage code
generation. Label cleaning needs Unicode normalisation, which Spark SQL
lacks; an Arrow-batched function does it once per distinct value of a batch.
"""

from __future__ import annotations

import functools

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A measurement is a plain decimal: optional sign, digits, optional '.digits',
# optional exponent. Anything else ('7,4', 'NA', 'nan', '?', '') is not a number.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# A quality score is an integer written as digits, optionally followed by '.0'.
QUALITY_PATTERN = r"^[0-9]+(\.0)?\z"

QUALITY_MIN = 3
QUALITY_MAX = 9


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number(c: str | Column) -> Column:
    """Parse a text measurement into a double, or NULL when it is not a number.

    Leading and trailing spaces are ignored; the rest must match
    ``NUMBER_PATTERN`` exactly. Values are not range-checked, so unit slips
    such as '7400' come through as numbers.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def is_number(c: str | Column) -> Column:
    """True when ``number(c)`` is not NULL; never NULL itself."""
    return F.coalesce(F.trim(_col(c)).rlike(NUMBER_PATTERN), F.lit(False))


def quality_score(c: str | Column) -> Column:
    """Parse a quality text into an int in [3, 9], or NULL when it is not one."""
    t = F.trim(_col(c))
    digits = F.regexp_extract(t, r"^([0-9]+)", 1)
    value = digits.try_cast("int")
    ok = t.rlike(QUALITY_PATTERN) & value.between(QUALITY_MIN, QUALITY_MAX)
    return F.when(F.coalesce(ok, F.lit(False)), value)


def quality_is_missing(c: str | Column) -> Column:
    """True when the quality text is NULL or empty after trimming."""
    t = F.trim(_col(c))
    return t.isNull() | (t == F.lit(""))


@functools.cache
def _nfc_label_udf():
    """A pandas UDF that trims, lower-cases and NFC-normalises text.

    The function is built inside this factory so that it is shipped to the
    Python workers by value: executors need only pandas and the standard
    library, not this package.
    """

    def clean(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        cleaned = {
            v: ud.normalize("NFC", v.strip(" ").lower()) for v in values.unique() if isinstance(v, str)
        }
        return values.map(lambda v: cleaned.get(v))

    return F.pandas_udf(clean, "string")


def clean_label(c: str | Column) -> Column:
    """Trim spaces, lower-case and NFC-normalise a categorical text label.

    Spark SQL has no Unicode normalisation function, so this is an
    Arrow-batched pandas UDF. Only the label column travels to Python, and
    each distinct value of a batch is cleaned once.
    """
    return _nfc_label_udf()(_col(c))

