"""Lenient readers for text columns exported without type inference.

Every clinical input column may arrive as text.  These expressions turn that
text into typed values the way the cohort needs, returning NULL for anything
unreadable instead of failing the job, and they stay inside Spark's built-in
expressions so the whole projection runs in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trimmed whole-number text: optional sign, digits, optional '.digits' part.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Date, optionally followed by ' ' or 'T' and a time with an optional fraction.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Whole number read from text, truncated toward zero; NULL when unreadable.

    ``' 52'`` gives 52, ``'29.7'`` gives 29, ``'-1.5'`` gives -1, while
    ``'abc'``, ``'NaN'``, ``''`` and values beyond the int range give NULL.
    Typed numeric input is truncated the same way.
    """
    text = F.trim(_col(c).cast("string"))
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), whole.try_cast("int"))


def lenient_timestamp(c: Column | str) -> Column:
    """UTC timestamp read from ``YYYY-MM-DD[( |T)HH:MM:SS[.fraction]]`` text.

    Other text, empty text and impossible calendar values give NULL.  Typed
    timestamps pass through; ``timestamp_ntz`` is read as UTC wall time.
    The session time zone must be UTC (see ``cohortlens.session.configure``).
    """
    text = _col(c).cast("string")
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def whole_seconds(ts: Column | str) -> Column:
    """Epoch seconds with the fraction dropped before any arithmetic."""
    return F.unix_seconds(_col(ts))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end`` on whole seconds; negative values kept."""
    return ((whole_seconds(end) - whole_seconds(start)) / F.lit(3600.0)).cast("double")
