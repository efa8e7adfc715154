"""Safe casts for landed text: unparseable values become null instead of failing the job.

Spark's built-in casts are too permissive (``2024-01``, ``2024-01-05 junk``, ``1e3``), so values are
validated against a regex before casting.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, regexp_replace, trim, try_to_date, when

from claimdock.entities import AMOUNT, DATE, Field

_YEAR = r"((?!0000)\d{4})"
_TIME_OF_DAY = r"[ T](?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
_DASHED = rf"^ *+{_YEAR}-\d\d?-\d\d?(?:{_TIME_OF_DAY})? *+\z"

# Normalize the other formats to the dashed format in a single pass. Capture groups of unmatched
# formats are empty, so text that matches no format becomes "--".
_MONTH_FIRST = rf"(\d\d?)/(\d\d?)/{_YEAR}"
_COMPACT = rf"{_YEAR}(\d\d)(\d\d)"
_SLASHED = rf"{_YEAR}/(\d\d?)/(\d\d?)"
_NON_DASHED_TEXT = rf"(?s)^(?: *+(?:{_MONTH_FIRST}|{_COMPACT}|{_SLASHED}) *+\z|.*)"
_DASHED_REPLACEMENT = "$3$4$7-$1$5$8-$2$6$9"

_PLAIN_NUMBER = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++) *+\z"


def to_date(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse ``yyyy-M-d`` (with an optional time), ``M/d/yyyy``, ``yyyyMMdd`` or ``yyyy/M/d``."""
    normalized = regexp_replace(text, _NON_DASHED_TEXT, _DASHED_REPLACEMENT)
    dashed = when(text.rlike(_DASHED), text).otherwise(normalized)
    fallbacks = [try_to_date(trim(text), pattern) for pattern in extra_formats]
    return coalesce(dashed.try_cast(DATE), *fallbacks)


def to_amount(text: Column) -> Column:
    """Parse a plain signed decimal and round to two decimal places, with ties away from zero."""
    return when(text.rlike(_PLAIN_NUMBER), text.try_cast(AMOUNT))


def cast_field(field: Field, extra_date_formats: Sequence[str] = ()) -> Column:
    """Cast a landed field to its declared type. Text fields are returned unchanged."""
    text = col(field.name)
    if field.type == DATE:
        return to_date(text, extra_date_formats)
    return to_amount(text) if field.type == AMOUNT else text


def is_cast_failure(field: Field, extra_date_formats: Sequence[str] = ()) -> Column:
    """Check whether a non-null value becomes null when cast to the field's type."""
    return col(field.name).isNotNull() & cast_field(field, extra_date_formats).isNull()
