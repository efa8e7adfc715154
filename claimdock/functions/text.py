"""String validation and normalization. Only spaces are trimmed; case conversion is ASCII-only."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import length, regexp_replace, translate, trim

from claimdock.entities import Field
from claimdock.functions.values import any_of


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces. Return null for null input."""
    return trim(text) == ""


def exceeds_max_width(fields: Iterable[Field]) -> Column:
    """Check whether any field exceeds its maximum width. The result is never null."""
    return any_of(length(field.name) > field.width for field in fields).eqNullSafe(True)


def normalize_code(text: Column | str) -> Column:
    """Trim and uppercase a code, such as a status."""
    return translate(trim(text), ascii_lowercase, ascii_uppercase)


def normal_id(text: Column | str) -> Column:
    """Trim and uppercase an ID and strip zero padding: ``' cl007'`` becomes ``CL7``."""
    return regexp_replace(normalize_code(text), r"(?<!\d)0+(?=\d)", "")
