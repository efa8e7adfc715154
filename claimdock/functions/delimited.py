"""Strict parsing of individual CSV lines.

Spark's CSV reader silently repairs malformed quoting. Loads must reject such records, so these
expressions validate and split the raw lines instead.
"""

import csv
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)


def _escape_regex_char(character: str) -> str:
    return character if character.isalnum() else "\\" + character


@dataclass(frozen=True)
class Dialect:
    """A CSV dialect with one record per line.

    Fields containing separators or quotes must be fully quoted. Quotes in the header are treated
    as part of the column names unless ``quoted_header`` is set.
    """

    separator: str = ","
    quote: str = '"'
    encoding: str = "UTF-8"
    quoted_header: bool = False

    def __post_init__(self) -> None:
        if (
            len(self.separator) != 1
            or len(self.quote) != 1
            or self.separator == self.quote
        ):
            raise ValueError(
                "separator and quote must be two different single characters"
            )
        if "\n".encode(self.encoding) != b"\n":
            raise ValueError(
                f"{self.encoding} does not end its lines with a single byte"
            )

    @property
    def _field_pattern(self) -> str:
        separator = _escape_regex_char(self.separator)
        quote = _escape_regex_char(self.quote)
        quoted_pattern = rf"{quote}(?:[^{quote}\r\n]++|{quote}{quote})*+{quote}"
        return rf"(?:{quoted_pattern}|[^{separator}{quote}\r\n]*+)"

    def names(self, header: str) -> list[str]:
        """Parse the column names from a header line."""
        if self.quoted_header and header:
            return next(
                csv.reader([header], delimiter=self.separator, quotechar=self.quote)
            )
        return header.split(self.separator)

    def split(self, line: Column) -> Column:
        """Split a line into fields, preserving quotes. Return null if the line is malformed."""
        field_pattern = self._field_pattern
        separator = _escape_regex_char(self.separator)
        is_plain = ~(
            line.contains(self.quote) | line.contains("\r") | line.contains("\n")
        )
        terminated_line = concat(line, lit(self.separator))
        return when(is_plain, F.split(line, separator)).when(
            line.rlike(rf"^{field_pattern}(?:{separator}{field_pattern})*+\z"),
            regexp_extract_all(
                terminated_line, lit(f"({field_pattern}){separator}"), 1
            ),
        )

    def value(self, field: Column) -> Column:
        """Unquote a field returned by :meth:`split`. Empty fields, quoted or not, become null."""
        inner = substring(field, 2, length(field) - 2)
        unquoted = replace(inner, lit(self.quote * 2), lit(self.quote))
        return (
            when(field.isin("", self.quote * 2), None)
            .when(field.startswith(self.quote), unquoted)
            .otherwise(field)
        )


STANDARD_CSV = Dialect()
