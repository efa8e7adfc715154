"""Read inbound CSV files, parsing each according to its own header."""

from __future__ import annotations

import codecs
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    decode,
    explode,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from claimdock.concurrency import concurrently
from claimdock.entities import Entity
from claimdock.errors import LandingError
from claimdock.functions.delimited import STANDARD_CSV, Dialect
from claimdock.operators.landing import parse_records
from claimdock.sources.frames import create_local_df
from claimdock.sources.location import Location

BAD_ENCODING = "bad_encoding"

_READ_FAILURE = re.compile(
    r"\[(FAILED_READ_FILE|MALFORMED_CHARACTER_CODING)[^\]]*\] *(.*)"
)


@contextmanager
def refusing_unreadable_files() -> Iterator[None]:
    """Re-raise Spark file read failures, such as a truncated file, as ``LandingError``."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if match := _READ_FAILURE.search(str(error)):
            raise LandingError(match[2]) from error
        raise


@dataclass(frozen=True)
class CsvFile:
    """An inbound CSV: a single file, or a directory of part files that each repeat the header."""

    parts: list[Location]
    header: str
    in_parts: bool


class Inbox:
    """The directory tree where source systems deliver their files."""

    def __init__(
        self, spark: SparkSession, root: str, dialect: Dialect = STANDARD_CSV
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self.dialect = dialect

    def read_file(self, folder: str, name: str, entity: Entity) -> DataFrame:
        """Read one file, raising ``LandingError`` if it is missing. See :meth:`read`."""
        file = self.find(folder, name)
        if file is None:
            raise LandingError(f"there is no file {name} in {folder}")
        return self.read([file], entity)

    def read_if_present(self, folder: str, name: str, entity: Entity) -> DataFrame:
        """Read one file, returning an empty DataFrame if it is missing. See :meth:`read`."""
        file = self.find(folder, name)
        return self.read([file] if file else [], entity)

    def read_folder(self, folder: str, entity: Entity) -> DataFrame:
        """Read all files in a directory, non-recursively. See :meth:`read`."""
        return self.read(self.files_in(folder), entity)

    def read(self, files: Iterable[CsvFile], entity: Entity) -> DataFrame:
        """Parse files into rows of ``file_name``, ``line_text``, the fields and ``reject_reason``.

        Files with the same header share one scan, and large files are split across tasks.
        """
        paths_by_layout = defaultdict(list)
        for file in files:
            paths_by_layout[file.header, file.in_parts].extend(
                part.pattern for part in file.parts
            )
        dfs = [
            self._records(paths, *layout, entity)
            for layout, paths in paths_by_layout.items()
        ]
        if not dfs:
            empty_df = create_local_df(
                self.spark, [], "file_name string, line_text string"
            )
            return parse_records(empty_df, "", entity)
        return reduce(DataFrame.unionByName, dfs)

    def open(self, location: Location, is_part: bool = False) -> CsvFile | None:
        """Read the header at a path. Return None for a missing path or an ordinary directory.

        Raises ``LandingError`` for a file that Spark would skip or read incorrectly.
        """
        parts = [location]
        if location.is_folder():
            parts, is_part = location.children(), True
            if not parts or not all(part.name.startswith("part-") for part in parts):
                return None
        elif not location.exists():
            return None
        if location.is_hidden:
            raise LandingError(
                f"Spark would pass over {location} for its name; rename it"
            )
        header, *others = set(
            concurrently(self.spark, [partial(self._header, p) for p in parts])
        )
        if others:
            raise LandingError(f"the parts of {location} have different headers")
        return CsvFile(parts, header, is_part)

    def find(self, folder: str, name: str) -> CsvFile | None:
        """Return the named file in a directory, or None if there is no such file."""
        return self.open(self.root / folder / name)

    def files_in(self, folder: str) -> list[CsvFile]:
        """List the files in a directory, non-recursively."""
        self.refuse_hidden_files(folder)
        open_tasks = [
            partial(self.open, child) for child in (self.root / folder).children()
        ]
        return [file for file in concurrently(self.spark, open_tasks) if file]

    def refuse_hidden_files(self, folder: str) -> None:
        """Raise ``LandingError`` for hidden files other than empty markers and checksums."""
        for entry in (self.root / folder).children(hidden=True):
            if not entry.name.endswith(".crc") and entry.size():
                self.open(entry)

    def _header(self, file: Location) -> str:
        try:
            return file.first_line(self.dialect.encoding).removeprefix(
                "\N{BYTE ORDER MARK}"
            )
        except (Py4JJavaError, ValueError) as error:
            cause = getattr(error, "java_exception", error)
            raise LandingError(
                f"the header of {file} cannot be read: {cause}"
            ) from error

    def _records(
        self, paths: list[str], header: str, in_parts: bool, entity: Entity
    ) -> DataFrame:
        """Read as plain text and parse, since the CSV reader drops lines of control characters."""
        line = col("value")
        if codecs.lookup(self.dialect.encoding).name != "utf-8":
            line = decode(line.cast("binary"), self.dialect.encoding)
        raw_df = self.spark.read.text(paths, lineSep="\n").select(
            "_metadata.file_path", "_metadata.file_block_start", line.alias("line")
        )
        line_text = make_valid_utf8("line")
        if header.endswith("\r"):
            line_text = regexp_replace(line_text, r"\r\z", "")
        lines_df = _drop_header_lines(raw_df, header, len(paths)).select(
            _file_name(in_parts).alias("file_name"),
            line_text.alias("line_text"),
            when(~is_valid_utf8("line"), BAD_ENCODING).alias("reject_reason"),
        )
        return parse_records(lines_df, header.removesuffix("\r"), entity, self.dialect)


def _drop_header_lines(df: DataFrame, header: str, num_files: int) -> DataFrame:
    """Return ``file_path`` and ``line`` without each file's first line, keeping later copies of it.

    The first block of a single file always starts a task. Multiple small files may share a task,
    so lines matching the header are filtered out, counted per file, and all but one added back.
    """
    if num_files == 1:
        is_first_in_task = monotonically_increasing_id() % 2**33 == 0
        flagged_df = df.withColumn(
            "is_header", is_first_in_task & (col("file_block_start") == 0)
        )
        return flagged_df.filter("NOT is_header").select("file_path", "line")
    matches_header = col("line") == header
    header_counts_df = df.filter(matches_header).groupBy("file_path").count()
    repeated_headers = explode(
        array_repeat(lit(header), (col("count") - 1).cast("int"))
    )
    non_header_df = df.filter(~matches_header).select("file_path", "line")
    return non_header_df.union(header_counts_df.select("file_path", repeated_headers))


def _file_name(in_parts: bool) -> Column:
    """Extract the source file name. Spark reports paths as URIs, where ``+`` is not a space."""
    suffix = substring_index(col("file_path"), "/", -2 if in_parts else -1)
    return url_decode(replace(substring_index(suffix, "/", 1), lit("+"), lit("%2B")))
