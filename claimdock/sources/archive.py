"""Source files archived in two tables and restored to folders for loading."""

from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, replace, url_decode

from claimdock.concurrency import concurrently
from claimdock.entities import Entity
from claimdock.sources.inbox import CsvFile, Inbox
from claimdock.sources.location import Location, encode_path_segment
from claimdock.sources.scratch import new_scratch_folder

# Make Spark's CSV writer add the header to each part file and write every line verbatim. The only
# special character is the line feed, which cannot occur within a line.
_VERBATIM_CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    **dict.fromkeys(("lineSep", "sep", "quote", "escape", "comment"), "\n"),
}


class Archive(Inbox):
    """An inbox that restores archived files to scratch space on demand.

    Args:
        files: One row per file: ``file_id``, ``folder_path``, ``file_name``, ``entity_name``,
            ``header_text`` and ``arrived_at``.
        lines: One row per line, excluding the header: ``file_id`` and ``line_text``.
    """

    def __init__(self, files: DataFrame, lines: DataFrame) -> None:
        super().__init__(
            files.sparkSession, new_scratch_folder(files.sparkSession, "inbox").path
        )
        self._files = files
        self._lines = lines

    def entries(self, folder: str, name: str | None = None) -> list[Row]:
        """Return metadata for a folder's files in arrival order, optionally filtered by name."""
        matches = self._files.filter(col("folder_path") == folder)
        if name is not None:
            matches = matches.filter(col("file_name") == name)
        return sorted(
            matches.collect(), key=lambda entry: (entry.arrived_at, entry.file_id)
        )

    def restore(self, entry: Row, folder: Location) -> CsvFile:
        """Restore an archived file to a folder as part files, so tasks can write in parallel.

        Lines are not sorted because nothing depends on record order. Embedded line feeds would
        split a line, so they are replaced with carriage returns, which still count as malformed.
        """
        target = folder / encode_path_segment(entry.file_name)
        header = entry.header_text.translate({ord("\r"): " ", ord("\n"): " "})
        (
            self._lines.filter(col("file_id") == entry.file_id)
            .select(replace("line_text", lit("\n"), lit("\r")))
            .toDF(header if header.strip() else '""')
            .write.options(**_VERBATIM_CSV_OPTIONS)
            .csv(target.path)
        )
        return self.open(target)

    @staticmethod
    def original_name(file_name: str) -> Column:
        """Decode a restored file's path-safe, URL-encoded name back to its archived name."""
        return url_decode(file_name)

    def find(self, folder: str, name: str) -> CsvFile | None:
        """Restore the file with this exact folder and name, or return ``None`` if not archived."""
        matches = self.entries(folder, name)
        return (
            self.restore(matches[0], self.root.new_child("folder")) if matches else None
        )

    def files_in(self, folder: str) -> list[CsvFile]:
        """Restore all files whose folder path exactly matches ``folder``."""
        target = self.root.new_child("folder")
        tasks = [partial(self.restore, entry, target) for entry in self.entries(folder)]
        return concurrently(self.spark, tasks)

    def read_layout(self, entity: Entity) -> DataFrame:
        """Read the records of every archived file for the entity, across all folders."""
        entries = self._files.filter(col("entity_name") == entity.name).collect()
        tasks = [
            partial(self.restore, entry, self.root.new_child("folder"))
            for entry in entries
        ]
        return self.read(concurrently(self.spark, tasks), entity)
