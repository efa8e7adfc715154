"""Table manifest: one single-line JSON file per version, listing its Parquet directories.

::

    versions/1    {"base": ["data-4f..."], "updates": [], ...}
    versions/2    {"base": ["data-4f..."], "updates": ["data-9c..."], ...}
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import KW_ONLY, asdict, dataclass, field, replace

from claimdock.errors import WriteConflictError
from claimdock.sources.location import Location


@dataclass(frozen=True)
class Version:
    """Metadata for the table snapshot produced by one write.

    Attributes:
        number: The version number, starting at 1; 0 means the table was never written.
        base: Directories holding the table's rows before updates are applied.
        updates: At most one directory, whose rows replace base rows with the same key.
        buckets: The number of buckets in each directory, or 0 if not bucketed.
        rows: The row count, if known.
        last_id: The maximum id, if known.
        batch_id: The id of the last micro-batch written by a stream.
        schema: The table schema, for external readers.
    """

    number: int = 0
    _: KW_ONLY
    base: list[str] = field(default_factory=list)
    updates: list[str] = field(default_factory=list)
    buckets: int = 0
    rows: int | None = None
    last_id: int | None = None
    batch_id: str | None = None
    schema: str = ""

    @property
    def folders(self) -> list[str]:
        """All data directories referenced by this version."""
        return self.base + self.updates

    def advanced(
        self, added_ids: Iterable[int | None], batch_id: str | None
    ) -> Version:
        """Return a copy with ``last_id`` and ``batch_id`` updated. An unknown id stays unknown."""
        known_ids = [value for value in (self.last_id, *added_ids) if value is not None]
        last_id = (
            None
            if self.folders and self.last_id is None
            else max(known_ids, default=None)
        )
        return replace(self, last_id=last_id, batch_id=batch_id or self.batch_id)


class Manifest:
    """The version history of one table."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self._last_seen = Version()
        self._is_pinned = False

    @contextmanager
    def pinned(self) -> Iterator[None]:
        """Pin the current version within the block, so publishing detects concurrent commits."""
        self.current()
        was_pinned, self._is_pinned = self._is_pinned, True
        try:
            yield
        finally:
            self._is_pinned = was_pinned

    def current(self) -> Version:
        """Return the latest version, or the pinned one.

        Version numbers are contiguous, so an exponential search avoids a directory listing.
        """
        version = self._last_seen
        number, step = version.number, 1
        while step and not self._is_pinned:
            if self._file(number + step).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != version.number:
            self._last_seen = version = Version(
                **json.loads(self._file(number).first_line())
            )
        return version

    def remember(self, version: Version) -> None:
        """Cache updated metadata for a version so that the next version inherits it."""
        self._last_seen = version

    def publish(self, snapshot: Version) -> None:
        """Commit version ``snapshot.number + 1``. Fails if another writer committed it first."""
        version = replace(snapshot, number=snapshot.number + 1)
        temp_file = self.folder.new_child("_pending")
        temp_file.write_line(json.dumps(asdict(version)))
        try:
            temp_file.move_to(self._file(version.number))
        except FileExistsError as error:
            temp_file.discard()
            raise WriteConflictError(
                f"another job wrote {self._file(version.number)}"
            ) from error
        self._last_seen = version

    def _file(self, number: int) -> Location:
        return self.folder / str(number)
