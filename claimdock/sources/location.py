"""Path operations on any file system Spark can access. Handles only metadata and short text."""

from __future__ import annotations

import copy
import re
import uuid
from contextlib import closing
from urllib.parse import quote

from pyspark.sql import SparkSession

_MAX_LINE_BYTES = 2**26


def encode_path_segment(name: str) -> str:
    """Percent-encode a data value as a single, non-hidden path segment."""
    encoded = quote(name, safe=" ")
    return re.sub(r"^[._]", lambda hidden: f"%{ord(hidden[0]):02X}", encoded)


class Location:
    """A file or directory, accessed through Hadoop with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, child: str) -> Location:
        location = copy.copy(self)
        location.path = f"{self.path.rstrip('/')}/{child.strip('/')}".rstrip("/")
        return location

    def __str__(self) -> str:
        return self.path

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path.rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The path with glob characters such as ``[`` escaped for Spark's readers."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def new_child(self, prefix: str) -> Location:
        """Return a unique child path with the given prefix."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._fs.isDirectory(self._hadoop_path)

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip this name, even when it is passed explicitly."""
        return self.name.startswith(("_", ".")) or self.name.endswith("._COPYING_")

    def children(self, hidden: bool = False) -> list[Location]:
        """List the visible entries, or only the ``hidden`` ones. Empty if not a directory."""
        statuses = self._fs.listStatus(self._hadoop_path) if self.is_folder() else []
        entries = [
            self / name for name in sorted(s.getPath().getName() for s in statuses)
        ]
        return [entry for entry in entries if entry.is_hidden == hidden]

    def size(self) -> int:
        """Return the total size in bytes of this path and everything under it."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def first_line(self, encoding: str = "UTF-8") -> str:
        """Read the text before the first line feed, decompressing the file if needed."""
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._fs.getConf()).getCodec(self._hadoop_path)
        raw_stream = self._fs.open(self._hadoop_path)
        stream = codec.createInputStream(raw_stream) if codec else raw_stream
        line = self._java("org.apache.hadoop.io.Text")()
        with closing(
            self._java("org.apache.hadoop.util.LineReader")(stream, b"\n")
        ) as reader:
            reader.readLine(line, _MAX_LINE_BYTES, _MAX_LINE_BYTES)
        if line.getLength() == _MAX_LINE_BYTES:
            raise ValueError(f"{self} does not seem to consist of lines")
        return bytes(line.copyBytes()).decode(encoding)

    def write_line(self, text: str) -> None:
        """Create a file containing a single line. Fails if the file exists."""
        with closing(self._fs.create(self._hadoop_path, False)) as stream:
            stream.write(f"{text}\n".encode())

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._fs.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename this path. Fails if the target exists."""
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"cannot move {self} to {target}")

    def discard(self) -> None:
        """Delete this path recursively. Use only on paths the caller just created."""
        self._fs.delete(self._hadoop_path, True)

    def discard_on_exit(self) -> None:
        """Delete this path on application exit. Use only on paths the caller just created."""
        self._fs.deleteOnExit(self._hadoop_path)
