"""Folder listing and small-file I/O on any file system accessible to the Spark session."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class Entry(NamedTuple):
    """A file or subfolder in a folder listing."""

    name: str
    is_folder: bool
    size: int


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a folder path, which may have a trailing slash."""
    return "/".join([folder.removesuffix("/"), *segments])


def without_wildcards(path: str) -> str:
    """Escape the characters that Spark readers would interpret as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Files:
    """Wrapper around the Hadoop FileSystem API that uses the session's credentials. Not intended for table data."""

    def __init__(self, spark: SparkSession) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def entries(self, folder: str) -> list[Entry]:
        """List a folder's direct children, sorted by name. Return an empty list if the folder does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        statuses = fs.listStatus(hadoop_path)
        return sorted(
            Entry(status.getPath().getName(), status.isDirectory(), status.getLen())
            for status in statuses
        )

    def total_size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under a path."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, without a trailing slash."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def path_in_urls(self, path: str) -> str:
        """Return the absolute path without scheme or authority, encoded as in the file URLs that Spark reports."""
        return self._path(self.qualified(path)).toUri().getRawPath()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, overwriting any existing file."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(text.encode("utf-8"))

    def commit_text(self, folder: str, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = join_path(folder, f"_pending-{uuid.uuid4().hex}")
        self.write_text(temp_path, text)
        self.move(temp_path, join_path(folder, name))

    def copy(self, source: str, target: str) -> None:
        """Copy a small file, overwriting the target if it exists."""
        keep_source, overwrite = True, True
        self._hadoop.FileUtil.copy(
            *self._locate(source),
            *self._locate(target),
            not keep_source,
            overwrite,
            self._configuration,
        )

    def move(self, source: str, target: str) -> None:
        """Move a file or folder within the same file system. The target must not exist."""
        fs, hadoop_path = self._locate(target)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"Could not move {source} to {target}")

    def new_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Create a uniquely named folder."""
        fs, hadoop_path = self._locate(
            join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
        )
        fs.mkdirs(hadoop_path)
        return ManagedFolder(fs, fs.makeQualified(hadoop_path))


class ManagedFolder:
    """A folder created by this process. These are the only paths the library can delete."""

    def __init__(self, fs, hadoop_path) -> None:
        self._system = fs
        self._location = hadoop_path
        self.path: str = hadoop_path.toString()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion on application exit."""
        self._system.deleteOnExit(self._location)
