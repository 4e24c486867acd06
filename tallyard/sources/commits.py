"""Atomic writes to a directory on any Hadoop file system.

Each write goes to a new subdirectory and becomes visible when a matching empty marker file is
created in `_commits`. An interrupted job leaves no marker, so readers never see its partial
output. Nothing is ever overwritten or deleted. Concurrent writers to a directory are unsupported.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection
from typing import NamedTuple
from urllib.parse import quote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

FULL, DELTA, PARTS = "full", "delta", "parts"

# Partition column used when upserting into a partitioned table.
PART_COLUMN = "_part"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Commit(NamedTuple):
    """A completed write.

    A `FULL` commit supersedes all earlier commits, a `PARTS` commit supersedes them only for the
    partitions it contains, and a `DELTA` commit appends to them.
    """

    number: int
    kind: str
    attempt: str
    label: str

    @classmethod
    def parse(cls, marker_name: str) -> "Commit":
        """Parse a commit from its marker file name."""
        number, kind, attempt, label = marker_name.split("-", 3)
        return cls(int(number), kind, attempt, label)

    @property
    def name(self) -> str:
        """The name of the commit's marker file."""
        return f"{self.folder}-{self.label}"

    @property
    def folder(self) -> str:
        """The name of the subdirectory containing the commit's data files."""
        return f"{self.number:08d}-{self.kind}-{self.attempt}"


class CommitLog:
    """The commit log of a table directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._java = spark._jvm
        self._markers = self._class("Path")(f"{self.path}/_commits")
        self._files = self._markers.getFileSystem(spark._jsc.hadoopConfiguration())

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        if not self._files.exists(self._markers):
            return []
        listing = self._paths(self._files.listStatus(self._markers))
        return sorted(
            map(Commit.parse, re.findall(r"/_commits/(\d+-[^/,}]+)", listing))
        )

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(commit.label == quote(label, safe="") for commit in self.commits())

    def live_folders(self, parts: Collection[int] | None = None) -> list[str]:
        """Return the current snapshot's directories, optionally limited to the given partitions."""
        return sorted(
            folder for folders in self.live_parts(parts).values() for folder in folders
        )

    def live_parts(
        self, parts: Collection[int] | None = None
    ) -> dict[int | None, list[str]]:
        """Return the current snapshot's directories by partition, keyed by None if unpartitioned."""
        commits = self.commits()
        parts_by_folder = defaultdict(list)
        snapshot = defaultdict(list)
        if commits and all(commit.kind != FULL for commit in commits):
            pattern = self._class("Path")(
                f"{escape_glob(self.path)}/[0-9]*/{PART_COLUMN}=*"
            )
            listing = self._paths(self._files.globStatus(pattern))
            for folder, part in re.findall(
                rf"/([^/]+)/{PART_COLUMN}=(-?\d+)[,}}]", listing
            ):
                parts_by_folder[folder].append(int(part))
        for commit in commits:
            if commit.kind == FULL:
                snapshot.clear()
            if not parts_by_folder:
                snapshot[None].append(f"{self.path}/{commit.folder}")
            for part in parts_by_folder.get(commit.folder, ()):
                if parts is None or part in parts:
                    previous = [] if commit.kind == PARTS else snapshot[part]
                    snapshot[part] = [
                        *previous,
                        f"{self.path}/{commit.folder}/{PART_COLUMN}={part}",
                    ]
        return dict(snapshot)

    def commit(
        self, write_fn: Callable[[str, int], None], kind: str, label: str = ""
    ) -> str:
        """Call `write_fn` with a new path and commit number, then commit and return the path."""
        number = max((commit.number for commit in self.commits()), default=0) + 1
        commit = Commit(number, kind, uuid.uuid4().hex[:8], quote(label, safe=""))
        folder = f"{self.path}/{commit.folder}"
        write_fn(folder, number)
        self._files.createNewFile(self._class("Path")(self._markers, commit.name))
        return folder

    def move(self, pattern: str, target: str) -> bool:
        """Move the first glob match on this file system to `target`; return False if none exists."""
        matches = self._files.globStatus(self._class("Path")(pattern))
        if not matches:
            return False
        destination = self._class("Path")(target)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(matches[0].getPath(), destination):
            raise OSError(f"could not move {pattern} to {target}")
        return True

    def _paths(self, statuses: JavaObject) -> str:
        """Fetch the paths from the JVM as one string, as a long-running stream has thousands."""
        paths = self._class("FileUtil").stat2Paths(statuses)
        return self._class("ArrayUtils", "org.apache.commons.lang3").toString(paths)

    def _class(self, name: str, package: str = "org.apache.hadoop.fs") -> JavaClass:
        return getattr(self._java, f"{package}.{name}")
