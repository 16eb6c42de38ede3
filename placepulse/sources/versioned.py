"""Tables that grow by commits, safely across failures and with several writers.

A table is a folder with one folder per commit. A commit's name says when it was made, whether it adds to the table or
replaces it, and which micro-batch it holds; it counts once Spark has marked its folder as complete. So writers never
touch each other's files, a job that stops part way leaves nothing that a reader looks at, and no log is needed.

Appending writes only the new rows. Readers that want the newest row of each key take it from :meth:`changes`. Replacing
the table by a compacted copy keeps the number of folders that a reader opens small; do that only while no other job
appends.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placepulse.sources.tables import complete_folders, write_whole

# Column of stored rows that tells when they were committed, in nanoseconds.
COMMIT_VERSION = "_commit_version"


class Commit(NamedTuple):
    """What the name of a commit's folder says."""

    version: int
    kind: str
    mark: int
    batch: str
    folder: str


@dataclass
class VersionedTable:
    """A table at ``path`` made of its last replacing commit and everything appended since."""

    spark: SparkSession
    path: str

    def commits(self) -> list[Commit]:
        """All complete commits, oldest first."""
        found = []
        for folder in complete_folders(self.spark, self.path):
            version, kind, mark, batch = folder.split(",")[:4]
            found.append(Commit(int(version), kind, int(mark), batch, folder))
        return found

    def folders(self) -> list[str]:
        """Data folders of the current table: those of the last replacing commit and later ones."""
        current: list[str] = []
        for commit in self.commits():
            current = [] if commit.kind == "replace" else current
            current.append(f"{self.path.rstrip('/')}/{commit.folder}")
        return current

    def changes(self) -> DataFrame | None:
        """All current rows with the version of the commit that wrote each; None before the first commit."""
        folders = self.folders()
        return self.spark.read.parquet(*folders) if folders else None

    def read(self) -> DataFrame | None:
        """All current rows; None before the first commit."""
        changes = self.changes()
        return None if changes is None else changes.drop(COMMIT_VERSION)

    def mark(self) -> int | None:
        """The highest mark that a commit was given; None before the first commit."""
        return max((commit.mark for commit in self.commits()), default=None)

    def has_batch(self, writer: str, batch_id: int) -> bool:
        """Whether ``writer`` has committed its batch ``batch_id``."""
        return any(commit.batch == f"{writer}.{batch_id}" for commit in self.commits())

    def commit(
        self, df: DataFrame, kind: str = "replace", writer: str = "", batch_id: int | None = None, mark: int = 0
    ) -> None:
        """Write ``df`` as a commit that adds to the table (``append``) or takes its place (``replace``).

        ``mark`` is a number that a later run may ask for, such as how far the input has been read.
        """
        version = time.time_ns()
        batch = "" if batch_id is None else f"{writer}.{batch_id}"
        folder = f"{version:020d},{kind},{mark},{batch},{uuid.uuid4().hex}"
        write_whole(df.withColumn(COMMIT_VERSION, F.lit(version)), f"{self.path.rstrip('/')}/{folder}")
