"""The list of batches that belong to a stored table or topic.

A batch is written to a folder of its own, which nobody looks at until a marker in
this list names it. The marker appears in one step, so the batch appears whole or not
at all, and a batch that the list has is never applied again.

All that markers say is in their names; each holds the name of its batch's folder for
streams that follow the list. They lie in folders of a thousand. The first marker of a new folder leaves a summary of all earlier folders
behind, so that a long list is read from one summary and one or two folders. A
summary that could not be written costs readers time, never a batch.
"""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import SparkSession

from bytemeter.session import join_path
from bytemeter.sources import fs

Commit = namedtuple("Commit", ["version", "kind", "batch", "attempt"])
FOLDER = 1000
SUMMARY = "summary-"


def _parsed(name: str) -> Commit | None:
    parts = name.split(".")
    if len(parts) != 4 or not parts[0].isdigit():
        return None
    return Commit(int(parts[0]), parts[1], bytes.fromhex(parts[2]).decode() if parts[2] else None, parts[3])


class CommitLog:
    """Commits in ``path``, numbered from 0. One writer at a time is assumed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def entries(self) -> list[Commit]:
        """All commits in order, without a Spark job."""
        top = fs.list_names(self.spark, self.path)
        summed = max((int(n.removeprefix(SUMMARY)) for n in top if n.startswith(SUMMARY)), default=0)
        names = [n for n in top if "." in n]    # markers of lists written before there were folders
        if summed:
            names += fs.read_text(self.spark, join_path(self.path, f"{SUMMARY}{summed:09d}")).split("\n")
        for folder in top:
            if folder.isdigit() and int(folder) >= summed:
                names += fs.list_names(self.spark, join_path(self.path, folder))
        return sorted({c for c in map(_parsed, names) if c}, key=lambda c: c.version)

    def add(self, version: int, kind: str, batch: str | None, attempt: str = "") -> None:
        """Make a batch visible. ``version`` is one more than that of the last commit."""
        folder = version // FOLDER
        name = f"{version:012d}.{kind}.{(batch or '').encode().hex()}.{attempt}"
        fs.write_text(self.spark, join_path(self.path, f"{folder:09d}", name), f"{attempt}\n")
        if folder and version % FOLDER == 0:
            self.summarize(folder)

    def summarize(self, folder: int) -> None:
        """Write the names of all markers before ``folder`` into one file."""
        earlier = [c for c in self.entries() if c.version < folder * FOLDER]
        text = "\n".join(f"{c.version:012d}.{c.kind}.{(c.batch or '').encode().hex()}.{c.attempt}" for c in earlier)
        fs.write_text(self.spark, join_path(self.path, f"{SUMMARY}{folder:09d}"), text)
