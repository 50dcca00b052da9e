"""Commit markers for any Hadoop-compatible file system."""

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession

COMMITS_DIR = "_commits"


class CommitDirectory:
    """A directory whose subdirectories become visible to readers only once committed.

    A commit is an empty marker file in `_commits`, named after the subdirectory. Unlike a directory rename,
    creating it is atomic even on object stores, and a single listing returns all commits.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        if re.search(r"[*?{}\[\]\\]", self.path):
            raise ValueError(
                f"Spark would read this path as a pattern and miss what is written to it: {self.path}"
            )
        self._apache = spark.sparkContext._jvm.org.apache
        self._hadoop_path = self._apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def commit(self, name: str) -> None:
        self._files.create(self._inside(f"{COMMITS_DIR}/{name}"), False).close()

    def committed(self) -> list[str]:
        """List the committed subdirectories, sorted by name."""
        markers = self._files.globStatus(self._inside(f"{COMMITS_DIR}/*"))
        # Fetch all names in one JVM call to avoid several Py4J round trips per marker.
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(markers)
        listing = self._apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(re.findall(rf"/{COMMITS_DIR}/([^/,}}]+)[,}}]", listing))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths of the entries that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._inside(pattern)) or []
        ]

    def remove(self, name: str) -> None:
        """Delete a subdirectory's commit marker, then its data. Use only for subdirectories written by this run."""
        self._files.delete(self._inside(f"{COMMITS_DIR}/{name}"), False)
        self._files.delete(self._inside(name), True)

    def _inside(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")


def build_glob_pattern(names: Iterable[object]) -> str:
    """Build a glob pattern that matches any of the given names."""
    return "{" + ",".join(map(str, names)) + "}"
