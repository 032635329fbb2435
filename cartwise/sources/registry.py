"""A folder of model versions, one of which is in production.

Versions lie in ``versions/<name>``.  Promoting one adds an empty file to
``promotions`` whose name holds a running number and the version.  The highest
number is in production and the ones before it are archived, so one file switches
production and archives its predecessor at once: a stop at any moment leaves
exactly one production version.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"[A-Za-z0-9_.-]+")


class UnknownVersionError(LookupError):
    pass


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._path(f"{self.root}/{folder}")
        return sorted(s.getPath().getName() for s in self._fs.listStatus(path)) if self._fs.exists(path) else []

    def _promotions(self) -> list[str]:
        """Promoted versions, the latest last."""
        return [n.split("-", 1)[1] for n in self._names("promotions") if re.match(r"\d{9}-", n)]

    def folder_of(self, version: str) -> str:
        """Where the files of a version belong."""
        if not _NAME.fullmatch(version):
            raise ValueError(f"not a version name: {version!r}")
        return f"{self.root}/versions/{version}"

    def production(self) -> str | None:
        return next(reversed(self._promotions()), None)

    def promote(self, version: str) -> None:
        """Make a saved version the production version and archive the one before."""
        if not self._fs.exists(self._path(f"{self.folder_of(version)}/model/manifest/_SUCCESS")):
            raise UnknownVersionError(f"no complete model of version {version} in {self.root}")
        done = self._promotions()
        if done[-1:] == [version]:
            return
        self._fs.mkdirs(self._path(f"{self.root}/promotions"))
        if not self._fs.createNewFile(self._path(f"{self.root}/promotions/{len(done) + 1:09d}-{version}")):
            raise RuntimeError(f"version {version} was promoted by another job at the same time")

    def versions(self) -> DataFrame:
        """(version, status): production, archived or, if never promoted, candidate."""
        promoted, current = set(self._promotions()), self.production()
        return self.spark.createDataFrame(
            [(v, "production" if v == current else "archived" if v in promoted else "candidate")
             for v in self._names("versions")], "version string, status string")
