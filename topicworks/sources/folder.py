"""Directory operations on any Hadoop-compatible file system."""

import logging
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from topicworks.settings import PARQUET_DEFAULTS, with_config_defaults

log = logging.getLogger(__name__)


class Folder:
    """A Hadoop path wrapper with the file system operations the jobs need."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size, in bytes, of all files under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def create(self) -> "Folder":
        self._files.mkdirs(self._path)
        return self

    def numbered(self, prefix: str) -> list[int]:
        """Return the numbers of the `<prefix>=<number>` subdirectories in ascending order."""
        statuses = self._files.globStatus((self / f"{prefix}=*")._path)
        # Fetch the listing from the JVM as one string, since a long-running job has many batches.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return sorted(map(int, re.findall(rf"/{prefix}=(\d+)[,}}]", listing)))

    def commit(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> bool:
        """Atomically write `df` to a subdirectory. Return False if it already exists.

        Data is written to a hidden staging directory, which is then renamed. Like Spark's own
        checkpoints, this requires a file system with atomic renames and a single writer at a time.
        """
        target = self / name
        if target.exists():
            log.info("Kept %s, which was written before", target.location)
            return False
        staging = self / f"_staging-{uuid.uuid4().hex}"
        try:
            with with_config_defaults(df.sparkSession, PARQUET_DEFAULTS):
                df.write.partitionBy(*partition_by).parquet(staging.location)
            if target.exists() or not self._files.rename(staging._path, target._path):
                raise OSError(
                    f"Could not commit {target.location}; is another writer running?"
                )
        finally:
            self._files.delete(staging._path, True)
        log.info("Committed %s", target.location)
        return True


class TemporaryFolder(Folder):
    """A uniquely named subdirectory, deleted on `discard` or when the application exits."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.location}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
