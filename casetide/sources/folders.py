"""Folder operations that Spark's readers do not provide, for any Hadoop-compatible file system."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Folder:
    """A folder accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether a folder or file exists at this path."""
        return bool(self._files.globStatus(self._path))

    def mounted_at(self) -> str | None:
        """Return the folder's absolute local path, or None for remote storage such as HDFS or S3."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self) -> list[str]:
        return [status.getPath().getName() for status in self._matching("*")]

    def holds(self, pattern: str) -> bool:
        return len(self._matching(pattern)) > 0

    def touch(self, name: str) -> None:
        self.write(name, "")

    def write(self, name: str, text: str) -> None:
        with closing(self._files.create(self._path.suffix(f"/{name}"))) as file:
            file.write(text.encode())

    def read(self, name: str) -> str:
        with closing(self._files.open(self._path.suffix(f"/{name}"))) as file:
            return file.readAllBytes().decode()

    def head(self, name: str, num_bytes: int) -> bytes:
        with closing(self._files.open(self._path.suffix(f"/{name}"))) as file:
            return file.readNBytes(num_bytes)

    def _matching(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._path.suffix(f"/{pattern}")) or []


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. The always-false filter lets the optimiser eliminate joins with it."""
    return spark.createDataFrame([], schema).filter(F.lit(False))
