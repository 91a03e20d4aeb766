"""Read and write staged CSV files, partitioned by source. Each source keeps its own header."""

import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetide.sources.folders import Folder, create_empty_df

_SINGLE_PART_FILENAME = "part-00000.c000.txt"


def write_files(
    files: DataFrame, path: str, *source_keys: str, part: Column | None = None
) -> None:
    """Write each row's ``csv_text`` to a separate file, partitioned by ``source_keys``.

    ``part`` orders the files within a source; leave it null or omit it for single-file sources.
    Only the partitions present in ``files`` are overwritten.

    On a mounted file system, Spark's writer may spawn a process per file and folder, then moves the
    folders sequentially. To avoid this overhead, tasks write single-file sources there directly.
    """
    files = files.select(
        *source_keys, "csv_text", F.lit(part).cast("long").alias("part")
    )
    if root := Folder(files.sparkSession, path).mounted_at():
        files_with_paths = files.withColumn(
            "folder",
            F.when(F.col("part").isNull(), _unescaped_partition_path(source_keys)),
        )
        files = files_with_paths.mapInArrow(
            partial(_write_files_directly, root), files.schema
        )
    sorted_files = files.sortWithinPartitions(*source_keys, "part").drop("part")
    writer = sorted_files.write.mode("overwrite").partitionBy(*source_keys)
    writer.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=1).text(path)


def read_files(spark: SparkSession, path: str, partition_schema: str) -> DataFrame:
    """Read one row per staged file, with its ``csv_text``, typed partition columns and ``file_name``."""
    if not Folder(spark, path).holds("*=*"):
        return create_empty_df(
            spark, f"csv_text STRING, {partition_schema}, file_name STRING"
        )
    # Unlike the text source, binaryFile does not copy the Hadoop configuration for every file.
    schema = f"path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY, {partition_schema}"
    files = spark.read.load(path, "binaryFile", schema).select(
        "*", "_metadata.file_name"
    )
    decoded_files = files.select(F.col("content").cast("string").alias("csv_text"), "*")
    return decoded_files.drop("path", "modificationTime", "length", "content")


def _unescaped_partition_path(source_keys: Sequence[str]) -> Column:
    """Build the partition path Spark's writer would use for a source, or null if a key value needs escaping."""
    partition_values = {
        key: F.regexp_substr(F.col(key).cast("string"), F.lit(r"\A[\w-]+\z"))
        for key in source_keys
    }
    return F.concat(
        *(
            F.concat(F.lit(f"{key}="), value, F.lit("/"))
            for key, value in partition_values.items()
        )
    )


def _write_files_directly(
    root: str, chunks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write rows that have a ``folder`` directly where possible, and yield the rest for Spark's writer."""
    for chunk in chunks:
        files = zip(chunk["folder"].to_pylist(), chunk["csv_text"].fill_null(""))
        unwritten_mask = [
            not (folder and _replace(Path(root, folder), text.as_buffer()))
            for folder, text in files
        ]
        yield chunk.filter(pa.array(unwritten_mask, pa.bool_())).drop_columns("folder")


def _replace(folder: Path, content: pa.Buffer) -> bool:
    """Atomically replace a folder's single data file, so an interrupted write leaves the previous version intact.

    Return False without writing if the folder contains other files, ignoring names that start with ``_``.
    """
    folder.mkdir(parents=True, exist_ok=True)
    if any(
        file.name != _SINGLE_PART_FILENAME and not file.name.startswith("_")
        for file in folder.iterdir()
    ):
        return False
    temp_path = folder / f"_{uuid.uuid4().hex}"
    with temp_path.open("wb") as file:
        file.writelines([content, b"\n"])
    temp_path.replace(folder / _SINGLE_PART_FILENAME)
    return True
