"""A data source that returns one row per file in a directory, reading the files on the executors.

Spark's built-in file sources skip empty files and names that start with a dot or an underscore. This source
includes them, because a file name can itself be data, such as an object key.
"""

from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from fleetwright.folders import Folder
from fleetwright.session import add_package_to_worker_path

TASK_BYTES = 64 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_COST_BYTES = 64 << 10


def read_folder_files(
    spark: SparkSession, path: str, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Read the ``name``, ``content`` and ``modified_millis`` of each file in a directory, non-recursively.

    ``content`` is null if permission is denied or the file was deleted after listing. The directory must be on
    a file system that Arrow supports: a local mount, HDFS, S3, Google Cloud Storage or Azure.
    """
    add_package_to_worker_path(spark)
    spark.dataSource.register(FolderFilesDataSource)
    return (
        spark.read.format(FolderFilesDataSource.name())
        .option("task_bytes", task_bytes)
        .load(Folder(spark, path).uri())
    )


class FolderFilesDataSource(DataSource):
    """The Python data source used by ``read_folder_files``."""

    @classmethod
    def name(cls) -> str:
        return "folder_files"

    def schema(self) -> str:
        return "name string, content binary, modified_millis bigint"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _FolderReader(
            self.options["path"], int(self.options.get("task_bytes", TASK_BYTES))
        )


class _FolderReader(DataSourceReader):
    def __init__(self, uri: str, task_bytes: int):
        self.uri, self.task_bytes = uri, task_bytes

    def partitions(self) -> list[InputPartition]:
        """List the directory once and pack its files, in name order, into partitions of similar read cost."""
        filesystem, folder = fs.FileSystem.from_uri(self.uri)
        file_groups, group_bytes = [[]], 0
        for entry in sorted(
            filesystem.get_file_info(fs.FileSelector(folder)),
            key=lambda entry: entry.path,
        ):
            if entry.is_file:
                if group_bytes >= self.task_bytes:
                    file_groups.append([])
                    group_bytes = 0
                file_groups[-1].append((entry.base_name, entry.mtime_ns // 1_000_000))
                group_bytes += entry.size + OPEN_COST_BYTES
        return list(map(InputPartition, file_groups))

    def read(
        self, partition: InputPartition
    ) -> Iterator[tuple[str, bytes | None, int]]:
        filesystem, folder = fs.FileSystem.from_uri(self.uri)
        for name, modified_millis in partition.value:
            try:
                with filesystem.open_input_stream(
                    f"{folder}/{name}", compression=None
                ) as stream:
                    content = stream.read()
            except (FileNotFoundError, PermissionError):
                content = None
            yield name, content, modified_millis
