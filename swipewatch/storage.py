"""File system utilities and intermediate table storage for any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    fs, glob_path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(glob_path) or ())


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    return count_glob_matches(spark, pattern) > 0


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding hidden ones (prefixed with `_` or `.`)."""
    fs, glob_path = _get_fs_and_path(spark, f"{folder}/[!_.]*")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(glob_path) or ()
    )


def list_input_files(rows: DataFrame, parent_levels: int) -> list[str]:
    """Return the input file names of `rows`, each with its last `parent_levels` parent folders."""
    return [
        "/".join(unquote(uri).split("/")[-1 - parent_levels :])
        for uri in rows.inputFiles()
    ]


def size_in_bytes(spark: SparkSession, uri: str) -> int:
    """Return the size of the file at a percent-encoded URI, as from `DataFrame.inputFiles`."""
    fs, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def parent_and_name(spark: SparkSession, path: str) -> tuple[str, str]:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString(), hadoop_path.getName()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a `target` that does not exist yet."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def list_marked_folders(spark: SparkSession, parent: str, marker: str) -> list[str]:
    """Return the sorted names of the subfolders of `parent` that contain the `marker` file."""
    fs, glob_path = _get_fs_and_path(spark, f"{parent}/*/{marker}")
    statuses = fs.globStatus(glob_path) or ()
    return sorted(status.getPath().getParent().getName() for status in statuses)


def write_marker(spark: SparkSession, folder: str, name: str, text: str = "") -> None:
    """Atomically create a small marker file by writing a temporary file and renaming it."""
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, f"{folder}/{name}")


def read_marker(spark: SparkSession, folder: str, name: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{name}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan, so it needs no Python workers."""
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return create_literal_df(spark, [], schema)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as the cluster names it in `spark.checkpoint.dir`.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="swipewatch-"))
    return sc.getCheckpointDir()


class ManagedFolder:
    """A uniquely named folder, created under the shared folder by default.

    The library only ever deletes managed folders, and only through the instance that
    created them.
    """

    def __init__(
        self, spark: SparkSession, label: str, parent: str | None = None
    ) -> None:
        self._spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent or get_shared_folder(spark)}/{self.name}"
        make_folder(spark, self.path)

    def store(self, rows: DataFrame) -> DataFrame:
        """Append `rows` to the folder as Parquet and return a DataFrame that reads it back."""
        rows.write.mode("append").parquet(self.path)
        return rows.sparkSession.read.schema(rows.schema).parquet(self.path)

    def discard(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


class Scratch:
    """Context manager for temporary tables in the shared folder, which are deleted on exit."""

    def __init__(self) -> None:
        self._cleanup = ExitStack()
        self._folders: dict[DataFrame, ManagedFolder] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error: object) -> None:
        self._cleanup.close()

    def store(self, rows: DataFrame) -> DataFrame:
        folder = ManagedFolder(rows.sparkSession, "scratch")
        self._cleanup.callback(folder.discard)
        stored_df = folder.store(rows)
        self._folders[stored_df] = folder
        return stored_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `store` without waiting for the context to exit."""
        for table in tables:
            self._folders.pop(table).discard()


_table_owner: ContextVar[Scratch | None] = ContextVar("table_owner", default=None)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder and read them back, so they are computed only once.

    Unlike a cache, the table survives executor loss, truncates the lineage and gives the optimizer
    accurate size statistics. It is never deleted unless created inside `releasing_tables`.
    """
    return (_table_owner.get() or ManagedFolder(rows.sparkSession, "table")).store(rows)


@contextmanager
def releasing_tables() -> Iterator[None]:
    """On exit, delete the tables that this thread materialized inside the `with` block.

    Many operators return DataFrames backed by these tables, so save or use them inside the block.
    """
    with Scratch() as scratch:
        token = _table_owner.set(scratch)
        try:
            yield
        finally:
            _table_owner.reset(token)
