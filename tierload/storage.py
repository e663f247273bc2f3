"""File system utilities and staging of intermediate results on shared cluster storage."""

from __future__ import annotations

import itertools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


class Storage:
    """File listing and small text file I/O on any Hadoop file system available to the session."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def locate(self, path: str):
        """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
        hadoop_path = self._new_path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        fs, hadoop_path = self.locate(pattern)
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the base name of the last glob match in sort order, if any."""
        fs, hadoop_path = self.locate(pattern)
        matches = fs.globStatus(hadoop_path)
        return matches[-1].getPath().getName() if matches else None

    def any_data_file(self, directory: str) -> str | None:
        """Return the path of a file directly in `directory` that Spark would read, if any."""
        fs, hadoop_path = self.locate(directory)
        if not fs.exists(hadoop_path):
            return None
        for status in fs.listStatus(hadoop_path):
            path = status.getPath()
            if status.isFile() and not path.getName().startswith(("_", ".")):
                return path.toString()
        return None

    def qualify(self, path: str) -> str:
        """Return `path` as a fully qualified URI."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self.locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically, raising `FileExistsError` if it already exists."""
        temp_path = f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"
        self.write_text(temp_path, text)
        fs, hadoop_path = self.locate(path)
        if fs.exists(hadoop_path) or not fs.rename(
            self._new_path(temp_path), hadoop_path
        ):
            fs.delete(self._new_path(temp_path), False)
            raise FileExistsError(f"another writer has published {path} meanwhile")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tierload-"))
    return spark.sparkContext.getCheckpointDir()


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


class Staging:
    """A per-job staging directory for intermediate results, deleted when the job ends.

    Staging computes a result once, truncates its lineage, and protects it against executor loss.
    DataFrames returned by `keep` are valid until the `with` block exits.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None) -> None:
        self._spark = spark
        self._numbers = itertools.count()
        self._holds_sole_copy = False
        self.folder = f"{parent or get_shared_dir(spark)}/_staging-{uuid.uuid4().hex}"

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{next(self._numbers)}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_sole_copy(self, df: DataFrame) -> DataFrame:
        """Stage rows whose source is about to be overwritten, and retain them if the job fails."""
        staged_df = self.keep(df)
        self._holds_sole_copy = True
        return staged_df

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, _: object, error: BaseException | None, __: object) -> None:
        if error is not None and self._holds_sole_copy:
            error.add_note(
                f"the rows that were being written are kept below {self.folder}"
            )
            return
        fs, hadoop_path = Storage(self._spark).locate(self.folder)
        fs.delete(hadoop_path, True)
