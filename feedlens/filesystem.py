"""Directory operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk, identified by a Spark path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> "Folder":
        """Return the subdirectory ``name``, which does not have to exist."""
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def entry_names(self) -> list[str]:
        """Return the names of direct children, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return [entry.getPath().getName() for entry in entries]

    def require_absent(self) -> None:
        """Fail fast if the path exists, before a job spends hours on output it cannot write."""
        if self.exists():
            raise FileExistsError(f"output folder already exists: {self.path}")

    def require_present(self) -> None:
        """Fail if the path is missing, so a mistyped input is not treated as an empty table."""
        if not self.exists():
            raise FileNotFoundError(f"input folder does not exist: {self.path}")

    def make_temporary_child(self, name: str) -> "Folder":
        """Create a new subdirectory that is deleted when the application exits."""
        temp_dir = self.child(name)
        temp_dir.require_absent()
        self._file_system.mkdirs(temp_dir._hadoop_path)
        self._file_system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    def remove_child(self, name: str) -> None:
        """Recursively delete a subdirectory. Use only on directories the caller created."""
        self._file_system.delete(self.child(name)._hadoop_path, True)
