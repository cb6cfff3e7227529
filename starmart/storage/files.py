"""File utilities for any file system that Spark can write to."""

from pyspark.sql import DataFrame, SparkSession


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the inputs of `df` from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the normalized, fully qualified URI of the path."""
        return self._fs.makeQualified(self._path).toString()

    def absolute(self) -> str:
        """Return the path, resolved against the working directory if it is relative."""
        return self._path.toString() if self._path.isAbsolute() else self.uri()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        if not self.exists():
            self._fs.mkdirs(self._path)

    def count_entries(self, pattern: str) -> int:
        """Count the directory entries that match a glob pattern such as "run-*"."""
        return len(self._fs.globStatus(self._path.suffix(f"/{pattern}")))

    def first_entry(self) -> str | None:
        """Return the path of the first listed entry, or None if the directory is empty or missing."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return entries[0].getPath().toString() if len(entries) else None

    def signature(self) -> list[int]:
        """Return size, file count and modification time, which change when the data is overwritten."""
        summary = self._fs.getContentSummary(self._path)
        mtime = self._fs.getFileStatus(self._path).getModificationTime()
        return [summary.getLength(), summary.getFileCount(), mtime]

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode("utf-8")

    def create_text(self, text: str) -> None:
        """Write to a temporary file and rename it into place, so readers never see a partial write."""
        tmp_path = self._path.suffix(".draft")
        stream = self._fs.create(tmp_path, True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        if not self._fs.rename(tmp_path, self._path):
            raise OSError(f"could not create {self._path.toString()}")

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. Raise if the path already exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Delete the directory immediately if `make_temporary_folder` created it; otherwise do nothing."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)
