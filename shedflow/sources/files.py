"""File operations missing from the DataFrame API, for any file system the Spark session can access."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system. The path does not have to exist."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(path)
        self.uri: str = self._path.toString()

    def last_match(self, pattern: str) -> str | None:
        """Return the last file name, in sort order, that matches a glob pattern, or None if nothing matches."""
        sorted_statuses = self._files.globStatus(self._entry(pattern))
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def filled_files(self, pattern: str) -> list[str]:
        """Return the sorted names of the non-empty files that match a glob pattern."""
        statuses = self._files.globStatus(self._entry(pattern))
        return [status.getPath().getName() for status in statuses if status.getLen()]

    def move(self, name: str, target: str) -> None:
        """Move an entry to an unused path on the same file system, either absolute or relative to this folder."""
        if self.has(target) or not self._files.rename(
            self._entry(name), self._entry(target)
        ):
            raise FileExistsError(f"cannot move {self.uri}/{name} to {target}")

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Replace ``old_suffix`` with ``new_suffix`` in file names, as Spark's writers cannot be set to use it."""
        for status in self._files.globStatus(self._entry(f"*{old_suffix}")):
            name = status.getPath().getName()
            self.move(name, name.removesuffix(old_suffix) + new_suffix)

    def _entry(self, name: str):
        return self._new_path(self._path, name)


class OwnedFolder(Folder):
    """A newly created folder with a random name. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/shedflow-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
