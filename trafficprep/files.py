"""Files that tasks write themselves, on the file system that Spark would use.

A path without a scheme lies on Spark's default file system, not on the disk of the machine
that happens to run a task.  Files are written under a name of their own and moved into place, so
readers never see a partial file and a task that runs twice leaves one whole file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UNFINISHED = "_unfinished"


def resolved(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, or as a plain path if it lies on a local disk."""
    jvm = spark.sparkContext._jvm
    given = jvm.org.apache.hadoop.fs.Path(path)
    fs = given.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        return given.toUri().getPath()
    return fs.makeQualified(given).toString()


def filesystem(path: str):
    """(file system, path on it) of a resolved path."""
    import pyarrow.fs as pafs

    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path.removeprefix("file:")


def new_folder(path: str) -> None:
    """Create a folder with a place for unfinished files; an existing one is an error."""
    import pyarrow.fs as pafs

    fs, base = filesystem(path)
    if fs.get_file_info(base).type != pafs.FileType.NotFound:
        raise FileExistsError(f"target {path} already exists")
    fs.create_dir(f"{base}/{UNFINISHED}", recursive=True)


def drop_unfinished(path: str) -> None:
    """Delete what stopped tasks left in a folder that :func:`new_folder` made in this run."""
    fs, base = filesystem(path)
    fs.delete_dir(f"{base}/{UNFINISHED}")


class NewFile:
    """A file below a folder of :func:`new_folder`, which appears there once it is complete."""

    def __init__(self, fs, base: str, name: str):
        self._fs, self.path = fs, f"{base}/{name}"
        self._own = f"{base}/{UNFINISHED}/{uuid.uuid4().hex}"
        self._out = fs.open_output_stream(self._own)
        self.write = self._out.write

    def finish(self) -> None:
        import pyarrow.fs as pafs

        self._out.close()
        self._fs.create_dir(self.path.rsplit("/", 1)[0], recursive=True)
        try:
            self._fs.move(self._own, self.path)
        except OSError:
            # Another run of the same task was first; its file is the same.
            if self._fs.get_file_info(self.path).type != pafs.FileType.File:
                raise
            self._fs.delete_file(self._own)
