"""Hadoop FileSystem helpers that work on any file system Spark is configured for."""

import uuid

from pyspark import SparkContext


def _resolve(sc: SparkContext, path: str):
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(sc: SparkContext, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _resolve(sc, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(sc: SparkContext, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(sc, path)
    return fs.exists(hadoop_path)


def list_names(sc: SparkContext, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(sc, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(sc: SparkContext, pattern: str) -> list[str]:
    """Return the fully qualified paths of files matching a path or glob. Folders are listed non-recursively."""
    fs, hadoop_path = _resolve(sc, pattern)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        raise FileNotFoundError(pattern)
    statuses = (
        status for match in matches for status in fs.listStatus(match.getPath())
    )
    return sorted(status.getPath().toString() for status in statuses if status.isFile())


def read_text(sc: SparkContext, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(sc, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(sc: SparkContext, path: str, content: bytes) -> None:
    """Atomically create a small file. Raises ``FileExistsError`` instead of overwriting an existing one."""
    fs, hadoop_path = _resolve(sc, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def move_file(sc: SparkContext, source: str, destination: str) -> None:
    """Atomically rename a file, overwriting the destination, so readers see either the old or the new content."""
    fs, hadoop_path = _resolve(sc, destination)
    hadoop = sc._jvm.org.apache.hadoop.fs
    if not fs.exists(hadoop_path) and fs.rename(hadoop.Path(source), hadoop_path):
        return
    # Only the FileContext API can rename over an existing file.
    options = sc._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        fs.getUri(), sc._jsc.hadoopConfiguration()
    )
    file_context.rename(
        fs.makeQualified(hadoop.Path(source)), fs.makeQualified(hadoop_path), options
    )


def make_folder(sc: SparkContext, path: str) -> str:
    """Create a new folder and return its percent-encoded URI."""
    fs, hadoop_path = _resolve(sc, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return fs.resolvePath(hadoop_path).toUri().toString()


def make_temporary_folder(sc: SparkContext, path: str) -> str:
    """Create a new folder that is deleted on application exit, and return its fully qualified path."""
    make_folder(sc, path)
    fs, hadoop_path = _resolve(sc, path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def remove_folder(sc: SparkContext, path: str) -> None:
    """Recursively delete a folder. Intended for this run's randomly named temporary output and intermediate tables."""
    fs, hadoop_path = _resolve(sc, path)
    fs.delete(hadoop_path, True)
