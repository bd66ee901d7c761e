"""Small file-system helpers over the Hadoop FileSystem of the session.

They work on every file system Spark can write to (local, HDFS, object
stores).  Commits never replace a file: each one writes a hidden temporary
file and renames it to a fresh name, which is atomic on local disks and
HDFS.  On object stores, where rename is a copy, prefer a table format
with its own commit protocol.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str, directories: bool) -> list[str]:
    """Names of the visible sub-folders (or files) of ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)
            if bool(s.isDirectory()) == directories
            and not s.getPath().getName().startswith((".", "_"))]


def _read_small_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def commit_version(spark: SparkSession, log_dir: str, version: int, text: str) -> None:
    """Publish ``text`` as version ``version`` of a commit log folder.

    Fails if that version already exists, so two writers cannot both commit it.
    """
    fs, log = _fs_and_path(spark, log_dir)
    jvm = spark.sparkContext._jvm
    final = jvm.org.apache.hadoop.fs.Path(log, f"{version:012d}")
    tmp = jvm.org.apache.hadoop.fs.Path(log, f".{version:012d}.tmp")
    fs.mkdirs(log)
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        fs.delete(tmp, False)
        raise RuntimeError(f"version {version} of {log_dir} was committed concurrently")


def latest_version(spark: SparkSession, log_dir: str) -> tuple[int, str] | None:
    """(version, text) of the newest committed version, or None."""
    names = [n for n in list_names(spark, log_dir, directories=False) if n.isdigit()]
    if not names:
        return None
    newest = max(map(int, names))
    return newest, read_version(spark, log_dir, newest)


def read_version(spark: SparkSession, log_dir: str, version: int) -> str:
    """The text of one committed version."""
    return _read_small_file(spark, f"{log_dir.rstrip('/')}/{version:012d}")


def fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path`` (names, sizes, modification times).

    It changes whenever the data at ``path`` is rewritten, so it can key
    results derived from that data.
    """
    fs, p = _fs_and_path(spark, path)
    entries = []
    files = fs.listFiles(p, True)
    while files.hasNext():
        st = files.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(entries)).encode("utf-8")).hexdigest()[:24]


def mark_done(spark: SparkSession, folder: str) -> None:
    """Leave a marker saying ``folder`` was written completely."""
    fs, p = _fs_and_path(spark, folder)
    jvm = spark.sparkContext._jvm
    fs.create(jvm.org.apache.hadoop.fs.Path(p, "_COMPLETE"), True).close()


def is_done(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder.rstrip('/')}/_COMPLETE")
